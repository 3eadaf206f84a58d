"""Language-agnostic text quality features: character classes, word lengths and repetition."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mensario.llm.texts import to_code_points, flatten_lists, get_parent_indices

_CHAR_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "line_end",
    "stop",
    "pause",
    "symbol",
    "other",
)
_REPETITION_METRICS = ("repeated", "top")
STATISTICS = (
    "characters",
    *(f"{name}_share" for name in _CHAR_CLASSES),
    "words",
    "mean_word_length",
    "word_length_spread",
    "longest_word",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    *(
        f"{metric}_{unit}_share"
        for unit in ("word", "pair", "phrase")
        for metric in _REPETITION_METRICS
    ),
    "lines",
    "words_per_line",
    *(f"{metric}_line_share" for metric in _REPETITION_METRICS),
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sort keys hold the text index in the high bits, followed by this many bits of the item hash.
_HASH_BITS = np.uint64(40)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute a row of :data:`STATISTICS` per text (zeros if empty). Texts must be non-null."""
    num_texts = len(texts)
    code_points, offsets = to_code_points(texts)
    char_counts = np.diff(offsets)
    distinct_code_points = np.flatnonzero(np.bincount(code_points, minlength=1))
    class_lookup = np.zeros(distinct_code_points.max(initial=0) + 1, np.uint8)
    class_lookup[distinct_code_points] = [
        _CHAR_CLASSES.index(_classify_char(chr(cp))) for cp in distinct_code_points
    ]
    bin_indices = (
        np.repeat(np.arange(num_texts) * len(_CHAR_CLASSES), char_counts)
        + class_lookup[code_points]
    )
    class_counts = np.bincount(
        bin_indices, minlength=num_texts * len(_CHAR_CLASSES)
    ).reshape(num_texts, len(_CHAR_CLASSES))

    text_indices, word_hashes, word_lengths = _encode_items(
        pc.ascii_split_whitespace(texts)
    )
    word_counts = np.bincount(text_indices, minlength=num_texts)

    def average_over_words(values, indices=text_indices):
        return np.bincount(indices, values, num_texts) / np.maximum(word_counts, 1)

    mean_length = average_over_words(word_lengths)
    max_length = np.zeros(num_texts, word_lengths.dtype)
    np.maximum.at(max_length, text_indices, word_lengths)
    bigrams = _combine_hashes(word_hashes[:-1], word_hashes[1:])
    bigram_mask = text_indices[:-1] == text_indices[1:]
    fourgrams = _combine_hashes(bigrams[:-2], bigrams[2:])
    fourgram_mask = text_indices[:-3] == text_indices[3:]

    line_text_indices, line_hashes, _ = _encode_items(pc.split_pattern(texts, "\n"))
    line_counts = np.bincount(line_text_indices, minlength=num_texts)
    columns = [
        char_counts,
        *(class_counts.T / np.maximum(char_counts, 1)),
        word_counts,
        mean_length,
        np.sqrt(average_over_words((word_lengths - mean_length[text_indices]) ** 2)),
        max_length,
        average_over_words(word_lengths <= 3),
        average_over_words(word_lengths >= 12),
        average_over_words(
            (word_hashes[:-1] == word_hashes[1:]) & bigram_mask, text_indices[1:]
        ),
        *_compute_repetition_ratios(text_indices, word_hashes, num_texts),
        *_compute_repetition_ratios(
            text_indices[1:][bigram_mask], bigrams[bigram_mask], num_texts
        ),
        *_compute_repetition_ratios(
            text_indices[3:][fourgram_mask], fourgrams[fourgram_mask], num_texts
        ),
        line_counts,
        word_counts / np.maximum(line_counts, 1),
        *_compute_repetition_ratios(line_text_indices, line_hashes, num_texts),
    ]
    return np.column_stack(columns).astype(np.float32)


def _classify_char(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "line_end" if character == "\n" else "space"
    if category[0] in "LM":
        return "upper" if character.isupper() else "lower"
    if character in ".?!。？！":
        return "stop"
    if character in ",;:'\"-()、，" or category in ("Pi", "Pf"):
        return "pause"
    return {"N": "digit", "P": "symbol", "S": "symbol"}.get(category[0], "other")


def _encode_items(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hashed dictionary code and length of each non-empty word or line."""
    items, offsets = flatten_lists(lists)
    encoded = items.dictionary_encode()
    codes = encoded.indices.to_numpy()
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[codes]
    non_empty = lengths > 0
    return (
        get_parent_indices(offsets)[non_empty],
        (codes[non_empty] + 1).astype(np.uint64) * _HASH_MULTIPLIER,
        lengths[non_empty],
    )


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        (first ^ first >> np.uint64(29)) * _HASH_MULTIPLIER + second
    ) * _HASH_MULTIPLIER


def _compute_repetition_ratios(
    text_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items, overall and for its most frequent item."""
    keys = np.sort(
        text_indices.astype(np.uint64) << _HASH_BITS
        | hashes >> (np.uint64(64) - _HASH_BITS)
    )
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    run_starts = np.flatnonzero(is_run_start)
    run_text_indices = (keys[run_starts] >> _HASH_BITS).astype(np.int64)
    run_lengths = np.diff(run_starts, append=len(keys))
    item_counts = np.maximum(np.bincount(run_text_indices, run_lengths, num_texts), 1)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, run_text_indices, run_lengths - 1)
    return (
        np.bincount(run_text_indices, run_lengths - 1, num_texts) / item_counts,
        max_repeats / item_counts,
    )
