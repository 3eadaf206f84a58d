"""Text and span fingerprints based on polynomial prefix hashes.

The hash of code points c1, c2, ... is the sum of ``(c_i + 1) * base**i`` modulo a prime. Any span
hash is derived from the difference of two precomputed prefix hashes, so spans compare in constant
time and binary search finds the longest common extension of two text positions. Three 32-bit
primes give 96 bits. The bases are fixed so that fingerprints can be persisted; they do not protect
against adversarial collisions.

All functions are row-wise, deterministic and require no shuffle. Positions are zero-based code
point offsets. Null text is treated as empty. A task needs about 40 bytes per character of a row,
and a few times that to compare texts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from mensario.llm.texts import (
    unflatten_lists,
    to_code_points,
    flatten_lists,
    map_slices,
    sizes_to_offsets,
    get_parent_indices,
    whole_text,
)

# The three largest primes below 2**32, and an arbitrary base for each.
_PRIMES = (4294967291, 4294967279, 4294967231)
_BASES = (2654435761, 2246822519, 3266489917)
_MODULI = np.array(_PRIMES, np.uint64)[:, None]
# This many products of a code point and a residue can be summed without overflowing 64 bits.
_BLOCK_SIZE = 2048
# Shorter shingles match by chance in unrelated texts. Must be a power of two.
_SHINGLE_SIZE = 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_COMPARISON_SCHEMA = (
    "struct<fingerprint:string,common_prefix:long,common_suffix:long,likeness:double>"
)


def _powers(exponent: int, count: int) -> np.ndarray:
    """Return the first ``count`` modular powers of ``base**exponent``, one row per prime."""
    factor = np.array(
        [[pow(b, exponent, p)] for b, p in zip(_BASES, _PRIMES)], np.uint64
    )
    table = np.ones_like(factor)
    while table.shape[1] < count:
        table = np.hstack([table, table * factor % _MODULI])
        factor = factor * factor % _MODULI
    return table[:, :count]


class PrefixHashes:
    """Prefix hashes over a batch of concatenated texts.

    Each prefix is stored as the hash of the preceding full blocks plus an unreduced sum within
    its own block, so building the arrays avoids a modulo operation per character.
    """

    def __init__(self, texts: pa.Array):
        code_points, offsets = to_code_points(texts)
        self.starts = offsets[:-1]
        self.ends = offsets[1:]
        self.lengths = np.diff(offsets)
        self.points = code_points
        num_blocks = len(code_points) // _BLOCK_SIZE + 1
        symbols = np.zeros(num_blocks * _BLOCK_SIZE, np.uint64)
        symbols[1 : len(code_points) + 1] = code_points + 1
        terms = (
            symbols.reshape(num_blocks, _BLOCK_SIZE)
            * _powers(1, _BLOCK_SIZE)[:, None, :]
        )
        self._within = np.cumsum(terms, axis=2, out=terms)
        self._block_powers = _powers(_BLOCK_SIZE, num_blocks)
        block_hashes = self._within[:, :, -1] % _MODULI * self._block_powers % _MODULI
        self._before = (np.cumsum(block_hashes, axis=1) - block_hashes) % _MODULI
        self._inverses = _powers(-1, _BLOCK_SIZE)
        self._block_inverses = _powers(-_BLOCK_SIZE, num_blocks)

    def _prefixes(self, ends: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(ends, _BLOCK_SIZE)
        partial_hash = (
            self._within[:, block, offset] % _MODULI * self._block_powers[:, block]
        )
        return (self._before[:, block] + partial_hash) % _MODULI

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return position-independent span hashes, one row per prime."""
        block, offset = np.divmod(starts, _BLOCK_SIZE)
        shifted = (self._prefixes(ends) + _MODULI - self._prefixes(starts)) % _MODULI
        inverse_powers = (
            self._block_inverses[:, block] * self._inverses[:, offset] % _MODULI
        )
        return shifted * inverse_powers % _MODULI

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return span hashes as 24-digit hex strings."""
        hashes = self.spans(starts, ends).T.astype(">u4")
        return pa.array([row.tobytes().hex() for row in hashes], pa.string())

    def places(self, texts: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert per-text positions to flat array offsets, clamped to each text's bounds."""
        return self.starts[texts] + np.clip(positions, 0, self.lengths[texts])


def _compute_extension_lengths(
    left, left_pos, right, right_pos, max_lengths, *, backward=False
) -> np.ndarray:
    """Binary-search each position pair's forward or backward match length, up to ``max_lengths``."""
    low = np.zeros_like(max_lengths)
    high = max_lengths.copy()
    while len(active := np.flatnonzero(low < high)):
        length = (low[active] + high[active] + 1) // 2
        left_start = left_pos[active] - length * backward
        right_start = right_pos[active] - length * backward
        is_match = (
            left.spans(left_start, left_start + length)
            == right.spans(right_start, right_start + length)
        ).all(axis=0)
        low[active[is_match]] = length[is_match]
        high[active[~is_match]] = length[~is_match] - 1
    return low


def _hash_shingles(
    hashes: PrefixHashes, prefix_len, suffix_len, num_bits: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start and cheap hash of each shingle between the common prefix and suffix."""
    offsets = sizes_to_offsets(
        np.maximum(hashes.lengths - prefix_len - suffix_len - _SHINGLE_SIZE + 1, 0)
    )
    rows = get_parent_indices(offsets)
    starts = np.arange(len(rows)) + (hashes.starts + prefix_len - offsets[:-1])[rows]
    keys, width = hashes.points.astype(np.uint64), 1
    while width < _SHINGLE_SIZE:
        keys = keys[:-width] * pow(_HASH_MULTIPLIER, width, 2**64) + keys[width:]
        width *= 2
    keys = (keys[starts] * _HASH_MULTIPLIER + rows.astype(np.uint64)) * _HASH_MULTIPLIER
    return rows, starts, (keys >> (64 - num_bits)).view(np.int64)


def _compute_shingle_coverage(
    left: PrefixHashes, right: PrefixHashes, prefix_len, suffix_len
) -> np.ndarray:
    """Count the code points covered by shared shingles between the common prefix and suffix.

    Returns the smaller of the two sides' counts. A lookup table of cheap hashes filters out most
    shingles, and span hashes verify the remaining candidates.
    """
    sides = left, right
    num_bits = max(len(side.points) for side in sides).bit_length() + 4
    shingles = [
        _hash_shingles(side, prefix_len, suffix_len, num_bits) for side in sides
    ]
    candidates = []
    for side, (rows, starts, slots), (*_, other_slots) in zip(
        sides, shingles, shingles[::-1]
    ):
        occupied = np.zeros(2**num_bits, bool)
        occupied[other_slots] = True
        hits = np.flatnonzero(occupied[slots])
        rows, starts = rows[hits], starts[hits]
        keys = np.vstack(
            [rows.astype(np.uint64), side.spans(starts, starts + _SHINGLE_SIZE)]
        )
        candidates.append((rows, starts, keys.T.astype(np.uint32).ravel().view("S16")))
    coverage = []
    for (rows, starts, keys), (*_, other_keys) in zip(candidates, candidates[::-1]):
        is_shared = np.isin(keys, other_keys)
        increments = np.minimum(
            np.diff(starts[is_shared], prepend=-_SHINGLE_SIZE), _SHINGLE_SIZE
        )
        coverage.append(np.bincount(rows[is_shared], increments, len(prefix_len)))
    return np.minimum(*coverage)


def _unpack_int_pairs(
    pair_lists: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, offsets = flatten_lists(pair_lists)
    first, second = (
        pc.struct_field(pairs, i).cast(pa.int64()).fill_null(0) for i in (0, 1)
    )
    return first.to_numpy(), second.to_numpy(), offsets


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column that hashes the full text. Empty text hashes to all zeros."""

    def fingerprint(texts):
        hashes = PrefixHashes(texts)
        return hashes.fingerprints(hashes.starts, hashes.ends)

    return docs.withColumn(
        "fingerprint", map_slices(fingerprint, "string", whole_text("text"))
    )


def span_fingerprints(text: Column | str, spans: Column) -> Column:
    """Return the fingerprints of ``spans``, an array of (start, length), in input order.

    A span has the same fingerprint as an identical standalone text, so duplicate spans across a
    corpus can be found by grouping. Spans are clamped to the text bounds. A null start or length
    is treated as 0, and a null array as empty.
    """

    def fingerprint_spans(texts, span_lists):
        hashes = PrefixHashes(texts)
        positions, lengths, offsets = _unpack_int_pairs(span_lists)
        rows = get_parent_indices(offsets)
        starts = hashes.places(rows, positions)
        ends = starts + np.clip(lengths, 0, hashes.ends[rows] - starts)
        return unflatten_lists(hashes.fingerprints(starts, ends), offsets)

    return map_slices(fingerprint_spans, "array<string>", whole_text(text), spans)


def longest_common_extensions(
    left: Column | str, right: Column | str, positions: Column
) -> Column:
    """Return the match length at each (left offset, right offset) pair in the ``positions`` array.

    Two spans are equal if the extension at their starts is at least their length. Positions are
    clamped to the text bounds. A null offset is treated as 0, and a null array as empty.
    """

    def compute_extensions(left_texts, right_texts, position_lists):
        left_hashes = PrefixHashes(left_texts)
        right_hashes = PrefixHashes(right_texts)
        left_pos, right_pos, offsets = _unpack_int_pairs(position_lists)
        rows = get_parent_indices(offsets)
        left_start = left_hashes.places(rows, left_pos)
        right_start = right_hashes.places(rows, right_pos)
        max_lengths = np.minimum(
            left_hashes.ends[rows] - left_start, right_hashes.ends[rows] - right_start
        )
        return unflatten_lists(
            _compute_extension_lengths(
                left_hashes, left_start, right_hashes, right_start, max_lengths
            ),
            offsets,
        )

    return map_slices(
        compute_extensions,
        "array<long>",
        whole_text(left),
        whole_text(right),
        positions,
    )


def compare_texts(text: Column | str, **others: Column | str) -> Column:
    """Return a struct with the text's ``fingerprint`` and one comparison per keyword argument.

    Each comparison contains the other text's ``fingerprint``, the lengths of the ``common_prefix``
    and the non-overlapping ``common_suffix``, and a ``likeness`` similarity score. The score is the
    fraction of the longer text covered by the prefix, the suffix and all substrings of 16 or more
    code points that both texts share between them, in any order. The smaller of the two texts'
    coverage counts is used. Only identical texts, including two empty ones, score 1; any other
    pair is penalized by at least one code point.
    """
    names = list(others)

    def compare(texts, *other_texts):
        hashes = PrefixHashes(texts)
        comparisons = [
            _build_comparison(hashes, PrefixHashes(other)) for other in other_texts
        ]
        return pa.StructArray.from_arrays(
            [hashes.fingerprints(hashes.starts, hashes.ends), *comparisons],
            ["fingerprint", *names],
        )

    fields = "".join(f",`{name}`:{_COMPARISON_SCHEMA}" for name in names)
    columns = map(whole_text, [text, *others.values()])
    return map_slices(compare, f"struct<fingerprint:string{fields}>", *columns)


def _build_comparison(left: PrefixHashes, right: PrefixHashes) -> pa.StructArray:
    min_len = np.minimum(left.lengths, right.lengths)
    max_len = np.maximum(left.lengths, right.lengths)
    prefix_len = _compute_extension_lengths(
        left, left.starts, right, right.starts, min_len
    )
    suffix_len = _compute_extension_lengths(
        left, left.ends, right, right.ends, min_len - prefix_len, backward=True
    )
    common_len = (
        prefix_len
        + suffix_len
        + _compute_shingle_coverage(left, right, prefix_len, suffix_len)
    )
    common_len = np.minimum(common_len, max_len - (prefix_len < max_len))
    similarity = np.divide(
        common_len, max_len, out=np.ones(len(max_len)), where=max_len > 0
    )
    return pa.StructArray.from_arrays(
        [
            right.fingerprints(right.starts, right.ends),
            prefix_len,
            suffix_len,
            similarity,
        ],
        ["fingerprint", "common_prefix", "common_suffix", "likeness"],
    )
