"""Tokenizers of the ``tokenizers`` library, in a form that tasks can carry and run fast."""

import json
import string
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from mensario.llm.texts import unflatten_lists, iter_batch_slices, sizes_to_offsets
from mensario.llm.words import TOKEN_IDS_TYPE, WordCache, read_vocabulary

# The library keeps some hundred bytes for each token of a call.
_BYTES_PER_CALL = 32 * 1024
_MAX_WHITESPACE_CODE_POINT = 0x3000


class Tokenizer:
    """Gives the ids of ``encode(text, add_special_tokens=False)``, never truncated or padded.

    With ``special_as_text``, the spelling of a special token inside a text is ordinary text.
    """

    def __init__(self, definition: str, version: str, *, special_as_text: bool = False):
        self.version = version
        self._definition = definition
        self._special_as_text = special_as_text
        parsed = json.loads(definition)
        vocabulary = tokenizers.Tokenizer.from_str(definition).get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._cache = None
        if _is_plain_byte_level(parsed):
            added = {
                token["content"].encode(): token["id"]
                for token in parsed["added_tokens"]
            }
            self._cache = WordCache(_build_byte_level_boundaries(added))
            # A byte-level token is spelled with one character for each of its bytes.
            self._token_bytes = np.zeros(self.size, np.int32)
            for spellings in (vocabulary, added):
                self._token_bytes[list(spellings.values())] = list(map(len, spellings))

    @classmethod
    def load(
        cls, path: str | None = None, *, special_as_text: bool = False
    ) -> "Tokenizer":
        """Read a JSON definition, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
        content, version = read_vocabulary(path, "byte_bpe_50k.json")
        version += "+plain" * special_as_text
        return cls(content.decode(), version, special_as_text=special_as_text)

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        library = tokenizers.Tokenizer.from_str(self._definition)
        library.no_truncation()
        library.no_padding()
        library.encode_special_tokens = self._special_as_text
        return library

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each of some texts without nulls."""
        if self._cache:
            return self._cache.encode(texts, self._encode_words)
        encodings = (
            self._library.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Many words go into one call; their tokens are told apart by the bytes they cover."""
        found = []
        for (some,) in iter_batch_slices((words,), _BYTES_PER_CALL):
            (encoding,) = self._library.encode_batch_fast(
                [some.to_pylist()], is_pretokenized=True, add_special_tokens=False
            )
            found.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(found)
        word_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        return unflatten_lists(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), word_offsets)
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_library"}


def _is_plain_byte_level(definition: dict) -> bool:
    """Whether texts are only split by the byte-level pattern, and each byte lands in one token."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    affixes = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    added = definition["added_tokens"]
    reaching = ("lstrip", "rstrip", "single_word")
    return (
        not definition.get("normalizer")
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and "merges" in model
        and all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(model.get(option) for option in affixes)
        and not any(token.get(option) for token in added for option in reaching)
    )


def _build_byte_level_boundaries(added_tokens) -> np.ndarray:
    """Byte pairs that the pattern always splits: where white space starts, and after a word."""
    ends_space = [
        chr(c).encode()[-1]
        for c in range(_MAX_WHITESPACE_CODE_POINT + 1)
        if chr(c).isspace()
    ]
    cuts = np.zeros((256, 256), bool)
    cuts[:, list(string.whitespace.encode())] = True
    cuts[ends_space] = False
    cuts[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in added_tokens:
        for pair in pairwise(token):
            cuts[pair] = False
    return cuts
