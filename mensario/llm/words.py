"""Tokenize each distinct word once, and assemble each text's token ids from the cached results."""

import hashlib
import os
import pickle
import posixpath
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from mensario.llm.texts import (
    unflatten_lists,
    split_at_offsets,
    flatten_lists,
    to_utf8_bytes,
)
from mensario.storage.files import read_blocks, get_scheme

TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Larger slices contain more repeated words, so they deduplicate better.
ENCODING_SLICE_BYTES = 4 * 1024**2
_REMEMBERED_BYTES = 32 * 1024**2


def read_vocabulary(path: str | None, default_name: str) -> tuple[bytes, str]:
    """Return a vocabulary file's bytes and a version string built from its name and digest.

    ``path`` defaults to ``default_name`` in the ``TOKENIZER_DIR`` directory. Only the driver
    reads the file; tasks receive its content through :func:`broadcast_tokenizer`.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(f"give the path of {default_name}, or set TOKENIZER_DIR")
        path = posixpath.join(os.environ["TOKENIZER_DIR"], default_name)
    path = str(path)
    content = b"".join(read_blocks(path if get_scheme(path) else os.path.abspath(path)))
    return (
        content,
        f"{posixpath.basename(path)}@{hashlib.sha256(content).hexdigest()[:12]}",
    )


def broadcast_tokenizer(spark: SparkSession, tokenizer) -> Broadcast:
    """Broadcast a tokenizer. Its size is bounded by its vocabulary and :class:`WordCache`.

    Python workers reuse broadcast values across tasks, which keeps the word cache warm. A tokenizer
    captured in a closure would be rebuilt with an empty cache for every task.
    """
    return spark.sparkContext.broadcast(_PortablePickle(tokenizer))


class _PortablePickle:
    """Unpickles as the wrapped value, even on machines where this package is not installed."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


class WordCache:
    """Splits texts into words that can be tokenized independently and caches their token ids.

    ``boundary_mask[a, b]`` means no token can span byte ``a`` followed by byte ``b``, so the result
    is the same as encoding the whole text. When the cache exceeds its size limit, it evicts words
    with no hits since the last eviction. Eviction affects only performance.
    """

    def __init__(self, boundary_mask: np.ndarray):
        self._cuts = boundary_mask.ravel()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        self._recurred = np.zeros(0, bool)

    def _forget_rare_words(self) -> None:
        self._words, self._ids = (
            cached.filter(self._recurred) for cached in (self._words, self._ids)
        )
        self._recurred = np.zeros(len(self._words), bool)

    def encode(
        self, texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
    ) -> pa.ListArray:
        """Return the token ids of each text, calling ``encode_words`` for cache misses."""
        data, offsets = to_utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = split_at_offsets(
            data, boundaries, pa.large_string()
        ).dictionary_encode()

        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget_rare_words()
        # Look up cached words in the batch dictionary to build the hash table on the smaller side.
        matches = pc.index_in(self._words, words.dictionary)
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        self._recurred[cache_indices[cache_indices >= 0]] = True
        if len(cache_misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            new_words = words.dictionary.take(cache_misses)
            self._ids = pa.concat_arrays([self._ids, encode_words(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._recurred = np.pad(self._recurred, (0, len(cache_misses)))

        ids, word_offsets = flatten_lists(
            self._ids.take(cache_indices[words.indices.to_numpy()])
        )
        return unflatten_lists(ids, word_offsets[np.searchsorted(boundaries, offsets)])
