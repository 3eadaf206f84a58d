"""Texts as Arrow buffers, for the operators that work on them with numpy."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 1024**2


def whole_text(text: Column | str) -> Column:
    """The text as tasks may rely on it: valid UTF-8, and empty instead of null."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows whose sizes exceed ``limit`` by less than the last row's."""
    before = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(before // limit, prepend=-1))
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(sizes)]))


def iter_batch_slices(
    columns: tuple[pa.Array, ...], limit: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """A batch in runs of whole rows of about ``limit`` bytes of text or list items.

    Working arrays take dozens of bytes for each character, so a task's memory follows this
    limit or its longest row, and not the size of Spark's batches.
    """
    sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if not pa.types.is_primitive(column.type):
            measure = (
                pc.list_value_length
                if pa.types.is_nested(column.type)
                else pc.binary_length
            )
            sizes += measure(column).fill_null(0).to_numpy()
    for rows in iter_slice_bounds(sizes, limit):
        yield [column[rows] for column in columns]


def map_slices(
    function: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
    limit: int = SLICE_BYTES
) -> Column:
    """The column that ``function`` computes from slices of ``columns``, given as Arrow arrays."""

    def over_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for arrays in iter_batch_slices(
                batch if isinstance(batch, tuple) else (batch,), limit
            ):
                yield function(*arrays)

    over_batches.__name__ = function.__name__
    return arrow_udf(over_batches, result_type)(*columns)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive items starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of texts without nulls, end to end, and the offsets of the texts in them."""
    joined = str(to_utf8_bytes(texts)[0], "utf-8")
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def split_at_offsets(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The bytes between consecutive offsets as large strings or large binaries, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The items of lists, end to end, and the offsets of the lists. A null list is empty."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def unflatten_lists(items: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`list_parts`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each item between the offsets, the number of the text or list it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
