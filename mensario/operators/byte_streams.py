"""Split byte streams into lines, and reassemble lines into per-file byte streams.

Hashing, decompressing and writing a single named file are inherently sequential. They are the
only steps that process a whole file in one task, and they stream the data instead of loading
the file into memory.
"""

import errno
import hashlib
import itertools
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from mensario.errors import DownloadFailed
from mensario.operators.joins import join_salted
from mensario.settings import PART_BYTES
from mensario.storage.files import (
    list_children,
    read_blocks,
    is_safe_relative_path,
    write_blocks,
)
from mensario.storage.scratch import stage, temporary_folder

LINE_SCHEMA = "file_id bigint, line_no bigint, raw_bytes binary"
DIGEST_SCHEMA = "size_bytes bigint, source_sha256 string"

_TYPICAL_LINE_BYTES = 128
_SAMPLES_PER_PIECE = 32
_BROADCAST_FILES = 1_000_000
_MERGED_BATCHES, _MERGED_BYTES = 512, 1024**2
# Error codes that indicate an invalid path rather than a storage failure.
_INVALID_PATH_ERRNOS = {
    errno.ENAMETOOLONG,
    errno.EISDIR,
    errno.ENOTDIR,
    errno.EEXIST,
    errno.EILSEQ,
}

Batches = Iterator[pa.RecordBatch]
Files = Iterator[tuple[object, Iterator[bytes]]]


def map_files(
    lines: DataFrame,
    handle: Callable[[Files], Batches],
    schema: str,
    key: str = "file_id",
) -> DataFrame:
    """Pass the ``key`` and byte stream of each file in ``lines`` to ``handle``; stage the output.

    The bytes are scanned and shuffled once. A small file is processed by the task that sorts it.
    A large file is sorted in parts across all cores and spooled to shared storage, so the task
    that processes it sequentially only has to read it.
    """
    large_files = stage(_find_large_files(lines, key), "long-files")
    if large_file_count := large_files.count():
        lines = join_by_file(lines, large_files, key, "left")
    else:
        lines = lines.selectExpr("*", "double(NULL) AS stride")
    sorted_parts = (
        lines.selectExpr(
            "*", "nvl2(stride, coalesce(floor(line_no / stride), 0), NULL) AS piece"
        )
        .repartition(key, "piece")
        .sortWithinPartitions(key, "line_no")
        .select(key, "piece", "raw_bytes")
    )
    with temporary_folder(lines.sparkSession, "spool") as folder:

        def get_spool_dir(file_key: object) -> str:
            return f"{folder}/{uuid.uuid5(uuid.NAMESPACE_URL, str(file_key)).hex}"

        def stream_or_spool_files(batches: Batches) -> Files:
            for (file_key, part_no), content in _iter_key_groups(batches):
                if part_no is None:
                    yield file_key, content
                else:
                    write_blocks(f"{get_spool_dir(file_key)}/{part_no}", content)

        def read_spooled_files(batches: Batches) -> Files:
            for (file_key,) in iter_rows(batches):
                spool = get_spool_dir(file_key)
                part_nos = sorted(
                    int(name) for name, _ in list_children(spool) if name[0] != "."
                )
                part_paths = [f"{spool}/{part_no}" for part_no in part_nos]
                yield file_key, itertools.chain.from_iterable(
                    map(read_blocks, part_paths)
                )

        def apply_handler(
            rows: DataFrame, reader: Callable[[Batches], Files]
        ) -> DataFrame:
            return stage(
                rows.mapInArrow(lambda batches: handle(reader(batches)), schema),
                "files",
            )

        results = apply_handler(sorted_parts, stream_or_spool_files)
        if not large_file_count:
            return results
        large_file_keys = large_files.select(key).repartitionByRange(
            large_file_count, key
        )
        return results.union(apply_handler(large_file_keys, read_spooled_files))


def _find_large_files(lines: DataFrame, key: str) -> DataFrame:
    """Return files larger than two parts, with the line number range per part as ``stride``.

    The stride is estimated from the quartiles of sampled line numbers, so it tolerates gaps in
    the numbering and does not require reading the bytes.
    """
    lines_per_part = max(PART_BYTES.of(lines.sparkSession) // _TYPICAL_LINE_BYTES, 8)
    sample_interval = max(lines_per_part // _SAMPLES_PER_PIECE, 1)
    return (
        lines.filter(f"xxhash64({key}, line_no) % {sample_interval} = 0")
        .groupBy(key)
        .agg(
            expr(f"count(*) * {sample_interval} / {lines_per_part} AS pieces"),
            expr(
                "percentile_approx(double(line_no), array(0.25, 0.75), 100) AS middle"
            ),
        )
        .filter("pieces > 2")
        .selectExpr(key, "greatest(2 * (middle[1] - middle[0]) / pieces, 1) AS stride")
    )


def join_by_file(lines: DataFrame, files: DataFrame, key: str, how: str) -> DataFrame:
    """Join lines to file metadata, using a broadcast join if it is small, else a salted join."""
    if files.count() <= _BROADCAST_FILES:
        return lines.join(broadcast(files), key, how)
    return join_salted(lines, files, [key], "line_no", how)


def digest_files(lines: DataFrame) -> DataFrame:
    """Return ``file_id``, ``size_bytes`` and ``source_sha256`` for each file in ``lines``."""

    def digest_partition(files: Files) -> Batches:
        rows = ((file_id, *digest_stream(content)) for file_id, content in files)
        return to_batches(rows, pa.int64(), pa.int64(), pa.string())

    return map_files(lines, digest_partition, f"file_id bigint, {DIGEST_SCHEMA}")


def save_files(lines: DataFrame, targets: DataFrame, folder: str) -> DataFrame:
    """Write each target's file, identified by ``file_id``, to its ``cache_path`` under ``folder``.

    Returns ``cache_path``, ``size_bytes`` and ``source_sha256``. The last two are null if the
    file could not be stored.
    """

    def save_partition(files: Files) -> Batches:
        rows = ((path, *store_file(folder, path, content)) for path, content in files)
        return to_batches(rows, pa.string(), pa.int64(), pa.string())

    target_lines = join_by_file(
        lines, targets.select("file_id", "cache_path"), "file_id", "inner"
    )
    # Add an empty line per target so that files with no lines are written too.
    placeholders = targets.selectExpr("cache_path", "0L AS line_no", "X'' AS raw_bytes")
    contents = target_lines.select(placeholders.columns).union(placeholders)
    return map_files(
        contents, save_partition, f"cache_path string, {DIGEST_SCHEMA}", "cache_path"
    )


def split_stream_lines(
    blocks: Iterable[bytes], max_line_bytes: int, offset: int = 0
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Split a stream after every LF, yielding the lines' byte offsets and their bytes.

    A line with no LF yet is split once it exceeds ``max_line_bytes``, which marks it as too long.
    """
    pending, size = [], 0
    for block in itertools.chain(filter(None, blocks), [b""]):
        ends = np.flatnonzero(np.frombuffer(block, np.uint8) == ord("\n")) + size + 1
        pending.append(block)
        size += len(block)
        if not len(ends) and size and (size > max_line_bytes or not block):
            ends = np.array([size])
        if len(ends):
            data = b"".join(pending)
            bounds = np.concatenate([[0], ends])
            buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
            lines = pa.Array.from_buffers(pa.binary(), len(ends), buffers)
            yield pa.array(bounds[:-1] + offset), lines
            pending = [data[ends[-1] :]]
            size = size - ends[-1]
            offset = offset + ends[-1]


def read_ahead(blocks: Iterator[bytes], size: int) -> bytes:
    """Read at least ``size`` bytes in whole blocks, or fewer if the stream ends first."""
    buffer = bytearray()
    while len(buffer) < size and (block := next(blocks, None)) is not None:
        buffer += block
    return bytes(buffer)


def digest_stream(blocks: Iterable[bytes]) -> tuple[int, str]:
    """Return the size and SHA-256 digest of a stream."""
    hasher, size = hashlib.sha256(), 0
    for block in blocks:
        hasher.update(block)
        size += len(block)
    return size, f"sha256:{hasher.hexdigest()}"


def store_file(
    folder: str, path: str, blocks: Iterable[bytes]
) -> tuple[int | None, str | None]:
    """Write a stream to ``path`` under ``folder`` and return its size and digest.

    Returns ``(None, None)`` if the download fails, or if the path, which is derived from names on
    the portal, is invalid or escapes the folder. Storage errors propagate so that Spark retries.
    """
    if not is_safe_relative_path(path):
        return None, None
    hasher = hashlib.sha256()

    def hash_blocks() -> Iterator[bytes]:
        for block in blocks:
            hasher.update(block)
            yield block

    try:
        return (
            write_blocks(f"{folder}/{path}", hash_blocks()),
            f"sha256:{hasher.hexdigest()}",
        )
    except (DownloadFailed, OSError) as error:
        if isinstance(error, OSError) and error.errno not in _INVALID_PATH_ERRNOS:
            raise
        logging.getLogger(__name__).warning("%s was not stored: %s", path, error)
        return None, None


def to_batches(rows: Iterable[tuple], *types: pa.DataType) -> Batches:
    """Convert tuples to record batches for ``mapInArrow``; Spark assigns the column names."""
    for batch_rows in itertools.batched(rows, 4096):
        columns = zip(zip(*batch_rows, strict=True), types, strict=True)
        yield to_record_batch(
            *(pa.array(values, data_type) for values, data_type in columns)
        )


def coalesce_batches(batches: Batches) -> Batches:
    """Merge small batches to reduce Spark's fixed per-batch overhead."""
    pending, size = [], 0
    for batch in batches:
        pending.append(batch)
        size += batch.get_total_buffer_size()
        if size >= _MERGED_BYTES or len(pending) >= _MERGED_BATCHES:
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
            pending, size = [], 0
    if pending:
        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()


def to_record_batch(*columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=[str(i) for i in range(len(columns))])


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield rows as tuples inside a task. Intended for tables with one row per file or month."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _iter_key_groups(batches: Batches) -> Iterator[tuple[tuple, Iterator[pa.Buffer]]]:
    """Group consecutive rows by all but the last column; yield each key and that column's bytes."""
    groups = (
        group
        for batch in batches
        if batch.num_rows
        for group in _concat_key_groups(batch)
    )
    for key, run in itertools.groupby(groups, itemgetter(0)):
        yield key, map(itemgetter(1), run)


def _concat_key_groups(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.Buffer]]:
    *keys, content = batch.columns
    change_masks = (pc.not_equal(key[1:], key[:-1]).fill_null(False) for key in keys)
    key_changes = [mask.to_numpy(zero_copy_only=False) for mask in change_masks]
    starts = np.flatnonzero(np.concatenate([[True], np.any(key_changes, axis=0)]))
    groups = pa.ListArray.from_arrays(
        np.append(starts, len(content)).astype(np.int32), content
    )
    concatenated = pc.binary_join(groups, pa.scalar(b"", content.type))
    group_keys = zip(*(key.take(starts).to_pylist() for key in keys), strict=True)
    return zip(group_keys, (value.as_buffer() for value in concatenated), strict=True)
