"""Read and write monthly Parquet files, each with its own all-string schema.

Spark's writer supports one schema per job, but every month in a run may have a different
header. Spark therefore decodes, shuffles and sorts the records, and each task writes its parts
with Arrow's writer, so one job handles any number of months. The parts of a large month are
encoded in parallel and then concatenated, so a month is always the single file
``data/<family>/<period>.parquet``, which is easy to locate and can be replaced with one rename.

A stored month is described by its ``location``, relative to its store, and ``parquet_bytes``.
"""

import itertools
import json
from collections.abc import Callable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, xxhash64
from pyspark.sql.types import StructType

from mensario.conventions import COMPRESSION, PERIOD_COLUMN
from mensario.functions.delimited import decode
from mensario.functions.fields import split_records
from mensario.functions.keys import is_safe_key, is_safe_path, key_path, path_key
from mensario.operators.byte_streams import (
    Batches,
    iter_rows,
    coalesce_batches,
    to_record_batch,
    to_batches,
)
from mensario.operators.execution import create_empty_df, repartition_across_cores
from mensario.operators.ordering import with_running_totals
from mensario.operators.records import Inspection
from mensario.settings import CHUNK_LINES, PART_BYTES
from mensario.storage.files import atomic_output, open_file
from mensario.storage.scratch import new_scratch_folder, stage
from mensario.storage.splice import concat_parquet_files

_ROW_GROUP_BYTES = 128 * 1024**2
_DICTIONARY_SAMPLE_ROWS = 4096
_SOURCE_DIGEST_KEY = "source_sha256"
_LOCATION_SCHEMA = "entry_key string, location string"
_WRITE_RESULT_SCHEMA = f"{_LOCATION_SCHEMA}, row_count bigint, parquet_bytes bigint"


def write_months(inspection: Inspection, months: DataFrame, root: str) -> DataFrame:
    """Write each of ``months`` with a convertible source file as Parquet under ``root``.

    Returns ``entry_key``, ``location``, ``row_count`` and ``parquet_bytes`` per month. Files are
    written lazily, when the result is evaluated. A month's ``source_sha256``, if given, is stored
    in its footer. Part names and contents are deterministic, so task retries are idempotent.
    """
    part_bytes = PART_BYTES.of(months.sparkSession)
    readable_files = inspection.files.filter("obstacle IS NULL").selectExpr(
        "file_id",
        f"array_prepend(column_names, '{PERIOD_COLUMN}') AS names",
        f"(text_bytes - 1) DIV {part_bytes} AS last_part",
    )
    if readable_files.isEmpty():
        return create_empty_df(months.sparkSession, _WRITE_RESULT_SCHEMA)
    input_columns = {"file_id", "entry_key", "period", _SOURCE_DIGEST_KEY}
    months = months.select([name for name in months.columns if name in input_columns])
    months = months.filter(is_safe_key("entry_key")).join(readable_files, "file_id")
    # Shuffle records before decoding, since raw bytes are their most compact form.
    records = inspection.data_records(months.select("file_id", "entry_key")).selectExpr(
        "entry_key",
        f"bytes_before DIV {part_bytes} AS part_no",
        "line_no AS position",
        "raw_bytes",
        "encoding",
        "separator",
    )

    def add_fields(sorted_df: DataFrame) -> DataFrame:
        # One string per record is much cheaper to transfer to Arrow than an array of fields.
        return sorted_df.withColumn("fields", concat("separator", decode("raw_bytes")))

    return _write_parquet_files(records, add_fields, months, "entry_key", root)


def write_rows(rows: DataFrame, root: str) -> DataFrame:
    """Write rows of ``file_path``, ``row_no`` and ``cells`` to monthly files, preserving values.

    This restores a snapshot's published rows. Parquet can't store rows without columns, so such
    rows get a null period column. The result has the same schema as :func:`write_months`.
    """
    spark = rows.sparkSession
    chunk_keys = ["file_path", "chunk_no"]
    rows = rows.filter(is_safe_path("file_path")).selectExpr(
        "file_path",
        "row_no AS position",
        f"row_no DIV {CHUNK_LINES.of(spark)} AS chunk_no",
        f"if(size(cells.name) = 0, array('{PERIOD_COLUMN}'), cells.name) AS names",
        "if(size(cells.value) = 0, array(string(NULL)), cells.value) AS fields",
    )
    # Assign parts from aggregated chunk sizes, so the values are only shuffled for the write.
    size_expr = expr("sum(size(fields) + octet_length(array_join(fields, ''))) AS size")
    chunks = stage(rows.groupBy(*chunk_keys, "names").agg(size_expr), "chunks")
    chunk_sizes = chunks.groupBy(chunk_keys).agg(expr("sum(size) AS size"))
    parts = with_running_totals(
        chunk_sizes, {"through": "size"}, ["chunk_no"], ["file_path"]
    ).selectExpr(*chunk_keys, f"(through - size) DIV {PART_BYTES.of(spark)} AS part_no")
    later_parts = stage(parts.filter("part_no > 0"), "parts")
    last_parts = later_parts.groupBy("file_path").agg(expr("max(part_no) AS last_part"))
    months = (
        chunks.select("file_path", "names")
        .distinct()
        .join(last_parts, "file_path", "left")
        .fillna({"last_part": 0})
        .withColumn("entry_key", path_key("file_path"))
    )
    rows = (
        rows.join(later_parts, chunk_keys, "left")
        .fillna({"part_no": 0})
        .drop("names", "chunk_no")
    )
    return _write_parquet_files(rows, lambda df: df, months, "file_path", root)


def read_footer_metadata(months: DataFrame, root: str) -> DataFrame:
    """Read ``rows_read_back``, ``column_names`` and ``data_types`` from each month's footer."""

    def read_footer(entry_key: str, path: str) -> tuple:
        with open_file(f"{root}/{path}") as stream:
            parquet_file = pq.ParquetFile(stream)
            schema = parquet_file.schema_arrow
            return (
                entry_key,
                parquet_file.metadata.num_rows,
                schema.names,
                list(map(str, schema.types)),
            )

    def read_footers(batches: Batches) -> Batches:
        string_list_type = pa.list_(pa.string())
        rows = itertools.starmap(read_footer, iter_rows(batches))
        return to_batches(
            rows, pa.string(), pa.int64(), string_list_type, string_list_type
        )

    return repartition_across_cores(
        months.select("entry_key", "location").dropna()
    ).mapInArrow(
        read_footers,
        "entry_key string, rows_read_back bigint, "
        "column_names array<string>, data_types array<string>",
    )


def read_rows(months: DataFrame, root: str, *passthrough_cols: str) -> DataFrame:
    """Read months of any schema as ``passthrough_cols``, ``record_no`` and ``row_values``."""
    columns = "record_no bigint NOT NULL, row_values array<string> NOT NULL"
    return map_months(months, root, _batch_to_rows, columns, *passthrough_cols)


def map_months(
    months: DataFrame,
    root: str,
    handle: Callable[[pa.RecordBatch, int], Sequence[pa.Array]],
    columns: str,
    *passthrough_cols: str,
) -> DataFrame:
    """Call ``handle`` with each batch of stored rows and the 1-based number of its first row.

    Returns ``passthrough_cols`` and the ``columns`` that ``handle`` produces. The row groups of a
    large month are distributed across tasks.
    """

    def map_partition(batches: Batches) -> Batches:
        for batch in batches:
            passthrough_batch = batch.drop_columns("part")
            for i, part in enumerate(batch["part"].to_pylist()):
                for results in itertools.starmap(handle, _read_part(root, **part)):
                    repeated_rows = passthrough_batch.take(np.full(len(results[0]), i))
                    yield to_record_batch(*repeated_rows.columns, *results)

    part_count_expr = (
        f"coalesce(parquet_bytes, 0) DIV {PART_BYTES.of(months.sparkSession)} + 1"
    )
    parts = (
        months.filter("location IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {part_count_expr} - 1)) AS number")
        .selectExpr(
            *passthrough_cols,
            f"struct(location, number, {part_count_expr} AS count) AS part",
        )
    )
    schema = StructType([*parts.drop("part").schema, *StructType.fromDDL(columns)])
    return repartition_across_cores(parts).mapInArrow(
        lambda batches: coalesce_batches(map_partition(batches)), schema
    )


def flatten_columns(batch: pa.RecordBatch) -> pa.Array:
    """Flatten a batch into a single string array in column-major order."""
    string_type = pa.string()
    return pa.concat_arrays(
        [c if c.type == string_type else c.cast(string_type) for c in batch.columns]
    )


def read_source_digest(stream: pa.NativeFile) -> str | None:
    """Return the source digest from the Parquet footer, or None if it is missing or unreadable."""
    try:
        digest = (pq.read_metadata(stream).metadata or {}).get(
            _SOURCE_DIGEST_KEY.encode()
        )
    except (pa.ArrowInvalid, OSError):
        return None
    return digest and digest.decode()


def _write_parquet_files(
    rows: DataFrame,
    add_fields: Callable[[DataFrame], DataFrame],
    months: DataFrame,
    month_key: str,
    root: str,
) -> DataFrame:
    parts_folder = new_scratch_folder(rows.sparkSession, "parts")

    def write_part(part: dict, fields: Iterator[pa.Array]) -> tuple:
        location = part["location"]
        last_part = part["last_part"]
        target = (
            f"{parts_folder}/{location}/{part['part_no']}"
            if last_part
            else f"{root}/{location}"
        )
        return (
            part["entry_key"],
            location,
            last_part,
            *_write_part(target, part, fields),
        )

    def write_partition(batches: Batches) -> Batches:
        write_results = itertools.starmap(write_part, _group_by_part(batches))
        return to_batches(
            write_results, pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()
        )

    def finalize_month(
        entry_key: str, location: str, last_part: int, rows: int, size: int
    ) -> tuple:
        if last_part:
            part_paths = (
                f"{parts_folder}/{location}/{part_no}"
                for part_no in range(last_part + 1)
            )
            size = concat_parquet_files(part_paths, f"{root}/{location}")
        return entry_key, location, rows, size

    def finalize_partition(batches: Batches) -> Batches:
        month_results = itertools.starmap(finalize_month, iter_rows(batches))
        return to_batches(
            month_results, pa.string(), pa.string(), pa.int64(), pa.int64()
        )

    # Shuffle each part's metadata once, as a row with a null position that sorts before its records.
    part_metadata = (
        months.withColumn("location", key_path("entry_key"))
        .selectExpr("*", "explode(sequence(0L, last_part)) AS part_no")
        .selectExpr(month_key, "part_no", "to_json(struct(*)) AS part")
    )
    write_results = (
        rows.unionByName(part_metadata, allowMissingColumns=True)
        .repartition(month_key, "part_no")
        # Sort by hash first: Spark's fast sort uses an 8-byte prefix, which many month keys share.
        .withColumn("part_hash", xxhash64(month_key, "part_no"))
        .sortWithinPartitions("part_hash", month_key, "part_no", "position")
        .transform(add_fields)
        .select("part", "fields")
        .mapInArrow(
            write_partition,
            f"{_LOCATION_SCHEMA}, last_part bigint, rows bigint, bytes bigint",
        )
    )
    results_by_month = repartition_across_cores(write_results, "entry_key").groupBy(
        "entry_key", "location", "last_part"
    )
    return results_by_month.sum("rows", "bytes").mapInArrow(
        finalize_partition, _WRITE_RESULT_SCHEMA
    )


def _group_by_part(batches: Batches) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    def iter_slices() -> Iterator[tuple[dict, pa.Array]]:
        current_part = None
        for parts, fields in (batch.columns for batch in batches if batch.num_rows):
            if not pa.types.is_nested(fields.type):
                fields = split_records(fields)
            metadata_indices = np.flatnonzero(
                parts.is_valid().to_numpy(zero_copy_only=False)
            )
            start = 0
            for metadata_index, part in zip(
                metadata_indices, parts.take(metadata_indices).to_pylist(), strict=True
            ):
                if current_part:
                    yield current_part, fields[start:metadata_index]
                current_part = json.loads(part)
                start = metadata_index + 1
            yield current_part, fields[start:]

    for part, part_slices in itertools.groupby(iter_slices(), itemgetter(0)):
        yield part, map(itemgetter(1), part_slices)


def _write_part(
    target: str, part: dict, records: Iterator[pa.Array]
) -> tuple[int, int]:
    schema = pa.schema([(name, pa.string()) for name in part["names"]])
    row_groups = _build_row_groups(records, part.get("period"), schema)
    first_group = next(row_groups)
    row_count = 0
    with atomic_output(target) as stream:
        with pq.ParquetWriter(
            stream,
            schema,
            compression=COMPRESSION,
            use_dictionary=_select_dictionary_columns(first_group),
            store_schema=False,
        ) as writer:
            if _SOURCE_DIGEST_KEY in part:
                writer.add_key_value_metadata(
                    {_SOURCE_DIGEST_KEY: part[_SOURCE_DIGEST_KEY]}
                )
            for row_group in filter(len, itertools.chain([first_group], row_groups)):
                writer.write_table(row_group, row_group_size=len(row_group))
                row_count += len(row_group)
        return row_count, stream.tell()


def _select_dictionary_columns(rows: pa.Table) -> list[str]:
    """Return the columns that benefit from dictionary encoding, based on the first rows."""
    if len(sample := rows[:_DICTIONARY_SAMPLE_ROWS]) < _DICTIONARY_SAMPLE_ROWS:
        return []
    distinct_counts = (pc.count_distinct(column).as_py() for column in sample.columns)
    return [
        name
        for name, count in zip(rows.column_names, distinct_counts)
        if count < 0.9 * len(sample)
    ]


def _build_row_groups(
    records: Iterator[pa.Array], period: str | None, schema: pa.Schema
) -> Iterator[pa.Table]:
    """Yield row groups, prepending ``period`` if given. Otherwise rows must have every column."""
    buffered_batches, buffered_bytes = [], 0
    for fields in filter(len, records):
        if period is None:
            if np.diff(fields.offsets.to_numpy()).min() < len(schema):
                raise ValueError(f"a row lacks some of the columns {schema.names}")
            columns = _rows_to_columns(fields, len(schema))
        else:
            periods = pa.repeat(pa.scalar(period, pa.string()), len(fields))
            columns = [periods, *_rows_to_columns(fields, len(schema) - 1)]
        buffered_batches.append(pa.record_batch(columns, schema))
        buffered_bytes += fields.nbytes
        if buffered_bytes >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffered_batches, schema)
            buffered_batches, buffered_bytes = [], 0
    yield pa.Table.from_batches(buffered_batches, schema)


def _rows_to_columns(fields: pa.ListArray, num_columns: int) -> list[pa.Array]:
    """Transpose rows into columns, padding short rows with nulls."""
    num_rows = len(fields)
    offsets = fields.offsets.to_numpy()
    indices = offsets[:-1] + np.arange(num_columns)[:, None]
    null_mask = (indices >= offsets[1:]).ravel()
    values = fields.values.take(
        pa.array(indices.ravel(), mask=null_mask if null_mask.any() else None)
    )
    return [
        values.slice(column_index * num_rows, num_rows)
        for column_index in range(num_columns)
    ]


def _batch_to_rows(
    batch: pa.RecordBatch, record_no: int
) -> tuple[pa.Array, pa.ListArray]:
    num_rows, num_columns = batch.shape
    row_major_indices = (
        np.arange(num_rows * num_columns).reshape(num_columns, num_rows).T.ravel()
    )
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_columns
    values = pa.ListArray.from_arrays(
        offsets, flatten_columns(batch).take(row_major_indices)
    )
    return pa.array(np.arange(record_no, record_no + num_rows)), values


def _read_part(
    root: str, location: str, number: int, count: int
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield (batch, first row number) for every ``count``-th row group, starting at ``number``."""
    with open_file(f"{root}/{location}") as stream:
        parquet_file = pq.ParquetFile(stream)
        row_counts = (
            parquet_file.metadata.row_group(i).num_rows
            for i in range(parquet_file.num_row_groups)
        )
        first_row_numbers = list(itertools.accumulate(row_counts, initial=1))
        for group_index in range(number, parquet_file.num_row_groups, count):
            record_no = first_row_numbers[group_index]
            # Batches never span row groups, which bounds their size even with very long values.
            for batch in parquet_file.iter_batches(
                8192, [group_index], use_threads=False
            ):
                yield batch, record_no
                record_no += batch.num_rows
