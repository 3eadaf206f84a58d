"""Reconcile the monthly Parquet output with its source data."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from mensario.operators.records import Inspection, with_fields
from mensario.schemas import MONTH
from mensario.storage.month_files import read_rows, read_footer_metadata

# Split each 64-bit hash into three parts, summed separately to avoid overflow on trillions of rows.
_PARTIAL_HASH_SUMS = [
    f"sum(shiftright(hashed, {shift}) & {2**21 - 1})" for shift in (0, 21, 42)
]
_CHECKSUM = f"array(count(*), count(value), {', '.join(_PARTIAL_HASH_SUMS)})"


def compare_with_sources(
    inspection: Inspection, converted: DataFrame, root: str
) -> DataFrame:
    """Read back the ``converted`` months and return per-column statistics.

    ``matches_source`` compares each column's counts and order-independent checksum with those of
    the source records. Both sides use map-side aggregation, so no raw values are shuffled.
    """
    written = converted.filter("failure IS NULL")
    output_stats = _group_by_column(read_rows(written, root, "entry_key"), "text").agg(
        expr("count(*) AS row_count"),
        expr("count_if(value IS NULL) AS null_count"),
        expr(
            r"count_if(startswith(value, '0') AND value RLIKE r'\A0[0-9]+\z') AS zero_count"
        ),
        expr("sum(length(value)) AS total_chars"),
        expr(f"{_CHECKSUM} AS written_sum"),
    )
    months = written.selectExpr(
        "file_id", "entry_key", "period", "column_count - 1 AS width"
    )
    records = with_fields(inspection.data_records(months)).selectExpr(
        "entry_key",
        "concat(array(period), fields, array_repeat('', width - size(fields))) AS row_values",
    )
    source_stats = _group_by_column(records, "nullif(text, '')").agg(
        expr(f"{_CHECKSUM} AS source_sum")
    )
    columns = read_footer_metadata(written, root).selectExpr(
        "entry_key",
        "posexplode(arrays_zip(column_names, data_types)) AS (column_no, stored)",
    )
    return (
        columns.join(output_stats, ["entry_key", "column_no"], "left")
        .join(source_stats, ["entry_key", "column_no"], "left")
        .join(written.select("entry_key", *MONTH), "entry_key")
        .fillna(0)
        .selectExpr(
            *MONTH,
            "column_no",
            "stored.column_names AS column_name",
            "stored.data_types AS data_type",
            "row_count",
            "null_count",
            "zero_count AS leading_zero_count",
            "total_chars",
            "written_sum <=> source_sum AS matches_source",
        )
    )


def _group_by_column(df: DataFrame, value_expr: str) -> GroupedData:
    return (
        df.selectExpr("entry_key", "posexplode_outer(row_values) AS (column_no, text)")
        .selectExpr("*", f"{value_expr} AS value", f"xxhash64({value_expr}) AS hashed")
        .groupBy("entry_key", "column_no")
    )
