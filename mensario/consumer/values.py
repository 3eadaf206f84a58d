"""Data quality checks for published months. Cells are always pre-aggregated before a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mensario.consumer.schemas import get_monthly_shapes
from mensario.consumer.tables import cell
from mensario.conventions import PERIOD_COLUMN
from mensario.functions.keys import key_family, path_key
from mensario.schemas import MONTH
from mensario.sources.catalog import data_paths, known

_DIGITS_PATTERN = r"r'\A[0-9]+\z'"
_SKETCH_BITS = 14


def run_acceptance_checks(
    families: DataFrame, rows: DataFrame, entries: DataFrame
) -> DataFrame:
    """Check that each month stores its period as text and matches its manifest entry's counts."""
    flagged_rows = rows.withColumn("stated", cell(PERIOD_COLUMN)).selectExpr(
        "*",
        "NOT concat(stated, '.parquet') <=> substring_index(file_path, '/', -1) AS bad",
    )
    shapes = get_monthly_shapes(
        families,
        flagged_rows,
        expr("count_if(bad) AS bad_period_rows"),
        expr(f"any(bad AND stated RLIKE {_DIGITS_PATTERN}) AS ordinal"),
    )
    period_check = f"""CASE WHEN NOT array_contains(names, '{PERIOD_COLUMN}') THEN 'missing'
                            WHEN bad_period_rows = 0 THEN 'ok'
                            WHEN ordinal THEN 'ordinal'
                            ELSE 'wrong' END"""
    count_check = """CASE WHEN entry IS NULL THEN 'no_entry'
                          WHEN entry.{0} IS NULL THEN 'unknown'
                          WHEN entry.{0} = {0} THEN 'ok'
                          ELSE 'differs' END"""
    expected_counts = entries.selectExpr(
        "entry_key", "struct(row_count, column_count) AS entry"
    )
    return (
        shapes.join(expected_counts, "entry_key", "left")
        .selectExpr(
            *MONTH,
            "row_count",
            "column_count",
            "bad_period_rows",
            f"{period_check} AS period_check",
            f"{count_check.format('row_count')} AS rows_check",
            f"{count_check.format('column_count')} AS columns_check",
        )
        .selectExpr(
            "*",
            "period_check = 'ok' AND rows_check IN ('ok', 'unknown')"
            " AND columns_check IN ('ok', 'unknown') AS accepted",
        )
    )


def profile_columns(families: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, length range and mode per month and column."""
    profiles = (
        _explode_cells(rows, "file_path")
        .groupBy("file_path", "column_name", "value")
        .agg(expr("count(*) AS times"))
        .groupBy("file_path", "column_name")
        .agg(
            expr("sum(times) AS row_count"),
            expr("sum(nvl2(value, 0, times)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("min(length(value)) AS min_length"),
            expr("max(length(value)) AS max_length"),
            expr("min(nvl2(value, struct(-times, value), NULL)).value AS top_value"),
            expr("max(nvl2(value, times, 0)) AS top_count"),
        )
    )
    return data_paths(profiles, families).select(*MONTH, *profiles.columns[1:])


def find_lost_leading_zeros(families: DataFrame, rows: DataFrame) -> DataFrame:
    """Find months in which type inference stripped the leading zeros from a code column.

    A code column has zero-padded digits in at least one month of its family, and its width is the
    most frequent length of those values. A month is flagged if none of its numeric values are
    padded and some are shorter than that width.
    """
    length_counts = (
        _explode_cells(rows, "file_path")
        .filter(f"value RLIKE {_DIGITS_PATTERN}")
        .groupBy(
            "file_path",
            "column_name",
            expr("octet_length(value) AS digits"),
            expr("startswith(value, '0') AND value <> '0' AS padded"),
        )
        .agg(expr("count(*) AS times"))
        .transform(data_paths, families)
    )
    join_keys = ["family_key", "column_name"]
    code_widths = (
        length_counts.groupBy(*join_keys, "digits")
        .agg(expr("sum(if(padded, times, 0)) AS padded_times"))
        .filter("padded_times > 0")
        .groupBy(join_keys)
        .agg(expr("max(struct(padded_times, digits)).digits AS code_width"))
    )
    return (
        length_counts.join(code_widths, join_keys)
        .groupBy(*MONTH, "column_name", "code_width")
        .agg(
            expr("sum(times) AS digit_values"),
            expr("sum(if(digits < code_width, times, 0)) AS short_values"),
            expr("any(padded) AS padded"),
        )
        .filter("short_values > 0 AND NOT padded")
        .drop("padded")
    )


def estimate_distinct_counts(families: DataFrame, rows: DataFrame) -> DataFrame:
    """Estimate each column's distinct count per family and across all families (keyed as '*').

    The rows are scanned once: the overall estimates merge the per-family HyperLogLog sketches.
    """
    # Hash the values first because sketches ignore empty strings.
    sketch_sql = f"hll_sketch_agg(nvl2(value, xxhash64(value), NULL), {_SKETCH_BITS})"
    return (
        _explode_cells(
            rows.withColumn("family_key", key_family(path_key("file_path"))),
            "family_key",
        )
        .groupBy("family_key", "column_name")
        .agg(expr("count(value) AS filled"), expr(f"{sketch_sql} AS sketch"))
        .transform(known, families)
        .withColumn("family_key", expr("explode(array(family_key, '*'))"))
        .groupBy("family_key", "column_name")
        .agg(
            expr("sum(filled) AS filled_values"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_distinct"),
        )
    )


def _explode_cells(rows: DataFrame, *id_cols: str) -> DataFrame:
    return rows.selectExpr(*id_cols, "inline(cells) AS (column_name, value)")
