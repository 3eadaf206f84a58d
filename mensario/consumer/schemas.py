"""Schemas of published months: monthly schemas, merged family schemas and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from mensario.schemas import MONTH
from mensario.sources.catalog import data_paths

FAMILY_PERIOD_WINDOW = "OVER (PARTITION BY family_key ORDER BY period)"


def get_monthly_shapes(
    families: DataFrame, rows: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each month's ``names``, ``row_count``, ``column_count`` and any ``extra_aggs``."""
    shapes = rows.groupBy("file_path", expr("cells.name AS names")).agg(
        expr("count(*) AS row_count"), *extra_aggs
    )
    return data_paths(shapes, families).selectExpr("*", "size(names) AS column_count")


def merge_schemas(families: DataFrame, rows: DataFrame) -> DataFrame:
    """Build each family's data dictionary: all columns across months, numbered by first use."""
    monthly_columns = (
        rows.selectExpr("file_path", "posexplode_outer(cells) AS (position, cell)")
        .groupBy("file_path", "position", expr("cell.name AS column_name"))
        .agg(expr("count(cell.value) AS filled"))
    )
    family_partition = "PARTITION BY family_key"
    return (
        data_paths(monthly_columns, families)
        .groupBy("family_key", "column_name")
        .agg(
            expr("min(struct(period, position)) AS first"),
            expr("max(period) AS last_period"),
            expr("count(*) AS months_present"),
            expr("count_if(coalesce(position, 0) = 0) AS months_led"),
            expr("sum(filled) AS filled_values"),
        )
        .selectExpr(
            "family_key",
            "column_name",
            f"int(count(column_name) OVER ({family_partition} ORDER BY first)) AS column_no",
            "first.period AS first_period",
            "last_period",
            "months_present",
            f"months_present = sum(months_led) OVER ({family_partition}) AS in_all_months",
            "filled_values",
        )
        .filter("column_name IS NOT NULL")
    )


def detect_schema_changes(families: DataFrame, rows: DataFrame) -> DataFrame:
    """Report columns added, removed or reordered since the family's previous published month."""
    return (
        get_monthly_shapes(families, rows)
        .selectExpr(
            "*", f"lag(struct(period, names)) {FAMILY_PERIOD_WINDOW} AS previous"
        )
        .filter("names <> previous.names")
        .selectExpr(
            *MONTH,
            "previous.period AS previous_period",
            "column_count",
            "size(previous.names) AS previous_columns",
            "sort_array(array_except(names, previous.names)) AS added_columns",
            "sort_array(array_except(previous.names, names)) AS removed_columns",
            "array_intersect(names, previous.names) <> array_intersect(previous.names, names)"
            " AS reordered",
        )
    )
