"""Read months as tables, resolving columns by name because their order and presence vary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, array_position, col, expr, get

from mensario.consumer.schemas import merge_schemas
from mensario.functions.amounts import parse_amount
from mensario.schemas import MONTH
from mensario.sources.catalog import data_paths
from mensario.storage.month_files import read_rows
from mensario.storage.repository import Repository


def published_rows(repository: Repository) -> DataFrame:
    """Read all rows of a repository as ``file_path``, ``row_no`` and ``cells``."""
    months = repository.months.join(repository.shapes(), "entry_key")
    return read_rows(months, repository.root, "file_path", "column_names").selectExpr(
        "file_path",
        "record_no AS row_no",
        "CAST(arrays_zip(column_names, row_values) AS array<struct<name: string, value: string>>)"
        " AS cells",
    )


def cell(name: str) -> Column:
    """Look up a cell value by exact column name; null if the month has no such column."""
    position = array_position("cells.name", name).cast("int")
    return get("cells", position - 1)["value"]


def select_columns(
    families: DataFrame, rows: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Select the named columns across all families, along with the month and ``row_no``."""
    projected = rows.select(
        "file_path", "row_no", array(*map(cell, names)).alias("values")
    )
    columns = (
        get("values", position).alias(name) for position, name in enumerate(names)
    )
    return data_paths(projected, families).select(*MONTH, "row_no", *columns)


def build_family_table(
    families: DataFrame, rows: DataFrame, family_key: str
) -> DataFrame:
    """Combine all months of a family into one table with their merged schema."""
    family_rows = rows.filter(col("file_path").startswith(f"data/{family_key}/"))
    schema = (
        merge_schemas(families, family_rows)
        .orderBy("column_no")
        .select("column_name")
        .collect()
    )
    return select_columns(
        families, family_rows, [column.column_name for column in schema]
    )


def compute_monthly_totals(
    families: DataFrame, rows: DataFrame, code_col: str, amount_col: str
) -> DataFrame:
    """Sum ``amount_col`` exactly by month and ``code_col``, for months that have both columns."""
    totals = (
        rows.filter(
            array_contains("cells.name", code_col)
            & array_contains("cells.name", amount_col)
        )
        .select(
            "file_path", cell(code_col).alias("code"), cell(amount_col).alias("text")
        )
        .fillna({"code": ""})
        .withColumn("amount", parse_amount("text"))
        .groupBy("file_path", "code")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(amount) AS valid_amounts"),
            expr("count(text) - count(amount) AS invalid_amounts"),
            expr("sum(CAST(amount AS decimal(28, 2))) AS total_amount"),
        )
    )
    measures = totals.columns[2:]
    return data_paths(totals, families).select(
        *MONTH, col("code").alias(code_col), *measures
    )
