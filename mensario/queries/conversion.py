"""Convert sources to Parquet with string columns. Results are read back from the written output."""

from pyspark.sql import DataFrame, SparkSession

from mensario.audits.fidelity import compare_with_sources
from mensario.conventions import PERIOD_COLUMN
from mensario.jobs.convert import convert_months
from mensario.jobs.findings import report_findings
from mensario.jobs.mirror import Mirror
from mensario.jobs.publish import run
from mensario.operators.records import inspect_sources
from mensario.plans.options import RunOptions
from mensario.schemas import MONTH
from mensario.sources.tables import Tables
from mensario.storage.month_files import read_rows
from mensario.storage.scratch import new_scratch_folder, stage


def convert_cached_months(spark: SparkSession, folder: str) -> DataFrame:
    """Build every cached month in sample mode, without accessing the repository."""
    mirror = Mirror.from_tables(Tables(spark, folder), manifest=False)
    months = run(mirror, RunOptions(sample=True)).months
    build_records = mirror.builds.records.selectExpr("entry_key", "struct(*) AS record")
    return months.join(build_records, "entry_key", "left").selectExpr(
        *MONTH,
        "outcome",
        "reason",
        "failure",
        *(
            f"if(outcome IN ('reused', 'converted'), record.{name}, NULL) AS {name}"
            for name in ("source_sha256", "row_count", "column_count")
        ),
    )


def convert_text_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Convert delimited text sources of any size and encoding."""
    return _convert_sources_of_kind(Tables(spark, folder), "text")


def convert_zipped_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the first CSV member of each ZIP source."""
    return _convert_sources_of_kind(Tables(spark, folder), "zip", "member_name")


def convert_spreadsheets(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the first sheet of each XLSX source, skipping leading title rows."""
    return _convert_sources_of_kind(Tables(spark, folder), "xlsx", "column_names")


def conversion_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every readable month, read it back, and compare each column with its source."""
    tables = Tables(spark, folder)
    root = new_scratch_folder(spark, "converted")
    months = _months_with_source(tables)
    inspection = inspect_sources(tables.sources, months)
    return compare_with_sources(
        inspection, convert_months(inspection, months, root), root
    )


def _months_with_source(tables: Tables) -> DataFrame:
    located = tables.located.filter("file_id IS NOT NULL")
    return stage(located.select("file_id", "entry_key", *MONTH), "months")


def _convert_sources_of_kind(tables: Tables, kind: str, *extra_cols: str) -> DataFrame:
    root = new_scratch_folder(tables.spark, "converted")
    months = _months_with_source(tables)
    converted = convert_months(
        inspect_sources(tables.sources, months, [kind]), months, root
    )
    failures = converted.filter("failure IS NOT NULL").select("entry_key", "failure")
    report_findings(failures, "refused months")
    return read_rows(
        converted.filter("failure IS NULL"), root, "family_key", *extra_cols
    ).selectExpr(
        "family_key",
        f"row_values[0] AS {PERIOD_COLUMN}",
        "record_no",
        *extra_cols,
        "slice(row_values, 2, size(row_values)) AS field_values",
    )
