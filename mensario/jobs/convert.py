"""Convert months to all-string Parquet, preserving every row, column and leading zero."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from mensario.conventions import RECIPE
from mensario.functions.keys import is_safe_key
from mensario.operators.records import Inspection, inspect_sources
from mensario.schemas import MONTH
from mensario.sources.store import SourceStore
from mensario.storage.month_files import write_months
from mensario.storage.scratch import new_scratch_folder, save_table, temporary_scratch


def convert_months(
    inspection: Inspection,
    months: DataFrame,
    root: str,
    result_folder: str | None = None,
) -> DataFrame:
    """Write Parquet files under ``root`` for the ``months`` whose ``file_id`` was inspected.

    Returns those months with their source's ``member_name`` and ``column_names``, and either a
    ``failure`` reason or the output's counts and location. Files are validated before anything
    is written, so a rejected month leaves no output and does not block the others. A month
    also fails if its file size differs from the ``size_bytes`` recorded when it was hashed, or if
    the written row count differs from the validated record count.
    """
    written = write_months(inspection, months, root)
    expected_size = "size_bytes" if "size_bytes" in months.columns else "NULL"
    failure_sql = f"""CASE WHEN {expected_size} <> coalesce(source_bytes, 0) THEN 'changed_while_read'
                       WHEN obstacle IS NOT NULL THEN obstacle
                       WHEN NOT storable THEN 'impossible_path'
                       WHEN NOT row_count <=> data_records THEN 'changed_while_read' END"""
    converted = (
        months.join(inspection.files, "file_id")
        .join(written, "entry_key", "left")
        .withColumn("storable", is_safe_key("entry_key"))
        .selectExpr(
            *months.drop("entry_key").columns,
            *written.columns,
            "member_name",
            "column_names",
            "header_fields + 1 AS column_count",
            f"{failure_sql} AS failure",
        )
    )
    return save_table(
        converted, result_folder or new_scratch_folder(months.sparkSession, "converted")
    )


def build_months(sources: SourceStore, months: DataFrame, root: str) -> DataFrame:
    """Convert the planned ``months``; result rows without a ``failure`` are their build records."""
    build_records = months.selectExpr(
        *MONTH,
        "entry_key",
        "file_path",
        "file_id",
        "size_bytes",
        "source_sha256",
        "url AS source_url",
        "resource_id",
        f"'{RECIPE}' AS conversion",
        f"'{datetime.now(UTC).isoformat(timespec='seconds')}' AS built_at",
    )
    result_folder = new_scratch_folder(months.sparkSession, "built")
    # Staged lines and part files are as large as the data, so delete them right after the write.
    with temporary_scratch(months.sparkSession):
        return convert_months(
            inspect_sources(sources, months), build_records, root, result_folder
        )
