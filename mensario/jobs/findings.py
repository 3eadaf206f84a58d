"""Report rows that need operator attention while keeping log output bounded."""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from mensario.settings import REPORT_FOLDER
from mensario.storage.scratch import qualify_location, save_table, get_checkpoint_folder

log = logging.getLogger(__name__)

_MAX_LOGGED_FINDINGS = 10


def get_timestamped_folder(parent: str, label: str) -> str:
    """Return a unique path under ``parent`` whose name sorts chronologically."""
    return f"{parent}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{label}-{uuid.uuid4().hex[:8]}"


def report_findings(findings: DataFrame, title: str) -> None:
    """Save all findings as a Parquet table, and log its path with the first few rows.

    The table is written to the session's report folder, which is excluded from scratch cleanup.
    """
    spark = findings.sparkSession
    report_root = (
        spark.conf.get(REPORT_FOLDER, None)
        or f"{get_checkpoint_folder(spark)}/mensario-reports"
    )
    folder = get_timestamped_folder(
        qualify_location(spark, report_root), title.replace(" ", "-")
    )
    log_findings(save_table(findings, folder), f"{title} (all are in {folder})")


def log_findings(findings: DataFrame, title: str) -> int:
    """Log the first few findings, sorted by the first column, and return the total count."""
    first_rows = findings.orderBy(findings.columns[0]).take(_MAX_LOGGED_FINDINGS)
    total = (
        findings.count() if len(first_rows) == _MAX_LOGGED_FINDINGS else len(first_rows)
    )
    lines = [" ".join(map(str, row)) for row in first_rows]
    if total > _MAX_LOGGED_FINDINGS:
        lines.append(f"... and {total - _MAX_LOGGED_FINDINGS} more")
    if lines:
        log.warning("%s:\n  %s", title, "\n  ".join(lines))
    return total
