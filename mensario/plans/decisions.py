"""Rules that decide whether each month is uploaded, and why. Shared by all run modes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mensario.conventions import (
    FORCED,
    NEW,
    NOT_DOWNLOADED,
    RECIPE,
    RECIPE_CHANGED,
    SAMPLED,
    SOURCE_CHANGED,
    UNCHANGED,
)
from mensario.operators.joins import hint_shuffle_join
from mensario.operators.ordering import with_running_totals
from mensario.plans.options import DRY_RUN, PUSH, SAMPLE

PROCESSING_ORDER = ["family_no", "family_key", "period"]
NEEDS_CONVERSION = f"upload AND run_mode <> '{DRY_RUN}' AND (force OR NOT reusable)"

# Whether the source file is available to the run. Only push mode downloads uncached files.
_HAS_FILE = f"(file_id IS NOT NULL AND (cached OR run_mode = '{PUSH}'))"


def compare_with_manifest(months: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``standing``, each month's change status relative to its manifest entry.

    Compares ``source_sha256`` rather than a Parquet digest, as Parquet bytes are not reproducible.
    """
    status_expr = f"""CASE WHEN entry IS NULL THEN '{NEW}'
                        WHEN entry.source_sha256 <> source_sha256 THEN '{SOURCE_CHANGED}'
                        WHEN entry.conversion <> '{RECIPE}' THEN '{RECIPE_CHANGED}'
                        ELSE '{UNCHANGED}' END AS standing"""
    entry_lookup = entries.selectExpr(
        "entry_key", "struct(source_sha256, conversion) AS entry"
    )
    return (
        months.join(hint_shuffle_join(entry_lookup), "entry_key", "left")
        .selectExpr("*", status_expr)
        .drop("entry")
    )


def compare_with_builds(months: DataFrame, builds: DataFrame) -> DataFrame:
    """Left-join each month's intact ``build`` of the same source and flag it as ``reusable``."""
    intact_builds = builds.filter("intact").selectExpr(
        "entry_key", "source_sha256", "struct(*) AS build"
    )
    return months.join(
        hint_shuffle_join(intact_builds), ["entry_key", "source_sha256"], "left"
    ).selectExpr("*", "build IS NOT NULL AS reusable")


def decide_uploads(months: DataFrame) -> DataFrame:
    """Add ``reason`` and ``upload`` to months already compared with the manifest and builds.

    Options are read from the ``run_mode``, ``force`` and ``uses_repository`` columns, so one
    DataFrame can hold many runs. ``reason`` is null when a push or sample run has no source file.
    A dry run can't detect changes in a file it has not downloaded, so it counts it as an upload.
    """
    reason_expr = f"""CASE
        WHEN NOT {_HAS_FILE} THEN if(run_mode = '{DRY_RUN}', '{NOT_DOWNLOADED}', NULL)
        WHEN run_mode = '{SAMPLE}' THEN if(reusable AND NOT force, '{UNCHANGED}', '{SAMPLED}')
        WHEN NOT uses_repository THEN '{NEW}'
        WHEN force AND standing = '{UNCHANGED}' THEN '{FORCED}'
        ELSE standing END"""
    return months.withColumn("reason", expr(reason_expr)).selectExpr(
        "*", f"coalesce(reason <> '{UNCHANGED}', false) AS upload"
    )


def filter_needs_conversion(plan: DataFrame) -> DataFrame:
    """Return the uploads that are forced or have no reusable build, excluding dry runs."""
    return plan.filter(NEEDS_CONVERSION)


def add_running_totals(
    plan: DataFrame, run_key: Sequence[str] = (), **extra_totals: str
) -> DataFrame:
    """Add ``visit_no``, ``uploads_so_far`` and ``extra_totals`` per run, in processing order.

    A run stops before the next month once its cumulative upload count reaches the limit.
    """
    totals = {"visit_no": "1", "uploads_so_far": "int(upload)", **extra_totals}
    return with_running_totals(plan, totals, PROCESSING_ORDER, run_key)
