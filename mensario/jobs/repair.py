"""Manifest repair jobs: verify adopted months, backfill counts and upsert completed builds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from mensario.jobs.mirror import Mirror
from mensario.jobs.publish import execute_publish
from mensario.plans.options import RunOptions
from mensario.schemas import ENTRY_FIELDS
from mensario.storage.repository import Repository
from mensario.storage.scratch import stage


def rewrite_adopted(mirror: Mirror) -> DataFrame:
    """Reconvert and republish every adopted month to populate its counts and verify its digest.

    Returns the previously adopted entries with their ``outcome`` and a ``was_stale`` flag for
    the old digest. The flag is null when there is no source to compare against.
    """
    repository = mirror.repository
    adopted = repository.entries.filter("adopted").selectExpr(
        "entry_key", "source_sha256 AS old"
    )
    months = mirror.catalog.months.join(adopted, "entry_key", "left_semi")
    outcomes = execute_publish(mirror, months, RunOptions(push=True, force=True))
    repository.write_manifest()
    return adopted.join(outcomes, "entry_key", "left").selectExpr(
        "entry_key",
        """CASE WHEN outcome IS NULL THEN 'no_resource'
                WHEN file_id IS NULL THEN 'no_source'
                WHEN outcome = 'failed' THEN 'refused'
                ELSE 'rewritten' END AS outcome""",
        "old <> source_sha256 AS was_stale",
    )


def backfill_counts(repository: Repository, file_stats: DataFrame) -> DataFrame:
    """Backfill missing ``row_count`` and ``column_count`` values from published file statistics.

    Existing counts are never overwritten. ``adopted`` is preserved, as the source is still
    unverified. Returns the entries that lacked a count, with ``outcome`` 'filled' or 'not_held'.
    """
    counts = file_stats.selectExpr(
        "entry_key", "struct(row_count, column_count) AS held"
    )
    outcomes = (
        repository.entries.filter("row_count IS NULL OR column_count IS NULL")
        .join(counts, "entry_key", "left")
        .withColumns(
            {
                "row_count": coalesce("row_count", "held.row_count"),
                "column_count": coalesce("column_count", "held.column_count"),
                "outcome": expr("nvl2(held, 'filled', 'not_held')"),
            }
        )
    )
    outcomes = stage(outcomes, "counted")
    backfilled = outcomes.filter("outcome = 'filled'")
    if not backfilled.isEmpty():
        repository.record(backfilled)
        repository.write_manifest()
    return outcomes.select("entry_key", "outcome")


def upsert_manifest_entries(repository: Repository, builds: DataFrame) -> DataFrame:
    """Upsert an entry for each intact build, fully replacing any entry with the same key.

    Returns the updated manifest with an ``action`` per entry: 'inserted', 'updated',
    'unchanged', or 'kept' if it has no intact build.
    """
    entry_struct = f"struct({', '.join(ENTRY_FIELDS)})"
    old_entries = repository.entries.selectExpr("entry_key", f"{entry_struct} AS old")
    new_entries = builds.filter("intact").withColumn("adopted", lit(False))
    repository.record(new_entries)
    return (
        repository.entries.join(old_entries, "entry_key", "left")
        .join(new_entries.select("entry_key", "intact"), "entry_key", "left")
        .selectExpr(
            "entry_key",
            *ENTRY_FIELDS,
            f"""CASE WHEN intact IS NULL THEN 'kept'
                     WHEN old IS NULL THEN 'inserted'
                     WHEN old <=> {entry_struct} THEN 'unchanged'
                     ELSE 'updated' END AS action""",
        )
    )
