"""Queries over the manifest and the repository file listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from mensario.audits import manifest as audits
from mensario.conventions import CARD_FILE, MANIFEST_FILE
from mensario.functions.keys import parse_entry_key
from mensario.jobs.mirror import Mirror
from mensario.jobs.reconcile import find_orphans, reconcile
from mensario.jobs.repair import upsert_manifest_entries, rewrite_adopted
from mensario.operators.ordering import with_running_totals
from mensario.schemas import ENTRY_FIELDS, MONTH
from mensario.sources.tables import Tables
from mensario.storage.card import build_dataset_index, write_card
from mensario.storage.manifest_file import entry_json, write_manifest
from mensario.storage.repository import Repository
from mensario.storage.scratch import new_scratch_folder, qualify_location, stage


def manifest_json_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the canonical ``manifest.json`` into ``target``; gives each entry's place and text."""
    entries = Tables(spark, folder).entries
    target = qualify_location(spark, target or new_scratch_folder(spark, "export"))
    write_manifest(entries, f"{target}/{MANIFEST_FILE}")
    serialized = entries.select("entry_key", entry_json().alias("entry_json"))
    numbered = with_running_totals(serialized, {"entry_no": "1"}, ["entry_key"])
    return numbered.select("entry_key", "entry_no", "entry_json")


def manifest_upsert_from_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert intact builds into a new manifest version and return it with each entry's action."""
    tables = Tables(spark, folder)
    repository = Repository(
        spark, new_scratch_folder(spark, "repository"), entries=tables.entries
    )
    return upsert_manifest_entries(repository, tables.builds)


def dataset_card(
    spark: SparkSession, folder: str, target: str | None = None, update: bool = False
) -> DataFrame:
    """Write the dataset card to ``target`` if missing or ``update`` is set; return its configs."""
    tables = Tables(spark, folder)
    target = qualify_location(spark, target or new_scratch_folder(spark, "card"))
    index = build_dataset_index(tables.families, tables.entries)
    write_card(index, f"{target}/{CARD_FILE}", update=update)
    numbered = with_running_totals(index, {"config_no": "1"}, ["family_key"])
    return numbered.select("family_key", "config_no", *index.columns[1:])


def orphan_warning(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` published files with no manifest entry and a count of the rest."""
    tables = Tables(spark, folder)
    orphans = find_orphans(tables.families, tables.read("repo_files"), tables.entries)
    orphans = stage(orphans.select("file_path", *MONTH), "orphans")
    orphan_count = orphans.count()
    first_orphans = orphans.orderBy("file_path").limit(limit)
    return (
        first_orphans.agg(expr("sort_array(collect_list(struct(*))) AS first"))
        .selectExpr("posexplode(first) AS (position, orphan)")
        .selectExpr(
            "orphan.file_path",
            "position + 1 AS orphan_no",
            "orphan.family_key",
            "orphan.period",
            f"{orphan_count}L AS total_orphans",
            f"{max(orphan_count - limit, 0)}L AS not_shown",
        )
    )


def reconcile_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Report which orphan files could be adopted into the manifest and which need a download."""
    _, orphans = _reconcile(Tables(spark, folder), push=False)
    return orphans.select(
        "file_path", *MONTH, "size_bytes", "outcome", "digest_origin", "source_sha256"
    )


def reconcile_adopt(spark: SparkSession, folder: str) -> DataFrame:
    """Adopt orphan files and return the updated manifest."""
    repository, orphans = _reconcile(Tables(spark, folder), push=True)
    digest_origins = orphans.select("entry_key", "digest_origin")
    return repository.entries.select("entry_key", *ENTRY_FIELDS).join(
        digest_origins, "entry_key", "left"
    )


def rewrite_adopted_months(spark: SparkSession, folder: str) -> DataFrame:
    """Reconvert and republish the adopted months, and return their updated entries."""
    mirror = Mirror.from_tables(Tables(spark, folder), builds=False)
    fields = ("source_sha256", "row_count", "column_count", "adopted")
    return mirror.repository.with_entry_fields(rewrite_adopted(mirror), fields)


def manifest_column_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each entry's column count with the previous known count in its family."""
    entries = Tables(spark, folder).entries
    months = entries.withColumns(parse_entry_key()).select(
        "entry_key", *MONTH, "column_count"
    )
    return audits.with_column_change(months, entries)


def repo_manifest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphans, missing files, size mismatches and unrecognized files in the repository."""
    tables = Tables(spark, folder)
    files = tables.read("repo_files")
    return audits.compare_listing_with_manifest(tables.families, files, tables.entries)


def provenance_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find delisted, moved or changed published months using only the catalog and registry."""
    tables = Tables(spark, folder)
    registry = tables.read("digest_registry")
    return audits.detect_source_drift(tables.catalog.months, registry, tables.entries)


def recipe_migration_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the backfill a new recipe requires, including months whose source is missing."""
    tables = Tables(spark, folder)
    return audits.summarize_rewrite_backlog(tables.located, tables.entries)


def family_rollout_status(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the listed, cached, built, published and pending months of each family."""
    tables = Tables(spark, folder)
    located = tables.sources.locate(tables.catalog.months, download=False)
    files = tables.read("repo_files")
    return audits.summarize_publish_progress(
        tables.families, located, tables.builds, tables.entries, files
    )


def published_storage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up published months, rows and bytes by family and year, by family, and overall."""
    return audits.compute_storage_totals(Tables(spark, folder).entries)


def _reconcile(tables: Tables, *, push: bool) -> tuple[Repository, DataFrame]:
    mirror = Mirror.from_tables(tables, builds=False, listing=True)
    repository = mirror.repository
    orphans = find_orphans(
        tables.families, repository.files_at_start, repository.entries
    )
    reconciled = reconcile(mirror, orphans, push=push)
    repository.write_manifest()
    return repository, reconciled
