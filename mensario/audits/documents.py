"""Bulk audits of saved manifests and build indexes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from mensario.conventions import BUILD_INDEX_FILE, MANIFEST_FILE
from mensario.operators.ordering import with_running_totals
from mensario.schemas import ENTRY_FIELDS
from mensario.sources.state import (
    normalize_entries,
    explode_entries,
    validate_manifests,
    parse_documents,
)
from mensario.storage.scratch import stage


def validate_saved_manifests(documents: DataFrame) -> DataFrame:
    """Validate the manifests among the saved documents. Also supports streaming DataFrames."""
    return validate_manifests(documents.filter(col("file_name") == MANIFEST_FILE))


def parse_build_indexes(documents: DataFrame) -> DataFrame:
    """Parse each saved build index permissively and summarize its records.

    An index that is not ``usable`` is treated as empty. Records without a source digest are
    skipped and counted in ``dropped``.
    """
    schema = "struct<source_sha256: string, rows: bigint, parquet_bytes: bigint, built_at: string>"
    valid_records = f"""map_filter(
        transform_values(coalesce(entries, map()), (key, entry) -> try_cast(entry AS {schema})),
        (key, record) -> record.source_sha256 IS NOT NULL)"""
    return (
        parse_documents(documents.filter(col("file_name") == BUILD_INDEX_FILE))
        .withColumn("records", expr(valid_records))
        .selectExpr(
            "document_id",
            "entries IS NOT NULL AS usable",
            "sort_array(map_keys(records)) AS record_keys",
            "bigint(nvl2(entries, size(entries) - size(records), 0)) AS dropped",
            *(
                f"aggregate(map_values(records), 0L, (sum, r) -> sum + coalesce(r.{field}, 0))"
                f" AS {alias}"
                for alias, field in (
                    ("total_rows", "rows"),
                    ("total_bytes", "parquet_bytes"),
                )
            ),
            "array_max(transform(map_values(records), r -> coalesce(r.built_at, '')))"
            " AS last_built_at",
        )
    )


def diff_manifest_versions(documents: DataFrame) -> DataFrame:
    """Return the entries that changed between consecutive valid versions of a mirror's manifest."""
    manifests = validate_saved_manifests(documents).select(
        "document_id", "store_name", "saved_at", "verdict", "entries"
    )
    valid_manifests = stage(manifests, "manifests").filter("verdict = 'ok'")
    versions = with_running_totals(
        valid_manifests.select("store_name", "saved_at", "document_id"),
        {"version_no": "1"},
        ["saved_at", "document_id"],
        ["store_name"],
    )
    previous_versions = versions.selectExpr(
        "store_name",
        "version_no + 1 AS version_no",
        "document_id AS previous_document_id",
    )
    pairs = versions.join(previous_versions, ["store_name", "version_no"], "left")
    pairs = stage(
        pairs.select("document_id", "store_name", "previous_document_id"), "versions"
    )

    entries = normalize_entries(
        explode_entries(valid_manifests, "document_id")
    ).selectExpr(
        "document_id AS held_by",
        "entry_key",
        f"struct({', '.join(ENTRY_FIELDS)}) AS entry",
    )
    diff_sides = pairs.selectExpr(
        "*",
        "explode(map('new', document_id, 'old', previous_document_id)) AS (side, held_by)",
    )
    change_type = """CASE WHEN old IS NULL THEN 'added'
                     WHEN new IS NULL THEN 'removed'
                     WHEN old.source_sha256 <> new.source_sha256 THEN 'source_changed'
                     WHEN old.conversion <> new.conversion THEN 'recipe_changed'
                     ELSE 'details_changed' END AS change"""
    keys = ("document_id", "entry_key", "store_name", "previous_document_id")
    return (
        entries.join(diff_sides, "held_by")
        .groupBy(*keys)
        .agg(
            *(
                expr(f"max(if(side = '{s}', entry, NULL)) AS {s}")
                for s in ("old", "new")
            )
        )
        .filter("NOT old <=> new")
        .selectExpr(
            *keys,
            change_type,
            "old.source_sha256 AS old_sha256",
            "new.source_sha256 AS new_sha256",
        )
    )
