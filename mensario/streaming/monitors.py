"""Streaming queries that monitor sources, manifests and listings without modifying a mirror."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from mensario.audits.documents import validate_saved_manifests
from mensario.functions.delimited import (
    ZIP_SIGNATURE,
    is_invalid_cp1252,
    is_invalid_utf8,
    choose_encoding,
)
from mensario.functions.periods import month_index
from mensario.operators.execution import create_empty_df
from mensario.operators.joins import join_salted
from mensario.schemas import MONTH
from mensario.sources.catalog import Catalog, known
from mensario.storage.scratch import qualify_location, stage
from mensario.storage.versions import VersionedTable
from mensario.streaming.results import Follower, follow


def monitor_encodings(
    lines: DataFrame, folder: str, interval: str | None = None
) -> Follower:
    """Track each file's progress and detected encoding, which may change as more lines arrive."""
    is_zip = expr(f"min_by(startswith(raw_bytes, {ZIP_SIGNATURE}), line_no)")
    encoding = choose_encoding(
        F.max(is_invalid_utf8("raw_bytes")), F.max(is_invalid_cp1252("raw_bytes"))
    )
    progress_df = lines.groupBy("file_id").agg(
        expr("count(*) AS line_count"),
        expr("sum(length(raw_bytes)) AS size_bytes"),
        expr("max(line_no) AS last_line_no"),
        is_zip.alias("packed"),
        when(~is_zip, encoding).alias("encoding"),
    )
    return follow(progress_df, folder, "file_id", interval)


def monitor_manifests(
    documents: DataFrame, folder: str, interval: str | None = None
) -> Follower:
    """Track each mirror's latest valid manifest, setting ``blocked`` while a newer one is corrupt."""
    version_expr = "struct(saved_at, document_id, entry_count)"
    mirror_status_df = (
        validate_saved_manifests(documents)
        .groupBy("store_name")
        .agg(
            expr("count(*) AS versions"),
            expr("count_if(entry_count IS NULL) AS refused_versions"),
            expr(f"max(nvl2(entry_count, {version_expr}, NULL)) AS trusted"),
            expr(f"max({version_expr}) AS newest"),
        )
        .selectExpr(
            "store_name",
            "versions",
            "refused_versions",
            "trusted.document_id AS trusted_document_id",
            "trusted.entry_count",
            "newest.entry_count IS NULL AS blocked",
        )
    )
    return follow(mirror_status_df, folder, "store_name", interval)


def monitor_late_listings(
    catalog: Catalog, folder: str, interval: str | None = None
) -> Follower:
    """Track resources in a streaming catalog that were listed after a later month of their family.

    A new row can mark much older rows as late, so all listings are persisted and the families in
    each micro-batch are re-evaluated. Once a resource is late, it stays late.
    """
    listings = catalog.claims.select("resource_id", *MONTH, "listed_at")
    spark = listings.sparkSession
    empty_df = create_empty_df(spark, listings.schema)
    listings_table = VersionedTable(
        f"{qualify_location(spark, folder)}/listings", "resource_id", empty_df
    )

    def process_batch(batch_df: DataFrame, _: int) -> DataFrame:
        listings_table.upsert(batch_df.distinct())
        batch_families_df = stage(
            known(batch_df.select("family_key").distinct(), catalog.families), "touched"
        )
        return find_late_listings(
            known(listings_table.read(), batch_families_df), batch_families_df
        )

    schema = find_late_listings(empty_df, empty_df).schema
    return follow(
        listings, folder, "resource_id", interval, handle=process_batch, schema=schema
    )


def find_late_listings(listings: DataFrame, families: DataFrame) -> DataFrame:
    """Return resources in ``families`` listed strictly after a later period of the same family.

    Each family's history is aggregated to the first listing time per period. Its size is bounded
    by the number of calendar months, so no task has to sort all of a family's listings.
    """
    history_df = (
        listings.groupBy(MONTH)
        .agg(expr("min(listed_at) AS first_listed"))
        .groupBy("family_key")
        .agg(expr("collect_list(struct(period, first_listed)) AS history"))
        .transform(known, families)
    )
    max_listed_period_expr = (
        "array_max(filter(history, month -> month.first_listed < listed_at).period)"
    )
    return (
        join_salted(listings, history_df, ["family_key"], "resource_id")
        .selectExpr("resource_id", *MONTH, f"{max_listed_period_expr} AS overtaken_by")
        .filter("overtaken_by > period")
        .withColumn(
            "months_behind", month_index("overtaken_by") - month_index("period")
        )
    )
