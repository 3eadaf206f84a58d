"""Audits and summaries of published data, using only the manifest and listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring

from mensario.conventions import RECIPE
from mensario.functions.keys import (
    key_family,
    key_path,
    key_period,
    parse_entry_key,
    path_key,
)
from mensario.operators.joins import join_previous_month
from mensario.schemas import MONTH
from mensario.storage.registry import get_valid_digests


def with_column_change(months: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``change``, comparing ``column_count`` with the latest earlier entry that has a count.

    Source schemas do evolve, but a count that falls to half or less (a 'drop') more often
    indicates a wrong header or separator.
    """
    history = entries.withColumns(parse_entry_key())
    return join_previous_month(months, history, "column_count").selectExpr(
        *months.columns,
        "previous.period AS previous_period",
        "previous.column_count AS previous_columns",
        """CASE WHEN column_count IS NULL THEN 'unknown'
                WHEN previous IS NULL THEN 'first'
                WHEN column_count = previous.column_count THEN 'same'
                WHEN 2L * column_count <= previous.column_count THEN 'drop'
                ELSE 'changed' END AS change""",
    )


def with_column_notes(months: DataFrame, entries: DataFrame) -> DataFrame:
    """Add an operator-facing ``note`` where the column count changed, without failing the month."""
    return with_column_change(months, entries).selectExpr(
        "* EXCEPT (change)",
        """CASE change
               WHEN 'drop' THEN format_string(
                   'queda de %d para %d colunas; confira antes de publicar',
                   previous_columns, column_count)
               WHEN 'changed' THEN format_string(
                   '%d colunas no mes anterior publicado, %d agora',
                   previous_columns, column_count)
           END AS note""",
    )


def compare_listing_with_manifest(
    families: DataFrame, files: DataFrame, entries: DataFrame
) -> DataFrame:
    """Reconcile the repository's file listing with its manifest entries in both directions."""
    manifest_files = entries.select(
        key_path("entry_key").alias("file_path"), "entry_key", "parquet_bytes"
    )
    return (
        files.join(manifest_files, "file_path", "full")
        .withColumns(parse_entry_key(path_key("file_path")))
        .join(families.selectExpr("family_key", "true AS known"), "family_key", "left")
        .selectExpr(
            "file_path",
            *(f"if(known, {name}, NULL) AS {name}" for name in MONTH),
            "size_bytes AS listed_bytes",
            "parquet_bytes AS recorded_bytes",
            """CASE WHEN known IS NULL THEN 'foreign'
                    WHEN size_bytes IS NULL THEN 'missing_file'
                    WHEN entry_key IS NULL THEN 'orphan'
                    WHEN parquet_bytes IS NULL THEN 'size_unknown'
                    WHEN parquet_bytes <> size_bytes THEN 'size_differs'
                    ELSE 'ok' END AS state""",
        )
    )


def detect_source_drift(
    months: DataFrame, registry: DataFrame, entries: DataFrame
) -> DataFrame:
    """Detect whether each entry's source moved or changed, without reading any source files."""
    current_sources = months.join(
        get_valid_digests(registry), "cache_name", "left"
    ).selectExpr("entry_key", "struct(resource_id, url, registered_sha256) AS origin")
    return (
        entries.join(current_sources, "entry_key", "left")
        .selectExpr(
            "entry_key",
            "origin IS NOT NULL AS listed",
            "resource_id <> origin.resource_id AS resource_changed",
            "source_url <> origin.url AS url_changed",
            "source_sha256 <> origin.registered_sha256 AS digest_changed",
        )
        .selectExpr(
            "*",
            """CASE WHEN NOT listed THEN 'delisted'
                    WHEN digest_changed THEN 'changed'
                    WHEN resource_changed OR url_changed THEN 'moved'
                    WHEN digest_changed IS NULL THEN 'unverified'
                    ELSE 'same' END AS verdict""",
        )
    )


def summarize_rewrite_backlog(
    resolved_months: DataFrame, entries: DataFrame
) -> DataFrame:
    """Summarize rewrite volume and source availability per family and conversion recipe."""
    return (
        entries.join(
            resolved_months.select("entry_key", "cached", "file_id"),
            "entry_key",
            "left",
        )
        .groupBy(key_family("entry_key").alias("family_key"), "conversion")
        .agg(
            F.expr(f"conversion <> '{RECIPE}' AS stale"),
            F.expr("count(*) AS entries"),
            F.expr("count_if(cached) AS cached"),
            F.expr("count_if(NOT cached AND file_id IS NOT NULL) AS to_download"),
            F.expr("count_if(file_id IS NULL) AS unavailable"),
            F.expr("coalesce(sum(row_count), 0) AS known_rows"),
            F.expr("coalesce(sum(parquet_bytes), 0) AS known_bytes"),
        )
    )


def summarize_publish_progress(
    families: DataFrame,
    resolved_months: DataFrame,
    builds: DataFrame,
    entries: DataFrame,
    files: DataFrame,
) -> DataFrame:
    """Summarize each family's listed, cached, built, published and pending months."""
    totals = (
        resolved_months.join(builds.select("entry_key", "intact"), "entry_key", "left")
        .join(entries.selectExpr("entry_key", "true AS entered"), "entry_key", "left")
        .join(files.selectExpr("file_path", "true AS stored"), "file_path", "left")
        .selectExpr("*", "coalesce(entered AND stored, false) AS done")
        .groupBy("family_key")
        .agg(
            F.expr("count(*) AS listed"),
            F.expr("count_if(cached) AS cached"),
            F.expr("count_if(intact) AS built"),
            F.expr("count_if(done) AS published"),
            F.expr(
                "sort_array(collect_list(if(done, NULL, period))) AS pending_periods"
            ),
            F.expr("max(period) AS latest_listed"),
            F.expr("max(if(done, period, NULL)) AS latest_published"),
        )
    )
    return (
        families.select("family_key")
        .join(totals, "family_key", "left")
        .fillna(0)
        .withColumn("pending_periods", F.expr("coalesce(pending_periods, array())"))
        .selectExpr("*", "listed > 0 AND listed = published AS complete")
    )


def compute_storage_totals(entries: DataFrame) -> DataFrame:
    """Aggregate published months, rows and bytes by family and year, by family, and overall.

    Family and overall totals are rolled up from the yearly aggregates. The overall row is
    returned even when there are no entries.
    """
    metrics = {
        "entries": ("count(*)", "sum"),
        "adopted_entries": ("count_if(adopted)", "sum"),
        "uncounted_entries": ("count_if(row_count IS NULL)", "sum"),
        "known_rows": ("sum(row_count)", "sum"),
        "known_bytes": ("sum(parquet_bytes)", "sum"),
        "largest_bytes": ("max(parquet_bytes)", "max"),
    }
    per_year = entries.groupBy(
        lit("year").alias("scope"),
        key_family("entry_key").alias("family_key"),
        substring(key_period("entry_key"), 1, 4).alias("period_year"),
    ).agg(*(F.expr(f"{expr} AS {name}") for name, (expr, _) in metrics.items()))
    rollup_exprs = [
        F.expr(f"{rollup_func}({name})") for name, (_, rollup_func) in metrics.items()
    ]
    per_family = per_year.groupBy(lit("family"), "family_key", lit("*")).agg(
        *rollup_exprs
    )
    total = per_year.select(lit("total"), lit("*"), lit("*"), *rollup_exprs)
    sum_columns = [
        name for name, (_, rollup_func) in metrics.items() if rollup_func == "sum"
    ]
    return per_year.union(per_family).union(total).fillna(0, sum_columns)
