"""Audits of the build cache."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract

from mensario.conventions import CACHE_WARNING_BYTES, RECIPE
from mensario.functions.keys import key_path
from mensario.schemas import MONTH

_IS_BUILD = "startswith(file_path, 'data/') AND endswith(file_path, '.parquet')"


def check_build_reuse(months_with_digests: DataFrame, builds: DataFrame) -> DataFrame:
    """Check whether each month's cached build can be reused instead of reconverting its source."""
    verdict = f"""CASE WHEN build IS NULL THEN 'no_record'
                       WHEN build.source_sha256 <> source_sha256 THEN 'source_changed'
                       WHEN build.conversion <> '{RECIPE}' THEN 'recipe_changed'
                       WHEN build.size_bytes IS NULL THEN 'file_missing'
                       WHEN NOT build.intact THEN 'size_differs'
                       ELSE 'reusable' END"""
    return (
        months_with_digests.join(
            builds.selectExpr("entry_key", "struct(*) AS build"), "entry_key", "left"
        )
        .withColumn("verdict", F.expr(verdict))
        .selectExpr(
            *MONTH,
            "verdict",
            "if(verdict = 'reusable', build.row_count, 0) AS saved_rows",
            "if(verdict = 'reusable', build.parquet_bytes, 0) AS saved_bytes",
        )
    )


def summarize_cache_usage(files: DataFrame) -> DataFrame:
    """Return the count and size of completed Parquet files, per folder and in total.

    ``warn`` is true where the size reaches ``CACHE_WARNING_BYTES``.
    """
    per_folder = (
        files.filter(_IS_BUILD)
        .groupBy(lit("family").alias("scope"), _extract_folder())
        .agg(F.expr("count(*) AS files"), F.expr("sum(size_bytes) AS total_bytes"))
    )
    total = per_folder.selectExpr("'total'", "'*'", "sum(files)", "sum(total_bytes)")
    usage = per_folder.union(total).fillna(0)
    return usage.selectExpr("*", f"total_bytes >= {CACHE_WARNING_BYTES} AS warn")


def cache_bytes(files: DataFrame) -> int:
    """Return the total size in bytes of all completed Parquet files."""
    return files.filter(_IS_BUILD).selectExpr("coalesce(sum(size_bytes), 0)").first()[0]


def summarize_reclaimed_space(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report freed and remaining space, per folder and in total.

    ``before`` and ``after`` are the cache's file listings from before and after a cleanup.
    """
    old, new = (
        files.selectExpr("file_path", f"size_bytes AS {name}")
        for name, files in (("old", before), ("new", after))
    )
    metrics = {
        "bytes_before": "if(is_build, old, 0)",
        "deleted_files": "int(is_build AND old > 0 AND new IS NULL)",
        "freed_bytes": "if(is_build, coalesce(old, 0) - coalesce(new, 0), 0)",
        "files_after": "int(is_build AND new IS NOT NULL)",
        "bytes_after": "if(is_build, new, 0)",
        "other_bytes": "if(is_build, 0, new)",
    }
    per_folder = (
        old.join(new, "file_path", "full")
        .withColumn("is_build", F.expr(_IS_BUILD))
        .groupBy(lit("family").alias("scope"), _extract_folder())
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items()))
    )
    total = per_folder.selectExpr(
        "'total'", "'*'", *(f"sum({name})" for name in metrics)
    )
    report = per_folder.union(total).fillna(0)
    return report.selectExpr("*", f"bytes_after >= {CACHE_WARNING_BYTES} AS warn")


def _extract_folder() -> Column:
    return regexp_extract("file_path", r"\Adata/([^/]*)/", 1).alias("folder")


def compare_index_with_files(build_index: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile the build index with the file listing in both directions, e.g. after a crash."""
    indexed_files = build_index.select(
        key_path("entry_key").alias("file_path"),
        col("parquet_bytes").alias("recorded_bytes"),
        "conversion",
    )
    listed_files = files.filter("startswith(file_path, 'data/')")
    return indexed_files.join(listed_files, "file_path", "full").selectExpr(
        "file_path",
        "recorded_bytes",
        "size_bytes AS listed_bytes",
        f"""CASE WHEN endswith(file_path, '.part') THEN 'half_written'
                 WHEN recorded_bytes IS NULL THEN 'unindexed'
                 WHEN size_bytes IS NULL THEN 'file_missing'
                 WHEN size_bytes <> recorded_bytes THEN 'size_differs'
                 WHEN conversion <> '{RECIPE}' THEN 'old_recipe'
                 ELSE 'intact' END AS state""",
    )
