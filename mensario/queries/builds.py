"""Queries over the build cache."""

from pyspark.sql import DataFrame, SparkSession

from mensario.audits.builds import (
    summarize_cache_usage,
    compare_index_with_files,
    check_build_reuse,
)
from mensario.audits.storage import find_unreferenced_versions
from mensario.functions.keys import parse_entry_key
from mensario.jobs.prune import prune
from mensario.operators.batches import describe_commits, assign_commit_numbers
from mensario.schemas import MONTH
from mensario.sources.catalog import known
from mensario.sources.tables import Tables
from mensario.storage.build_cache import BuildCache
from mensario.storage.scratch import new_scratch_folder


def build_reuse_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each cached month's build is reusable, and report the reason if not."""
    tables = Tables(spark, folder)
    cached_months = tables.sources.locate(tables.catalog.months, download=False).filter(
        "cached"
    )
    return check_build_reuse(tables.sources.with_digests(cached_months), tables.builds)


def build_cache_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the build cache size per family and in total, with a warning when it is large."""
    return summarize_cache_usage(Tables(spark, folder).read("build_files"))


def build_cache_crash_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify builds as intact, partially written, truncated, unindexed or missing."""
    tables = Tables(spark, folder)
    return compare_index_with_files(tables.build_records, tables.read("build_files"))


def prune_build_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Evict published builds and return each record's outcome and the bytes freed."""
    tables = Tables(spark, folder)
    root = new_scratch_folder(spark, "builds")
    files = tables.read("build_files")
    build_cache = BuildCache(spark, root, records=tables.build_records, files=files)
    return prune(build_cache, tables.entries).drop("size_bytes")


def unused_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored versions that no manifest or cache listing references, with cause and size."""
    tables = Tables(spark, folder)
    return find_unreferenced_versions(
        tables.read("stored_editions"), tables.read("edition_changes")
    )


def commit_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the commits, with messages, that would upload all intact builds of known families."""
    tables = Tables(spark, folder)
    intact_builds = known(
        tables.builds.filter("intact").withColumns(parse_entry_key()), tables.families
    )
    return describe_commits(
        assign_commit_numbers(
            intact_builds.select(*MONTH, "file_path", "parquet_bytes")
        )
    )
