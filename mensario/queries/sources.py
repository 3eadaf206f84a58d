"""Queries over the source files and the download cache."""

from pyspark.sql import DataFrame, SparkSession

from mensario.audits import cache, text
from mensario.jobs.download import download_missing
from mensario.jobs.findings import report_findings
from mensario.jobs.mirror import Mirror
from mensario.operators.profiles import compute_file_sizes
from mensario.operators.records import inspect_sources
from mensario.sources.tables import Tables


def download_missing_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Download the sources missing from the cache and record their digests in the registry."""
    return download_missing(
        Mirror.from_tables(Tables(spark, folder), manifest=False, builds=False)
    )


def download_cache_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List every cached file with its size and resource, to identify files no longer in use."""
    tables = Tables(spark, folder)
    return cache.build_cache_inventory(tables.catalog, tables.sources)


def source_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's size, line count and SHA-256, the basis of all change detection."""
    sources = Tables(spark, folder).sources
    line_counts = compute_file_sizes(sources.lines()).select("file_id", "line_count")
    return (
        sources.with_digests(sources.files)
        .join(line_counts, "file_id", "left")
        .fillna({"line_count": 0})
        .select("file_id", "file_uri", "size_bytes", "line_count", "source_sha256")
    )


def registry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the digests recorded at download time still match the cached files."""
    tables = Tables(spark, folder)
    return cache.verify_registry(tables.read("digest_registry"), tables.sources)


def cross_family_duplicate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Find months whose source is byte-identical to one in another family, regardless of URL."""
    tables = Tables(spark, folder)
    return cache.find_cross_family_duplicates(
        tables.sources.with_digests(tables.located), tables.entries
    )


def source_format_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each month's file matches the format declared by the portal."""
    tables = Tables(spark, folder)
    return cache.check_declared_formats(tables.located, tables.sources)


def source_size_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source sizes across neighbouring months to detect wrong URLs and truncated files."""
    tables = Tables(spark, folder)
    return cache.detect_size_outliers(tables.located, tables.sources)


def source_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each text file's encoding from its full content and locate the first UTF-8 error."""
    sources = Tables(spark, folder).sources
    return text.detect_encodings(sources.files, sources.lines())


def source_dialects(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each text file's delimiter, line endings, quoting and use of multiline records."""
    sources = Tables(spark, folder).sources
    return text.detect_dialects(sources.files, sources.lines())


def source_headers(spark: SparkSession, folder: str) -> DataFrame:
    """List the header columns of every readable month, flagging missing or duplicate names."""
    tables = Tables(spark, folder)
    return text.list_header_columns(tables.located, inspect_sources(tables.sources))


def source_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each file converts without losing columns, and save a report of rejected files."""
    files = inspect_sources(Tables(spark, folder).sources).files
    count_columns = ("header_fields", "data_records", "short_records", "wide_records")
    results = files.select("file_id", "kind", "verdict", *count_columns)
    report_findings(
        results.filter("verdict <> 'ok'").select("file_id", "verdict"), "refused files"
    )
    return results


def ragged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find records in text files whose field count differs from the header's."""
    return text.find_ragged_records(
        inspect_sources(Tables(spark, folder).sources, kinds=["text"])
    )


def approx_line_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate line size quantiles per family, to check row counts and spot oversized lines."""
    tables = Tables(spark, folder)
    return text.compute_line_size_quantiles(tables.located, tables.sources.lines())
