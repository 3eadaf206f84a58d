"""Audits of the download cache and of the source files that months resolve to."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from mensario.functions.urls import CACHE_PREFIX, cache_name, cache_path
from mensario.operators.archives import detect_archive_formats
from mensario.operators.joins import join_salted
from mensario.operators.profiles import compute_file_sizes
from mensario.schemas import MONTH
from mensario.sources.catalog import Catalog
from mensario.sources.store import SourceStore
from mensario.storage.scratch import stage


def build_cache_inventory(catalog: Catalog, sources: SourceStore) -> DataFrame:
    """List each cached file with its size, resource and state: 'in_use', 'unused' or 'stray'."""
    selected_resources = catalog.months.selectExpr("resource_id", "true AS in_use")
    file_owners = (
        catalog.resources.join(selected_resources, "resource_id", "left")
        .groupBy(cache_path(cache_name()).alias("file_uri"))
        .agg(expr("max(struct(in_use, resource_id, family_key, period)) AS owner"))
    )
    return (
        _get_cached_files(sources)
        .join(compute_file_sizes(sources.lines()), "file_id", "left")
        .join(file_owners, "file_uri", "left")
        .selectExpr(
            "file_id",
            "file_uri",
            "coalesce(size_bytes, 0) AS size_bytes",
            "owner.resource_id",
            "owner.family_key",
            "owner.period",
            """CASE WHEN owner IS NULL THEN 'stray'
                    WHEN owner.in_use THEN 'in_use'
                    ELSE 'unused' END AS state""",
        )
    )


def verify_registry(registry: DataFrame, sources: SourceStore) -> DataFrame:
    """Verify the digest registry against the cached files, since adoption trusts the registry."""
    actual = sources.with_digests(_get_cached_files(sources)).selectExpr(
        f"substring(file_uri, {len(CACHE_PREFIX) + 1}) AS registry_key",
        "source_sha256 AS actual_sha256",
    )
    registered = registry.selectExpr(
        "registry_key", "nullif(source_sha256, '') AS registered_sha256"
    )
    return registered.join(actual, "registry_key", "full").selectExpr(
        "*",
        """CASE WHEN actual_sha256 IS NULL THEN 'file_gone'
                WHEN registered_sha256 IS NULL THEN 'unregistered'
                WHEN registered_sha256 = actual_sha256 THEN 'match'
                ELSE 'mismatch' END AS verdict""",
    )


def find_cross_family_duplicates(
    months_with_digests: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the months whose source digest matches that of a month in another family.

    Avoids a pairwise self-join: ``other_key`` is the digest's minimum entry key or, for months in
    the same family as that key, the minimum key outside that family.
    """
    months = months_with_digests.filter("size_bytes > 0").select(
        *MONTH, "entry_key", "source_sha256"
    )
    months = stage(months, "digests")
    per_family = months.groupBy("source_sha256", "family_key").agg(
        expr("count(*) AS copies"), expr("min(entry_key) AS least_key")
    )
    duplicates = (
        per_family.groupBy("source_sha256")
        .agg(expr("sum(copies) AS copies"), expr("count(*) AS families"))
        .filter("families > 1")
    )
    # Spark also applies the rank limit before the shuffle, so a frequent digest doesn't cause skew.
    rank = "row_number() OVER (PARTITION BY source_sha256 ORDER BY least_key)"
    min_keys = (
        per_family.selectExpr("*", f"{rank} AS rank")
        .filter("rank <= 2")
        .groupBy("source_sha256")
        .agg(
            expr("min(struct(least_key, family_key)) AS first"),
            expr("max(least_key) AS second_key"),
        )
    )
    published = entries.selectExpr("entry_key", "source_sha256 AS published_sha256")
    return (
        join_salted(
            months,
            duplicates.join(min_keys, "source_sha256"),
            ["source_sha256"],
            "entry_key",
        )
        .join(published, "entry_key", "left")
        .selectExpr(
            *MONTH,
            "source_sha256",
            "copies",
            "families",
            "if(family_key = first.family_key, second_key, first.least_key) AS other_key",
            "published_sha256 <=> source_sha256 AS already_published",
        )
    )


def check_declared_formats(
    resolved_months: DataFrame, sources: SourceStore
) -> DataFrame:
    """Compare each month's format as declared by the portal with that detected from its content."""
    archives = stage(
        compute_file_sizes(sources.lines()).filter("packed").select("file_id"),
        "archives",
    )
    archive_formats = detect_archive_formats(sources.lines(archives))
    return (
        resolved_months.filter("file_id IS NOT NULL")
        .join(archive_formats, "file_id", "left")
        .selectExpr(
            *MONTH,
            "nullif(upper(trim(declared_format)), '') AS declared",
            "coalesce(upper(kind), 'CSV') AS detected",
        )
        .selectExpr("*", "declared <> detected AS mismatch")
    )


def detect_size_outliers(resolved_months: DataFrame, sources: SourceStore) -> DataFrame:
    """Compare each source's size with the median of the two preceding and two following sources.

    Archive and plain-text sizes are not comparable, so each family has a separate window
    partition for each type.
    """
    window = "OVER (PARTITION BY family_key, packed ORDER BY period)"
    neighbour_sizes = ", ".join(
        f"{func}(size_bytes, {offset}) {window}"
        for func in ("lag", "lead")
        for offset in (1, 2)
    )
    return (
        resolved_months.filter("file_id IS NOT NULL")
        .join(compute_file_sizes(sources.lines()), "file_id", "left")
        .fillna({"size_bytes": 0, "packed": False})
        .selectExpr(
            "*", f"sort_array(array_compact(array({neighbour_sizes}))) AS sizes"
        )
        .selectExpr(
            *MONTH,
            "packed",
            "size_bytes",
            "(get(sizes, int((size(sizes) - 1) / 2)) + get(sizes, int(size(sizes) / 2))) / 2"
            " AS neighbour_median",
        )
        .selectExpr(
            "*",
            """CASE WHEN neighbour_median IS NULL THEN 'alone'
                    WHEN size_bytes = neighbour_median THEN 'usual'
                    WHEN size_bytes >= 2 * neighbour_median THEN 'large'
                    WHEN 2 * size_bytes <= neighbour_median THEN 'small'
                    ELSE 'usual' END AS verdict""",
        )
    )


def _get_cached_files(sources: SourceStore) -> DataFrame:
    cached = sources.files.filter(col("file_uri").startswith(CACHE_PREFIX))
    return cached.select("file_id", "file_uri")
