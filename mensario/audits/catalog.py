"""Audits of the portal's catalog that can run before anything is downloaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, transform

from mensario.functions.periods import index_period, month_index, stamped_period
from mensario.functions.urls import url_file_name, url_folder
from mensario.operators.joins import join_salted
from mensario.operators.ordering import with_running_totals
from mensario.schemas import MONTH
from mensario.sources.catalog import Catalog, known


def rank_conflicting_resources(catalog: Catalog) -> DataFrame:
    """Rank resources that map to the same month, marking the top-ranked one as ``chosen``."""
    resources = catalog.claims.select(
        "resource_id", *MONTH, "package_slug", "url", "listed_at"
    ).distinct()
    conflicts = (
        resources.groupBy(MONTH).agg(expr("count(*) AS claims")).filter("claims > 1")
    )
    ranked = with_running_totals(
        join_salted(
            resources, known(conflicts, catalog.families), MONTH, "resource_id"
        ),
        {"claim_rank": "1"},
        [desc("listed_at"), desc("resource_id")],
        MONTH,
    )
    return ranked.selectExpr(
        "resource_id",
        *MONTH,
        "package_slug",
        "url",
        "claims",
        "int(claim_rank) AS claim_rank",
        "claim_rank = 1 AS chosen",
    )


def find_coverage_gaps(catalog: Catalog) -> DataFrame:
    """Return each family's period range and the calendar months missing from it."""
    coverage = catalog.claims.groupBy("family_key").agg(
        expr("sort_array(collect_set(period)) AS periods"),
        expr("count(DISTINCT package_slug) AS packages"),
    )
    missing_indexes = (
        "array_except(sequence(array_min(indexes), array_max(indexes)), indexes)"
    )
    gap_lengths = "transform(indexes, (index, i) -> index - get(indexes, i - 1) - 1)"
    return (
        catalog.families.join(coverage, "family_key", "left")
        .withColumn("indexes", transform("periods", month_index))
        .withColumn("missing", transform(expr(missing_indexes), index_period))
        .selectExpr(
            "family_key",
            "array_min(periods) AS first_period",
            "array_max(periods) AS last_period",
            "bigint(coalesce(array_size(periods), 0)) AS months",
            "coalesce(packages, 0) AS packages",
            "coalesce(missing, array()) AS missing_periods",
            f"coalesce(array_max({gap_lengths}), 0) AS longest_gap",
        )
    )


def shared_links(months: DataFrame) -> DataFrame:
    """Return the months that share a URL with another month.

    ``foreign_folder`` flags the month that is likely wrong: its URL is outside the folder that
    holds most of its family's files.
    """
    links = months.select(*MONTH, "entry_key", "url", url_folder("url").alias("folder"))
    shared_urls = (
        links.groupBy("url")
        .agg(
            expr("count(*) AS sharing_months"),
            expr("count(DISTINCT family_key) AS sharing_families"),
        )
        .filter("sharing_months > 1")
    )
    most_common_folders = (
        links.groupBy("family_key", "folder")
        .count()
        .groupBy("family_key")
        .agg(expr("min(struct(-count, folder)).folder AS usual_folder"))
    )
    return (
        join_salted(links, shared_urls, ["url"], "entry_key")
        .join(most_common_folders, "family_key")
        .selectExpr(
            *MONTH,
            "url",
            "sharing_months",
            "sharing_families",
            "usual_folder",
            "folder <> usual_folder AS foreign_folder",
        )
    )


def find_cross_family_links(months: DataFrame) -> DataFrame:
    """Return the months to exclude from publishing because they link to another family's file."""
    return (
        shared_links(months)
        .filter("sharing_families > 1 AND foreign_folder")
        .select(MONTH)
    )


def check_file_name_periods(months: DataFrame) -> DataFrame:
    """Compare each month's period with the period parsed from its file name."""
    return (
        months.withColumn("file_name", url_file_name("url"))
        .withColumn("url_period", stamped_period("file_name"))
        .selectExpr(
            *MONTH,
            "file_name",
            "url_period",
            """CASE WHEN url_period IS NULL THEN 'no_stamp'
                    WHEN url_period = period THEN 'agrees'
                    ELSE 'differs' END AS verdict""",
        )
    )


def diff_catalogs(old: Catalog, new: Catalog) -> DataFrame:
    """Return every month in either catalog with its old and new resource and ``change`` type."""
    before, after = (
        catalog.months.selectExpr(
            *MONTH, f"struct(resource_id, resource_name, url) AS {name}"
        )
        for name, catalog in (("old", old), ("new", new))
    )
    return before.join(after, MONTH, "full").selectExpr(
        *MONTH,
        """CASE WHEN old IS NULL THEN 'listed'
                WHEN new IS NULL THEN 'withdrawn'
                WHEN old.resource_id <> new.resource_id THEN 'replaced'
                WHEN old.url <> new.url THEN 'moved'
                WHEN old.resource_name <> new.resource_name THEN 'renamed'
                ELSE 'unchanged' END AS change""",
        "new.resource_id",
        "new.url",
        "old.resource_id AS previous_resource_id",
        "old.url AS previous_url",
    )
