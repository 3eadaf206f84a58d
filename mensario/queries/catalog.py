"""Queries over the portal catalog."""

from pyspark.sql import DataFrame, SparkSession

from mensario.audits.catalog import (
    find_coverage_gaps,
    diff_catalogs,
    rank_conflicting_resources,
    shared_links,
    check_file_name_periods,
)
from mensario.schemas import MONTH
from mensario.sources.catalog import Catalog
from mensario.sources.portal import rebuild_catalog, refresh_catalog
from mensario.sources.tables import Tables
from mensario.storage.scratch import stage


def catalog_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return one resource per family and month, with its key, repository path and cache path."""
    return Tables(spark, folder).catalog.months.selectExpr(
        *MONTH,
        "row_number() OVER (PARTITION BY family_key ORDER BY period) AS month_no",
        "resource_id",
        "url",
        "entry_key",
        "file_path",
        "cache_path",
    )


def portal_catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the catalog from packages and resource names, and report the changes.

    Returns one row per family and resource. ``chosen`` marks the resource selected for its month,
    and ``change`` compares its family and period with the previous catalog. A resource whose
    package maps to no family is marked 'dropped' and listed under its previous family.
    """
    old_catalog = Tables(spark, folder).catalog
    rebuilt = rebuild_catalog(old_catalog.families, old_catalog.resources)
    new_catalog = Catalog(old_catalog.families, stage(rebuilt.resources, "catalog"))
    previous_keys = old_catalog.resources.selectExpr(
        "resource_id", "struct(family_key, period) AS old"
    ).distinct()
    selected_resources = new_catalog.months.selectExpr(
        "family_key", "resource_id", "true AS wins"
    )
    dropped_resources = (
        old_catalog.resources.join(new_catalog.resources, "resource_id", "left_anti")
        .selectExpr("* EXCEPT (period)", "true AS dropped")
        .distinct()
    )
    return (
        new_catalog.resources.unionByName(dropped_resources, allowMissingColumns=True)
        .join(previous_keys, "resource_id")
        .join(selected_resources, ["family_key", "resource_id"], "left")
        .selectExpr(
            "family_key",
            "resource_id",
            "package_slug",
            "resource_name",
            "url",
            "period",
            "wins IS NOT NULL AS chosen",
            "old.period AS previous_period",
            """CASE WHEN dropped THEN 'dropped'
                    WHEN old.family_key <> family_key THEN 'family_changed'
                    WHEN old.period <=> period THEN 'unchanged'
                    WHEN old.period IS NULL THEN 'period_found'
                    WHEN period IS NULL THEN 'period_lost'
                    ELSE 'period_changed' END AS change""",
        )
    )


def portal_month_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return months added, removed, replaced, moved or renamed in the latest portal responses."""
    tables = Tables(spark, folder)
    refreshed = refresh_catalog(tables.catalog, tables.read("portal_responses"))
    return diff_catalogs(tables.catalog, refreshed)


def duplicate_period_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return resources that map to the same month, showing which one is selected."""
    return rank_conflicting_resources(Tables(spark, folder).catalog)


def catalog_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each family's first and last month on the portal, and any gaps in between."""
    return find_coverage_gaps(Tables(spark, folder).catalog)


def mislinked_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Return months that share a URL, flagging those that are likely mislinked."""
    return shared_links(Tables(spark, folder).catalog.months)


def url_period_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the period in each file name matches the catalog period."""
    return check_file_name_periods(Tables(spark, folder).catalog.months)
