"""Rebuild the catalog from the portal's package metadata."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, replace, url_encode, when

from mensario.errors import UntrustedState
from mensario.functions.json_text import is_single_json_value, parse_json_object
from mensario.functions.periods import named_period
from mensario.sources.catalog import Catalog
from mensario.sources.downloads import download_files
from mensario.storage.scratch import stage

# Read schema for the relevant subset of a CKAN ``package_show`` response.
_PACKAGE_SCHEMA = """result struct<name: string, resources: array<struct<
    id: string, name: string, url: string, format: string, created: string, last_modified: string
>>>"""
_RESOURCE_COLUMNS = (
    "resource_name",
    "url",
    "declared_format",
    "package_slug",
    "listed_at",
)


def fetch_packages(families: DataFrame, url_template: str, folder: str) -> None:
    """Download the portal's response for every package in ``families`` to ``folder``.

    ``url_template`` has a ``{slug}`` placeholder for the package name. Raises
    :class:`UntrustedState` if a package can't be fetched, since a catalog without it would delist
    its months.
    """
    urls = (
        families.selectExpr("explode(package_slugs) AS slug")
        .distinct()
        .select(
            expr("concat(sha2(slug, 256), '.json') AS cache_path"),
            replace(lit(url_template), lit("{slug}"), url_encode("slug")).alias("url"),
        )
    )
    fetched = download_files(urls, folder, [urlsplit(url_template).scheme])
    if failed := fetched.filter("size_bytes IS NULL").join(urls, "cache_path").first():
        raise UntrustedState(f"{failed.url} could not be fetched")


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Read resources from saved CKAN ``package_show`` responses, one JSON file per package.

    Fails on a malformed response, since treating it as empty would delist a whole family.
    """
    packages = spark.read.json(folder, _PACKAGE_SCHEMA, multiLine=True, mode="FAILFAST")
    resources_expr = (
        "coalesce(result.resources, raise_error('a response lists no resources'))"
    )
    return packages.selectExpr(
        "result.name AS package_slug", f"inline({resources_expr})"
    ).selectExpr(
        "id AS resource_id",
        "coalesce(name, '') AS resource_name",
        "coalesce(url, '') AS url",
        "format AS declared_format",
        "package_slug",
        "CAST(coalesce(last_modified, created) AS timestamp_ntz) AS listed_at",
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest valid response for each package.

    The output columns are ``package_slug``, ``response_id`` and ``resources``. A valid response is
    a single JSON object that reports success and has a resource list, even an empty one. Error
    pages and truncated responses are skipped, so they don't delist anything.
    """
    payload = parse_json_object(
        "body", "success variant, result struct<resources: array<variant>>"
    )
    parsed = responses.withColumn(
        "answer", when(is_single_json_value("body"), payload)
    ).selectExpr(
        "package_slug",
        "fetched_at",
        "response_id",
        "if(to_json(answer.success) = 'true', answer.result.resources, NULL) AS resources",
    )
    valid = stage(parsed, "responses").filter("resources IS NOT NULL")
    latest_ids = valid.groupBy("package_slug").agg(
        expr("max(struct(fetched_at, response_id)).response_id AS response_id")
    )
    return valid.join(latest_ids, ["package_slug", "response_id"], "left_semi").drop(
        "fetched_at"
    )


def extract_resources(responses: DataFrame) -> DataFrame:
    """Extract resources with an ID, name, URL and timestamp from :func:`get_latest_responses`."""
    json_fields = {
        "resource_id": "id",
        "resource_name": "name",
        "url": "url",
        "declared_format": "format",
        "listed_at": "created",
    }
    field_exprs = (
        f"try_variant_get(item, '$.{field}', 'string') AS {column}"
        for column, field in json_fields.items()
    )
    return (
        responses.selectExpr("package_slug", "explode(resources) AS item")
        .selectExpr("package_slug", *field_exprs)
        .withColumn("listed_at", expr("try_cast(listed_at AS timestamp_ntz)"))
        .filter(
            "resource_id <> '' AND resource_name <> '' AND url <> '' AND listed_at IS NOT NULL"
        )
    )


def refresh_catalog(catalog: Catalog, responses: DataFrame) -> Catalog:
    """Refresh the catalog from the latest valid responses. Packages without one are unchanged."""
    latest_responses = stage(get_latest_responses(responses), "answers")
    refreshed = rebuild_catalog(
        catalog.families, extract_resources(latest_responses)
    ).resources
    unchanged = catalog.resources.join(latest_responses, "package_slug", "left_anti")
    return Catalog(catalog.families, refreshed.unionByName(unchanged))


def rebuild_catalog(families: DataFrame, resources: DataFrame) -> Catalog:
    """Join resources to families by package and parse each period from the free-text name.

    A family may have several packages. Resources of unmapped packages are dropped, rows are
    deduplicated, and the period is null if the name contains no month.
    """
    family_packages = families.selectExpr(
        "family_key", "explode(package_slugs) AS package_slug"
    )
    period = named_period("resource_name").alias("period")
    listing = (
        resources.select("resource_id", *_RESOURCE_COLUMNS)
        .join(family_packages, "package_slug")
        .distinct()
        .select("resource_id", "family_key", period, *_RESOURCE_COLUMNS)
    )
    return Catalog(families, listing)
