"""Dry-run planning queries. None of them downloads, converts or publishes anything."""

import logging

from pyspark.sql import DataFrame, SparkSession

from mensario.audits.catalog import find_cross_family_links
from mensario.audits.manifest import with_column_notes
from mensario.conventions import RECIPE
from mensario.operators.profiles import compute_file_sizes
from mensario.operators.records import inspect_sources
from mensario.plans.decisions import filter_needs_conversion
from mensario.plans.forecast import forecast_error, forecast_sizes
from mensario.plans.options import RunOptions, resolve_requests
from mensario.plans.requests import (
    predict_outcomes,
    build_month_states,
    plan_requests,
    with_rejection_flag,
)
from mensario.plans.run_plan import plan_months, split_excluded
from mensario.schemas import MONTH
from mensario.sources.tables import Tables
from mensario.storage.scratch import stage

log = logging.getLogger(__name__)


def publish_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether a run with default options would upload each month, and why."""
    tables = Tables(spark, folder)
    plan = plan_months(
        tables.catalog.months, tables.sources, tables.entries, None, RunOptions()
    )
    return plan.select(*MONTH, "file_path", "upload", "reason")


def plan_with_exclusions(
    spark: SparkSession, folder: str, exclusions: DataFrame | None = None
) -> DataFrame:
    """Plan a push that excludes some months, by default those linked to another family's file."""
    tables = Tables(spark, folder)
    months = tables.catalog.months
    if exclusions is None:
        exclusions = stage(find_cross_family_links(months), "exclusions")
    options = RunOptions(push=True, exclusions=exclusions)
    included, excluded = split_excluded(months, options)
    plan = plan_months(included, tables.sources, tables.entries, None, options)
    return plan.selectExpr(
        *MONTH, "coalesce(reason, 'no_source') AS reason", "upload"
    ).union(excluded.selectExpr(*MONTH, "'excluded'", "false"))


def column_count_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months a push would convert, with a note where the column count has changed."""
    tables = Tables(spark, folder)
    plan = plan_months(
        tables.catalog.months,
        tables.sources,
        tables.entries,
        tables.builds,
        RunOptions(push=True),
    )
    pending = stage(filter_needs_conversion(plan).select(*MONTH, "file_id"), "plan")
    valid_files = inspect_sources(tables.sources, pending).files.filter(
        "verdict = 'ok'"
    )
    column_counts = pending.join(valid_files, "file_id").selectExpr(
        *MONTH, "header_fields + 1 AS column_count"
    )
    return with_column_notes(column_counts, tables.entries)


def run_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run request's resolved options, or its usage error if it is invalid."""
    return _resolved_requests(Tables(spark, folder)).drop("force")


def directed_run_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months each valid request would process, applying its ordering and limit."""
    tables = Tables(spark, folder)
    plans = plan_requests(_valid_requests(tables), _month_states(tables))
    return plans.select("request_id", *MONTH, "visit_no", "reason", "upload")


def directed_run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each valid request's outcome: counts, last month, missed periods and exit code."""
    tables = Tables(spark, folder)
    states = with_rejection_flag(_month_states(tables), tables.sources)
    return predict_outcomes(_valid_requests(tables), states)


def upload_size_forecast(
    spark: SparkSession, folder: str, first_period: str = "2026-01"
) -> DataFrame:
    """Forecast Parquet sizes of cached months from ``first_period`` on, training on earlier ones.

    For months that are already published, ``actual_bytes`` is used to measure the forecast error.
    """
    tables = Tables(spark, folder)
    cached = tables.sources.locate(tables.catalog.months, download=False).filter(
        "cached"
    )
    labels = tables.entries.filter(f"conversion = '{RECIPE}' AND parquet_bytes > 0")
    sizes = (
        tables.sources.with_digests(cached)
        .join(
            compute_file_sizes(tables.sources.lines()).select("file_id", "packed"),
            "file_id",
            "left",
        )
        .join(labels, ["entry_key", "source_sha256"], "left")
        .fillna({"packed": False})
        .selectExpr(
            *MONTH,
            "packed",
            "size_bytes AS source_bytes",
            "parquet_bytes AS actual_bytes",
        )
    )
    months = stage(sizes, "sizes")
    is_holdout = months.period >= first_period
    training = months.filter(~is_holdout).filter("actual_bytes IS NOT NULL")
    forecast = stage(
        forecast_sizes(training, months.filter(is_holdout)).drop("packed"), "forecast"
    )
    log.info(
        "forecast error on held-out months: %s",
        forecast_error(forecast).first().asDict(),
    )
    return forecast


def _resolved_requests(tables: Tables) -> DataFrame:
    return resolve_requests(tables.read("run_requests"), tables.families)


def _valid_requests(tables: Tables) -> DataFrame:
    return stage(_resolved_requests(tables).filter("usage_error IS NULL"), "requests")


def _month_states(tables: Tables) -> DataFrame:
    return build_month_states(
        tables.catalog, tables.sources, tables.entries, tables.builds
    )
