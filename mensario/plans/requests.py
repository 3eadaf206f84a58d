"""Plan a batch of run requests against one state snapshot and predict their outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha1, struct, to_json

from mensario.conventions import EXIT_FAILURES, EXIT_OK, STATUS_FAILED, STATUS_OK
from mensario.operators.joins import join_salted
from mensario.operators.records import inspect_sources
from mensario.plans.decisions import (
    compare_with_builds,
    compare_with_manifest,
    decide_uploads,
    add_running_totals,
)
from mensario.plans.options import DRY_RUN, PUSH
from mensario.sources.catalog import Catalog
from mensario.sources.store import SourceStore
from mensario.storage.scratch import stage

# Requests that match on these options share a plan (keyed by ``walk``); only their cutoff differs.
_PLAN_OPTIONS = ("run_mode", "force", "uses_repository", "families", "periods")
_BUCKET_SIZE = 4096


def build_month_states(
    catalog: Catalog, sources: SourceStore, entries: DataFrame, builds: DataFrame
) -> DataFrame:
    """Return the per-month state needed for planning. Sources are hashed once for all runs."""
    hashed_months = sources.with_digests(sources.locate(catalog.months, download=True))
    return compare_with_builds(
        compare_with_manifest(hashed_months, entries), builds
    ).select("family_key", "period", "file_id", "cached", "standing", "reusable")


def with_rejection_flag(states: DataFrame, sources: SourceStore) -> DataFrame:
    """Add a ``refused`` flag for months whose source would be rejected."""
    rejection_flags = inspect_sources(sources).files
    rejection_flags = rejection_flags.selectExpr(
        "file_id", "obstacle IS NOT NULL AS refused"
    )
    return states.join(rejection_flags, "file_id", "left")


def plan_requests(requests: DataFrame, states: DataFrame) -> DataFrame:
    """Return one row per resolved request and processed month, with its decision and position.

    Requests are joined to plan buckets first, then only to months in buckets within their limit.
    """
    months = _build_distinct_plans(requests, states).selectExpr(
        "*",
        "uploads_so_far - int(upload) AS uploads_before",
        f"visit_no DIV {_BUCKET_SIZE} AS stretch",
    )
    buckets = months.groupBy("walk", "stretch").agg(
        expr("min(uploads_before) AS uploads_before")
    )
    within_limit = "coalesce(uploads_before < upload_limit, true)"
    limits = _with_plan_key(requests).select("request_id", "walk", "upload_limit")
    request_buckets = join_salted(limits, buckets, ["walk"], "request_id").filter(
        within_limit
    )
    request_buckets = stage(request_buckets.drop("uploads_before"), "reached")
    return join_salted(
        request_buckets, months, ["walk", "stretch"], "request_id"
    ).filter(within_limit)


def predict_outcomes(requests: DataFrame, states: DataFrame) -> DataFrame:
    """Predict the outcome of each resolved request. ``states`` must have the ``refused`` flag.

    Each request only looks up the month at which it hits its upload limit. A requested period
    fails the run if no selected family has it (``unmatched_periods``), or if the run stops before
    reaching it (``unreached_periods``).
    """
    failure_condition = f"""run_mode = '{PUSH}' AND file_id IS NULL
                OR upload AND run_mode <> '{DRY_RUN}' AND refused AND (force OR NOT reusable)"""
    months = _build_distinct_plans(
        requests, states, failures=f"if({failure_condition}, 1, 0)"
    ).selectExpr(
        "*", "struct(visit_no, uploads_so_far, failures, family_key, period) AS stop"
    )
    cutoffs = months.filter("upload").selectExpr(
        "walk", "uploads_so_far AS upload_limit", "stop"
    )
    plan_summaries = (
        months.groupBy("walk", "period")
        .agg(expr("min(visit_no) AS first_visit"), expr("max(stop) AS final"))
        .groupBy("walk")
        .agg(
            expr("max(final) AS final"),
            expr("collect_list(struct(period, first_visit)) AS met"),
        )
    )
    request_summaries = join_salted(
        _with_plan_key(requests), plan_summaries, ["walk"], "request_id", "left"
    )
    return (
        join_salted(
            stage(request_summaries, "ended"),
            cutoffs,
            ["walk", "upload_limit"],
            "request_id",
            "left",
        )
        .selectExpr(
            "request_id",
            "coalesce(periods, array()) AS periods",
            "coalesce(met, array()) AS met",
            "if(upload_limit < 0, NULL, coalesce(stop, final)) AS last",
        )
        .selectExpr("*", "coalesce(last.visit_no, 0) AS visited")
        .selectExpr(
            "request_id",
            "visited",
            "coalesce(last.uploads_so_far, 0) AS uploads",
            "coalesce(last.failures, 0) AS failures",
            "concat(last.family_key, '/', last.period) AS last_item",
            "array_except(periods, met.period) AS unmatched_periods",
            "array_intersect(periods, filter(met, m -> m.first_visit > visited + 1).period)"
            " AS unreached_periods",
        )
        .selectExpr(
            "*",
            "failures + size(unmatched_periods) + size(unreached_periods) > 0 AS bad",
        )
        .selectExpr(
            "* EXCEPT (bad)",
            f"if(bad, {EXIT_FAILURES}, {EXIT_OK}) AS exit_code",
            f"if(bad, '{STATUS_FAILED}', '{STATUS_OK}') AS status",
        )
    )


def _with_plan_key(requests: DataFrame) -> DataFrame:
    return requests.withColumn("walk", sha1(to_json(struct(*_PLAN_OPTIONS))))


def _build_distinct_plans(
    requests: DataFrame, states: DataFrame, **extra_totals: str
) -> DataFrame:
    """Return each distinct plan's months, with decisions and running totals in processing order."""
    plan_options = stage(
        _with_plan_key(requests).select("walk", *_PLAN_OPTIONS).distinct(), "walks"
    )
    states = stage(states, "months")
    by_family = (
        plan_options.selectExpr("*", "posexplode(families) AS (family_no, family_key)")
        .join(states, "family_key")
        .filter("periods IS NULL OR array_contains(periods, period)")
    )
    # Wildcard fan-out is bounded: unfiltered plans differ only in a few mode and flag combinations.
    requested_periods = plan_options.filter("families IS NULL").selectExpr(
        "*", "0 AS family_no", "explode(coalesce(periods, array('*'))) AS wanted"
    )
    keyed_states = states.selectExpr(
        "*", "explode(array_distinct(array(period, '*'))) AS wanted"
    )
    by_period = join_salted(
        keyed_states, requested_periods, ["wanted"], "family_key"
    ).drop("wanted")
    plans = decide_uploads(by_family.unionByName(by_period).drop("families", "periods"))
    return stage(add_running_totals(plans, ["walk"], **extra_totals), "visits")
