"""Publish job: plan the months, convert them as needed, and publish them in bounded commits."""

import json
import logging
import time
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when

from mensario.audits.builds import cache_bytes
from mensario.conventions import CACHE_WARNING_BYTES, REPORTS_FOLDER
from mensario.jobs.convert import build_months
from mensario.jobs.findings import get_timestamped_folder, log_findings
from mensario.jobs.mirror import Mirror
from mensario.jobs.prune import prune
from mensario.jobs.reconcile import find_orphans, reconcile
from mensario.jobs.report import account_for_months
from mensario.jobs.result import RunResult
from mensario.operators.batches import assign_commit_numbers
from mensario.operators.execution import create_empty_df, run_concurrently
from mensario.operators.joins import hint_shuffle_join
from mensario.plans.decisions import PROCESSING_ORDER, filter_needs_conversion
from mensario.plans.options import DRY_RUN, PUSH, SAMPLE, RunOptions
from mensario.plans.run_plan import (
    filter_in_scope,
    plan_months,
    plan_until_limit,
    split_excluded,
)
from mensario.plans.waves import split_into_waves
from mensario.schemas import MONTH, PROVENANCE, TABLES
from mensario.storage.files import write_blocks
from mensario.storage.scratch import stage

log = logging.getLogger(__name__)

_BUILD_FIELDS = (*PROVENANCE, "location")


def run(mirror: Mirror, options: RunOptions | None = None) -> RunResult:
    """Run the prune, reconcile, plan, convert and publish steps enabled by ``options``.

    A failed month is reported without blocking the others. All state is stored in the manifest
    and the build cache and is saved after each wave, so a run interrupted at any point can be
    resumed by rerunning it. The report is written to a new folder in the build cache's ``_reports``.
    """
    start_time, options = time.monotonic(), options or RunOptions()
    options.check_families(mirror.catalog.families)
    initial_entries = _manifest(mirror, options)
    pruned = (
        prune(mirror.builds, initial_entries, apply=options.push)
        if options.prune
        else None
    )
    orphans = (
        _handle_orphans(mirror, initial_entries, options)
        if options.uses_repository
        else None
    )

    months, excluded = split_excluded(
        filter_in_scope(mirror.catalog.months, options), options
    )
    outcomes = execute_publish(mirror, months, options)

    report_root = f"{mirror.builds.root}/{REPORTS_FOLDER}"
    report_folder = (
        None
        if options.mode == DRY_RUN
        else get_timestamped_folder(report_root, options.mode)
    )
    should_adopt = options.push and options.reconcile
    metric_tasks = [
        lambda: account_for_months(outcomes, initial_entries, report_folder),
        lambda: _find_unmatched_periods(months, outcomes, excluded, options),
        lambda: orphans.filter("outcome = 'adoptable'").count() if should_adopt else 0,
        lambda: cache_bytes(mirror.builds.files),
    ]
    task_results = run_concurrently(
        mirror.spark, *metric_tasks, *_get_finalization_steps(mirror, outcomes, options)
    )
    elapsed_seconds = round(time.monotonic() - start_time, 3)
    result = RunResult(
        outcomes,
        initial_entries,
        pruned,
        orphans,
        *task_results[: len(metric_tasks)],
        elapsed_seconds,
        report_folder,
    )
    _log_summary(result, options)
    return result


def execute_publish(
    mirror: Mirror, months: DataFrame, options: RunOptions, run_id: str | None = None
) -> DataFrame:
    """Plan the given months, then build and commit them in waves if the run mode allows.

    Returns the plan with ``outcome`` ('planned', 'not_cached', 'skipped', 'reused', 'converted'
    or 'failed'), ``failure``, the ``build`` matching the month's source, if any, and
    ``commit_no`` if the month was submitted. Commit boundaries are independent of wave boundaries.
    """
    make_plan = plan_months if options.upload_limit is None else plan_until_limit
    entries = _manifest(mirror, options)
    builds = mirror.builds.builds(months)
    plan = stage(make_plan(months, mirror.sources, entries, builds, options), "plan")

    wave_outcomes, carryover = [], []
    for wave, sources, open_family in split_into_waves(plan, mirror.sources):
        outcomes = build_planned_months(replace(mirror, sources=sources), wave)
        if options.push:
            built = reduce(DataFrame.unionByName, carryover, outcomes)
            outcomes = commit_built_months(
                mirror, built, options.commit_size, run_id, open_family
            )
            if open_family is not None:
                mirror.repository.write_manifest()
                in_open_family = col("family_key") == open_family
                carryover = [outcomes.filter(in_open_family)]
                outcomes = outcomes.filter(~in_open_family)
        wave_outcomes.append(outcomes)
    return reduce(DataFrame.unionByName, wave_outcomes)


def build_planned_months(mirror: Mirror, plan: DataFrame) -> DataFrame:
    """Convert planned uploads with no reusable build, and index them once their data is written."""
    cached_build = struct([f"build.{name}" for name in _BUILD_FIELDS])
    plan = plan.withColumn("build", when(col("reusable"), cached_build))
    pending = filter_needs_conversion(plan)
    if pending.isEmpty():
        new_builds = pending.selectExpr(
            "entry_key", "string(NULL) AS failure", "build AS fresh"
        ).limit(0)
    else:
        built = build_months(mirror.sources, pending, mirror.builds.root)
        mirror.builds.add(built.filter("failure IS NULL"))
        new_builds = built.selectExpr(
            "entry_key",
            "failure",
            f"if(failure IS NULL, struct({', '.join(_BUILD_FIELDS)}), NULL) AS fresh",
        )
    outcome_sql = f"""CASE WHEN reason IS NULL AND run_mode = '{SAMPLE}' THEN 'not_cached'
                       WHEN reason IS NULL OR failure IS NOT NULL THEN 'failed'
                       WHEN fresh IS NOT NULL THEN 'converted'
                       WHEN upload AND run_mode = '{DRY_RUN}' THEN 'planned'
                       WHEN upload OR run_mode = '{SAMPLE}' THEN 'reused'
                       ELSE 'skipped' END"""
    source_error_sql = "if(cached, 'unreadable', 'download_failed')"
    failure_sql = (
        f"if(reason IS NULL AND run_mode = '{PUSH}', {source_error_sql}, failure)"
    )
    return (
        plan.join(hint_shuffle_join(new_builds), "entry_key", "left")
        .withColumns(
            {
                "outcome": expr(outcome_sql),
                "failure": expr(failure_sql),
                "build": coalesce("fresh", "build"),
                "commit_no": expr("int(NULL)"),
            }
        )
        .drop("fresh")
    )


def commit_built_months(
    mirror: Mirror,
    built: DataFrame,
    commit_size: int,
    run_id: str | None = None,
    open_family: str | None = None,
) -> DataFrame:
    """Publish reused and converted months, marking those in a rejected commit as failed.

    Months with a ``commit_no`` were already submitted and only affect commit numbering.
    ``open_family`` continues in a later wave, so its last commit is deferred unless it is full.
    """
    ready = built.filter(
        "outcome IN ('reused', 'converted') OR commit_no IS NOT NULL"
    ).selectExpr(
        *MONTH,
        "entry_key",
        "file_path",
        "build.*",
        "false AS adopted",
        "commit_no IS NULL AS due",
    )
    is_commit_ready = col("commit_is_full") | ~col("family_key").eqNullSafe(open_family)
    pending = assign_commit_numbers(ready, commit_size).filter(
        col("due") & is_commit_ready
    )
    commit_results = mirror.repository.commit(
        pending, mirror.builds.root, run_id
    ).selectExpr(
        "explode(entry_keys) AS entry_key", "commit_no AS sent_in", "rejection"
    )
    outcomes = built.join(
        hint_shuffle_join(commit_results), "entry_key", "left"
    ).withColumns(
        {
            "outcome": expr("nvl2(rejection, 'failed', outcome)"),
            "failure": expr(
                "coalesce(concat('commit_rejected: ', rejection), failure)"
            ),
            "commit_no": coalesce("commit_no", "sent_in"),
        }
    )
    return stage(outcomes.drop("sent_in", "rejection"), "outcomes")


def _get_finalization_steps(
    mirror: Mirror, outcomes: DataFrame, options: RunOptions
) -> list:
    """Return a push's final steps: register download digests, write manifest and dataset card."""
    repository = mirror.repository
    registry = mirror.registry

    def register_downloads() -> None:
        registered = registry.digests.toDF("cache_name", "source_sha256")
        downloaded = outcomes.filter("NOT cached AND source_sha256 IS NOT NULL")
        if not (
            unregistered := downloaded.join(registered, registered.columns, "left_anti")
        ).isEmpty():
            registry.note(unregistered)

    def write_card() -> None:
        metadata = {"language": options.language, "license": options.license}
        repository.write_card(
            mirror.catalog.families, update=options.update_card, **metadata
        )

    if not options.push:
        return []
    steps = [register_downloads, repository.write_manifest]
    return [*steps, write_card] if repository.changed or options.update_card else steps


def _log_summary(result: RunResult, options: RunOptions) -> None:
    if result.report:
        summary = json.dumps(result.summary, indent=2)
        write_blocks(f"{result.report}/summary.json", [summary.encode()])
    if result.missed_periods:
        log.warning("no month was visited for %s", ", ".join(result.missed_periods))
    if result.cache_bytes >= CACHE_WARNING_BYTES:
        log.warning(
            "the build cache holds %d bytes; pruning tells what can go",
            result.cache_bytes,
        )
    level = logging.WARNING if result.exit_code else logging.INFO
    log.log(level, "%s: %s", options.mode, json.dumps(result.summary))


def _manifest(mirror: Mirror, options: RunOptions) -> DataFrame:
    if options.uses_repository:
        return mirror.repository.entries
    return create_empty_df(mirror.spark, TABLES["manifest_entries"])


def _handle_orphans(
    mirror: Mirror, entries: DataFrame, options: RunOptions
) -> DataFrame | None:
    """Warn about orphaned files in the run's scope, and reconcile them if requested."""
    orphans = find_orphans(
        mirror.catalog.families, mirror.repository.files_at_start, entries
    )
    orphans, _ = split_excluded(filter_in_scope(orphans, options), options)
    if options.reconcile:
        return reconcile(mirror, orphans, push=options.push)
    title = "published files without an entry, which are sent again unless they are reconciled"
    log_findings(orphans.select("file_path"), title)
    return None


def _find_unmatched_periods(
    months: DataFrame, processed: DataFrame, excluded: DataFrame, options: RunOptions
) -> list[str]:
    """Return requested periods with no month processed, excluded or next after the upload limit."""
    if not options.periods:
        return []
    matched = processed.select("period").union(excluded.select("period"))
    if options.upload_limit is not None:
        remaining = months.join(processed, "entry_key", "left_anti").orderBy(
            PROCESSING_ORDER
        )
        matched = matched.union(remaining.limit(1).select("period"))
    return sorted(
        set(options.periods) - {row.period for row in matched.distinct().collect()}
    )
