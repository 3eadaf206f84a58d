"""Plan a single run: the source file, digest and upload decision for each month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, struct

from mensario.conventions import RECIPE
from mensario.plans.decisions import (
    PROCESSING_ORDER,
    compare_with_builds,
    compare_with_manifest,
    decide_uploads,
    add_running_totals,
)
from mensario.plans.options import RunOptions
from mensario.schemas import MONTH
from mensario.sources.store import SourceStore
from mensario.storage.scratch import stage

_MAX_LOOKAHEAD = 100_000


def filter_in_scope(df: DataFrame, options: RunOptions) -> DataFrame:
    """Filter to the requested families and periods, adding the family order as ``family_no``."""
    family_no = lit(1)
    if options.families:
        df = df.filter(col("family_key").isin(*options.families))
        family_no = array_position(lit(list(options.families)), col("family_key"))
    if options.periods:
        df = df.filter(col("period").isin(*options.periods))
    return df.withColumn("family_no", family_no)


def split_excluded(df: DataFrame, options: RunOptions) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(included, excluded)`` rows using the run's exclusions."""
    if options.exclusions is None:
        return df, df.limit(0)
    excluded_keys = options.exclusions.select(MONTH)
    return df.join(excluded_keys, MONTH, "left_anti"), df.join(
        excluded_keys, MONTH, "left_semi"
    )


def plan_months(
    months: DataFrame,
    sources: SourceStore,
    entries: DataFrame,
    builds: DataFrame | None,
    options: RunOptions,
) -> DataFrame:
    """Decide which ``months`` to upload, downloading uncached sources in push mode.

    ``builds`` may be None if the plan will not be used for conversion.
    """
    located = sources.locate(months, download=options.push)
    hashed_months = sources.with_digests(located)
    compared = compare_with_manifest(hashed_months, entries)
    if builds is None:
        compared = compared.withColumn("reusable", lit(False))
    else:
        compared = compare_with_builds(compared, builds)
    return decide_uploads(
        compared.selectExpr(
            "*",
            f"'{options.mode}' AS run_mode",
            f"{options.force} AS force",
            f"{options.uses_repository} AS uses_repository",
        )
    )


def plan_until_limit(
    months: DataFrame,
    sources: SourceStore,
    entries: DataFrame,
    builds: DataFrame | None,
    options: RunOptions,
) -> DataFrame:
    """Plan the ``months`` that are processed before the run reaches its upload limit.

    A limited initial load must not download and hash the whole portal to upload thirty months.
    A month without a usable manifest entry is always an upload if it has a file, so the lookahead
    starts at twice the limit in such months and only grows if too many of them have no file.
    """
    months = stage(months, "months")
    usable_entries = entries.filter(f"conversion = '{RECIPE}' AND NOT {options.force}")
    likely_uploads = months.join(usable_entries, "entry_key", "left_anti")
    lookahead = max(2 * options.upload_limit, 1)
    while True:
        cutoff_condition = _cutoff_filter(likely_uploads, lookahead)
        candidates = (
            months if cutoff_condition is None else months.filter(cutoff_condition)
        )
        plan = stage(plan_months(candidates, sources, entries, builds, options), "plan")
        if (
            cutoff_condition is None
            or plan.filter("upload").count() >= options.upload_limit
        ):
            within_limit = f"uploads_so_far - int(upload) < {options.upload_limit}"
            return add_running_totals(plan).filter(within_limit)
        lookahead *= 4


def _cutoff_filter(months: DataFrame, position: int) -> Column | None:
    """Return a filter up to and including the month at ``position``, or None if out of range."""
    if position > _MAX_LOOKAHEAD:
        return None
    cutoff_row = (
        months.select(PROCESSING_ORDER)
        .orderBy(PROCESSING_ORDER)
        .offset(position - 1)
        .first()
    )
    if cutoff_row is None:
        return None
    return struct(PROCESSING_ORDER) <= struct(
        [lit(cutoff_row[c]).alias(c) for c in PROCESSING_ORDER]
    )
