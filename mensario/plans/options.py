"""Run options and their validation, for a single run or a DataFrame of run requests."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from mensario.conventions import COMMIT_FILES, EXIT_OK, EXIT_USAGE
from mensario.errors import UsageError
from mensario.functions.periods import INPUT_PERIOD_PATTERN, normalize_period

DRY_RUN = "dry-run"
SAMPLE = "sample"
PUSH = "push"

# Mutually exclusive options, as (error code, option, conflicting options).
_OPTION_CONFLICTS = (
    ("no_hub_with_push", "no_hub", ("push",)),
    ("sample_with_push", "sample", ("push",)),
    ("reconcile_offline", "reconcile", ("sample", "no_hub")),
    ("prune_offline", "prune", ("sample", "no_hub")),
)


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a run. Defaults to a dry run over all months.

    ``push`` downloads, converts and publishes. ``sample`` converts cached sources without
    accessing the repository. ``no_hub`` plans as if nothing were published. ``force`` also
    converts and uploads unchanged months. ``reconcile`` adopts published files that have no
    manifest entry, and ``prune`` finds builds that are already published. ``language`` and
    ``license`` are used when writing the dataset card.

    ``families`` (processed in the given order) and ``periods`` filter the run; empty means all.
    ``exclusions`` holds the ``family_key`` and ``period`` of months to skip. The run stops once
    its upload count reaches ``upload_limit``. Invalid options raise :class:`UsageError`.
    """

    push: bool = False
    sample: bool = False
    no_hub: bool = False
    force: bool = False
    reconcile: bool = False
    prune: bool = False
    families: Sequence[str] | None = ()
    periods: Sequence[str] | None = ()
    exclusions: DataFrame | None = None
    upload_limit: int | None = None
    commit_size: int | None = COMMIT_FILES
    update_card: bool = False
    language: Sequence[str] | None = ()
    license: str | None = None

    def __post_init__(self) -> None:
        for code, option, conflicts in _OPTION_CONFLICTS:
            if getattr(self, option) and any(
                getattr(self, other) for other in conflicts
            ):
                raise UsageError(
                    code, f"{option} can't be combined with {' or '.join(conflicts)}"
                )
        resolved = {
            "families": tuple(dict.fromkeys(self.families or ())),
            "periods": tuple(sorted(set(map(parse_period, self.periods or ())))),
            "upload_limit": self.upload_limit or None,
            "commit_size": self.commit_size or COMMIT_FILES,
        }
        for name, value in resolved.items():
            object.__setattr__(self, name, value)

    @property
    def mode(self) -> str:
        return SAMPLE if self.sample else PUSH if self.push else DRY_RUN

    @property
    def uses_repository(self) -> bool:
        return not (self.sample or self.no_hub)

    def check_families(self, known_families: DataFrame) -> None:
        """Raise :class:`UsageError` if a requested family is not in ``known_families``."""
        if not self.families:
            return
        matched_rows = (
            known_families.filter(col("family_key").isin(*self.families))
            .select("family_key")
            .collect()
        )
        if unknown := set(self.families) - {row.family_key for row in matched_rows}:
            raise UsageError("unknown_family", ", ".join(sorted(map(repr, unknown))))


def parse_period(typed: str | None) -> str:
    """Normalize ``2024-6`` to ``2024-06``. Reject invalid periods, as they would match nothing."""
    match = re.fullmatch(INPUT_PERIOD_PATTERN, typed or "")
    if not match:
        raise UsageError("bad_period", f"{typed!r} is not a month")
    return f"{match[1]}-{int(match[2]):02d}"


def resolve_requests(requests: DataFrame, known_families: DataFrame) -> DataFrame:
    """Validate run requests and resolve their options using the :class:`RunOptions` rules.

    Returns ``usage_error``, ``exit_code`` and the options, which are null for invalid requests.
    Null ``families`` or ``periods`` mean all.
    """
    unknown_family_requests = (
        requests.selectExpr("request_id", "explode(families) AS family_key")
        .join(known_families.select("family_key"), "family_key", "left_anti")
        .selectExpr("request_id", "true AS unknown_family")
        .distinct()
    )
    conflict_clauses = " ".join(
        f"WHEN opt_{option} AND ({' OR '.join('opt_' + other for other in conflicts)}) THEN '{code}'"
        for code, option, conflicts in _OPTION_CONFLICTS
    )
    usage_error_expr = f"""CASE WHEN unknown_family THEN 'unknown_family' {conflict_clauses}
                           WHEN exists(periods, period -> period IS NULL) THEN 'bad_period' END"""
    option_exprs = {
        "run_mode": f"if(opt_sample, '{SAMPLE}', if(opt_push, '{PUSH}', '{DRY_RUN}'))",
        "families": "if(size(families) > 0, array_distinct(families), NULL)",
        "periods": "if(size(periods) > 0, sort_array(array_distinct(periods)), NULL)",
        "uses_repository": "NOT (opt_sample OR opt_no_hub)",
        "upload_limit": "nullif(upload_limit, 0)",
        "commit_size": f"coalesce(nullif(commit_size, 0), {COMMIT_FILES})",
        "force": "opt_force",
    }
    return (
        requests.join(unknown_family_requests, "request_id", "left")
        .withColumn("periods", transform("periods", normalize_period))
        .withColumn("usage_error", F.expr(usage_error_expr))
        .selectExpr(
            "request_id",
            "usage_error",
            f"nvl2(usage_error, {EXIT_USAGE}, {EXIT_OK}) AS exit_code",
            *(
                f"if(usage_error IS NULL, {expr}, NULL) AS {name}"
                for name, expr in option_exprs.items()
            ),
        )
    )
