"""Find stored data that is no longer referenced."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensario.operators.ordering import with_running_totals
from mensario.storage.scratch import stage

_POINTER_KEY = ["store", "entry_key"]


def find_unreferenced_versions(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return stored versions that no key references, for a mirror that never overwrites a month.

    Each committed change points a store's key at a version (or at none) and releases the previous
    one. The result includes the ``cause``, the change that last released the version, and its
    file count and total size. Nothing is deleted. Each change is matched to the next by a
    self-join on its sequence number, so frequently updated keys don't cause skew.
    """
    committed = changes.filter("status = 'landed'").drop("status")
    sequenced = with_running_totals(
        committed, {"turn": "1"}, ["changed_at", "change_id"], _POINTER_KEY
    )
    sequenced = stage(sequenced, "changes")
    next_changes = sequenced.selectExpr(
        *_POINTER_KEY,
        "turn - 1 AS turn",
        "struct(changed_at, change_id, edition_id) AS next",
    )
    references = sequenced.join(
        next_changes, [*_POINTER_KEY, "turn"], "left"
    ).selectExpr(
        "edition_id",
        "next IS NULL AS in_use",
        "if(next.edition_id <=> edition_id, NULL, next) AS release",
    )
    rejected = changes.filter("status = 'rejected'").selectExpr(
        "edition_id", "true AS rejected"
    )
    version_states = (
        references.unionByName(rejected, allowMissingColumns=True)
        .groupBy("edition_id")
        .agg(*(F.max(name).alias(name) for name in ("in_use", "release", "rejected")))
    )
    return (
        versions.join(version_states, "edition_id", "left")
        .filter("in_use IS NOT TRUE")
        .selectExpr(
            "edition_id",
            *_POINTER_KEY,
            """CASE WHEN release.edition_id IS NOT NULL THEN 'replaced'
                    WHEN release IS NOT NULL THEN 'pruned'
                    WHEN rejected THEN 'rejected'
                    ELSE 'uncommitted' END AS cause""",
            "release.change_id AS released_by",
            "size(files) AS file_count",
            "aggregate(files, 0L, (sum, file) -> sum + coalesce(file.size_bytes, 0)) AS size_bytes",
        )
    )
