"""A keyed Parquet table in which every write creates a new numbered version."""

import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mensario.conventions import SCHEMA_VERSION
from mensario.errors import UntrustedState
from mensario.operators.joins import upsert
from mensario.storage.files import (
    list_children,
    exists,
    escape_glob,
    read_blocks,
    write_blocks,
)
from mensario.storage.scratch import save_table

_COMMIT_MARKER = "_VERSION.json"
_MAX_DELTA_VERSIONS = 8


class VersionedTable:
    """A table that reads its latest committed version, or ``initial`` if there is none.

    A version is either a full snapshot or a delta on the earlier versions listed in ``over``. The
    commit marker is written last, so partial writes are never read, and DataFrames read earlier
    stay valid because nothing is overwritten. Assumes a single writer at a time.
    """

    def __init__(self, folder: str, key: str, initial: DataFrame):
        self.folder = folder
        self.key = key
        self.initial = initial

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if there is none."""
        for candidate in sorted(self._attempts(), reverse=True):
            if exists(f"{self._folder_of(candidate)}/{_COMMIT_MARKER}"):
                return candidate
        return 0

    def read(self) -> DataFrame:
        """Read the current rows. Raises :class:`UntrustedState` on a commit marker mismatch."""
        if not (version_sizes := self._layers()):
            return self.initial
        snapshot, *deltas = version_sizes
        snapshot_df = self._rows(snapshot)
        if not deltas:
            return snapshot_df
        return upsert(snapshot_df, self._latest(deltas), self.key).select(
            snapshot_df.columns
        )

    def write(self, df: DataFrame) -> None:
        """Commit ``df`` as a new full snapshot."""
        self._save(df, [])

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` by key.

        Updates are written as a delta. Deltas are compacted periodically, and the snapshot is
        rewritten once they exceed its size, so cost scales with the changes rather than the table.
        """
        version_sizes = self._layers()
        snapshot, *deltas = version_sizes or [None]
        if (
            snapshot is None
            or sum(version_sizes[delta] for delta in deltas) > version_sizes[snapshot]
        ):
            self.write(upsert(self.read(), updates_df, self.key))
        elif len(deltas) >= _MAX_DELTA_VERSIONS:
            self._save(upsert(self._latest(deltas), updates_df, self.key), [snapshot])
        else:
            self._save(updates_df, list(version_sizes))

    def _save(self, df: DataFrame, base_versions: list[int]) -> None:
        folder = self._folder_of(max(self._attempts(), default=0) + 1)
        save_table(df.to(self.initial.schema.toNullable()).hint("rebalance"), folder)
        write_blocks(
            f"{folder}/{_COMMIT_MARKER}",
            [
                json.dumps(
                    _compute_version_stats(folder) | {"over": base_versions}
                ).encode()
            ],
        )

    def _layers(self) -> dict[int, int]:
        """Return the size in bytes of the current snapshot and its deltas by version, oldest first."""
        if not (version := self.version):
            return {}
        versions = [*self._checked_seal(version).get("over", []), version]
        return {v: self._checked_seal(v)["bytes"] for v in versions}

    def _checked_seal(self, version: int) -> dict:
        folder = self._folder_of(version)
        try:
            marker = json.loads(b"".join(read_blocks(f"{folder}/{_COMMIT_MARKER}")))
        except (FileNotFoundError, ValueError):
            marker = None
        if (
            not isinstance(marker, dict)
            or marker | _compute_version_stats(folder) != marker
        ):
            raise UntrustedState(f"{folder} is incomplete or of another schema version")
        return marker

    def _rows(self, version: int) -> DataFrame:
        reader = self.initial.sparkSession.read.schema(self.initial.schema)
        return reader.parquet(escape_glob(self._folder_of(version)))

    def _latest(self, versions: list[int]) -> DataFrame:
        if len(versions) == 1:
            return self._rows(*versions)
        versioned_dfs = (
            self._rows(v).selectExpr("struct(*) AS row", f"{v} AS version")
            for v in versions
        )
        by_key = reduce(DataFrame.union, versioned_dfs).groupBy(f"row.{self.key}")
        return by_key.agg(expr("max_by(row, version) AS row")).select("row.*")

    def _attempts(self) -> list[int]:
        return [int(name) for name, _ in list_children(self.folder) if name.isdecimal()]

    def _folder_of(self, version: int) -> str:
        return f"{self.folder}/{version:08d}"


def _compute_version_stats(folder: str) -> dict:
    sizes = [size for name, size in list_children(folder) if name.endswith(".parquet")]
    return {"schema_version": SCHEMA_VERSION, "files": len(sizes), "bytes": sum(sizes)}
