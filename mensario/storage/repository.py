"""The published repository: one plain Parquet file per month, plus the manifest that lists them."""

import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    struct,
)

from mensario.conventions import CARD_FILE, DATA_FOLDER, MANIFEST_FILE
from mensario.errors import CommitRejected
from mensario.functions.keys import key_path, parse_entry_key
from mensario.operators.batches import describe_commits
from mensario.operators.execution import (
    create_empty_df,
    run_concurrently,
    repartition_across_cores,
    repartition_by_bytes,
    clone_session,
)
from mensario.operators.joins import upsert
from mensario.schemas import ENTRY_FIELDS, MONTH, TABLES
from mensario.sources.listing import list_files
from mensario.storage.card import build_dataset_index, write_card
from mensario.storage.files import (
    list_children,
    copy_file,
    exists,
    is_folder,
    escape_glob,
    move_file,
    read_blocks,
    is_safe_relative_path,
    write_blocks,
)
from mensario.storage.manifest_file import read_manifest, write_manifest
from mensario.storage.month_files import read_footer_metadata
from mensario.storage.scratch import (
    new_scratch_folder,
    qualify_location,
    scratch_in,
    stage,
    working_folder,
)
from mensario.storage.versions import VersionedTable

_INCOMING_FOLDER = "_incoming"
# Commit metadata stored in the manifest alongside an entry's provenance; null unless committed here.
# A month committed from a listing alone has no location.
_COMMIT_COLUMN_TYPES = {"location": "string", "commit_no": "int", "run_id": "string"}


class Repository:
    """The published months under ``root``, each stored at ``data/<family>/<period>.parquet``.

    Data is first uploaded as staged files (drafts) that are invisible to readers. Each commit is
    then recorded as one small file listing its entries and staged files, which are immediately
    renamed to their final paths. Reads through this class see a commit's data and entries
    atomically, even if a run fails between two renames; the next write completes the remaining
    ones. Recorded commits are merged into the manifest table afterwards.

    Until its first version is written, the manifest defaults to ``entries``, then ``manifest.json``,
    then an empty table. An invalid ``manifest.json`` raises ``UntrustedState`` on first use.
    ``files`` lists months published by other writers; by default the ``data`` folder is scanned.
    ``guard`` is called for each commit after its data is staged and may raise ``CommitRejected``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        entries: DataFrame | None = None,
        files: DataFrame | None = None,
        guard: Callable[[dict], None] | None = None,
    ):
        self.root = qualify_location(spark, root)
        self.spark = spark
        self._given_files = files
        self._guard = guard
        self._given_entries = entries
        self._scratch = new_scratch_folder(spark, "opened")

    @cached_property
    def _manifest(self) -> VersionedTable:
        if exists(manifest_path := f"{self.root}/{MANIFEST_FILE}"):
            with scratch_in(self._scratch):
                manifest_df = read_manifest(self.spark, manifest_path)
        else:
            manifest_df = create_empty_df(self.spark, TABLES["manifest_entries"])
        initial_df = manifest_df if self._given_entries is None else self._given_entries
        null_commit_cols = (
            f"{dtype}(NULL) AS {name}" for name, dtype in _COMMIT_COLUMN_TYPES.items()
        )
        initial_df = initial_df.selectExpr(
            "entry_key", *ENTRY_FIELDS, *null_commit_cols
        )
        return VersionedTable(f"{self.root}/_manifest", "entry_key", initial_df)

    @property
    def changed(self) -> bool:
        """Whether this library has ever committed or recorded anything in this repository."""
        return self._manifest.version > 0 or exists(self._commit_folder())

    @property
    def entries(self) -> DataFrame:
        """A snapshot of the current manifest, unaffected by later commits."""
        merged_df = self._manifest.read()
        unmerged_df = self._unfolded("entries")
        return (
            merged_df
            if unmerged_df is None
            else upsert(merged_df, unmerged_df, "entry_key")
        )

    @property
    def files(self) -> DataFrame:
        """``file_path`` and ``size_bytes`` of every published file, with or without an entry."""
        listing_df = self._given_files
        committed_df = self.entries.filter("commit_no IS NOT NULL")
        if listing_df is None:
            listing_df = list_files(self.spark, self.root, DATA_FOLDER)
            committed_df = committed_df.filter("location IS NULL")
        file_cols = {
            "file_path": key_path("entry_key"),
            "size_bytes": col("parquet_bytes"),
        }
        return upsert(listing_df, committed_df.withColumns(file_cols), "file_path")

    @cached_property
    def files_at_start(self) -> DataFrame:
        """The file listing, cached on first access."""
        if self._given_files is not None:
            return self._given_files
        with scratch_in(self._scratch):
            return list_files(self.spark, self.root, DATA_FOLDER)

    @property
    def months(self) -> DataFrame:
        """The entries whose data can be read, with ``family_key``, ``period`` and ``location``."""
        entries = self.entries.withColumns(
            {**parse_entry_key(), "file_path": key_path("entry_key")}
        )
        if self._given_files is None:
            listing_df = self.files_at_start.selectExpr(
                "file_path", "file_path AS found"
            )
            entries = entries.join(listing_df, "file_path", "left").withColumn(
                "location", expr("nvl2(commit_no, location, found)")
            )
        if (moves_df := self._unfolded("moves")) is not None:
            pending_moves_df = moves_df.join(self._drafts(), "draft", "left_semi")
            entries = entries.join(pending_moves_df, "file_path", "left")
            entries = entries.withColumn("location", coalesce("draft", "location"))
        return entries.filter("location IS NOT NULL").drop("found", "draft")

    def abandoned_drafts(self) -> DataFrame:
        """Return ``file_path`` and ``size_bytes`` of uncommitted files staged by interrupted runs."""
        staged_df = self._drafts()
        moves_df = self._unfolded("moves")
        if moves_df is not None:
            staged_df = staged_df.join(moves_df, "draft", "left_anti")
        return staged_df.withColumnRenamed("draft", "file_path")

    def with_entry_fields(
        self, rows: DataFrame, fields: Sequence[str], condition: str = "true"
    ) -> DataFrame:
        """Left join manifest ``fields`` on ``entry_key``; they are null unless ``condition`` holds."""
        lookup_df = self.entries.selectExpr("entry_key", "struct(*) AS entry")
        return rows.join(lookup_df, "entry_key", "left").selectExpr(
            *rows.columns,
            *(f"if({condition}, entry.{name}, NULL) AS {name}" for name in fields),
        )

    def shapes(self) -> DataFrame:
        """Return the row count and columns of each readable month from its Parquet footer."""
        return read_footer_metadata(self.months, self.root)

    def read_family(self, family_key: str) -> DataFrame:
        """Read all months of a family as one DataFrame, merging schemas by exact column name.

        If two column names differ only in case, the result is bound to a case-sensitive session.
        """
        months = (
            self.months.filter(col("family_key") == family_key)
            .select("location")
            .collect()
        )
        if not months:
            raise LookupError(f"{self.root} holds no month of {family_key}")
        paths = sorted(escape_glob(f"{self.root}/{month.location}") for month in months)
        case_sensitive_spark = clone_session(
            self.spark, {"spark.sql.caseSensitive": "true"}
        )
        df = case_sensitive_spark.read.option("mergeSchema", "true").parquet(*paths)
        if len({name.lower() for name in df.columns}) < len(df.columns):
            return df
        return self.spark.read.schema(df.schema).parquet(*paths)

    def commit(
        self, months: DataFrame, source_root: str, run_id: str | None = None
    ) -> DataFrame:
        """Publish ``months``, stored under ``source_root``, in their assigned commits.

        The input has the entry fields, a ``location`` and a ``commit_no``. Returns one row per
        commit with its ``message``, its ``entry_keys`` and a ``rejection`` that is null on success.
        A rejected commit changes nothing, leaves no files behind and does not block other commits.
        """
        self._complete_commits()
        columns = (
            *MONTH,
            "entry_key",
            "file_path",
            *ENTRY_FIELDS,
            "location",
            "commit_no",
        )
        months = months.select(
            *columns, lit(run_id or uuid.uuid4().hex).alias("run_id")
        )
        with ExitStack() as cleanup:
            staging_folder = cleanup.enter_context(
                working_folder(self.root, _INCOMING_FOLDER)
            )
            commits = describe_commits(
                self._send(stage(months, "sending"), source_root, staging_folder),
                collect_list(struct(self._manifest.initial.columns)).alias("entries"),
                expr(
                    "collect_list(nvl2(location, struct(draft, file_path), NULL)) AS moves"
                ),
                expr("max(fault) AS fault"),
            )
            commits = stage(self._land(commits), "commits")
            accepted_df = commits.filter("rejection IS NULL")
            run_concurrently(
                self.spark, cleanup.close, lambda: self._fold_known_commits(accepted_df)
            )
        return commits.drop("entries")

    def record(self, entries: DataFrame) -> None:
        """Upsert metadata-only entries as a single new manifest version."""
        self._complete_commits()
        commit_metadata_df = self.entries.select("entry_key", *_COMMIT_COLUMN_TYPES)
        updates_df = entries.select("entry_key", *ENTRY_FIELDS)
        self._manifest.upsert(updates_df.join(commit_metadata_df, "entry_key", "left"))

    def write_manifest(self) -> None:
        """Bring ``manifest.json`` up to date. It only ever names data that is in place."""
        self._complete_commits()
        manifest_path = f"{self.root}/{MANIFEST_FILE}"
        marker_path = f"{self._manifest.folder}/{self._manifest.version:08d}.written"
        if self.changed and not (exists(marker_path) and exists(manifest_path)):
            write_manifest(self.entries, manifest_path)
            write_blocks(marker_path, [])

    def write_card(
        self, families: DataFrame, *, update: bool = False, **front_matter
    ) -> None:
        """Write the dataset card if it is missing or ``update`` is set."""
        location = f"{self.root}/{CARD_FILE}"
        if update or not exists(location):
            write_card(
                build_dataset_index(families, self.entries),
                location,
                update=True,
                **front_matter,
            )

    def copy_card(self, source_path: str, *, update: bool = False) -> None:
        """Copy a dataset card into this repository if it has none or ``update`` is set."""
        if update or not exists(f"{self.root}/{CARD_FILE}"):
            write_blocks(f"{self.root}/{CARD_FILE}", read_blocks(source_path))

    def _commit_folder(self) -> str:
        return f"{self.root}/_commits/after-{self._manifest.version:08d}"

    def _unfolded(self, field: str) -> DataFrame | None:
        """Read the ``entries`` or ``moves`` of commits not yet merged into the manifest."""
        if not exists(folder := self._commit_folder()):
            return None
        entry_type = self._manifest.initial.schema.simpleString()
        schema = f"entries array<{entry_type}>, moves array<struct<draft: string, file_path: string>>"
        commits = self.spark.read.json(escape_glob(folder), schema, mode="FAILFAST")
        return commits.selectExpr(f"inline({field})")

    def _drafts(self) -> DataFrame:
        return list_files(self.spark, self.root, _INCOMING_FOLDER).withColumnRenamed(
            "file_path", "draft"
        )

    def _fold_commits(self) -> None:
        if (unmerged_df := self._unfolded("entries")) is not None:
            self._manifest.upsert(unmerged_df)

    def _fold_known_commits(self, accepted_df: DataFrame) -> None:
        """Merge commits into the manifest, rereading commit files only if storage has others too."""
        commit_file_count = sum(
            name.endswith(".json") for name, _ in list_children(self._commit_folder())
        )
        if commit_file_count and commit_file_count == accepted_df.count():
            self._manifest.upsert(accepted_df.selectExpr("inline(entries)"))
        else:
            self._fold_commits()

    def _complete_commits(self) -> None:
        """Finish the renames and manifest merge for commits recorded by an interrupted run."""
        if (moves_df := self._unfolded("moves")) is None:
            return
        root = self.root

        @arrow_udf("boolean")
        def promote_files(moves: pa.Array) -> pa.Array:
            return pa.array(
                [_promote_staged_file(root, move) for move in moves.to_pylist()],
                pa.bool_(),
            )

        stage(
            repartition_across_cores(moves_df).select(
                promote_files(struct("*")).alias("moved")
            ),
            "completed",
        )
        self._fold_commits()

    def _send(
        self, months: DataFrame, source_root: str, staging_folder: str
    ) -> DataFrame:
        """Stage each month at its ``draft`` path, reporting commit-blocking errors in ``fault``."""
        root = self.root

        def upload_month(month: dict) -> str | None:
            if month["location"] is None:
                return None
            if not is_safe_relative_path(month["file_path"]) or is_folder(
                f"{root}/{month['file_path']}"
            ):
                return f"no file can be put at {month['file_path']}"
            size = copy_file(
                f"{source_root}/{month['location']}", f"{root}/{month['draft']}"
            )
            if size is None or month["parquet_bytes"] not in (size, None):
                return "a build is missing or has not its recorded size"
            return None

        @arrow_udf("string")
        def upload_months(months: pa.Array) -> pa.Array:
            return pa.array(map(upload_month, months.to_pylist()), pa.string())

        month_struct = struct("location", "draft", "file_path", "parquet_bytes")
        # Shard by hash prefix to avoid contention between tasks creating files in one folder.
        path_expr = "concat(left(sha1(file_path), 2), '/', sha1(file_path), '.parquet')"
        staged_df = (
            repartition_by_bytes(months, "nvl2(location, parquet_bytes, 0)")
            .withColumn("draft", expr(f"concat('{staging_folder}/', {path_expr})"))
            .withColumn("fault", upload_months.asNondeterministic()(month_struct))
            .withColumn("location", expr("nvl2(location, file_path, NULL)"))
        )
        return repartition_across_cores(staged_df, "family_key")

    def _land(self, commits: DataFrame) -> DataFrame:
        """Write each commit file and promote its staged files. Task retries are idempotent."""
        root = self.root
        folder = self._commit_folder()
        guard = self._guard

        def try_commit(payload: str) -> str | None:
            commit = json.loads(payload)
            commit_path = f"{folder}/{uuid.uuid5(uuid.NAMESPACE_URL, commit['first_path']).hex}.json"
            if not exists(commit_path):
                if "fault" in commit:
                    return commit["fault"]
                try:
                    if guard:
                        guard(commit)
                except CommitRejected as rejection:
                    return str(rejection)
                write_blocks(commit_path, [payload.encode()])
            for move in commit["moves"]:
                _promote_staged_file(root, move)
            return None

        @arrow_udf("string")
        def apply_commits(payloads: pa.Array) -> pa.Array:
            return pa.array(map(try_commit, payloads.to_pylist()), pa.string())

        return (
            commits.sortWithinPartitions("family_key", "commit_no")
            .withColumn(
                "rejection",
                apply_commits.asNondeterministic()(expr("to_json(struct(*))")),
            )
            .withColumn("entry_keys", col("entries.entry_key"))
            .drop("moves", "fault")
        )


def _promote_staged_file(root: str, move: dict) -> bool:
    return move_file(f"{root}/{move['draft']}", f"{root}/{move['file_path']}")
