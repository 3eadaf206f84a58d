"""Repositories hosted on a service with atomic commits, such as the Hugging Face Hub.

Uploads have two phases, so that executors transfer data in parallel while commits stay small:
``send`` uploads one file's content and returns an upload handle, and ``commit`` atomically
publishes the files for a list of handles.
"""

import io
import os
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, collect_list, struct

from mensario.conventions import CARD_FILE, MANIFEST_FILE
from mensario.errors import CommitRejected, UsageError
from mensario.operators.batches import describe_commits
from mensario.operators.execution import create_empty_df, repartition_by_bytes
from mensario.operators.joins import upsert
from mensario.schemas import ENTRY_FIELDS, TABLES
from mensario.storage.files import BLOCK_BYTES, open_file, write_blocks
from mensario.storage.manifest_file import read_manifest, write_manifest
from mensario.storage.scratch import new_scratch_folder, stage, temporary_folder
from mensario.storage.versions import VersionedTable


class RepositoryHost(Protocol):
    def has(self, path: str) -> bool: ...

    def read(self, path: str) -> Iterator[bytes]: ...

    def send(self, path: str, location: str) -> bytes: ...

    def commit(self, upload_handles: list[bytes], message: str) -> None: ...


class HostedRepository:
    """An upload destination backed by a repository on ``host``.

    Every commit includes a ``manifest.json`` updated with its months, so commits run sequentially.
    """

    def __init__(self, spark: SparkSession, host: RepositoryHost):
        self.spark = spark
        self._host = host

    @property
    def entries(self) -> DataFrame:
        """The host's manifest entries, empty if absent. Raises ``UntrustedState`` if invalid."""
        if not self._host.has(MANIFEST_FILE):
            return create_empty_df(self.spark, TABLES["manifest_entries"])
        manifest_path = f"{new_scratch_folder(self.spark, 'hosted')}/{MANIFEST_FILE}"
        write_blocks(manifest_path, self._host.read(MANIFEST_FILE))
        return read_manifest(self.spark, manifest_path)

    def commit(self, months: DataFrame, source_root: str) -> DataFrame:
        """Like ``Repository.commit``, but reject any commit containing a metadata-only month."""
        host = self._host

        @arrow_udf("binary")
        def upload_files(paths: pa.Array, locations: pa.Array) -> pa.Array:
            files = zip(paths.to_pylist(), locations.to_pylist(), strict=True)
            upload_handles = (
                location and host.send(path, f"{source_root}/{location}")
                for path, location in files
            )
            return pa.array(upload_handles, pa.binary())

        months = repartition_by_bytes(
            stage(months, "sending"), "nvl2(location, parquet_bytes, 0)"
        )
        commits = describe_commits(
            months.withColumn(
                "ticket", upload_files.asNondeterministic()("file_path", "location")
            ),
            collect_list("ticket").alias("tickets"),
            collect_list(struct("entry_key", *ENTRY_FIELDS)).alias("entries"),
        )
        commits = stage(commits, "commits")
        manifest = VersionedTable(
            new_scratch_folder(self.spark, "hosted"), "entry_key", self.entries
        )
        rejections = []
        for commit in (
            commits.drop("entries").orderBy("family_key", "commit_no").toLocalIterator()
        ):
            entries = commits.filter(col("first_path") == commit.first_path)
            try:
                self._land(commit, entries.selectExpr("inline(entries)"), manifest)
            except CommitRejected as error:
                rejections.append((commit.first_path, str(error)))
        rejections_df = self.spark.createDataFrame(
            rejections, "first_path string, rejection string"
        )
        summary_df = commits.selectExpr(
            "* EXCEPT (tickets, entries)", "entries.entry_key AS entry_keys"
        )
        return summary_df.join(rejections_df, "first_path", "left")

    def write_manifest(self) -> None:
        """No-op, since every commit already includes the manifest."""

    def copy_card(self, card_path: str, *, update: bool = False) -> None:
        """Upload the dataset card if the host has none or ``update`` is set."""
        if update or not self._host.has(CARD_FILE):
            self._host.commit(
                [self._host.send(CARD_FILE, card_path)], f"Atualizar {CARD_FILE}"
            )

    def _land(self, commit: Row, entries: DataFrame, manifest: VersionedTable) -> None:
        if len(commit.tickets) < commit.files:
            raise CommitRejected("a month has no content to send")
        with temporary_folder(self.spark, "manifest") as folder:
            manifest_path = f"{folder}/{MANIFEST_FILE}"
            write_manifest(upsert(manifest.read(), entries, "entry_key"), manifest_path)
            upload_handles = [
                *map(bytes, commit.tickets),
                self._host.send(MANIFEST_FILE, manifest_path),
            ]
            self._host.commit(upload_handles, commit.message)
        manifest.upsert(entries)


@dataclass(frozen=True)
class HubHost:
    """A dataset repository on the Hugging Face Hub. Requires ``huggingface_hub`` on every node."""

    name: str
    token: str = field(repr=False)

    @classmethod
    def connect(
        cls, name: str, token: str | None = None, *, create: bool = False
    ) -> "HubHost":
        """Connect with a write token: ``token``, then ``HF_TOKEN``, then the cached login."""
        token = (
            token or os.environ.get("HF_TOKEN") or _import_huggingface_hub().get_token()
        )
        if not token:
            raise UsageError("no_token", "uploading needs a write token; set HF_TOKEN")
        client = _import_huggingface_hub().HfApi(token=token)
        if create:
            client.create_repo(name, repo_type="dataset", exist_ok=True)
        return cls(name, token)

    def has(self, path: str) -> bool:
        return self._client().file_exists(self.name, path, repo_type="dataset")

    def read(self, path: str) -> Iterator[bytes]:
        filesystem = _import_huggingface_hub().HfFileSystem(
            token=self.token, skip_instance_cache=True
        )
        with filesystem.open(f"datasets/{self.name}/{path}", "rb") as stream:
            while block := stream.read(BLOCK_BYTES):
                yield block

    def send(self, path: str, location: str) -> bytes:
        with io.BufferedReader(open_file(location)) as stream:
            operation = _import_huggingface_hub().CommitOperationAdd(path, stream)
            self._client().preupload_lfs_files(
                self.name, [operation], repo_type="dataset"
            )
            # Small text files skip LFS and keep their stream, so inline their bytes for the commit.
            if operation.path_or_fileobj is stream:
                stream.seek(0)
                operation.path_or_fileobj = stream.read()
        return pickle.dumps(operation)

    def commit(self, upload_handles: list[bytes], message: str) -> None:
        operations = [pickle.loads(handle) for handle in upload_handles]
        try:
            self._client().create_commit(
                self.name, operations, commit_message=message, repo_type="dataset"
            )
        except OSError as error:
            raise CommitRejected(str(error)) from error

    def _client(self):
        return _import_huggingface_hub().HfApi(token=self.token)


def _import_huggingface_hub():
    try:
        import huggingface_hub
    except ImportError as error:
        raise UsageError(
            "no_hub_library", "install huggingface_hub to upload there"
        ) from error
    return huggingface_hub
