"""Cache of converted monthly files, so that a retried or repeated push skips conversion."""

import logging
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from mensario.conventions import BUILD_INDEX_FILE, DATA_FOLDER
from mensario.errors import UntrustedState
from mensario.functions.keys import key_path
from mensario.operators.byte_streams import Batches, iter_rows, to_batches
from mensario.operators.execution import create_empty_df, repartition_across_cores
from mensario.operators.joins import hint_shuffle_join, upsert
from mensario.schemas import PROVENANCE, TABLES
from mensario.sources.listing import LISTING_SCHEMA, list_files
from mensario.sources.state import (
    normalize_build_records,
    explode_entries,
    parse_documents,
    with_build_files,
)
from mensario.storage.files import exists, file_size, escape_glob, open_file
from mensario.storage.manifest_file import read_manifest_in_chunks
from mensario.storage.month_files import read_source_digest
from mensario.storage.scratch import (
    new_scratch_folder,
    qualify_location,
    scratch_in,
    stage,
)
from mensario.storage.versions import VersionedTable

log = logging.getLogger(__name__)


class BuildCache:
    """Converted monthly files under ``root``, with an index of their provenance.

    The index is initialized from ``records`` if given, otherwise from ``build-index.json`` in
    ``root``. A corrupt index is treated as empty, which forces reconversion but never publishes
    bad data. ``files`` lists additional metadata-only builds whose content is not in this
    storage; a stored file with the same path takes precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        records: DataFrame | None = None,
        files: DataFrame | None = None,
    ):
        self.root = qualify_location(spark, root)
        self._spark = spark
        self._given_records = records
        self._given_files = files
        self._scratch = new_scratch_folder(spark, "opened")

    @cached_property
    def _index(self) -> VersionedTable:
        records = (
            self._read_document()
            if self._given_records is None
            else self._given_records
        )
        initial_df = records.select("entry_key", *PROVENANCE, "built_at")
        return VersionedTable(f"{self.root}/_index", "entry_key", initial_df)

    @cached_property
    def _listing(self) -> VersionedTable:
        provided_files = self._given_files
        initial_df = (
            create_empty_df(self._spark, LISTING_SCHEMA)
            if provided_files is None
            else provided_files
        )
        return VersionedTable(f"{self.root}/_listing", "file_path", initial_df)

    @property
    def records(self) -> DataFrame:
        return _read_or_empty(self._index)

    @property
    def files(self) -> DataFrame:
        """The current ``file_path``, ``size_bytes`` and ``location`` of every file."""
        stored_files = list_files(self._spark, self.root, DATA_FOLDER)
        return upsert(
            self._listed(),
            stored_files.selectExpr("*", "file_path AS location"),
            "file_path",
        )

    def builds(self, months: DataFrame | None = None) -> DataFrame:
        """Return build records with ``location`` and ``intact``, covering at least ``months``.

        Files are checked in storage, so a build is not intact if its file is truncated, missing,
        or was overwritten from another source by a run that stopped before updating the index.
        """
        records = self.records
        files = self._listed().selectExpr("*", "string(NULL) AS built_from")
        if exists(f"{self.root}/{DATA_FOLDER}"):
            if months is not None:
                records = records.join(
                    months.select("entry_key"), "entry_key", "left_semi"
                )
            files = upsert(
                files, stage(self._measured(records), "measured"), "file_path"
            )
        return with_build_files(records, hint_shuffle_join(files)).withColumn(
            "intact", expr("intact AND coalesce(built_from = source_sha256, true)")
        )

    def add(self, new_records: DataFrame) -> None:
        """Upsert index records for months already written. Unindexed files are never reused."""
        try:
            self._index.upsert(new_records)
        except UntrustedState:
            self._index.write(new_records)

    def unlist(self, files: DataFrame) -> None:
        """Remove each ``file_path`` from the provided listing, keeping its index record."""
        self._listing.write(self._listed().join(files, "file_path", "left_anti"))

    def _listed(self) -> DataFrame:
        return _read_or_empty(self._listing).selectExpr("*", "string(NULL) AS location")

    def _measured(self, records: DataFrame) -> DataFrame:
        root = self.root

        def read_file_metadata(path: str) -> tuple | None:
            if file_size(f"{root}/{path}") is None:
                return None
            with open_file(f"{root}/{path}") as stream:
                return path, stream.size(), path, read_source_digest(stream)

        def read_partition_metadata(batches: Batches) -> Batches:
            metadata_rows = filter(
                None, (read_file_metadata(path) for (path,) in iter_rows(batches))
            )
            return to_batches(
                metadata_rows, pa.string(), pa.int64(), pa.string(), pa.string()
            )

        paths = repartition_across_cores(
            records.select(key_path("entry_key").alias("path"))
        )
        return paths.mapInArrow(
            read_partition_metadata,
            f"{LISTING_SCHEMA}, location string, built_from string",
        )

    def _read_document(self) -> DataFrame:
        location = f"{self.root}/{BUILD_INDEX_FILE}"
        if not exists(location):
            return create_empty_df(self._spark, TABLES["build_records"])
        with scratch_in(self._scratch):
            parsed_df = read_manifest_in_chunks(self._spark, location)
            if parsed_df is None:
                raw_df = self._spark.read.text(escape_glob(location), wholetext=True)
                entries = parse_documents(raw_df.toDF("body")).select("entries")
                parsed_df = stage(entries, "build-index").dropna()
        if parsed_df.isEmpty():
            log.warning("%s is unusable and counts as empty", location)
        return normalize_build_records(explode_entries(parsed_df))


def _read_or_empty(table: VersionedTable) -> DataFrame:
    try:
        return table.read()
    except UntrustedState as error:
        log.warning("%s; it counts as empty", error)
        return table.initial.limit(0)
