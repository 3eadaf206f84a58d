"""Read a mirror's inputs and state from a folder of Parquet tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mensario.schemas import TABLES
from mensario.sources.catalog import Catalog
from mensario.sources.state import (
    normalize_build_records,
    normalize_entries,
    with_build_files,
)
from mensario.sources.store import LineTableStore
from mensario.storage.files import escape_glob


class Tables:
    """Reads each table in ``TABLES`` from ``<folder>/<name>.parquet``, a file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._pattern = escape_glob(str(folder).rstrip("/"))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self._pattern}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read the table as a stream, including files added later. The table must already exist."""
        reader = self.spark.readStream.schema(self.read(name).schema)
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source requires a directory unless the path is a glob pattern.
        return reader.parquet(f"{self._pattern}/{{{name}.parquet}}")

    @cached_property
    def families(self) -> DataFrame:
        return self.read("dataset_families")

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog(self.families, self.read("catalog_resources"))

    @cached_property
    def sources(self) -> LineTableStore:
        return LineTableStore(
            lambda: (self.read("source_files"), self.read("source_lines"))
        )

    @cached_property
    def located(self) -> DataFrame:
        """The catalog's months with their source ``file_id``, null if there is no source file."""
        return self.sources.locate(self.catalog.months, download=True)

    @cached_property
    def entries(self) -> DataFrame:
        return normalize_entries(self.read("manifest_entries"))

    @cached_property
    def build_records(self) -> DataFrame:
        return normalize_build_records(self.read("build_records"))

    @cached_property
    def builds(self) -> DataFrame:
        return with_build_files(self.build_records, self.read("build_files"))
