"""Assemble a mirror's components from storage folders or from a folder of tables."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import SparkSession

from mensario.sources.catalog import Catalog
from mensario.sources.downloads import WEB_SCHEMES
from mensario.sources.folder import FolderSourceStore
from mensario.sources.store import SourceStore
from mensario.sources.tables import Tables
from mensario.storage.build_cache import BuildCache
from mensario.storage.registry import DigestRegistry
from mensario.storage.repository import Repository
from mensario.storage.scratch import new_scratch_folder


@dataclass(frozen=True)
class Mirror:
    """The catalog, source store, digest registry, build cache and repository of a mirror."""

    catalog: Catalog
    sources: SourceStore
    registry: DigestRegistry
    builds: BuildCache
    repository: Repository

    @property
    def spark(self) -> SparkSession:
        return self.catalog.families.sparkSession

    @classmethod
    def from_folders(
        cls,
        catalog: Catalog,
        *,
        cache: str,
        builds: str,
        repository: str,
        download_schemes: Collection[str] = WEB_SCHEMES,
        trust_registry: bool = False,
    ) -> "Mirror":
        """Create a mirror on shared storage. Missing folders are treated as empty.

        ``download_schemes`` and ``trust_registry`` are passed to :class:`FolderSourceStore`.
        """
        spark = catalog.families.sparkSession
        sources = FolderSourceStore(
            spark, cache, schemes=download_schemes, trust_registry=trust_registry
        )
        stores = BuildCache(spark, builds), Repository(spark, repository)
        return cls(catalog, sources, sources.registry, *stores)

    @classmethod
    def from_tables(
        cls,
        tables: Tables,
        root: str | None = None,
        *,
        manifest: bool = True,
        builds: bool = True,
        listing: bool = False,
    ) -> "Mirror":
        """Create a mirror that reads its sources from ``tables`` and writes only under ``root``.

        The flags select the initial state to load from the tables: the manifest, the build cache
        and the repository file listing. Anything not selected starts empty, and state left in
        ``root`` by earlier runs takes precedence. ``root`` defaults to a new scratch folder.
        """
        spark = tables.spark
        root = root or new_scratch_folder(spark, "mirror")
        return cls(
            tables.catalog,
            tables.sources,
            DigestRegistry(spark, f"{root}/cache", tables.read("digest_registry")),
            BuildCache(
                spark,
                f"{root}/builds",
                records=tables.build_records if builds else None,
                files=tables.read("build_files") if builds else None,
            ),
            Repository(
                spark,
                f"{root}/repository",
                entries=tables.entries if manifest else None,
                files=tables.read("repo_files") if listing else None,
            ),
        )
