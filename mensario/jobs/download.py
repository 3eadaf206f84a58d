"""Populate the download cache before a run."""

from pyspark.sql import DataFrame

from mensario.functions.urls import CACHE_FOLDER
from mensario.jobs.mirror import Mirror
from mensario.schemas import MONTH
from mensario.sources.listing import list_files
from mensario.storage.scratch import stage


def download_missing(mirror: Mirror) -> DataFrame:
    """Download the source file for every uncached month and record its digest in the registry.

    Returns those months with the ``outcome``, the downloaded file's size and digest, and the
    resulting ``registry_action``. A failed download does not block the others.
    """
    cache_root = mirror.registry.root
    cached_files = list_files(mirror.spark, cache_root, CACHE_FOLDER).selectExpr(
        "file_path AS cache_path"
    )
    missing = stage(
        mirror.sources.locate(mirror.catalog.months, download=False)
        .filter("NOT cached")
        .join(cached_files, "cache_path", "left_anti")
        .join(mirror.registry.digests, "cache_name", "left"),
        "missing",
    )
    downloaded = mirror.sources.download(missing, cache_root)
    if not downloaded.isEmpty():
        mirror.registry.note(downloaded)
    return missing.join(downloaded, "cache_path", "left").selectExpr(
        *MONTH,
        "url",
        "cache_path",
        "nvl2(source_sha256, 'downloaded', 'download_failed') AS outcome",
        "size_bytes",
        "source_sha256",
        """CASE WHEN source_sha256 IS NULL THEN NULL
                WHEN registered_sha256 IS NULL THEN 'inserted'
                WHEN registered_sha256 = source_sha256 THEN 'confirmed'
                ELSE 'replaced' END AS registry_action""",
    )
