"""Download files in parallel on the executors."""

from collections.abc import Collection, Iterator
from http.client import HTTPException
from urllib.parse import quote, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from mensario.errors import DownloadFailed
from mensario.operators.byte_streams import (
    DIGEST_SCHEMA,
    Batches,
    iter_rows,
    store_file,
    to_batches,
)
from mensario.settings import MAX_CONNECTIONS
from mensario.storage.files import BLOCK_BYTES
from mensario.storage.scratch import stage

WEB_SCHEMES = ("http", "https")

_TIMEOUT_SECONDS = 120
_URL_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"


def download_files(urls: DataFrame, folder: str, schemes: Collection[str]) -> DataFrame:
    """Download each ``url`` atomically to its ``cache_path`` under ``folder``.

    Returns ``cache_path``, ``size_bytes`` and ``source_sha256``; the last two are null on failure.
    URLs come from the portal, so only those with a scheme in ``schemes`` are allowed.
    """

    def download_batches(batches: Batches) -> Batches:
        rows = (
            (path, *store_file(folder, path, _download(url, schemes)))
            for path, url in iter_rows(batches)
        )
        return to_batches(rows, pa.string(), pa.int64(), pa.string())

    spark = urls.sparkSession
    num_partitions = min(
        MAX_CONNECTIONS.of(spark), spark.sparkContext.defaultParallelism
    )
    partitioned = urls.select("cache_path", "url").repartition(num_partitions)
    return stage(
        partitioned.mapInArrow(download_batches, f"cache_path string, {DIGEST_SCHEMA}"),
        "downloaded",
    )


def _download(url: str, schemes: Collection[str]) -> Iterator[bytes]:
    """Stream a URL's content. Raises :class:`DownloadFailed` on a failed or partial download."""
    try:
        if urlsplit(url).scheme not in schemes:
            raise DownloadFailed(f"downloads from {url} are not allowed")
        with urlopen(
            quote(url, safe=_URL_PUNCTUATION), timeout=_TIMEOUT_SECONDS
        ) as response:
            content_length, bytes_read = response.headers.get("Content-Length"), 0
            while block := response.read(BLOCK_BYTES):
                bytes_read += len(block)
                yield block
        if content_length is not None and int(content_length) != bytes_read:
            raise DownloadFailed(f"{url} gave {bytes_read} of {content_length} bytes")
    except (HTTPException, OSError, ValueError) as error:
        raise DownloadFailed(f"the download of {url} failed: {error}") from error
