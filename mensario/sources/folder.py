"""Source store backed by a download cache on shared storage."""

import posixpath
import re
from collections.abc import Collection, Iterator
from contextlib import suppress
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, regexp_replace, xxhash64

from mensario.functions.urls import CACHE_FOLDER, cache_path
from mensario.operators.byte_streams import (
    DIGEST_SCHEMA,
    LINE_SCHEMA,
    Batches,
    split_stream_lines,
    digest_stream,
    iter_rows,
    to_record_batch,
    to_batches,
)
from mensario.operators.execution import repartition_by_bytes
from mensario.settings import CHUNK_BYTES, MAX_RECORD_BYTES, PART_BYTES
from mensario.sources.downloads import WEB_SCHEMES, download_files
from mensario.sources.listing import list_files
from mensario.sources.store import SourceStore
from mensario.storage.files import (
    BLOCK_BYTES,
    escape_glob,
    open_file,
    get_path,
    read_blocks,
)
from mensario.storage.registry import DigestRegistry
from mensario.storage.scratch import (
    new_scratch_folder,
    qualify_location,
    scratch_in,
    stage,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class FolderSourceStore(SourceStore):
    """Reads the files under ``<root>/files`` in place, by byte range.

    A line's ``line_no`` is its byte offset. Missing files are downloaded on the executors, only
    from URLs with a scheme in ``schemes``; if it is empty, every download fails without a request.

    Hashing every file on each run requires a full scan of the cache. ``trust_registry`` reuses
    the digest recorded at download time instead, which won't detect a file modified in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        schemes: Collection[str] = WEB_SCHEMES,
        trust_registry: bool = False,
    ):
        self.root = qualify_location(spark, root)
        self.registry = DigestRegistry(spark, self.root)
        self._spark = spark
        self._schemes = tuple(schemes)
        self._trust_registry = trust_registry
        self._scratch = new_scratch_folder(spark, "opened")

    @cached_property
    def files(self) -> DataFrame:
        """The cache's file listing. IDs are path hashes, so they are stable across downloads."""
        with scratch_in(self._scratch):
            listing = list_files(self._spark, self.root, CACHE_FOLDER)
        files = listing.selectExpr(
            "xxhash64(file_path) AS file_id", "file_path AS file_uri", "size_bytes"
        )
        collision = files.groupBy("file_id").count().filter("count > 1").first()
        if collision:
            raise RuntimeError(
                f"two cached files have the id {collision.file_id}; rename one"
            )
        return files

    def landings(self) -> DataFrame:
        """Stream the ``file_id`` and ``file_uri`` of files as they arrive in the cache.

        Spark's file source tracks files by name and skips empty ones, so it doesn't emit a file
        that is overwritten in place. A regular push compares digests and picks those up.
        """
        reader = self._spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.option("recursiveFileLookup", "true")
        file_stream = reader.load(f"{escape_glob(self.root)}/{CACHE_FOLDER}/*")
        root_pattern = re.escape(
            posixpath.normpath(get_path(self.root) or "/").rstrip("/")
        )
        file_uri = regexp_replace("path", rf"\A[^:/]+:(//[^/]*)?{root_pattern}/", "")
        return file_stream.select(
            xxhash64(file_uri).alias("file_id"), file_uri.alias("file_uri")
        )

    def refresh(self) -> None:
        vars(self).pop("files", None)

    def locate(self, months: DataFrame, *, download: bool) -> DataFrame:
        cached_files = self.files.selectExpr("file_uri AS cache_path", "true AS cached")
        located = months.join(cached_files, "cache_path", "left").fillna(
            {"cached": False}
        )
        if download and self._schemes:
            downloaded = self.download(located.filter("NOT cached"), self.root)
            if not downloaded.isEmpty():
                self.registry.note(downloaded)
                self.refresh()
        ids = self.files.selectExpr("file_uri AS cache_path", "file_id")
        return located.join(ids, "cache_path", "left")

    def download(self, months: DataFrame, folder: str) -> DataFrame:
        return download_files(months, folder, self._schemes).filter(
            "source_sha256 IS NOT NULL"
        )

    def lines(self, selected_files: DataFrame | None = None) -> DataFrame:
        root = self.root
        part_bytes = PART_BYTES.of(self._spark)
        max_line_bytes = MAX_RECORD_BYTES.of(self._spark)

        def read_ranges(batches: Batches) -> Batches:
            for file_id, path, start in iter_rows(batches):
                for offsets, lines in _read_lines_in_range(
                    f"{root}/{path}", start, start + part_bytes, max_line_bytes
                ):
                    yield to_record_batch(
                        pa.repeat(file_id, len(lines)), offsets, lines
                    )

        files = self._only(selected_files).filter("size_bytes > 0")
        ranges = files.selectExpr(
            "*", f"explode(sequence(0L, size_bytes - 1, {part_bytes}L)) AS start"
        )
        ranges = repartition_by_bytes(
            ranges, f"least({part_bytes}, size_bytes - start)"
        )
        lines = ranges.select("file_id", "file_uri", "start").mapInArrow(
            read_ranges, LINE_SCHEMA
        )
        return lines.selectExpr(
            "*", f"line_no DIV {CHUNK_BYTES.of(self._spark)} AS chunk_no"
        )

    def line_table(self, selected_files: DataFrame | None = None) -> DataFrame:
        """Stage the lines so validation and conversion see the same data even if the files change.

        Spark's text source can't be used here: it provides no offsets, strips BOMs and line
        endings, decompresses by extension, and skips names that start with an underscore or a dot.
        """
        return stage(self.lines(selected_files), "lines")

    def with_digests(self, rows: DataFrame) -> DataFrame:
        """Add each file's size and digest.

        A missing or inaccessible file gets a null ``file_id``, so only its own month fails.
        """
        root = self.root

        def digest_file(path: str) -> tuple[int | None, str | None]:
            try:
                return digest_stream(read_blocks(f"{root}/{path}"))
            except (FileNotFoundError, PermissionError):
                return None, None

        def digest_batches(batches: Batches) -> Batches:
            digests = (
                (file_id, *digest_file(path)) for file_id, path in iter_rows(batches)
            )
            return to_batches(digests, pa.int64(), pa.int64(), pa.string())

        registered = self.registry.digests.filter(lit(self._trust_registry))
        registered = registered.select(
            cache_path("cache_name").alias("file_uri"), "registered_sha256"
        )
        files = stage(self._only(rows).join(registered, "file_uri", "left"), "files")
        to_hash = repartition_by_bytes(
            files.filter("registered_sha256 IS NULL"), "size_bytes"
        )
        to_hash = to_hash.select("file_id", "file_uri")
        digests = to_hash.mapInArrow(
            digest_batches, f"file_id bigint, {DIGEST_SCHEMA}"
        ).union(files.filter("registered_sha256 IS NOT NULL").drop("file_uri"))
        joined = rows.join(stage(digests, "digests"), "file_id", "left")
        return joined.withColumn("file_id", expr("nvl2(source_sha256, file_id, NULL)"))

    def _only(self, selected_files: DataFrame | None) -> DataFrame:
        if selected_files is None:
            return self.files
        return self.files.join(selected_files.select("file_id"), "file_id", "left_semi")


def _read_lines_in_range(
    location: str, start: int, stop: int, max_line_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield the offsets and full lines that start in the byte range, or nothing for a missing file."""
    with suppress(FileNotFoundError), open_file(location) as stream:
        read_start = _find_line_start(stream, start, min(stop, stream.size()))
        read_end = (
            _find_line_start(stream, stop, stream.size())
            if read_start < stop
            else read_start
        )
        blocks = (
            stream.read_at(min(BLOCK_BYTES, read_end - pos), pos)
            for pos in range(read_start, read_end, BLOCK_BYTES)
        )
        yield from split_stream_lines(blocks, max_line_bytes, read_start)


def _find_line_start(stream: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start at or after ``offset``, or ``limit`` if none comes before it."""
    if offset == 0:
        return 0
    buffer_size = 1 << 16
    for pos in range(offset - 1, limit, buffer_size):
        newline_index = stream.read_at(min(buffer_size, limit - pos), pos).find(b"\n")
        if newline_index >= 0:
            return pos + newline_index + 1
    return limit
