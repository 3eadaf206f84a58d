"""Storage-independent access to source files."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from mensario.operators.byte_streams import (
    digest_files,
    digest_stream,
    join_by_file,
    save_files,
)
from mensario.operators.joins import join_salted
from mensario.operators.profiles import CHUNK_KEY
from mensario.settings import CHUNK_LINES
from mensario.storage.files import escape_glob
from mensario.storage.scratch import stage, temporary_folder

_LISTED_FILE_IDS = 1000
_BROADCAST_FILE_IDS = 4_000_000


class SourceStore(ABC):
    """A set of source files, read as lines.

    A *line* includes its trailing LF and has a ``line_no`` that increases in file order. A *chunk*
    is a short range of line numbers. Lines are counted per chunk, and chunks are grouped into
    evenly sized *parts* (input splits) to distribute a file across tasks.
    """

    files: DataFrame

    @abstractmethod
    def locate(self, months: DataFrame, *, download: bool) -> DataFrame:
        """Add ``cached`` and ``file_id``, falling back to a download on a cache miss if allowed."""

    @abstractmethod
    def download(self, months: DataFrame, folder: str) -> DataFrame:
        """Download each month's ``url`` to its ``cache_path`` under ``folder``.

        Returns ``cache_path``, ``size_bytes`` and ``source_sha256`` for successful downloads.
        """

    @abstractmethod
    def lines(self, selected_files: DataFrame | None = None) -> DataFrame:
        """Read the lines of the selected files, or of all files by default.

        Returns ``file_id``, ``chunk_no``, ``line_no`` and ``raw_bytes``.
        """

    @abstractmethod
    def with_digests(self, rows: DataFrame) -> DataFrame:
        """Add each file's ``size_bytes`` and ``source_sha256``, null where ``file_id`` is null."""

    @abstractmethod
    def refresh(self) -> None:
        """Refresh the listing to pick up files added since the store was first read."""

    def line_table(self, selected_files: DataFrame | None = None) -> DataFrame:
        """Return :meth:`lines` in a form that Spark's native reader can scan repeatedly."""
        return self.lines(selected_files)

    @contextmanager
    def by_wave(self, files: DataFrame) -> Iterator[Callable[[int], "SourceStore"]]:
        """Yield a function that returns the most efficient store for reading a given wave.

        ``files`` assigns each ``file_id`` to a ``wave``.
        """
        yield lambda wave: self

    def file_ids(self, selected_files: DataFrame | None = None) -> DataFrame:
        if selected_files is None:
            return self.files.select("file_id")
        return selected_files.select("file_id").dropna().distinct()


class LineTableStore(SourceStore):
    """Source store backed by an unordered table of lines.

    ``read_tables`` returns the file listing and the lines. A ``file_uri`` is either a path in the
    download cache or a URL, in which case the file represents the content served at that URL.
    """

    def __init__(self, read_tables: Callable[[], tuple[DataFrame, DataFrame]]):
        self._read_tables = read_tables
        self.refresh()

    def locate(self, months: DataFrame, *, download: bool) -> DataFrame:
        cached_files = self.files.selectExpr("file_uri AS cache_path", "file_id")
        located = months.join(cached_files, "cache_path", "left").selectExpr(
            "*", "file_id IS NOT NULL AS cached"
        )
        if not download:
            return located
        remote_files = self.files.selectExpr("file_uri AS url", "file_id AS got")
        return (
            join_salted(located, remote_files, ["url"], "cache_path", "left")
            .withColumn("file_id", expr("coalesce(file_id, got)"))
            .drop("got")
        )

    def refresh(self) -> None:
        self.files, self._lines = self._read_tables()

    def download(self, months: DataFrame, folder: str) -> DataFrame:
        remote_files = self.files.selectExpr("file_uri AS url", "file_id")
        targets = stage(
            months.select("cache_path", "url").join(remote_files, "url"), "downloads"
        )
        return save_files(self.lines(targets), targets, folder).filter(
            "source_sha256 IS NOT NULL"
        )

    def lines(self, selected_files: DataFrame | None = None) -> DataFrame:
        chunk_no = f"line_no DIV {CHUNK_LINES.of(self._lines.sparkSession)} AS chunk_no"
        lines = self._lines.selectExpr("file_id", chunk_no, "line_no", "raw_bytes")
        return (
            lines
            if selected_files is None
            else _filter_by_file_ids(lines, selected_files.select("file_id").dropna())
        )

    @contextmanager
    def by_wave(self, files: DataFrame) -> Iterator[Callable[[int], SourceStore]]:
        """Partition the lines by wave in a single pass to avoid a full table scan per wave."""
        spark = files.sparkSession
        waves = stage(files.select("file_id", "wave").distinct(), "waves")
        lines = join_by_file(self._lines, waves, "file_id", "inner")
        with temporary_folder(spark, "lines") as folder:
            lines.write.partitionBy("wave").parquet(folder)
            partitioned = spark.read.schema(lines.schema).parquet(escape_glob(folder))
            yield lambda wave: LineTableStore(
                lambda: (self.files, partitioned.filter(f"wave = {wave}"))
            )

    def with_digests(self, rows: DataFrame) -> DataFrame:
        rows = stage(rows, "located")
        _, empty_sha256 = digest_stream([])
        return rows.join(digest_files(self.lines(rows)), "file_id", "left").withColumns(
            {
                "size_bytes": expr("nvl2(file_id, coalesce(size_bytes, 0), NULL)"),
                "source_sha256": expr(
                    f"nvl2(file_id, coalesce(source_sha256, '{empty_sha256}'), NULL)"
                ),
            }
        )


def _filter_by_file_ids(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter lines by file ID, choosing the cheapest strategy for the number of IDs.

    A short list is pushed down to the scan, which skips the row groups of other files. A longer
    list is broadcast. Beyond that, the join is keyed by chunk to avoid skew from large files.
    """
    num_ids = ids.count()
    if not num_ids:
        return lines.limit(0)
    if num_ids <= _LISTED_FILE_IDS:
        return lines.filter(
            f"file_id IN ({', '.join(f'{row.file_id}L' for row in ids.collect())})"
        )
    if num_ids <= _BROADCAST_FILE_IDS:
        return lines.join(broadcast(ids), "file_id", "left_semi")
    chunks = lines.select(CHUNK_KEY).distinct().join(ids, "file_id", "left_semi")
    return lines.join(chunks, CHUNK_KEY, "left_semi")
