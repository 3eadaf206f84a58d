"""Convert ZIP archives and spreadsheets into lines of delimited text.

This module only decompresses, with one task per core, each handling its archives sequentially.
The extracted lines then go through the same distributed processing as any text file.
"""

import io
import itertools
import lzma
import struct
import uuid
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager, suppress
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import DataFrame

from mensario.operators.byte_streams import (
    LINE_SCHEMA,
    Batches,
    Files,
    split_stream_lines,
    map_files,
    coalesce_batches,
    read_ahead,
    to_record_batch,
    to_batches,
)
from mensario.operators.spreadsheets import SHEET, WORKBOOK, sheet_as_text
from mensario.settings import MAX_RECORD_BYTES
from mensario.storage.files import (
    BLOCK_BYTES,
    open_file,
    resolve_filesystem,
    write_blocks,
)
from mensario.storage.scratch import new_scratch_folder

_IN_MEMORY_BYTES = 64 * 1024**2
# Exceptions raised when reading a corrupt, encrypted or unsupported archive.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ParseError,
    EOFError,
    OSError,
    LookupError,
    OverflowError,
    ValueError,
    RuntimeError,
)


class StorageFailure(Exception):
    """A storage read failed. This does not imply a corrupt archive, so it is not suppressed."""


def detect_archive_formats(lines: DataFrame) -> DataFrame:
    """Return each archive's ``file_id`` and ``kind`` ('xlsx' or 'zip') from its directory alone."""
    spool = new_scratch_folder(lines.sparkSession, "spool")

    def detect_kind(content: Iterator[bytes]) -> str:
        with _open_seekable(content, spool) as stream, suppress(
            *_CORRUPT_ARCHIVE_ERRORS
        ):
            return _detect_format(zipfile.ZipFile(stream))
        return "zip"

    def classify_files(files: Files) -> Batches:
        rows = ((file_id, detect_kind(content)) for file_id, content in files)
        return to_batches(rows, pa.int64(), pa.string())

    return map_files(lines, classify_files, "file_id bigint, kind string")


def unpack_archives(
    lines: DataFrame, kinds: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Extract the data member (first CSV file or sheet) from archives of the given ``kinds``.

    Returns the archives (``file_id``, ``kind``, ``member_name``) and the members' lines, whose
    ``line_no`` is their byte offset. ``member_name`` is null if the archive is of another kind,
    has no data member or is corrupt. Lines emitted before corruption was detected must not be used.
    """
    spool = new_scratch_folder(lines.sparkSession, "spool")
    max_line_bytes = MAX_RECORD_BYTES.of(lines.sparkSession)

    def unpack_files(files: Files) -> Batches:
        for file_id, content in files:
            with _open_seekable(content, spool) as stream:
                yield from _unpack(file_id, stream, kinds, max_line_bytes)

    schema = f"{LINE_SCHEMA}, kind string, member_name string"
    unpacked = map_files(
        lines, lambda files: coalesce_batches(unpack_files(files)), schema
    )
    return (
        unpacked.filter("kind IS NOT NULL").select("file_id", "kind", "member_name"),
        unpacked.filter("kind IS NULL").select("file_id", "line_no", "raw_bytes"),
    )


def _unpack(
    file_id: int, stream: io.RawIOBase, kinds: Collection[str], max_line_bytes: int
) -> Batches:
    kind, extracted_member = "zip", None
    with suppress(*_CORRUPT_ARCHIVE_ERRORS), zipfile.ZipFile(stream) as archive:
        kind = _detect_format(archive)
        member, blocks = _open_data_member(archive) if kind in kinds else (None, [])
        for offsets, lines in split_stream_lines(blocks, max_line_bytes):
            file_ids, nulls = pa.repeat(file_id, len(lines)), pa.nulls(
                len(lines), pa.string()
            )
            yield to_record_batch(file_ids, offsets, lines, nulls, nulls)
        extracted_member = member
    types = (pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.string())
    yield from to_batches([(file_id, None, None, kind, extracted_member)], *types)


def _detect_format(archive: zipfile.ZipFile) -> str:
    return "xlsx" if WORKBOOK in archive.namelist() else "zip"


def _open_data_member(archive: zipfile.ZipFile) -> tuple[str | None, Iterable[bytes]]:
    if _detect_format(archive) == "xlsx":
        return SHEET, sheet_as_text(archive)
    for member in archive.infolist():
        if member.filename.lower().endswith(".csv"):
            return member.filename, _decompress_member(archive, member)
    return None, []


def _decompress_member(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[bytes]:
    with archive.open(member) as stream:
        while block := stream.read(BLOCK_BYTES):
            yield block


@contextmanager
def _open_seekable(content: Iterator[bytes], spool: str) -> Iterator[io.RawIOBase]:
    """Open an archive as a seekable stream: in memory if small, spooled to storage if large.

    Seeking is required because the ZIP central directory is at the end of the file.
    """
    prefix = read_ahead(content, _IN_MEMORY_BYTES)
    if len(prefix) < _IN_MEMORY_BYTES:
        yield _BoundedStream(pa.BufferReader(prefix))
        return
    spool_path = f"{spool}/{uuid.uuid4().hex}"
    write_blocks(spool_path, itertools.chain([prefix], content))
    try:
        with open_file(spool_path) as file:
            yield _BoundedStream(file)
    finally:
        filesystem, path = resolve_filesystem(spool_path)
        filesystem.delete_file(path)


class _BoundedStream(io.RawIOBase):
    """Clamps reads to the file size, so any error from the underlying file is a storage error."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("the archive points before its start")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = max(self._size - self._position, 0)
        size = remaining if size < 0 else min(size, remaining)
        try:
            data = self._file.read_at(size, self._position) if size else b""
        except OSError as error:
            raise StorageFailure(str(error)) from error
        self._position += len(data)
        return data
