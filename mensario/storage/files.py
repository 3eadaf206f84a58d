"""File system helpers that work both on the driver and in Python workers.

Locations use Spark's format: a plain path or ``scheme://authority/path``, not URL-encoded.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

BLOCK_BYTES = 8 * 1024**2

# Maximum size that object stores can copy in a single request.
_MAX_REMOTE_COPY_BYTES = 5 * 10**9
_LOCATION = re.compile(r"(?:([A-Za-z][\w+.-]*):(?://([^/]*))?(?=/|\Z))?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def get_scheme(location: str) -> str | None:
    return _LOCATION.fullmatch(location).group(1)


def get_path(location: str) -> str:
    return _LOCATION.fullmatch(location).group(3)


def escape_glob(location: str) -> str:
    """Escape glob characters so that Spark readers treat the location as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its file system and the path within it."""
    scheme, authority, path = _LOCATION.fullmatch(location).groups()
    root = f"{_ARROW_SCHEMES.get(scheme, scheme or 'file')}://{authority or ''}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = fs.FileSystem.from_uri(root)
    filesystem, base_path = _filesystem_cache[root]
    return filesystem, base_path.rstrip("/") + path


def exists(location: str) -> bool:
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def is_folder(location: str) -> bool:
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path).type == fs.FileType.Directory


def is_safe_relative_path(path: str) -> bool:
    """Return whether a relative path built from portal-supplied names is free of path traversal."""
    return ".." not in path.split("/") and "\0" not in path


def file_size(location: str) -> int | None:
    """Return the file size in bytes, or None if the file does not exist."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path).size


def list_children(
    location: str, *, recursive: bool = False
) -> list[tuple[str, int | None]]:
    """List a folder's contents as sorted (relative path, size) pairs; size is None for folders."""
    filesystem, path = resolve_filesystem(location.rstrip("/"))
    file_infos = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return sorted((info.path[len(path) + 1 :], info.size) for info in file_infos)


def open_file(location: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_file(path)


def read_blocks(location: str) -> Iterator[bytes]:
    with open_file(location) as stream:
        remaining_bytes = stream.size()
        while remaining_bytes and (
            block := stream.read(min(remaining_bytes, BLOCK_BYTES))
        ):
            remaining_bytes -= len(block)
            yield block


@contextmanager
def atomic_output(location: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed to ``location`` on success.

    Each attempt uses its own hidden temporary file, so retried and speculative tasks can't
    interleave their writes. Only the temporary file is deleted on failure.
    """
    filesystem, path = resolve_filesystem(location)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    )
    try:
        with stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise


def write_blocks(location: str, blocks: Iterable[bytes]) -> int:
    """Write a file atomically and return its size."""
    with atomic_output(location) as stream:
        return sum(stream.write(block) for block in blocks)


def copy_file(source: str, target: str) -> int | None:
    """Copy a file atomically and return its size, or None if the source does not exist.

    Within one file system, files up to the size limit are copied natively, bypassing Python.
    """
    if (size := file_size(source)) is None:
        return None
    (source_fs, source_path), (target_fs, target_path) = resolve_filesystem(
        source
    ), resolve_filesystem(target)
    if source_fs is not target_fs or size > _MAX_REMOTE_COPY_BYTES:
        return write_blocks(target, read_blocks(source))
    temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.part"
    source_fs.create_dir(posixpath.dirname(target_path))
    source_fs.copy_file(source_path, temp_path)
    size = source_fs.get_file_info(temp_path).size
    source_fs.move(temp_path, target_path)
    return size


def move_file(source: str, target: str) -> bool:
    """Rename a file within its file system. Return False if the source is missing."""
    (filesystem, source_path), (_, target_path) = resolve_filesystem(
        source
    ), resolve_filesystem(target)
    filesystem.create_dir(posixpath.dirname(target_path))
    try:
        filesystem.move(source_path, target_path)
    except OSError:
        if exists(source):
            raise
        return False
    return True
