"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table survives the loss of any executor, cuts lineage behind steps with side effects,
and tells Spark its true size, so that it is broadcast in later joins only while it is small.
"""

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from mensario.storage.files import exists, escape_glob, resolve_filesystem, get_scheme

_PROCESS_FOLDER = f"mensario-{uuid.uuid4().hex}"
_enclosing_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


def qualify_location(spark: SparkSession, location: str) -> str:
    """Resolve a location the way Spark does, so that Python tasks access the same files."""
    location = str(location).rstrip("/")
    if get_scheme(location):
        return location
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    prefix = "" if get_scheme(default_fs) == "file" else default_fs.rstrip("/")
    return prefix + posixpath.abspath(location)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return qualify_location(spark, configured_folder)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="mensario-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's scratch space within the shared folder."""
    parent = (
        _enclosing_folder.get() or f"{get_checkpoint_folder(spark)}/{_PROCESS_FOLDER}"
    )
    return f"{parent}/{label}-{uuid.uuid4().hex[:12]}"


def stage(rows: DataFrame, label: str, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` in a scratch folder and read them back, using ``spark`` if given."""
    return save_table(rows, new_scratch_folder(rows.sparkSession, label), spark)


def save_table(
    rows: DataFrame, folder: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to ``folder``, which must not exist yet, and read them back."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(folder)
    return (
        (spark or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(escape_glob(folder))
    )


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a :func:`new_scratch_folder` and delete it on exit."""
    folder = new_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        _remove_process_folder(folder)


@contextmanager
def working_folder(root: str, parent: str) -> Iterator[str]:
    """Yield a unique folder path under ``root/parent``, relative to ``root``.

    The folder is deleted on success. After an error it is kept so that a later run can recover.
    """
    relative_path = f"{parent}/{uuid.uuid4().hex}"
    yield relative_path
    _remove_process_folder(f"{root}/{relative_path}")


def _remove_process_folder(folder: str) -> None:
    if exists(folder):
        filesystem, path = resolve_filesystem(folder)
        filesystem.delete_dir(path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place all scratch folders created in this context under a temporary folder.

    DataFrames that read tables staged in this context must not be used after it exits.
    """
    with temporary_folder(spark, "step") as folder, scratch_in(folder):
        yield


@contextmanager
def scratch_in(folder: str) -> Iterator[None]:
    """Place all scratch folders created in this context under ``folder``.

    Objects that cache staged DataFrames use this so that their data is not deleted by a
    :func:`temporary_scratch` that happens to be active on first access.
    """
    token = _enclosing_folder.set(folder)
    try:
        yield
    finally:
        _enclosing_folder.reset(token)
