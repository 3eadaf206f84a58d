"""List the files under a folder in parallel on the executors."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mensario.operators.byte_streams import Batches, iter_rows, to_batches
from mensario.operators.execution import create_empty_df, repartition_across_cores
from mensario.storage.files import list_children, exists
from mensario.storage.scratch import stage

LISTING_SCHEMA = "file_path string, size_bytes bigint"


def list_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """List ``file_path`` (relative to ``root``) and ``size_bytes`` for files under ``root/folder``.

    Each subfolder is listed recursively by a task. Unlike Spark's ``binaryFile`` source, this
    includes empty files and names that start with a dot or an underscore, and never collects the
    full listing on one node. Returns an empty DataFrame if the folder doesn't exist.
    """
    if not exists(f"{root}/{folder}"):
        return create_empty_df(spark, LISTING_SCHEMA)

    def expand_folders(paths: DataFrame, recursive: bool) -> DataFrame:
        def expand_path(path: str, size: int | None) -> list[tuple[str, int | None]]:
            if size is not None:
                return [(path, size)]
            children = list_children(f"{root}/{path}", recursive=recursive)
            return [(f"{path}/{name}", size) for name, size in children]

        def expand_batches(batches: Batches) -> Batches:
            rows = (entry for row in iter_rows(batches) for entry in expand_path(*row))
            return to_batches(rows, pa.string(), pa.int64())

        return paths.mapInArrow(expand_batches, LISTING_SCHEMA)

    seed = spark.sql("SELECT ? AS file_path, bigint(NULL) AS size_bytes", [folder])
    listing = expand_folders(
        repartition_across_cores(expand_folders(seed, recursive=False)), recursive=True
    )
    return stage(listing.filter("size_bytes IS NOT NULL"), "listing")
