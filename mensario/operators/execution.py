"""Helpers for partitioning, Spark sessions and concurrent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TASK_BYTES = 1024**3


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to one partition per core, colocating rows with equal ``keys``.

    Intended for small rows that each trigger file I/O, which adaptive query execution (AQE)
    would otherwise coalesce into a single task based on their size.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_by_bytes(df: DataFrame, size_expr: str) -> DataFrame:
    """Repartition to at most about 1 GiB of ``size_expr`` per task, and at least one task per core.

    This keeps task retries cheap. ``df`` is read twice.
    """
    total_bytes = df.selectExpr(f"sum({size_expr})").first()[0] or 0
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_cores, total_bytes // _TASK_BYTES))


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition rows that are expensive to process if there are fewer input files than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return repartition_across_cores(df) if len(df.inputFiles()) < num_cores else df


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    row_type = (
        schema.simpleString() if isinstance(schema, StructType) else f"struct<{schema}>"
    )
    return spark.sql(f"SELECT inline(CAST(array() AS array<{row_type}>))").limit(0)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``overrides``; ``spark`` is unchanged."""
    session = spark.newSession()
    for name, value in (spark.conf.getAll | dict(overrides)).items():
        if session.conf.get(name, None) != value:
            session.conf.set(name, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        # Wrap each action separately, or they would share one set of job properties.
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
