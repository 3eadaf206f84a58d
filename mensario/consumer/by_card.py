"""Read a repository as an external consumer would: via its dataset card, without the manifest."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, regexp_replace

from mensario.conventions import CARD_FILE, DATA_FOLDER, PERIOD_COLUMN
from mensario.sources.listing import list_files
from mensario.storage.card import read_front_matter
from mensario.storage.month_files import flatten_columns, map_months
from mensario.storage.scratch import qualify_location

_CONFIGS_SCHEMA = (
    "array<struct<config_name: string, data_files: array<struct<path: string>>>>"
)
_COUNT_COLUMNS = ("row_count", "filled_values", "total_chars")


def summarize_card_configs(spark: SparkSession, root: str) -> DataFrame:
    """Summarize the data in each dataset card config, grouped by the period column.

    Counts rows, non-null values outside the period column, and the characters in those values,
    across the files matching the card's ``<folder>/*.parquet`` patterns. Rows without a period are
    grouped under ''. ``language`` and ``license`` come from the card.
    """
    root = qualify_location(spark, root)
    card = read_front_matter(f"{root}/{CARD_FILE}")
    patterns = spark.sql(
        f"SELECT inline(from_json(?, '{_CONFIGS_SCHEMA}'))",
        [json.dumps(card.get("configs") or [])],
    ).selectExpr("config_name", "explode(array_distinct(data_files.path)) AS pattern")
    files = list_files(spark, root, DATA_FOLDER).select(
        expr("file_path AS location"),
        expr("size_bytes AS parquet_bytes"),
        regexp_replace("file_path", r"/[^/]*\.parquet\z", "/*.parquet").alias(
            "pattern"
        ),
    )
    schema = ", ".join(
        [f"{PERIOD_COLUMN} string", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
    )
    return (
        map_months(
            files.join(patterns, "pattern"),
            root,
            _count_by_period,
            schema,
            "config_name",
        )
        .groupBy("config_name", PERIOD_COLUMN)
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            lit(card.get("language")).cast("array<string>").alias("language"),
            lit(card.get("license")).cast("string").alias("license"),
        )
    )


def _count_by_period(batch: pa.RecordBatch, _: int) -> list[pa.Array]:
    """Pre-aggregate a batch's counts by period, so cell values never leave the task."""
    values, (num_rows, num_columns), names = (
        flatten_columns(batch),
        batch.shape,
        batch.schema.names,
    )
    lengths = (
        pc.utf8_length(values).fill_null(-1).to_numpy().reshape(num_columns, num_rows)
    )
    if PERIOD_COLUMN in names:
        period_index = names.index(PERIOD_COLUMN)
        periods, lengths = values.slice(period_index * num_rows, num_rows), np.delete(
            lengths, period_index, axis=0
        )
    else:
        periods = pa.nulls(num_rows, pa.string())
    periods = periods.fill_null("").dictionary_encode()
    weights = (None, (lengths >= 0).sum(axis=0), np.maximum(lengths, 0).sum(axis=0))
    counts = (np.bincount(periods.indices.to_numpy(), weight) for weight in weights)
    return [periods.dictionary, *(pa.array(count.astype(np.int64)) for count in counts)]
