"""A salted join that keeps partitions balanced when the join key is skewed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_SALT_BUCKETS_PER_PARTITION = 4
_MIN_SALT_BUCKET_ROWS = 32


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_columns: list[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join ``df`` to ``lookup_df``, which must be unique on ``join_key``.

    A hot key has more rows than a quarter of a balanced partition. Its rows are split into salt
    buckets of that size by hashing ``salt_columns``, and its lookup row is replicated per bucket.
    There are at most four hot keys per shuffle partition, which bounds the size of their broadcast.

    ``df`` is scanned up to three times, so it should be cheap to read. If per-key row counts are
    already available, pass them as ``counts`` with a ``count`` column.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = max(
        _MIN_SALT_BUCKET_ROWS,
        df.count() // (_SALT_BUCKETS_PER_PARTITION * num_partitions),
    )
    counts = df.groupBy(join_key).count() if counts is None else counts
    hot_keys = counts.filter(col("count") > bucket_size).select(
        col(join_key).alias("_hot_key"),
        ceil(col("count") / bucket_size).alias("_pieces"),
    )
    is_hot_key = col(join_key).eqNullSafe(col("_hot_key"))
    num_buckets = coalesce("_pieces", lit(1))

    def add_salt(input_df, salt):
        annotated_df = input_df.join(broadcast(hot_keys), is_hot_key, "left")
        return annotated_df.withColumn("_salt", salt).drop("_hot_key", "_pieces")

    salted_df = add_salt(df, pmod(xxhash64(*salt_columns), num_buckets))
    replicated_lookup_df = add_salt(
        lookup_df, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_lookup_df, [join_key, "_salt"], how).drop("_salt")
