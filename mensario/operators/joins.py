"""Join patterns that are not built into Spark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, last

_NUM_SALTS = 2048


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``target`` by ``key``, keeping the columns of ``target``."""
    return target.join(updates.select(key), key, "left_anti").unionByName(
        updates.select(target.columns)
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table with one row per key, so that it is not broadcast.

    Spark estimates its size from compressed files, and would collect many times that for each join.
    """
    return df.hint("shuffle_hash")


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join of a possibly skewed ``df`` with few ``lookup`` rows per key.

    Adaptive query execution can't split a hot key when one side is an aggregate over that key.
    Instead, ``df`` is salted by its ``salt_by`` column, and each lookup row is replicated only to
    the salts that occur for its key, so rare keys stay as cheap as in a plain join.
    """
    salted = df.selectExpr("*", f"pmod(xxhash64({salt_by}), {_NUM_SALTS}) AS _salt")
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, join_keys)
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def join_previous_month(
    months: DataFrame, history: DataFrame, value_col: str
) -> DataFrame:
    """Add ``previous``: ``period`` and ``value_col`` of the family's latest earlier history row.

    History rows with a null value are skipped. This as-of join uses one window over both sides
    instead of a range join, so the work is linear. A family has one row per period on each side,
    so the window size is bounded by the number of periods.
    """
    non_null_history = history.filter(f"{value_col} IS NOT NULL").selectExpr(
        "family_key", "period", f"struct(period, {value_col}) AS _known"
    )
    # Sort each month before the history row of the same period to keep that row out of its frame.
    preceding_window = (
        Window.partitionBy("family_key")
        .orderBy("period", asc_nulls_first("_known"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        months.unionByName(non_null_history, allowMissingColumns=True)
        .withColumn("previous", last("_known", ignorenulls=True).over(preceding_window))
        .filter("_known IS NULL")
        .drop("_known")
    )
