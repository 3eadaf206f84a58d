"""Running totals and row numbers over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mensario.storage.scratch import stage


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, str],
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum for each name and SQL expression in ``totals``; ``"1"`` gives row numbers.

    A plain window sends a whole group, or the whole table, to one task. Here the rows are range
    partitioned into evenly sized slices. Each slice is summed independently and then offset by the
    totals of the preceding slices, which only needs a window over one row per group and slice.
    """
    partitioned = stage(
        df.repartitionByRange(*partition_by, *order_by).selectExpr(
            "*", "0 AS _table", "spark_partition_id() AS _slice"
        ),
        "ordered",
    )
    keys = ["_table", *partition_by]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()))
        .withColumns({name: F.sum(name).over(offset_window) for name in totals})
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: F.expr(f"coalesce({name}, 0)")
        + F.expr(f"sum({expr})").over(running_window)
        for name, expr in totals.items()
    }
    return (
        partitioned.join(offsets, [*keys, "_slice"])
        .withColumns(sums)
        .drop("_table", "_slice")
    )
