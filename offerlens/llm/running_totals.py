"""Running totals over groups of any size.

A group's rows are cut into ranges of their order. Totals of the ranges are added
up first; then each range is summed on its own, so no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm import text as T

ROWS_PER_RANGE = 20_000
MOST_BROADCAST = 1_000_000


def with_starts(df: DataFrame, group: str, order: Column, size: Column) -> DataFrame:
    """Add ``start``: the sum of ``size`` over the rows of the same group that come before.

    ``order`` places a row between 0 and 1 (exclusive), evenly over the rows; ties
    are broken by the remaining columns. ``df`` is read three times, so pass a
    stored table. Null is a group like any other.
    """
    ranges = df.count() // ROWS_PER_RANGE + 1
    placed = df.withColumns({"_order": order, "_size": size.cast("long"),
                             "_range": F.floor(order * ranges).cast("int")})
    totals = placed.groupBy(group, "_range").agg(F.sum("_size").alias("_total"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col(group).alias("_g"), F.col("_range").alias("_r"),
                            F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy(group, "_range").orderBy("_order", *df.columns)
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = placed.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0)))
    offsets = T.bounded_broadcast(offsets, totals.count(), MOST_BROADCAST)
    return (summed.join(offsets, F.col(group).eqNullSafe(F.col("_g"))
                        & (F.col("_range") == F.col("_r")))
            .select(*df.columns, (F.col("_offset") + F.col("_before")).alias("start")))


def shuffled(*columns: str) -> Column:
    """A place between 0 and 1 for a row, from a hash of the columns: the same on every run."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / F.lit(float(1 << 40))
