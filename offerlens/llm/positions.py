"""Exact positions of rows within ordered groups of any size.

The rows are dealt into ranges of their order and sorted there. A row's position is
its place in its range plus the rows of its group in earlier ranges, so no task
holds a whole group and only one count for each range and group is added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm import text as T

MOST_BROADCAST = 1_000_000
_PART = 1 << 33


def with_positions(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``position`` (from 0) and ``total``, the number of rows of the same group.

    Nulls come first, and null is a group like any other. Rows that agree in all of
    ``order`` follow each other in any order, once and for all: the sorted rows are
    stored. ``df`` may not have columns ``_row``, ``_part``, ``position`` or ``total``.
    """
    keys = [*group, *order]
    ranges = df.repartitionByRange(*keys) if keys else df.repartition(1)
    # The id counts the rows of a task upwards in its lower 33 bits, so it is a place in the range.
    placed = T.stored(ranges.sortWithinPartitions(*keys)
                      .withColumn("_row", F.monotonically_increasing_id()), "sorted")
    placed = placed.withColumn("_part", F.floor(F.col("_row") / _PART))
    counts = placed.groupBy(*group, "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = T.stored(counts.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_part").alias("_p"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("total")), "offsets")
    same = F.col("_part") == F.col("_p")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return (placed.join(T.bounded_broadcast(offsets, offsets.count(), MOST_BROADCAST), same)
            .select(*df.columns, (F.col("_row") + F.col("_shift")).alias("position"), "total"))
