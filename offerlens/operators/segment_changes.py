"""How members move between two segmentations whose numbers are unrelated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_numbering(counts: Sequence[Sequence[int]]) -> list[int]:
    """Match the columns of a square table of counts to its rows, so that the matched counts are greatest.

    Returns the column of each row. Rows are matched in turn; of all ways to use up
    the same columns only the best is kept, which takes ``2 ** k`` steps for k rows.
    """
    best = {0: (0, [])}
    for row in counts:
        longer = {}
        for used, (kept, columns) in best.items():
            for j, n in enumerate(row):
                key = used | 1 << j
                if key != used and kept + n > longer.get(key, (-1,))[0]:
                    longer[key] = kept + n, [*columns, j]
        best = longer
    return best[(1 << len(counts)) - 1][1]


def segment_moves(first: DataFrame, later: DataFrame, k: int) -> DataFrame:
    """Per segment of ``first``: its members, where ``later`` puts them, and how many moved.

    Both are (person, segments) with segments 0 to k - 1. The segments of ``later``
    are renumbered so that as many members as possible keep their number.
    """
    counts = [[0] * k for _ in range(k)]
    pairs = first.select("person", "segments").join(
        later.select("person", F.col("segments").alias("later")), "person")
    for i, j, n in pairs.groupBy("segments", "later").count().collect():
        counts[i][j] = n
    columns = best_numbering(counts)
    rows = [(i, sum(row), *[row[j] for j in columns], sum(row) - row[columns[i]])
            for i, row in enumerate(counts) if any(row)]
    to = "".join(f"to_{i} bigint, " for i in range(k))
    return first.sparkSession.createDataFrame(rows, f"segments int, members bigint, {to}moved bigint")
