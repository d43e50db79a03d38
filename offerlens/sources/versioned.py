"""Tables kept as numbered snapshots, for upserts without an external table format.

A table lives in a folder of ``v=<n>`` snapshot folders. An upsert writes
the complete next snapshot (untouched rows carried over, changed keys
replaced, vanished keys dropped) and never modifies an earlier one, so a
failed write leaves the previous snapshot readable and a rerun that changes
nothing produces an identical snapshot. Files are listed through the
Hadoop file system of the path, so this works on any shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _all_versions(spark: SparkSession, base: str) -> dict[int, bool]:
    """Every snapshot folder's number, and whether its write was completed."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return {int(s.getPath().getName()[2:]): fs.exists(path(s.getPath(), "_SUCCESS"))
            for s in fs.listStatus(p)
            if s.isDirectory() and s.getPath().getName().startswith("v=")}


def versions(spark: SparkSession, base: str) -> list[int]:
    """The numbers of the complete snapshots, ascending."""
    return sorted(n for n, complete in _all_versions(spark, base).items() if complete)


def read_latest(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """The newest complete snapshot, or an empty table when there is none."""
    found = versions(spark, base)
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{base}/v={found[-1]}")


def write_next(df: DataFrame, base: str) -> int:
    """Write ``df`` as the next snapshot and return its number.

    The number of a snapshot whose write was cut off is never used again.
    """
    n = max(_all_versions(df.sparkSession, base), default=0) + 1
    df.write.mode("errorifexists").parquet(f"{base}/v={n}")
    return n


def upsert(spark: SparkSession, base: str, schema: T.StructType, changed: DataFrame,
           touched: DataFrame, key: Sequence[str]) -> int:
    """Replace every row whose ``key`` appears in ``touched`` with the rows of ``changed``.

    ``touched`` lists the keys whose rows were recomputed; keys in ``touched``
    with no row in ``changed`` are deleted.
    """
    current = read_latest(spark, base, schema)
    kept = current.join(touched.select(*key).distinct(), list(key), "left_anti")
    return write_next(kept.unionByName(changed.select(*[f.name for f in schema.fields])), base)


def append_new(spark: SparkSession, base: str, rows: DataFrame, key: Sequence[str]) -> None:
    """Append to a plain Parquet table only the rows whose key it does not hold yet.

    A rerun with the same input appends nothing, also after an append that was cut off.
    """
    fs, p = _fs(spark, base)
    if fs.exists(p):
        existing = spark.read.schema(rows.schema).parquet(base).select(*key)
        new = rows.join(existing, list(key), "left_anti")
    else:
        new = rows
    new.write.mode("append").parquet(base)
