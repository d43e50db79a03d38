"""Loading the app's raw export into typed tables.

The export is three sets of JSON lines: the offer catalog, the member profiles and
the event log. Every line ends up in exactly one place: as a row of its table, or,
if it is no object of the declared fields and types, unchanged among the rejected lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.sources.tables import TABLE_SCHEMAS

EXPORTS = ("portfolio", "member_profiles", "transcript")
_BAD = "_malformed"


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse JSON text in the column ``value``: the declared fields, ``line`` if it is malformed, ``rejected``.

    Absent and unknown fields are no fault: absent ones are null, unknown ones are
    left out. A cut-off line, a blank one, another kind of JSON value or a field of
    the wrong type is malformed; nothing of such a line becomes a row.
    """
    target = T.StructType([*schema.fields, T.StructField(_BAD, T.StringType())])
    parsed = lines.select("value", F.from_json("value", target, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD}).alias("row"))
    # A top-level array may parse as a row, so the line must open as an object.
    good = F.col("row").isNotNull() & F.col(f"row.{_BAD}").isNull() & F.ltrim("value").startswith("{")
    return parsed.withColumn("rejected", ~F.coalesce(good, F.lit(False))).select(
        *[F.when(~F.col("rejected"), F.col("row")[f.name]).alias(f.name) for f in schema.fields],
        F.when(F.col("rejected"), F.col("value")).alias("line"), "rejected")


def load_table(spark: SparkSession, source: str, name: str, out_dir: str) -> None:
    """Load the JSON lines at ``source`` into ``out_dir``, parsing them once.

    Rows and rejected lines go to two partitions of one write.
    """
    (parse_lines(spark.read.text(source), TABLE_SCHEMAS[name])
     .write.partitionBy("rejected").parquet(os.path.join(out_dir, name)))


def loaded_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The rows that were loaded, with the declared columns and types."""
    schema = TABLE_SCHEMAS[name]
    marked = T.StructType([*schema.fields, T.StructField("rejected", T.BooleanType())])
    return (spark.read.schema(marked).parquet(os.path.join(out_dir, name))
            .where("not rejected").select(schema.names))


def rejected_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The malformed lines of all three exports, unchanged: (export, line)."""
    found = None
    for name in EXPORTS:
        bad = (spark.read.schema("line string, rejected boolean").parquet(os.path.join(out_dir, name))
               .where("rejected").select(F.lit(name).alias("export"), "line"))
        found = bad if found is None else found.unionByName(bad)
    return found


def load_raw_export(spark: SparkSession, export_dir: str, out_dir: str) -> DataFrame:
    """Load catalog, profiles and event log from ``export_dir/NAME.json`` and return the event log."""
    for name in EXPORTS:
        load_table(spark, os.path.join(export_dir, f"{name}.json"), name, out_dir)
    return loaded_table(spark, out_dir, "transcript")
