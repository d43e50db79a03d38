"""Readers and writers for the campaign tables.

Parquet is the primary format. JSON lines (the raw export format of the app)
and ;-separated text with a header (the hand-off format between analyses) are
supported with the same declared schemas.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.sources import schemas

TABLE_SCHEMAS = {
    "portfolio": schemas.PORTFOLIO,
    "member_profiles": schemas.PROFILES,
    "transcript": schemas.TRANSCRIPT,
    "transcript_late": schemas.LATE_LINES,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one campaign table from ``folder/name.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "portfolio")


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "member_profiles")


def read_transcript(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transcript")


def read_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transcript_late")


@dataclass(frozen=True)
class Campaign:
    """The three inputs of one campaign."""

    portfolio: DataFrame
    profiles: DataFrame
    transcript: DataFrame


def read_campaign(spark: SparkSession, folder: str) -> Campaign:
    return Campaign(read_portfolio(spark, folder), read_profiles(spark, folder),
                    read_transcript(spark, folder))


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a declared schema; payload fields are matched by name."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write ``df`` as delimited text with one header row per file.

    Array columns are written as JSON text, since the text format has no list
    type. Nulls are written as empty fields and read back as nulls; empty
    strings are quoted so that they stay distinct from nulls.
    """
    out = df.select([
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType)
        else F.col(f.name)
        for f in df.schema.fields
    ])
    (out.write.mode("errorifexists")
        .option("sep", sep).option("header", True)
        .option("nullValue", "").option("emptyValue", '""')
        .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = ";") -> DataFrame:
    """Read delimited text with a header row and a declared schema.

    Columns whose declared type is an array are parsed from their JSON text.
    """
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType()) if isinstance(f.dataType, T.ArrayType) else f
        for f in schema.fields
    ])
    raw = (spark.read.schema(text_schema)
           .option("sep", sep).option("header", True).option("mode", "FAILFAST")
           .option("nullValue", "").option("emptyValue", "")
           .csv(path))
    return raw.select([
        F.from_json(F.col(f.name), f.dataType).alias(f.name)
        if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in schema.fields
    ])
