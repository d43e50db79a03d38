"""Shared column expressions and table helpers of the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.session import new_run_dir
from offerlens.sources.tables import table_path

# Words are runs of digits, lower-case ASCII letters and non-ASCII characters; these separate them.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the corpus folder, ``folder/name.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the table read back.

    What follows no longer depends on the executors that computed ``df``.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, rows: int, most: int) -> DataFrame:
    """``df`` marked for broadcast when its counted ``rows`` are at most ``most``, else as it is."""
    return F.broadcast(df) if rows <= most else df


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged.

    On text that is all ASCII the two forms agree, and ``lower`` is the faster one.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The lower-cased words of ``text`` in order; none for a null or empty text."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BREAKS), "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash for each of :func:`words`."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def text_key(text: Column) -> list[Column]:
    """Two independent 64-bit hashes which together stand for a text; null has its own."""
    return [F.xxhash64(text).alias("_t1"), F.xxhash64(F.lit(1), text).alias("_t2")]
