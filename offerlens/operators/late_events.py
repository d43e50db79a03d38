"""Validation of raw late event lines.

Each landed line is trimmed and parsed once into a ``VARIANT`` value. The
variant keeps JSON types, so a line is accepted only when it is one JSON
object with a non-empty string ``person``, an ``event`` that is exactly one
of the four event names, and a ``time`` that is a JSON integer between 0 and
the largest 32-bit value. Payload numbers are read only when they are JSON
numbers, and offer ids only when they are strings. Every other line is kept
with a reason code for the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions import expressions as X

INT_MAX = 2147483647
NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")

LATE_EVENT_COLUMNS = ["file_name", "line_no", "landed_at", "person", "event", "time",
                      "offer_id", "amount", "reward"]


def _type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _number(v: Column, path: str) -> Column:
    t = _type(v, path)
    is_number = t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")
    return F.when(is_number, F.variant_get(v, path, "double"))


def _string(v: Column, path: str) -> Column:
    return F.when(_type(v, path) == F.lit("STRING"), F.variant_get(v, path, "string"))


def parse_late_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate raw lines; adds the event fields and a ``reason`` (null when valid)."""
    trimmed = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    parsed = lines.select("file_name", "line_no", "landed_at", "line",
                          F.try_parse_json(trimmed).alias("_v"))
    # A parser may stop after the first value, so the line must also stand alone in an array and an object.
    in_array = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), trimmed, F.lit("}")))
    alone = (in_array.isNotNull() & in_object.isNotNull()
             & F.variant_get(in_array, "$[1]", "variant").isNull())
    parsed = parsed.withColumn("_v", F.when(alone, F.col("_v")))
    v = F.col("_v")
    person_t, event_t, time_t = _type(v, "$.person"), _type(v, "$.event"), _type(v, "$.time")
    person = F.variant_get(v, "$.person", "string")
    event = F.variant_get(v, "$.event", "string")
    time = F.try_variant_get(v, "$.time", "bigint")
    offer_id = F.coalesce(_string(v, "$.value['offer id']"), _string(v, "$.value.offer_id"))
    reason = (F.when(v.isNull(), F.lit("not_json"))
              .when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not_object"))
              .when(person_t.isNull() | (person_t != F.lit("STRING")) | (person == F.lit("")),
                    F.lit("bad_person"))
              .when(event_t.isNull() | (event_t != F.lit("STRING"))
                    | ~event.isin(*X.EVENT_NAMES), F.lit("bad_event"))
              .when(time_t.isNull() | (time_t != F.lit("BIGINT")) | (time < 0)
                    | (time > INT_MAX), F.lit("bad_time")))
    return parsed.select(
        "file_name", "line_no", "landed_at", "line",
        F.when(reason.isNull(), person).alias("person"),
        F.when(reason.isNull(), event).alias("event"),
        F.when(reason.isNull(), time.cast("int")).alias("time"),
        F.when(reason.isNull(), offer_id).alias("offer_id"),
        F.when(reason.isNull(), _number(v, "$.value.amount")).alias("amount"),
        F.when(reason.isNull(), _number(v, "$.value.reward")).alias("reward"),
        reason.alias("reason"))


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); repeated deliveries of a line are copies."""
    return lines.dropDuplicates(["file_name", "line_no"])


def valid_events(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*LATE_EVENT_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "landed_at", "line", "reason")


def as_flat_events(late: DataFrame) -> DataFrame:
    """Valid late events in the flat event-log shape (``reward`` becomes ``rewarded``)."""
    return late.select("person", "event", "time", "offer_id", "amount",
                       F.col("reward").alias("rewarded"))
