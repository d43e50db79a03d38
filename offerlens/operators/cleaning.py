"""Typing and cleaning of the raw inputs, and the enriched event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions import expressions as X


def flatten_events(transcript: DataFrame) -> DataFrame:
    """Flatten the event payload.

    ``offer_id`` merges the two spellings of the payload's offer id, ``amount``
    is the money spent on a transaction and ``rewarded`` the reward logged on a
    completion. Every row is kept; text is passed through unchanged.
    """
    return transcript.select(
        "person", "event", "time",
        X.offer_id_of("value").alias("offer_id"),
        F.col("value.amount").alias("amount"),
        F.col("value.reward").alias("rewarded"),
    )


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Rename the key to ``person``, parse the join date and null the age sentinel."""
    return profiles.select(
        F.col("id").alias("person"),
        F.col("gender"),
        F.nullif(F.col("age"), F.lit(X.AGE_SENTINEL)).alias("age"),
        X.parse_yyyymmdd("became_member_on").alias("became_member_on"),
        F.col("income"),
    )


def enrich_events(transcript: DataFrame, profiles: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Every logged event with profile and catalog fields and 0/1 indicators.

    The row count of the event log is preserved: people without a profile and
    ids missing from the catalog get null fields. The catalog is a fixed-size
    dimension, so the planner broadcasts it by its size estimate; the profile
    join is a shuffle join on ``person`` that keeps a task's profiles in a hash
    table, so the far more numerous events are never sorted.
    """
    events = flatten_events(transcript)
    people = clean_profiles(profiles)
    offers = portfolio.select(F.col("id").alias("offer_id"),
                              F.col("duration").alias("offer_duration"),
                              F.col("reward").alias("offer_reward"),
                              "offer_type")
    joined = events.join(people.hint("shuffle_hash"), "person", "left").join(offers, "offer_id", "left")
    is_offer = F.col("event") != F.lit(X.TRANSACTION)

    def type_flag(t: str) -> Column:
        return X.flag(is_offer & (F.col("offer_type") == F.lit(t))).alias(t)

    return joined.select(
        "person", "became_member_on", "age", "gender", "income", "time", "offer_id",
        F.when(is_offer, F.col("offer_duration")).alias("offer_duration"),
        F.when(is_offer, F.col("offer_reward")).alias("offer_reward"),
        "amount", "rewarded",
        X.flag(F.col("event") == F.lit(X.COMPLETED)).alias("offer_completed"),
        X.flag(F.col("event") == F.lit(X.RECEIVED)).alias("offer_received"),
        X.flag(F.col("event") == F.lit(X.VIEWED)).alias("offer_viewed"),
        X.flag(F.col("event") == F.lit(X.TRANSACTION)).alias("transaction"),
        type_flag("bogo"), type_flag("discount"), type_flag("informational"),
    )


def person_timeline(transcript: DataFrame, person: str, offer_id: str | None = None) -> DataFrame:
    """One person's events in time order, optionally restricted to one offer.

    With an offer given, transactions drop out since they name no offer. The
    person filter is pushed down to the scan.
    """
    events = flatten_events(transcript.where(F.col("person") == F.lit(person)))
    if offer_id is not None:
        events = events.where((F.col("offer_id") == F.lit(offer_id))
                              & (F.col("event") != F.lit(X.TRANSACTION)))
    return events.select("time", "event", "offer_id", "amount", "rewarded").orderBy("time")
