"""Per-customer aggregates: funnel counts, rewards, spend and derived features.

Offer measures come from attributed instance runs, which lie together by person,
so they are added up where they are. Spend comes from the event log, with partial
sums before its shuffle, so a person owning a large share of the log sends one
partial row per map task. One row per person of each is then joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions import expressions as X
from offerlens.operators.cleaning import clean_profiles

FUNNEL_COUNTS = [
    "offers_received", "offers_viewed", "offers_completed",
    "bogo_received", "bogo_viewed", "bogo_completed",
    "discount_received", "discount_viewed", "discount_completed",
    "informational_received", "informational_viewed",
]

SUMMARY_COLUMNS = [
    "person", "gender", "age", "became_member_on", "income", "total_amount",
    "total_rewarded", "transactions_num", "offers_received", "offers_viewed",
    "offers_completed", "bogo_received", "bogo_viewed", "bogo_completed",
    "discount_received", "discount_viewed", "discount_completed",
    "informational_received", "informational_viewed", "total_bogo", "total_discount",
]

MONEY_TOTALS = ["total_amount", "total_rewarded", "total_bogo", "total_discount"]
AVERAGES = ["avg_order_size", "avg_reward_size", "avg_bogo_size", "avg_discount_size"]
RATES = ["offers_rr", "bogo_rr", "discount_rr", "informational_rr",
         "offers_cvr", "bogo_cvr", "discount_cvr"]

FEATURE_COLUMNS = (
    ["person", "gender", "became_member_on", "age", "income"] + MONEY_TOTALS
    + ["transactions_num"] + FUNNEL_COUNTS + AVERAGES + RATES
)

# The 29 numeric model features: demographics and the 27 measures.
NUMERIC_FEATURES = ["age", "income"] + MONEY_TOTALS + ["transactions_num"] \
    + FUNNEL_COUNTS + AVERAGES + RATES


def event_facts(flat_events: DataFrame) -> DataFrame:
    """Per person of the log: ``amount`` spent, transactions ``is_txn`` and reward ``paid`` on completions."""
    is_txn = F.col("event") == F.lit(X.TRANSACTION)
    return flat_events.groupBy("person").agg(
        X.money_sum(F.when(is_txn, F.col("amount"))).alias("amount"),
        X.count_where(is_txn).alias("is_txn"),
        X.money_sum(F.when(F.col("event") == F.lit(X.COMPLETED), F.col("rewarded"))).alias("paid"))


def _count(cond: Column | None = None) -> Column:
    w = F.col("instances")
    return X.sum_long(w if cond is None else F.when(cond, w))


def _reward(cond: Column) -> Column:
    return X.sum_long(F.when(cond, F.col("reward") * F.col("instances"))).cast("double")


def _is(t: str) -> Column:
    return F.col("offer_type") == F.lit(t)


def measure_columns() -> list[Column]:
    """Every per-person offer measure, as aggregate expressions over attributed instance runs."""
    VOT = F.col("viewed_on_time") == 1
    CAV = F.col("completed_after_viewing") == 1
    WASTED = (F.col("completed_binary") == 1) & (F.col("completed_after_viewing") == 0)
    return [
        _count().alias("offers_received"),
        _count(VOT).alias("offers_viewed"),
        _count(CAV).alias("offers_completed"),
        _count(F.col("completed_on_time") == 1).alias("offers_completed_on_time"),
        _count(_is("bogo")).alias("bogo_received"),
        _count(_is("bogo") & VOT).alias("bogo_viewed"),
        _count(_is("bogo") & CAV).alias("bogo_completed"),
        _count(_is("discount")).alias("discount_received"),
        _count(_is("discount") & VOT).alias("discount_viewed"),
        _count(_is("discount") & CAV).alias("discount_completed"),
        _count(_is("informational")).alias("informational_received"),
        _count(_is("informational") & VOT).alias("informational_viewed"),
        _reward(CAV).alias("total_rewarded"),
        _reward(_is("bogo") & CAV).alias("total_bogo"),
        _reward(_is("discount") & CAV).alias("total_discount"),
        _count(WASTED).alias("wasted"),
        _count(WASTED & _is("bogo")).alias("wasted_bogo"),
        _count(WASTED & _is("discount")).alias("wasted_discount"),
        _reward(WASTED).alias("wasted_reward"),
        _reward(WASTED & _is("bogo")).alias("wasted_bogo_reward"),
        _reward(WASTED & _is("discount")).alias("wasted_discount_reward"),
        _count(_is("informational") & (F.col("viewed_on_time") == 0))
        .alias("informational_unviewed"),
    ]


def person_offer_measures(runs: DataFrame) -> DataFrame:
    """Offer measures per person who has at least one instance (profile or not)."""
    return runs.groupBy("person").agg(*measure_columns())


def person_measures(runs: DataFrame, flat_events: DataFrame) -> DataFrame:
    """Offer and spend measures for every person of the event log; ``runs`` are of the same log."""
    spend = event_facts(flat_events).withColumnsRenamed(
        {"amount": "total_amount", "is_txn": "transactions_num", "paid": "paid_reward"})
    return spend.join(person_offer_measures(runs), "person", "left").na.fill(0)


def customer_spend(flat_events: DataFrame) -> DataFrame:
    """Money spent and transactions per person of the event log; 0 without transactions."""
    is_txn = F.col("event") == F.lit(X.TRANSACTION)
    return flat_events.groupBy("person").agg(
        X.money_sum(F.when(is_txn, F.col("amount"))).alias("total_amount"),
        X.count_where(is_txn).alias("transactions_num"))


def customer_summary(profiles: DataFrame, measures: DataFrame) -> DataFrame:
    """The 21-column member summary: cleaned profile plus zero-filled measures.

    One row per profile row; people of the log without a profile drop out.
    """
    people = clean_profiles(profiles)
    joined = people.join(measures, "person", "left")
    zero_long, zero_money = F.lit(0).cast("long"), F.lit(0.0)
    out = []
    for c in SUMMARY_COLUMNS:
        if c == "age":
            out.append(F.col("age").cast("double").alias("age"))
        elif c in ("person", "gender", "became_member_on", "income"):
            out.append(F.col(c))
        elif c in MONEY_TOTALS:
            out.append(F.coalesce(F.col(c), zero_money).alias(c))
        else:
            out.append(F.coalesce(F.col(c), zero_long).alias(c))
    return joined.select(*out)


def average_size_columns() -> list[Column]:
    return [
        X.round2(X.safe_ratio("total_amount", "transactions_num")).alias("avg_order_size"),
        X.round2(X.safe_ratio("total_rewarded", "offers_completed")).alias("avg_reward_size"),
        X.round2(X.safe_ratio("total_bogo", "bogo_completed")).alias("avg_bogo_size"),
        X.round2(X.safe_ratio("total_discount", "discount_completed")).alias("avg_discount_size"),
    ]


def rate_columns() -> list[Column]:
    rr = [X.rate_pct(f"{t}_viewed", f"{t}_received").alias(f"{t}_rr")
          for t in ("offers", "bogo", "discount", "informational")]
    cvr = [X.rate_pct(f"{t}_completed", f"{t}_viewed").alias(f"{t}_cvr")
           for t in ("offers", "bogo", "discount")]
    return rr + cvr


def customer_features(summary: DataFrame) -> DataFrame:
    """The 32-column feature table: join year as a label, average sizes and rates."""
    derived = summary.select(
        "*", *average_size_columns(), *rate_columns(),
        X.year_label("became_member_on").alias("_year"))
    return derived.drop("became_member_on").withColumnRenamed("_year", "became_member_on") \
        .select(*FEATURE_COLUMNS)


def build_customer_features(profiles: DataFrame, runs: DataFrame,
                            flat_events: DataFrame) -> DataFrame:
    return customer_features(customer_summary(profiles, person_measures(runs, flat_events)))


def features_from_totals(profiles: DataFrame, runs: DataFrame, spend: DataFrame) -> DataFrame:
    """The feature table from instance runs and each person's ``total_amount`` and ``transactions_num``."""
    return customer_features(customer_summary(profiles, spend.join(person_offer_measures(runs), "person", "left")))


def customers_without_offers(flat_events: DataFrame, profiles: DataFrame) -> DataFrame:
    """People of the log none of whose rows is an offer event naming an offer."""
    has_offer = F.col("event").isin(*X.OFFER_EVENTS) & F.col("offer_id").isNotNull()
    people = flat_events.groupBy("person").agg(F.max(X.flag(has_offer)).alias("_any"))
    ids = profiles.select(F.col("id").alias("person")).distinct() \
        .withColumn("has_profile", F.lit(True))
    return (people.where(F.col("_any") == 0)
            .join(ids, "person", "left")
            .select("person", F.coalesce(F.col("has_profile"), F.lit(False)).alias("has_profile")))
