"""Campaign reports over attributed instance runs and the event log.

All counts are instance counts: a run contributes its ``instances`` weight.
Per-type reports aggregate to at most a handful of rows, so their total row
is computed from those rows rather than by a second pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions import expressions as X
from offerlens.operators.attribution import catalog_terms, offer_events, weighted
from offerlens.operators.cleaning import flatten_events

TOTAL_LABEL = "all"


def with_total_row(per_key: DataFrame, key: str, additive: Sequence[str],
                   label: str = TOTAL_LABEL) -> DataFrame:
    """Append one row labelled ``label`` whose additive columns sum the others.

    ``per_key`` is a small per-type aggregate; the total is computed from it, so
    the expensive part of the plan runs once (the planner reuses its exchange).
    """
    total = per_key.agg(*[F.sum(c).alias(c) for c in additive]).select(
        F.lit(label).alias(key), *additive)
    return per_key.select(key, *additive).unionByName(total)


def join_by_type(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join two per-type aggregates on ``offer_type``, where a null type matches a null type."""
    other = right.withColumnRenamed("offer_type", "_right_type")
    return left.join(other, F.col("offer_type").eqNullSafe(F.col("_right_type")), how) \
        .drop("_right_type")


def funnel_by_type(runs: DataFrame) -> DataFrame:
    """Per catalog offer type: instances received, viewed on time and attributed."""
    return (runs.where(F.col("offer_type").isNotNull())
            .groupBy("offer_type")
            .agg(F.sum("instances").alias("received"),
                 F.sum(weighted("viewed_on_time")).alias("viewed"),
                 F.sum(weighted("completed_after_viewing")).alias("attributed")))


def funnel_by_offer(runs: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Per catalog offer, including offers never sent: funnel counts, rates and reward."""
    per_offer = runs.groupBy("offer_id").agg(
        F.sum("instances").alias("received"),
        F.sum(weighted("viewed_on_time")).alias("viewed"),
        F.sum(weighted("completed_after_viewing")).alias("attributed"),
        F.sum(weighted((F.col("completed_binary") == 1)
                       & (F.col("completed_after_viewing") == 0))).alias("wasted"),
    )
    offers = catalog_terms(portfolio).select("offer_id", "offer_type", "reward")
    joined = offers.join(per_offer, "offer_id", "left")
    zero = F.lit(0).cast("long")
    received, viewed, attributed, wasted = (F.coalesce(F.col(c), zero) for c in
                                            ("received", "viewed", "attributed", "wasted"))
    return joined.select(
        "offer_id", "offer_type",
        received.alias("received"), viewed.alias("viewed"),
        attributed.alias("attributed"), wasted.alias("wasted"),
        X.rate_pct(viewed, received).alias("response_rate"),
        X.rate_pct(attributed, viewed).alias("conversion_rate"),
        (F.col("reward").cast("double") * attributed).alias("attributed_reward"),
    )


def response_by_channel(runs: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Per delivery channel of the catalog: funnel counts and unrounded rates in percent.

    An instance counts once for each distinct channel of its offer; channels that
    no instance used are listed with zeros.
    """
    counts = ["received", "viewed", "attributed"]
    channels = portfolio.select(F.col("id").alias("offer_id"),
                                F.explode(F.array_distinct("channels")).alias("channel")) \
        .where(F.col("channel").isNotNull())
    per_channel = (channels.join(funnel_by_offer(runs, portfolio), "offer_id")
                   .groupBy("channel").agg(*[F.sum(c).alias(c) for c in counts]))
    rate = lambda part, whole: F.when(F.col(whole) > 0, F.lit(100.0) * F.col(part) / F.col(whole)) \
        .otherwise(0.0)
    return per_channel.select("channel", *counts, rate("viewed", "received").alias("response_rate"),
                              rate("attributed", "viewed").alias("conversion_rate"))


def rewards_by_type(runs: DataFrame) -> DataFrame:
    """Catalog reward earned on attributed instances, per offer type that has any."""
    return (runs.where((F.col("completed_after_viewing") == 1) & F.col("offer_type").isNotNull())
            .groupBy("offer_type")
            .agg(F.sum(F.col("reward").cast("long") * F.col("instances"))
                 .cast("double").alias("total_reward")))


def orphan_instances(runs: DataFrame) -> DataFrame:
    """Instances whose view or completion has no matching send, per offer type."""
    orphan = F.col("offer_received_time").isNull()
    per_type = runs.groupBy("offer_type").agg(
        F.sum("instances").alias("instances"),
        F.sum(weighted(orphan)).alias("orphans"),
        F.sum(weighted(orphan & F.col("offer_viewed_time").isNotNull())).alias("orphan_views"),
        F.sum(weighted(orphan & F.col("offer_completed_time").isNotNull()))
        .alias("orphan_completions"),
    )
    counts = ["instances", "orphans", "orphan_views", "orphan_completions"]
    return with_total_row(per_type, "offer_type", counts).select(
        *["offer_type"] + counts,
        X.ratio_or_null("orphans", "instances").alias("orphan_share"))


def attribution_audit(runs: DataFrame) -> DataFrame:
    """Recorded completions against attributed and misattributed ones."""
    per_type = (runs.where(F.col("completed_binary") == 1)
                .groupBy("offer_type")
                .agg(F.sum("instances").alias("recorded"),
                     F.sum(weighted("completed_after_viewing")).alias("attributed")))
    both = with_total_row(per_type, "offer_type", ["recorded", "attributed"])
    return both.select(
        "offer_type", "recorded", "attributed",
        (F.col("recorded") - F.col("attributed")).alias("misattributed"),
        X.ratio_or_null("attributed", "recorded").alias("attributed_share"))


def paid_rewards_by_type(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Reward money logged on completion rows, per catalog offer type (null if unknown)."""
    completions = flatten_events(transcript).where(F.col("event") == F.lit(X.COMPLETED))
    types = catalog_terms(portfolio).select("offer_id", "offer_type")
    return (completions.join(types, "offer_id", "left")
            .groupBy("offer_type")
            .agg(X.money_sum("rewarded").alias("paid")))


def attributed_rewards_by_type(runs: DataFrame) -> DataFrame:
    return runs.groupBy("offer_type").agg(
        F.coalesce(F.sum(F.col("reward").cast("long") * weighted("completed_after_viewing")),
                   F.lit(0).cast("long")).cast("double").alias("attributed"),
        F.sum(weighted("completed_binary")).alias("recorded"),
        F.sum(weighted("completed_after_viewing")).alias("attributed_count"),
        F.sum(weighted((F.col("offer_type") == F.lit("informational"))
                       & (F.col("viewed_on_time") == 0))).alias("informational_unviewed"),
    )


def reward_waste(runs: DataFrame, transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Reward money paid, split into attributed and wasted money, per offer type."""
    paid = paid_rewards_by_type(transcript, portfolio)
    earned = attributed_rewards_by_type(runs).select("offer_type", "attributed")
    per_type = join_by_type(paid, earned).select(
        "offer_type", "paid",
                F.coalesce(F.col("attributed"), F.lit(0.0)).alias("attributed"))
    both = with_total_row(per_type, "offer_type", ["paid", "attributed"])
    wasted = F.col("paid") - F.col("attributed")
    return both.select("offer_type", "paid", "attributed", wasted.alias("wasted"),
                       X.ratio_or_null(wasted, "paid").alias("wasted_share"))


def wasted_reward_audit(runs: DataFrame, transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Completions and reward money per offer type, split into attributed and wasted.

    Types are those among instances. The total row's paid money covers every
    completion row of the log; completions that name no offer belong to no type.
    """
    earned = attributed_rewards_by_type(runs)
    paid = paid_rewards_by_type(transcript.where(X.offer_id_of("value").isNotNull()), portfolio)
    per_type = join_by_type(earned, paid).select(
        "offer_type", "recorded",
                F.col("attributed_count").alias("attributed"),
                F.coalesce(F.col("paid"), F.lit(0.0)).alias("paid_reward"),
                F.col("attributed").alias("attributed_reward"),
                "informational_unviewed")
    additive = ["recorded", "attributed", "attributed_reward", "informational_unviewed"]
    all_paid = (flatten_events(transcript).where(F.col("event") == F.lit(X.COMPLETED))
                .agg(X.money_sum("rewarded").alias("paid_reward")))
    total = (per_type.agg(*[F.sum(c).alias(c) for c in additive]).crossJoin(all_paid)
             .select(F.lit(TOTAL_LABEL).alias("offer_type"), *additive, "paid_reward"))
    both = per_type.select("offer_type", *additive, "paid_reward").unionByName(total)
    return both.select(
        "offer_type", "recorded", "attributed",
        (F.col("recorded") - F.col("attributed")).alias("wasted"),
        "paid_reward", "attributed_reward",
        (F.col("paid_reward") - F.col("attributed_reward")).alias("wasted_reward"),
        "informational_unviewed")


def repeat_sends(transcript: DataFrame) -> DataFrame:
    """Offer sends, split by whether the person got that offer once or several times."""
    sends = offer_events(flatten_events(transcript)).where(F.col("event") == F.lit(X.RECEIVED))
    per_pair = sends.groupBy("person", "offer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.agg(
        X.sum_long("n").alias("total_sends"),
        X.sum_long(F.when(F.col("n") == 1, F.col("n"))).alias("single_sends"),
        X.sum_long(F.when(F.col("n") >= 2, F.col("n"))).alias("repeated_sends"),
        X.count_where(F.col("n") >= 2).alias("repeated_pairs"),
    )
