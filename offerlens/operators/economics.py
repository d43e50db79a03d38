"""Campaign economics and reach over the member table.

Revenue, cost, cost per acquisition and return on investment are one-row
aggregates; the unit economics are column arithmetic on that single row.
Money is summed as decimals so that no partition order can change a cent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions import expressions as X
from offerlens.operators.cleaning import flatten_events


def revenue_and_cost(summary: DataFrame, transcript: DataFrame) -> DataFrame:
    """Member revenue and transactions, the true (attributed) cost and the actual paid cost.

    The actual cost sums the reward logged on every row of the log, people
    without a profile included.
    """
    members = summary.agg(
        X.money_sum("total_amount").alias("revenue"),
        X.sum_long("transactions_num").alias("transactions"),
        X.money_sum("total_rewarded").alias("true_cost"),
    )
    paid = flatten_events(transcript).agg(X.money_sum("rewarded").alias("actual_cost"))
    return members.crossJoin(paid).select("revenue", "transactions", "actual_cost", "true_cost")


def _unit_columns() -> list[Column]:
    aos = X.ratio_or_null("revenue", "transactions")
    actual_cpa = X.ratio_or_null("actual_cost", "transactions")
    true_cpa = X.ratio_or_null("true_cost", "transactions")
    return [actual_cpa.alias("actual_cpa"), true_cpa.alias("true_cpa"),
            aos.alias("avg_order_size"), (aos - actual_cpa).alias("actual_revenue_per_order"),
            (aos - true_cpa).alias("true_revenue_per_order")]


def _roi_columns() -> list[Column]:
    back = lambda cost: F.lit(100.0) * X.ratio_or_null(F.col("revenue") - F.col(cost), cost)
    return [back("actual_cost").alias("actual_roi"), back("true_cost").alias("true_roi")]


def unit_economics(totals: DataFrame) -> DataFrame:
    """Cost per acquisition (over all transactions), order size and revenue per order."""
    return totals.select(*_unit_columns())


def roi(totals: DataFrame) -> DataFrame:
    """Return on investment in percent on actual and on true cost; null for a zero cost."""
    return totals.select(*_roi_columns())


def economics_report(totals: DataFrame) -> DataFrame:
    """The one-row campaign economics: totals, unit economics and ROI side by side."""
    return totals.select("revenue", "transactions", "actual_cost", "true_cost",
                         *_unit_columns(), *_roi_columns())


def customer_reach(summary: DataFrame) -> DataFrame:
    """Nested member counts: received or not; of those viewed or not; of those completed or not."""
    rec = F.col("offers_received") > 0
    vie = rec & (F.col("offers_viewed") > 0)
    return summary.agg(
        X.count_where(rec).alias("received"),
        X.count_where(~rec).alias("not_received"),
        X.count_where(vie).alias("viewed"),
        X.count_where(rec & (F.col("offers_viewed") == 0)).alias("not_viewed"),
        X.count_where(vie & (F.col("offers_completed") > 0)).alias("completed"),
        X.count_where(vie & (F.col("offers_completed") == 0)).alias("not_completed"),
    )


def reach_rates(summary: DataFrame) -> DataFrame:
    """Percent of all members with an on-time view and with an attributed completion."""
    members = F.count(F.lit(1))
    return summary.agg(
        (F.lit(100.0) * X.ratio_or_null(X.count_where(F.col("offers_viewed") > 0), members))
        .alias("viewed_pct"),
        (F.lit(100.0) * X.ratio_or_null(X.count_where(F.col("offers_completed") > 0), members))
        .alias("completed_pct"),
    )


def funnel_correction(summary: DataFrame, transcript: DataFrame) -> DataFrame:
    """Raw logged event counts beside the corrected (attributed) member funnel."""
    raw = transcript.agg(
        X.count_where(F.col("event") == F.lit(X.RECEIVED)).alias("r"),
        X.count_where(F.col("event") == F.lit(X.VIEWED)).alias("v"),
        X.count_where(F.col("event") == F.lit(X.COMPLETED)).alias("c"),
    )
    corrected = summary.agg(
        X.sum_long("offers_received").alias("cr"),
        X.sum_long("offers_viewed").alias("cv"),
        X.sum_long("offers_completed").alias("cc"),
    )
    both = raw.crossJoin(corrected)
    return both.select(F.explode(F.array(
        F.struct(F.lit("received").alias("stage"), F.col("r").alias("raw_events"),
                 F.col("cr").alias("corrected")),
        F.struct(F.lit("viewed").alias("stage"), F.col("v").alias("raw_events"),
                 F.col("cv").alias("corrected")),
        F.struct(F.lit("completed").alias("stage"), F.col("c").alias("raw_events"),
                 F.col("cc").alias("corrected")),
    )).alias("s")).select("s.*")
