"""Spending while an offer is valid that the customer has seen.

Joining transactions with offer intervals would pair everything a busy account buys
with everything it was sent. Instead, time is swept once per person: the spending of
an hour is added up first, the start and the end of each seen offer count one up and
one down, and the running total says which types of offer are open at that hour. A
person's rows are bounded by the hours of the campaign and the ends of offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions import expressions as X
from offerlens.operators.cleaning import flatten_events

NO_OFFER, ALL = "none", "all"


def _sweep(runs: DataFrame, transcript: DataFrame, types: list[str]) -> DataFrame:
    """Per person and hour: transactions and revenue with the offers open then, by type; instances by type beside them."""
    seen = F.col("viewed_on_time") == 1
    start = F.struct(F.when(seen, F.col("offer_viewed_time")).otherwise(0.0).alias("hour"),
                     F.when(seen, F.col("instances")).otherwise(0).alias("opened"), "instances")
    end = F.struct(F.col("offer_end_time").alias("hour"), (-F.col("instances")).alias("opened"),
                   F.lit(0).cast("long").alias("instances"))
    marks = (runs.select("person", "offer_type", F.explode(F.array_compact(
        F.array(start, F.when(seen, end)))).alias("mark")).select("person", "offer_type", "mark.*"))
    spent = (flatten_events(transcript).where(F.col("event") == F.lit(X.TRANSACTION))
             .select("person", X.stage_hour("time").alias("hour"), F.lit(1).alias("transactions"),
                     F.col("amount").cast(X.MONEY).alias("revenue")))
    hourly = spent.groupBy("person", "hour").agg(
        F.sum("transactions").alias("transactions"), F.sum("revenue").alias("revenue"))
    # A person's rows are sorted by hour, not hashed; rows of the same hour see each other's marks.
    so_far = Window.partitionBy("person").orderBy("hour").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    changes = marks.unionByName(hourly, allowMissingColumns=True).repartition("person")
    return changes.select(
        "person", "transactions", "revenue",
        *[F.when(F.col("offer_type") == t, F.col("instances")).alias(f"instances_{i}") for i, t in enumerate(types)],
        *[F.coalesce(F.sum(F.when(F.col("offer_type") == t, F.col("opened"))).over(so_far), F.lit(0)).alias(f"open_{i}")
          for i, t in enumerate(types)])


def spend_under_offers(runs: DataFrame, transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Transactions, people and revenue per offer type that was open, under no offer, and overall.

    An offer is open from the hour it was viewed, if that was in time, up to its end.
    Spending under several offers of a type counts once for the type. Types without
    any instance are left out. The catalog is of fixed size, so its types are read first.
    """
    types = [r[0] for r in portfolio.where("offer_type is not null").select("offer_type").distinct()
             .orderBy("offer_type").collect()]
    swept = _sweep(runs, transcript, types)
    none = F.lit(True)
    for i in range(len(types)):
        none &= F.col(f"open_{i}") == 0
    rows = [*((t, F.col(f"open_{i}") > 0) for i, t in enumerate(types)), (NO_OFFER, none), (ALL, F.lit(True))]
    people = swept.groupBy("person").agg(
        *[f(F.when(during, F.col(c))).alias(f"{c}_{k}") for k, (_, during) in enumerate(rows)
          for c, f in (("transactions", X.sum_long), ("revenue", F.sum))],
        *[F.sum(f"instances_{i}").alias(f"instances_{i}") for i in range(len(types))])
    totals = people.agg(*[part for k in range(len(rows)) for part in (
        X.sum_long(f"transactions_{k}").alias(f"transactions_{k}"),
        X.count_where(F.col(f"transactions_{k}") > 0).alias(f"people_{k}"),
        F.coalesce(F.sum(f"revenue_{k}"), F.lit(0)).cast("double").alias(f"revenue_{k}"))],
        *[X.sum_long(f"instances_{i}").alias(f"instances_{i}") for i in range(len(types))])
    table = F.array(*[F.struct(
        F.lit(name).alias("offer_type"), *[F.col(f"{c}_{k}").alias(c) for c in ("transactions", "people", "revenue")],
        (F.col(f"instances_{k}") > 0 if k < len(types) else F.lit(True)).alias("known"))
        for k, (name, _) in enumerate(rows)])
    return totals.select(F.explode(table).alias("row")).select("row.*").where("known").select(
        "offer_type", "transactions", "people", "revenue",
        X.safe_ratio("revenue", "transactions").alias("avg_order_size"))
