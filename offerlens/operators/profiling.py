"""Profiling and data-quality reports.

Wide statistics are computed in long form: columns are unpivoted and then
grouped by column name, so each column's final merge runs in its own task.
Exact quantiles use ``percentile`` (its buffer holds one count per distinct
value and is combined map-side). The approximate variants use
``percentile_approx`` and ``approx_count_distinct``, whose buffers stay
bounded for any input size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions import expressions as X

#: Rows whose keys one task compares, about.
ROWS_PER_TASK = 500_000


def duplicate_keys(df: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """Rows, distinct keys, keys occurring more than once and surplus rows of one table.

    Keys compare exactly and nulls equal nulls (grouping semantics). Most keys
    occur once, so rows are dealt out by key before they are counted, over more
    tasks the more rows there are: what a task must remember stays bounded.
    """
    tasks = math.ceil(df.count() / ROWS_PER_TASK)
    if tasks > 1:
        df = df.select(*key).repartition(tasks, *key)
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        X.sum_long("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        X.count_where(F.col("n") > 1).alias("duplicated_keys"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_keys",
             "duplicated_keys", (F.col("rows") - F.col("distinct_keys")).alias("extra_rows"))


def table_profile(df: DataFrame, table_name: str,
                  nested: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Type, row count and non-null count of each top-level column (and chosen nested fields)."""
    cols: list[tuple[str, Column, T.DataType]] = [
        (f.name, F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    for parent, field in nested:
        dtype = next(f.dataType for f in df.schema[parent].dataType.fields if f.name == field)
        cols.append((f"{parent}.{field}", F.col(parent).getField(field), dtype))
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count(c).alias(f"_nn{i}") for i, (_, c, _) in enumerate(cols)])
    rows = [F.struct(F.lit(name).alias("column_name"), F.lit(dtype.simpleString())
                     .alias("data_type"), F.col("_rows").alias("rows"),
                     F.col(f"_nn{i}").alias("non_null"))
            for i, (name, _, dtype) in enumerate(cols)]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.data_type", "r.rows",
        "r.non_null")


def missingness(profiles: DataFrame) -> DataFrame:
    """Missing count and share of each profile column, age 118 counted as missing."""
    missing = {
        "gender": F.col("gender").isNull(),
        "age": F.col("age").isNull() | (F.col("age") == F.lit(X.AGE_SENTINEL)),
        "became_member_on": F.col("became_member_on").isNull(),
        "income": F.col("income").isNull(),
    }
    together = missing["gender"] & missing["age"] & missing["income"]
    stats = profiles.agg(F.count(F.lit(1)).alias("_rows"), X.count_where(together).alias("_all"),
                         *[X.count_where(c).alias(f"_m_{k}") for k, c in missing.items()])
    rows = [F.struct(F.lit(k).alias("column_name"), F.col(f"_m_{k}").alias("missing"))
            for k in missing]
    return stats.select("_rows", "_all", F.explode(F.array(*rows)).alias("r")).select(
        "r.column_name", "r.missing",
        X.ratio_or_null("r.missing", "_rows").alias("missing_share"),
        F.col("_all").alias("missing_with_all"))


def value_ranges(transcript: DataFrame, profiles: DataFrame) -> DataFrame:
    """First and last event hour, campaign length in days, first and last join date."""
    hours = transcript.agg(F.min("time").alias("first_hour"), F.max("time").alias("last_hour"))
    joins = profiles.select(X.parse_yyyymmdd("became_member_on").alias("d")).agg(
        F.min("d").alias("first_join"), F.max("d").alias("last_join"))
    return hours.crossJoin(joins).select(
        "first_hour", "last_hour",
        ((F.col("last_hour") - F.col("first_hour")).cast("double") / F.lit(24.0))
        .alias("campaign_days"),
        "first_join", "last_join")


def to_long(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
            name: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` (cast to double) into (ids..., name, value) rows."""
    wide = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot(list(ids), list(columns), name, value)


def describe(df: DataFrame, columns: Sequence[str], approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column; nulls ignored.

    Quartiles interpolate between order statistics. With ``approx_accuracy``
    they are approximate, each an actual value within about ``1/accuracy`` of
    the count of the exact rank.
    """
    long = to_long(df, columns)
    v = F.col("value")
    if approx_accuracy:
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], approx_accuracy)
    else:
        q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = long.groupBy("column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), q.alias("_q"), F.max(v).alias("max"))
    return stats.select(
        "column_name", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"), "max")


def value_counts(df: DataFrame, column: str, field: str, weight: str | None = None) -> DataFrame:
    """Frequency of each non-null value of ``column``, most frequent first."""
    n = X.sum_long(weight) if weight else F.count(F.lit(1))
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(n.alias("count"))
            .select(F.lit(field).alias("field"), "value", "count"))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins per column over its non-null values; the last bin includes the max.

    A constant column puts every value into bin 0 with zero width. Every bin
    appears, empty ones with count 0. The per-column extremes are one small
    aggregate, joined back by column name.
    """
    long = to_long(df, columns).where(F.col("value").isNotNull())
    bounds = long.groupBy("column_name").agg(F.min("value").alias("lo"),
                                             F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    bucket = F.when(F.col("w") > 0, F.least(F.greatest(
        F.floor((F.col("value") - F.col("lo")) / F.col("w")), F.lit(0)), F.lit(bins - 1))) \
        .otherwise(F.lit(0)).cast("int")
    counted = (long.join(F.broadcast(bounds.select("column_name", "lo", width.alias("w"))),
                         "column_name")
               .groupBy("column_name", bucket.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select("column_name", "lo", width.alias("w"),
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counted, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count")))


def _pair_moments(names: list[str]):
    """Per-partition centred co-moments of every column pair over rows where both are present.

    Within a task, values are shifted by the first batch's column means before
    summing, so the sums stay small; the task then emits per pair its count,
    means, centred second moments and co-moment, plus the extremes used to
    detect constant columns.
    """
    import numpy as np
    import pandas as pd

    d = len(names)
    upper = [(i, j) for i in range(d) for j in range(i + 1, d)]

    def run(batches):
        shift = n = sa = saa = sab = None
        lo = np.full((d, d), np.inf)
        hi = np.full((d, d), -np.inf)
        for pdf in batches:
            x = pdf[names].to_numpy(dtype="float64", na_value=np.nan)
            if len(x) == 0:
                continue
            m = ~np.isnan(x)
            if shift is None:
                shift = np.nan_to_num(np.nanmean(np.where(m, x, np.nan), axis=0)) \
                    if m.any() else np.zeros(d)
            mf = m.astype("float64")
            x0 = np.where(m, x - shift, 0.0)
            parts = (mf.T @ mf, x0.T @ mf, (x0 * x0).T @ mf, x0.T @ x0)
            if n is None:
                n, sa, saa, sab = (p.copy() for p in parts)
            else:
                n, sa, saa, sab = n + parts[0], sa + parts[1], saa + parts[2], sab + parts[3]
            for i, j in upper:
                both = m[:, i] & m[:, j]
                if both.any():
                    xi, xj = x[both, i], x[both, j]
                    lo[i, j] = min(lo[i, j], xi.min())
                    hi[i, j] = max(hi[i, j], xi.max())
                    lo[j, i] = min(lo[j, i], xj.min())
                    hi[j, i] = max(hi[j, i], xj.max())
        if n is None:
            return
        rows = []
        for i, j in upper:
            k = n[i, j]
            if k == 0:
                continue
            ma, mb = sa[i, j] / k, sa[j, i] / k
            rows.append((names[i], names[j], k, shift[i] + ma, shift[j] + mb,
                         saa[i, j] - k * ma * ma, saa[j, i] - k * mb * mb,
                         sab[i, j] - k * ma * mb,
                         lo[i, j], hi[i, j], lo[j, i], hi[j, i]))
        yield pd.DataFrame(rows, columns=["column_a", "column_b", "n", "mean_a", "mean_b",
                                          "m2_a", "m2_b", "c_ab", "lo_a", "hi_a",
                                          "lo_b", "hi_b"])
    return run


_MOMENTS_SCHEMA = ("column_a string, column_b string, n double, mean_a double, mean_b double, "
                   "m2_a double, m2_b double, c_ab double, lo_a double, hi_a double, "
                   "lo_b double, hi_b double")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every column pair (a < b by name), nulls dropped pair by pair.

    One pass: each task reduces its rows to centred pairwise co-moments with a
    few matrix products, and the per-task partials are merged per pair with the
    parallel (Chan et al.) update. The coefficient is null when fewer than two
    rows remain or either column is constant over them.
    """
    names = sorted(columns)
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in names])
    parts = wide.mapInPandas(_pair_moments(names), _MOMENTS_SCHEMA)
    pair = Window.partitionBy("column_a", "column_b")
    total = F.sum("n").over(pair)
    with_global = parts.select(
        "*", total.alias("big_n"),
        (F.sum(F.col("n") * F.col("mean_a")).over(pair) / total).alias("gmean_a"),
        (F.sum(F.col("n") * F.col("mean_b")).over(pair) / total).alias("gmean_b"))
    da, db = F.col("mean_a") - F.col("gmean_a"), F.col("mean_b") - F.col("gmean_b")
    sums = with_global.groupBy("column_a", "column_b").agg(
        F.first("big_n").alias("n"),
        F.sum(F.col("m2_a") + F.col("n") * da * da).alias("sxx"),
        F.sum(F.col("m2_b") + F.col("n") * db * db).alias("syy"),
        F.sum(F.col("c_ab") + F.col("n") * da * db).alias("sxy"),
        F.min("lo_a").alias("lo_a"), F.max("hi_a").alias("hi_a"),
        F.min("lo_b").alias("lo_b"), F.max("hi_b").alias("hi_b"))
    varies = (F.col("hi_a") > F.col("lo_a")) & (F.col("hi_b") > F.col("lo_b"))
    corr = F.when((F.col("n") >= 2) & varies,
                  F.try_divide(F.col("sxy"), F.sqrt(F.greatest(F.col("sxx"), F.lit(0.0))
                                                    * F.greatest(F.col("syy"), F.lit(0.0)))))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    grid = df.sparkSession.createDataFrame(pairs, "column_a string, column_b string")
    return grid.join(sums, ["column_a", "column_b"], "left").select(
        "column_a", "column_b", F.coalesce(F.col("n").cast("long"), F.lit(0).cast("long"))
        .alias("n"),
        F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0)).alias("correlation"))


def approx_distinct_people(flat_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people per event kind and overall (HyperLogLog++)."""
    per_event = flat_events.groupBy("event").agg(
        F.approx_count_distinct("person", rsd).cast("double").alias("people"))
    overall = flat_events.agg(
        F.approx_count_distinct("person", rsd).cast("double").alias("people")
    ).select(F.lit("all").alias("event"), "people")
    return per_event.unionByName(overall)


def people_reconciliation(profiles: DataFrame, flat_events: DataFrame) -> DataFrame:
    """Counts of people in profiles, in the log, in both and on one side only."""
    prof = profiles.groupBy(F.col("id").alias("person")).agg(F.count(F.lit(1)).alias("_n"))
    has_offer = F.col("event").isin(*X.OFFER_EVENTS) & F.col("offer_id").isNotNull()
    log = flat_events.groupBy("person").agg(F.max(X.flag(has_offer)).alias("_any"),
                                            F.lit(True).alias("_in_log"))
    both = prof.withColumn("_in_prof", F.lit(True)).join(log, "person", "full")
    in_p, in_l = F.coalesce(F.col("_in_prof"), F.lit(False)), F.coalesce(F.col("_in_log"),
                                                                         F.lit(False))
    return both.agg(
        X.count_where(in_p).alias("profiles"),
        X.count_where(in_l).alias("log_people"),
        X.count_where(in_p & in_l).alias("matched"),
        X.count_where(in_l & ~in_p).alias("log_only"),
        X.count_where(in_p & ~in_l).alias("profile_only"),
        X.count_where(in_l & (F.col("_any") == 0)).alias("without_offers"),
        X.count_where(F.col("_n") > 1).alias("duplicate_profile_ids"),
    )
