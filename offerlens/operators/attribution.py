"""Offer attribution: pairing sends, views and completions into offer instances.

Semantics
---------
Within each (person, offer), the n-th ``offer received``, the n-th ``offer
viewed`` and the n-th ``offer completed`` event in time order (n from 0) form
instance n, whenever they happened: the pairing is by ordinal, not an as-of
match. Hour 0 counts as 0.5. With stage times R, V, C and expiry
``E = coalesce(R, 0) + 24 x duration`` the flags are

* ``viewed_binary``  V exists;           ``viewed_on_time``  V < E
* ``completed_binary`` C exists;         ``completed_on_time`` C < E
* ``completed_after_viewing`` (attributed)  V < C < E

and any comparison with a missing time is false. A view or completion with no
matching send still forms an instance (R missing, expiry counted from hour 0).

Scale
-----
One shared account can own a large share of all events, with many sends of
the same offer in the same hour, so a window over raw events keyed by
(person, offer, event) would put that whole group into one task. Instead:

1. Events are pre-aggregated to *stage runs*: a count per
   (person, offer, event, hour). The partial aggregate runs map-side, so the
   shuffle carries at most one row per key and map task.
2. The runs are hash-partitioned once by person. A running sum over
   a run's counts gives the ordinals it covers. Groups here are bounded by
   the number of distinct hours, not by the number of events.
3. The three stages' ordinal ranges are merged into *instance runs*:
   maximal ranges of ordinals over which R, V and C are all constant. All of
   this reuses the single partitioning from step 2.

Every report aggregates instance runs weighted by their ``instances`` count.
The one-row-per-instance table is produced only on demand by
:func:`expand_instances`, which splits long runs into chunks spread over
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions import expressions as X
from offerlens.operators.cleaning import flatten_events

# Ordinals are generated in arrays of at most this many elements.
EXPAND_CHUNK = 4096

KEY = ["person", "offer_id"]


def offer_events(flat_events: DataFrame) -> DataFrame:
    """Send, view and completion events that name an offer."""
    return flat_events.where(F.col("event").isin(*X.OFFER_EVENTS)
                             & F.col("offer_id").isNotNull()) \
        .select("person", "offer_id", "event", "time")


def hour_counts(offers_events: DataFrame) -> DataFrame:
    """Events per (person, offer_id, event, time) as ``n``, all that pairing needs to know of them."""
    return offers_events.groupBy("person", "offer_id", "event", "time").agg(F.count(F.lit(1)).alias("n"))


def stage_runs(offers_events: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Run-length encoded stage events, see :func:`counted_runs`.

    With ``among``, distinct people or (person, offer_id) pairs, only theirs are
    returned. Events are counted before they meet these keys, so an account with
    very many events brings at most one row per hour to the join.
    """
    counted = hour_counts(offers_events)
    if among is not None:
        counted = counted.join(among, among.columns, "left_semi")
    return counted_runs(counted)


def counted_runs(counted: DataFrame) -> DataFrame:
    """Give the counted events of each hour their ordinals.

    One row per (person, offer_id, event, time) with ``n`` events at that hour,
    ``start`` the ordinal of the first of them and ``total`` the number of
    events of that kind for the (person, offer). The output is hash-partitioned
    by person, which every later step reuses, sums per person included.
    """
    # A given number of partitions is not merged again, so the sorts of one task stay small.
    parts = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = counted.repartition(parts, "person")
    by_stage = Window.partitionBy("person", "offer_id", "event")
    running = by_stage.orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.select(
        "person", "offer_id", "event", "time", "n",
        (F.sum("n").over(running) - F.col("n")).alias("start"),
        F.sum("n").over(by_stage).alias("total"),
    )


#: Marks the ordinal from which on a stage has no more events.
ABSENT = float("-inf")


def _stage_change(event: str) -> Column:
    return F.when(F.col("event") == F.lit(event), F.coalesce(F.col("hour"), F.lit(ABSENT)))


def instance_runs(runs: DataFrame) -> DataFrame:
    """Merge the stages' ordinal ranges into runs of identical instances.

    Each stage contributes a change point at the first ordinal of each of its
    runs (its hour from then on) and one at its total count (absent from then
    on). Between consecutive change points of a (person, offer) all three
    stage times are constant. The result has one row per such range:
    ``first_occurrence``, ``instances`` (its length) and the three times.
    """
    hour = X.stage_hour("time")
    marks = runs.select(
        *KEY,
        F.explode(F.array(
            F.struct(F.col("start").alias("pos"), F.col("event"), hour.alias("hour")),
            F.when(F.col("start") + F.col("n") == F.col("total"),
                   F.struct((F.col("start") + F.col("n")).alias("pos"), F.col("event"),
                            F.lit(None).cast("double").alias("hour"))),
        )).alias("m"),
    ).where(F.col("m").isNotNull()).select(*KEY, "m.pos", "m.event", "m.hour")
    changes = marks.select(
        *KEY, "pos",
        _stage_change(X.RECEIVED).alias("r"),
        _stage_change(X.VIEWED).alias("v"),
        _stage_change(X.COMPLETED).alias("c"),
    )
    # Of several changes at one ordinal the last row knows them all; the others span no instance.
    ordered = Window.partitionBy(*KEY).orderBy("pos")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = changes.select(
        *KEY,
        F.col("pos").alias("first_occurrence"),
        (F.lead("pos").over(ordered) - F.col("pos")).alias("instances"),
        F.last("r", ignorenulls=True).over(so_far).alias("r"),
        F.last("v", ignorenulls=True).over(so_far).alias("v"),
        F.last("c", ignorenulls=True).over(so_far).alias("c"),
    )
    return merged.where(F.col("instances") > 0).select(
        *KEY, "first_occurrence", "instances",
        F.nullif(F.col("r"), F.lit(ABSENT)).alias("offer_received_time"),
        F.nullif(F.col("v"), F.lit(ABSENT)).alias("offer_viewed_time"),
        F.nullif(F.col("c"), F.lit(ABSENT)).alias("offer_completed_time"),
    )


def catalog_terms(portfolio: DataFrame) -> DataFrame:
    return portfolio.select(F.col("id").alias("offer_id"), "offer_type", "difficulty",
                            "reward", "duration", "channels")


def attribute(runs: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Attach catalog terms, expiry and the five attribution flags."""
    joined = runs.join(catalog_terms(portfolio), "offer_id", "left")
    r, v, c = (F.col("offer_received_time"), F.col("offer_viewed_time"),
               F.col("offer_completed_time"))
    end = F.coalesce(r, F.lit(0.0)) + X.days_to_hours("duration")
    return joined.select(
        "person", "offer_id", "first_occurrence", "instances",
        "offer_received_time", "offer_viewed_time", "offer_completed_time",
        "offer_type", "difficulty", "reward", "duration", "channels",
        end.alias("offer_end_time"),
    ).select(
        "*",
        X.flag(v.isNotNull()).alias("viewed_binary"),
        X.flag(v < F.col("offer_end_time")).alias("viewed_on_time"),
        X.flag(c.isNotNull()).alias("completed_binary"),
        X.flag(c < F.col("offer_end_time")).alias("completed_on_time"),
        X.flag((v < c) & (c < F.col("offer_end_time"))).alias("completed_after_viewing"),
    )


def attributed_runs(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Attributed instance runs straight from the raw event log and catalog."""
    return attribute(instance_runs(stage_runs(offer_events(flatten_events(transcript)))),
                     portfolio)


def attributed_runs_from_events(flat_events: DataFrame, portfolio: DataFrame,
                                among: DataFrame | None = None) -> DataFrame:
    """Attributed instance runs of a flattened event table, of the keys ``among`` if given."""
    return attribute(instance_runs(stage_runs(offer_events(flat_events), among)), portfolio)


def expand_ranges(df: DataFrame, start: str, count: str, out: str,
                  spread_keys: list[str], chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One row per ordinal in ``[start, start + count)`` of each input row.

    Rows covering at most ``chunk`` ordinals are expanded where they are. Longer
    ranges are first cut into chunks, the chunks are spread over tasks by
    ``spread_keys`` plus the chunk start, and only then expanded, so a single
    huge run never lands on one task.
    """
    other = [c for c in df.columns if c not in (start, count)]
    first, n = F.col(start), F.col(count)
    light = df.where(n <= chunk).select(
        *other, F.explode(F.sequence(first, first + n - 1)).alias(out))
    chunk_lit = F.lit(chunk).cast("long")
    heavy = (df.where(n > chunk)
             .select(*other, first.alias("_first"), n.alias("_n"),
                     F.explode(F.sequence(first, first + n - 1, chunk_lit)).alias("_chunk"))
             .repartition(*spread_keys, "_chunk"))
    heavy = heavy.select(
        *other,
        F.explode(F.sequence(F.col("_chunk"),
                             F.least(F.col("_chunk") + chunk_lit,
                                     F.col("_first") + F.col("_n")) - 1)).alias(out))
    return light.unionByName(heavy)


INSTANCE_COLUMNS = [
    "person", "offer_id", "occurrence", "offer_received_time", "offer_viewed_time",
    "offer_completed_time", "offer_type", "difficulty", "reward", "duration", "channels",
    "offer_end_time", "viewed_binary", "viewed_on_time", "completed_binary",
    "completed_on_time", "completed_after_viewing",
]


def expand_instances(runs: DataFrame) -> DataFrame:
    """The offer instance table: one row per (person, offer_id, occurrence)."""
    rows = expand_ranges(runs, "first_occurrence", "instances", "occurrence", KEY)
    return rows.select(
        *[F.col(c).cast("int").alias(c) if c == "occurrence" else F.col(c)
          for c in INSTANCE_COLUMNS])


def event_occurrences(flat_events: DataFrame) -> DataFrame:
    """Each offer event with its ordinal among the same person, offer and event kind."""
    runs = stage_runs(offer_events(flat_events))
    rows = expand_ranges(runs.select("person", "offer_id", "event", "time", "start", "n"),
                         "start", "n", "occurrence", ["person", "offer_id", "event"])
    return rows.select("person", "offer_id", "event",
                       F.col("occurrence").cast("int").alias("occurrence"), "time")


def weighted(flag_col: str | Column) -> Column:
    """Instances of a run for which ``flag_col`` is 1 (or true); 0 otherwise, never null."""
    return F.coalesce(X.col(flag_col).cast("long"), F.lit(0).cast("long")) * F.col("instances")
