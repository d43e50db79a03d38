"""Late event lines: validated ingest with quarantine, and refreshes of derived tables.

Late lines land after the event-log snapshot. The ingest appends each valid
line once, keyed by ``(file_name, line_no)``, and quarantines the rest with a
reason. The refresh jobs recompute only what the late events touch: the
instances of the (person, offer) pairs they name, and the features of the
members they name. Those rows are upserted into snapshot tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import attribution as A
from offerlens.operators import customers as U
from offerlens.operators import late_events as L
from offerlens.operators.cleaning import flatten_events
from offerlens.session import new_run_dir, stored
from offerlens.sources import schemas, versioned
from offerlens.sources.tables import read_campaign, read_late_lines

LATE_EVENTS = "late_events"
QUARANTINE = "quarantine"


def ingest_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Validate ``lines``; append valid events and quarantined lines beneath ``out_dir``.

    Returns the event table. Rerunning with the same lines adds nothing.
    """
    # Both tables are written from the parsed lines, so these are stored first.
    parsed = stored(L.parse_late_lines(L.unique_lines(lines)), "parsed_lines")
    events = L.valid_events(parsed)
    versioned.append_new(spark, f"{out_dir}/{LATE_EVENTS}", events, ["file_name", "line_no"])
    versioned.append_new(spark, f"{out_dir}/{QUARANTINE}", L.quarantined(parsed),
                         ["file_name", "line_no"])
    return spark.read.schema(events.schema).parquet(f"{out_dir}/{LATE_EVENTS}")


def ingest_late_events(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate the landed late lines, quarantine bad ones, append valid events once per line."""
    base = out_dir or new_run_dir(spark, "late_ingest")
    return ingest_lines(spark, read_late_lines(spark, folder), base).select(*L.LATE_EVENT_COLUMNS)


def _late_flat(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """Ingest the landed lines beneath ``base``, invalid ones to the quarantine, as flat events."""
    return L.as_flat_events(ingest_lines(spark, read_late_lines(spark, folder), base))


def features_with_late_events(spark: SparkSession, folder: str, out_dir: str, features: DataFrame) -> DataFrame:
    """Member features over the log plus its valid late events, which are ingested beneath ``out_dir``.

    ``features`` are those of the log alone. Only members whom late events name are computed anew.
    """
    c = read_campaign(spark, folder)
    late = _late_flat(spark, folder, out_dir)
    touched = late.select("person").distinct()
    kept = features.join(touched, "person", "left_anti")
    return kept.unionByName(_features_of(touched, flatten_events(c.transcript).unionByName(late), c.profiles, c.portfolio))


def _features_of(people: DataFrame, log: DataFrame, profiles: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Feature rows of the members among ``people``."""
    runs = A.attributed_runs_from_events(log, portfolio, people)
    members = profiles.join(people.withColumnRenamed("person", "id"), "id", "left_semi")
    return U.build_customer_features(members, runs, log)


def refresh_instances(spark: SparkSession, table: str, log: DataFrame, late: DataFrame,
                      portfolio: DataFrame) -> DataFrame:
    """Upsert the offer instances of the (person, offer) pairs that ``late`` events name.

    ``log`` is the flat event log the table was built from; pairs named by late
    events are recomputed from ``log`` plus ``late``, all other rows are kept.
    """
    combined = log.unionByName(late)
    touched = A.offer_events(late).select(*A.KEY).distinct()
    changed = A.expand_instances(A.attributed_runs_from_events(combined, portfolio, touched))
    versioned.upsert(spark, table, schemas.OFFER_INSTANCES, changed, touched, A.KEY)
    return versioned.read_latest(spark, table, schemas.OFFER_INSTANCES)


def refresh_instances_with_late_events(spark: SparkSession, folder: str,
                                       out_dir: str | None = None) -> DataFrame:
    """Offer instances of the log plus its valid late events, by upserting the touched pairs."""
    base = out_dir or new_run_dir(spark, "instances_refresh")
    c = read_campaign(spark, folder)
    log = flatten_events(c.transcript)
    table = f"{base}/instances"
    if not versioned.versions(spark, table):
        versioned.write_next(A.expand_instances(A.attributed_runs_from_events(log, c.portfolio)),
                             table)
    return refresh_instances(spark, table, log, _late_flat(spark, folder, base), c.portfolio)


def refresh_features(spark: SparkSession, table: str, log: DataFrame, late: DataFrame,
                     profiles: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Upsert the feature rows of members named by ``late`` events."""
    touched = late.select("person").distinct()
    changed = _features_of(touched, log.unionByName(late), profiles, portfolio)
    versioned.upsert(spark, table, schemas.CUSTOMER_FEATURES, changed, touched, ["person"])
    return versioned.read_latest(spark, table, schemas.CUSTOMER_FEATURES)


def refresh_customer_features_with_late_events(spark: SparkSession, folder: str,
                                               out_dir: str | None = None) -> DataFrame:
    """Member features of the log plus its valid late events, by upserting touched members."""
    base = out_dir or new_run_dir(spark, "features_refresh")
    c = read_campaign(spark, folder)
    log = flatten_events(c.transcript)
    table = f"{base}/customers"
    if not versioned.versions(spark, table):
        runs = A.attributed_runs_from_events(log, c.portfolio)
        versioned.write_next(U.build_customer_features(c.profiles, runs, log), table)
    out = refresh_features(spark, table, log, _late_flat(spark, folder, base), c.profiles, c.portfolio)
    return out.select("person", "total_amount", "transactions_num", "offers_received",
                      "offers_viewed", "offers_completed", "total_rewarded")
