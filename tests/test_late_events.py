"""Validation of landed late lines and the snapshot upserts of derived tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from offerlens.operators import attribution as A
from offerlens.operators import customers as U
from offerlens.operators import late_events as L
from offerlens.operators.cleaning import flatten_events
from offerlens.plans import late_events as P
from offerlens.plans.customers import customer_features
from offerlens.sources import schemas, versioned
from offerlens.sources.tables import read_campaign, read_late_lines
from spark_helpers import scale_dir

STAMP = dt.datetime(2026, 4, 10, 6, 0, 0)

# Made-up landed lines covering every rejection reason and the accepted spellings.
LINES = [
    ("f1", 1, '{"person": "p1", "event": "transaction", "time": 5, "value": {"amount": 2.5}}'),
    ("f1", 2, '  {"event":"offer received","person":"p1","time":0,'
              '"value":{"offer id":"o1"}} \r'),
    ("f1", 3, '{"person": "p\\u00e9", "event": "offer completed", "time": 9, '
              '"value": {"offer_id": "o1", "reward": 5}, "debug": "x"}'),
    ("f1", 4, '{"person": "p1", "event": "transaction", "time": 7, "value": {"amount": "3.5"}}'),
    ("f1", 5, '{"person": "p1", "event": "transaction", "time": 7'),
    ("f1", 6, ""),
    ("f1", 7, "   "),
    ("f1", 8, "null"),
    ("f1", 9, "[1, 2]"),
    ("f1", 10, '{"person": "p1", "event": "offer clicked", "time": 3, "value": {}}'),
    ("f1", 11, '{"person": "p1", "event": "transaction", "time": -1, "value": {}}'),
    ("f1", 12, '{"person": "p1", "event": "transaction", "time": "12", "value": {}}'),
    ("f1", 13, '{"person": "", "event": "transaction", "time": 12, "value": {}}'),
    ("f1", 14, '{"person": "p1", "event": "transaction", "time": 5, "value": {"amount": 2.5}}'),
    ("f1", 14, '{"person": "p1", "event": "transaction", "time": 5, "value": {"amount": 2.5}}'),
]


def _lines(spark):
    return spark.createDataFrame([(f, n, STAMP, t) for f, n, t in LINES], schemas.LATE_LINES)


def test_validation_reasons(spark):
    parsed = {r.line_no: r for r in L.parse_late_lines(L.unique_lines(_lines(spark))).collect()}
    assert len(parsed) == 14
    ok = {n for n, r in parsed.items() if r.reason is None}
    assert ok == {1, 2, 3, 4, 14}
    assert parsed[2].offer_id == "o1" and parsed[2].time == 0
    assert parsed[3].person == "pé" and parsed[3].reward == 5.0
    assert parsed[4].amount is None
    reasons = {n: parsed[n].reason for n in parsed if n not in ok}
    assert reasons == {5: "not_json", 6: "not_json", 7: "not_json", 8: "not_object",
                       9: "not_object", 10: "bad_event", 11: "bad_time", 12: "bad_time",
                       13: "bad_person"}


@pytest.mark.parametrize("tail", [" xyz", "{}", ",", ", 1", "]", "}", " null"])
def test_text_after_the_object_is_rejected(spark, tail):
    line = '{"person": "p1", "event": "transaction", "time": 5, "value": {"amount": 2.5}}' + tail
    rows = spark.createDataFrame([("f", 1, STAMP, line)], schemas.LATE_LINES)
    assert L.parse_late_lines(rows).first().reason == "not_json"


def test_interrupted_writes_do_not_block_a_restart(spark):
    out = tempfile.mkdtemp(prefix="restart-")
    os.makedirs(os.path.join(out, "t", "v=1"))
    rows = spark.range(3)
    assert versioned.versions(spark, f"{out}/t") == []
    assert versioned.write_next(rows, f"{out}/t") == 2
    assert versioned.read_latest(spark, f"{out}/t", rows.schema).count() == 3
    os.makedirs(os.path.join(out, "log", "_temporary"))
    for _ in range(2):
        versioned.append_new(spark, f"{out}/log", rows, ["id"])
    assert spark.read.parquet(f"{out}/log").count() == 3


def test_refresh_quarantines_invalid_lines(spark):
    out = tempfile.mkdtemp(prefix="refresh-")
    P.refresh_instances_with_late_events(spark, scale_dir("sf0.001"), out)
    assert spark.read.parquet(os.path.join(out, P.QUARANTINE)).count() > 0


def test_ingest_is_idempotent(spark):
    out = tempfile.mkdtemp(prefix="ingest-")
    first = P.ingest_lines(spark, _lines(spark), out).count()
    second = P.ingest_lines(spark, _lines(spark), out).count()
    assert first == second == 5
    assert spark.read.parquet(os.path.join(out, P.QUARANTINE)).count() == 9


def test_refreshed_instances_equal_a_full_build(spark):
    folder, out = scale_dir("sf0.001"), tempfile.mkdtemp(prefix="refresh-")
    refreshed = P.refresh_instances_with_late_events(spark, folder, out)
    campaign = read_campaign(spark, folder)
    late = L.as_flat_events(P.ingest_lines(spark, read_late_lines(spark, folder), out))
    events = flatten_events(campaign.transcript).unionByName(late)
    whole = A.expand_instances(A.attributed_runs_from_events(events, campaign.portfolio))
    columns = ["person", "offer_id", "occurrence", "completed_after_viewing"]
    assert refreshed.count() == whole.count()
    assert refreshed.select(columns).exceptAll(whole.select(columns)).isEmpty()


def test_refreshed_features_equal_a_full_build(spark):
    folder, out = scale_dir("sf0.001"), tempfile.mkdtemp(prefix="refresh-")
    refreshed = P.refresh_customer_features_with_late_events(spark, folder, out)
    campaign = read_campaign(spark, folder)
    late = L.as_flat_events(P.ingest_lines(spark, read_late_lines(spark, folder), out))
    events = flatten_events(campaign.transcript).unionByName(late)
    runs = A.attributed_runs_from_events(events, campaign.portfolio)
    whole = U.build_customer_features(campaign.profiles, runs, events).select(refreshed.columns)
    assert refreshed.count() == whole.count()
    assert refreshed.exceptAll(whole).isEmpty()


def test_only_members_named_late_are_computed_anew(spark, tmp_path):
    folder = scale_dir("sf0.001")
    whole = customer_features(spark, folder)
    marked = whole.withColumn("income", F.lit(-1.0))
    got = P.features_with_late_events(spark, folder, str(tmp_path / "run"), marked).collect()
    late = spark.read.parquet(str(tmp_path / "run" / "late_events"))
    named = {r.person for r in late.collect()}
    assert named and {r.person for r in got if r.income != -1.0} <= named
    c = read_campaign(spark, folder)
    log = flatten_events(c.transcript).unionByName(L.as_flat_events(late))
    want = U.build_customer_features(c.profiles, A.attributed_runs_from_events(log, c.portfolio), log)
    assert sorted(map(tuple, want.drop("income").collect()), key=repr) == \
        sorted((tuple(v for k, v in r.asDict().items() if k != "income") for r in got), key=repr)
