"""Streaming jobs end in the same tables as their batch counterparts."""

import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from spark_helpers import assert_same_rows, duck_for, scale_dir
from offerlens.plans import attribution as PA
from offerlens.plans import customers as PC
from offerlens.plans import late_events as LE
from offerlens.streaming import jobs as SJ


def test_streams_equal_batch(spark):
    folder = scale_dir("sf0.001")
    con = duck_for(folder)
    assert_same_rows(SJ.stream_flat_events(spark, folder), con, PC.READ_EVENT_LOG_SQL)
    assert_same_rows(SJ.stream_customer_spend(spark, folder), con, PC.CUSTOMER_SPEND_SQL)
    assert_same_rows(SJ.stream_offer_instances(spark, folder), con,
                     PA.BUILD_OFFER_INSTANCES_SQL)
    assert_same_rows(SJ.stream_funnel_by_type(spark, folder), con, PA.FUNNEL_BY_TYPE_SQL)


def test_stream_and_batch_ingest_agree(spark):
    folder = scale_dir("sf0.01")
    a = sorted(SJ.stream_ingest_late_events(spark, folder).collect())
    b = sorted(LE.ingest_late_events(spark, folder).collect())
    assert a == b and len(a) > 0


def test_refresh_equals_full_rebuild(spark):
    folder = scale_dir("sf0.01")
    from offerlens.operators import attribution as A
    from offerlens.operators import late_events as L
    from offerlens.operators.cleaning import flatten_events
    from offerlens.sources.tables import read_campaign, read_late_lines
    refreshed = LE.refresh_instances_with_late_events(spark, folder)
    c = read_campaign(spark, folder)
    late = L.as_flat_events(L.valid_events(L.parse_late_lines(
        L.unique_lines(read_late_lines(spark, folder)))))
    full = A.expand_instances(A.attributed_runs_from_events(
        flatten_events(c.transcript).unionByName(late), c.portfolio))
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, full.collect()))


def test_features_survive_a_stop_between_batches(spark, tmp_path, monkeypatch):
    folder, upsert, calls = scale_dir("sf0.001"), SJ.versioned.upsert, []
    for name in ("portfolio", "member_profiles"):
        shutil.copy(os.path.join(folder, f"{name}.parquet"), tmp_path)
    log = spark.read.parquet(os.path.join(folder, "transcript.parquet"))
    log.repartition(3).write.parquet(str(tmp_path / "transcript.parquet"))

    def stopping(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        return upsert(*args)

    monkeypatch.setattr(SJ.versioned, "upsert", stopping)
    with pytest.raises(StreamingQueryException):
        SJ.stream_customer_features(spark, str(tmp_path), str(tmp_path / "out"))
    got = SJ.stream_customer_features(spark, str(tmp_path), str(tmp_path / "out"))
    assert len(calls) == 4
    want = PC.customer_features(spark, folder)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def in_parts(spark, folder, name, parts, out):
    """The tables of ``folder`` in ``out``, the named one dealt over many files."""
    for table in ("portfolio", "member_profiles"):
        shutil.copy(os.path.join(folder, f"{table}.parquet"), out)
    rows = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    rows.repartition(parts).write.parquet(str(out / f"{name}.parquet"))
    return str(out)


@pytest.mark.parametrize("job, name, want", [
    (SJ.stream_customer_spend, "transcript", PC.customer_spend),
    (SJ.stream_flat_events, "transcript", PC.read_event_log),
    (SJ.stream_customer_features, "transcript", PC.customer_features),
    (SJ.stream_ingest_late_events, "transcript_late", LE.ingest_late_events),
    (SJ.stream_funnel_by_type, "transcript", PA.funnel_by_type),
    (SJ.stream_offer_instances, "transcript", PA.build_offer_instances)])
def test_a_backlog_of_many_files_takes_few_batches(spark, tmp_path, job, name, want):
    folder, out = scale_dir("sf0.001"), tmp_path / "out"
    got = job(spark, in_parts(spark, folder, name, 7, tmp_path), str(out))
    assert 1 < len([f for f in os.listdir(out / "_checkpoint" / "commits") if f.isdigit()]) <= 3
    want = want(spark, folder)
    assert sorted(map(tuple, got.select(want.columns).collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)
