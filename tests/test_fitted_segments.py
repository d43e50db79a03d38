"""Jobs on fitted segments: their laws on small tables, and the matching against all permutations."""

import os
import shutil
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.operators import attribution
from offerlens.operators.segment_changes import best_numbering, segment_moves
from offerlens.plans import fitted_segments as P
from offerlens.plans.segments import SegmentationModel
from offerlens.sources.tables import read_late_lines
from spark_helpers import scale_dir


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.001")


@pytest.mark.parametrize("k", [1, 2, 3, 5])
def test_no_other_numbering_keeps_more(k):
    rng = np.random.default_rng(k)
    for _ in range(20):
        counts = rng.integers(0, 6, (k, k)).tolist()
        columns = best_numbering(counts)
        assert sorted(columns) == list(range(k))
        assert sum(counts[i][j] for i, j in enumerate(columns)) == max(
            sum(counts[i][j] for i, j in enumerate(p)) for p in permutations(range(k)))


def test_moves_ignore_the_numbers_of_the_refit(spark):
    schema = "person string, segments int"
    first = spark.createDataFrame([(f"p{i}", i % 3) for i in range(9)], schema)
    later = spark.createDataFrame([(f"p{i}", (i + 1) % 3 if i else 0) for i in range(9)], schema)
    assert [tuple(r) for r in segment_moves(first, later, 3).collect()] == [
        (0, 3, 2, 0, 1, 1), (1, 3, 0, 3, 0, 0), (2, 3, 0, 0, 3, 0)]


def test_report_covers_every_feature(spark, folder, tmp_path):
    rows = P.fitted_segment_report(spark, folder, str(tmp_path / "run")).collect()
    members = spark.read.parquet(str(tmp_path / "run" / "customers"))
    names = SegmentationModel.load(spark, str(tmp_path / "run" / "model")).encoder.names
    assert len(rows) == len(names) * members.select("segments").distinct().count()
    assert sum(r.members for r in rows if r.feature == "age") == members.count()
    means = {r.segments: r.m for r in members.groupBy("segments").agg(F.avg("total_amount").alias("m")).collect()}
    whole = members.agg(F.avg("total_amount")).first()[0]
    for r in rows:
        if r.feature == "total_amount":
            assert r.mean == pytest.approx(means[r.segments], abs=0.0051)
            assert r.overall_mean == pytest.approx(whole, abs=0.0051)


def test_target_list_sends_one_offer_to_a_segment(spark, folder, tmp_path):
    rows = P.campaign_target_list(spark, folder, str(tmp_path / "run")).collect()
    assert len({r.person for r in rows}) == len(rows) == spark.read.parquet(
        os.path.join(folder, "member_profiles.parquet")).count()
    assert len({(r.segments, r.offer_id) for r in rows}) == len({r.segments for r in rows})
    for r in rows:
        kind = r.segments_labeled.split("_")[1]
        assert r.offer_id is None if kind == "disinterested" else kind in ("mixed", f"{r.offer_type}-type")


def test_target_list_pairs_events_once(spark, folder, tmp_path, monkeypatch):
    pair, calls = attribution.instance_runs, []
    monkeypatch.setattr(attribution, "instance_runs", lambda runs: calls.append(runs) or pair(runs))
    P.campaign_target_list(spark, folder, str(tmp_path / "run"))
    assert len(calls) == 1


def test_members_without_late_events_keep_their_segment(spark, folder, tmp_path):
    rows = P.rescore_members(spark, folder, str(tmp_path / "run")).collect()
    late = {r.person for r in spark.read.parquet(str(tmp_path / "run" / "late_events")).collect()}
    assert late and len({r.person for r in rows}) == len(rows)
    assert all(r.segments == r.segments_fitted for r in rows if r.person not in late)


def test_nobody_moves_without_late_events(spark, folder, tmp_path):
    quiet = tmp_path / "tables"
    quiet.mkdir()
    for name in ("portfolio", "member_profiles", "transcript"):
        shutil.copy(os.path.join(folder, f"{name}.parquet"), quiet)
    read_late_lines(spark, folder).where("false").write.parquet(str(quiet / "transcript_late.parquet"))
    rows = P.segment_drift(spark, str(quiet), str(tmp_path / "run")).collect()
    assert sum(r.members for r in rows) == spark.read.parquet(str(quiet / "member_profiles.parquet")).count()
    assert all(r.moved == 0 and r.members == r.to_0 + r.to_1 + r.to_2 for r in rows)
