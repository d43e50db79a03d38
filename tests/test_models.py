"""Scaling, components, k-means and silhouettes against small points with known answers."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.operators import preprocessing as M
from offerlens.operators import segmentation as S
from offerlens.plans import segments as P
from offerlens.plans.customers import customer_features
from spark_helpers import scale_dir

SIX = [("a", 0, [1.0, 5.0, 7.0]), ("b", 0, [2.0, 3.0, 7.0]), ("c", 0, [3.0, 9.0, 7.0]),
       ("d", 1, [10.0, 4.0, 7.0]), ("e", 1, [11.0, 8.0, 7.0]), ("f", 1, [13.0, 1.0, 7.0])]


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame(SIX, "person string, segments int, x array<double>")


def brute_silhouette(points, labels):
    x, lab = np.asarray(points), np.asarray(labels)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == k].mean() for k in set(lab) if k != lab[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(out)


def test_six_point_inertia_and_silhouette(six):
    inertia = {r.segments: r.inertia for r in
               S.segment_inertia(six.select("person", "x"), six.select("person", "segments"), 3)
               .collect()}
    assert sum(inertia.values()) == pytest.approx(50.0)
    per = {r.segments: r.silhouette for r in S.silhouette_by_segment(six).collect()}
    assert per[None] == pytest.approx(0.5289, abs=1e-4)
    exact = brute_silhouette([p[2] for p in SIX], [p[1] for p in SIX]).mean()
    assert per[None] == pytest.approx(exact, rel=1e-9)


def test_silhouette_blocks_match_brute_force(spark):
    rng = np.random.default_rng(7)
    pts = rng.normal(size=(300, 4)) + np.repeat(np.eye(4)[:3] * 4, 100, axis=0)
    labels = np.repeat([0, 1, 2], 100)
    labels[5] = 1
    rows = [(f"id{i}", int(labels[i]), [float(v) for v in pts[i]]) for i in range(300)]
    df = spark.createDataFrame(rows, "person string, segments int, x array<double>")
    got = {r.person: r.s for r in S.silhouette_scores(df, df, block_rows=64).collect()}
    want = brute_silhouette(pts, labels)
    assert max(abs(got[f"id{i}"] - want[i]) for i in range(300)) < 1e-9
    sampled = S.sampled_silhouette(df, probes=300).first()
    assert sampled.probes == 300 and sampled.silhouette == pytest.approx(want.mean(), rel=1e-9)


def test_scalers_keep_conventions(six):
    names = ["x0", "x1", "x2"]
    pts = six.select("person", "x")
    std = M.fit_standard(pts, names)
    scaled = np.array([r.x for r in std.transform(pts).collect()])
    assert np.allclose(scaled[:, :2].mean(0), 0) and np.allclose(scaled[:, :2].std(0), 1)
    assert np.all(scaled[:, 2] == 0.0)
    mm = M.fit_minmax(pts, names)
    mins = np.array([r.x for r in mm.transform(pts).collect()])
    assert mins[:, :2].min() == 0.0 and mins[:, :2].max() == 1.0 and np.all(mins[:, 2] == 0.0)
    assert mm.inverse([0.0, 1.0, 0.0]) == [1.0, 9.0, 7.0]


def test_points_are_described_in_one_pass(spark):
    x = np.random.default_rng(3).normal(1000.0, 2.0, (500, 3))
    x[:, 1] = 0.1
    n, mean, co = M.moments(spark.createDataFrame([(r.tolist(),) for r in x], "x array<double>").repartition(7))
    assert n == 500 and mean == pytest.approx(x.mean(0)) and co / n == pytest.approx(np.cov(x.T, bias=True), abs=1e-9)
    assert not co[1].any()


def test_components_match_numpy(six):
    pts = six.select("person", "x")
    comps = S.fit_components(pts, 3)
    assert comps.ratios[0] == pytest.approx(0.7742, abs=1e-4)
    assert comps.ratios[1] == pytest.approx(0.2258, abs=1e-4)
    x = np.array([p[2] for p in SIX])
    w, v = np.linalg.eigh(np.cov(x.T))
    top = v[:, np.argmax(w)]
    assert abs(np.dot(top, comps.loadings[0])) == pytest.approx(1.0, abs=1e-9)
    full = comps.project(pts, 3)
    back = [comps.reconstruct(r.x) for r in full.collect()]
    assert np.allclose(sorted(map(tuple, back)), sorted(map(tuple, x)))
    assert comps.kept(0.805) == 1


def test_kmeans_recovers_planted_groups_as_fixed_point(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[0, 0], [10, 0], [0, 10]])
    pts = np.concatenate([c + rng.normal(scale=0.5, size=(50 + 10 * i, 2))
                          for i, c in enumerate(centres)])
    rows = [(f"id{i}", [float(a), float(b)]) for i, (a, b) in enumerate(pts)]
    df = spark.createDataFrame(rows, "person string, x array<double>")
    model = S.fit_kmeans(df, 3, 2, n_init=2)
    assert model.sizes == sorted(model.sizes, reverse=True) == [70, 60, 50]
    assigned = model.transform(df).collect()
    means = {j: np.mean([r.x for r in assigned if r.segments == j], axis=0) for j in range(3)}
    for r in assigned:
        own = np.linalg.norm(np.array(r.x) - means[r.segments])
        assert all(own <= np.linalg.norm(np.array(r.x) - means[j]) + 1e-9 for j in range(3))


def test_assignment_ties_go_to_lower_label(spark):
    df = spark.createDataFrame([("p", [0.0])], "person string, x array<double>")
    got = S.assign(df, [[1.0], [-1.0]], labels=[2, 0]).first()
    assert got.segments == 0 and got.distance == 1.0


def test_encoder_keeps_every_category(spark):
    df = spark.createDataFrame([("a", "F", "2016", 1.0), ("b", "M", "2018", 2.0),
                                ("c", None, None, 3.0)],
                               "person string, gender string, became_member_on string, age double")
    enc = M.fit_encoder(df, ["age"])
    assert enc.names == ["age", "gender_F", "gender_M", "became_member_on_2016",
                         "became_member_on_2018"]
    rows = {r.person: r.x for r in enc.transform(df).collect()}
    assert rows["c"] == [3.0, 0.0, 0.0, 0.0, 0.0]


def test_saved_model_assigns_the_same_segments(spark):
    folder, out = scale_dir("sf0.001"), tempfile.mkdtemp(prefix="model-")
    members = P.segment_customers(spark, folder, os.path.join(out, "run"))
    model = P.SegmentationModel.load(spark, os.path.join(out, "run", "model"))
    again = model.transform(customer_features(spark, folder)).select("person", "segments")
    assert members.count() == again.count() > 0
    assert members.select("person", "segments").exceptAll(again).isEmpty()


def test_silhouettes_pair_blocks_without_copying_points(six):
    plan = S.silhouette_scores(six, six)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Generate" not in plan


def test_one_pass_scores_every_labeling(spark):
    rng = np.random.default_rng(5)
    x, labels = rng.normal(size=(90, 3)), np.c_[rng.integers(0, 2, 90), rng.integers(0, 5, 90), np.zeros(90, int)]
    df = spark.createDataFrame([(str(i), labels[i].tolist(), x[i].tolist()) for i in range(90)],
                               "person string, labels array<int>, x array<double>")
    scored = S.silhouette_scores_many(df, df, 3, block_rows=16)
    assert "CartesianProduct" in scored._jdf.queryExecution().executedPlan().toString()
    got = {(r.which, int(r.person)): r.s for r in scored.collect()}
    for j in range(2):
        assert [got[j, i] for i in range(90)] == pytest.approx(list(brute_silhouette(x, labels[:, j])), rel=1e-9)
    assert len(got) == 270 and all(got[2, i] == 0 for i in range(90))


def test_silhouettes_store_few_sums_for_a_point(spark, monkeypatch):
    written, sums_of = spark.sparkContext.accumulator(0), S._distance_sums

    def counted(*args):
        def run(batches):
            for found in sums_of(*args)(batches):
                written.add(sum(map(len, found["sums"])))
                yield found
        return run

    monkeypatch.setattr(S, "_distance_sums", counted)
    n, k = 2000, 10
    df = spark.createDataFrame([(str(i), i % k, [float(i % k), i / n]) for i in range(n)],
                               "person string, segments int, x array<double>")
    assert S.silhouette_scores(df, df, block_rows=16).count() == n
    # Each of the partitions that a point is paired with holds two or three of the ten segments.
    assert 8 * n * k <= written.value <= 8 * n * (k + 2 * S.PAIRED_PARTS)
