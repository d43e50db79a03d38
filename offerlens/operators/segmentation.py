"""Principal components, k-means and cluster evaluation on customer points.

Points are ``(person, x array<double>)`` rows. The covariance and the k-means
steps run as distributed aggregates (co-moments, MLlib's KMeans, and one
assignment-plus-mean job per refinement step); only d x d and k x d parameter
matrices reach the driver.

Silhouettes use Euclidean (not squared) distance. The exact score needs every
pair of points, so the points are packed into blocks of bounded size, one row
each, and partitions of blocks are paired where they lie, without a shuffle. A
task reduces its distance matrices to per-point, per-segment sums with a matrix
product, and no pair of points is ever emitted as a row. Points are dealt by
segment, so that a task meets few segments and writes few sums. The work grows
with the square of the points, the space it takes does not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.preprocessing import moments, point_matrix
from offerlens.session import work_root

COMPONENT_THRESHOLD = 0.805
BLOCK_ROWS = 2048
#: Rows of a distance matrix that are computed at a time, so that they stay in the processor's cache.
TILE_ROWS = 32
#: Partitions of blocks that are paired with each other, at least, and the points in each, at most about.
PAIRED_PARTS, PART_POINTS = 8, 1 << 19


# ---------------------------------------------------------------------------
# Principal components
# ---------------------------------------------------------------------------

@dataclass
class Components:
    """Principal axes of a point set: centring vector, unit loadings and variance ratios."""

    mean: list[float]
    loadings: list[list[float]]      # one unit vector per component, largest entry positive
    ratios: list[float]

    def kept(self, threshold: float = COMPONENT_THRESHOLD) -> int:
        """The longest prefix whose cumulative ratio is at most ``threshold``, at least one."""
        total, m = 0.0, 0
        for r in self.ratios:
            if total + r <= threshold + 1e-12:
                total += r
                m += 1
            else:
                break
        return max(1, m)

    def project(self, points: DataFrame, m: int, col: str = "x") -> DataFrame:
        """Scores on components 1..m of the centred points, by one matrix product for a batch of points."""
        mean, axes = np.array(self.mean), np.array(self.loadings[:m]).T

        @F.arrow_udf("array<double>")
        def scores(x: pa.Array) -> pa.Array:
            found = (point_matrix(x) - mean) @ axes
            return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype="int32") * axes.shape[1], found.ravel())

        return points.withColumn(col, scores(F.col(col)))

    def reconstruct(self, scores: Sequence[float]) -> list[float]:
        """Back from component scores to the (scaled) feature space."""
        v = np.asarray(self.loadings[:len(scores)]).T @ np.asarray(scores)
        return list(np.asarray(self.mean) + v)


def fit_components(points: DataFrame, d: int) -> Components:
    """All d principal components of the points' covariance, which is summed up in one pass."""
    _, mean, co = moments(points)
    variances, axes = np.linalg.eigh(co)
    variances, axes = np.maximum(variances[::-1], 0.0), axes.T[::-1]
    largest = axes[np.arange(d), np.abs(axes).argmax(1)]
    total = variances.sum()
    return Components(mean.tolist(), (axes * np.where(largest < 0, -1.0, 1.0)[:, None]).tolist(),
                      (variances / total if total > 0 else variances).tolist())


# ---------------------------------------------------------------------------
# Assignment to centres
# ---------------------------------------------------------------------------

def squared_distance(col: str, centre: Sequence[float]) -> Column:
    diffs = [(F.col(col)[i] - F.lit(float(c))) for i, c in enumerate(centre)]
    terms = [t * t for t in diffs]
    return sum(terms[1:], terms[0]) if terms else F.lit(0.0)


def nearest(col: str, centres: Sequence[Sequence[float]],
            labels: Sequence[int] | None = None) -> Column:
    """Struct (d2, j) of the nearest centre; the lower label wins a tie."""
    labels = list(labels) if labels is not None else list(range(len(centres)))
    return F.array_min(F.array(*[
        F.struct(squared_distance(col, c).alias("d2"), F.lit(j).alias("j"))
        for j, c in zip(labels, centres)]))


def assign(points: DataFrame, centres: Sequence[Sequence[float]], col: str = "x",
           labels: Sequence[int] | None = None) -> DataFrame:
    """Each point's nearest centre as ``segments`` and its Euclidean ``distance``."""
    near = nearest(col, centres, labels)
    return points.withColumn("_near", near).select(
        *[c for c in points.columns], F.col("_near.j").cast("int").alias("segments"),
        F.sqrt(F.col("_near.d2")).alias("distance"))


def segment_means(assigned: DataFrame, d: int, col: str = "x") -> dict[int, tuple[int, list]]:
    """Members and mean vector of each segment (one aggregate, k rows to the driver)."""
    rows = assigned.groupBy("segments").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col(col)[i]).alias(f"m{i}") for i in range(d)]).collect()
    return {r["segments"]: (r["n"], [float(r[f"m{i}"]) for i in range(d)]) for r in rows}


# ---------------------------------------------------------------------------
# k-means
# ---------------------------------------------------------------------------

@dataclass
class Centroids:
    """A k-means model: centres numbered by decreasing segment size."""

    centres: list[list[float]]
    sizes: list[int]
    cost: float

    def transform(self, points: DataFrame, col: str = "x") -> DataFrame:
        return assign(points, self.centres, col)


def refine_to_fixed_point(points: DataFrame, centres: list[list[float]], d: int
                          ) -> list[list[float]]:
    """Lloyd steps until every point is nearest its own segment's mean.

    An empty segment keeps its previous centre. Stops when the means no longer
    move, but for the rounding of sums in another order, at which point the assignment is a fixed point. Each step lowers the
    summed distances and there are finitely many assignments, so it always stops.
    """
    while True:
        means = segment_means(assign(points, centres), d)
        new = [means[j][1] if j in means else centres[j] for j in range(len(centres))]
        if all(np.allclose(a, b, rtol=1e-9, atol=1e-9) for a, b in zip(new, centres)):
            return new
        centres = new


def fit_kmeans(points: DataFrame, k: int, d: int, seed: int = 120, n_init: int = 3,
               max_iter: int = 300) -> Centroids:
    """k-means++ (scalable variant) with ``n_init`` starts; the lowest-cost start is kept.

    The kept start is refined to an exact fixed point, and the segments are
    renumbered by decreasing size, ties broken by the smaller first coordinate.
    ``points`` should be materialised, since every step rescans it.
    """
    vec = points.select(array_to_vector("x").alias("features"))
    best = None
    for i in range(max(1, n_init)):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=0.0,
                       featuresCol="features", predictionCol="segment").fit(vec)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, [list(map(float, c)) for c in model.clusterCenters()])
    centres = refine_to_fixed_point(points, best[1], d)
    stats = segment_means(assign(points, centres), d)
    live = [j for j in range(len(centres)) if j in stats]
    order = sorted(live, key=lambda j: (-stats[j][0], centres[j][0] if d else 0.0))
    ordered = [stats[j][1] for j in order]
    sizes = [stats[j][0] for j in order]
    cost = inertia_total(assign(points, ordered))
    return Centroids(ordered, sizes, cost)


def inertia_total(assigned: DataFrame) -> float:
    return float(assigned.agg(F.sum(F.col("distance") * F.col("distance"))).first()[0] or 0.0)


def segment_inertia(points: DataFrame, segments: DataFrame, d: int) -> DataFrame:
    """Members and within-segment sum of squared distances to the segment mean.

    ``segments`` is (person, segments); the per-segment means are one small
    aggregate joined back by segment.
    """
    tagged = points.join(segments, "person")
    means = tagged.groupBy("segments").agg(
        F.count(F.lit(1)).alias("members"),
        F.array(*[F.avg(F.col("x")[i]) for i in range(d)]).alias("mu"))
    sq = sum(((F.col("x")[i] - F.col("mu")[i]) * (F.col("x")[i] - F.col("mu")[i])
              for i in range(1, d)),
             (F.col("x")[0] - F.col("mu")[0]) * (F.col("x")[0] - F.col("mu")[0])) if d else F.lit(0.0)
    return (tagged.join(F.broadcast(means.select("segments", "mu", "members")), "segments")
            .groupBy("segments").agg(F.first("members").alias("members"),
                                     F.sum(sq).alias("inertia")))


# ---------------------------------------------------------------------------
# Silhouette
# ---------------------------------------------------------------------------

def _packed(points: DataFrame, order: Sequence[int], block_rows: int) -> DataFrame:
    """Points in blocks of at most ``block_rows``, kept in the shared folder: coordinates and labels as bytes.

    Points with the same labels lie together, sorted by the labelings in ``order``, and block
    numbers ascend with the partitions.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), block_rows):
                part = batch.iloc[at:at + block_rows]
                yield pd.DataFrame({"block": [block], "persons": [part["person"].to_numpy()],
                                    "labels": [np.stack(part["labels"]).astype("int32").tobytes()],
                                    "x": [np.stack(part["x"]).astype("float64").tobytes()]})
                block += 1

    work_root(points.sparkSession)
    parts = max(PAIRED_PARTS, math.ceil(points.count() / PART_POINTS))
    by = [F.col("labels")[int(j)] for j in order]
    return (points.select("person", "labels", "x").repartitionByRange(parts, *by, "person")
            .sortWithinPartitions(*by)
            .mapInPandas(pack, "block long, persons array<string>, labels binary, x binary").checkpoint())


def _distance_sums(codes: np.ndarray, n_labelings: int, k: int, same: bool):
    """Reduces pairs of blocks to each point's summed distance to the segments ``codes``.

    A block's row holds the sums to those segments only that the task has met; ``met`` are their places in ``codes``.
    """
    def runs(labels: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Runs of points with equal labels: which points are in each, and which segments each belongs to."""
        found = np.frombuffer(labels, "int32").reshape(-1, n_labelings)
        first = np.r_[True, (found[1:] != found[:-1]).any(1)]
        points = np.zeros((len(found), first.sum()))
        points[np.arange(len(found)), first.cumsum() - 1] = 1.0
        segments = np.zeros((first.sum(), len(codes)))
        segments[np.arange(len(segments))[:, None],
                 np.searchsorted(codes, found[first] + k * np.arange(n_labelings))] = 1.0
        return points, segments

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        space = np.empty(0)

        def add(block: int, found: np.ndarray) -> None:
            if block in sums:
                sums[block] += found
            else:
                sums[block] = found

        for batch in batches:
            for row in batch.itertuples(index=False):
                (in_a, of_a), (in_b, of_b) = runs(row.labels), runs(row.other_labels)
                a = np.frombuffer(row.x, "float64").reshape(len(in_a), -1)
                b = np.frombuffer(row.other_x, "float64").reshape(len(in_b), -1)
                # One product gives the squared distances: (-2a, |a|^2, 1) . (b, 1, |b|^2).
                a = np.c_[-2.0 * a, (a * a).sum(1), np.ones(len(a))]
                b = np.c_[b, np.ones(len(b)), (b * b).sum(1)].T.copy()
                both = same and row.block != row.other
                to_a, to_b = np.empty((len(in_a), in_b.shape[1])), np.zeros((in_a.shape[1], len(in_b)))
                if space.size < TILE_ROWS * len(in_b):
                    space = np.empty(TILE_ROWS * len(in_b))
                for at in range(0, len(a), TILE_ROWS):
                    tile = slice(at, at + TILE_ROWS)
                    rows = len(a[tile])
                    dist = np.matmul(a[tile], b, out=space[:rows * len(in_b)].reshape(rows, -1))
                    # Squares of nearly equal points can round to just below zero.
                    np.sqrt(np.abs(dist, out=dist), out=dist)
                    if same and row.block == row.other:
                        dist[np.arange(rows), at + np.arange(rows)] = 0.0
                    np.matmul(dist, in_b, out=to_a[tile])
                    if both:
                        to_b += in_a[tile].T @ dist
                add(row.block, to_a @ of_b)
                if both:
                    add(row.other, to_b.T @ of_a)
        for block, total in sums.items():
            met = np.flatnonzero(total.any(0))
            yield pd.DataFrame({"block": [block], "met": [met], "sums": [total[:, met].tobytes()]})
    return run


def _scores(codes: np.ndarray, counts: np.ndarray, n_labelings: int, k: int):
    def run(sums: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        labels = np.frombuffer(points["labels"].iloc[0], "int32").reshape(-1, n_labelings)
        total = np.zeros((len(labels), len(codes)))
        for met, found in zip(sums["met"], sums["sums"]):
            total[:, met] += np.frombuffer(found, "float64").reshape(len(labels), -1)
        frames = []
        for j in range(n_labelings):
            here = codes // k == j
            dist, n = total[:, here], counts[here]
            own = np.searchsorted(codes[here], labels[:, j] + k * j)
            each = np.arange(len(labels))
            a = dist[each, own] / np.maximum(n[own] - 1, 1)
            means = dist / n
            means[each, own] = np.inf
            b = means.min(1)
            most = np.maximum(a, b)
            scored = (n[own] > 1) & np.isfinite(b) & (most > 0)
            frames.append(pd.DataFrame({
                "person": points["persons"].iloc[0], "which": np.int32(j), "segments": labels[:, j],
                "s": np.where(scored, (np.where(scored, b, 0.0) - a) / np.where(scored, most, 1.0), 0.0)}))
        return pd.concat(frames, ignore_index=True)
    return run


def silhouette_scores_many(points: DataFrame, probes: DataFrame, n_labelings: int,
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Silhouettes of each probe under several labelings of the same points at once.

    ``points`` and ``probes`` are (person, labels array<int>, x); labeling j is
    ``labels[j]``. Every distance block is computed once and reduced for all
    labelings; if the probes are the points themselves, it serves both of its sides.
    Returns (person, which, segments, s).
    """
    same = probes is points
    sizes = (points.select(F.posexplode("labels").alias("which", "seg")).groupBy("which", "seg").count().collect())
    k = max((r["seg"] for r in sizes), default=0) + 1
    codes, counts = np.array(sorted((r["which"] * k + r["seg"], r["count"]) for r in sizes),
                             dtype="int64").reshape(-1, 2).T
    # The labeling with the most segments tells most about the others.
    order = np.argsort(-np.bincount(codes // k, minlength=n_labelings), kind="stable")
    right = _packed(points, order, block_rows)
    left = right if same else _packed(probes, order, block_rows)
    other = right.select(F.col("block").alias("other"), F.col("labels").alias("other_labels"),
                         F.col("x").alias("other_x"))
    pairs = left.drop("persons").join(other.hint("shuffle_replicate_nl"),
                                      F.col("block") <= F.col("other") if same else F.lit(True))
    sums = pairs.mapInPandas(_distance_sums(codes, n_labelings, k, same),
                             "block long, met array<int>, sums binary")
    return (sums.groupBy("block").cogroup(left.select("block", "persons", "labels").groupBy("block"))
            .applyInPandas(_scores(codes, counts, n_labelings, k),
                           "person string, which int, segments int, s double"))


def silhouette_scores(points: DataFrame, probes: DataFrame, block_rows: int = BLOCK_ROWS
                      ) -> DataFrame:
    """Silhouette of each probe, scored against every point.

    ``points`` and ``probes`` are (person, segments, x). The result has one row
    per probe: (person, segments, s). a is the mean distance to the other
    members of its own segment, b the smallest mean distance to another
    segment; s = (b - a) / max(a, b), and 0 for a point alone in its segment.
    """
    def one(df: DataFrame) -> DataFrame:
        return df.select("person", F.array(F.col("segments")).alias("labels"), "x")

    labelled = one(points)
    return silhouette_scores_many(labelled, labelled if probes is points else one(probes), 1, block_rows) \
        .select("person", "segments", "s")


def silhouette_by_segment(points: DataFrame) -> DataFrame:
    """Exact mean silhouette per segment and overall (segments null) of (person, segments, x)."""
    s = silhouette_scores(points, points)
    per = s.groupBy("segments").agg(F.count(F.lit(1)).alias("members"),
                                    F.avg("s").alias("silhouette"))
    overall = s.agg(F.count(F.lit(1)).alias("members"), F.avg("s").alias("silhouette")) \
        .select(F.lit(None).cast("int").alias("segments"), "members", "silhouette")
    return per.unionByName(overall)


def probe_sample(points: DataFrame, probes: int) -> DataFrame:
    """A label-independent, repeatable sample: the points with the smallest id hashes."""
    return points.orderBy(F.xxhash64("person"), "person").limit(probes)


def sampled_silhouette(points: DataFrame, probes: int = 10000) -> DataFrame:
    """Mean silhouette of a bounded probe sample, each probe scored against every point."""
    s = silhouette_scores(points, probe_sample(points, probes))
    return s.agg(F.count(F.lit(1)).alias("probes"), F.avg("s").alias("silhouette"))
