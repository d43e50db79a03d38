"""Segmentation jobs: imputation, model features, scaling, components, k-means, reports.

The full model (:class:`SegmentationModel`) keeps every fitted parameter:
fill values, category vocabularies, scaling statistics, kept components and
centroids, so new customers can be segmented with the same rules. Points
are materialised (checkpointed in the shared folder) before any iterative
fit.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import customers as U
from offerlens.operators import preprocessing as M
from offerlens.operators import segment_reports as G
from offerlens.operators import segmentation as S
from offerlens.operators.attribution import attributed_runs
from offerlens.plans.customers import CUSTOMER_FEATURES_CTES, customer_features
from offerlens.session import materialize, new_run_dir
from offerlens.sources.tables import read_portfolio, read_transcript

SEGMENTS = 3
ELBOW_KS = (2, 3, 5, 8, 10)

# The 19-column reduced model input: key, categories, demographics, money,
# transactions, three averages (not the reward average) and six rates (not
# the overall response rate).
REDUCED_FEATURES = [
    "age", "income", "total_amount", "total_rewarded", "total_bogo", "total_discount",
    "transactions_num", "avg_order_size", "avg_bogo_size", "avg_discount_size",
    "bogo_rr", "discount_rr", "informational_rr", "offers_cvr", "bogo_cvr", "discount_cvr",
]

RULE_SEGMENT_SQL = ("CASE WHEN offers_completed = 0 THEN 0 WHEN bogo_cvr >= discount_cvr THEN 1 "
                    "ELSE 2 END")


@dataclass
class SegmentationModel:
    """Every fitted parameter of the customer segmentation."""

    impute: M.ImputeModel
    encoder: M.FeatureEncoder
    scaler: M.Scaler
    components: S.Components | None
    kept: int
    centroids: S.Centroids

    def points(self, features: DataFrame) -> DataFrame:
        pts = self.scaler.transform(self.encoder.transform(self.impute.transform(features)))
        return self.components.project(pts, self.kept) if self.components else pts

    def transform(self, features: DataFrame) -> DataFrame:
        """Segment customers of ``features`` (the 32-column table) with the fitted model."""
        return self.centroids.transform(self.points(features))

    def to_json(self) -> str:
        return json.dumps({
            "impute": asdict(self.impute), "encoder": asdict(self.encoder),
            "scaler": asdict(self.scaler),
            "components": asdict(self.components) if self.components else None,
            "kept": self.kept, "centroids": asdict(self.centroids)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentationModel:
        """The model that :meth:`save` wrote to ``path``."""
        saved = json.loads(spark.read.text(path, wholetext=True).first().value)
        parts = saved["components"]
        return cls(M.ImputeModel(**saved["impute"]), M.FeatureEncoder(**saved["encoder"]),
                   M.Scaler(**saved["scaler"]), S.Components(**parts) if parts else None,
                   saved["kept"], S.Centroids(**saved["centroids"]))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1) \
            .write.mode("errorifexists").text(path)


@dataclass
class Prepared:
    features: DataFrame
    impute: M.ImputeModel
    imputed: DataFrame
    encoder: M.FeatureEncoder
    points: DataFrame


def prepare(spark: SparkSession, folder: str, numeric=U.NUMERIC_FEATURES,
            features: DataFrame | None = None) -> Prepared:
    """Member features, imputed, encoded and materialised as model points.

    The feature table is built from the event log once and stored; pass it as
    ``features`` to prepare further inputs from it.
    """
    if features is None:
        features = materialize(customer_features(spark, folder))
    impute = M.fit_impute(features)
    imputed = impute.transform(features)
    encoder = M.fit_encoder(imputed, numeric)
    points = materialize(encoder.transform(imputed))
    return Prepared(features, impute, imputed, encoder, points)


def fit_segmentation(prep: Prepared, k: int = SEGMENTS, scaler: str = "standard",
                     use_components: bool = True, seed: int = 120, n_init: int = 3
                     ) -> tuple[SegmentationModel, DataFrame]:
    """Scale, optionally reduce, and cluster the prepared points; returns model and points."""
    names = prep.encoder.names
    fit = M.fit_standard if scaler == "standard" else M.fit_minmax
    sc = fit(prep.points, names)
    scaled = sc.transform(prep.points)
    comps, kept = None, len(names)
    if use_components:
        comps = S.fit_components(scaled, len(names))
        kept = comps.kept()
        scaled = comps.project(scaled, kept)
    pts = materialize(scaled)
    cents = S.fit_kmeans(pts, k, kept, seed=seed, n_init=n_init)
    return SegmentationModel(prep.impute, prep.encoder, sc, comps, kept, cents), pts


def _standardised(prep: Prepared) -> tuple[M.Scaler, DataFrame]:
    sc = M.fit_standard(prep.points, prep.encoder.names)
    return sc, sc.transform(prep.points)


def _rule_segments(prep: Prepared) -> DataFrame:
    return prep.features.select("person", G.rule_segment().alias("segments"))


# ---------------------------------------------------------------------------
# Jobs: preparation and scaling
# ---------------------------------------------------------------------------

def impute_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Member features with age and income filled by their medians and gender by its mode."""
    features = customer_features(spark, folder)
    return M.fit_impute(features).transform(features)


def drop_incomplete_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Member features of customers without any missing value."""
    return M.deal_with_missing(customer_features(spark, folder), M.DROP)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric model input in long form: numeric features plus gender and join-year indicators."""
    prep = prepare(spark, folder)
    return M.to_long(prep.points, prep.encoder.names)


def standard_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every model feature centred and divided by its population deviation, in long form."""
    prep = prepare(spark, folder)
    return M.to_long(_standardised(prep)[1], prep.encoder.names)


def minmax_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every model feature mapped onto [0, 1], in long form."""
    prep = prepare(spark, folder)
    sc = M.fit_minmax(prep.points, prep.encoder.names)
    return M.to_long(sc.transform(prep.points), prep.encoder.names)


def pca_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Explained-variance ratio of each principal component and its running total."""
    prep = prepare(spark, folder)
    comps = S.fit_components(_standardised(prep)[1], len(prep.encoder.names))
    rows, total = [], 0.0
    for i, r in enumerate(comps.ratios):
        total += r
        rows.append((i + 1, float(r), float(total)))
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of standardised customers on the components kept at 80.5% of variance."""
    prep = prepare(spark, folder)
    scaled = _standardised(prep)[1]
    comps = S.fit_components(scaled, len(prep.encoder.names))
    projected = comps.project(scaled, comps.kept())
    return projected.select("person", F.posexplode("x").alias("_i", "score")).select(
        "person", (F.col("_i") + 1).cast("int").alias("component"), "score")


# ---------------------------------------------------------------------------
# Jobs: clustering and evaluation
# ---------------------------------------------------------------------------

def kmeans_segments(spark: SparkSession, folder: str, k: int = SEGMENTS) -> DataFrame:
    """k-means segments of the projected customers, numbered by decreasing size."""
    model, pts = fit_segmentation(prepare(spark, folder), k)
    return model.centroids.transform(pts).select("person", "segments", "distance")


def _rule_points(prep: Prepared) -> DataFrame:
    return _standardised(prep)[1].join(_rule_segments(prep), "person")


def assign_to_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest rule-segment centroid (in standardised space) for every customer."""
    prep = prepare(spark, folder)
    pts = _rule_points(prep)
    d = len(prep.encoder.names)
    means = S.segment_means(pts, d)
    labels = sorted(means)
    return S.assign(pts.select("person", "x"), [means[j][1] for j in labels],
                    labels=labels).select("person", "segments", "distance")


def segment_inertia(spark: SparkSession, folder: str) -> DataFrame:
    """Within-segment sum of squared distances of the rule segments, standardised space."""
    prep = prepare(spark, folder)
    scaled = _standardised(prep)[1]
    return S.segment_inertia(scaled, _rule_segments(prep), len(prep.encoder.names))


def segment_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean Euclidean silhouette of the rule segments, per segment and overall."""
    prep = prepare(spark, folder)
    return S.silhouette_by_segment(materialize(_rule_points(prep)))


def sampled_silhouette(spark: SparkSession, folder: str, probes: int = 10000) -> DataFrame:
    """Overall silhouette of the rule segments from a bounded probe sample."""
    prep = prepare(spark, folder)
    return S.sampled_silhouette(materialize(_rule_points(prep)), probes)


def elbow_sweep(spark: SparkSession, folder: str, ks=ELBOW_KS, starts: int = 1) -> DataFrame:
    """Inertia and exact Euclidean silhouette of k-means on the projected points, per k."""
    prep = prepare(spark, folder)
    names = prep.encoder.names
    sc = M.fit_standard(prep.points, names)
    scaled = sc.transform(prep.points)
    comps = S.fit_components(scaled, len(names))
    kept = comps.kept()
    pts = materialize(comps.project(scaled, kept))
    fits = [(int(k), S.fit_kmeans(pts, k, kept, n_init=starts)) for k in ks]
    for k, fit in fits:
        if len(fit.centres) < k:
            raise ValueError(f"there are fewer than {k} distinct points to cluster")
    labels = F.array(*[S.nearest("x", c.centres).getField("j") for _, c in fits])
    labelled = materialize(pts.select("person", "x", labels.alias("labels")))
    sil = {r["which"]: r["s"] for r in
           S.silhouette_scores_many(labelled, labelled, len(fits))
           .groupBy("which").agg(F.avg("s").alias("s")).collect()}
    rows = []
    for j, (k, cents) in enumerate(fits):
        rows.append((k, float(S.inertia_total(cents.transform(pts))), float(sil.get(j) or 0.0)))
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double")


def segment_customers(spark: SparkSession, folder: str, out_dir: str | None = None,
                      k: int = SEGMENTS, scaler: str = "standard", use_components: bool = True,
                      features: DataFrame | None = None) -> DataFrame:
    """Impute, encode, scale, reduce and cluster members; write table and model.

    The feature table is built from the event log, unless it is given as ``features``.

    ``scaler`` is ``standard`` or ``minmax``; without ``use_components`` the scaled
    features are clustered as they are. Writes ``customers`` (imputed features plus
    ``segments``, Parquet) and ``model`` (the fitted parameters as JSON) beneath ``out_dir``.
    """
    base = out_dir or new_run_dir(spark, "segments")
    prep = prepare(spark, folder, features=features)
    model, pts = fit_segmentation(prep, k, scaler, use_components)
    seg = model.centroids.transform(pts).select("person", "segments")
    out = prep.imputed.join(seg, "person").select(*U.FEATURE_COLUMNS, "segments")
    out.write.mode("errorifexists").parquet(f"{base}/customers")
    model.save(spark, f"{base}/model")
    return spark.read.parquet(f"{base}/customers")


def fitted_segment_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Name, size and mean profile of the segments that k-means finds.

    Tells a marketing team what each fitted segment is like, and shows segments
    that hold only a few extreme members.
    """
    return G.segment_overview(segment_customers(spark, folder))


def centroid_profile(spark: SparkSession, folder: str, k: int = SEGMENTS) -> DataFrame:
    """Segment centroids taken back to original feature units beside the overall mean."""
    prep = prepare(spark, folder)
    model, _ = fit_segmentation(prep, k)
    names = prep.encoder.names
    cols = []
    for c in model.centroids.centres:
        scaled = model.components.reconstruct(c) if model.components else c
        cols.append(model.scaler.inverse(scaled))
    means = prep.points.agg(*[F.avg(F.col("x")[i]).alias(f"m{i}")
                              for i in range(len(names))]).first()
    rows = []
    for i, name in enumerate(names):
        vals = [round_half_even(cols[j][i]) if j < len(cols) else None for j in range(k)]
        rows.append((name, *vals, round_half_even(means[f"m{i}"])))
    schema = "feature string, " + ", ".join(f"cluster_{j + 1} double" for j in range(k)) + \
        ", means double"
    return spark.createDataFrame(rows, schema)


def round_half_even(v: float | None) -> float | None:
    """Two decimals, half to even on the binary value, as the column rounding does."""
    if v is None:
        return None
    import numpy as np
    return float(np.rint(v * 100.0) / 100.0)


def compare_segmentation_variants(spark: SparkSession, folder: str, k: int = SEGMENTS
                                  ) -> DataFrame:
    """Segment sizes, inertia and exact silhouette of six configurations at k = 3."""
    full = prepare(spark, folder)
    reduced = prepare(spark, folder, REDUCED_FEATURES, full.features)
    configs = [("standard", True, full), ("standard", False, full),
               ("minmax", True, full), ("minmax", False, full),
               ("standard", True, reduced), ("standard", False, reduced)]
    rows = []
    for scaler, use_pca, prep in configs:
        model, pts = fit_segmentation(prep, k, scaler, use_pca, n_init=1)
        assigned = materialize(model.centroids.transform(pts))
        sil = S.silhouette_by_segment(assigned).where("segments is null").first()["silhouette"]
        subset = "all" if prep is full else "reduced"
        name = f"{scaler}-{'components' if use_pca else 'raw'}-{subset}"
        rows.append((name, scaler, use_pca, len(prep.encoder.names), model.kept,
                     [int(s) for s in model.centroids.sizes], float(model.centroids.cost),
                     float(sil) if sil is not None else None))
    return spark.createDataFrame(rows, "variant string, scaler string, components boolean, "
                                       "features int, dimensions int, sizes array<bigint>, "
                                       "inertia double, silhouette double")


# ---------------------------------------------------------------------------
# Jobs: segment reports over the rule segments
# ---------------------------------------------------------------------------

def _rule_features(spark: SparkSession, folder: str) -> DataFrame:
    return G.with_rule_segments(customer_features(spark, folder))


def label_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment names from mean conversion rates, attached to every member."""
    return G.label_segments(_rule_features(spark, folder))


def segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Members per labelled segment and their whole-percent share, smallest first."""
    return G.segment_sizes(label_segments(spark, folder))


def segment_metric_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean customer rates per segment with a 95% interval, and mean discount size."""
    return G.segment_metric_means(_rule_features(spark, folder))


def segment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each gender and join year within each segment."""
    features = customer_features(spark, folder)
    imputed = G.with_rule_segments(M.fit_impute(features).transform(features))
    enc = M.fit_encoder(imputed)
    return G.segment_mix(imputed, enc.genders, enc.years)


def segment_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics per segment for demographics, spend and reward columns."""
    features = customer_features(spark, folder)
    return G.segment_box_stats(G.with_rule_segments(M.fit_impute(features).transform(features)))


def segment_feature_means(spark: SparkSession, folder: str) -> DataFrame:
    """Each model feature's mean per segment in original units beside its overall mean."""
    prep = prepare(spark, folder)
    return G.segment_feature_means(M.to_long(prep.points, prep.encoder.names),
                                   _rule_segments(prep))


def segment_offer_response(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment and offer type: instances sent, viewed on time, attributed; pooled rates."""
    runs = attributed_runs(read_transcript(spark, folder), read_portfolio(spark, folder))
    segs = _rule_features(spark, folder).select("person", "segments")
    return G.segment_offer_response(runs, segs)


def segment_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: members, revenue, transactions, attributed reward cost and ROI."""
    return G.segment_economics(_rule_features(spark, folder))


# ---------------------------------------------------------------------------
# SQL statements of the rule-segment reports
# ---------------------------------------------------------------------------

LABEL_SEGMENTS_SQL = "WITH " + CUSTOMER_FEATURES_CTES + f""",
seg AS (SELECT person, bogo_cvr, discount_cvr, {RULE_SEGMENT_SQL} AS segments FROM features),
m AS (SELECT segments, avg(bogo_cvr) AS mb, avg(discount_cvr) AS md FROM seg GROUP BY segments)
SELECT seg.person, CAST(seg.segments AS INTEGER) AS segments,
       CAST(seg.segments + 1 AS VARCHAR) || '_' ||
       CASE WHEN mb < 10 AND md < 10 THEN 'disinterested' WHEN mb > md THEN 'bogo-type'
            WHEN md > mb THEN 'discount-type' ELSE 'mixed' END AS segments_labeled
FROM seg JOIN m USING (segments)
"""

SEGMENT_SIZES_SQL = "WITH " + CUSTOMER_FEATURES_CTES + f""",
seg AS (SELECT person, bogo_cvr, discount_cvr, {RULE_SEGMENT_SQL} AS segments FROM features),
m AS (SELECT segments, avg(bogo_cvr) AS mb, avg(discount_cvr) AS md, count(*) AS customers
      FROM seg GROUP BY segments)
SELECT CAST(segments AS INTEGER) AS segments,
       CAST(segments + 1 AS VARCHAR) || '_' ||
       CASE WHEN mb < 10 AND md < 10 THEN 'disinterested' WHEN mb > md THEN 'bogo-type'
            WHEN md > mb THEN 'discount-type' ELSE 'mixed' END AS segments_labeled,
       CAST(customers AS BIGINT) AS customers,
       CAST(round_even(100.0 * customers / (SELECT count(*) FROM seg), 0) AS BIGINT) AS share_pct
FROM m
"""

SEGMENT_ECONOMICS_SQL = "WITH " + CUSTOMER_FEATURES_CTES + f""",
seg AS (SELECT *, {RULE_SEGMENT_SQL} AS segments FROM features),
per AS (
  SELECT CAST(segments AS INTEGER) AS segments, CAST(count(*) AS BIGINT) AS members,
         CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
         CAST(sum(transactions_num) AS BIGINT) AS transactions,
         CAST(sum(CAST(total_rewarded AS DECIMAL(18,2))) AS DOUBLE) AS true_cost
  FROM seg GROUP BY segments
)
SELECT *, CASE WHEN true_cost = 0 THEN NULL ELSE 100.0 * (revenue - true_cost) / true_cost END
          AS true_roi
FROM per
"""


def _metric_means_sql() -> str:
    parts = []
    for m in G.RATE_METRICS:
        v = f"CAST({m} AS DOUBLE)"
        parts.append(
            f"SELECT CAST(segments AS INTEGER) AS segments, '{m}' AS metric, "
            f"CAST(count({v}) AS BIGINT) AS n, avg({v}) AS mean, "
            f"CASE WHEN count({v}) >= 2 THEN stddev_samp({v}) END AS sd, "
            f"avg({v}) - CASE WHEN count({v}) >= 2 THEN 1.96 * stddev_samp({v}) / sqrt(count({v})) "
            f"END AS ci_low, "
            f"avg({v}) + CASE WHEN count({v}) >= 2 THEN 1.96 * stddev_samp({v}) / sqrt(count({v})) "
            f"END AS ci_high FROM seg GROUP BY segments")
    return "\nUNION ALL\n".join(parts)


SEGMENT_METRIC_MEANS_SQL = "WITH " + CUSTOMER_FEATURES_CTES + f""",
seg AS (SELECT *, {RULE_SEGMENT_SQL} AS segments FROM features)
""" + _metric_means_sql()

SEGMENT_OFFER_RESPONSE_SQL = "WITH " + CUSTOMER_FEATURES_CTES + f""",
seg AS (SELECT person, {RULE_SEGMENT_SQL} AS segments FROM features),
per AS (
  SELECT CAST(s.segments AS INTEGER) AS segments, i.offer_type, CAST(count(*) AS BIGINT) AS received,
         CAST(sum(viewed_on_time) AS BIGINT) AS viewed,
         CAST(sum(completed_after_viewing) AS BIGINT) AS attributed
  FROM instances i JOIN seg s ON s.person = i.person
  WHERE i.offer_type IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN received = 0 THEN 0.0 ELSE 100.0 * (CAST(viewed AS DOUBLE) / received) END
          AS response_rate,
       CASE WHEN viewed = 0 THEN 0.0 ELSE 100.0 * (CAST(attributed AS DOUBLE) / viewed) END
          AS conversion_rate
FROM per
"""


def _box_stats_sql() -> str:
    longs = "\nUNION ALL\n".join(
        f"SELECT segments, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM seg "
        f"WHERE {c} IS NOT NULL" for c in G.BOX_COLUMNS)
    return f""",
long AS ({longs}),
q AS (SELECT segments, column_name, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM long GROUP BY 1, 2)
SELECT CAST(l.segments AS INTEGER) AS segments, l.column_name, q.q1, q.median, q.q3,
       min(CASE WHEN l.value >= q.q1 - 1.5 * (q.q3 - q.q1) THEN l.value END) AS whisker_low,
       max(CASE WHEN l.value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.value END) AS whisker_high,
       CAST(count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1)
                             OR l.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM long l JOIN q USING (segments, column_name)
GROUP BY l.segments, l.column_name, q.q1, q.median, q.q3
"""


_IMPUTED_SQL = """,
fills AS (SELECT median(age) AS age_m, median(income) AS income_m,
                 (SELECT gender FROM features WHERE gender IS NOT NULL GROUP BY gender
                  ORDER BY count(*) DESC, gender LIMIT 1) AS gender_m FROM features),
imputed AS (
  SELECT * REPLACE (coalesce(age, (SELECT age_m FROM fills)) AS age,
                    coalesce(income, (SELECT income_m FROM fills)) AS income,
                    coalesce(gender, (SELECT gender_m FROM fills)) AS gender)
  FROM features
)"""

IMPUTE_DEMOGRAPHICS_SQL = "WITH " + CUSTOMER_FEATURES_CTES + _IMPUTED_SQL + \
    "\nSELECT * FROM imputed"

SEGMENT_BOX_STATS_SQL = "WITH " + CUSTOMER_FEATURES_CTES + _IMPUTED_SQL + f""",
seg AS (SELECT *, {RULE_SEGMENT_SQL} AS segments FROM imputed)""" + _box_stats_sql()

SEGMENT_MIX_SQL = "WITH " + CUSTOMER_FEATURES_CTES + _IMPUTED_SQL + f""",
seg AS (SELECT *, {RULE_SEGMENT_SQL} AS segments FROM imputed),
vals AS (SELECT DISTINCT 'gender' AS field, gender AS value FROM seg WHERE gender IS NOT NULL
         UNION SELECT DISTINCT 'became_member_on', became_member_on FROM seg
         WHERE became_member_on IS NOT NULL),
segs AS (SELECT segments, count(*) AS n FROM seg GROUP BY segments)
SELECT CAST(s.segments AS INTEGER) AS segments, v.field, v.value,
       (SELECT count(*) FROM seg x WHERE x.segments = s.segments AND
          ((v.field = 'gender' AND x.gender = v.value) OR
           (v.field = 'became_member_on' AND x.became_member_on = v.value))) / s.n AS share
FROM segs s, vals v
"""

DROP_INCOMPLETE_CUSTOMERS_SQL = "WITH " + CUSTOMER_FEATURES_CTES + """
SELECT * FROM features WHERE COLUMNS(*) IS NOT NULL
"""
