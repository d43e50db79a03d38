"""Jobs that put fitted segments to use: reports, target lists, scoring of newer data, drift.

The segments are those of :func:`offerlens.plans.segments.segment_customers`. Each job
writes the segmented members, the model and its own tables beneath ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import customers as U
from offerlens.operators import segment_reports as G
from offerlens.operators.attribution import attributed_runs
from offerlens.operators.cleaning import flatten_events
from offerlens.operators.segment_changes import segment_moves
from offerlens.plans import segments as P
from offerlens.plans.customers import customer_features
from offerlens.plans.late_events import features_with_late_events
from offerlens.session import materialize, new_run_dir, stored
from offerlens.sources.tables import read_campaign


def fitted_segment_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Label, size and full profile of the fitted segments, beside the mean over all members."""
    base = out_dir or new_run_dir(spark, "segment_report")
    members = P.segment_customers(spark, folder, base)
    encoder = P.SegmentationModel.load(spark, f"{base}/model").encoder
    return G.segment_feature_report(members, dict(zip(encoder.names, encoder.columns())))


def campaign_target_list(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each member's segment and the offer to send them next; none to disinterested members.

    The list is written to ``targets`` beneath ``out_dir``.
    """
    base = out_dir or new_run_dir(spark, "targets")
    c = read_campaign(spark, folder)
    # Features and offers are both counted from the instances, so events are paired once.
    runs = stored(attributed_runs(c.transcript, c.portfolio).drop("channels"), "instance_runs")
    features = materialize(U.build_customer_features(c.profiles, runs, flatten_events(c.transcript)))
    labeled = G.label_segments(P.segment_customers(spark, folder, base, features=features))
    targets = labeled.join(F.broadcast(G.best_offers(runs, labeled)), "segments", "left").select(
        "person", "segments", "segments_labeled", "offer_id", "offer_type", "conversion_rate")
    targets.write.mode("errorifexists").parquet(f"{base}/targets")
    return spark.read.schema(targets.schema).parquet(f"{base}/targets")


def rescore_members(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save a model on the log, then load it and score members on the log with its late events.

    Nothing is fitted to the newer data. ``segments_fitted`` is null for a member whom the fit never saw.
    """
    base = out_dir or new_run_dir(spark, "rescored")
    features = materialize(customer_features(spark, folder))
    fitted = P.segment_customers(spark, folder, base, features=features).select(
        "person", F.col("segments").alias("segments_fitted"))
    model = P.SegmentationModel.load(spark, f"{base}/model")
    scored = model.transform(features_with_late_events(spark, folder, base, features))
    return scored.join(fitted, "person", "left").select("person", "segments_fitted", "segments", "distance")


def segment_drift(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = P.SEGMENTS
                  ) -> DataFrame:
    """Per segment of the log's members: how many a refit with the late events puts elsewhere."""
    base = out_dir or new_run_dir(spark, "drift")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def ordered(features: DataFrame) -> DataFrame:
        """In the same order and partitions, equal features give equal fits."""
        return materialize(features.repartition(parts, "person").sortWithinPartitions("person"))

    first = ordered(customer_features(spark, folder))
    fits = []
    for features in first, ordered(features_with_late_events(spark, folder, base, first)):
        model, points = P.fit_segmentation(P.prepare(spark, folder, features=features), k)
        fits.append(model.centroids.transform(points))
    return segment_moves(*fits, k)
