"""Structured Streaming versions of the event-log jobs.

Each job reads its table as a file stream with a declared schema, keeps a
checkpoint beneath its output folder, and runs until the available input is
consumed (``availableNow``). A stop and restart with the same checkpoint
resumes where it stopped. A backlog is read in a few large micro-batches,
because a micro-batch may rewrite all rows of the kept tables. Sinks are idempotent per micro-batch: a re-run
batch overwrites its own ``batch=<id>`` folder or rewrites the same snapshot,
so no row is lost or doubled.

Offer instances depend on the whole ordinal history of a (person, offer), so
the instance stream keeps every batch's offer events as counts by hour and, per
micro-batch, recomputes and upserts only the pairs that batch touched. This is the same
attribution code as the batch job, so the final table equals the batch result.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions import expressions as X
from offerlens.operators import attribution as A
from offerlens.operators import campaign as C
from offerlens.operators import customers as U
from offerlens.operators import late_events as L
from offerlens.operators.cleaning import flatten_events
from offerlens.plans.late_events import ingest_lines
from offerlens.session import new_run_dir
from offerlens.sources import schemas, versioned
from offerlens.sources.tables import TABLE_SCHEMAS, read_portfolio, read_profiles, table_path

SPEND_SCHEMA = "person string, total_amount double, transactions_num bigint"
HOURS_SCHEMA = "person string, offer_id string, event string, time int, n bigint"
TOTALS_SCHEMA = f"person string, amount {X.MONEY}, transactions_num bigint, batch_id bigint"
FUNNEL_SCHEMA = "offer_type string, received bigint, viewed bigint, attributed bigint"

#: Micro-batches that a table's files are dealt over when all of them are waiting, about.
BACKLOG_BATCHES = 3


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
                ) -> DataFrame:
    """A table of the campaign folder as a file stream with its declared schema.

    The stream watches the folder and picks up the table's files (``name.parquet``,
    or parts of a ``name.parquet`` folder) as they land, oldest first. Unless
    ``files_per_batch`` is given, it grows with the number of files, so that the
    work on the kept tables grows with the input and not with its square.
    """
    path = table_path(folder, name)
    fs, p = versioned._fs(spark, path)
    in_parts = fs.exists(p) and fs.getFileStatus(p).isDirectory()
    if files_per_batch is None:
        files = len(spark.read.schema(TABLE_SCHEMAS[name]).parquet(path).inputFiles()) if in_parts else 1
        files_per_batch = max(1, math.ceil(files / BACKLOG_BATCHES))
    reader = (spark.readStream.schema(TABLE_SCHEMAS[name])
              .option("maxFilesPerTrigger", files_per_batch))
    if in_parts:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_folder(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch={batch_id}")


def stream_flat_events(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Flatten the streamed event log into an append-only event table."""
    base = out_dir or new_run_dir(spark, "stream_flat_events")
    flat = flatten_events(read_stream(spark, folder, "transcript"))
    _run(flat.writeStream.format("parquet").option("path", f"{base}/events"),
         f"{base}/_checkpoint")
    return spark.read.schema(schemas.FLAT_EVENTS).parquet(f"{base}/events")


def stream_customer_spend(spark: SparkSession, folder: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Running spend and transaction count per person, upserted after every micro-batch."""
    base = out_dir or new_run_dir(spark, "stream_customer_spend")
    table = f"{base}/spend"
    flat = flatten_events(read_stream(spark, folder, "transcript"))
    is_txn = F.col("event") == F.lit(X.TRANSACTION)
    totals = flat.groupBy("person").agg(
        F.sum(F.when(is_txn, F.col("amount")).cast(X.MONEY)).alias("_amount"),
        X.count_where(is_txn).alias("transactions_num"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("person",
                               F.coalesce(F.col("_amount"), F.lit(0).cast(X.MONEY))
                               .cast("double").alias("total_amount"),
                               "transactions_num")
        versioned.upsert(spark, table, _schema(spark, SPEND_SCHEMA), changed,
                         changed.select("person"), ["person"])

    _run(totals.writeStream.outputMode("update").foreachBatch(upsert), f"{base}/_checkpoint")
    return versioned.read_latest(spark, table, _schema(spark, SPEND_SCHEMA))


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def _add_hours(batch: DataFrame, path: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Store a micro-batch's offer events, counted by hour; returns these counts and those of all batches.

    An hour whose events came in several batches has several rows in the latter.
    A batch that is run again overwrites its own counts.
    """
    spark = batch.sparkSession
    A.hour_counts(A.offer_events(batch)).write.mode("overwrite").parquet(_batch_folder(path, batch_id))
    counts = spark.read.schema(HOURS_SCHEMA)
    return counts.parquet(_batch_folder(path, batch_id)), counts.parquet(path).drop("batch")


def _runs(hours: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Attributed instance runs of counts by hour that may be spread over several rows."""
    counted = hours.groupBy("person", "offer_id", "event", "time").agg(F.sum("n").alias("n"))
    return A.attribute(A.instance_runs(A.counted_runs(counted)), portfolio)


def stream_offer_instances(spark: SparkSession, folder: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Offer instances maintained as events stream in; late events revise their pairs."""
    base = out_dir or new_run_dir(spark, "stream_offer_instances")
    portfolio, table = read_portfolio(spark, folder), f"{base}/instances"

    def step(batch: DataFrame, batch_id: int) -> None:
        new, hours = _add_hours(batch, f"{base}/hours", batch_id)
        touched = new.select(*A.KEY).distinct()
        changed = A.expand_instances(_runs(hours.join(touched, A.KEY, "left_semi"), portfolio))
        versioned.upsert(spark, table, schemas.OFFER_INSTANCES, changed, touched, A.KEY)

    _run(flatten_events(read_stream(spark, folder, "transcript")).writeStream.foreachBatch(step),
         f"{base}/_checkpoint")
    return versioned.read_latest(spark, table, schemas.OFFER_INSTANCES)


def stream_funnel_by_type(spark: SparkSession, folder: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Per-type funnel rewritten in complete form after every micro-batch."""
    base = out_dir or new_run_dir(spark, "stream_funnel_by_type")
    portfolio, result = read_portfolio(spark, folder), f"{base}/funnel"

    def step(batch: DataFrame, batch_id: int) -> None:
        _, hours = _add_hours(batch, f"{base}/hours", batch_id)
        versioned.write_next(C.funnel_by_type(_runs(hours, portfolio)), result)

    _run(flatten_events(read_stream(spark, folder, "transcript")).writeStream.foreachBatch(step),
         f"{base}/_checkpoint")
    return versioned.read_latest(spark, result, _schema(spark, FUNNEL_SCHEMA))


def _carried(new: DataFrame, path: str, batch_id: int, schema: str, merge: dict[str, Callable]) -> DataFrame:
    """Merge a micro-batch's rows with the result of the batches before it, and store that as this batch's.

    ``merge`` names the aggregate of each column that is not a key. A batch that
    is run again starts from the same earlier result, so nothing counts twice.
    """
    spark = new.sparkSession
    if batch_id:
        new = new.unionByName(spark.read.schema(schema).parquet(_batch_folder(path, batch_id - 1)))
    types = {f.name: f.dataType for f in new.schema}
    merged = new.groupBy(*[c for c in new.columns if c not in merge]).agg(
        *[f(c).cast(types[c]).alias(c) for c, f in merge.items()])
    merged.write.mode("overwrite").parquet(_batch_folder(path, batch_id))
    return spark.read.schema(schema).parquet(_batch_folder(path, batch_id))


def stream_customer_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The member feature table, kept current as the event log streams in.

    Between micro-batches only counts of offer events by hour and each person's spend
    are kept, so the log is read once. Late events change these counts like any
    others, and the members whom a batch names are computed anew from them.
    """
    base = out_dir or new_run_dir(spark, "stream_customer_features")
    table, portfolio, profiles = f"{base}/customers", read_portfolio(spark, folder), read_profiles(spark, folder)
    if not versioned.versions(spark, table):
        nothing = spark.createDataFrame([], schemas.FLAT_EVENTS)
        versioned.write_next(U.build_customer_features(
            profiles, A.attributed_runs_from_events(nothing, portfolio), nothing), table)

    def step(batch: DataFrame, batch_id: int) -> None:
        is_txn = F.col("event") == F.lit(X.TRANSACTION)
        spent = batch.groupBy("person").agg(
            F.coalesce(F.sum(F.when(is_txn, F.col("amount")).cast(X.MONEY)), F.lit(0)).cast(X.MONEY).alias("amount"),
            X.count_where(is_txn).alias("transactions_num"), F.lit(batch_id).cast("long").alias("batch_id"))
        hours = _carried(A.offer_events(batch).withColumn("n", F.lit(1).cast("long")), f"{base}/hours", batch_id,
                         HOURS_SCHEMA, {"n": F.sum})
        totals = _carried(spent, f"{base}/totals", batch_id, TOTALS_SCHEMA,
                          {"amount": F.sum, "transactions_num": F.sum, "batch_id": F.max})
        # Everybody whom the batch names has its number now.
        named = totals.where(F.col("batch_id") == batch_id)
        touched = named.select("person")
        runs = A.attribute(A.instance_runs(A.counted_runs(hours.join(touched, "person", "left_semi"))), portfolio)
        spend = named.select("person", F.col("amount").cast("double").alias("total_amount"), "transactions_num")
        members = profiles.join(touched.withColumnRenamed("person", "id"), "id", "left_semi")
        versioned.upsert(spark, table, schemas.CUSTOMER_FEATURES, U.features_from_totals(members, runs, spend),
                         touched, ["person"])

    _run(flatten_events(read_stream(spark, folder, "transcript")).writeStream.foreachBatch(step),
         f"{base}/_checkpoint")
    return versioned.read_latest(spark, table, schemas.CUSTOMER_FEATURES)


def stream_ingest_late_events(spark: SparkSession, folder: str, out_dir: str | None = None
                              ) -> DataFrame:
    """Late-line ingest over the landing table as a stream, with quarantine and restart."""
    base = out_dir or new_run_dir(spark, "stream_late_ingest")
    lines = read_stream(spark, folder, "transcript_late")

    def step(batch: DataFrame, batch_id: int) -> None:
        ingest_lines(spark, batch, base)

    _run(lines.writeStream.foreachBatch(step), f"{base}/_checkpoint")
    schema = L.valid_events(L.parse_late_lines(
        spark.createDataFrame([], schemas.LATE_LINES))).schema
    return spark.read.schema(schema).parquet(f"{base}/late_events")
