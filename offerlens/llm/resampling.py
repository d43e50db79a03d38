"""Importance resampling of documents towards a target distribution.

Runs of one to three words are hashed into buckets. A bucket's gain is how much more
frequent it is in the target texts than in the corpus, on a logarithmic scale; a
document's weight is the sum of its features' gains, looked up in one array. Random
noise of the extreme-value kind turns the highest scores into a random draw without
replacement, with chances in proportion to the weights.

The cut between drawn and other documents is found without sorting the corpus: random
rows serve as pivots, exact counts tell between which of them the cut lies, and only
that range is looked at again. The drawn documents alone are sorted and ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import text as T
from offerlens.llm.positions import with_positions

#: Buckets for the features, which is also the sum of the counts that smooth their shares.
BUCKETS = 10_000
#: Documents of fewer words are never drawn.
LEAST_WORDS = 20
#: Share of the eligible documents that is drawn, in percent.
PERCENT = 5
SEED = 42
#: Random pivots in a pass of the selection.
PIVOTS = 15
_SLICE = 256


def _run_buckets(words: list[bytes]) -> np.ndarray:
    spaced = [b" " + w for w in words]
    singles = list(map(crc32, words))
    # A checksum can be continued from that of the words before.
    pairs = list(map(crc32, spaced[1:], singles))
    triples = list(map(crc32, spaced[2:], pairs))
    return (np.array(singles + pairs + triples, np.int64) % BUCKETS).astype(np.int16)


def _feature_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        found = [_run_buckets(t.split(b" ") if t else []) for t in texts.cast(pa.binary()).to_pylist()]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        yield pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int16), *found]))


def featured(documents: DataFrame, *columns: str) -> DataFrame:
    """The ``columns`` with ``n_words`` and the ``buckets`` of each whole text's runs of one to three words.

    Repeated runs are repeated buckets. A null text has none.
    """
    buckets = F.arrow_udf(_feature_buckets, "array<smallint>", F.ArrowUDFType.SCALAR_ITER)
    return documents.select(*columns, T.words(F.col("text")).alias("_words")).select(
        *columns, F.size("_words").alias("n_words"), buckets(F.array_join("_words", " ")).alias("buckets"))


def _bucket_counts(features: DataFrame) -> np.ndarray:
    counts = np.zeros(BUCKETS)
    for bucket, n in features.select(F.explode("buckets").alias("b")).groupBy("b").count().collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain: a thousand times the logarithm of its smoothed shares' ratio, rounded down."""
    ratio = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigher(gain: np.ndarray) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def total(buckets: pa.Array) -> np.ndarray:
        ends = np.cumsum(buckets.value_lengths().to_numpy(zero_copy_only=False))
        sums = np.r_[0, np.cumsum(gain[buckets.flatten().to_numpy()])]
        return np.diff(sums[np.r_[0, ends]])

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for buckets in batches:
            # A few documents at a time, since a feature takes several times its size here.
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *[
                total(buckets.slice(at, _SLICE)) for at in range(0, len(buckets), _SLICE)]]))
    return weigh


def noise(doc_id: Column, seed: int) -> Column:
    """A draw from the Gumbel distribution, times a thousand and rounded down, fixed by id and seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _literal(key: Row, like: DataFrame) -> Column:
    fields = like.schema["_key"].dataType.fields
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(key, fields)])


def kth_key(rows: DataFrame, k: int) -> Row:
    """The k-th smallest ``_key`` of the rows, by repeated exact counts around random pivots.

    Each pass deals the rows in question into the pivots themselves and the gaps
    between them, and goes on in the gap that holds the k-th row.
    """
    left, turn = rows.select("_key"), 0
    while True:
        turn += 1
        picked = left.orderBy(F.xxhash64("_key", F.lit(turn)), "_key").limit(PIVOTS).collect()
        keys = sorted({r[0] for r in picked}, key=lambda key: [(v is not None, v) for v in key])
        pivots = [_literal(key, rows) for key in keys]
        known = F.array(*pivots)
        slot = (F.size(F.filter(known, lambda p: F.col("_key") > p))
                + F.size(F.filter(known, lambda p: F.col("_key") >= p)))
        for at, n in left.groupBy(slot.alias("slot")).count().orderBy("slot").collect():
            if k <= n:
                break
            k -= n
        if at % 2:
            return keys[at // 2]
        if at:
            left = left.where(F.col("_key") > pivots[at // 2 - 1])
        if at // 2 < len(pivots):
            left = left.where(F.col("_key") < pivots[at // 2])


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED
             ) -> DataFrame:
    """Draw ``percent`` of the documents, so that they resemble the texts of ``target``.

    Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank``: 1 for the highest score drawn, null if not drawn. Ties go to smaller
    doc_ids. Null and empty texts have no features and weigh 0. Repeated rows are
    scored alike and drawn one by one; a null doc_id stands behind all others.
    """
    rows = T.stored(featured(documents, "doc_id"), "features")
    gain = gains(_bucket_counts(rows), _bucket_counts(featured(target)))
    weight = F.arrow_udf(_weigher(gain), "bigint", F.ArrowUDFType.SCALAR_ITER)(F.col("buckets"))
    scored = (rows.select("doc_id", "n_words", F.size("buckets").cast("long").alias("n_features"),
                          weight.alias("weight"))
              .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    key = F.struct((-F.col("score")).alias("score"), F.col("doc_id").isNull().alias("late"), "doc_id",
                   "weight", "n_features")
    scored = T.stored(scored.withColumn("_key", key), "scores")
    out = ["doc_id", "n_features", "weight", "score"]
    eligible = scored.where(F.col("n_words") >= LEAST_WORDS)
    draws = eligible.count() * percent // 100
    if not draws:
        return scored.select(*out, F.lit(None).cast("long").alias("rank"))
    best = (F.col("n_words") >= LEAST_WORDS) & (F.col("_key") <= _literal(kth_key(eligible, draws), scored))
    # Equal rows at the cut are ranked too, and those beyond the last draw lose their rank.
    rank = F.when(F.col("position") < draws, F.col("position") + 1)
    ranked = with_positions(scored.where(best).select(*out, "_key"), [], ["_key"])
    return ranked.select(*out, rank.alias("rank")).unionByName(
        scored.where(~best).select(*out, F.lit(None).cast("long").alias("rank")))


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the benchmark's texts, and the rank of those drawn."""
    return resample(T.read(spark, folder, "documents"), T.read(spark, folder, "benchmark"))
