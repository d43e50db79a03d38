"""Toxicity classifier learned from confirmed toxic examples and unlabelled text.

Only toxic examples are confirmed; everything else is unlabelled and may hold
toxic text too. The non-negative positive-unlabelled risk corrects for that with
the share of toxic text (the class prior): the risk of unlabelled text as
negatives, less the share that toxic text must have in it, may not fall below
zero, which keeps the model from memorising its few examples.

Features are the distinct words of a whole text, hashed. The model is fitted on a
bounded sample; every document is scored where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import text as T

#: Hash buckets for words.
BUCKETS = 1 << 18
#: Most confirmed and most unlabelled documents that a fit reads.
MOST_TOXIC, MOST_UNLABELLED = 2_000, 8_000
#: A word is a feature if its frequencies in the two samples differ by this many standard deviations.
LEAST_DEVIATIONS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each word bucket, and the bias."""

    weights: np.ndarray
    bias: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _buckets(text: Column) -> Column:
    return F.array_distinct(F.transform(T.words(text), lambda w: F.pmod(
        F.xxhash64(w), F.lit(BUCKETS)).cast("int")))


def _sample(documents: DataFrame, ids: DataFrame, most: int) -> list[np.ndarray]:
    """The word buckets of up to ``most`` documents among ``ids``, picked by a hash of the id."""
    picked = ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = documents.join(F.broadcast(picked), "doc_id", "left_semi").select(
        _buckets(F.col("text")).alias("words")).toArrow().column("words")
    return [np.asarray(x, np.int64) for chunk in rows.chunks if len(chunk)
            for x in np.split(chunk.flatten().to_numpy(),
                              np.cumsum(chunk.value_lengths().to_numpy())[:-1])]


def _telling(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Which buckets are clearly more or less frequent in toxic than in unlabelled text."""
    found = [np.bincount(np.concatenate(x), minlength=BUCKETS) for x in (toxic, unlabelled)]
    n = [len(toxic), len(unlabelled)]
    share = (found[0] + found[1]) / sum(n)
    spread = np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1])) + 1e-12
    return np.abs(found[0] / n[0] - found[1] / n[1]) >= LEAST_DEVIATIONS * spread


def fit_pu(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
           steps: int = 400, batch: int = 512, rate: float = 0.05, decay: float = 1e-3,
           seed: int = 7) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled risk of a linear model, with the logistic loss.

    The bias is set last, where the estimated F1 score is highest: the share of
    toxic examples found is the recall, and the class prior turns the share of
    unlabelled text called toxic into the precision.
    """
    if not toxic or not unlabelled or prior <= 0:
        return ToxicityModel(np.zeros(BUCKETS), -1.0)
    known = _telling(toxic, unlabelled)
    toxic, unlabelled = [[x[known[x]] for x in docs] for docs in (toxic, unlabelled)]
    rng = np.random.default_rng(seed)
    weights, bias = np.zeros(BUCKETS), 0.0
    mean, square = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def side(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        picked = [docs[i] for i in rng.integers(0, len(docs), batch)]
        owner, words = np.repeat(np.arange(batch), [len(x) for x in picked]), np.concatenate(picked)
        return owner, words, np.bincount(owner, weights[words], batch) + bias

    def gradient(owner: np.ndarray, words: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.r_[np.bincount(words, slope[owner], BUCKETS), slope.sum()] / batch

    for step in range(1, steps + 1):
        (po, pw, pm), (uo, uw, um) = side(toxic), side(unlabelled)
        p, u = _sigmoid(pm), _sigmoid(um)
        negative_risk = np.logaddexp(0, um).mean() - prior * np.logaddexp(0, pm).mean()
        as_negative = gradient(uo, uw, u) - prior * gradient(po, pw, p)
        slope = (as_negative - prior * gradient(po, pw, 1 - p) if negative_risk >= 0
                 else -as_negative)
        slope[:-1] += decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    found, rest = [np.sort([weights[x].sum() for x in docs]) for docs in (toxic, unlabelled)]
    cuts = np.unique(found)
    recall = 1 - np.searchsorted(found, cuts) / len(found)
    called = 1 - np.searchsorted(rest, cuts) / len(rest)
    cut = cuts[(recall / (prior + called)).argmax()]
    below = rest[rest < cut]
    return ToxicityModel(np.where(known, weights, 0.0),
                         -float((cut + (below[-1] if len(below) else cut - 1)) / 2))


def fit(documents: DataFrame, labels: DataFrame, learn: Column) -> ToxicityModel:
    """Fit on confirmed toxic documents and on text taken without regard to its label.

    ``learn`` is a condition on ``doc_id``. Of label rows that do not satisfy it, neither
    the label nor the text is used. All other texts count as unlabelled, so that a table
    in which every document has a label can be learned from too.
    The class prior is the toxic share of those labels. Labels without a value
    and documents without a text are left out. Without any confirmed example the
    model calls nothing toxic.
    """
    known = labels.where(learn & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    ids = texts.select("doc_id")
    toxic = ids.join(known.where("toxic = 1"), "doc_id", "left_semi")
    held_out = labels.where(~F.coalesce(learn, F.lit(False))).select("doc_id")
    unlabelled = ids.join(held_out, "doc_id", "left_anti")
    return fit_pu(_sample(texts, toxic, MOST_TOXIC),
                  _sample(texts, unlabelled, MOST_UNLABELLED), prior)


def _scorer(model: ToxicityModel) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in batches:
            lengths = words.value_lengths().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(words)), lengths)
            bucket = np.mod(words.flatten().to_numpy(), BUCKETS)
            seen = model.weights[bucket] != 0
            pairs = np.unique(owner[seen] * BUCKETS + bucket[seen])
            margin = np.bincount(pairs // BUCKETS, model.weights[pairs % BUCKETS],
                                 len(words)) + model.bias
            yield pa.array(_sigmoid(margin))
    return score


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The toxicity of a whole text, from 0 to 1. A null or empty text gets the model's base value."""
    return F.arrow_udf(_scorer(model), "double", F.ArrowUDFType.SCALAR_ITER)(T.word_hashes(text))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below 0.5, columns unchanged."""
    return documents.where(toxicity(documents["text"], model) < 0.5)


def fold(doc_id: Column) -> Column:
    """One of five folds, from the CRC-32 of the id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; the labels of fold 0 are held out from learning."""
    documents = T.read(spark, folder, "documents")
    model = fit(documents, T.read(spark, folder, "labels"), fold(F.col("doc_id")) != 0)
    return (documents.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"),
                             toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
