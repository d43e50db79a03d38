"""Language-model scores of texts by context-tree weighting over bytes.

A byte is eight binary decisions. At every context, from none up to the last five
bytes, each decision has a Krichevsky-Trofimov estimate from the counts of ones and
zeros seen there. Context-tree weighting mixes the estimates of all depths: the
weight of a depth is how well it alone explains what was seen below it.

The model is a table of events, a byte after its five-byte context, with the
logarithm of its probability. It grows with the corpus and is computed in two
parts: contexts that share their last two bytes are settled together, and what they
pass up forms the top of the tree, which has 65,536 contexts at most. To score a
text, the probabilities of its events are added up. The commonest entries are looked
up in memory, a fixed number of them; the others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import text as T

#: Bytes in the longest context, and those shared by contexts that are settled together.
DEPTH, TOP = 5, 2
#: Entries of the model that every task holds at most, about 32 MB.
MOST_COMMON = 1_000_000
#: Events settled in one task, if no two bytes alone precede more.
GROUP_EVENTS = 250_000
#: Bytes of text that are counted at once, and that are scored at once.
_COUNTED, _SCORED = 2_000_000, 250_000
_NODE = "key bigint, zeros double, ones double, below double"
_STATE = "key bigint, mixed double, rest double, estimate double"


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for x > 0, by Stirling's series above 8."""
    low = np.zeros_like(x)
    for _ in range(8):
        low, x = np.where(x < 8, low + np.log(x), low), np.where(x < 8, x + 1, x)
    return ((x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi)
            + 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5) - low)


@dataclass
class Level:
    """The decisions at one depth: their estimates, weights, and the place of each one's parent above."""

    estimate: np.ndarray
    weight: np.ndarray
    seen: np.ndarray
    parent: np.ndarray | None = None


def climb(key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, high: int, low: int
          ) -> tuple[list[Level], tuple[np.ndarray, ...]]:
    """Weigh the decisions from depth ``high`` up to ``low`` (not included), and sum up those at ``low``.

    A key is a context with the decision's place in the byte in its lowest 8 bits.
    ``below`` is the log probability that the contexts one byte longer give to what
    was seen; the longest contexts have none.
    """
    levels = []
    for depth in range(high, low, -1):
        total = zeros + ones
        alone = (log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(total + 1) - math.log(math.pi))
        whole = alone if below is None else np.logaddexp(alone, below) - math.log(2)
        level = Level((ones + 0.5) / (total + 1),
                      np.ones(len(key)) if below is None else np.exp(alone - whole) / 2, total > 0)
        shorter = (key >> 8 & (1 << 8 * (depth - 1)) - 1) << 8 | key & 255
        key, level.parent = np.unique(shorter, return_inverse=True)
        zeros, ones, below = (np.bincount(level.parent, x, len(key)) for x in (zeros, ones, whole))
        levels.append(level)
    return levels, (key, zeros, ones, below)


def descend(levels: list[Level], mixed: np.ndarray, rest: np.ndarray, estimate: np.ndarray
            ) -> tuple[np.ndarray, ...]:
    """Mix the estimates from the top level down: the mixture so far, the weight left, the last estimate.

    A context never seen in learning takes over the estimate of the one above it.
    """
    for level in reversed(levels):
        mixed, rest, estimate = (x[level.parent] for x in (mixed, rest, estimate))
        estimate = np.where(level.seen, level.estimate, estimate)
        mixed, rest = mixed + rest * level.weight * estimate, rest * (1 - level.weight)
    return mixed, rest, estimate


def _decisions(events: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """The eight decisions of each event, and the distinct ones with their zeros and ones."""
    event, byte, step = events["key"].to_numpy(), events["key"].to_numpy()[:, None] & 255, np.arange(8)
    bit = (byte >> 7 - step & 1).ravel()
    key, place = np.unique(((event >> 8 << 8)[:, None] | 1 << step | byte >> 8 - step).ravel(),
                           return_inverse=True)
    n = np.repeat(events["n"].to_numpy(float), 8)
    return bit, place, (key, np.bincount(place, n * (1 - bit), len(key)), np.bincount(place, n * bit, len(key)))


def _pass_up(events: pd.DataFrame) -> pd.DataFrame:
    _, _, nodes = _decisions(events)
    return pd.DataFrame(dict(zip(("key", "zeros", "ones", "below"), climb(*nodes, None, DEPTH, TOP)[1])))


def _settle_top(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("key")
    columns = [nodes[c].to_numpy() for c in ("key", "zeros", "ones", "below")]
    levels, (root, zeros, ones, below) = climb(*columns, TOP, 0)
    last, _ = climb(root, zeros, ones, below, 1, 0)
    start = np.zeros(len(root)), np.ones(len(root)), np.full(len(root), 0.5)
    return pd.DataFrame(dict(zip(("key", "mixed", "rest", "estimate"),
                                 (columns[0], *descend(levels + last, *start)))))


def _pass_down(events: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
    bit, place, nodes = _decisions(events)
    levels, _ = climb(*nodes, None, DEPTH, TOP)
    # Both sides hold the same decisions at the shared depth, in the order of their keys.
    above = states.sort_values("key")
    one = descend(levels, *(above[c].to_numpy() for c in ("mixed", "rest", "estimate")))[0][place]
    score = np.log10(np.where(bit == 1, one, 1 - one)).reshape(-1, 8).sum(1)
    return pd.DataFrame({"key": events["key"], "uses": events["uses"], "score": score})


def event_scores(events: DataFrame) -> DataFrame:
    """The log10 probability of each event (key, uses, n) given its context: (key, uses, score).

    ``n`` is how often the event occurs in the texts learned from; events that do
    not occur there are scored as well.
    """
    groups = events.count() // GROUP_EVENTS + 1

    def group() -> Column:
        return F.pmod(F.xxhash64(F.shiftright("key", 8).bitwiseAND((1 << 8 * TOP) - 1)),
                      F.lit(groups)).alias("part")

    top = T.stored(events.groupBy(group()).applyInPandas(_pass_up, _NODE)
                   .groupBy().applyInPandas(_settle_top, _STATE), "tree_top")
    return (events.groupBy(group()).cogroup(top.groupBy(group()))
            .applyInPandas(_pass_down, "key bigint, uses bigint, score double"))


def _blocks(texts: list[bytes], tokens: pa.Array, most: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The keys of all events and tokens, for ranges of texts of bounded size: start, end, owner, key."""
    ends = np.cumsum([0, *map(len, texts)])
    token_ends = np.r_[0, np.cumsum(tokens.value_lengths().to_numpy(zero_copy_only=False))].astype(int)
    hashes, start = tokens.flatten().to_numpy(), 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
        data = np.frombuffer(b"".join(texts[start:end]), np.uint8)
        key = np.zeros(len(data) - DEPTH, np.int64)
        for i in range(DEPTH + 1):
            key <<= 8
            key |= data[i:i + len(key)]
        owner = np.repeat(np.arange(end - start, dtype=np.int32), np.diff(ends[start:end + 1]))
        inside = np.ones(len(data), bool)
        inside[np.add.outer(ends[start:end] - ends[start], np.arange(DEPTH))] = False
        of_tokens = np.repeat(np.arange(end - start, dtype=np.int32), np.diff(token_ends[start:end + 1]))
        yield (start, end, np.r_[owner[inside], of_tokens],
               np.r_[key[inside[DEPTH:]], hashes[token_ends[start]:token_ends[end]]])
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        learn = batch.column("learn").to_numpy(zero_copy_only=False)
        for start, _, owner, key in _blocks(batch.column("bytes").to_pylist(), batch.column("tokens"),
                                               _COUNTED):
            for learned in (True, False):
                keys = np.sort(key[learn[start + owner] == learned])
                first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
                n = np.diff(np.r_[first, len(keys)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first]), pa.array(n), pa.array(n * learned)], ["key", "uses", "n"])


def _commonest(model: DataFrame, most: int) -> DataFrame:
    """The entries used most often, ``most`` of them at most, or all if there are no more."""
    rank = F.floor(8 * F.log2("uses"))
    least, held = 0, 0
    for level, n in model.groupBy(rank.alias("level")).count().orderBy(F.desc("level")).collect():
        held += n
        if held > most:
            least = level + 1
            break
    return model.where(rank >= least)


def _scorer(common: pa.Table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up the common entries of each text, and list the keys of the others."""
    common = common.sort_by("key")
    keys, *values = (common.column(c).to_numpy() for c in ("key", "known", "base", "score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, owner, key in _blocks(batch.column("bytes").to_pylist(), batch.column("tokens"),
                                                 _SCORED):
                place = np.searchsorted(keys, key).clip(0, max(0, len(keys) - 1))
                hit = keys[place] == key if len(keys) else np.zeros(len(key), bool)
                sums = [pa.array(np.bincount(owner[hit], v[place[hit]], end - start)) for v in values]
                rare = np.argsort(owner[~hit], kind="stable")
                ends = np.r_[0, np.cumsum(np.bincount(owner[~hit], minlength=end - start))]
                lists = pa.ListArray.from_arrays(ends.astype(np.int32), key[~hit][rare])
                part = batch.slice(start, end - start)
                n_tokens = part.column("tokens").value_lengths().cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("learn"), n_tokens, *sums, lists],
                    ["doc_id", "learned", "n_tokens", "known", "base", "score", "rare"])
    return score


def scored(documents: DataFrame, learn: Column) -> DataFrame:
    """Score every text with a model of the texts for which ``learn`` holds.

    A text is its tokens, which white space separates, with A-Z in lower case, one
    space between them and an end. Returns ``doc_id``, ``learned``, ``n_tokens`` (the
    end is one), ``n_known`` (tokens that were learned), ``train_tokens``,
    ``base_score`` (the log10 probability by smoothed token frequencies) and ``score``
    (that of the context tree). A null or empty text is an end alone. Repeated rows
    are scored and learned one by one; a null ``learn`` counts as false. Without any
    text to learn from, every decision has even odds.
    """
    tokens = F.array_remove(F.split(T.lower_ascii(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    rows = documents.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), tokens.alias("_tokens"))
    # Keys of tokens are negative and those of events are not, so one table holds both.
    hashes = F.transform(F.array_append("_tokens", F.lit("")),
                         lambda t: F.xxhash64(t).bitwiseOR(F.lit(-1 << 63)))
    rows = rows.select(
        "doc_id", "learn", hashes.alias("tokens"),
        F.concat(F.lit("\n" * DEPTH), F.array_join("_tokens", " "), F.lit("\n")).cast("binary").alias("bytes"))
    counts = T.stored(rows.select("learn", "tokens", "bytes")
                      .mapInArrow(_count, "key bigint, uses bigint, n bigint")
                      .groupBy("key").agg(F.sum("uses").alias("uses"), F.sum("n").alias("n")), "counts")
    words = counts.where("key < 0")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    of_words = words.select("key", "uses", (F.col("n") > 0).cast("double").alias("known"),
                            F.log10((F.col("n") + 1) / F.lit(float(total + distinct + 1))).alias("base"),
                            F.lit(0.0).alias("score"))
    of_events = event_scores(counts.where("key >= 0")).select(
        "key", "uses", F.lit(0.0).alias("known"), F.lit(0.0).alias("base"), "score")
    model = T.stored(of_words.unionByName(of_events), "model")
    common = _commonest(model, MOST_COMMON).select("key", "known", "base", "score").toArrow()
    sums = ["known", "base", "score"]
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    partly = T.stored(rows.mapInArrow(_scorer(common), f"""doc_id {doc_id}, learned boolean, n_tokens bigint,
        known double, base double, score double, rare array<bigint>""")
                      .withColumn("row", F.monotonically_increasing_id()), "partial_scores")
    rest = partly.select("row", F.explode("rare").alias("key")).join(model, "key").select("row", *sums)
    own = ["doc_id", "learned", "n_tokens"]
    found = partly.select("row", *sums, *own).unionByName(rest, allowMissingColumns=True).groupBy("row").agg(
        *[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in own])
    return found.select(*own, F.col("known").cast("long").alias("n_known"), F.lit(total).alias("train_tokens"),
                        F.col("base").alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability; one of seven parts, by the id's CRC-32, is held out from learning."""
    documents = T.read(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return scored(documents, ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score")
