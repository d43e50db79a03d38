"""Near-duplicate documents by ProbMinHash sketches of weighted word shingles.

A document is its five-word shingles, each weighted by how often it occurs. Every
shingle sends exponential arrivals, at a rate equal to its weight, to the slots
of a sketch; each slot keeps its earliest arrival. Once every slot is filled,
later arrivals cannot win, so most shingles stop after their first one. Two
sketches agree in a slot with a probability equal to the documents' probability
Jaccard similarity.

Equal texts collapse into one before anything is compared. Texts that agree in a
band of slots share a bucket. They are first compared with the bucket's most central
texts: those that share buckets with the most others, beginning with the one that a
text shares most buckets with. Edited copies of one text may
differ too much from each other, but the text that they stem from is central to them
all, so this merges most of a bucket at a cost that grows with its members only.

Texts of a bucket that are still in different groups are then compared with each
other, in blocks of bounded size. A block multiplies its shingle tables and returns
the links that join groups, never its pairs. So no two texts of a bucket that are
similar enough stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import text as T
from offerlens.llm.components import components

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 20
ROWS = 4
#: A bucket's texts are dealt into so many parts, and each part's most central text is compared with the whole bucket.
CENTRES = 4
#: Bounds on the texts and words of a block in the comparison of what the central texts left apart.
BLOCK_TEXTS, BLOCK_WORDS = 500, 1_000_000
_COLUMNS = 4096
#: Bits that mark the texts with candidates, 16 MB.
SIFT_BITS = 1 << 27
#: Keys of kept documents are broadcast up to this many rows, about 50 MB.
MOST_BROADCAST = 500_000
_BLOCK_WORDS, _BLOCK_DOCS = 1_000_000, 4096
_ID_BITS = np.uint64(52)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_weights(words: np.ndarray, lengths: np.ndarray, size: int = SHINGLE
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of the documents that ``words`` holds end to end.

    Returns the document, a 52-bit id and the number of occurrences of each.
    A document with fewer than ``size`` words is one shingle of all its words.
    """
    words = words.astype(np.uint64)
    doc = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(words))
    span = np.minimum(lengths, size)[doc]
    shingle = np.zeros(len(words), np.uint64)
    for j in range(size):
        part = np.zeros(len(words), np.uint64)
        part[:max(0, len(words) - j)] = words[j:]
        shingle = np.where(j < span, _mix(shingle + part + np.uint64(j)), shingle)
    whole = left >= span
    keys = np.sort(doc[whole].astype(np.uint64) << _ID_BITS | shingle[whole] >> np.uint64(12))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    count = np.diff(np.r_[first, len(keys)])
    keys = keys[first]
    return ((keys >> _ID_BITS).astype(np.int64), keys & np.uint64((1 << 52) - 1), count)


def sketch(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, docs: int, slots: int
           ) -> np.ndarray:
    """One ProbMinHash sketch per document: the shingle that reached each slot first."""
    earliest, winner = np.full(docs * slots, np.inf), np.zeros(docs * slots, np.uint64)
    time, step = np.zeros(len(doc)), 0
    while len(doc):
        step += 1
        draw = _mix(shingle + np.uint64(step * 0x9E3779B97F4A7C15 % 2 ** 64))
        time = time - np.log1p((draw >> np.uint64(11)).astype(float) * -2.0 ** -53) / weight
        cell = doc * slots + (_mix(draw) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(earliest, cell, time)
        won = time == earliest[cell]
        winner[cell[won]] = shingle[won]
        alive = time < earliest.reshape(docs, slots).max(axis=1)[doc]
        doc, shingle, weight, time = doc[alive], shingle[alive], weight[alive], time[alive]
    return winner.reshape(docs, slots)


def _blocks(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of documents with about a million words at most, or one longer document."""
    start, total = 0, 0
    for i, n in enumerate(lengths):
        if i > start and (total + n > _BLOCK_WORDS or i - start == _BLOCK_DOCS):
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch.column("words")
        lengths = hashes.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        flat, ends = hashes.flatten().to_numpy(), np.r_[0, np.cumsum(lengths)]
        for a, b in _blocks(lengths):
            found = sketch(*shingle_weights(flat[ends[a]:ends[b]], lengths[a:b]), b - a,
                           BANDS * ROWS).reshape(b - a, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (b - a, BANDS))
            for r in range(ROWS):
                keys = _mix(keys + found[:, :, r])
            full = lengths[a:b] > 0
            out = pa.ListArray.from_arrays(np.r_[0, np.cumsum(full * BANDS)].astype(np.int32),
                                           keys[full].view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("node").slice(a, b - a), out],
                                             ["node", "bands"])


def jaccard(a: np.ndarray, a_weight: np.ndarray, b: np.ndarray, b_weight: np.ndarray) -> float:
    """The probability Jaccard similarity of two shingle tables, whose ids must be ascending.

    It is plain Jaccard similarity if no shingle repeats.
    """
    both, at, bt = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(both):
        return 0.0
    x, y = a_weight[at].astype(float), b_weight[bt].astype(float)
    ratio = x / y
    order = np.argsort(ratio, kind="stable")
    x, y, ratio = x[order], y[order], ratio[order]
    first = np.searchsorted(ratio, ratio, "left")
    x_above = (x.sum() - np.r_[0, np.cumsum(x)][first]) + (a_weight.sum() - x.sum())
    y_below = np.r_[0, np.cumsum(y)][first] + (b_weight.sum() - y.sum())
    return float((1 / (x_above / x + y_below / y)).sum())


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = []
        for name in ("a_words", "b_words"):
            col = batch.column(name)
            lengths = col.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            sides.append((col.flatten().to_numpy(), np.r_[0, np.cumsum(lengths)]))
        keep = np.zeros(batch.num_rows, bool)
        for i in range(batch.num_rows):
            tables = [shingle_weights(flat[ends[i]:ends[i + 1]], np.diff(ends[i:i + 2]))[1:]
                      for flat, ends in sides]
            keep[i] = jaccard(*tables[0], *tables[1]) >= SIMILARITY
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _shared(doc: np.ndarray, column: np.ndarray, weight: np.ndarray, docs: int) -> np.ndarray:
    """For each two documents, the first one's weight in the shingles that they share."""
    mass = np.zeros((docs, docs), np.float32)
    order = np.argsort(column, kind="stable")
    doc, column, weight = doc[order], column[order], weight[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
        cell = doc[part], column[part] - low
        present = np.zeros((docs, _COLUMNS), np.float32)
        present[cell] = 1
        weighted = present
        if (weight[part] > 1).any():
            weighted = np.zeros_like(present)
            weighted[cell] = weight[part]
        mass += weighted @ present.T
    return mass.astype(float)


def joining_links(words: list[np.ndarray], group: np.ndarray) -> list[tuple[int, int]]:
    """Links of similar documents that join all groups which such links connect.

    With p and q the shares of two documents' weights that lie in common shingles,
    their probability Jaccard similarity is at most 1 / (1/p + 1/q - 1), and just that
    if neither repeats a shingle. Other pairs that this bound admits are compared one by one.
    """
    docs = len(words)
    doc, shingle, weight = shingle_weights(np.concatenate(words), np.array([len(w) for w in words]))
    size, total = np.bincount(doc, minlength=docs), np.bincount(doc, weight, docs)
    _, column, holders = np.unique(shingle, return_inverse=True, return_counts=True)
    common = holders[column] > 1
    column = np.unique(column[common], return_inverse=True)[1]
    share = np.maximum(_shared(doc[common], column, weight[common], docs) / total[:, None], 1e-12)
    most = 1 / (1 / share + 1 / share.T - 1)
    ends, group, out, exact = np.r_[0, np.cumsum(size)], group.copy(), [], size == total
    for i, j in np.argwhere(np.triu((most >= SIMILARITY - 1e-9) & (group[:, None] != group))):
        if group[i] == group[j]:
            continue
        x, y = slice(*ends[i:i + 2]), slice(*ends[j:j + 2])
        if (exact[i] and exact[j]) or jaccard(shingle[x], weight[x], shingle[y], weight[y]) >= SIMILARITY:
            out.append((i, j))
            group[group == group[j]] = group[i]
    return out


def _join_block(block: pd.DataFrame) -> pd.DataFrame:
    group = np.unique(block["group"], return_inverse=True)[1]
    found = joining_links(block["words"].tolist(), group) if group.any() else []
    ends = np.array(found, int).reshape(-1, 2)
    names = block["group"].to_numpy()
    return pd.DataFrame({"a": names[ends[:, 0]], "b": names[ends[:, 1]]})


def _node(text: Column) -> Column:
    """A text's identity: its 128-bit digest, null for a null text."""
    return F.unhex(F.md5(text))


def links_between_groups(buckets: DataFrame, centres: DataFrame, words: DataFrame,
                         groups: DataFrame) -> DataFrame:
    """Links (a, b) between groups whose texts share a bucket but were not compared yet."""
    rest = (buckets.join(centres.withColumnRenamed("other", "node"), ["band", "node"], "left_anti")
            .join(groups, "node", "left")
            .select("band", "node", F.coalesce("component", "node").alias("group")))
    mixed = rest.groupBy("band").agg(F.min("group").alias("x"), F.max("group").alias("y")) \
        .where("x != y").select("band")
    rest = T.stored(rest.join(mixed, "band", "left_semi").join(words, "node"), "texts_apart")
    blocks = rest.groupBy("band").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum(F.size("words")) / BLOCK_WORDS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = (rest.join(blocks, "band").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (placed.groupBy("band", F.least("own", "other").alias("low"),
                           F.greatest("own", "other").alias("high"))
            .applyInPandas(_join_block, "a binary, b binary"))


def _sifted(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows whose ``node`` may be among ``nodes``: all of those, and few others.

    The wanted nodes are marked in a bitmap of fixed size, so that every task can
    leave out the rest before anything is shuffled.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(SIFT_BITS))
    bits = T.stored(nodes.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")), "wanted_texts")
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("_bucket"))
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).drop("_bucket", "_bits"))


def _links(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs (a, b) of texts that are similar enough."""
    return (pairs.join(words.select(F.col("node").alias("a"), F.col("words").alias("a_words")), "a")
            .join(words.select(F.col("node").alias("b"), F.col("words").alias("b_words")), "b")
            .mapInArrow(_similar, "a binary, b binary"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The ``groups`` (node, component) after joining those that ``links`` (a, b) connect."""
    if links.isEmpty():
        return groups
    merged = components(links).withColumnsRenamed({"node": "_group", "component": "_merged"})
    heads = merged.select(F.col("_group").alias("node"), F.col("_group").alias("component"))
    return T.stored(groups.unionByName(heads).distinct()
                    .join(merged, F.col("component") == F.col("_group"), "left")
                    .select("node", F.coalesce("_merged", "component").alias("component")), "groups")


def near_duplicate_texts(documents: DataFrame) -> DataFrame:
    """Groups of different texts connected by similarities of 0.8 or more: (node, component).

    Both are digests of texts; a text that is like no other is not listed.
    """
    texts = documents.where(F.col("text").isNotNull()).select(_node(F.col("text")).alias("node"), "text")
    hashes = T.word_hashes(F.col("text")).alias("words")
    bands = (texts.select("node", hashes).mapInArrow(_band_keys, "node binary, bands array<bigint>")
             .groupBy("node").agg(F.first("bands").alias("bands"))
             .select("node", F.explode("bands").alias("band")))
    bands = T.stored(bands, "bands")
    sizes = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    shared = T.stored(bands.join(sizes, "band"), "shared_bands")
    reach = shared.groupBy("node").agg(F.sum("members").alias("reach"))
    centres = T.stored(shared.join(reach, "node")
                       .groupBy("band", F.pmod(F.xxhash64("node"), F.lit(CENTRES)).alias("part"))
                       .agg(F.max(F.struct("reach", "node")).alias("centre"))
                       .select("band", F.col("centre.node").alias("other")), "centres")
    near = T.stored(shared.join(centres, "band").where(F.col("node") != F.col("other"))
                    .groupBy("node", "other").agg(F.count("*").alias("bands")), "near")
    wanted = near.select("node").unionByName(near.select(F.col("other").alias("node"))).distinct()
    words = T.stored(_sifted(texts, wanted).select("node", hashes).join(wanted, "node", "left_semi").groupBy("node")
                     .agg(F.first("words").alias("words")), "pair_words")
    # First only the central text that a text shares most bands with; that settles most of them.
    best = near.groupBy("node").agg(F.max(F.struct("bands", "other")).alias("best"))
    ends = [F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")]
    first = T.stored(best.select("node", "best.other").select(*ends).distinct(), "first_pairs")
    groups = components(_links(first, words))
    rest = near.select(*ends).distinct().join(first, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        own = groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
        rest = rest.join(own, end, "left").withColumn(f"{end}_group", F.coalesce(f"{end}_group", end))
    rest = T.stored(rest.where("a_group <> b_group"), "pairs_apart")
    links = T.stored(_links(rest.select("a", "b"), words).join(rest, ["a", "b"])
                     .select(F.col("a_group").alias("a"), F.col("b_group").alias("b")), "further_links")
    groups = _merged(groups, links)
    return _merged(groups, T.stored(links_between_groups(shared, centres, words, groups), "links_left"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """The group of every distinct (doc_id, text): its ``group_id`` and whether it is ``kept``.

    Texts are in one group if they are equal or connected by links of similarity
    0.8 or more. ``group_id`` is the smallest doc_id of the group; that document is
    kept. ``copies`` counts repeated rows. A null text is in a group of its own for
    each doc_id. A text without words is grouped with equal texts only. Rows
    without a doc_id stand behind all others.
    """
    rows = (documents.groupBy("doc_id", _node(F.col("text")).alias("node"))
            .agg(F.count("*").alias("copies")))
    rows = T.stored(rows, "document_texts")
    classes = near_duplicate_texts(documents)
    of = F.coalesce("component", "node")
    placed = rows.join(classes, "node", "left").select("doc_id", "node", "copies",
                                                       of.alias("class"))
    first = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "node")
    heads = (placed.where(F.col("class").isNotNull()).groupBy("class")
             .agg(F.min(first).alias("head")))
    alone = F.col("class").isNull()
    return placed.join(heads, "class", "left").select(
        "doc_id", "node", "copies",
        F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("group_id"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("head.doc_id"))
                  & (F.col("node") == F.col("head.node")))).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, columns unchanged; null texts all stay."""
    kept = T.stored(near_duplicate_groups(documents).where("kept and node is not null")
                    .select(F.col("doc_id").alias("_id"), "node", "copies"), "kept_documents")
    # The document travels as one column, so that its columns may have any names.
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id"), _node(F.col("text")).alias("_node"))
    number = kept.count()

    def matching(keys: DataFrame) -> DataFrame:
        keys = T.bounded_broadcast(keys, number, MOST_BROADCAST)
        return rows.join(keys, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_node") == F.col("node")))

    parts = [rows.where("_node is null"), matching(kept.where("copies = 1"))]
    repeated = kept.where("copies > 1")
    if not repeated.isEmpty():
        parts.append(matching(repeated).dropDuplicates(["_id", "node"]))
    return reduce(DataFrame.unionByName, [part.select("row") for part in parts]).select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it is the one to keep."""
    groups = near_duplicate_groups(T.read(spark, folder, "documents"))
    return groups.select("doc_id", "group_id", "kept",
                         F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")) \
        .select("doc_id", "group_id", (F.col("kept") & (F.col("copy") == 1)).alias("kept"))
