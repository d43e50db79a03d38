"""Shards of near-equal size by best-fit-decreasing bin packing.

Documents with equal texts form a group that is never split. Groups enter bins
from the largest down, each into the bin with the least room that still holds it,
found in a balanced tree of the remaining capacities.

Packing runs twice. Every task packs its groups into bundles, a small fraction of
a shard each. Those bundles, whose number does not grow with the corpus, are then
packed into the shards, at the smallest capacity at which the given number of
shards is enough.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import text as T
from offerlens.llm.running_totals import shuffled, with_starts

SHARDS = 40
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
BUNDLES_PER_SHARD = 256


class Capacities:
    """Bins by remaining capacity, in a two-level tree whose leaves are split when they fill up."""

    LEAF = 256

    def __init__(self) -> None:
        self._leaves: list[list[tuple[int, int]]] = [[]]
        self._lows: list[tuple[int, int]] = [(-1, -1)]

    def add(self, room: int, number: int) -> None:
        at = bisect_left(self._lows, (room, number + 1)) - 1
        leaf = self._leaves[at]
        insort(leaf, (room, number))
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            self._leaves[at:at + 1] = [leaf[:half], leaf[half:]]
            self._lows.insert(at + 1, leaf[half])

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        at = bisect_left(self._lows, (size, 0)) - 1
        while at < len(self._leaves):
            leaf = self._leaves[at]
            i = bisect_left(leaf, (size, -1))
            if i < len(leaf):
                found = leaf.pop(i)
                if not leaf and at:
                    del self._leaves[at], self._lows[at]
                return found
            at += 1
        return None


class Packer:
    """Best fit: puts each size into the fullest bin that has room, or into a new bin.

    A size above the capacity gets a bin of its own.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.bins, self._open = capacity, 0, Capacities()

    def put(self, size: int) -> int:
        found = self._open.take(size)
        if found is None:
            found = (max(self.capacity, size), self.bins)
            self.bins += 1
        if found[0] > size:
            self._open.add(found[0] - size, found[1])
        return found[1]


def pack(sizes: Iterable[int], capacity: int) -> tuple[list[int], int]:
    """The bin of each of the descending ``sizes``, and the number of bins."""
    packer = Packer(capacity)
    return [packer.put(s) for s in sizes], packer.bins


def pack_into(sizes: list[int], bins: int) -> list[int]:
    """The bin of each of the descending ``sizes``, at the least capacity that ``bins`` bins allow.

    A size above an even share of what is left has a bin to itself, so that the
    other bins need not match it.
    """
    alone, rest = 0, sum(sizes)
    while alone < min(len(sizes), bins - 1) and sizes[alone] * (bins - alone) > rest:
        rest -= sizes[alone]
        alone += 1
    if alone:
        return [*range(alone), *(alone + b for b in pack_into(sizes[alone:], bins - alone))]
    low = max([1, -(-rest // bins), *sizes[:1]])
    high = 2 * low
    best = pack(sizes, high)[0]
    while high - low > low // 5000:
        middle = (low + high) // 2
        found, used = pack(sizes, middle)
        if used <= bins:
            best, high = found, middle
        else:
            low = middle + 1
    return best


def shard_of_texts(rows: DataFrame, shards: int) -> DataFrame:
    """The shard of each distinct text in ``rows`` (_t1, _t2, size): (_t1, _t2, shard)."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    room = max(1, total // (shards * BUNDLES_PER_SHARD))

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, task = Packer(room), TaskContext.get().partitionId()
        for batch in batches:
            number = [packer.put(s) for s in batch["size"].tolist()]
            yield batch.assign(task=task, number=number)

    groups = rows.groupBy("_t1", "_t2").agg(F.sum("size").alias("size")).sortWithinPartitions(
        F.desc("size"), "_t1", "_t2")
    packed = T.stored(groups.mapInPandas(
        bundle, "_t1 bigint, _t2 bigint, size bigint, task int, number int"), "bundles")
    bundles = packed.groupBy("task", "number").agg(F.sum("size").alias("size")).toPandas() \
        .sort_values(["size", "task", "number"], ascending=[False, True, True])
    bundles["shard"] = pack_into(bundles["size"].tolist(), shards)
    placed = rows.sparkSession.createDataFrame(
        bundles[["task", "number", "shard"]], "task int, number int, shard int") \
        if len(bundles) else rows.sparkSession.createDataFrame([], "task int, number int, shard int")
    return packed.join(F.broadcast(placed), ["task", "number"]).select("_t1", "_t2", "shard")


def _text_or_empty() -> list:
    return T.text_key(F.coalesce("text", F.lit("")))


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every document in one of ``shards`` shards of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard`` and ``slot``, a gapless shuffled position within the shard. Equal
    texts share a shard, even if they are larger than an even share. A null text
    counts as empty. The driver holds a few hundred bundles per shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = T.stored(documents.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), *_text_or_empty()), "document_bytes")
    placed = T.stored(rows.join(shard_of_texts(rows, shards), ["_t1", "_t2"]), "placed")
    return with_starts(placed, "shard", shuffled("doc_id", "_t1"), F.lit(1)).select(
        "doc_id", "size", "text_crc32", "shard", F.col("start").alias("slot"))


def with_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with a column ``shard``; a column of that name is replaced.

    Null and empty texts are one group of equal texts. Without documents the result is empty.
    """
    keyed = documents.drop("shard").select(F.struct("*").alias("row"), "text", *_text_or_empty())
    size = F.octet_length(F.coalesce("text", F.lit(""))) + RECORD_BYTES
    rows = T.stored(keyed.select("_t1", "_t2", size.cast("long").alias("size")), "document_bytes")
    return keyed.join(shard_of_texts(rows, shards), ["_t1", "_t2"]).select("row.*", "shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, shards being equal in bytes."""
    placed = shard_documents(T.read(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
