"""Benchmark decontamination by winnowing.

A passage counts as shared when ``window`` consecutive words of a benchmark item
stand in a document. The fingerprint of a run of ``window`` words is the smallest
hash of its word 5-grams. Neighbouring runs mostly share that 5-gram, so a document
keeps it once for each place where it stands. Equal runs have equal fingerprints:
whatever passage is shared, a kept fingerprint leads to it. Where a fingerprint of
the benchmark is met, the hit is extended to the full runs around it, and these are
compared by a hash of all their words. Where hits overlap, each word counts once.

Everything runs as DataFrame operations; a document's fingerprints are made and
looked up within one stage, and only hits are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm import text as T

WINDOW = 10
GRAM = 5
#: Benchmark fingerprints are broadcast up to this many rows, about 200 MB; beyond, they are joined by a shuffle.
MOST_BROADCAST = 4_000_000
#: Fingerprints that stand for a document's own row, and for a 5-gram kept before. A run that
#: happens to have one of them is told apart by its full hash.
_ROW, _KEPT = 0, -1


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _gram(hashes: Column, start: Column, length: int) -> Column:
    """A hash of ``length`` words: the exclusive or of their uniform hashes, each shifted by its place."""
    word = [F.coalesce(F.get(hashes, start + t), _long(0)) for t in range(length)]
    return reduce(Column.bitwiseXOR, [F.shiftleft(w, t) if t else w for t, w in enumerate(word)])


def _grams(hashes: Column, start: Column, length: int) -> list[Column]:
    """The hashes of all 5-grams in the run of ``length`` words, or of the whole run if it is shorter."""
    k = min(GRAM, length)
    return [_gram(hashes, start + j, k) for j in range(length - k + 1)]


def _least(columns: list[Column]) -> Column:
    return F.least(*columns) if len(columns) > 1 else columns[0]


def _run(hashes: Column, start: Column, length: int) -> Column:
    """A hash of all words of a run and their number."""
    return F.xxhash64(F.lit(length), *[F.coalesce(F.get(hashes, start + j), _long(0)) for j in range(length)])


def _fingerprints(df: DataFrame, keys: list[str], lengths: list[int]) -> DataFrame:
    """The fingerprints of the word hashes ``_h``, for runs of each given length.

    ``start`` is the first run that has the fingerprint at this place, and ``near``
    the words of all runs that may. Each row of ``df`` also yields one of length 0.
    """
    start, h = F.col("start"), F.col("_h")
    last = F.greatest(F.size(h) - min(lengths), F.lit(-1))
    columns, found = [], []
    for n in lengths:
        *shared, right = _grams(h, start, n)
        columns.append(right.alias(f"_right{n}"))
        fresh, smallest = F.lit(True), F.col(f"_right{n}")
        if shared:
            # The smallest 5-gram, the last one of equals, is another than in the run before if that one
            # has left or a new one is as small.
            columns += [_least(shared).alias(f"_shared{n}"), _gram(h, start - 1, GRAM).alias(f"_left{n}")]
            both = F.col(f"_shared{n}")
            fresh = (start == 0) | (F.col(f"_left{n}") < both) | (smallest <= both)
            smallest = F.least(both, smallest)
        own = F.when(start < 0, _long(_ROW if n == lengths[0] else _KEPT))
        found.append(F.struct(F.when(start < 0, 0).otherwise(n).alias("length"),
                              own.when(fresh, smallest).otherwise(_long(_KEPT)).alias("fingerprint")))
    rows = df.select(*keys, "_h", F.explode(F.sequence(F.lit(-1), last)).alias("start")).select(
        *keys, "_h", "start", *columns)
    rows = rows.select(*keys, "_h", "start", (found[0] if len(found) == 1 else F.explode(F.array(*found))).alias("r"))
    return rows.select(*keys, "start", "r.length", "r.fingerprint", F.slice(
        h, F.greatest(start, F.lit(0)) + 1, 2 * F.col("r.length")).alias("near"))


def benchmark_runs(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The word runs to look for, by item: (item_id, length, fingerprint, run).

    An item with fewer words than ``window`` is one run of all its words. Items
    without words, or with a null text, have none.
    """
    items = benchmark.select("item_id", T.word_hashes(F.col("text")).alias("_h"))
    n = F.size("_h")
    length = F.least(n, F.lit(window))
    lengths = range(1, window + 1)
    found = items.where(n > 0).select(
        "item_id", "_h", length.alias("_n"),
        F.explode(F.sequence(F.lit(0), n - length)).alias("start"))
    h, start = F.col("_h"), F.col("start")
    of_length = lambda value: F.coalesce(*[F.when(F.col("_n") == k, value(k)) for k in lengths])
    return found.select("item_id", F.col("_n").alias("length"),
                        of_length(lambda k: _least(_grams(h, start, k))).alias("fingerprint"),
                        of_length(lambda k: _run(h, start, k)).alias("run")).distinct()


def shared_runs(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Where the given benchmark runs stand in the documents.

    Rows of (doc_id, text, start, run), of which some may come twice, and for every
    document one more row of length 0 with its number of words. ``_t`` is a hash of
    the text, so that rows which share an id but not a text stay apart.
    """
    lengths = sorted(r.length for r in runs.select("length").distinct().collect()) or [WINDOW]
    hashes = documents.select("doc_id", F.xxhash64("text").alias("_t"),
                              T.word_hashes(F.col("text")).alias("_h")) \
        .withColumn("n_words", F.size("_h"))
    own = documents.sparkSession.range(1).select(_long(_ROW).alias("value"))
    wanted = lambda column: T.bounded_broadcast(
        runs.select(F.col(column).alias("value")).distinct().unionByName(own).withColumnRenamed("value", column),
        rows, MOST_BROADCAST)
    rows = runs.count()
    met = _fingerprints(hashes, ["doc_id", "_t", "n_words"], lengths).join(
        wanted("fingerprint"), "fingerprint", "left_semi")
    length, near, at = F.col("length"), F.col("near"), F.col("at")
    last = F.when(length == 0, 0).otherwise(F.least(
        F.greatest(length - GRAM, F.lit(0)), F.size(near) - length))
    full = F.coalesce(F.when(length == 0, _long(_ROW)), *[F.when(length == n, _run(near, at, n)) for n in lengths])
    return (met.select("*", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
            .select("doc_id", "_t", "n_words", (F.col("start") + at).alias("start"), "length", full.alias("run"))
            .join(wanted("run"), "run", "left_semi")
            .select("doc_id", "_t", "n_words", "start", "length", "run"))


def _same(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on (doc_id, _t), where two missing ids are equal."""
    other = right.withColumnsRenamed({"doc_id": "_i", "_t": "_u"})
    on = left["doc_id"].eqNullSafe(other["_i"]) & (left["_t"] == other["_u"])
    return left.join(other, on, how).drop("_i", "_u")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document stands in the benchmark.

    Returns per document: ``n_words``; ``n_hit``, the words inside any shared run;
    ``n_items``, the items with a shared run, and ``items``, their ids as sorted
    text; ``contaminated``. A null or empty text has no words and no hits.
    Repeated documents each get their own row. Items without an id count as hits
    but cannot be listed. Only ``doc_id``, ``text`` and ``item_id`` are read, so
    further columns do no harm.
    """
    runs = T.stored(benchmark_runs(benchmark, window), "benchmark_runs")
    rows = T.stored(shared_runs(documents, runs), "shared_runs")
    key, hits = ["doc_id", "_t"], rows.where(F.col("length") > 0)
    end = F.col("start") + F.col("length")
    before = F.max(end).over(Window.partitionBy(*key).orderBy("start", "length")
                             .rowsBetween(Window.unboundedPreceding, -1))
    covered = (hits.withColumn("_new", F.greatest(
        F.lit(0), end - F.greatest(F.col("start"), F.coalesce(before, F.lit(0)))))
        .groupBy(*key).agg(F.sum("_new").alias("n_hit")))
    owners = runs.select("run", F.col("item_id").cast("string").alias("item_id")).distinct()
    named = (hits.select(*key, "run").distinct()
             .join(T.bounded_broadcast(owners, owners.count(), MOST_BROADCAST), "run")
             .groupBy(*key).agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    every = rows.where(F.col("length") == 0).select(*key, "n_words")
    found = _same(every, _same(covered, named, "left"), "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"), items.alias("items"),
                        F.col("n_hit").isNotNull().alias("contaminated"))


def clean_documents(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no run of ``window`` words with the benchmark, columns unchanged."""
    runs = T.stored(benchmark_runs(benchmark, window), "benchmark_runs")
    hits = T.stored(shared_runs(documents, runs).where(F.col("length") > 0)
                    .select(F.col("doc_id").alias("_i"), F.col("_t").alias("_u")).distinct(),
                    "contaminated")
    return documents.join(hits, documents["doc_id"].eqNullSafe(hits["_i"])
                          & (F.xxhash64(documents["text"]) == hits["_u"]), "left_anti")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document by the benchmark, the item list as a SHA-256 digest."""
    found = contamination(T.read(spark, folder, "documents"), T.read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        "contaminated")
