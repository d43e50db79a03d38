"""Near-duplicate vectors by an inverted index with product-quantised residuals.

Every vector lies in the list of its nearest coarse centroid; its offset from the
centroid is stored as one code per subspace, with the exact error that the codes
leave. A query goes to every list whose cell can hold a vector close enough, which
plane geometry decides. There, distances come from a lookup table over the codes.
A vector is dropped only if its distance less its error is above the limit, so no
link is lost. What remains is compared by exact cosine.

Equal vectors are searched once. The vectors of a list are packed into blocks of
bounded size, one row each, and blocks are paired where they lie, without a shuffle:
the work grows with the pairs of blocks in reach of each other, the space it takes
does not. A task returns counts and a spanning forest, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import text as T
from offerlens.llm.components import components

COSINE = 0.95
#: Vectors that the centroids and codebooks are fitted on, at most.
SAMPLE = 10_000
MOST_LISTS, CODES, SUBSPACES = 1024, 32, 8
BLOCK = 2_000
RADIUS = (2 - 2 * COSINE) ** 0.5 + 1e-6
#: What a block holds of its vectors, each as the bytes of an array.
PACKED = ["ids", "copies", "codes", "error", "vectors"]
#: Candidates that are compared exactly, and links that are kept, at a time.
PIECE, MOST_LINKS = 1 << 16, 1 << 20


def _distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of each row to each centre."""
    return np.maximum((x ** 2).sum(1)[:, None] - 2 * x @ centers.T + (centers ** 2).sum(1), 0)


def _kmeans(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    rng = np.random.default_rng(3)
    centers = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        nearest = _distances(x, centers).argmin(1)
        count = np.bincount(nearest, minlength=len(centers))
        total = np.zeros_like(centers)
        np.add.at(total, nearest, x)
        centers[count > 0] = total[count > 0] / count[count > 0, None]
    return centers


class Index:
    """Coarse centroids and one codebook of residuals for each subspace."""

    def __init__(self, sample: np.ndarray) -> None:
        self.centers = _kmeans(sample, min(MOST_LISTS, max(1, int(len(sample) ** 0.5))))
        self.gaps = np.sqrt(_distances(self.centers, self.centers))
        rest = sample - self.centers[_distances(sample, self.centers).argmin(1)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [_kmeans(rest[:, p], CODES) for p in self.parts]

    def nearest(self, x: np.ndarray) -> np.ndarray:
        """The list of each vector."""
        return _distances(x, self.centers).argmin(1)

    def encode(self, x: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """The codes of unit vectors of the list ``own``, and the error that the codes leave."""
        rest = x - self.centers[own]
        codes = np.stack([_distances(rest[:, p], b).argmin(1) for p, b in zip(self.parts, self.books)], 1)
        told = np.concatenate([b[codes[:, i]] for i, b in enumerate(self.books)], 1)
        return codes, np.sqrt(((rest - told) ** 2).sum(1))

    def reaches(self, x: np.ndarray, own: int, others: np.ndarray) -> np.ndarray:
        """Whether the cell of each list ``others`` can hold a vector close enough to each of ``x``, of list ``own``."""
        further = _distances(x, self.centers[others]) - _distances(x, self.centers[[own]])
        return further <= 2 * RADIUS * self.gaps[own, others] + 1e-9

    def lookup(self, queries: np.ndarray, center: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances of the coded vectors of one list (rows) to queries, from tables."""
        rest, out = queries - self.centers[center], np.zeros((len(codes), len(queries)))
        for i, (part, book) in enumerate(zip(self.parts, self.books)):
            out += _distances(book, rest[:, part])[codes[:, i]]
        return out


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x ** 2).sum(1, keepdims=True))


def _forest(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links that connect the same nodes as the links (a, b), at most one for each node."""
    nodes, at = np.unique(np.r_[a, b], return_inverse=True)
    a, b, label = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        after = after[after]
        if (after == label).all():
            return pd.DataFrame({"a": nodes, "b": nodes[label], "links": 0})
        label = after


def _pack(index: Index):
    """Packs vectors of one list into blocks, each with the lists that any of its vectors must search."""
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own, blocks = int(key[0]), []
        for at in range(0, len(rows), BLOCK):
            part = rows.iloc[at:at + BLOCK]
            x = _unit(np.stack(part["embedding"]))
            codes, error = index.encode(x, own)
            reached = index.reaches(x, own, np.arange(len(index.centers))).any(0)
            blocks.append((own, np.flatnonzero(reached).astype(np.int32), part["id"].to_numpy("int64").tobytes(),
                           part["copies"].to_numpy("int64").tobytes(), codes.astype(np.uint8).tobytes(),
                           error.tobytes(), np.stack(part["embedding"]).tobytes()))
        return pd.DataFrame(blocks, columns=["list", "probes", *PACKED])
    return pack


def _close_pairs(index: Index, x: np.ndarray, own: int, y: np.ndarray, other: int, codes: np.ndarray,
                 error: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``x`` and ``y``, blocks of the lists ``own`` and ``other``, of the vectors close enough."""
    queries = np.flatnonzero(index.reaches(x, own, np.array([other]))[:, 0])
    members = np.flatnonzero(index.reaches(y, other, np.array([own]))[:, 0])
    codes, error = codes[members], error[members]
    for at in range(0, len(queries), 256):
        part = queries[at:at + 256]
        j, i = np.nonzero(index.lookup(x[part], other, codes) <= (error[:, None] + RADIUS) ** 2)
        i, j = part[i], members[j]
        for piece in range(0, len(i), PIECE):
            a, b = i[piece:piece + PIECE], j[piece:piece + PIECE]
            close = np.einsum("ij,ij->i", x[a], y[b]) >= COSINE
            yield a[close], b[close]


def _merged(found: list[pd.DataFrame]) -> list[pd.DataFrame]:
    """The same counts and connections in at most two rows for each vector."""
    rows = pd.concat(found)
    counts = rows[rows["links"] > 0].groupby("a", as_index=False)["links"].sum()
    edges = rows[rows["links"] == 0]
    return [counts.assign(b=counts["a"])[["a", "b", "links"]], _forest(edges["a"].to_numpy(), edges["b"].to_numpy())]


def _search(index: Index, kind: str):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, others = np.frombuffer(row.ids, "int64"), np.frombuffer(row.other_ids, "int64")
                copies, other_copies = np.frombuffer(row.copies, "int64"), np.frombuffer(row.other_copies, "int64")
                x = _unit(np.frombuffer(row.vectors, kind).reshape(len(ids), -1))
                y = _unit(np.frombuffer(row.other_vectors, kind).reshape(len(others), -1))
                codes = np.frombuffer(row.other_codes, "uint8").reshape(len(others), -1)
                counts, other_counts = np.zeros(len(ids), "int64"), np.zeros(len(others), "int64")
                for i, j in _close_pairs(index, x, row.list, y, row.other_list, codes,
                                         np.frombuffer(row.other_error, "float64")):
                    apart = ids[i] != others[j]
                    i, j = i[apart], j[apart]
                    if len(i):
                        counts += np.bincount(i, other_copies[j], len(ids)).astype("int64")
                        if row.block != row.other_block:
                            other_counts += np.bincount(j, copies[i], len(others)).astype("int64")
                        found.append(_forest(ids[i], others[j]))
                        n += len(found[-1])
                for nodes, links in (ids, counts), (others, other_counts):
                    if links.any():
                        some = links > 0
                        found.append(pd.DataFrame({"a": nodes[some], "b": nodes[some], "links": links[some]}))
                        n += len(found[-1])
                if n > MOST_LINKS:
                    found, n = _merged(found), 0
        if found:
            yield from _merged(found)
    return search


def vector_links(vectors: DataFrame) -> DataFrame:
    """Link vectors of cosine similarity 0.95 or more.

    Returns ``vec_id``, ``n_links`` (the other vectors linked to it), ``component_id``
    (the smallest vec_id in reach) and ``kept``, true for that one. Vectors that are
    null, empty, zero, not finite or have a null component link with nothing.
    Vectors of different lengths have no cosine, so each length is searched by
    itself. Equal vectors link with each other. Repeated rows stay.
    """
    v = F.col("embedding")
    good = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(v, lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "embedding", F.xxhash64(v).alias("_t1"), F.xxhash64(F.lit(1), v).alias("_t2"),
                          F.when(good, F.size(v)).alias("_length"))
    keys = T.stored(rows.drop("embedding"), "vector_keys")
    found = keys.where("_length is null").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                 F.col("vec_id").alias("component_id"))
    for length in sorted(r[0] for r in keys.where("_length is not null").select("_length").distinct().collect()):
        same = F.col("_length") == length
        found = found.unionByName(_linked(rows.where(same), keys.where(same)))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _linked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Links among vectors of one length; ``keys`` are the ``rows`` without their vectors."""
    distinct = ["_t1", "_t2"]
    of_each = [F.min("vec_id").alias("id"), F.count("*").alias("copies")]
    texts = keys.groupBy(*distinct).agg(*of_each)
    picked = texts.select(F.col("id").alias("vec_id")).orderBy(F.xxhash64("vec_id")).limit(SAMPLE)
    sample = (rows.join(F.broadcast(picked), "vec_id", "left_semi").dropDuplicates(distinct)
              .orderBy(F.xxhash64("vec_id")).select("embedding").toPandas())
    sample = _unit(np.stack(sample["embedding"]))
    index = Index(sample)
    share = np.bincount(index.nearest(sample), minlength=len(index.centers)) / len(sample)
    parts = np.ceil(share * texts.count() / BLOCK).clip(1).astype("int64")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = index.nearest(_unit(np.stack(batch["embedding"])))
                yield batch.assign(list=own, part=batch["_t1"].to_numpy() % parts[own])

    vector = rows.schema["embedding"].dataType
    placed = rows.groupBy(*distinct).agg(*of_each, F.first("embedding").alias("embedding")).drop("_t2").mapInPandas(
        place, f"_t1 bigint, id bigint, copies bigint, embedding {vector.simpleString()}, list int, part bigint")
    blocks = T.stored(placed.drop("_t1").groupBy("list", "part").applyInPandas(
        _pack(index), "list int, probes array<int>, " + ", ".join(f"{c} binary" for c in PACKED))
        .withColumn("block", F.monotonically_increasing_id()), "vector_blocks")
    others = blocks.select(*[F.col(c).alias(f"other_{c}") for c in ("block", "list", *PACKED)])
    pairs = blocks.join(others.hint("shuffle_replicate_nl"), (F.col("block") <= F.col("other_block"))
                        & F.array_contains("probes", F.col("other_list"))).drop("probes", "codes", "error")
    kind = "float32" if vector.elementType.simpleString() == "float" else "float64"
    found = T.stored(pairs.mapInPandas(_search(index, kind), "a bigint, b bigint, links bigint"), "found_links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("_links"))
    groups = components(found.select("a", "b")).withColumnRenamed("node", "id")
    linked = texts.join(counts, "id", "left").join(groups, "id", "left")
    return keys.select("vec_id", *distinct).join(linked, distinct).select(
        "vec_id", (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return vector_links(T.read(spark, folder, "embeddings"))
