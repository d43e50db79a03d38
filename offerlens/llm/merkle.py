"""Merkle manifest of a document table, and proofs that a document belongs to it.

Every document is a leaf, named by the digest of its fields. Three neighbours at a
time become a node, named by the digest of its children's names, until one node is
left for each source; the sources' nodes become the root of the data set likewise.

The tree is cut into segments of a few levels. A segment stores its nodes as records
from a digest to the digests of its children, and its topmost digest is a leaf of the
segment above. To prove a leaf, a request descends from the root: the digits of its
rank choose a child at each node, and the children not chosen are collected. Read
upwards, these siblings lead from the leaf back to the root. Requests travel through
the upper segments together, one for each lower segment, and part only in the last.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm import text as T
from offerlens.llm.positions import with_positions

#: Children of a node.
WIDTH = 3
#: Levels of the tree in a segment, which therefore has 729 leaves at most.
LEVELS = 6
_STEP = "struct<left:string,right:string>"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(fields: list[Column]) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its value, or ``-`` for null."""
    parts = []
    for field in fields:
        value = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
                                F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _digest(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def seal(digests: list[str], levels: int) -> tuple[str, dict[str, list[str]]]:
    """Hash ``levels`` levels over the digests: the topmost digest, and every node's children."""
    records = {}
    for _ in range(levels):
        runs = [digests[i:i + WIDTH] for i in range(0, len(digests), WIDTH)]
        digests = [_digest(run) for run in runs]
        records.update(zip(digests, runs))
    return digests[0], records


def path_to(rank: int, top: str, records: dict[str, list[str]], levels: int) -> list[tuple[str, str]]:
    """The siblings left and right of the path from leaf ``rank`` up to ``top``, the lowest first."""
    node, path = top, []
    for level in reversed(range(levels)):
        children, digit = records[node], rank // WIDTH ** level % WIDTH
        path.append(("".join(children[:digit]), "".join(children[digit + 1:])))
        node = children[digit]
    return path[::-1]


def descend(top: str, records: dict[str, list[str]], leaves: int, levels: int) -> list:
    """The paths to all leaves of a segment."""
    return [path_to(rank, top, records, levels) for rank in range(leaves)]


def _segments(nodes: DataFrame) -> DataFrame:
    """Group the nodes (tree, position, total, digest, ...) of all trees into sealed segments."""
    carried = [c for c in nodes.columns if c not in ("tree", "total")]
    size = WIDTH ** LEVELS
    # As many levels as there are powers of the width below the number of nodes.
    levels = sum((F.col("total") > WIDTH ** i).cast("int") for i in range(LEVELS))
    members = nodes.groupBy("tree", F.floor(F.col("position") / size).alias("segment"), "total").agg(
        F.sort_array(F.collect_list(F.struct(*carried))).alias("members"))
    sealed = F.udf(seal, "struct<top:string,records:map<string,array<string>>>", useArrow=False)
    return T.stored(members.withColumn("levels", levels).withColumn(
        "sealed", sealed("members.digest", "levels")), "segments")


def _forest(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build the tree over each group of leaves: the segments from the lowest up, and (tree, digest)."""
    leaves = T.stored(leaves, "leaves")
    nodes, passes = leaves, []
    most = leaves.agg(F.max("total")).first()[0] or 0
    while True:
        passes.append(_segments(nodes))
        most = -(-most // WIDTH ** LEVELS)
        nodes = passes[-1].select(
            "tree", F.col("segment").alias("position"),
            F.ceil(F.col("total") / WIDTH ** LEVELS).alias("total"), F.col("sealed.top").alias("digest"))
        if most <= 1:
            return passes, nodes.select("tree", "digest")


def _paths(passes: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Descend from the ``roots`` (tree, path): every leaf with its siblings from there up to the end."""
    above = roots.select("tree", F.lit(0).cast("long").alias("segment"), "path")
    paths = F.udf(descend, f"array<array<{_STEP}>>", useArrow=False)
    for segments in reversed(passes):
        own = paths("sealed.top", "sealed.records", F.size("members"), "levels")
        leaves = (segments.join(above, ["tree", "segment"])
                  .select("tree", "path", F.explode(F.arrays_zip("members", own.alias("own"))).alias("leaf"))
                  .select("tree", "leaf.members.*", F.concat("leaf.own", "path").alias("path")))
        above = leaves.select("tree", F.col("position").alias("segment"), "path")
    return leaves


def proofs(documents: DataFrame, presented: str = "text") -> DataFrame:
    """Prove every document against the root, and check its text as it is ``presented`` in a column.

    Returns ``doc_id``, the digests ``leaf``, ``subroot`` (of its source) and ``root``,
    ``proof_sha256`` (the digest of all siblings from the leaf to the root),
    ``folded_root`` (what the presented text and those siblings lead to) and
    ``verified``, whether that is the root.

    Leaves are ordered by doc_id within a source, sources by their bytes, nulls first.
    Equal doc_ids are ordered by their digests; repeated rows are leaves of their own.
    Without documents there is no root and the result is empty.
    """
    shown = [F.col(presented) if f == "text" else F.col(f) for f in FIELDS]
    same = F.col(presented).eqNullSafe(F.col("text"))
    rows = (documents.withColumn("_leaf", leaf_digest([F.col(f) for f in FIELDS]))
            .select("doc_id", "source", F.col("_leaf").alias("digest"),
                    F.when(same, F.col("_leaf")).otherwise(leaf_digest(shown)).alias("shown")))
    rows = with_positions(T.stored(rows, "digests"), ["source"], ["doc_id", "digest"])
    sources = T.stored(with_positions(rows.select("source").distinct(), [], ["source"]).select(
        F.col("source").alias("_source"), F.col("position").alias("tree"), F.col("total").alias("sources")),
        "sources")
    leaves = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "tree", "position", "total", "digest", "doc_id", "shown")
    passes, subroots = _forest(leaves)
    subroots = T.stored(subroots, "subroots")
    top, root = _forest(subroots.join(sources, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"),
        F.col("sources").alias("total"), "digest"))
    ends = root.select("tree", F.expr(f"cast(array() as array<{_STEP}>)").alias("path"))
    upper = T.stored(_paths(top, ends).select(F.col("position").alias("tree"), "digest", "path")
                     .crossJoin(F.broadcast(root.select(F.col("digest").alias("root")))), "source_paths")
    found = _paths(passes, upper.select("tree", "path")).join(
        upper.select("tree", F.col("digest").alias("subroot"), "root"), "tree")
    folded = F.aggregate("path", F.col("shown"),
                         lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return found.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
