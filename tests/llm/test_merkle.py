"""Merkle proofs against a plain tree built in Python, on small invented tables."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from offerlens.llm import merkle, positions

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, shown string, path string"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(nodes):
    """The root of the nodes and, for each, the siblings on both sides from below upwards."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run, digit = nodes[k - k % 3:k - k % 3 + 3], k % 3
            paths[i].append(("".join(run[:digit]), "".join(run[digit + 1:])))
            at[i] = k // 3
        nodes = [_hash(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def _expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0], _leaf(row[:5]), row))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(by_source[s], key=lambda r: (r[0], r[1] or 0, r[2])) for s in names]
    trees = [_tree([r[2] for r in g]) for g in groups]
    root, upper = _tree([t[0] for t in trees])
    for group, (subroot, paths), above in zip(groups, trees, upper):
        for (_, doc_id, leaf, row), path in zip(group, paths):
            steps, folded = path + above, _leaf([*row[:4], row[5]])
            for left, right in steps:
                folded = _hash(left, folded, right)
            yield (doc_id, leaf, subroot, root, _hash(*[a + b for a, b in steps]), folded, folded == root)


def _rows():
    rows = [(i, "big", "en", i, f"text {i}\nmore", f"text {i}\nmore" if i % 3 else "changed", "x")
            for i in range(800)]
    rows += [(i, f"s{i % 3}", None, None, "é" * i, "é" * i, "x") for i in range(900, 911)]
    return rows + [(1000, None, "en", 1, None, None, "x"), (1001, "", None, 2, "", None, "x"),
                   (1002, "é", "en", 3, "same", "same", "x"), (1002, "é", "en", 3, "same", "same", "x"),
                   (None, "big", None, None, "no id", "no id", "x"), (5, "big", "en", 5, "again", "again", "x"),
                   (2000, "long", "en", 3, "word " * 50_000, "word " * 50_000, "x")]


def test_proofs_match_a_plain_tree(spark):
    found = merkle.proofs(spark.createDataFrame(_rows(), DOCS), "shown").collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1:])
    assert sorted(map(tuple, found), key=key) == sorted(_expected(_rows()), key=key)


@pytest.mark.parametrize("rows", [[], _rows()[:1]])
def test_proofs_of_no_and_one_document(spark, rows):
    found = merkle.proofs(spark.createDataFrame(rows, DOCS)).collect()
    assert [(r.leaf, r.root, r.verified) for r in found] == [(_leaf(r[:5]),) * 2 + (True,) for r in rows]


def test_positions_are_gapless_in_every_group(spark):
    df = spark.range(5000).select(F.when(F.col("id") % 7 != 0, F.col("id") % 2).alias("g"),
                                  (F.col("id") * 31 % 1000).alias("v"))
    found = positions.with_positions(df, ["g"], ["v"]).collect()
    for g in (None, 0, 1):
        mine = sorted((r.position, r.v, r.total) for r in found if r.g == g)
        assert [p for p, _, _ in mine] == list(range(len(mine)))
        assert [v for _, v, _ in mine] == sorted(v for _, v, _ in mine)
        assert {t for _, _, t in mine} == {len(mine)}
