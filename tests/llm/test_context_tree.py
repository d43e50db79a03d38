"""Context-tree weighting against its definition, written out in plain Python for small invented texts."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from offerlens.llm import context_tree

DOCS = "doc_id bigint, text string, learn boolean, row string, score string"


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _decisions(text):
    data = b"\n" * 5 + " ".join(_tokens(text)).encode() + b"\n"
    for i in range(5, len(data)):
        for step in range(8):
            yield data[i - 5:i], 1 << step | data[i] >> 8 - step, data[i] >> 7 - step & 1


def _expected(docs):
    seen, longer = defaultdict(lambda: [0, 0]), defaultdict(set)
    for text, learn in docs:
        for context, node, bit in _decisions(text) if learn else ():
            for depth in range(6):
                seen[context[5 - depth:], node][bit] += 1
                if depth:
                    longer[context[6 - depth:], node].add(context[5 - depth:])

    def alone(context, node):
        n = seen.get((context, node), (0, 0))
        return (math.lgamma(n[0] + .5) + math.lgamma(n[1] + .5) - math.lgamma(sum(n) + 1) - math.log(math.pi))

    @cache
    def whole(context, node):
        if len(context) == 5:
            return alone(context, node)
        return np.logaddexp(alone(context, node), sum(whole(c, node) for c in longer[context, node])) - math.log(2)

    def one(context, node, depth=0, above=.5):
        here = context[5 - depth:]
        n = seen.get((here, node), (0, 0))
        estimate = (n[1] + .5) / (sum(n) + 1) if sum(n) else above
        if depth == 5:
            return estimate
        weight = math.exp(alone(here, node) - whole(here, node)) / 2
        return weight * estimate + (1 - weight) * one(context, node, depth + 1, estimate)

    learned = Counter(t for text, learn in docs if learn for t in [*_tokens(text), ""])
    size = learned.total() + len(learned) + 1
    for text, _ in docs:
        tokens = [*_tokens(text), ""]
        ones = [(one(context, node), bit) for context, node, bit in _decisions(text)]
        yield (len(tokens), sum(t in learned for t in tokens), learned.total(),
               sum(math.log10((learned[t] + 1) / size) for t in tokens),
               sum(math.log10(p if bit else 1 - p) for p, bit in ones))


def _docs():
    rng = np.random.default_rng(5)
    parts = ["the", "ing", "Er", "é", "on", "th"]
    texts = ["".join(parts[k] + " " * int(k % 3 == 0) for k in rng.integers(0, 6, 40)) for _ in range(12)]
    return [(t, i % 3 != 0) for i, t in enumerate(texts)] + [
        (None, True), ("", False), (" \t\n ", True), ("zz 中文", False), (texts[1], True), ("the " * 3000, False)]


@pytest.mark.parametrize("most_common", [40, 1_000_000])
def test_scores_follow_the_definition(spark, monkeypatch, most_common):
    monkeypatch.setattr(context_tree, "MOST_COMMON", most_common)
    monkeypatch.setattr(context_tree, "GROUP_EVENTS", 100)
    docs = _docs()
    table = spark.createDataFrame([(i, t, k, "x", "y") for i, (t, k) in enumerate(docs)], DOCS)
    found = context_tree.scored(table, table["learn"]).orderBy("doc_id").collect()
    for row, (tokens, known, total, base, score), (_, learn) in zip(found, _expected(docs), docs, strict=True):
        assert (row.learned, row.n_tokens, row.n_known, row.train_tokens) == (learn, tokens, known, total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert math.isclose(row.score, score, rel_tol=1e-6)


def test_empty_table_and_nothing_learned(spark):
    assert context_tree.scored(spark.createDataFrame([], DOCS), context_tree.F.col("learn")).count() == 0
    table = spark.createDataFrame([(1, "ab", None, "x", "y")], DOCS)
    row = context_tree.scored(table, table["learn"]).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (2, 0, 0)
    assert math.isclose(row.score, 24 * math.log10(0.5))


def test_log_gamma():
    x = np.array([0.5, 1.0, 1.5, 3.0, 7.9, 20.0, 1e6])
    assert np.allclose(context_tree.log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-9, atol=1e-9)
