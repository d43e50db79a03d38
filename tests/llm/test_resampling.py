"""Importance resampling against plain Python, on small invented tables."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from offerlens.llm import resampling

DOCS = "doc_id bigint, text string, weight string, _words string, rank int"


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10_000 for r in runs]


def _expected(docs, target):
    rows = [(i, *_features(t)) for i, t in docs]
    corpus, wanted = Counter(b for r in rows for b in r[2]), Counter(b for t in target for b in _features(t)[1])
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    scored = []
    for doc_id, words, buckets in rows:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in buckets)
        h = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        scored.append([doc_id, len(buckets), weight, score, None, words])
    best = sorted((r for r in scored if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for i, row in enumerate(best[:len(best) * 5 // 100]):
        row[4] = i + 1
    return sorted((tuple(r[:5]) for r in scored), key=str)


def _texts():
    rng = np.random.default_rng(3)
    docs = [(i, " ".join(f"W{w}" for w in rng.integers(0, 60, rng.integers(1, 60)))) for i in range(400)]
    target = [" ".join(f"w{w}" for w in rng.integers(0, 20, 80)) for _ in range(5)] + [None, ""]
    docs += [(1000, None), (1001, ""), (1002, "été 中文 a-b"), (None, target[0]), (1003, "w1 " * 30_000)]
    return docs + [(2000, target[1])] * 12, target


def test_draws_match_plain_python(spark):
    docs, target = _texts()
    found = resampling.resample(
        spark.createDataFrame([(i, t, "x", "y", 0) for i, t in docs], DOCS),
        spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, found.collect()), key=str) == _expected(docs, target)


def test_nothing_is_drawn_from_too_few(spark):
    none = spark.createDataFrame([], DOCS)
    few = spark.createDataFrame([(1, "word " * 30, "x", "y", 0)], DOCS)
    assert resampling.resample(none, few).count() == 0
    assert [tuple(r) for r in resampling.resample(few, none).select("doc_id", "rank").collect()] == [(1, None)]


def test_selection_finds_every_rank(spark):
    values = [3, 1, None, 1, 7, 7, 7, 2, None, 9] * 30
    rows = spark.createDataFrame([(v,) for v in values], "v int").select(F.struct("v").alias("_key"))
    order = sorted(values, key=lambda v: (v is not None, v or 0))
    for k in (1, 60, 61, 200, 300):
        assert resampling.kth_key(rows, k).v == order[k - 1]
