"""Text operators against plain Python on small, invented tables with odd rows."""

import importlib
import os
import re
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.llm import (components, decontamination, licenses, near_duplicates,
                           personal_data, sharding, token_counts, toxicity, vector_links, warc)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _t string"


def _sentence(seed, n, words=400):
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, words, n)]


def _documents(spark, texts, sources=None):
    rows = [(i, t, None, (sources or [None])[i % len(sources or [None])], None, "extra")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def _odd_texts():
    long = " ".join(_sentence(1, 30_000))
    base = _sentence(2, 200)
    near = base[:100] + ["changed"] + base[101:]
    return [None, "", "   ", "One", "one", " ".join(base), " ".join(near), " ".join(base), long,
            " ".join(_sentence(3, 120)), None, ""]


def test_components_match_union_find(spark):
    pairs = [(1, 2), (2, 3), (3, 4), (4, 5), (9, 8), (8, 7), (6, 6), (20, 10), (10, 30)]
    found = components.components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {
        1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 7: 7, 8: 7, 9: 7, 10: 10, 20: 10, 30: 10}


def test_contamination_matches_a_plain_search(spark):
    passage, short = _sentence(5, 25), "rare little phrase"
    texts = [*_odd_texts(), "X " + " ".join(passage[3:17]).upper() + " y", " ".join(passage[:9]),
             f"a {short} b. {short}!", " ".join(passage * 3)]
    items = [(1, " ".join(passage)), (2, short), (3, None), (4, ""), (1, " ".join(passage)),
             (10, " ".join(passage[5:]))]
    docs = _documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 12"))
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.contamination(docs, bench).collect()
    assert len(found) == len(texts) + 1
    words = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    for row in found:
        mine, hit, names = words(texts[row.doc_id]), set(), set()
        for item, text in items:
            w = words(text)
            n = min(10, len(w))
            runs = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
            for i in range(len(mine) - n + 1):
                if tuple(mine[i:i + n]) in runs:
                    hit |= set(range(i, i + n))
                    names.add(str(item))
        assert (row.n_words, row.n_hit, row.items) == (len(mine), len(hit), sorted(names))
    clean = decontamination.clean_documents(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in found if not r.contaminated}


def test_winnowing_finds_every_run_where_words_repeat(spark):
    # Made-up words of one letter, so that equal 5-grams follow each other closely.
    rng = np.random.default_rng(5)
    text = lambda n: " ".join(rng.choice(list("ab"), n))
    items = [text(n) for n in (10, 11, 14, 30)] + ["a " * 25]
    docs = [text(n) for n in rng.integers(1, 60, 60)] + ["a " * 40, "b a " * 30]
    found = decontamination.contamination(
        spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id int, text string")).collect()
    for r in found:
        words, hit, named = docs[r.doc_id].split(), set(), set()
        for i, item in enumerate(items):
            item = item.split()
            runs = {tuple(item[j:j + 10]) for j in range(len(item) - 9)}
            for j in range(len(words) - 9):
                if tuple(words[j:j + 10]) in runs:
                    hit |= set(range(j, j + 10))
                    named.add(str(i))
        assert (r.n_hit, r.items) == (len(hit), sorted(named))


def test_near_duplicates_keep_one_of_each_group(spark):
    docs = _documents(spark, _odd_texts())
    docs = docs.unionByName(docs.where("doc_id in (5, 9)"))
    groups = {r.doc_id: (r.group_id, r.kept) for r in
              near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups[6] == groups[7] == (5, False) and groups[5] == (5, True)
    assert groups[0] == (0, True) and groups[10] == (10, True)
    assert groups[11] == (1, False) and groups[2] == (2, True) and groups[8] == (8, True)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 5, 8, 9, 10]


def test_copies_meet_at_the_text_that_they_stem_from(spark):
    base, texts = _sentence(11, 200, 5000), []
    for i in range(200):
        copy = list(base)
        for at in np.random.default_rng(i).choice(39, 4, replace=False):
            copy[5 * at + 2] = f"edit{i}x{at}"
        texts.append(" ".join(copy))
    docs = _documents(spark, [*texts[:90], " ".join(base), *texts[90:], " ".join(_sentence(12, 200, 5000))])
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {i: 0 for i in range(201)} | {201: 201}


def test_blocks_join_what_central_texts_left_apart(spark, monkeypatch):
    """One bucket without central texts, in several blocks: chains of edits, with repeated shingles."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 40)
    rng = np.random.default_rng(5)
    texts = [[i % 90 for i in range(120)]]
    while len(texts) < 150:
        words = list(texts[rng.integers(max(0, len(texts) - 80), len(texts))])
        for at in rng.integers(0, len(words), rng.integers(1, 5)):
            words[at] = int(rng.integers(100, 10_000))
        texts.append(words)
    tables = [near_duplicates.shingle_weights(np.array(w), np.array([len(w)]))[1:] for w in texts]

    def groups_of(links):
        group = np.arange(len(texts))
        for i, j in links:
            group[group == max(group[i], group[j])] = min(group[i], group[j])
        return group.tolist()

    expected = groups_of((i, j) for i in range(len(texts)) for j in range(i)
                         if near_duplicates.jaccard(*tables[i], *tables[j]) >= 0.8)
    rows = spark.createDataFrame([(bytearray([i]), 1, w) for i, w in enumerate(texts)],
                                 "node binary, band long, words array<long>")
    links = near_duplicates.links_between_groups(
        rows.select("node", "band"), spark.createDataFrame([], "band long, other binary"),
        rows.select("node", "words"), spark.createDataFrame([], "node binary, component binary"))
    assert 5 < len(set(expected)) < 140
    assert groups_of((r.a[0], r.b[0]) for r in links.collect()) == expected


def test_sketches_estimate_probability_jaccard():
    rng = np.random.default_rng(4)
    a, b = np.arange(400, dtype=np.uint64), np.arange(100, 500, dtype=np.uint64)
    wa, wb = rng.integers(1, 5, 400), rng.integers(1, 5, 400)
    ids = near_duplicates._mix(np.r_[a, b] + np.uint64(1)) >> np.uint64(12)
    found = near_duplicates.sketch(np.repeat([0, 1], 400), ids, np.r_[wa, wb], 2, 4096)
    x, y = dict(zip(a.tolist(), wa)), dict(zip(b.tolist(), wb))
    exact = sum(1 / sum(max(x.get(e, 0) / x[d], y.get(e, 0) / y[d]) for e in {*x, *y})
                for d in x.keys() & y.keys())
    assert abs((found[0] == found[1]).mean() - exact) < 0.04
    order = lambda k, w: (k, np.array(w))
    assert near_duplicates.jaccard(*order(a, wa), *order(b, wb)) == pytest.approx(exact)


def test_packing_and_shards(spark):
    assert sharding.pack([7, 6, 3, 2, 2], 10) == ([0, 1, 0, 1, 1], 2)
    sizes = sorted(np.random.default_rng(1).integers(1, 1000, 3000).tolist(), reverse=True)
    found, bins = sharding.pack(sizes, 5000)
    assert np.bincount(found, sizes).max() <= 5000 and bins <= sum(sizes) / 5000 * 1.01 + 1
    room = []
    for size, at in zip(sizes, found):
        best = min((r, i) for i, r in [*enumerate(room), (len(room), 5000)] if r >= size)
        assert (room[at] if at < len(room) else 5000) == best[0]
        room += [5000] * (at == len(room))
        room[at] -= size
    texts = [*_odd_texts(), *[" ".join(_sentence(i % 300, 50)) for i in range(600)]]
    docs = _documents(spark, texts)
    rows = sharding.shard_documents(docs, 5).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shards[texts[r.doc_id]].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values()) and len(slots) == 5
    assert sharding.with_shards(docs, 5).count() == len(texts)


def test_archives_round_trip(spark):
    same, long = "equal payload " * 20, "é" * 150_000 + "\r\n\r\nWARC/1.0\r\n" + "x" * 80_000
    pages = [(3, "u", same), (1, "u\nv", same), (2, None, same), (4, "u", None), (5, "u", ""),
             (6, "u", "ab"), (7, "u", "ab"), (8, "u", long), (8, "u", long), (None, "u", "no id")]
    path = tempfile.mkdtemp(prefix="warc-") + "/files"
    warc.write_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    rows = warc.read_records(spark, path).collect()
    got = sorted((r.record_id.split(":")[2], r.type, (r.refers_to or "::").split(":")[2],
                  bytes(r.payload or b"")) for r in rows)
    revisit = lambda i: (i, "revisit", "1", b"")
    plain = lambda i, t: (i, "response", "", t.encode())
    assert got == sorted([plain("1", same), revisit("2"), revisit("3"), plain("4", ""),
                          plain("5", ""), plain("6", "ab"), plain("7", "ab"), plain("8", long),
                          plain("8", long), plain("", "no id")])


def test_personal_data_patterns_and_tagger(spark):
    # Invented addresses and numbers; the long runs test that matching stays linear.
    texts = [None, "", "a.b@c-d.e.f, x@y @z.q", "1.2.3.4.5 and 300.1.1.1", "9" * 100_000,
             "a" * 100_000 + "@", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "+1 (017) 555-7713 now", "please call (555) 010-4477 after six", "nothing here"]
    found = {r.doc_id: r for r in personal_data.personal_data(_documents(spark, texts)).collect()}
    base = {i: [tuple(s) for s in r.base] for i, r in found.items() if r.base}
    assert base == {2: [("email", 0, 11)], 3: [("ip", 0, 7)], 6: [("card", 5, 24)],
                    7: [("phone", 0, 17)]}
    assert [tuple(s) for s in found[8].spans] == [("phone", 12, 26)]
    assert all(set(r.base) <= set(r.spans) for r in found.values()) and not found[9].spans


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    x = np.r_[base, base[:20] + rng.normal(size=(20, 16)) * 0.2, base[:5]].astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in vector_links.vector_links(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    for i in range(len(x)):
        assert got[i].n_links == links[i].sum() - 1
        reach = {i}
        while (more := {int(j) for k in reach for j in np.flatnonzero(links[k])}) - reach:
            reach |= more
        assert got[i].component_id == min(reach) and got[i].kept == (i == min(reach))
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))


def test_vector_search_shuffles_no_vector_once_packed(spark, monkeypatch):
    saved, plans = vector_links.T.stored, {}

    def stored(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return saved(df, name)

    monkeypatch.setattr(vector_links.T, "stored", stored)
    monkeypatch.setattr(vector_links, "BLOCK", 5)
    x = np.random.default_rng(5).normal(size=(80, 3))
    found = vector_links.vector_links(spark.createDataFrame(
        list(enumerate(x.tolist())), "vec_id bigint, embedding array<double>"))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    assert {r.vec_id: r.n_links for r in found.collect()} == dict(enumerate(((unit @ unit.T >= 0.95).sum(1) - 1).tolist()))
    assert "CartesianProduct" in plans["found_links"] and "Exchange" not in plans["found_links"]


def test_vectors_of_every_length_are_linked(spark):
    rows = [(0, [1.0, 0.0, 0.0]), (1, [0.0, 1.0, 0.0]), (2, [2.0, 0.0, 0.0]), (3, [0.0, 0.0, 1.0]),
            (4, [1.0, 0.0]), (5, [1.0, 0.0]), (6, [0.0, 1.0]), (7, [3.0, 0.1]), (8, [5.0]), (9, [0.0])]
    found = vector_links.vector_links(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in found.collect()) == [
        (0, 1, 0, True), (1, 0, 1, True), (2, 1, 0, False), (3, 0, 3, True), (4, 2, 4, True),
        (5, 2, 4, False), (6, 0, 6, True), (7, 2, 4, False), (8, 0, 8, True), (9, 0, 9, True)]


def test_license_notices(spark):
    texts = [None, "", "Released under the MIT License. x", "the mit", "under the mit license " * 3,
             "This work is licensed under the GNU General Public License, version 3.",
             "CC BY-NC and Apache License, Version 2"]
    docs = _documents(spark, texts)
    rows = licenses.license_notices(docs.unionByName(docs.where("doc_id = 4"))).collect()
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
           for r in rows}
    assert len(rows) == len(texts) + 1
    assert got == {0: (0, 0, None, None, "", ""), 1: (0, 0, None, None, "", ""),
                   2: (6, 1, 1, 1, "mit", "mit"), 3: (2, 0, None, None, "", ""),
                   4: (12, 3, 0, 8, "mit", "mit"), 5: (12, 0, None, None, "", "gpl-3"),
                   6: (8, 2, 0, 4, "apache-2,cc-by-nc", "apache-2,cc-by-nc")}


def test_common_and_given_license_notices(spark):
    texts = ["# This program is free software; you can redistribute it and/or modify it under the terms of the\n"
             "# GNU General Public License as published by the Free Software Foundation; either version 2\n"
             "# of the License. See the GNU General Public License for more details.",
             "under the terms of the GNU Lesser General Public License, version 2.1",
             "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this "
             "software and associated documentation files (the \"Software\"), to deal in the Software",
             "Released under the GNU General Public License.", "Permission is hereby granted to enter.",
             "general gnu license public", "All use needs the consent of Acme Tools."]
    docs = _documents(spark, texts)
    labels = lambda rows: [r.labels for r in rows.orderBy("doc_id").collect()]
    assert labels(licenses.license_notices(docs)) == ["gpl-2", "lgpl-2", "mit", "gpl", "", "", ""]
    own = spark.createDataFrame([("acme", "needs the consent of Acme Tools", "consent of Acme")],
                                "label string, notice string, key string")
    assert labels(licenses.license_notices(docs, own)) == [""] * 6 + ["acme"]


def test_token_totals_follow_changes_and_ignore_replays(spark):
    words = {"words-1": lambda text: F.size(F.split(F.coalesce(text, F.lit("x")), " ")).cast("bigint")}
    rows = lambda *r: spark.createDataFrame(r, "source string, lang string, text string, sign int")
    table = tempfile.mkdtemp(prefix="totals-") + "/t"
    assert token_counts.totals(spark, table).count() == 0
    first = rows(("a", "en", "one two", 1), ("a", "en", "three", 1), (None, None, None, 1))
    second = rows(("a", "en", "one two", -1), ("a", "en", "one two three", 1), (None, None, None, -1))
    assert token_counts.commit(first, table, 1, words)
    os.makedirs(f"{table}/batch=2/attempt=0/_temporary")
    assert token_counts.commit(second, table, 2, words)
    assert not token_counts.commit(second, table, 2, words)
    assert [tuple(r) for r in token_counts.totals(spark, table).collect()] == [
        ("a", "en", "words-1", 2, 4)]


def test_toxicity_learns_from_positive_and_unlabelled_text(spark):
    # Made-up documents; "vile" and "nasty" stand for toxic words.
    texts = [" ".join(_sentence(i, 30) + (["vile", "nasty"] if i % 5 == 0 else []))
             for i in range(600)] + [None, ""]
    docs = _documents(spark, texts)
    labels = docs.where("doc_id < 300").select(
        "doc_id", F.when(F.col("doc_id") == 7, None).otherwise((F.col("doc_id") % 5 == 0).cast("int"))
        .alias("toxic"))
    model = toxicity.fit(docs, labels, F.lit(True))
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()}
    assert len(kept & set(range(300, 600, 5))) <= 3 and {600, 601} <= kept
    assert len({i for i in range(600) if i % 5} - kept) <= 5
    untaught = toxicity.fit(docs, labels.limit(0), F.lit(True))
    assert toxicity.drop_toxic(docs, untaught).count() == len(texts)


def test_toxicity_learns_where_every_document_has_a_label(spark):
    # Made-up documents; "vile" and "nasty" stand for toxic words.
    docs = _documents(spark, [" ".join(_sentence(i, 30) + (["vile", "nasty"] if i % 5 == 0 else []))
                              for i in range(600)])
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels, F.col("doc_id") < 300)
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()}
    assert len(kept & set(range(0, 600, 5))) <= 6
    assert len({i for i in range(600) if i % 5} - kept) <= 5


def test_pipeline_runs(spark):
    pipeline = importlib.import_module("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = pipeline.run(spark, folder)
    assert out.count() > 0 and out.where("shard is null").count() == 0
