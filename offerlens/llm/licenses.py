"""Licence notices found through a positional index of rare words.

Notices are word sequences with a key phrase that must be present. How rare each
notice word is gets counted over all documents; every notice is then indexed
under the rarest words of its key phrase, each with its position. Looking up a
document's words gives, for each of them, the place where the phrase would have to
start. Where all of a notice's rare words agree on that place, the key phrase is
verified in full and the other words are compared at their relative positions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import text as T

#: Phrases that name a licence by themselves.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
#: Common notices: label, notice, key phrase within it. Without a key phrase, the whole notice is one.
NOTICES = [
    ("0bsd", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted. The software is provided as is",
     "fee is hereby granted. The software is provided as is"),
    ("agpl", "GNU Affero General Public License", None),
    ("agpl-3", "GNU Affero General Public License version 3", None),
    ("agpl-3", "GNU Affero General Public License as published by the Free Software Foundation, "
     "either version 3", None),
    ("agpl-3", "AGPL-3.0", None),
    ("agpl-3", "AGPLv3", None),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("apache-2", "Apache License 2.0", None),
    ("apache-2", "Apache-2.0", None),
    ("artistic-2", "Artistic License 2.0", None),
    ("bsd", "redistribution and use in source and binary forms with or without modification",
     "redistribution and use in source and binary forms"),
    ("bsd", "under the BSD license", None),
    ("bsd", "BSD 2-Clause", None),
    ("bsd", "BSD 3-Clause", None),
    ("bsl-1", "Boost Software License", None),
    ("bsl-1", "Permission is hereby granted, free of charge, to any person or organization obtaining a "
     "copy of the software and accompanying documentation",
     "free of charge, to any person or organization obtaining a copy"),
    ("cc-by", "CC BY 4.0", None),
    ("cc-by", "CC BY 3.0", None),
    ("cc-by", "Creative Commons Attribution 4.0", None),
    ("cc-by", "Creative Commons Attribution 3.0", None),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial", None),
    ("cc-by-nd", "CC BY-ND", None),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives", None),
    ("cc-by-sa", "CC BY-SA", None),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike", None),
    ("cc0", "CC0 1.0", None),
    ("cddl", "Common Development and Distribution License", None),
    ("epl", "Eclipse Public License", None),
    ("gpl", "GNU General Public License", None),
    ("gpl", "under the GPL", None),
    ("gpl-2", "GNU General Public License version 2", None),
    ("gpl-2", "GNU General Public License v2", None),
    ("gpl-2", "GNU General Public License as published by the Free Software Foundation; "
     "either version 2", None),
    ("gpl-2", "GNU General Public License as published by the Free Software Foundation; version 2", None),
    ("gpl-2", "GPL-2.0", None),
    ("gpl-2", "GPL version 2", None),
    ("gpl-2", "GPL v2", None),
    ("gpl-2", "GPLv2", None),
    ("gpl-3", "licensed under the gnu general public license version 3",
     "gnu general public license version 3"),
    ("gpl-3", "GNU General Public License v3", None),
    ("gpl-3", "GNU General Public License as published by the Free Software Foundation, "
     "either version 3", None),
    ("gpl-3", "GPL-3.0", None),
    ("gpl-3", "GPL version 3", None),
    ("gpl-3", "GPL v3", None),
    ("gpl-3", "GPLv3", None),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted, provided that the above copyright notice and this permission notice "
     "appear in all copies", "with or without fee is hereby granted, provided that the above copyright notice"),
    ("isc", "under the ISC license", None),
    ("lgpl", "GNU Lesser General Public License", None),
    ("lgpl", "GNU Library General Public License", None),
    ("lgpl", "under the LGPL", None),
    ("lgpl-2", "GNU Lesser General Public License version 2", None),
    ("lgpl-2", "GNU Library General Public License version 2", None),
    ("lgpl-2", "GNU Lesser General Public License as published by the Free Software Foundation; "
     "either version 2", None),
    ("lgpl-2", "GNU Library General Public License as published by the Free Software Foundation; "
     "either version 2", None),
    ("lgpl-2", "LGPL-2.1", None),
    ("lgpl-2", "LGPLv2", None),
    ("lgpl-3", "GNU Lesser General Public License version 3", None),
    ("lgpl-3", "GNU Lesser General Public License as published by the Free Software Foundation, "
     "either version 3", None),
    ("lgpl-3", "LGPL-3.0", None),
    ("lgpl-3", "LGPLv3", None),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
     "software and associated documentation files",
     "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("mpl-2", "Mozilla Public License version 2", None),
    ("mpl-2", "Mozilla Public License 2.0", None),
    ("mpl-2", "MPL-2.0", None),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will "
     "the authors be held liable for any damages arising from the use of this software",
     "In no event will the authors be held liable for any damages"),
]
#: Share of a notice's word weight that must stand in place.
LEAST_SCORE = 0.6
#: Words that each notice is indexed under, at most.
RARE_WORDS = 3


def common_notices(spark: SparkSession) -> DataFrame:
    """The built-in notices as a table (label, notice, key)."""
    return spark.createDataFrame(NOTICES, "label string, notice string, key string")


def _word_weights(rows: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of the notice words over all documents."""
    known = F.split(F.lit(" ".join(["", *vocabulary])), " ")
    found = {r.word: r.n for r in rows.select(F.explode(F.array_intersect(
        F.array_append("words", F.lit("")), known)).alias("word"))
        .groupBy("word").agg(F.count("*").alias("n")).collect()}
    return {w: log((found.get("", 0) + 1) / (found.get(w, 0) + 1)) + 1e-6 for w in vocabulary}


def _index(rows: DataFrame, notices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The postings of the notices' rare words, and the notices with their word weights.

    Notice -1 stands for the document itself, under the empty word.
    """
    known = [(label, p.split(), p.split(), True) for label, p in PHRASES.items()]
    known += [(r.label, r.notice, r.key, False) for r in notices.select(
        "label", T.words(F.col("notice")).alias("notice"),
        T.words(F.coalesce("key", "notice")).alias("key")).collect() if r.label and r.key]
    weights = _word_weights(rows, sorted({w for _, n, _, _ in known for w in n}))
    postings, table = [("", -1, 0, 0, 0, 0)], [(-1, None, False, [], 0, [], [], 1)]
    for i, (label, notice, key, base) in enumerate(known):
        lead = next((j for j in range(len(notice)) if notice[j:j + len(key)] == key), None)
        if lead is None:
            raise ValueError(f"the key phrase {' '.join(key)!r} is not part of its notice")
        rare = sorted(range(len(key)), key=lambda j: (-weights[key[j]], j))[:RARE_WORDS]
        postings += [(key[j], i, nth, j, lead, len(notice)) for nth, j in enumerate(rare)]
        total = sum(weights[w] for w in notice)
        table.append((i, label, base, key, lead, notice, [weights[w] / total for w in notice],
                      2 ** len(rare) - 1))
    spark = rows.sparkSession
    return (spark.createDataFrame(postings, "word string, id int, nth int, key_at int, ahead int, length int"),
            spark.createDataFrame(table, "id int, label string, base boolean, key array<string>, lead int, "
                                         "notice array<string>, weights array<double>, every int"))


def license_notices(documents: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """Licence notices per document.

    ``notices`` is a table (label, notice, key) of what to look for besides the
    licence-naming phrases, by default :func:`common_notices`. A null key stands for
    the whole notice.

    Returns ``n_words``; ``n_base``, the places of licence-naming phrases, with the
    first and last start in ``first_word`` and ``last_word``; ``base_labels`` from
    those phrases and ``labels`` from the notices too; and ``score``, the best
    share of a notice found in place. A label without a version, such as ``gpl``,
    gives way to one with a version, such as ``gpl-2``. A null or empty text has no
    words and no labels. Repeated documents each get their own row.
    """
    rows = documents.select("doc_id", F.xxhash64("text").alias("_t"),
                            T.words(F.col("text")).alias("words"))
    postings, known = _index(rows, common_notices(rows.sparkSession) if notices is None else notices)
    pos, nth, start, lead = F.col("pos"), F.col("nth"), F.col("start"), F.col("lead")
    at_words = (rows.withColumn("n_words", F.size("words"))
                .select("*", F.explode(F.sequence(F.lit(-1), F.col("n_words") - 1)).alias("pos"))
                .withColumn("word", F.when(pos < 0, "").otherwise(F.get("words", pos))))
    around = F.slice("words", F.greatest(start - F.col("ahead"), F.lit(0)) + 1, F.col("length"))
    agreed = (at_words.join(F.broadcast(postings), "word").withColumn("start", pos - F.col("key_at"))
              .where((pos < 0) | (start >= 0))
              .select("doc_id", "_t", "n_words", "id", "start", "nth",
                      F.when((pos >= 0) & (nth == 0), around).alias("around"))
              .groupBy("doc_id", "_t", "n_words", "id", "start")
              .agg(F.count_if(nth == 0).alias("copies"), F.bit_or(F.expr("shiftleft(1, nth)")).alias("seen"),
                   F.first("around", ignorenulls=True).alias("around"))
              .join(F.broadcast(known), "id").where(F.col("seen") == F.col("every")))
    # A text that begins within the notice lacks the first words of the notice.
    missing = F.greatest(lead - start, F.lit(0))
    marker = F.col("id") < 0
    in_place = F.aggregate(
        F.sequence(F.lit(0), F.size("notice") - 1), F.lit(0.0),
        lambda total, i: total + F.when(
            F.get("around", i - missing) == F.get("notice", i), F.get("weights", i)).otherwise(0.0))
    hits = (agreed.where(marker | (F.slice("around", F.greatest(lead - missing, F.lit(0)) + 1, F.size("key"))
                                   == F.col("key")))
            .select("doc_id", "_t", "n_words", "label", "base", "start", "copies", marker.alias("marker"),
                    F.when(~marker, F.least(F.lit(1.0), in_place)).alias("score")))
    base, marker, copies = F.col("base"), F.col("marker"), F.col("copies")
    names = lambda keep: F.array_sort(F.collect_set(F.when(keep, F.col("label"))))
    versioned = lambda label: F.exists("_labels", lambda other: (other != label) & (
        F.regexp_replace(other, r"-[0-9.]+$", "") == label))
    return (hits.groupBy("doc_id", "_t", "n_words").agg(
        F.sum(F.when(marker, copies)).alias("_copies"), F.sum(F.when(base, copies)).alias("_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(names(base), ",").alias("base_labels"),
        names(~marker & (base | (F.col("score") >= LEAST_SCORE))).alias("_labels"),
        F.coalesce(F.max("score"), F.lit(0.0)).alias("score"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                (F.coalesce("_base", F.lit(0)) / F.col("_copies")).cast("long").alias("n_base"),
                "first_word", "last_word", "base_labels",
                F.array_join(F.filter("_labels", lambda label: ~versioned(label)), ",").alias("labels"),
                "score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    return license_notices(T.read(spark, folder, "documents"))
