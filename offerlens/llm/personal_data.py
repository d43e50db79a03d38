"""Personal data in whole texts: exact patterns, and a conditional random field for other spellings.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
A linear-chain conditional random field over word shapes then labels the words
around digits, at-signs and spelled-out dots, and adds spans that no pattern covers, such as phone
numbers without a country code. It is trained from a small labelled table and
decoded by Viterbi for many stretches of words at once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import text as T

KINDS = ("email", "ip", "card", "phone")
#: Invented training lines; [kind:...] marks personal data.
LABELLED = """
call [phone:(555) 010-4477] after six
ring me on [phone:555-010-9921] or leave a note
tel [phone:(020) 555-0144] ext
my number is [phone:555 010 3321] thanks
office [phone:(0171) 555-0188] open daily
write to [email:ann(at)mail.example.com] for details
mail [email:joe[at]host.example.org] today
reach [email:kim(at)shop.example.net] or call [phone:555-010-2204]
the price was 4500 in 2019 and 5200 in 2020
version 4.0 and version 2.0 were tested with 12 users
licensed under cc by nc 4.0
between 10 and 20 of the 300 items
order 4736962573099581 was sent on 2021-04-05
it took 3.5 hours at 12:30 on 05/06/2021
page 17 of 240 has 3 tables and 12% more
a total of 1,250,000 people in 1998
row | 12 | 15 | 300 | 17
the @ sign and @names are no address
room 101 and chapter 12-14 in 2003-2004
the year 1984 was 35 years ago
tel: [phone:020 7946 0018] or by post
tel: [phone:020 7946 0123]
phone: [phone:0117 496 0145] weekdays
fax [phone:0161 496 0077] and tel [phone:0161 496 0078]
my mobile is [phone:07700 900 461] now
text [phone:07700 900123] after lunch
dial [phone:555-0142] for help
call us on [phone:1-800-555-0199] today
ask at [phone:555.010.4431] please
contact [email:bob at example dot com] for help
mail [email:ann at mail dot example dot org] soon
my address is [email:joe at example dot net]
write [email:eve at host dot example dot com] or [email:dan(at)example.org]
reach me: [email:sue(at)example.com]
[email:max[at]example.org] is the owner
user [email:lea(at)mail(dot)example(dot)com] wrote this
[email:tom at example dot com] today
[email:ida at example dot org] or his office
[email:kay at host dot example dot net] and others
look at the dot on page 3
some*** marks&&& are%%% only*** noise&&& around%%% 0759539412582376$$$ and&&& more***
id# 4471-22/b of ~~~ lot_17 :: x9f3 -- see /tmp/a1
she was at home when the dot com boom began
the red dot at the end of the line
we met at noon and left at 5
a dot in the middle of 12 lines
files 001 002 003 and 004 are gone
rows 120 340 560 and 780 were dropped
in 1999 2000 and 2001 it rose by 10 20 and 30
scores were 3 4 and 5 of 10
it has 7946 words and 120 lines
""".strip().splitlines()
CONTEXT = 3
TRIGGER = re.compile(r"[0-9@]|\(at\)|\[at\]|\bdot\b")
# Marks that no address or number contains end a word as white space does; digit groups keep their commas.
_WORD = re.compile(r"""(?:[^\s,;|<>"{}=]|(?<=[0-9]),(?=[0-9]))+""")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits before a match are excluded since a match takes every digit that follows another.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data by pattern, ordered by kind and start."""
    out, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and (text[start - 1].isascii() and text[start - 1].isalnum()
                                 or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            after = domain.end()
            out.append(("email", start, after))
        at = text.find("@", max(at + 1, after))
    out += [("ip", *m.span()) for m in _IP.finditer(text)
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    out += [("card", *m.span()) for m in _CARD.finditer(text)
            if 16 <= len(d := digits(m)) <= 19 and _luhn(d)]
    out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    return out


def _shape(word: str) -> str:
    """Digits as the length of their run, letters as one ``a``, all else and the words at and dot as it is."""
    if word in ("at", "dot"):
        return word
    word = re.sub(r"[^\W\d_]+", "a", word)
    return re.sub(r"[0-9]+", lambda m: f"<{min(len(m[0]), 9)}>", word)


def _features(words: list[str]) -> list[list[str]]:
    shapes = ["^", *map(_shape, words), "$"]
    return [[f"s{shapes[i]}", f"p{shapes[i - 1]}|{shapes[i]}", f"n{shapes[i]}|{shapes[i + 1]}", "b"]
            for i in range(1, len(words) + 1)]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """A linear-chain conditional random field; label 0 is "no personal data"."""

    def __init__(self, lines: list[str], steps: int = 150, rate: float = 0.1) -> None:
        data = []
        for line in lines:
            words, labels = [], []
            for m in re.finditer(r"\[(email|ip|card|phone):(.*?)\](?=\s|$)|\S+", line):
                part = _WORD.findall(m[2] or m[0])
                words += part
                labels += [KINDS.index(m[1]) + 1 if m[1] else 0] * len(part)
            data.append((_features(words), np.array(labels)))
        names = sorted({f for features, _ in data for row in features for f in row})
        self.ids = {f: i for i, f in enumerate(names)}
        n = len(KINDS) + 1
        self.weights, self.moves = np.zeros((len(names) + 1, n)), np.zeros((n, n))
        coded = [(self._code(features), labels) for features, labels in data]
        square = [np.full_like(self.weights, 1e-8), np.full_like(self.moves, 1e-8)]
        for _ in range(steps):
            slope = [-0.01 * self.weights, -0.01 * self.moves]
            for rows, labels in coded:
                self._add_slope(rows, labels, *slope)
            for value, g, s in zip((self.weights, self.moves), slope, square):
                s += g ** 2
                value += rate * g / np.sqrt(s)
            self.weights[-1] = 0

    def _code(self, features: list[list[str]]) -> np.ndarray:
        return np.array([[self.ids.get(f, -1) for f in row] for row in features])

    def _add_slope(self, rows: np.ndarray, labels: np.ndarray, weights: np.ndarray,
                   moves: np.ndarray) -> None:
        """Add the gradient of the log-likelihood of one labelled line."""
        score, n = self.weights[rows].sum(1), len(labels)
        ahead, back = score.copy(), np.zeros_like(score)
        for t in range(1, n):
            ahead[t] += _log_sum(ahead[t - 1][:, None] + self.moves, 0)
        for t in range(n - 2, -1, -1):
            back[t] = _log_sum(self.moves + score[t + 1] + back[t + 1], 1)
        total = _log_sum(ahead[-1], 0)
        wrong = np.eye(score.shape[1])[labels] - np.exp(ahead + back - total)
        np.add.at(weights, rows.ravel(), np.repeat(wrong, rows.shape[1], 0))
        for t in range(1, n):
            moves[labels[t - 1], labels[t]] += 1
            moves -= np.exp(ahead[t - 1][:, None] + self.moves + score[t] + back[t] - total)

    def decode(self, stretches: list[list[str]]) -> list[np.ndarray]:
        """The likeliest labels of each stretch of words; stretches of one length go together."""
        out, by_length = [np.zeros(0, int)] * len(stretches), defaultdict(list)
        for i, words in enumerate(stretches):
            by_length[len(words)].append(i)
        for n, group in by_length.items():
            score = self.weights[np.stack([self._code(_features(stretches[i])) for i in group])].sum(2)
            best, came = score[:, 0], []
            for t in range(1, n):
                paths = best[:, :, None] + self.moves
                came.append(paths.argmax(1))
                best = paths.max(1) + score[:, t]
            label = best.argmax(1)
            path = [label]
            for step in reversed(came):
                label = step[np.arange(len(group)), label]
                path.append(label)
            for i, labels in zip(group, np.stack(path[::-1], 1)):
                out[i] = labels
        return out


def _stretches(text: str) -> list[list[tuple[int, int]]]:
    """Words near digits and at-signs, in unbroken stretches."""
    if not TRIGGER.search(text):
        return []
    words = [m.span() for m in _WORD.finditer(text)]
    near = np.zeros(len(words) + 1, int)
    for i, (a, b) in enumerate(words):
        if TRIGGER.search(text, a, b):
            near[max(0, i - CONTEXT)] += 1
            near[min(len(words), i + CONTEXT + 1)] -= 1
    inside = np.r_[0, np.cumsum(near)[:-1] > 0, 0]
    edges = np.flatnonzero(np.diff(inside))
    return [words[a:b] for a, b in zip(edges[::2], edges[1::2])]


def find_personal_data(texts: list[str], tagger: Tagger) -> list[tuple[list, list]]:
    """For each text the spans by pattern, and all spans with those that the tagger adds."""
    base = [pattern_spans(t) for t in texts]
    places = [(i, s) for i, t in enumerate(texts) for s in _stretches(t)]
    added = defaultdict(list)
    for (i, spans), labels in zip(places, tagger.decode(
            [[texts[i][a:b] for a, b in spans] for i, spans in places])):
        edges = np.flatnonzero(np.diff(np.r_[0, labels, 0]))
        for a, b in zip(edges[:-1], edges[1:]):
            if labels[a]:
                start, end = spans[a][0], spans[b - 1][1]
                while end > start + 1 and texts[i][end - 1] in ".,;:!?":
                    end -= 1
                if not any(s < end and start < e for _, s, e in base[i]):
                    added[i].append((KINDS[labels[a] - 1], start, end))
    order = lambda s: (KINDS.index(s[0]), s[1])
    return [(b, sorted([*b, *added[i]], key=order)) for i, b in enumerate(base)]


def personal_data(documents: DataFrame, lines: list[str] | None = None) -> DataFrame:
    """The personal data of every document: (doc_id, base, spans).

    Both are arrays of (kind, start, end) in characters, end exclusive, by kind and
    start; ``base`` has the spans found by pattern, ``spans`` all. A null text
    counts as empty. ``lines`` replaces the built-in training lines.
    """
    tagger = Tagger(lines or LABELLED)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                found = find_personal_data([t or "" for t in part["text"]], tagger)
                rows = lambda k: [[dict(zip(("kind", "start", "end"), s)) for s in f[k]] for f in found]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "base": rows(0), "spans": rows(1)})

    span = "array<struct<kind: string, start: int, end: int>>"
    found = documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        find, f"doc_id string, base {span}, spans {span}")
    return found.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data in every document, and where it stands."""
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return personal_data(T.read(spark, folder, "documents")).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
