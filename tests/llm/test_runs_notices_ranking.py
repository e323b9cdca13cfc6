"""Periodic runs, licence notices and ranked search against plain loops on made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from rinkside.llm import license_notices, periodic_runs, ranked_search


def plain_runs(sequence: list, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """All runs, by trying every period at every place."""
    found = []
    for period in range(1, len(sequence)):
        start = 0
        while start + period < len(sequence):
            end = start
            while end + period < len(sequence) and sequence[end] == sequence[end + period]:
                end += 1
            length = end + period - start
            whole = sequence[start : start + length]
            smallest = not any(whole[shorter:] == whole[:-shorter] for shorter in range(1, period))
            if end > start and length >= max(min_words, min_periods * period) and smallest:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def with_repetition(draw: np.random.Generator, n: int, kinds: int) -> list[int]:
    """Random numbers, a stretch of which repeats itself."""
    row = draw.integers(0, kinds, n).tolist()
    a, period = int(draw.integers(0, n)), int(draw.integers(1, n // 3 + 2))
    until = int(draw.integers(a, n + 1))
    return [row[a + (i - a) % period] if a <= i < until else row[i] for i in range(n)]


@pytest.mark.parametrize(("min_words", "min_periods"), [(4, 2), (6, 3), (24, 3)])
def test_runs_of_a_sequence(min_words, min_periods):
    draw = np.random.default_rng(11)
    for _ in range(500):
        row = with_repetition(draw, int(draw.integers(1, 70)), int(draw.integers(1, 5)))
        assert periodic_runs.find_runs(row, min_words, min_periods) == plain_runs(row, min_words, min_periods)


def test_runs_of_documents(spark):
    draw = np.random.default_rng(12)
    texts: list[str | None] = ["\n ".join(f"w{k}é" for k in with_repetition(draw, int(draw.integers(30, 160)), 40)) for _ in range(60)]
    texts += ["a b c " * 9 + "tail", "tail " + "a b c " * 9, "x " * 23, "x " * 24, "x " * 20_000 + "y", "", " \n", None, "word"]
    # made-up columns that have the names of new ones, and a repeated and a missing id
    rows = [(k if k < 65 else None, text, 1, "r") for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_words int, runs string").repartition(3)
    found = periodic_runs.periodic_runs(documents)
    expected, summary = [], []
    for doc_id, text, _, _ in rows:
        words = (text or "").split()
        # a stretch of one repeated word is a single run, too long for the plain loops
        runs = [(0, len(words) - 1, 1)] if len(words) == 20_001 else plain_runs(words, 24, 3)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        kept = " ".join(word for at, word in enumerate(words) if at not in dropped)
        expected.append((doc_id, len(words), runs, kept))
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=None)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        shown = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        summary.append((doc_id, len(runs), *shown, *[hashlib.sha256(part.encode()).hexdigest() for part in (lines, kept)]))
    got = [(r["doc_id"], r["n_words"], [tuple(run) for run in r["runs"]], r["collapsed_text"]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert sorted(map(tuple, periodic_runs.run_summary(found).collect()), key=repr) == sorted(summary, key=repr)
    assert periodic_runs.run_summary(periodic_runs.periodic_runs(documents.limit(0))).count() == 0


@pytest.mark.parametrize(("text", "expected"), [
    ("MIT", (["mit"], 0.1)),
    (": (MIT OR GPL-3.0-only)", (["gpl", "mit"], 0.1)),
    ("MIT AND GPL-3.0-only OR Apache-2.0", (["apache", "gpl", "mit"], 0.15)),
    ("Apache-2.0 AND (MIT OR GPL-2.0)", (["apache", "mit", "gpl"], 0.15)),
    ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", (["gpl", "mit"], 0.35)),
    ("the MIT license or the GPL-3.0. And more", (["gpl", "mit"], 0.1)),
    ("(MIT or (LGPL-2.1", (["lgpl", "mit"], 0.1)),
    ("CC-BY-NC-4.0 or", (["cc-by-nc"], 0.9)),
    ("GPL-2.0 with", (["gpl"], 0.7)),
    (") MIT", None), ("mitten", None), ("", None), ("(", None), ("\nMIT", None),
])
def test_licence_expressions(text, expected):
    found = license_notices.read_expression(text.encode(), 0, len(text))
    assert found == (expected and (sorted(expected[0]), expected[1]))


def test_licence_notices(spark):
    texts = [
        "Licensed under CC-BY 4.0, cc by cc by.", "GNU General  Public\nLicense", "All rights reserved", "all rights", "reserved",
        "xcc by", "cc byx", "ccé by", "é CC by", "SPDX-License-Identifier: (MIT OR GPL-3.0-only)", None, "", "...", "word " * 50_000 + "Cc, By",
        "Released under the MIT License.",
    ]
    # consecutive rows must not make a phrase together; n_words is also the name of a new column
    documents = spark.createDataFrame([(k, text, 0) for k, text in enumerate(texts)], "doc_id long, text string, n_words int").coalesce(1)
    found = {r["doc_id"]: r for r in license_notices.notice_summary(license_notices.license_notices(documents)).collect()}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [
            (at, label) for phrase, label in license_notices.COUNTED_PHRASES.items()
            for at in range(len(words)) if words[at : at + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [at for at, _ in places] or [None]
        row = found[doc_id]
        assert tuple(row)[1:6] == (len(words), len(places), min(starts), max(starts), ",".join(sorted({label for _, label in places})))
    assert (found[0]["labels"], found[0]["score"]) == ("cc-by", 0.2)
    assert (found[9]["labels"], found[9]["score"]) == ("gpl,mit", 0.1)
    assert (found[14]["labels"], found[14]["score"]) == ("mit", 0.1)
    assert (found[10]["labels"], found[10]["score"]) == ("", 0.0)
    assert license_notices.notice_summary(license_notices.license_notices(documents.limit(0))).count() == 0


def terms(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\u0080-\U0010FFFF]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))


def plain_ranking(items: list, documents: list, k: int) -> list[tuple]:
    """Score every document for every item."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    counted = [(doc_id, counts) for doc_id, counts in counted if counts]
    holding = Counter(term for _, counts in counted for term in counts)
    n_docs, n_terms = len(counted), sum(counts.total() for _, counts in counted)
    ranked = []
    for item_id in {item_id for item_id, _ in items if item_id is not None}:
        wanted = {term for other, text in items if other == item_id for term in terms(text)}
        scores = []
        for doc_id, counts in counted:
            m = 10 + 90 * counts.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1))) * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
                for term in wanted & set(counts)
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        ranked += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranked)


@pytest.mark.parametrize("whole", [1, 16, 256])
def test_ranked_documents(spark, monkeypatch, whole):
    monkeypatch.setattr(ranked_search, "WHOLE_INTERVAL", whole)
    monkeypatch.setattr(ranked_search, "ROUND_ITEMS", 7)
    draw = np.random.default_rng(13)
    vocabulary = [f"W{k}é" if k % 5 == 0 else f"w{k}" for k in range(120)]
    chance = 1 / np.arange(1, 121)
    texts: list[str | None] = [" ".join(draw.choice(vocabulary, int(draw.integers(1, 60)), p=chance / chance.sum())) for _ in range(300)]
    documents = [(int(at) * 3, text) for at, text in zip(draw.permutation(300), texts, strict=True)]
    # copies that tie, a shared and a missing id, texts without terms, a very long text
    documents += [(1000 + k, texts[0]) for k in range(40)] + [(5, "w1 w2"), (5, "w1 w2"), (None, "w3 w4"), (2000, None), (2001, "..."), (2002, "w9 " * 50_000)]
    items = [(k, " ".join(draw.choice(vocabulary, 12))) for k in range(20)] + [(20, texts[0]), (21, "unknown"), (22, None), (23, ""), (None, "w1"), (0, "w7 w8")]
    item_table = spark.createDataFrame(items, "item_id long, text string")
    document_table = spark.createDataFrame([(*row, 1, "s") for row in documents], "doc_id long, text string, n int, score string").repartition(3)
    assert sorted(map(tuple, ranked_search.ranked_documents(item_table, document_table).collect())) == plain_ranking(items, documents, 10)
    if whole == 1:
        few = document_table.where("doc_id < 15")
        assert sorted(map(tuple, ranked_search.ranked_documents(item_table, few).collect())) == plain_ranking(items, [row for row in documents if row[0] is not None and row[0] < 15], 10)
        assert ranked_search.ranked_documents(item_table, document_table.limit(0)).count() == 0
        assert ranked_search.ranked_documents(item_table.limit(0), document_table).count() == 0
