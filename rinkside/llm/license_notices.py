"""Find licence notices in texts and judge how far they restrict reuse.

One Aho-Corasick pass over the words of a text finds both the phrases of known
notices and the tags that introduce a licence expression, such as
``SPDX-License-Identifier: (MIT OR GPL-3.0-only WITH GCC-exception-3.1)``. What
follows a tag is read with the shunting-yard method: ``with`` binds before
``and``, ``and`` before ``or``.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.llm.arrays import ASCII_LOWER, IS_PUNCTUATION, words
from rinkside.llm.storage import table
from rinkside.llm.texts import map_texts

# phrases whose places are counted, with their labels
COUNTED_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# further notices that only add a label
OTHER_PHRASES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "public domain": "public-domain",
    "redistribution and use in source and binary forms": "bsd",
}
# phrases that a licence expression follows
EXPRESSION_TAGS = ("spdx license identifier", "license expression", "licensed under", "released under")
# how far each licence restricts reuse: 0 not at all, 1 no reuse
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "mit": 0.1, "bsd": 0.1, "apache": 0.15, "cc-by": 0.2, "mpl": 0.4, "lgpl": 0.5,
    "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8, "cc-by-nc": 0.9, "cc-by-nd": 0.9, "reserved": 1.0,
}
EXCEPTION_FACTOR = 0.5  # an exception granted by "with" halves the restriction

_BINDING = {"or": 1, "and": 2, "with": 3}
_UNSAID = {"the", "either", "license", "licence"}
_TOKEN = re.compile(rb"[ \t:]*([()]|[A-Za-z0-9.+-]+)")
NOTICES = "array<struct<word: bigint, phrase: string, label: string>>"
EXPRESSIONS = "array<struct<word: bigint, labels: array<string>, restriction: double>>"


def licence_label(identifier: str) -> str | None:
    """The label of a licence identifier in lower case: the longest that it equals or continues after a hyphen."""
    fitting = [label for label in RESTRICTION if f"{identifier}-".startswith(f"{label}-")]
    return max(fitting, key=len, default=None)


def read_expression(text: bytes, at: int, end: int) -> tuple[list[str], float] | None:
    """Labels and restriction of the licence expression that begins at byte ``at``; None if there is none.

    Of licences joined by ``or`` the freest counts, of those joined by ``and``
    the strictest. Reading stops at the first word that doesn't fit. An operator
    without a right side is ignored, and a parenthesis left open ends there too.
    """
    values: list[tuple[frozenset[str], float]] = []
    pending: list[str] = []

    def apply(least: int) -> None:
        while pending and _BINDING.get(pending[-1], 0) >= least:
            operator = pending.pop()
            (right_labels, right), (labels, left) = values.pop(), values.pop()
            value = {"or": min(left, right), "and": max(left, right), "with": left * EXCEPTION_FACTOR}[operator]
            values.append((labels | right_labels, value))

    wants_value = True
    while found := _TOKEN.match(text, at, end):
        token = found[1].decode().lower().rstrip(".")
        if wants_value and pending and pending[-1] == "with" and token not in "()":
            values.append((frozenset(), 0.0))
            wants_value = False
        elif wants_value and token == "(":
            pending.append(token)
        elif wants_value and (label := licence_label(token)):
            values.append((frozenset([label]), RESTRICTION[label]))
            wants_value = False
        elif not wants_value and token == ")" and "(" in pending:
            apply(1)
            pending.pop()
        elif not wants_value and token in _BINDING:
            apply(_BINDING[token])
            pending.append(token)
            wants_value = True
        elif token not in _UNSAID:
            break
        at = found.end()
        if found[1].endswith(b".") and not wants_value:
            break
    if not values:
        return None
    while wants_value and pending and pending.pop() == "(":
        pass
    pending = [operator for operator in pending if operator != "("]
    apply(1)
    return sorted(values[0][0]), values[0][1]


def _scan(raw: np.ndarray, offsets: np.ndarray) -> dict:
    matcher = ahocorasick.Automaton()
    for phrase, label in {**COUNTED_PHRASES, **OTHER_PHRASES, **dict.fromkeys(EXPRESSION_TAGS)}.items():
        matcher.add_word(f"{phrase} ", (phrase, label, phrase.count(" ") + 1))
    matcher.make_automaton()

    starts, ends, first = words(raw, offsets, IS_PUNCTUATION)
    texts = len(offsets) - 1
    notices: list[list[dict]] = [[] for _ in range(texts)]
    expressions: list[list[dict]] = [[] for _ in range(texts)]
    # the words in lower case, each followed by one space; no phrase holds a character beyond ASCII
    width = ends - starts + 1
    place = np.cumsum(width) - width
    spaced = np.full(int(width.sum()), ord(" "), np.uint8)
    is_letter = np.ones(len(spaced), bool)
    is_letter[place + width - 1] = False
    letters = ASCII_LOWER[raw[~IS_PUNCTUATION[raw]]]
    letters[letters >= 0x80] = ord("?")
    spaced[is_letter] = letters

    data = raw.tobytes()
    for last, (phrase, label, n_words) in matcher.iter(spaced.tobytes().decode("ascii")):
        begin = last - len(phrase)
        word = int(np.searchsorted(place, begin))
        text = int(np.searchsorted(first, word, side="right")) - 1
        if word == len(place) or place[word] != begin or word + n_words > first[text + 1]:
            continue  # begins inside a word, or goes on in the next text
        at = word - int(first[text])
        if label:
            notices[text].append({"word": at, "phrase": phrase, "label": label})
        elif read := read_expression(data, int(ends[word + n_words - 1]), int(offsets[text + 1])):
            expressions[text].append({"word": at, "labels": read[0], "restriction": read[1]})
    return {"n_words": np.diff(first), "notices": notices, "expressions": expressions}


def license_notices(documents: DataFrame) -> DataFrame:
    """Add to every document the places of its licence notices and its licence expressions.

    Replaces ``text`` by ``n_words``, ``notices`` (first word, phrase, label) and
    ``expressions`` (first word of the tag, labels, restriction). Words consist of
    letters, digits and characters beyond ASCII; case doesn't matter, nor what
    stands between words. Every place counts, also overlapping ones. Rows are
    judged one by one, so missing and shared ids don't matter. Null and empty
    texts have no words. A column that has the name of a new one is left out.
    """
    made = ("n_words", "notices", "expressions")
    rows = documents.select(*[c for c in documents.columns if c not in made])
    return map_texts(rows, f"n_words bigint, notices {NOTICES}, expressions {EXPRESSIONS}", _scan)


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def notice_summary(found: DataFrame) -> DataFrame:
    """One line per document of :func:`license_notices`.

    Counts the places of the counted phrases, and gives the labels of those and
    of all notices and expressions. ``score`` is the strictest restriction found, 0 without any.
    """
    counted = F.filter("notices", lambda notice: notice["phrase"].isin(*COUNTED_PHRASES))
    restriction = F.create_map(*[F.lit(part) for pair in RESTRICTION.items() for part in pair])
    strictest = F.array_max(F.concat(F.transform("notices", lambda notice: restriction[notice["label"]]), F.col("expressions.restriction")))
    return found.withColumn("counted", counted).select(
        "doc_id", "n_words", F.size("counted").cast("bigint").alias("n_base"),
        F.array_min("counted.word").alias("first_word"), F.array_max("counted.word").alias("last_word"),
        _joined(F.col("counted.label")).alias("base_labels"),
        _joined(F.concat(F.col("notices.label"), F.flatten("expressions.labels"))).alias("labels"),
        F.coalesce(strictest, F.lit(0.0)).alias("score"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices, labels and restriction of all ``documents``."""
    return notice_summary(license_notices(table(spark, data_dir, "documents")))
