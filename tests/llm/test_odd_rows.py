"""Long words and columns with names that operators use themselves, on made-up rows."""

from __future__ import annotations

from collections import Counter

import pytest

from rinkside.llm import decontamination, mixing, near_duplicates, repeated_bytes, repeated_passages
from rinkside.llm.storage import saved


@pytest.fixture(scope="module")
def alternating() -> list[str]:
    """Two words of 4,096 letters each, whose polynomials agree modulo any power of two."""
    parity = [bin(k).count("1") % 2 for k in range(4096)]
    return ["".join("ab"[bit ^ swap] for bit in parity) for swap in (0, 1)]


def test_long_words_stay_apart(spark, alternating):
    words = " ".join(f"w{k}" for k in range(11))
    texts = [*alternating, *(f"{words} {word}" for word in alternating)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(documents.where("doc_id < 2")).collect()
    assert sorted(r["component_id"] for r in found) == [0, 1]
    removed = repeated_passages.remove_repeated_passages(documents.where("doc_id >= 2"), 12).collect()
    assert [r["n_removed"] for r in removed] == [0, 0]


@pytest.mark.parametrize("stored", [False, True])
def test_stages_keep_columns_that_bear_their_names(spark, stored):
    texts = {name: " ".join(f"{name}{k}" for k in range(40)) for name in "abc"}
    rows = [(k, texts[name], f"{name}{k}", -k, k, 7, "r", k) for k, name in enumerate("aabbc")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row_number string, _row int, copy int, rate int, row string, file int")
    documents = saved(documents.repartition(2), "documents") if stored else documents
    clean = near_duplicates.without_near_duplicates(documents, stored=stored)
    assert sorted(map(tuple, clean.collect())) == [rows[0], rows[2], rows[4]]
    items = spark.createDataFrame([(1, texts["b"])], "item_id long, text string")
    assert sorted(map(tuple, decontamination.decontaminated(documents, items, stored=stored).collect())) == [rows[0], rows[1], rows[4]]
    labelled = documents.selectExpr("*", "'en' AS lang")
    assert set(map(tuple, mixing.mixed(labelled).select(*documents.columns).collect())) == set(rows)


def test_different_texts_may_share_an_id(spark):
    words = [" ".join(f"{name}{k}" for k in range(40)) for name in "abc"]
    rows = [(1, words[0]), (1, "short"), (1, f"{words[1]} {words[0]} end"), (1, None), (2, words[1]), (2, words[1]), (3, f"{words[0]} {words[2]}")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    passages = repeated_passages.remove_repeated_passages(documents, 12).collect()
    expected = [(1, 0, 0), (1, 1, 0), (1, 40, 0), (1, 81, 0), (2, 40, 40), (2, 40, 40), (3, 80, 40)]
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"]) for r in passages) == expected
    found = repeated_bytes.remove_repeated_bytes(documents, 60).collect()
    assert sorted((r["doc_id"], r["n_bytes"] - r["n_removed"]) for r in found) == [(1, 0), (1, 0), (1, 4), (1, 5), (2, 0), (2, 0), (3, len(words[2]))]  # the space before "c0" repeats too


@pytest.mark.parametrize("chunk", [1, 1 << 21])
def test_shared_anchor_in_many_tasks(spark, monkeypatch, chunk):
    """Copies of one passage, each with another letter changed, are compared over tasks."""
    monkeypatch.setattr(repeated_bytes, "CHUNK_BYTES", chunk)
    base = " ".join(f"w{k}" for k in range(60))
    texts = [base[:at] + "#" + base[at + 1 :] for at in range(0, len(base), 2)]
    times = Counter(text[at : at + 60] for text in texts for at in range(len(text) - 59))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in repeated_bytes.remove_repeated_bytes(documents, 60).collect():
        text = texts[r["doc_id"]]
        gone = {k for at in range(len(text) - 59) if times[text[at : at + 60]] > 1 for k in range(at, at + 60)}
        assert r["n_removed"] == len(gone)
