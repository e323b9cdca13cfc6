"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rinkside.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality,
    repeated_bytes,
    repeated_passages,
    sharding,
    top_k,
    toxicity,
)
from rinkside.llm.suffix_array import suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int = 3, n: int = 40) -> list[str | None]:
    """Random words with shared passages, copies, periodic text, an empty text and a null."""
    draw = np.random.default_rng(seed)
    vocabulary = [f"w{k}é" if k % 7 == 0 else f"w{k}" for k in range(400)]
    shared = " ".join(draw.choice(vocabulary, 90))
    texts: list[str | None] = []
    for k in range(n):
        own = [" ".join(draw.choice(vocabulary, int(draw.integers(3, 120)))) for _ in range(2)]
        texts.append(f"{own[0]} {shared[k:] if k % 3 == 0 else ''}\n{own[1]}")
    return [*texts, texts[0], texts[1] + " more", "ab " * 300, "ab " * 310, "x", "", " \n", None]


@pytest.fixture(scope="module")
def documents(spark):
    # "rate", "hash" and "copies" are also names of columns that operators add
    rows = [(k, text, "en", 1.0, "h", 2) for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, rate double, hash string, copies int").repartition(3)


@pytest.fixture(scope="module")
def no_documents(documents):
    return documents.limit(0)


def test_suffix_array_sorts_all_suffixes():
    draw = np.random.default_rng(5)
    for _ in range(300):
        text = draw.integers(0, 3, draw.integers(0, 15))
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda at: text[at:].tolist())


def test_repeated_bytes(documents, no_documents):
    found = {r["doc_id"]: r for r in repeated_bytes.remove_repeated_bytes(documents, 60).collect()}
    texts = [(text or "").encode() for text in made_up_texts()]
    times = Counter(text[at : at + 60] for text in texts for at in range(len(text) - 59))
    for doc_id, text in enumerate(texts):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 59):
            if times[text[at : at + 60]] > 1:
                gone[at : at + 60] = True
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        row = found[doc_id]
        assert (row["n_bytes"], row["n_removed"], bytes(row["kept"])) == (len(text), gone.sum(), kept)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert row["n_spans"] == np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1)
    assert repeated_bytes.remove_repeated_bytes(no_documents).count() == 0


def test_repeated_passages(documents, no_documents):
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(documents, 12).collect()}
    first: dict[tuple, int] = {}
    for doc_id, text in enumerate(made_up_texts()):
        words = WORD.findall(text or "")
        gone = np.zeros(len(words), bool)
        for at in range(len(words) - 11):
            if first.setdefault(tuple(words[at : at + 12]), doc_id) < doc_id:
                gone[at : at + 12] = True
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        row = found[doc_id]
        assert (row["n_words"], row["n_removed"], row["kept_text"]) == (len(words), gone.sum(), kept)
    assert repeated_passages.remove_repeated_passages(no_documents).count() == 0


def shingles(text: str | None, width: int) -> set[tuple]:
    words = WORD.findall((text or "").lower())
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("crowd", "block_rows"), [(64, 512), (1, 8)])
def test_near_duplicates(spark, no_documents, monkeypatch, crowd, block_rows):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(9)
    base = [f"w{k}" for k in range(120)]
    texts = [" ".join(w if draw.random() > rate else f"v{draw.integers(1000)}" for w in base) for rate in np.repeat([0.03, 0.05, 0.07, 0.1], 16)]
    texts += [texts[3], "One", "one", "one two", "", None]
    sets = [shingles(text, 2) for text in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets[:a]):
                if one and two and 100 * len(one & two) >= 80 * len(one | two):
                    label[a] = label[b] = min(label[a], label[b])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(rows).collect()}
    assert [found[k]["component_id"] for k in range(len(texts))] == label
    assert [found[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("ids_in_tasks, shuffled", [(100, False), (1, True)])
def test_texts_are_picked_without_a_shuffle(spark, documents, monkeypatch, ids_in_tasks, shuffled):
    monkeypatch.setattr(near_duplicates, "IDS_IN_TASKS", ids_in_tasks)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chosen = near_duplicates._chosen(documents, documents.where("doc_id < 3").select("doc_id"))
        assert ("SortMergeJoin" in chosen._jdf.queryExecution().executedPlan().toString()) == shuffled
        assert {r["doc_id"] for r in chosen.collect()} == {r["doc_id"] for r in documents.where("doc_id < 3").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_bands_find_pairs_at_any_threshold():
    assert near_duplicates.band_shape(80) == (32, 4)
    for percent in range(5, 101):
        bands, rows = near_duplicates.band_shape(percent)
        assert bands * rows <= near_duplicates.HASHES
        assert (1 - (percent / 100) ** rows) ** bands <= near_duplicates.BAND_MISS


def test_rows_without_an_id_are_filtered_one_by_one(spark):
    texts = {name: " ".join(f"{name}{k}" for k in range(40)) for name in "abcde"}
    halves = texts["e"][: len(texts["e"]) // 2], texts["e"][len(texts["e"]) // 2 :]
    rows = [(7, "a"), (None, "a"), (None, "b"), (None, "c"), (None, "c"), (3, "a"), (5, "d"), (5, "b2")]
    table = spark.createDataFrame([(i, texts.get(n, n), n) for i, n in rows], "doc_id long, text string, name string").repartition(3)
    kept = near_duplicates.without_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted((r["doc_id"] or 0, r["name"]) for r in kept.collect()) == [(0, "b"), (0, "c"), (3, "a"), (5, "b2"), (5, "d")]
    items = spark.createDataFrame([(1, texts["a"]), (2, texts["e"])], "item_id long, text string")
    pooled = table.unionByName(spark.createDataFrame([(None, half, "half") for half in halves], table.schema))
    clean = decontamination.decontaminated(pooled, items)
    assert sorted(r["name"] for r in clean.collect()) == ["b", "b2", "c", "c", "d", "half", "half"]


def test_blocks_link_each_node_once_to_every_other_part():
    draw = np.random.default_rng(4)
    core = draw.integers(0, 1 << 60, 200)
    sets = [np.unique(np.concatenate([core[draw.random(200) > 0.08], draw.integers(0, 1 << 60, 8)])).astype(np.uint64) for _ in range(60)]
    part = np.arange(60) // 3
    alike = np.array([[100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for b in sets] for a in sets])
    block = np.arange(60) % 2
    frame = pd.DataFrame({"node": np.arange(60), "part": part, "block": block, "one": 0, "two": 1})
    frame["sketch"], frame["hashes"] = bytes(near_duplicates.HASHES), [s.tobytes() for s in sets]
    links = near_duplicates._compared_blocks(near_duplicates.fewest_matches(0.8), 80)(frame)
    assert all(alike[a, b] for a, b in links.to_numpy())
    expected = {(a, part[b]) for a in range(0, 60, 2) for b in range(1, 60, 2) if alike[a, b] and part[a] != part[b]}
    assert 0 < len(expected) < 600
    assert sorted((a, part[b]) for a, b in links.to_numpy()) == sorted(expected)


def test_top_k_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(2)
    rows = [(k, [float(x) for x in draw.normal(size=4)]) for k in range(60)]
    rows += [(k, rows[10][1]) for k in range(60, 90)]
    odd = [(100, None), (101, [1.0, None, 0.0, 0.0]), (102, [float("nan"), 0.0, 0.0, 0.0]), (103, [float("inf"), 0.0, 0.0, 0.0])]
    vectors = top_k.integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = top_k.top_k(vectors.where("vec_id % 10 = 0"), vectors, 5).orderBy("query_id", "rank").collect()
    whole = {k: np.floor(np.array(v) * 1024).astype(int) for k, v in rows}
    want = []
    for query in sorted(k for k in whole if k % 10 == 0):
        scores = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query)[:5]
        want += [(query, rank, k, -score) for rank, (score, k) in enumerate(scores, 1)]
    assert [tuple(r) for r in found] == want
    assert top_k.top_k(vectors.limit(0), vectors).count() == 0
    assert top_k.top_k(vectors.where("vec_id = 0"), vectors.where("vec_id < 4"), 9).count() == 3


def test_shards_are_near_equal_even_with_one_text_in_half_the_rows(spark, no_documents):
    rows = [(k, "same text again" if k % 2 else f"text {k} " * (k % 9)) for k in range(4000)] + [(None, None), (7, "")]
    found = sharding.shard(spark.createDataFrame(rows, "doc_id long, text string"), 4).toPandas()
    shards = found.groupby("shard").agg(size=("size", "sum"), n=("slot", "size"), slots=("slot", "nunique"), last=("slot", "max"))
    assert len(found) == len(rows) and len(shards) == 4
    assert (shards["slots"] == shards["n"]).all() and (shards["last"] == shards["n"] - 1).all()
    assert shards["size"].max() < 1.02 * shards["size"].min()
    assert sharding.shard(no_documents).count() == 0


@pytest.mark.parametrize("n", [400, 6000])
def test_equal_texts_share_a_shard_at_every_input_size(spark, n):
    rows = [(k, f"copied text {k // 2}" if k < n // 4 else f"text {k}") for k in range(n)]
    found = sharding.shard(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    pairs = found[found["doc_id"] < n // 4]
    assert pairs.groupby(pairs["doc_id"] // 2)["shard"].nunique().max() == 1
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()


def test_benchmark_items_are_found_in_long_documents(spark, no_documents):
    item = " ".join(f"q{k}" for k in range(30))
    long = " ".join(f"w{k}" for k in range(5000))
    texts = [f"{long} {item.upper()} {long}", item.replace("q3 ", "z "), item.replace("q15", "z").replace("q5 ", "z "), long, "", None, "too short"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, item), (3, None), (4, ""), (5, "too short")], "item_id long, text string")
    want = {(k, i) for k, text in enumerate(texts) for i, t in ((1, item), (5, "too short")) if len(shingles(t, 5) & shingles(text, 5)) * 100 >= 80 * len(shingles(t, 5))}
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(rows, items).collect()} == want
    assert {r["doc_id"] for r in decontamination.decontaminated(rows, items).collect()} == set(range(7)) - {k for k, _ in want}
    assert decontamination.find_items(no_documents, items).count() == 0
    assert decontamination.find_items(rows, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_inside_documents(spark):
    texts = ["so The answer is given here", "answer the", "seven", "a b c seven d e f", "the", "one two three four five", None]
    items = spark.createDataFrame([(1, "the answer"), (2, "Seven"), (3, "two three four five"), (4, "two four")], "item_id long, text string")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(rows, items).collect()}
    assert found == {(0, 1), (2, 2), (3, 2), (5, 3)}


def test_mixing_reaches_its_weights_and_loses_nothing(spark, documents, no_documents):
    texts = {"en": "the thing that", "de": "der schöne weg"}
    rows = [(k, " ".join([texts["de" if k % 5 == 0 else "en"]] * (3 + k % 4)), "de" if k % 5 == 0 else "en") for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rates = mixing.mixed_rates(table.select("doc_id", "text"), table.select(F.col("lang").alias("label"), "text"), {"en": 1, "de": 1})
    found = rates.join(table, "doc_id").groupBy("lang").agg(F.sum(F.col("tokens") * F.col("rate")).alias("n")).collect()
    assert found[0]["n"] == pytest.approx(found[1]["n"], rel=0.02)
    assert rates.agg(F.min("rate")).first()[0] >= 0
    mixed = mixing.mixed(documents, {"en": 1.0})
    assert mixed.columns == documents.columns and mixed.select("doc_id").distinct().count() == documents.count()
    assert mixing.mixed(no_documents).count() == 0


def labelled(spark, bad: list[str]):
    """Made-up sentences, a third of which hold one of the ``bad`` words."""
    draw = np.random.default_rng(6)
    syllables = ["ra", "to", "mi", "ne", "lu", "sa", "ke"]
    rows = []
    for k in range(600):
        words = ["".join(draw.choice(syllables, 3)) for _ in range(40)]
        if k % 3 == 0:
            words[k % 40] = bad[k % len(bad)]
        rows.append((int(k % 3 == 0), " ".join(words)))
    return spark.createDataFrame(rows, "label int, text string")


def test_toxicity_tolerates_inserted_letters(spark, documents, no_documents):
    model = toxicity.train(labelled(spark, ["blockhead", "dimwitted"]))
    texts = ["ra tomi blockhead sane", "ra tomi bl.ock.he-ad sane", "ratomi lusake", "", None]
    found = toxicity.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), *model)
    assert [r["score"] >= 0.5 for r in found.orderBy("doc_id").collect()] == [True, True, False, False, False]
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.without_toxic(documents, labels).count() == documents.count()  # nothing learnt, nothing dropped
    assert toxicity.score(no_documents, *model).count() == 0


def test_passages_end_with_their_text():
    texts = [b"ra tomi sane", b"dimwitted ra tomi", b"", b"so dimwitted", b"sane", b"dimwitted"]
    weights = np.zeros(1 << 20, np.float32)
    weights[[code[0] for code, _ in toxicity._subsequences(toxicity._letters(np.frombuffer(b"dimwitted", np.uint8)))]] = 1
    alone = [toxicity._worst(np.frombuffer(text, np.uint8), np.array([0, len(text)]), weights)[0][0] for text in texts]
    offsets = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
    together = toxicity._worst(np.frombuffer(b"".join(texts), np.uint8), offsets, weights)[0]
    assert together == pytest.approx(alone)
    assert [score > 0 for score in together] == [False, True, False, True, False, True]


def test_quality_learns_from_document_labels(spark, no_documents):
    rows = labelled(spark, ["%%%$$$&&&"]).withColumn("text", F.expr("if(label = 1, upper(text), text)"))
    model = quality.train(rows)
    found = quality.score(rows, model).groupBy("label").agg(F.min("score").alias("low"), F.max("score").alias("high")).collect()
    by_label = {r["label"]: r for r in found}
    assert by_label[1]["low"] > 0.5 > by_label[0]["high"]
    odd = quality.score(spark.createDataFrame([(1, ""), (2, None)], "doc_id long, text string"), model).collect()
    assert all(0 <= r["score"] <= 1 for r in odd)
    assert quality.score(no_documents, model).count() == 0
