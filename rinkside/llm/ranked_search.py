"""Rank documents for short queries by the weighted terms they share.

Every document is reduced to how often it holds the queries' terms. These
counts are searched in blocks of documents. In a block each term has a posting
list: the documents that hold it, with the score it adds there (its impact).
A sparse table over each list answers which document has the highest impact in
any range. The search keeps intervals of documents in a queue, best bound first;
the bound of an interval is the sum of its terms' highest impacts. The first
interval is split at the document of the highest single impact, which is scored,
until no bound reaches the k-th best score. Short intervals are scored whole.

A term's weight is floor(1000 ln((2N + 2) / (2 df + 1))) for N documents, of
which df hold it. It adds weight * (10^9 tf div (1000 tf + 8 m)) to the score of a
document that holds it tf times, where m = 10 + (90 n N div L) for a document of n
terms in a table of L terms. Everything but the logarithm is integer arithmetic.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkside.llm.arrays import ASCII_LOWER, IS_PUNCTUATION, words
from rinkside.llm.storage import saved, table
from rinkside.llm.texts import map_texts

ROUND_ITEMS = 2048
WHOLE_INTERVAL = 256

_TERM = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
RESULT = "item_id bigint, doc_id bigint, score bigint"


def _count_terms(vocabulary: list[bytes]) -> Callable[[np.ndarray, np.ndarray], dict]:
    """Number of terms of each text, and which of the vocabulary it holds how often."""

    def count(raw: np.ndarray, offsets: np.ndarray) -> dict:
        starts, ends, first = words(raw, offsets, IS_PUNCTUATION)
        letters = np.ascontiguousarray(ASCII_LOWER[raw[~IS_PUNCTUATION[raw]]])
        bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
        terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
        number = pc.fill_null(pc.index_in(terms, value_set=pa.array(vocabulary, pa.large_binary())), -1).to_numpy()
        known = np.flatnonzero(number >= 0)
        text = np.searchsorted(first, known, side="right") - 1
        held, times = np.unique(text * len(vocabulary) + number[known], return_counts=True)
        cuts = np.searchsorted(held, np.arange(1, len(offsets) - 1) * len(vocabulary))
        return {"n": np.diff(first), "terms": np.split(held % len(vocabulary), cuts), "times": np.split(times, cuts)}

    return count


class _Block:
    """Posting lists of a block of documents, with a range-maximum table over their impacts."""

    def __init__(self, ids: np.ndarray, norm: np.ndarray, n_terms: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray):
        self.ids = ids
        place = np.repeat(np.arange(len(ids)), n_terms)
        order = np.lexsort((place, terms))
        self.place, times = place[order], times[order].astype(np.int64)
        self.keys = terms[order].astype(np.int64) * len(ids) + self.place  # ascending, so one search serves all lists
        self.impact = weights[terms[order]] * (1_000_000_000 * times // (1000 * times + 8 * norm[self.place]))
        self.best = [np.arange(len(order), dtype=np.int32)]
        width = 1
        while 2 * width <= min(len(ids), len(order)):
            one, two = self.best[-1][:-width], self.best[-1][width:]
            self.best.append(np.where(self.impact[one] >= self.impact[two], one, two))
            width *= 2

    def _ranges(self, terms: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        lists = terms * len(self.ids)
        low, high = np.searchsorted(self.keys, lists + start), np.searchsorted(self.keys, lists + end)
        held = high > low
        return low[held], high[held]

    def bound(self, terms: np.ndarray, start: int, end: int) -> tuple[int, int]:
        """The most that a document in [start, end) can score, and the document of the highest single impact."""
        low, high = self._ranges(terms, start, end)
        if not len(low):
            return 0, start
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        top = np.empty(len(low), np.int64)
        for step in np.unique(level):
            mine = level == step
            one, two = self.best[step][low[mine]], self.best[step][high[mine] - (1 << int(step))]
            top[mine] = np.where(self.impact[one] >= self.impact[two], one, two)
        impact = self.impact[top]
        return int(impact.sum()), int(self.place[top[impact.argmax()]])

    def scores(self, terms: np.ndarray, start: int, end: int) -> np.ndarray:
        """Exact scores of the documents in [start, end)."""
        low, high = self._ranges(terms, start, end)
        total = np.zeros(end - start, np.int64)
        for at, to in zip(low.tolist(), high.tolist(), strict=True):
            total[self.place[at:to] - start] += self.impact[at:to]
        return total

    def search(self, terms: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Put this block's best documents into ``best``, a heap of at most ``k`` (score, -doc_id)."""

        def offer(start: int, end: int) -> None:
            found = self.scores(terms, start, end)
            enough = np.flatnonzero(found >= max(best[0][0] if len(best) == k else 1, 1))
            for at in enough.tolist():
                entry = (int(found[at]), -int(self.ids[start + at]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                else:
                    heapq.heappushpop(best, entry)

        queue: list[tuple[int, int, int, int]] = []

        def enqueue(start: int, end: int) -> None:
            if start < end:
                most, split = self.bound(terms, start, end)
                if most > 0:
                    heapq.heappush(queue, (-most, start, end, split))

        enqueue(0, len(self.ids))
        while queue:
            most, start, end, split = heapq.heappop(queue)
            if len(best) == k and -most < best[0][0]:
                return
            if len(best) == k and -most == best[0][0] and -int(self.ids[start]) < best[0][1]:
                continue  # could only tie with documents of smaller id
            if end - start <= WHOLE_INTERVAL:
                offer(start, end)
                continue
            offer(split, split + 1)
            enqueue(start, split)
            enqueue(split + 1, end)


def _search_blocks(items: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, terms: int, k: int):
    """Best ``k`` documents of a task for each item; what was found in one block bounds the search in the next."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        for batch in batches:
            batch = batch.sort_by("doc_id")
            n = batch.column("n").to_numpy(zero_copy_only=False)
            held, times = batch.column("terms"), batch.column("times")
            block = _Block(
                batch.column("doc_id").to_numpy(), 10 + 90 * n * documents // terms, pc.list_value_length(held).to_numpy(),
                held.flatten().to_numpy(), times.flatten().to_numpy(), weights,
            )
            for (_, wanted), found in zip(items, best, strict=True):
                block.search(wanted, found, k)
        rows = [(item, -doc, score) for (item, _), found in zip(items, best, strict=True) for score, doc in found]
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["item_id", "doc_id", "score"], dtype=np.int64), preserve_index=False)

    return search


def _round(items: pd.DataFrame, documents: DataFrame, k: int) -> DataFrame | None:
    """Candidates of one round of items: each task's best ``k`` documents."""
    sets = {item: set().union(*[_TERM.findall(text.encode().lower()) for text in group]) for item, group in items.groupby("item_id")["text"]}
    vocabulary = sorted(set().union(*sets.values()))
    if not vocabulary:
        return None
    counts = saved(map_texts(documents, "n bigint, terms array<int>, times array<int>", _count_terms(vocabulary)).where("n > 0"), "term-counts")
    total = counts.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    holding = np.zeros(len(vocabulary))
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    if not total["documents"]:
        return None
    weights = np.floor(1000 * np.log((2 * total["documents"] + 2) / (2 * holding + 1))).astype(np.int64)
    number = {term: at for at, term in enumerate(vocabulary)}
    wanted = [(int(item), np.array(sorted(number[term] for term in terms), np.int64)) for item, terms in sets.items()]
    search = _search_blocks(wanted, weights, total["documents"], total["terms"], k)
    return counts.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, RESULT)


def ranked_documents(items: DataFrame, documents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of highest score for each item: item_id, rank (from 1), doc_id, score.

    ``items`` and ``documents`` hold an id and a ``text``; terms consist of letters,
    digits and characters beyond ASCII, and A-Z equal a-z. Only scores above 0
    count; ties go to the smaller doc_id. Item rows that share an id are one item;
    document rows that share one are ranked apart. Items without an id or term
    are left out. Documents without an id count in the statistics, but are not
    ranked; null texts have no terms.

    Items are taken in rounds of bounded size, each against all documents. The
    terms' statistics of a round are as small as its vocabulary.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    rounds = -(-items.select("item_id").distinct().count() // ROUND_ITEMS)
    found = []
    for part in range(rounds):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == part).toPandas()
        candidates = _round(chosen, documents, k) if len(chosen) else None
        if candidates is not None:
            found.append(saved(candidates, "ranked-candidates"))
    if not found:
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-ranked of all ``documents`` for each ``benchmark`` item."""
    return ranked_documents(table(spark, data_dir, "benchmark"), table(spark, data_dir, "documents"))
