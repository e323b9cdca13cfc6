"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents of equal shingle sets form a class, and one of each class goes on.
Signatures that agree in a band share a bucket. Pairs from a bucket are
compared a batch of hash values at a time; a pair is dropped as soon as the
posterior probability that it is similar enough falls below the accepted
chance of a miss, and what survives is verified on the full shingle sets.

Only components matter, not every link: in each round a few pivots of a
bucket meet the members that are not yet in their component, then leave the
bucket. A bucket closes when its members are connected or compared, so a group
of thousands of copies costs a few comparisons each instead of all pairs.
After the first round, the shingles that only one of the remaining documents
holds bound how similar it can be to any other. Texts that share a long passage
but fall short of the threshold are told apart by that, not pair by pair. What
then remains of large buckets is compared block against block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.llm.arrays import ASCII_LOWER, SpanHash, mixed, words
from rinkside.llm.components import components
from rinkside.llm.storage import free_name, numbered, saved, saved_alone, table
from rinkside.llm.texts import map_texts

BAND_MISS = 5e-8  # accepted chance that a pair at the threshold misses all bands
HASHES = 512  # the first of them make the bands; all are compared by their last byte
BATCH = 64
MISS = 1e-6
CROWD = 64  # buckets with more members left after the first round are compared in blocks
BLOCK_ROWS, BLOCK_SHINGLES = 512, 250_000
IDS_IN_TASKS = 4_000_000  # up to so many ids are sent to every task to pick texts by, so the texts are not shuffled
_FACTORS = mixed(np.arange(1, HASHES + 1)).astype(np.uint32) | np.uint32(1)
_OFFSETS = mixed(np.arange(1001, HASHES + 1001)).astype(np.uint32)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in one array, and where each text's begin.

    Words are lower-cased in A-Z. A text with fewer words than ``width`` is one
    shingle, a text without words has none.
    """
    starts, ends, first = words(raw, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    sequence = SpanHash(SpanHash(ASCII_LOWER[raw]).spans(starts, ends))
    n = np.diff(first)
    counts = np.where(n > 0, np.maximum(n - width + 1, 1), 0)
    at = np.concatenate([[0], np.cumsum(counts)])
    begin = np.arange(at[-1]) - np.repeat(at[:-1] - first[:-1], counts)
    hashes = sequence.spans(begin, np.minimum(begin + width, np.repeat(first[1:], counts)))
    owner = np.repeat(np.arange(len(n)), counts)
    order = np.lexsort((hashes, owner))
    hashes = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(n)))])


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands of how many hash values find a pair of this similarity; at most four values a band."""
    for rows in (4, 3, 2, 1):
        alike = (percent / 100) ** rows
        bands = 1 if alike >= 1 else ceil(log(BAND_MISS) / log(1 - alike)) if alike > 0 else HASHES + 1
        if bands * rows <= HASHES:
            return bands, rows
    raise ValueError(f"{HASHES} hash values cannot find pairs that are {percent} % alike")


def _signatures(width: int, percent: int):
    count, rows = band_shape(percent)

    def sign(raw: np.ndarray, offsets: np.ndarray) -> dict:
        hashes, at = shingle_sets(raw, offsets, width)
        n = np.diff(at)
        full = np.flatnonzero(n)
        begin = at[:-1][full]
        bands, sketch = np.zeros((len(n), count * rows), np.uint32), np.zeros((len(n), HASHES), np.uint8)
        if len(full):
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            for k in range(HASHES):
                least = np.minimum.reduceat(short * _FACTORS[k] + _OFFSETS[k], begin)
                sketch[full, k] = least * np.uint32(0x9E3779B1) >> np.uint32(24)
                if k < bands.shape[1]:
                    bands[full, k] = least
        prints = np.zeros((2, len(n)), np.int64)
        if len(full):
            prints[0, full] = np.add.reduceat(hashes, begin).view(np.int64)
            prints[1, full] = np.add.reduceat(mixed(hashes), begin).view(np.int64)
        return {"n_shingles": n, "f1": prints[0], "f2": prints[1], "buckets": list(_buckets(bands.reshape(-1, count, rows))), "sketch": [row.tobytes() for row in sketch]}

    return sign


def _buckets(rows: np.ndarray) -> np.ndarray:
    """One bucket for each band of each signature."""
    bucket = np.broadcast_to(np.arange(rows.shape[1], dtype=np.uint64), rows.shape[:2])
    for k in range(rows.shape[2]):
        bucket = mixed(bucket * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return bucket.view(np.int64)


def fewest_matches(similarity: float, miss: float = MISS) -> list[int]:
    """How many of the first 64, 128, ... hash values must agree for a pair to go on.

    With a uniform prior, the chance that the similarity is at least s after m
    of n values agreed is that of at most m successes in n + 1 draws at s.
    """
    limits = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        limits.append(m)
    return limits


def _likely(limits: list[int]):
    """Compare signatures a batch at a time and keep the pairs that stay likely."""

    def likely(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            agreed = np.zeros(len(frame), np.int64)
            for k, limit in enumerate(limits):
                batch = slice(k * BATCH, (k + 1) * BATCH)
                left, right = (
                    np.frombuffer(b"".join(s[batch] for s in frame[side]), np.uint8).reshape(-1, BATCH) for side in ("sa", "sb")
                )
                agreed += (left == right).sum(1)
                frame, agreed = frame[agreed >= limit], agreed[agreed >= limit]
            yield frame[["a", "b"]]

    return likely


def _linked(percent: int):
    """Keep the pairs whose full sets satisfy 100 * shared >= percent * union."""

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = []
            for one, two in zip(frame["ha"], frame["hb"], strict=True):
                one, two = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield frame.loc[keep, ["a", "b"]]

    return linked


def _both(pairs: DataFrame, values: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Put the value of node a and that of node b beside each pair."""
    for node, name in zip("ab", names, strict=True):
        pairs = pairs.join(values.toDF(node, name), node)
    return pairs.select("a", "b", *names)


def near_duplicates(documents: DataFrame, width: int = 2, percent: int = 80) -> DataFrame:
    """Replace the text of ``documents`` (doc_id, text) by n_shingles, component_id and kept.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest
    doc_id that links lead to and ``kept`` marks that document. Texts without
    words are linked with nothing. Rows that share an id are one document, and
    a row without an id is linked only if its set equals another's.
    """
    signed = saved(map_texts(documents.select("doc_id", "text"), "n_shingles bigint, f1 bigint, f2 bigint, buckets array<bigint>, sketch binary", _signatures(width, percent)), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("f1", "f2").agg(F.min("doc_id").alias("node"))
    classes = saved(classes, "classes")
    heads = signed.join(classes.where("node IS NOT NULL").select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    heads = saved(heads.where("n_shingles > 0").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("node"), "buckets", "sketch"), "class-heads")
    labels = _label(heads, documents.select("doc_id", "text"), width, percent)

    found = (
        signed.drop("buckets", "sketch")
        .join(classes, ["f1", "f2"], "left")
        .join(labels, "node", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("label", "node")).otherwise(F.col("doc_id")))
    )
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _label(heads: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare bucket members round by round; returns (node, label) of the heads linked to a smaller one."""
    spark = heads.sparkSession
    limits = fewest_matches(percent / 100)
    members = saved(heads.select("node", "buckets").select("node", F.explode("buckets").alias("bucket")), "bucket-members")
    members = members.join(members.groupBy("bucket").count().where("count > 1").select("bucket"), "bucket")
    members = saved(members.withColumns({"size": F.lit(None).cast("bigint"), "own": F.lit(None).cast("bigint")}), "bucket-members")
    labels = spark.createDataFrame([], "node bigint, label bigint")
    sets, pivots = None, 1
    while True:
        placed = members.join(labels, "node", "left").select("bucket", "node", "size", "own", F.coalesce("label", "node").alias("part"))
        draw = F.xxhash64("node", F.lit(pivots))
        state = placed.groupBy("bucket").agg(
            F.count("*").alias("n"),
            F.min("part").alias("low"),
            F.max("part").alias("high"),
            F.sum("size").alias("volume"),
            F.min("own").alias("least_own"),
            F.min(F.struct("own", draw.alias("draw"), "node", "part")).alias("first"),
        )
        placed = placed.join(state.where("low <> high").select("bucket", "n", "volume", "least_own", "first"), "bucket")
        placed = saved(placed.where(_may_link(percent, F.col("size") - F.col("own"), F.col("size") + F.col("least_own"))), "open-buckets")
        if placed.isEmpty():
            return labels
        crowded = None
        if pivots == 4:  # the buckets that stay open after this are small, and only get smaller
            crowded = _linked_in_blocks(placed.where(F.col("n") > CROWD), heads, sets, limits, percent)
            placed = placed.where(F.col("n") <= CROWD)
        chance: Column = F.pmod(draw, F.lit(1 << 30)) / float(1 << 30)
        is_pivot = (F.col("node") == F.col("first.node")) | (chance < F.lit(pivots - 1) / F.col("n"))
        chosen = placed.where(is_pivot).select("bucket", *(F.col(c).alias(f"pivot_{c}") for c in ("node", "part", "size", "own")))
        shared = F.least(F.col("size") - F.col("own"), F.col("pivot_size") - F.col("pivot_own"))
        pairs = (
            placed.join(chosen, "bucket")
            .where((F.col("part") != F.col("pivot_part")) & _may_link(percent, shared, F.col("size") + F.col("pivot_size") - shared))
            .select(F.least("node", "pivot_node").alias("a"), F.greatest("node", "pivot_node").alias("b"))
            .distinct()
        )
        likely = saved(_both(pairs, heads.select("node", "sketch"), ("sa", "sb")).mapInPandas(_likely(limits), "a bigint, b bigint"), "likely-pairs")
        compared = sets or _sets(texts, likely.select(F.explode(F.array("a", "b")).alias("doc_id")), width)
        new = _both(likely, compared, ("ha", "hb")).mapInPandas(_linked(percent), "a bigint, b bigint")
        new = saved(new if crowded is None else new.unionByName(crowded), "verified-links")
        if not new.isEmpty():
            labels = components(new.unionByName(labels.toDF("a", "b")))
        members = placed.where(~is_pivot).select("bucket", "node", "size", "own")
        if sets is None:
            sets = _sets(texts, members.select(F.col("node").alias("doc_id")), width)
            members = saved(members.select("bucket", "node").join(_own_shingles(sets), "node"), "bucket-members")
        pivots *= 4


def _linked_in_blocks(placed: DataFrame, heads: DataFrame, sets: DataFrame, limits: list[int], percent: int) -> DataFrame:
    """Links (a, b) between the parts of crowded buckets, without a row for each pair.

    Each node belongs to one block of its largest bucket, and every two blocks
    that meet in some bucket are compared in one task of bounded size.
    """
    home = F.max(F.struct("n", "bucket", "volume", (F.col("part") == F.col("first.part")).alias("main"))).alias("home")
    nodes = placed.groupBy("node").agg(home, F.first("part").alias("part"))
    blocks = F.ceil(F.greatest(F.col("home.n") / BLOCK_ROWS, F.col("home.volume") / BLOCK_SHINGLES)).cast("bigint")
    nodes = saved(nodes.select("node", "part", F.xxhash64("home.bucket", "home.main", F.pmod(F.xxhash64("node"), blocks)).alias("block")), "blocks")
    present = placed.join(nodes.select("node", "block"), "node").groupBy("bucket", "block").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    other = present.select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("block", "low", "high")))
    meeting = (
        present.join(other, "bucket")
        .where("block <= other_block AND least(low, other_low) <> greatest(high, other_high)")
        .select(F.col("block").alias("one"), F.col("other_block").alias("two"))
        .distinct()
    )
    meeting = meeting.withColumn("block", F.explode(F.array_distinct(F.array("one", "two"))))
    content = nodes.join(heads.select("node", "sketch"), "node").join(sets.withColumnRenamed("doc_id", "node"), "node")
    return meeting.join(content, "block").groupBy("one", "two").applyInPandas(_compared_blocks(limits, percent), "a bigint, b bigint")


def _compared_blocks(limits: list[int], percent: int):
    """Prune by sketches, verify on full sets; one link from a node to each other part is enough."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        nodes, part = frame["node"].to_numpy(), frame["part"].to_numpy()
        left = np.flatnonzero(frame["block"] == frame["one"])
        right = np.flatnonzero(frame["block"] == frame["two"])
        sketch = np.ascontiguousarray(np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(len(frame), -1).T)
        likely = part[left][:, None] != part[right]
        agreed = np.zeros(likely.shape, np.uint16)
        for k, limit in enumerate(limits):
            for values in sketch[k * BATCH : (k + 1) * BATCH]:
                agreed += values[left][:, None] == values[right]
            likely &= agreed >= limit
            some = np.ix_(likely.any(1), likely.any(0))
            left, right, likely, agreed = left[likely.any(1)], right[likely.any(0)], likely[some], agreed[some]
        if not likely.size:
            return pd.DataFrame({"a": nodes[:0], "b": nodes[:0]})
        size = frame["hashes"].str.len().to_numpy() // 8
        shared = _shared(frame["hashes"], size, left, right)
        linked = likely & (100 * shared >= percent * (size[left][:, None] + size[right] - shared))
        links = pd.DataFrame({"a": nodes[left[np.nonzero(linked)[0]]], "b": nodes[right[np.nonzero(linked)[1]]], "part": part[right[np.nonzero(linked)[1]]]})
        return links.drop_duplicates(["a", "part"])[["a", "b"]]

    return compare


def _shared(sets: pd.Series, size: np.ndarray, left: np.ndarray, right: np.ndarray, columns: int = 4096) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each of ``right``, some columns at a time."""
    _, codes, holders = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True, return_counts=True)
    common = holders > 1
    owner = np.repeat(np.arange(len(size)), size)[common[codes]]
    codes = (np.cumsum(common) - 1)[codes[common[codes]]]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    shared = np.zeros((len(left), len(right)), np.int64)
    for first in range(0, int(common.sum()), columns):
        some = slice(*np.searchsorted(codes, [first, first + columns]))
        holds = np.zeros((len(size), columns), np.float32)
        holds[owner[some], codes[some] - first] = 1
        shared += (holds[left] @ holds[right].T).astype(np.int64)
    return shared


def _may_link(percent: int, shared: Column, union: Column) -> Column:
    """Whether at most ``shared`` of at least ``union`` shingles can be enough; true while they are unknown."""
    return F.coalesce(100 * shared >= percent * union, F.lit(True))


def _chosen(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose doc_id is in ``ids``."""
    ids = saved(ids.distinct(), "chosen-ids")
    return texts.join(F.broadcast(ids) if ids.count() <= IDS_IN_TASKS else ids, "doc_id", "left_semi")


def _sets(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(doc_id, hashes): the stored shingle sets of the documents in ``ids``."""
    return saved(map_texts(_chosen(texts, ids), "hashes binary", _stored_sets(width)).dropDuplicates(["doc_id"]), "shingle-sets")


def _own_shingles(sets: DataFrame) -> DataFrame:
    """(node, size, own): the size of each set and how many of its shingles no other set holds.

    A pair shares none of these, which bounds its similarity from above.
    """

    def explode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for node, hashes in zip(frame["doc_id"], frame["hashes"], strict=True):
                yield pd.DataFrame({"node": node, "shingle": np.frombuffer(hashes, np.int64)})

    holders = sets.mapInPandas(explode, "node bigint, shingle bigint").groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node"))
    own = holders.where("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    sizes = sets.select(F.col("doc_id").alias("node"), (F.octet_length("hashes") / 8).cast("bigint").alias("size"))
    return sizes.join(own, "node", "left").select("node", "size", F.coalesce("own", F.lit(0)).cast("bigint").alias("own"))


def _stored_sets(width: int):
    def store(raw: np.ndarray, offsets: np.ndarray) -> dict:
        hashes, at = shingle_sets(raw, offsets, width)
        return {"hashes": [hashes[i:j].tobytes() for i, j in zip(at[:-1], at[1:], strict=True)]}

    return store


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, stored: bool = False) -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    Rows are told apart by their place in the table, so those without an id,
    or with the same one, are judged one by one. The smallest doc_id of a group
    stays; a row without an id stays only if the whole group has none. Say
    ``stored`` if ``documents`` is a table as read from files; it need not be copied then.
    """
    number = free_name(documents, "row_number")
    rows = numbered(documents, number, stored)

    def lost_rows() -> DataFrame:
        found = near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"), width, percent)
        names = rows.select(F.col(number).alias("row"), "doc_id")
        groups = found.select(F.col("doc_id").alias("row"), "component_id").join(names, "row")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
        kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row")
        return groups.select("row").join(kept, "row", "left_anti").withColumnRenamed("row", number)

    lost = saved_alone(documents.sparkSession, lost_rows, "near-duplicates")
    return rows.join(lost, number, "left_anti").select(*documents.columns)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all ``documents`` whose two-word shingles are 80 % alike."""
    return near_duplicates(table(spark, data_dir, "documents"), 2, 80)
