"""Exact nearest neighbours by integer inner product.

Queries are taken in rounds of bounded size; each round is sent to all tasks
and scored against every row. Instead of sorting the scores, the place of each query's k-th best score is found with global
histograms: a first pass over a query's whole score range, then finer passes
inside the bin that holds the k-th score until the bin is one score wide.
A last pass keeps the scores above that threshold and, among those equal to
it, the smallest ids. What leaves a task is a histogram or at most k rows a
query, whatever the data holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkside.llm.storage import saved, table

SCALE = 1024
BINS = 1024
ROUND_QUERIES = 4096
ROW_BLOCK = 512


def integer_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(vec_id, v): floor(1024 * x) of every component.

    Rows without an id or vector, and vectors holding a null, NaN or infinite
    component, are left out.
    """
    doubles = F.transform(vector_column, lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return (
        vectors.select(F.col(id_column).cast("long").alias("vec_id"), doubles.alias("v"))
        .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull())
        .where(finite)
        .select("vec_id", F.transform("v", lambda x: F.floor(x * SCALE).cast("double")).alias("v"))
    )


def _blocks(frames: Iterator[pd.DataFrame], dims: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, matrix) of the rows with ``dims`` components, a block at a time."""
    for frame in frames:
        same = frame[frame["v"].str.len() == dims]
        for at in range(0, len(same), ROW_BLOCK):
            part = same.iloc[at : at + ROW_BLOCK]
            yield part["vec_id"].to_numpy(np.int64), np.stack(part["v"].to_numpy())


def _histogram(ids: np.ndarray, matrix: np.ndarray, low: np.ndarray, span: np.ndarray, width: np.ndarray) -> Callable:
    """Count each query's scores in [low, low + span) by bin; one small table leaves each task."""

    def histogram(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(ids), BINS + 1), np.int64)
        first = np.arange(len(ids))[:, None] * (BINS + 1)
        for row_ids, rows in _blocks(frames, matrix.shape[1]):
            place = (matrix @ rows.T).astype(np.int64) - low[:, None]
            outside = (place < 0) | (place >= span[:, None]) | (ids[:, None] == row_ids)
            place //= width[:, None]
            place[outside] = BINS
            counts += np.bincount((place + first).ravel(), minlength=counts.size).reshape(counts.shape)
        query, place = np.nonzero(counts[:, :BINS])
        yield pd.DataFrame({"query": query, "bin": place, "n": counts[query, place]})

    return histogram


def _best(ids: np.ndarray, matrix: np.ndarray, threshold: np.ndarray, k: int) -> Callable:
    """Scores above the threshold, of which there are under k a query, and the k smallest ids at it."""

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row_ids, rows in _blocks(frames, matrix.shape[1]):
            order = np.argsort(row_ids, kind="stable")
            row_ids, scores = row_ids[order], (matrix @ rows[order].T).astype(np.int64)
            other = ids[:, None] != row_ids
            equal = (scores == threshold[:, None]) & other
            equal &= np.cumsum(equal, axis=1) <= k
            query, place = np.nonzero(equal | ((scores > threshold[:, None]) & other))
            yield pd.DataFrame({"query_id": ids[query], "vec_id": row_ids[place], "score": scores[query, place]})

    return best


def _kth_bin(counts: DataFrame, need: np.ndarray) -> pd.DataFrame:
    """For each query the bin that holds its wanted score and the rank left inside the bin."""
    wanted = counts.sparkSession.createDataFrame(pd.DataFrame({"query": np.arange(len(need)), "need": need}))
    from_top = Window.partitionBy("query").orderBy(F.desc("bin"))
    return (
        counts.groupBy("query", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", F.sum("n").over(from_top) - F.col("n"))
        .join(wanted, "query")
        .where((F.col("above") < F.col("need")) & (F.col("above") + F.col("n") >= F.col("need")))
        .select("query", "bin", (F.col("need") - F.col("above")).alias("need"))
        .toPandas()
    )


def _round(queries: pd.DataFrame, rows: DataFrame, longest: float, k: int) -> DataFrame:
    """Candidates of one round of queries of equal length: all of the top k, and few more."""
    ids, matrix = queries["vec_id"].to_numpy(np.int64), np.stack(queries["v"].to_numpy())
    reach = np.ceil(np.sqrt((matrix**2).sum(1)) * longest).astype(np.int64) + 1  # no score lies further from 0
    low, span, need = -reach, 2 * reach + 1, np.full(len(ids), k)
    enough = np.ones(len(ids), bool)
    while span.max() > 1:
        width = -(-span // BINS)
        counts = rows.mapInPandas(_histogram(ids, matrix, low, span, width), "query long, bin long, n long")
        found = _kth_bin(counts, need)
        at = found["query"].to_numpy(np.int64)
        enough &= np.isin(np.arange(len(ids)), at)
        low[at] += found["bin"].to_numpy(np.int64) * width[at]
        need[at] = found["need"]
        span = width
    low[~enough] = -reach[~enough]  # fewer rows than asked for: keep them all
    return rows.mapInPandas(_best(ids, matrix, low, k), "query_id long, vec_id long, score long")


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of highest inner product for each query, ties to the smaller id.

    Both inputs hold (vec_id, v) as made by :func:`integer_vectors`; ids are
    distinct. A row never answers the query of the same id, and vectors are
    compared only with vectors of their length. Returns query_id, rank (from
    1), vec_id and score; all rows, if there are fewer than ``k``; no rows for
    empty inputs. Scores are exact while inner products stay below 2**53.
    """
    spark = rows.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = saved(rows.repartition(tasks), "vectors")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    lengths = {r["dims"]: r["longest"] for r in rows.groupBy(F.size("v").alias("dims")).agg(F.max(norm).alias("longest")).collect()}
    sizes = queries.groupBy(F.size("v").alias("dims")).count().where("dims > 0").collect()
    found = []
    for size in sorted(sizes):
        if size["dims"] not in lengths:
            continue
        rounds = -(-size["count"] // ROUND_QUERIES)
        for part in range(rounds):
            mine = (F.size("v") == size["dims"]) & (F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == part)
            chosen = queries.where(mine).toPandas()
            if len(chosen):
                found.append(saved(_round(chosen, rows, lengths[size["dims"]], k), "candidates"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for each row whose id is divisible by 100."""
    vectors = integer_vectors(table(spark, data_dir, "embeddings"))
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, 10)
