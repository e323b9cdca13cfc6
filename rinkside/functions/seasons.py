"""Work on whole league-seasons with a single shuffle.

Running totals of a team, positions after a matchday and the two sides of a game
all stay within one league-season. Once its rows lie in one task, windows over any
of these need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LS = ["league", "season"]
# A league-season with more rows than this stays spread over the tasks.
ONE_TASK_ROWS = 5_000_000
# Tasks of about this many rows sort them in memory; larger ones write them to disk on the way.
TASK_ROWS = 250_000


def _together(rows: DataFrame, total: int) -> DataFrame:
    """``rows`` with each league-season in one task; ``total`` is their number, 0 if they are few."""
    spark = rows.sparkSession
    if total <= TASK_ROWS * spark.sparkContext.defaultParallelism:
        return rows.repartition(*LS)
    # with their number given, Spark does not merge the tasks into larger ones
    return rows.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TASK_ROWS), *LS)


def season_by_season(rows: DataFrame, build: Callable[[DataFrame, bool], DataFrame],
                     sizes: DataFrame | None = None, one_task_rows: int = ONE_TASK_ROWS) -> DataFrame:
    """``build(rows, together)`` over all league-seasons of ``rows``.

    ``together`` says that each league-season lies in one task. Those too large for it
    are built apart, with ``together`` false, and must give the same result. ``sizes`` holds
    rows to count league-seasons by, where ``rows`` are fewer but cost more to count.
    """
    counts = (rows if sizes is None else sizes).groupBy(*LS).count()
    is_large = F.col("count") > one_task_rows
    # one line for each large league-season, and one without names for all others
    names = [F.when(is_large, F.col(c)).alias(c) for c in LS]
    found = counts.groupBy(*names, is_large.alias("large")).agg(F.sum("count").alias("rows")).collect()
    total = sum(line["rows"] for line in found if not line["large"]) if sizes is None else 0
    found = [(line["league"], line["season"]) for line in found if line["large"]]
    if not found:
        return build(_together(rows, total), True)
    large = F.broadcast(rows.sparkSession.createDataFrame(found, counts.select(*LS).schema))
    usual = build(_together(rows.join(large, LS, "left_anti"), total), True)
    return usual.unionByName(build(rows.join(large, LS, "left_semi"), False))
