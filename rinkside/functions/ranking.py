"""Exact table positions that stay balanced when one group is huge.

A league table is a ``row_number`` over a group ordered by points, goal
difference and team. Done as a plain window, every row of a group must sit
in one task; the preseason holds every club of a season in one group, so it
would land on a single executor. Here the rank is split in two:

1. a histogram counts rows per group and *coarse* key (points, goal
   difference, ...); it is pre-aggregated on the map side and stays small;
   a running sum over it gives the number of rows ranked ahead of each
   coarse bucket;
2. every row is joined to its bucket's offset and numbered within its
   bucket only, so the largest task is one bucket, not one group.

``offset + row_number`` equals the plain window's ``row_number`` exactly.

The input is read twice (histogram and numbering). When it is the output
of shuffles or aggregates, ``materialize=True`` checkpoints it once to the
shared checkpoint folder, so it is neither computed twice nor recomputed
from the raw input after an executor loss.

Where each group already lies in one task (``together=True``), a plain window
numbers its rows there, without a further shuffle or copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkside.sources.store import shared_work_dir


def split_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    coarse: Sequence[tuple[Column, bool]],
    fine: Sequence[Column],
    out: str,
    materialize: bool = False,
    together: bool = False,
) -> DataFrame:
    """Add ``out`` = 1..N within ``group_cols``, no shared ranks.

    ``coarse`` lists the leading sort keys as ``(expression, descending)``;
    they must be non-NULL. ``fine`` are the remaining sort orders, applied
    within equal coarse keys; together they must order rows totally.
    """
    if together:
        leading = [expr.desc() if desc else expr.asc() for expr, desc in coarse]
        return df.withColumn(out, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*leading, *fine)))
    names = [f"_rank_key{i}" for i in range(len(coarse))]
    keyed = df.withColumns({name: expr for name, (expr, _) in zip(names, coarse)})
    if materialize:
        shared_work_dir(df.sparkSession)
        keyed = keyed.checkpoint(eager=True)
    order = [F.col(n).desc() if desc else F.col(n).asc() for n, (_, desc) in zip(names, coarse)]
    ahead = Window.partitionBy(*group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy(*group_cols, *names)
        .agg(F.count(F.lit(1)).alias("_rank_rows"))
        .withColumn("_rank_ahead", F.coalesce(F.sum("_rank_rows").over(ahead), F.lit(0)))
        .drop("_rank_rows")
    )
    within = Window.partitionBy(*group_cols, *names).orderBy(*fine)
    return (
        keyed.join(offsets, on=[*group_cols, *names], how="inner")
        .withColumn(out, (F.col("_rank_ahead") + F.row_number().over(within)).cast("int"))
        .drop(*names, "_rank_ahead")
    )


def table_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    points: str,
    goal_difference: str,
    team: str = "team",
    tie_break: Sequence[str] = (),
    out: str = "table_position",
    team_prefix: int = 2,
    materialize: bool = False,
    together: bool = False,
) -> DataFrame:
    """League-table position: points desc, goal difference desc, team asc.

    The first ``team_prefix`` characters of the team name join the coarse
    key: a character prefix orders like the full name in binary text order,
    so buckets of teams level on points are split further without changing
    the result. ``tie_break`` columns order rows equal on all three keys.
    """
    coarse = [(F.col(points), True), (F.col(goal_difference), True)]
    if team_prefix > 0:
        coarse.append((F.substring(F.col(team), 1, team_prefix), False))
    fine = [F.col(team).asc()] + [F.col(c).asc() for c in tie_break]
    return split_rank(df, group_cols, coarse, fine, out, materialize=materialize, together=together)


def list_order(df: DataFrame, order: Sequence[Column], out: str, previous: dict[str, str] | None = None) -> DataFrame:
    """Add ``out`` = 1..N over the whole table, sorted by ``order``.

    ``previous`` maps columns to the names under which the row before them in the
    list gives its value (NULL on the first row).

    The rows are sorted over all tasks and stored with their place in their
    task's stretch of the list. The stretches' lengths and last rows, one line for
    each task, give the rest, so no task sees the whole list.
    """
    previous = previous or {}
    shared_work_dir(df.sparkSession)
    # the upper bits of the id number the task, the lower 33 the row in it
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint(eager=True)
    placed = placed.withColumn("_stretch", F.shiftright("_at", 33))
    last = [F.max_by(F.struct(column), "_at").alias(f"_last_{column}") for column in previous]
    before = Window.partitionBy(F.lit(0)).orderBy("_stretch")
    stretches = placed.groupBy("_stretch").agg(F.count(F.lit(1)).alias("_rows"), *last).select(
        "_stretch", (F.sum("_rows").over(before) - F.col("_rows")).alias("_ahead"),
        *[F.lag(f"_last_{column}").over(before).alias(f"_last_{column}") for column in previous],
    )
    in_stretch = Window.partitionBy("_stretch").orderBy("_at")
    values = {
        name: F.coalesce(F.lag(F.struct(column)).over(in_stretch), F.col(f"_last_{column}"))[column]
        for column, name in previous.items()
    }
    position = F.col("_ahead") + (F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))) + 1
    return (
        placed.join(F.broadcast(stretches), "_stretch")
        .withColumns({out: position, **values})
        .drop("_at", "_stretch", "_ahead", *[f"_last_{column}" for column in previous])
    )
