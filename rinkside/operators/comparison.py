"""Team-by-season comparison of seven season metrics, with heat bins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkside.functions.columns import SPECTATOR_METRICS, format_metric
from rinkside.operators.selectors import outside_preseason

COMPARISON_METRICS = (
    "avg_points", "avg_scored", "avg_conceded", "avg_spectators", "avg_spectators_away",
    "avg_points_home", "avg_points_away",
)
HEAT_BINS = 5
SPECTATOR_FLOOR = 4000.0
TEAM_COMPARISON_COLUMNS = ["league", "metric", "team", "season", "value", "formatted", "heat_bin"]


def heat_bin(value: Column, lo: Column, hi: Column, bins: int = HEAT_BINS) -> Column:
    """Equal-width bin 1..bins between ``lo`` and ``hi``; the last is open-ended.

    Edges are ``(hi - lo) * (i * (1 / bins)) + lo`` in doubles. Values below
    ``lo`` and NULL values get no bin; a flat range puts every value in the
    last bin.
    """
    step = F.lit(1.0) / F.lit(float(bins))
    edges = [(hi - lo) * (F.lit(float(i)) * step) + lo for i in range(bins)]
    expr = F.when(value.isNull() | (value < lo), F.lit(None).cast("int"))
    for i in range(bins - 1, 0, -1):
        expr = expr.when(value >= edges[i], F.lit(i + 1))
    return expr.otherwise(F.lit(1))


def heat_bins(cells: DataFrame, bins: int = HEAT_BINS, floor: float | None = None,
              partition=("league", "metric")) -> DataFrame:
    """Add ``heat_bin`` to long-form cells (``value``) per ``partition``.

    The range runs from ``floor`` (or the partition's minimum) to its
    maximum, over non-NULL values; each partition is one league's metric.
    """
    per_partition = Window.partitionBy(*partition)
    lo = F.lit(float(floor)) if floor is not None else F.min("value").over(per_partition)
    return cells.withColumn("heat_bin", heat_bin(F.col("value"), lo, F.max("value").over(per_partition), bins))


def pivot_seasons(cells: DataFrame, seasons: list[str] | None = None, value: str = "value") -> DataFrame:
    """Team x season matrix per league and metric, seasons ascending.

    A cell is NULL where the team has no row for that season. A (league,
    metric, team, season) that occurs twice fails the job instead of being
    silently aggregated. Pass ``seasons`` when known: otherwise Spark runs a
    separate job to find the pivot values.
    """
    keys = ["league", "metric", "team"]
    guarded = cells.withColumn(
        "_cells", F.count(F.lit(1)).over(Window.partitionBy(*keys, "season"))
    ).withColumn(
        value,
        F.when(F.col("_cells") > 1, F.raise_error(F.lit("duplicate team-season cell in pivot"))).otherwise(F.col(value)),
    )
    ordered = sorted(seasons) if seasons is not None else None
    return guarded.groupBy(*keys).pivot("season", ordered).agg(F.first(value))


def select_metric(season_metrics: DataFrame, metric: str) -> DataFrame:
    """One comparison metric, validated, in long form."""
    if metric not in COMPARISON_METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {COMPARISON_METRICS}")
    return season_metrics.where(outside_preseason()).select(
        "league", F.lit(metric).alias("metric"), "team", "season", F.col(metric).cast("double").alias("value")
    )


def team_season_matrix(comparison: DataFrame) -> DataFrame:
    """One line per league, metric and team with a cell for every season of the league.

    ``seasons`` lists the league's seasons in order and ``values`` the team's
    value in each, NULL where it has none. Both are as long as the league has
    seasons. Two rows for one cell raise an error.
    """
    seasons = comparison.groupBy("league").agg(F.sort_array(F.collect_set("season")).alias("seasons"))
    cells = comparison.groupBy("league", "metric", "team").agg(
        F.map_from_entries(F.collect_list(F.struct("season", "value"))).alias("cells")
    )
    return cells.join(seasons, "league").select(
        "league", "metric", "team", "seasons",
        F.transform("seasons", lambda season: F.try_element_at("cells", season)).alias("values"),
    )


def team_comparison(season_metrics: DataFrame, metrics=COMPARISON_METRICS) -> DataFrame:
    """Every league, metric, team and season cell with its text and heat bin.

    The bin range is taken per league and metric with a window; a league's
    table holds its teams times its seasons, so each window partition is
    small and the metrics unpivot without a join.
    """
    for metric in metrics:
        if metric not in COMPARISON_METRICS:
            raise ValueError(f"unknown metric {metric!r}; expected one of {COMPARISON_METRICS}")
    long = (
        season_metrics.where(outside_preseason())
        .select("league", "team", "season", *[F.col(m).cast("double").alias(m) for m in metrics])
        .unpivot(["league", "team", "season"], list(metrics), "metric", "value")
    )
    per_metric = Window.partitionBy("league", "metric")
    spectators = F.col("metric").isin(*SPECTATOR_METRICS)
    lo = F.when(spectators, F.lit(SPECTATOR_FLOOR)).otherwise(F.min("value").over(per_metric))
    hi = F.max("value").over(per_metric)
    return long.withColumns(
        {
            "formatted": format_metric(F.col("value"), F.col("metric")),
            "heat_bin": heat_bin(F.col("value"), lo, hi),
        }
    ).select(*TEAM_COMPARISON_COLUMNS)
