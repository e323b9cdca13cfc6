"""Stretches of steady form in each team's results."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.operators.selectors import outside_preseason
from rinkside.operators.standings import played_rows

STRETCH_COST = 20.0
EQUAL_COST = 1e-6
FORM_CHANGE_COLUMNS = "team string, stretch int, first_date date, last_date date, games bigint, avg_points double"


def steady_stretches(points: np.ndarray, stretch_cost: float = STRETCH_COST) -> list[int]:
    """Ends of the consecutive stretches into which ``points`` divide at the lowest cost.

    A stretch costs ``stretch_cost`` plus the squared differences of its points from
    their mean. Among equal costs the fewest stretches win, then the division
    whose stretch ends, and so the next starts, earlier where two first differ.
    The best division of every tail is found from the last game back.
    """
    n = len(points)
    sums = np.concatenate([[0.0], np.cumsum(points)])
    squares = np.concatenate([[0.0], np.cumsum(np.square(points, dtype=np.float64))])
    cost, count, end = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    lengths = np.arange(1, n + 1)
    for start in range(n - 1, -1, -1):
        spread = squares[start + 1 :] - squares[start] - np.square(sums[start + 1 :] - sums[start]) / lengths[: n - start]
        total = spread + stretch_cost + cost[start + 1 :]
        cost[start] = total.min()
        equal = np.flatnonzero(total <= cost[start] + EQUAL_COST)
        best = equal[np.argmin(count[start + 1 + equal])]  # the first of the fewest
        count[start], end[start] = count[start + 1 + best] + 1, start + 1 + best
    ends, at = [], 0
    while at < n:
        at = int(end[at])
        ends.append(at)
    return ends


def _team_stretches(games: pd.DataFrame) -> pd.DataFrame:
    games = games.sort_values(["date", "matchday", "game_key", "h_a"])
    points, dates = games["points"].to_numpy(np.float64), games["date"].to_numpy()
    ends = steady_stretches(points)
    starts = [0, *ends[:-1]]
    return pd.DataFrame({
        "team": games["team"].iloc[0], "stretch": range(1, len(ends) + 1),
        "first_date": dates[starts], "last_date": dates[np.array(ends) - 1],
        "games": np.subtract(ends, starts), "avg_points": [points[a:b].mean() for a, b in zip(starts, ends, strict=True)],
    })


def form_change_points(team_games: DataFrame) -> DataFrame:
    """Every team's stretches of steady form over all its seasons outside preseason.

    A team's history is one sequence of at most a few games a week, so it fits in
    a task however many teams there are.
    """
    games = played_rows(team_games).where(outside_preseason()).where(F.col("points").isNotNull())
    return games.select("team", "date", "matchday", "game_key", "h_a", "points").groupBy("team").applyInPandas(_team_stretches, FORM_CHANGE_COLUMNS)
