"""The places each team can still reach, given the games its rivals have yet to play against each other.

Every open game deals three points to its two sides. To find a team's best place
it wins all its own games, and the points of all others are shifted along their
open games, as a flow, until as few teams as possible end above it. Where the
flow stops, the teams that it reached hold more points among themselves than
they may, so one of them must end above; each is tried. The worst place is the
same problem for the points that the others miss.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.operators.selectors import outside_preseason

GAME_POINTS = 3
LS = ["league", "season"]
ELIMINATION_COLUMNS = "league string, season string, team string, points bigint, games_left bigint, best_position int, worst_position int"


def overfull_teams(games: np.ndarray, room: np.ndarray, kept: frozenset[int]) -> set[int] | None:
    """None if the points of all ``games`` can be dealt so that no ``kept`` team gets more than its ``room``.

    Otherwise teams of which at least one must get more. ``games[i, j]`` counts the
    games between two teams; teams outside ``kept`` take any number of points.
    """
    inside = sorted(kept)
    points = GAME_POINTS * games[np.ix_(inside, inside)]
    share = np.triu(points // 2)
    share += np.triu(points - share, 1).T  # share[i, j]: what i gets of its games with j
    excess = share.sum(axis=1) - room[inside]
    for first in range(len(inside)):
        while excess[first] > 0:
            came_from, queue, goal = {first: first}, [first], None
            for at in queue:
                for to in np.flatnonzero(share[at]).tolist():
                    if to not in came_from:
                        came_from[to] = at
                        queue.append(to)
                        if excess[to] < 0:
                            goal = to
                            break
                if goal is not None:
                    break
            if goal is None:
                return {inside[at] for at in came_from}
            way = [goal]
            while way[-1] != first:
                way.append(came_from[way[-1]])
            moves = [(giver, taker) for taker, giver in zip(way, way[1:], strict=False)]
            amount = min(excess[first], -excess[goal], *[share[giver, taker] for giver, taker in moves])
            for giver, taker in moves:
                share[giver, taker] -= amount
                share[taker, giver] += amount
            excess[first] -= amount
            excess[goal] += amount
    return None


def most_within(games: np.ndarray, room: np.ndarray) -> int:
    """The greatest number of teams that can all stay within their ``room`` of points."""
    sets = {frozenset(np.flatnonzero(room >= 0).tolist())}
    while True:
        smaller = set()
        for kept in sets:
            overfull = overfull_teams(games, room, kept)
            if overfull is None:
                return len(kept)
            smaller |= {kept - {team} for team in overfull}
        sets = smaller


def reachable_places(points: np.ndarray, games: np.ndarray) -> list[tuple[int, int]]:
    """(best, worst) place of every team, from points so far and open games between each two."""
    places = []
    for team in range(len(points)):
        others = np.delete(np.arange(len(points)), team)
        rest = games[np.ix_(others, others)]
        against = games[others, team]
        most = points[team] + GAME_POINTS * games[team].sum()
        stay_below = most_within(rest, most - points[others])
        # a rival that wins against the team ends level or above if it misses few enough of its other points
        may_miss = points[others] + GAME_POINTS * (against + rest.sum(axis=1)) - points[team]
        reach = most_within(rest, may_miss)
        places.append((len(others) - stay_below + 1, reach + 1))
    return places


def _league_places(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("team").reset_index(drop=True)
    number = {team: at for at, team in enumerate(rows["team"])}
    games = np.zeros((len(rows), len(rows)), np.int64)
    for at, opponents in enumerate(rows["open_opponents"]):
        for opponent in opponents:
            games[at, number[opponent]] += 1
    places = reachable_places(rows["points"].to_numpy(np.int64), games)
    best, worst = zip(*places, strict=True)
    return rows.drop(columns="open_opponents").assign(best_position=best, worst_position=worst)


def exact_elimination(team_games: DataFrame) -> DataFrame:
    """Best and worst place of every team in the league-seasons that are not finished.

    ``best_position`` is one more than the fewest teams that must end with more
    points, ``worst_position`` one more than the most that can end with at least as
    many, over all endings together. Goal difference plays no part. A league
    table is one group, and the preseason, which has no end of teams, is left out.
    """
    unplayed = F.col("game_id").isNull()
    rows = team_games.where(outside_preseason()).groupBy(*LS, "team").agg(
        F.coalesce(F.sum(F.when(~unplayed, F.col("points"))), F.lit(0)).cast("long").alias("points"),
        F.count_if(unplayed).alias("games_left"), F.collect_list(F.when(unplayed, F.col("opponent"))).alias("open_opponents"),
    )
    unfinished = rows.groupBy(*LS).agg(F.sum("games_left").alias("left")).where(F.col("left") > 0).select(*LS)
    return rows.join(unfinished, LS, "left_semi").groupBy(*LS).applyInPandas(_league_places, ELIMINATION_COLUMNS)
