"""Attendance at every level, stretches of form and reachable places against exhaustive search on made-up rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from rinkside.operators import attendance, elimination, form
from rinkside.operators.feed import current_games
from rinkside.operators.team_games import team_games
from tests.helpers import feed_row, feed_tables


def test_attendance_of_merged_cells(spark):
    draw = random.Random(3)
    rows = []
    for game in range(1, 3001):
        home, away = draw.sample(["A", "B", "C"], 2)
        crowd = None if draw.random() < 0.1 or home == "C" else draw.randrange(3000)
        scores = (1, 0, False) if draw.random() < 0.95 else ()
        day = f"2024-09-{draw.randrange(1, 29):02}"
        rows.append(feed_row(game, 1, day, home, away, *scores, league=draw.choice(["one", "two"]), spectators=crowd if scores else None))
    inputs = feed_tables(spark, rows)
    clubs = spark.createDataFrame([("A", 2000), ("B", 0), ("C", 500)], "team string, arena_capacity int")
    current = current_games(inputs.game_feed, inputs.leagues, inputs.teams)
    found = {tuple(r)[:4]: r for r in attendance.attendance_cube(attendance.attendance_cells(current, clubs)).collect()}
    games = [(r.league, r.season, r.home_team, r.date.isoweekday(), r.spectators) for r in current.where("status = 'final'").collect()]
    kept = {key for g in games for key in itertools.product(*[(value, None) for value in g[:4]])}
    assert set(found) == kept
    for key, row in found.items():
        mine = [g for g in games if all(k is None or k == value for k, value in zip(key, g, strict=False))]
        crowds = sorted(g[4] for g in mine if g[4] is not None)
        seated = [g[4] for g in mine if g[4] is not None and g[2] == "A"]
        assert (row.games, row.counted, row.spectators) == (len(mine), len(crowds), sum(crowds))
        assert row.avg_spectators == (sum(crowds) / len(crowds) if crowds else None)
        assert row.fill_rate == (sum(seated) / (2000 * len(seated)) if seated else None)
        if crowds:
            middle, slack = -(-len(crowds) // 2), max(1, 0.01 * len(crowds))
            assert any(abs(rank - middle) <= slack for rank, crowd in enumerate(crowds, 1) if crowd == row.median_spectators)
        else:
            assert row.median_spectators is None


@pytest.mark.parametrize("stretch_cost", [0.5, 2.0, 4.0])
def test_stretches_equal_exhaustive_search(stretch_cost):
    draw = np.random.default_rng(5)
    for _ in range(60):
        points = draw.choice([0, 1, 2, 3], int(draw.integers(1, 11)))
        n = len(points)
        options = []
        for cuts in itertools.product([False, True], repeat=n - 1):
            ends = [at + 1 for at, cut in enumerate(cuts) if cut] + [n]
            parts = [points[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            options.append((sum(((part - part.mean()) ** 2).sum() + stretch_cost for part in parts), len(ends), ends))
        least = min(cost for cost, _, _ in options)
        assert form.steady_stretches(points, stretch_cost) == min(option[1:] for option in options if option[0] <= least + 1e-6)[1]


def test_form_changes_over_seasons(spark):
    # made-up: thirty wins, then thirty defeats a season later, for A; B is the mirror
    rows = [feed_row(k, k + 1, f"20{23 + k // 30}-{k % 30 // 28 + 10}-{k % 28 + 1:02}", "A", "B", *((2, 0) if k < 30 else (0, 2)), False,
                     season=("2023/24", "2024/25")[k // 30]) for k in range(60)]
    inputs = feed_tables(spark, rows)
    found = form.form_change_points(team_games(current_games(inputs.game_feed, inputs.leagues, inputs.teams))).collect()
    assert sorted((r.team, r.stretch, str(r.first_date)[:4], r.games, r.avg_points) for r in found) == [
        ("A", 1, "2023", 30, 3.0), ("A", 2, "2024", 30, 0.0), ("B", 1, "2023", 30, 0.0), ("B", 2, "2024", 30, 3.0)
    ]


def test_reachable_places_equal_all_endings():
    draw = np.random.default_rng(7)
    for _ in range(60):
        n = int(draw.integers(2, 6))
        points = draw.integers(0, 8, n)
        games = np.zeros((n, n), np.int64)
        pairs = [tuple(draw.choice(n, 2, replace=False)) for _ in range(int(draw.integers(1, 6)))]
        for a, b in pairs:
            games[a, b] += 1
            games[b, a] += 1
        best, worst = [n] * n, [1] * n
        for ending in itertools.product(range(4), repeat=len(pairs)):
            final = points.copy()
            for (a, b), won in zip(pairs, ending, strict=True):
                final[a] += won
                final[b] += 3 - won
            for team in range(n):
                others = np.delete(final, team)
                best[team] = min(best[team], 1 + int((others > final[team]).sum()))
                worst[team] = max(worst[team], 1 + int((others >= final[team]).sum()))
        assert elimination.reachable_places(points, games) == list(zip(best, worst, strict=True))
