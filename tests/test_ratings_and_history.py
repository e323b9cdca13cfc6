"""Ratings, tables as published and name suggestions against plain loops on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from rinkside.operators import name_repair, published
from rinkside.operators.feed import classify_feed, current_games, valid_deliveries
from rinkside.operators.team_games import team_games
from tests.helpers import feed_row, feed_tables, rows_of


@pytest.fixture(scope="module")
def scattered(spark):
    """Made-up results: two leagues linked by one preseason game, one that no game links, and a pair of its own."""
    draw = random.Random(4)
    rows = []

    def play(home, away, league, season):
        goals = [draw.randrange(6) for _ in range(2)]
        rows.append(feed_row(len(rows) + 1, 1 + len(rows) % 9, "2024-09-14", home, away, *goals, False, league=league, season=season))

    for season in ("2023/24", "2024/25"):
        for league, names in (("one", "ABCD"), ("two", "EFGHI"), ("three", "XYZ")):
            for home in names:
                for away in names:
                    if home != away and draw.random() < 0.8:
                        play(home, away, league, season)
        play("D", "E", "preseason", season)
        play("P", "Q", "preseason", season)
    rows.append(feed_row(999, 9, "2025-03-01", "A", "X", season="2024/25", league="one"))
    inputs = feed_tables(spark, rows)
    return team_games(current_games(inputs.game_feed, inputs.leagues, inputs.teams)).cache()


def edits(one: str, two: str) -> int:
    """Fewest insertions, deletions and replacements between two texts."""
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def test_name_suggestions_equal_all_pairs(spark):
    draw = random.Random(6)
    teams = ["Luleå HF", "Lulea HF", "Färjestad BK", "HV71", "HV7", "IF", "Ö", "Mora IK", "Mora IF"]
    unknown = ["luleå hf", "Lulå HF", "HV", "hv71x", "Färjstad  BK", "Nowhere", "", "é", "Mora I", "ÖÖÖ", "MORA IK"]
    for _ in range(25):
        letters = list(draw.choice(teams))
        for _ in range(draw.randrange(1, 4)):
            at = draw.randrange(len(letters) + 1)
            letters[at : at + draw.randrange(2)] = draw.choice(["", "x", "å"])
        unknown.append("".join(letters).strip())
    unknown = [name for name in dict.fromkeys(unknown) if name not in teams]
    rows = [feed_row(k, 1, "2024-09-14", f" {name} ", "HV71", 1, 0, False, version=v) for k, name in enumerate(unknown) for v in range(1, k % 3 + 2)]
    rows += [feed_row(500, 1, "2024-09-14", "Nowhere", "HV", 1, 0, False), feed_row(501, 1, "2024-09-14", "Nowhere", "x", 1, 0, False, status="FT")]
    inputs = feed_tables(spark, rows + rows[:4], teams=teams)
    found = name_repair.team_name_suggestions(classify_feed(inputs.game_feed, inputs.leagues, inputs.teams), inputs.teams)
    expected = []
    for k, name in enumerate(unknown):
        deliveries = k % 3 + 1 + (name in ("Nowhere", "HV"))
        distance = {team: edits(name.lower(), team.lower()) for team in teams}
        nearest = min(distance.values())
        close = [team for team in teams if distance[team] == nearest <= 2]
        expected += [(name, team, nearest, deliveries) for team in close] or [(name, None, None, deliveries)]
    assert rows_of(found) == sorted(expected, key=repr)
