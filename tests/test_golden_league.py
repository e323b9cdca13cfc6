"""A four-team league small enough to check every report by hand."""

from __future__ import annotations

import pytest
from rinkside.operators.feed import current_games
from rinkside.operators.team_games import team_games
from tests.helpers import GOLDEN_GAMES, feed_tables


@pytest.fixture(scope="module")
def golden(spark):
    t = feed_tables(spark, GOLDEN_GAMES)
    return team_games(current_games(t.game_feed, t.leagues, t.teams)).cache()


def test_form_never_borrows(golden):
    forms = {(r.team, r.matchday): r.last_5_games for r in golden.collect()}
    assert forms[("B", 1)] == "lost"
    assert forms[("B", 3)] is None


def test_pregame_split(golden):
    rows = {(r.team, r.matchday): (r.points_ahead_pregame, r.points_behind_pregame) for r in golden.collect()}
    assert rows[("A", 1)] == (None, None)
    # After matchday 1: A 3 pts (+2), D 2 pts (+1), C 1 pt (-1), B 0 pts (-2).
    assert rows[("A", 2)] == (0, None)
    assert rows[("C", 2)] == (None, 3)
    assert rows[("B", 3)] == (None, None)
