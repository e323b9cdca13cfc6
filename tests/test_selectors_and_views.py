"""Row selectors, single views and the pivot guard on made-up inputs."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rinkside.functions.columns import result_letters
from rinkside.operators import comparison, selectors
from rinkside.operators.feed import current_games
from rinkside.operators.team_games import team_games
from tests.helpers import GOLDEN_GAMES, feed_row, feed_tables


@pytest.fixture(scope="module")
def golden(spark):
    t = feed_tables(spark, GOLDEN_GAMES)
    return team_games(current_games(t.game_feed, t.leagues, t.teams)).cache()


@pytest.fixture(scope="module")
def long_season(spark):
    # Made-up: team A plays 7 home and 7 away games against B.
    rows = []
    for md in range(1, 15):
        home, away = ("A", "B") if md % 2 else ("B", "A")
        rows.append(feed_row(md, md, f"2024-09-{md + 10:02d}", home, away, md % 4, (md + 1) % 3, False))
    t = feed_tables(spark, rows)
    return team_games(current_games(t.game_feed, t.leagues, t.teams)).cache()


def test_venue_then_last_n(long_season):
    home_five = selectors.last_n_games(selectors.venue_games(selectors.played_games(long_season), "home"), 5)
    a_rows = sorted(r.matchday for r in home_five.where(F.col("team") == "A").collect())
    assert a_rows == [5, 7, 9, 11, 13]


def test_matchday_snapshot_and_exclusion(golden):
    snap = selectors.matchday_snapshot(golden, 3, "shl")
    assert sorted(r.team for r in snap.collect()) == ["A", "D"]
    assert selectors.exclude_seasons(snap, [("shl", "2024/25")]).count() == 0


def test_order_games(golden):
    games = selectors.order_games(
        selectors.home_rows(golden).select("league", "date", F.col("team").alias("home_team"), "game_id")
    )
    assert [r.game_id for r in games.collect()] == [7, 8, 5, 3, 4, 1, 2]


def test_pivot_seasons(spark):
    cells = spark.createDataFrame(
        [("l", "avg_points", "A", "2023/24", 1.0), ("l", "avg_points", "A", "2024/25", 2.0),
         ("l", "avg_points", "B", "2024/25", 3.0)],
        "league string, metric string, team string, season string, value double",
    )
    matrix = {r.team: r for r in comparison.pivot_seasons(cells, ["2024/25", "2023/24"]).collect()}
    assert matrix["B"]["2023/24"] is None and matrix["A"]["2024/25"] == 2.0
    assert comparison.pivot_seasons(cells).columns == ["league", "metric", "team", "2023/24", "2024/25"]
    doubled = cells.unionByName(cells.limit(1))
    with pytest.raises(PySparkException):
        comparison.pivot_seasons(doubled, ["2023/24", "2024/25"]).collect()


def test_heat_bins_frame(spark):
    cells = spark.createDataFrame(
        [("l", "m", 1.0), ("l", "m", 2.0), ("l", "m", 3.0), ("l", "m", None)], "league string, metric string, value double"
    )
    assert sorted((r.value, r.heat_bin) for r in comparison.heat_bins(cells).collect() if r.value) == [
        (1.0, 1), (2.0, 3), (3.0, 5)
    ]
