"""League-seasons are built with one shuffle, and alike when they are too large for one task."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rinkside.functions import seasons
from rinkside.operators import published
from rinkside.operators.feed import current_games, valid_deliveries
from rinkside.operators.team_games import team_games
from rinkside.plans.refresh import build_team_games, ingest_feed, materialized_store, stored_table
from rinkside.sources.store import LatestStep, TableStore, list_dirs, shared_work_dir
from tests.helpers import feed_row, feed_tables, rows_of


def shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning" in line for line in plan.splitlines())


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up results and corrections of three league-seasons, the preseason being the largest."""
    draw = random.Random(11)
    rows = []
    for game in range(1, 121):
        league, season, clubs = draw.choice([("shl", "2023/24", "ABCD"), ("shl", "2024/25", "ABCD")] + 2 * [("preseason", "2024/25", "ABCDEFGHIJ")])
        home, away = draw.sample(clubs, 2)
        for version in range(1, draw.randrange(2, 4)):
            scores = (draw.randrange(5), draw.randrange(5), False) if draw.random() < 0.9 else ()
            rows.append(feed_row(game, game % 9 + 1, "2024-09-05", home, away, *scores, league=league, season=season, version=version))
    return feed_tables(spark, rows)


@pytest.fixture(scope="module")
def games(made_up):
    return current_games(made_up.game_feed, made_up.leagues, made_up.teams).checkpoint()


def test_team_games_shuffle_the_games_once(games):
    assert shuffles(team_games(games)) == 1


@pytest.mark.parametrize("limit", [0, 40])
def test_large_league_seasons_give_the_same_rows(games, monkeypatch, limit):
    usual = rows_of(team_games(games))
    whole = seasons.season_by_season
    monkeypatch.setattr("rinkside.operators.team_games.season_by_season", lambda *args: whole(*args, one_task_rows=limit))
    assert rows_of(team_games(games)) == usual


@pytest.mark.parametrize("limit", [0, 40])
def test_published_tables_of_large_league_seasons(made_up, monkeypatch, limit):
    valid = valid_deliveries(made_up.game_feed, made_up.leagues, made_up.teams).checkpoint()
    usual = published.table_as_published(valid)
    # by game and by league-season, both planned for the totals and again, to be reused, for the days
    assert shuffles(usual) == 4
    whole = seasons.season_by_season
    monkeypatch.setattr("rinkside.operators.published.season_by_season", lambda *args, **more: whole(*args, **more, one_task_rows=limit))
    assert rows_of(published.table_as_published(valid)) == rows_of(usual)


def test_steps_keep_only_their_latest_state(spark):
    latest = LatestStep(spark, "steps-test")
    state = spark.range(3)
    for _ in range(3):
        state = latest.keep(state.selectExpr("id + 1 as id"))
    assert sorted(row.id for row in state.collect()) == [3, 4, 5]
    assert len([name for name in list_dirs(spark, f"{shared_work_dir(spark)}/rinkside") if name.startswith("steps-test")]) == 1


def test_only_the_tables_that_a_report_reads_are_built(spark, made_up, tmp_path):
    for name in ("game_feed", "leagues", "teams"):
        getattr(made_up, name).write.parquet(f"{tmp_path}/{name}.parquet")
    assert stored_table(spark, str(tmp_path), "current_games").count() > 0
    store = materialized_store(spark, str(tmp_path), "current_games")
    assert store.latest_version("team_games") is None
    assert stored_table(spark, str(tmp_path), "team_headtohead").columns == ["team", "opponent", "games", "avg_points"]
    assert store.committed_versions("current_games") == store.committed_versions("team_games") == [1]


def test_stored_games_of_a_league_season_lie_side_by_side(spark, made_up, tmp_path):
    stored = ingest_feed(TableStore(spark, str(tmp_path)), made_up.game_feed, made_up.leagues, made_up.teams)
    keys = stored.select(F.input_file_name().alias("file"), "league", "season", "home_team").collect()
    for file in {row.file for row in keys}:
        order = [row[1:] for row in keys if row.file == file]
        assert order == sorted(order)


def test_tables_built_in_portions_hold_every_row(spark, made_up, games, monkeypatch, tmp_path):
    written = []
    write = TableStore.write

    def counted(store, name, df, *args, **more):
        def parts():
            for part in [df] if hasattr(df, "schema") else df:
                assert store.latest_version(name) is None  # no reader sees a table that is not whole
                written.append(name)
                yield part
        return write(store, name, parts(), *args, **more)

    monkeypatch.setattr("rinkside.sources.store.PORTION_ROWS", 40)
    monkeypatch.setattr(TableStore, "write", counted)
    store = TableStore(spark, str(tmp_path))
    current = ingest_feed(store, made_up.game_feed, made_up.leagues, made_up.teams)
    assert rows_of(current) == rows_of(games)
    assert rows_of(build_team_games(store, current)) == rows_of(team_games(games))
    assert written.count("current_games") > 1 and written.count("team_games") > 1


def test_tasks_of_large_tables_stay_small(games, monkeypatch):
    usual = rows_of(team_games(games))
    monkeypatch.setattr(seasons, "TASK_ROWS", 1)
    assert rows_of(team_games(games)) == usual
    assert team_games(games).rdd.getNumPartitions() == games.count()
