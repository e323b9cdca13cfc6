"""Laws the derived tables must obey on real inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rinkside.operators import season
from rinkside.operators.feed import current_games
from rinkside.operators.team_games import team_games
from rinkside.sources.feed import load_feed_tables
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return load_feed_tables(spark, small_dir)


@pytest.fixture(scope="module")
def tg(inputs):
    return team_games(current_games(inputs.game_feed, inputs.leagues, inputs.teams)).cache()


def test_goals_scored_equal_conceded(tg):
    bad = (
        tg.where(F.col("game_id").isNotNull())
        .groupBy("league", "season")
        .agg(F.sum("score_team").alias("s"), F.sum("score_opponent").alias("c"))
        .where(F.col("s") != F.col("c"))
    )
    assert bad.count() == 0


def test_two_rows_per_game_and_points(tg):
    per_game = tg.groupBy("game_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("points").alias("pts"),
        F.max(F.when(F.col("game_id").isNotNull(), F.col("score_team") == F.col("score_opponent"))).alias("level"),
    )
    assert per_game.where(F.col("n") != 2).count() == 0
    played = per_game.where(F.col("pts").isNotNull())
    assert played.where(F.col("level") & (F.col("pts") != 2)).count() == 0
    assert played.where(~F.col("level") & (F.col("pts") != 3)).count() == 0


def test_positions_are_one_to_n(tg):
    groups = tg.groupBy("league", "season", "matchday").agg(
        F.count(F.lit(1)).alias("n"), F.min("table_position").alias("lo"),
        F.max("table_position").alias("hi"), F.count_distinct("table_position").alias("d"),
    )
    assert groups.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0


def test_head_to_head_is_symmetric(tg):
    h2h = season.head_to_head(tg)
    back = h2h.select(
        F.col("opponent").alias("team"), F.col("team").alias("opponent"),
        F.col("games").alias("g2"), F.col("avg_points").alias("a2"),
    )
    joined = h2h.join(back, ["team", "opponent"])
    assert joined.count() == h2h.count()
    assert joined.where(F.col("games") != F.col("g2")).count() == 0
    total = F.col("avg_points") + F.col("a2")
    assert joined.where((total < 2 - 1e-9) | (total > 3 + 1e-9)).count() == 0


def test_independent_of_input_partitioning(spark, inputs, tg):
    shuffled = inputs.game_feed.repartition(13, F.rand(seed=7))
    again = team_games(current_games(shuffled, inputs.leagues, inputs.teams))
    assert rows_of(again) == rows_of(tg)
