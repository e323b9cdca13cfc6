"""Checks that fail a run before its table is used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateRowError(RuntimeError):
    """A table key occurs more than once."""


def assert_one_row_per_side(team_games: DataFrame) -> None:
    """Fail when a (game_key, h_a) pair repeats; a game's two rows are counted together before any shuffle."""
    sides = [F.count_if(F.col("h_a") == side).alias(side) for side in ("home", "away")]
    repeated = team_games.groupBy("game_key").agg(*sides).where("home > 1 OR away > 1").limit(1).collect()
    if repeated:
        raise DuplicateRowError(f"team_games: key ['game_key', 'h_a'] repeats, e.g. {repeated[0].asDict()}")


def assert_unique(df: DataFrame, key: list[str], table: str) -> None:
    """Fail when ``key`` repeats in ``df``; one aggregation over the key columns."""
    repeated = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicateRowError(f"{table}: key {key} repeats, e.g. {repeated[0].asDict()}")
