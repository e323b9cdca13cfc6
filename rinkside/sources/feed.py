"""Typed readers for the game feed and the two registries.

Every reader applies the declared schema instead of inferring one, so a
file with a drifted type fails at read time rather than deep inside a job,
and only the columns a query selects are read (Parquet column pruning).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rinkside.schemas import GAME_FEED_SCHEMA, LEAGUES_SCHEMA, TEAMS_SCHEMA


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    return spark.read.format(fmt).schema(schema).load(path)


def read_game_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw feed of game deliveries with its declared schema."""
    return _read(spark, path, GAME_FEED_SCHEMA, fmt)


def read_teams(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The club registry."""
    return _read(spark, path, TEAMS_SCHEMA, fmt)


def read_leagues(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The league registry."""
    return _read(spark, path, LEAGUES_SCHEMA, fmt)


@dataclass(frozen=True)
class FeedTables:
    """The three inputs every job starts from."""

    game_feed: DataFrame
    leagues: DataFrame
    teams: DataFrame


def feed_paths(data_dir: str) -> dict[str, str]:
    """Locations of the three inputs inside one folder of Parquet files."""
    base = data_dir.rstrip("/")
    return {name: f"{base}/{name}.parquet" for name in ("game_feed", "leagues", "teams")}


def load_feed_tables(spark: SparkSession, data_dir: str) -> FeedTables:
    """Read ``game_feed``, ``leagues`` and ``teams`` from one folder."""
    paths = feed_paths(data_dir)
    return FeedTables(
        game_feed=read_game_feed(spark, paths["game_feed"]),
        leagues=read_leagues(spark, paths["leagues"]),
        teams=read_teams(spark, paths["teams"]),
    )
