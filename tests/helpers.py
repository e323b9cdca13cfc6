"""Builders for small, hand-made inputs and result comparison."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from rinkside.schemas import GAME_FEED_SCHEMA, LEAGUES_SCHEMA, TEAMS_SCHEMA
from rinkside.sources.feed import FeedTables

_FEED_FIELDS = [f.name for f in GAME_FEED_SCHEMA.fields]


def feed_row(game_id, matchday, date, home, away, home_score=None, away_score=None, overtime=None,
             status=None, league="shl", season="2024/25", version=1, updated_at=None, spectators=None,
             periodscore=None, note=None):
    """One feed delivery; status defaults to 'final' when scores are given."""
    if status is None:
        status = "final" if home_score is not None else "scheduled"
    if isinstance(date, str):
        date = dt.date.fromisoformat(date)
    if updated_at is None:
        updated_at = dt.datetime(2024, 7, 1) + dt.timedelta(minutes=game_id * 10 + version)
    values = dict(
        game_id=game_id, version=version, updated_at=updated_at, status=status, league=league,
        season=season, matchday=matchday, date=date, home_team=home, away_team=away,
        home_score=home_score, away_score=away_score, overtime=overtime, periodscore=periodscore,
        spectators=spectators, note=note,
    )
    return tuple(values[f] for f in _FEED_FIELDS)


def feed_tables(spark, rows, teams=None, leagues=None) -> FeedTables:
    """Feed, leagues and teams DataFrames from plain rows."""
    team_names = teams or sorted({r[8].strip() for r in rows} | {r[9].strip() for r in rows})
    league_codes = leagues or sorted({r[4] for r in rows})
    return FeedTables(
        game_feed=spark.createDataFrame(rows, GAME_FEED_SCHEMA),
        leagues=spark.createDataFrame(
            [(code, code[:3].upper(), 1, code) for code in league_codes], LEAGUES_SCHEMA
        ),
        teams=spark.createDataFrame([(t, "City", None, None, None) for t in team_names], TEAMS_SCHEMA),
    )


# A made-up league of four teams over four matchdays; one game is unplayed.
GOLDEN_GAMES = [
    feed_row(1, 1, "2024-09-14", "A", "B", 3, 1, False),
    feed_row(2, 1, "2024-09-14", "C", "D", 2, 3, True),
    feed_row(3, 2, "2024-09-17", "A", "C", 1, 2, False),
    feed_row(4, 2, "2024-09-17", "B", "D", 4, 0, False),
    feed_row(5, 3, "2024-09-20", "D", "A", 2, 1, True),
    feed_row(6, 3, "2024-09-20", "B", "C"),
    feed_row(7, 4, "2024-09-23", "B", "A", 0, 5, False),
    feed_row(8, 4, "2024-09-23", "D", "C", 1, 4, False),
]


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(data_dir: str, statement: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("game_feed", "leagues", "teams"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    return sorted((tuple(normalise(v) for v in r) for r in con.execute(statement).fetchall()), key=repr)
