"""Row selectors of the reports: which team-game rows a view is built from.

Every selector takes optional league, season or team arguments; leaving one
out keeps all of them, so the same code serves one league's page and the
all-leagues job. Filters on league and season reach the Parquet scan of a
stored team-game table (season is its partition column).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRESEASON = "preseason"
VENUES = ("total", "home", "away")


def _equals(column: str, value) -> Column:
    return F.lit(True) if value is None else (F.col(column) == F.lit(value))


def season_schedule(team_games: DataFrame, league: str | None = None, season: str | None = None) -> DataFrame:
    """All rows of a league-season, unplayed included."""
    return team_games.where(_equals("league", league) & _equals("season", season))


def played_games(team_games: DataFrame, league: str | None = None, season: str | None = None) -> DataFrame:
    """Rows of a league-season whose game is played (non-NULL ``game_id``)."""
    return season_schedule(team_games, league, season).where(F.col("game_id").isNotNull())


def venue_games(rows: DataFrame, venue: str = "total") -> DataFrame:
    """'home' or 'away' rows; 'total' keeps all."""
    if venue not in VENUES:
        raise ValueError(f"unknown venue {venue!r}; expected one of {VENUES}")
    return rows if venue == "total" else rows.where(F.col("h_a") == venue)


def last_n_games(rows: DataFrame, n: int = 0, partition_cols: Iterable[str] = ("league", "season", "team")) -> DataFrame:
    """Each team's ``n`` latest rows by date, matchday and game key (0 keeps all).

    The ``row_number() <= n`` filter is planned as a window group limit,
    which trims every task's rows before the sort.
    """
    if n <= 0:
        return rows
    latest_first = Window.partitionBy(*partition_cols).orderBy(
        F.col("date").desc(), F.col("matchday").desc(), F.col("game_key").desc()
    )
    return rows.withColumn("_latest", F.row_number().over(latest_first)).where(F.col("_latest") <= n).drop("_latest")


def matchday_snapshot(team_games: DataFrame, matchday: int | None = None, league: str | None = None) -> DataFrame:
    """Rows of one matchday across all seasons that carry a result.

    A team whose game of that matchday is postponed drops out.
    """
    return team_games.where(
        _equals("matchday", matchday) & _equals("league", league) & F.col("result").isNotNull()
    )


def exclude_seasons(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Drop the given (league, season) pairs, NULL-safe."""
    for league, season in pairs:
        df = df.where(~(F.col("league").eqNullSafe(league) & F.col("season").eqNullSafe(season)))
    return df


def home_rows(team_games: DataFrame) -> DataFrame:
    """One row per played game, seen from the home side."""
    return team_games.where((F.col("h_a") == "home") & F.col("game_id").isNotNull())


def outside_preseason(column: str = "league") -> Column:
    """Rows of real leagues; a NULL league is kept, as it is not the preseason."""
    return ~F.col(column).eqNullSafe(PRESEASON)


def team_game_history(team_games: DataFrame, team: str | None = None) -> DataFrame:
    """A team's rows in every season outside preseason, unplayed included."""
    return team_games.where(_equals("team", team) & outside_preseason())


def order_games(games: DataFrame) -> DataFrame:
    """League ascending, date descending, home team ascending, NULLs last."""
    return games.orderBy(
        F.col("league").asc_nulls_last(), F.col("date").desc_nulls_last(), F.col("home_team").asc_nulls_last()
    )
