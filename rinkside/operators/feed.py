"""Validation of feed deliveries and the current-games table.

A delivery is checked against six rules, in order; the first it breaks is
its rejection reason. Valid deliveries are reduced to one row per game, the
highest version, which is what every report reads ("current games").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkside.schemas import CURRENT_GAMES_COLUMNS

# Status texts a delivery may carry, compared exactly (case and spaces matter).
VALID_STATUSES = ("scheduled", "postponed", "final")

# Rejection reasons in the order the rules are checked.
REJECT_REASONS = ("status", "league", "team", "same_team", "matchday", "score")

# Registries of up to this many names are sent to every task.
REGISTRY_IN_TASKS = 1_000_000

FEED_VALIDATION_COLUMNS = ["game_id", "version", "status", "league", "reason"]


def _registry_keys(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def _score_broken(status: Column) -> Column:
    home, away, overtime = F.col("home_score"), F.col("away_score"), F.col("overtime")
    final_broken = (
        home.isNull()
        | away.isNull()
        | overtime.isNull()
        | (home < 0)
        | (away < 0)
        | (overtime & (F.abs(home - away) != 1))
    )
    other_broken = home.isNotNull() | away.isNotNull() | overtime.isNotNull()
    return F.coalesce(F.when(status == "final", final_broken).otherwise(other_broken), F.lit(True))


def _found(marker: str) -> Column:
    return F.coalesce(F.col(marker), F.lit(False))


def _with_registry_flags(rows: DataFrame, leagues: DataFrame, teams: DataFrame, in_tasks: bool = False) -> DataFrame:
    known_league = _registry_keys(leagues, "league", "_known_league").withColumn("_league_ok", F.lit(True))
    known_home = _registry_keys(teams, "team", "_known_home").withColumn("_home_ok", F.lit(True))
    known_away = _registry_keys(teams, "team", "_known_away").withColumn("_away_ok", F.lit(True))
    if in_tasks:
        known_league, known_home, known_away = map(F.broadcast, (known_league, known_home, known_away))
    return (
        rows.join(known_league, rows["league"] == known_league["_known_league"], "left")
        .join(known_home, F.col("home_team") == known_home["_known_home"], "left")
        .join(known_away, F.col("away_team") == known_away["_known_away"], "left")
        .withColumns(
            {
                "_league_ok": _found("_league_ok"),
                "_teams_ok": _found("_home_ok") & _found("_away_ok"),
            }
        )
        .drop("_known_league", "_known_home", "_home_ok", "_known_away", "_away_ok")
    )


def registry_checks(rows: DataFrame, leagues: DataFrame, teams: DataFrame) -> DataFrame:
    """Registry verdicts per distinct (league, home_team, away_team) of ``rows``.

    A season of a league repeats the same few hundred pairings, so the
    distinct triples are far fewer than deliveries. The three registry
    lookups run on the triples; the feed itself is joined once, to the
    verdicts. Spark broadcasts a side only when its size estimate is below
    the broadcast threshold and shuffles otherwise.
    """
    triples = rows.select("league", "home_team", "away_team").distinct()
    return _with_registry_flags(triples, leagues, teams)


def classify_feed(feed: DataFrame, leagues: DataFrame, teams: DataFrame) -> DataFrame:
    """Feed rows with team names trimmed and ``reject_reason`` (NULL if valid).

    A streamed feed looks each delivery up in the registries directly
    (stream-static joins), and so does a batch feed whose registries fit into
    every task: the feed is then not shuffled. With larger registries a batch
    feed checks its distinct triples once.
    """
    rows = feed.withColumns({"home_team": F.trim("home_team"), "away_team": F.trim("away_team")})
    if feed.isStreaming:
        rows = _with_registry_flags(rows, leagues, teams)
    elif leagues.count() + teams.count() <= REGISTRY_IN_TASKS:
        rows = _with_registry_flags(rows, leagues, teams, in_tasks=True)
    else:
        checks = registry_checks(rows, leagues, teams)
        rows = rows.join(checks, on=["league", "home_team", "away_team"], how="left")
    status = F.col("status")
    reason = (
        F.when(~F.coalesce(status.isin(*VALID_STATUSES), F.lit(False)), F.lit("status"))
        .when(~_found("_league_ok"), F.lit("league"))
        .when(~_found("_teams_ok"), F.lit("team"))
        .when(F.col("home_team") == F.col("away_team"), F.lit("same_team"))
        .when(~F.coalesce(F.col("matchday") >= 1, F.lit(False)), F.lit("matchday"))
        .when(_score_broken(status), F.lit("score"))
    )
    return rows.withColumn("reject_reason", reason).drop("_league_ok", "_teams_ok")


def rejected_deliveries(classified: DataFrame) -> DataFrame:
    """The rejected rows of :func:`classify_feed`, each delivery once."""
    return (
        classified.where(F.col("reject_reason").isNotNull())
        .select("game_id", "version", "status", "league", F.col("reject_reason").alias("reason"))
        .dropDuplicates(["game_id", "version"])
    )


def feed_validation(feed: DataFrame, leagues: DataFrame, teams: DataFrame) -> DataFrame:
    """Every invalid delivery once, with the first rule it breaks.

    The reported status and league are the delivery's own text.
    """
    return rejected_deliveries(classify_feed(feed, leagues, teams))


def valid_deliveries(feed: DataFrame, leagues: DataFrame, teams: DataFrame) -> DataFrame:
    """Valid feed rows, names trimmed, with the feed's columns."""
    classified = classify_feed(feed, leagues, teams)
    return classified.where(F.col("reject_reason").isNull()).select(*CURRENT_GAMES_COLUMNS)


def latest_version(rows: DataFrame) -> DataFrame:
    """One row per ``game_id``: its highest version.

    Rows sharing ``game_id`` and ``version`` are identical, so which of them
    survives does not matter. The ``row_number() = 1`` filter is planned as a
    window group limit, which keeps only each game's best row on the map side
    before the shuffle.
    """
    by_game = Window.partitionBy("game_id").orderBy(F.col("version").desc())
    return (
        rows.withColumn("_version_rank", F.row_number().over(by_game))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def current_games(feed: DataFrame, leagues: DataFrame, teams: DataFrame) -> DataFrame:
    """The latest valid delivery of every game that has one."""
    return latest_version(valid_deliveries(feed, leagues, teams))


def merge_current_games(stored: DataFrame | None, valid_rows: DataFrame) -> DataFrame:
    """Upsert valid deliveries into stored current games; higher version wins.

    Merging the feed in any split gives the same table as one pass over it.
    """
    rows = valid_rows.select(*CURRENT_GAMES_COLUMNS)
    if stored is not None:
        rows = stored.select(*CURRENT_GAMES_COLUMNS).unionByName(rows)
    return latest_version(rows)


def is_played(status: Column | None = None) -> Column:
    """A current game is played when its status is 'final'."""
    return (F.col("status") if status is None else status) == "final"
