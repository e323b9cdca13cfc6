"""League tables as they were known on any past day.

A delivery is known from the day it was sent until a higher version of its game
arrives. So every change of a game is a difference to the table: the new result
is added to both teams on that day, and the one it replaces is taken away.
Running sums of the differences give each table on every day on which something
in its league-season changed, and equal days in a row are joined to one span.
All of this stays within a league-season, so the changes are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkside.functions.ranking import table_rank
from rinkside.functions.seasons import season_by_season
from rinkside.operators.team_games import outcome_details, outcome_points

LS = ["league", "season"]
STANDING = ["table_position", "games", "points", "goal_difference"]
AS_PUBLISHED_COLUMNS = [*LS, "team", "known_from", "known_to", *STANDING]

_GAME = [*LS, "status", "home_team", "away_team", "home_score", "away_score", "overtime"]


def known_versions(valid: DataFrame) -> DataFrame:
    """Days (UTC) on which a game got a higher version than any before: the new state and the one it replaces.

    Of several deliveries on a day only the highest version counts. A lower version
    that arrives later is never known.
    """
    day = F.to_date(F.to_utc_timestamp("updated_at", F.current_timezone()))
    # by game first: the days of a game then need no shuffle of their own
    daily = valid.repartition("game_id").groupBy("game_id", day.alias("day")).agg(
        F.max("version").alias("version"), F.max_by(F.struct(*_GAME), "version").alias("state")
    )
    by_day = Window.partitionBy("game_id").orderBy("day")
    highest = F.max("version").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    return (
        daily.withColumn("highest", highest)
        .where("highest IS NULL OR version > highest")
        .select("day", "state", F.lag("state").over(by_day).alias("replaced"))
    )


def _side(team: str, own: str, other: str, sign: Column) -> Column:
    details = outcome_details(F.col(own), F.col(other), F.col("overtime"))
    return F.struct(
        F.col(team).alias("team"), sign.cast("long").alias("games"), (sign * outcome_points(details)).cast("long").alias("points"),
        (sign * (F.col(own) - F.col(other))).cast("long").alias("goal_difference"),
    )


def result_changes(versions: DataFrame) -> DataFrame:
    """Final results that come to count (``sign`` 1) or cease to (-1) on a day."""
    both = F.array(F.struct(F.col("state").alias("game"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("game"), F.lit(-1).alias("sign")))
    results = versions.select("day", F.explode(both).alias("change")).where("change.game.status = 'final'")
    return results.select("day", "change.sign", *[f"change.game.{c}" for c in _GAME if c != "status"])


def table_changes(results: DataFrame) -> DataFrame:
    """Games, points and goals that each team gains or loses per league-season and day."""
    sign = F.col("sign")
    sides = F.array(_side("home_team", "home_score", "away_score", sign), _side("away_team", "away_score", "home_score", sign))
    return (
        results.select("day", *LS, F.inline(sides))
        .groupBy(*LS, "team", "day")
        .agg(*[F.sum(c).alias(c) for c in STANDING[1:]])
        .where("games != 0 OR points != 0 OR goal_difference != 0")
    )


def table_as_published(valid: DataFrame) -> DataFrame:
    """Each team's place in its league table for every span of days on which it was known so.

    ``valid`` holds the feed's valid deliveries. ``known_to`` is NULL for what is known
    now. A team without a played game on a day has no line for it.
    """
    return season_by_season(result_changes(known_versions(valid)), _spans, sizes=valid)


def _spans(results: DataFrame, together: bool) -> DataFrame:
    changes = table_changes(results)
    by_day = Window.partitionBy(*LS, "team").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select(
        *LS, "team", F.col("day").alias("from_day"), F.lead("day").over(by_day).alias("until_day"),
        *[F.sum(c).over(so_far).alias(c) for c in STANDING[1:]],
    )
    # one short list of days per league-season, each with the next one
    days = changes.groupBy(*LS).agg(F.array_sort(F.collect_set("day")).alias("days")).select(
        *LS, F.transform("days", lambda day, at: F.struct(day.alias("day"), F.get("days", at + 1).alias("next_day"))).alias("days")
    )
    # a team's totals hold on every day of its league-season until they change again
    holds = F.filter("days", lambda d: (d["day"] >= F.col("from_day")) & (F.col("until_day").isNull() | (d["day"] < F.col("until_day"))))
    table = totals.where("games > 0").join(days, LS).select(*LS, "team", *STANDING[1:], F.inline(holds))
    ranked = table_rank(table, [*LS, "day"], "points", "goal_difference", materialize=True, together=together)
    same = F.struct("day", *STANDING).eqNullSafe(F.lag(F.struct("next_day", *STANDING)).over(by_day))
    return (
        ranked.withColumn("begins", F.when(same, 0).otherwise(1))
        .withColumn("span", F.sum("begins").over(so_far))
        .groupBy(*LS, "team", "span", *STANDING)
        .agg(F.min("day").alias("known_from"), F.date_sub(F.max_by("next_day", "day"), 1).alias("known_to"))
        .select(*AS_PUBLISHED_COLUMNS)
    )
