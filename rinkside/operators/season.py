"""Season-level tables derived from the team-game table.

``team_season_metrics`` (one row per league, season and team),
``head_to_head`` (team against opponent over all seasons) and
``team_current_metrics`` (one row per team in the current season).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.functions.ranking import table_rank
from rinkside.functions.seasons import LS, season_by_season
from rinkside.operators.selectors import outside_preseason
from rinkside.schemas import REPORT_TABLE_SCHEMAS

PRESEASON = "preseason"

TEAM_SEASON_METRICS_COLUMNS = REPORT_TABLE_SCHEMAS["team_season_metrics"].names
HEAD_TO_HEAD_COLUMNS = REPORT_TABLE_SCHEMAS["team_headtohead"].names
TEAM_CURRENT_METRICS_COLUMNS = REPORT_TABLE_SCHEMAS["team_current_metrics"].names


def played() -> Column:
    return F.col("game_id").isNotNull()


def current_season(team_games: DataFrame) -> Column:
    """The greatest season in the team-game table, as a scalar subquery."""
    return team_games.select(F.max("season")).scalar()


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def team_season_metrics(team_games: DataFrame, leagues: DataFrame) -> DataFrame:
    """Final position, points, results and averages per league, season and team.

    Means are over played rows (home or away ones for the venue splits,
    non-NULL attendance of home or away games for the spectator means),
    unrounded and NULL without values. Teams without a played row get no
    position and zero counts. ``is_current_season`` marks the greatest
    season in the table.
    """
    home = F.col("h_a") == "home"
    away = F.col("h_a") == "away"
    totals = team_games.groupBy("league", "season", "team").agg(
        F.coalesce(F.sum(F.when(played(), F.col("points"))), F.lit(0)).cast("long").alias("points"),
        F.coalesce(F.sum(F.when(played(), F.col("score_team") - F.col("score_opponent"))), F.lit(0))
        .cast("long").alias("_goal_difference"),
        _count_if(played()).alias("nbr_played"),
        _count_if(played() & (F.col("result") == "win")).alias("nbr_win"),
        _count_if(played() & (F.col("result") == "draw")).alias("nbr_draw"),
        _count_if(played() & (F.col("result") == "lost")).alias("nbr_lost"),
        F.avg(F.when(played(), F.col("points"))).alias("avg_points"),
        F.avg(F.when(played() & home, F.col("points"))).alias("avg_points_home"),
        F.avg(F.when(played() & away, F.col("points"))).alias("avg_points_away"),
        F.avg(F.when(played(), F.col("score_team"))).alias("avg_scored"),
        F.avg(F.when(played(), F.col("score_opponent"))).alias("avg_conceded"),
        F.avg(F.when(played() & home, F.col("spectators"))).alias("avg_spectators"),
        F.avg(F.when(played() & away, F.col("spectators"))).alias("avg_spectators_away"),
    )
    groups = [*LS, "_has_played"]
    ranked = season_by_season(
        totals.withColumn("_has_played", F.col("nbr_played") > 0),
        lambda rows, together: table_rank(
            rows, groups, "points", "_goal_difference", materialize=True, together=together
        ),
        sizes=team_games,
    )
    short = leagues.select("league", "league_short").dropDuplicates(["league"])
    return (
        ranked.withColumn("table_position", F.when(F.col("_has_played"), F.col("table_position")))
        .join(short, on="league", how="left")
        .withColumn("is_current_season", F.col("season") == current_season(team_games))
        .select(*TEAM_SEASON_METRICS_COLUMNS)
    )


def head_to_head_totals(team_games: DataFrame) -> DataFrame:
    """Games met and points taken, per team and opponent, outside preseason; such totals can be added up."""
    return (
        team_games.where(played() & outside_preseason())
        .groupBy("team", "opponent")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("points").alias("points"))
    )


def head_to_head_means(totals: DataFrame) -> DataFrame:
    """Games met and mean points taken from their totals."""
    mean = F.col("points").cast("double") / F.col("games")
    return totals.withColumn("avg_points", mean).select(*HEAD_TO_HEAD_COLUMNS)


def head_to_head(team_games: DataFrame) -> DataFrame:
    """Games met and mean points taken, per team and opponent, outside preseason."""
    return head_to_head_means(head_to_head_totals(team_games))


def season_edges(team_games: DataFrame) -> DataFrame:
    """Per league, season and team outside preseason: number of rows, latest played and earliest unplayed game.

    "Latest" and "earliest" follow date, matchday, game key.
    """
    order = [F.col("date"), F.col("matchday"), F.col("game_key")]
    return team_games.where(outside_preseason()).groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.when(played(), F.struct(*order, "game", "result_details", "score"))).alias("latest"),
        F.min(F.when(~played(), F.struct(*order, "game"))).alias("next"),
    )


def current_metrics_of_edges(edges: DataFrame, season_metrics: DataFrame, season: Column) -> DataFrame:
    """One line per team with a row in ``season``, from its :func:`season_edges` and season metrics.

    A team with rows in several leagues is placed in the one with most rows,
    ties to the smaller code.
    """
    per_team = edges.where(F.col("season") == season).groupBy("team").agg(
        F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("league"))).alias("_home_league"),
        F.max("latest").alias("_prev"),
        F.min("next").alias("_next"),
    )
    standing = season_metrics.where(F.col("season") == season).select(
        "league", "team", "table_position", "points"
    )
    return (
        per_team.withColumn("league", F.col("_home_league.league"))
        .join(standing, on=["team", "league"], how="left")
        .select(
            "team", "league", "table_position", "points",
            F.col("_prev.game").alias("game_previous"),
            F.col("_prev.date").alias("date_previous"),
            F.col("_prev.result_details").alias("result_previous"),
            F.col("_prev.score").alias("score_previous"),
            F.col("_next.game").alias("game_next"),
            F.col("_next.date").alias("date_next"),
        )
    )


def team_current_metrics(team_games: DataFrame, season_metrics: DataFrame) -> DataFrame:
    """League, position, points, latest played and next unplayed game per team.

    Only rows of the current season outside preseason count; no wall clock is read.
    """
    season = current_season(team_games)
    rows = team_games.where(F.col("season") == season)
    return current_metrics_of_edges(season_edges(rows), season_metrics, season)
