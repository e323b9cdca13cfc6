"""The team-game table: two mirrored rows per current game, enriched.

Build order, one function per step so that each can be tested and reused:

``side_rows`` -> ``score_outcomes`` -> ``cumulative_points`` ->
``matchday_positions`` -> ``pregame_points``; :func:`team_games` chains them.

Every window stays within a league-season: running totals and form by team,
positions by matchday, the opponent's pregame position by game. So the games are
shuffled once, by league-season, before they become two rows each. Only a
league-season too large for one task is shuffled for every step, its positions
through the balanced :func:`rinkside.functions.ranking.table_rank`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkside.functions.ranking import table_rank
from rinkside.functions.seasons import season_by_season
from rinkside.schemas import GAME_FEED_SCHEMA, TEAM_GAMES_COLUMNS

# Points of each outcome: regulation win, overtime win, overtime loss, regulation loss, draw.
DEFAULT_POINTS = {"win": 3, "ot win": 2, "ot loss": 1, "lost": 0, "draw": 1}

TEAM_GAME_ROWS_COLUMNS = [
    "league", "season", "matchday", "date", "game_key", "game_id", "team", "opponent",
    "h_a", "game", "score", "periodscore", "score_team", "score_opponent", "goals_game",
    "spectators",
]
SCORE_OUTCOME_COLUMNS = [
    "result", "result_details", "win", "lost", "draw", "ot_win", "ot_lost", "points",
]
TEAM_SEASON = ["league", "season", "team"]
ROW_KEY = ["game_key", "h_a"]
_GAME_COLUMNS = [
    "league", "season", "matchday", "date", "game_id", "status", "home_team", "away_team",
    "home_score", "away_score", "overtime", "periodscore", "spectators",
]


def side_rows(current: DataFrame) -> DataFrame:
    """Two rows per current game, one per side, without a shuffle.

    ``game_key`` is the feed's game id on both rows; ``game_id`` is set only
    when the game is played (status 'final'). Game, score and period texts
    are in home-away order on both rows. The game's ``overtime`` flag is
    kept for :func:`score_outcomes`.
    """
    played = F.col("status") == "final"
    home, away = F.col("home_team"), F.col("away_team")
    sides = F.array(
        F.struct(
            F.lit("home").alias("h_a"), home.alias("team"), away.alias("opponent"),
            F.col("home_score").alias("score_team"), F.col("away_score").alias("score_opponent"),
        ),
        F.struct(
            F.lit("away").alias("h_a"), away.alias("team"), home.alias("opponent"),
            F.col("away_score").alias("score_team"), F.col("home_score").alias("score_opponent"),
        ),
    )
    score_text = F.concat(F.col("home_score").cast("string"), F.lit("-"), F.col("away_score").cast("string"))
    return current.select(
        "league", "season", "matchday", "date",
        F.col("game_id").alias("game_key"),
        F.when(played, F.col("game_id")).alias("game_id"),
        F.concat(home, F.lit(" - "), away).alias("game"),
        F.when(played, score_text).alias("score"),
        "periodscore",
        (F.col("home_score") + F.col("away_score")).alias("goals_game"),
        "spectators",
        "overtime",
        F.inline(sides),
    )


def team_game_rows(current: DataFrame) -> DataFrame:
    """The mirrored rows with exactly the team-game-row columns."""
    return side_rows(current).select(*TEAM_GAME_ROWS_COLUMNS)


def outcome_details(score_team: Column, score_opponent: Column, overtime: Column) -> Column:
    """'win', 'ot win', 'ot loss', 'lost' or 'draw' from a final score."""
    return (
        F.when(score_team == score_opponent, F.lit("draw"))
        .when((score_team > score_opponent) & overtime, F.lit("ot win"))
        .when(score_team > score_opponent, F.lit("win"))
        .when(overtime, F.lit("ot loss"))
        .otherwise(F.lit("lost"))
    )


def outcome_points(details: Column, points: dict[str, int] | None = None) -> Column:
    """Points of an outcome; ``points`` overrides the default 3-2-1-0 scheme (draw 1)."""
    scheme = {**DEFAULT_POINTS, **(points or {})}
    point_map = F.create_map(*[x for k, v in scheme.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(point_map, details).cast("int")


def _flag(details: Column, value: str) -> Column:
    return (details == value).cast("int")


def score_outcomes(rows: DataFrame, points: dict[str, int] | None = None) -> DataFrame:
    """Result, result details, points and five 0/1 flags of every played row.

    ``result`` folds both overtime outcomes into 'draw' (level after
    regulation). Unplayed rows get NULL in all eight columns. ``points``
    overrides the default 3-2-1-0 scheme (draw 1).
    """
    details = F.col("result_details")
    with_details = rows.withColumn(
        "result_details",
        F.when(
            F.col("game_id").isNotNull(),
            outcome_details(F.col("score_team"), F.col("score_opponent"), F.col("overtime")),
        ),
    )
    return with_details.withColumns(
        {
            "result": F.when(details.isin("win", "lost"), details).when(details.isNotNull(), F.lit("draw")),
            "win": _flag(details, "win"),
            "lost": _flag(details, "lost"),
            "draw": _flag(details, "draw"),
            "ot_win": _flag(details, "ot win"),
            "ot_lost": _flag(details, "ot loss"),
            "points": outcome_points(details, points),
        }
    )


def cumulative_points(rows: DataFrame) -> DataFrame:
    """Running points, goal difference and five-game form per team-season.

    Totals include every row of the team up to this row's matchday (a RANGE
    frame), unplayed rows counting 0. Form is the ``result_details`` of this
    and the four previous played rows, oldest first: ordering unplayed rows
    before played ones lets a five-row frame over one partition see only
    played rows' values, because ``collect_list`` skips the unplayed rows'
    NULLs. Both windows share one shuffle on league, season and team.
    """
    played = F.col("game_id").isNotNull()
    to_date = (
        Window.partitionBy(*TEAM_SEASON).orderBy("matchday")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_five = (
        Window.partitionBy(*TEAM_SEASON)
        .orderBy(played.asc(), F.col("date").asc(), F.col("matchday").asc(), F.col("game_key").asc())
        .rowsBetween(-4, Window.currentRow)
    )
    goal_diff = F.coalesce(F.col("score_team") - F.col("score_opponent"), F.lit(0))
    return rows.withColumns(
        {
            "points_cum": F.sum(F.coalesce(F.col("points"), F.lit(0)).cast("long")).over(to_date),
            "goal_diff_cum": F.sum(goal_diff.cast("long")).over(to_date),
            "last_5_games": F.when(played, F.array_join(F.collect_list("result_details").over(last_five), ",")),
        }
    )


def matchday_positions(rows: DataFrame, together: bool = False) -> DataFrame:
    """Position of every row within its league, season and matchday.

    Points desc, goal difference desc, team asc (binary order); rows of one
    team that are level on all three are ordered by game key and side.
    ``together`` says that each league-season lies in one task.
    """
    return table_rank(
        rows, ["league", "season", "matchday"], "points_cum", "goal_diff_cum", "team",
        tie_break=ROW_KEY, materialize=True, together=together,
    )


def pregame_points(rows: DataFrame) -> DataFrame:
    """Split a played row's points by the two teams' positions at matchday m-1.

    The team's own position one matchday earlier comes from a RANGE frame of
    exactly ``[m-1, m-1]`` over its team-season partition, NULL unless it
    holds a single row. The opponent's comes from the other row of the same
    game, so no self-join is needed.
    """
    previous = Window.partitionBy(*TEAM_SEASON).orderBy("matchday").rangeBetween(-1, -1)
    by_game = Window.partitionBy("league", "season", "game_key")
    own = F.col("_prev_position")
    with_own = rows.withColumn(
        "_prev_position",
        F.when(F.count(F.lit(1)).over(previous) == 1, F.max("table_position").over(previous)),
    )
    home_prev = F.max(F.when(F.col("h_a") == "home", own)).over(by_game)
    away_prev = F.max(F.when(F.col("h_a") == "away", own)).over(by_game)
    opponent = F.when(F.col("h_a") == "home", away_prev).otherwise(home_prev)
    with_both = with_own.withColumn("_opp_prev_position", opponent)
    comparable = (
        F.col("game_id").isNotNull()
        & (F.col("matchday") > 1)
        & own.isNotNull()
        & F.col("_opp_prev_position").isNotNull()
    )
    return with_both.withColumns(
        {
            "points_ahead_pregame": F.when(comparable & (own < F.col("_opp_prev_position")), F.col("points")),
            "points_behind_pregame": F.when(comparable & (own > F.col("_opp_prev_position")), F.col("points")),
        }
    ).drop("_prev_position", "_opp_prev_position")


def season_rows(current: DataFrame, steps: Callable[[DataFrame, bool], DataFrame],
                points: dict[str, int] | None = None) -> DataFrame:
    """``steps(rows, together)`` over the outcome rows of all league-seasons (see :func:`season_by_season`)."""
    return season_by_season(
        current.select(*_GAME_COLUMNS),
        lambda games, together: steps(score_outcomes(side_rows(games), points), together),
    )


def team_games(current: DataFrame, points: dict[str, int] | None = None) -> DataFrame:
    """The full team-game table from current games, every league and season."""
    def steps(rows: DataFrame, together: bool) -> DataFrame:
        return pregame_points(matchday_positions(cumulative_points(rows), together)).select(*TEAM_GAMES_COLUMNS)

    return season_rows(current, steps, points)


def games_of_rows(team_games: DataFrame) -> DataFrame:
    """The games behind team-game rows, with the columns of current games.

    For reports on a ready-made team-game table. What such a table doesn't hold
    is NULL: version, delivery time and note. A game not played is 'scheduled'.
    """
    played = F.col("game_id").isNotNull()
    known = {
        "game_id": F.col("game_key"), "status": F.when(played, "final").otherwise("scheduled"),
        "home_team": F.col("team"), "away_team": F.col("opponent"),
        "home_score": F.col("score_team"), "away_score": F.col("score_opponent"),
        "overtime": F.when(played, F.col("result_details").isin("ot win", "ot loss")),
        **{name: F.col(name) for name in ("league", "season", "matchday", "date", "periodscore", "spectators")},
    }
    columns = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in GAME_FEED_SCHEMA.fields]
    return team_games.where(F.col("h_a") == "home").select(*columns)
