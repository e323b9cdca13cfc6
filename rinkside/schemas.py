"""Declared schemas of the raw inputs and of the stored tables."""

from pyspark.sql import types as T

GAME_FEED_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("matchday", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("away_score", T.IntegerType()),
        T.StructField("overtime", T.BooleanType()),
        T.StructField("periodscore", T.StringType()),
        T.StructField("spectators", T.IntegerType()),
        T.StructField("note", T.StringType()),
    ]
)

TEAMS_SCHEMA = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("founded", T.IntegerType()),
        T.StructField("arena", T.StringType()),
        T.StructField("arena_capacity", T.IntegerType()),
    ]
)

LEAGUES_SCHEMA = T.StructType(
    [
        T.StructField("league", T.StringType()),
        T.StructField("league_short", T.StringType()),
        T.StructField("tier", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)

# Current games have exactly the feed's columns.
CURRENT_GAMES_COLUMNS = [f.name for f in GAME_FEED_SCHEMA.fields]

_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "date": T.DateType(),
}


def _columns(text: str) -> T.StructType:
    """A schema from "name type, ..."; needs no session, unlike Spark's own parser."""
    pairs = [column.split() for column in text.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in pairs])


# The tables that the reports read, whoever built them.
REPORT_TABLE_SCHEMAS = {
    "team_games": _columns(
        "league string, season string, matchday int, date date, game_key bigint, game_id bigint, team string, "
        "opponent string, h_a string, game string, score string, periodscore string, score_team int, "
        "score_opponent int, goals_game int, spectators int, result string, result_details string, win int, "
        "lost int, draw int, ot_win int, ot_lost int, points int, points_cum bigint, goal_diff_cum bigint, "
        "last_5_games string, table_position int, points_ahead_pregame int, points_behind_pregame int"
    ),
    "team_season_metrics": _columns(
        "league string, league_short string, season string, team string, is_current_season boolean, "
        "table_position int, points bigint, nbr_played bigint, nbr_win bigint, nbr_draw bigint, nbr_lost bigint, "
        "avg_points double, avg_points_home double, avg_points_away double, avg_scored double, "
        "avg_conceded double, avg_spectators double, avg_spectators_away double"
    ),
    "team_headtohead": _columns("team string, opponent string, games bigint, avg_points double"),
    "team_current_metrics": _columns(
        "team string, league string, table_position int, points bigint, game_previous string, date_previous date, "
        "result_previous string, score_previous string, game_next string, date_next date"
    ),
    "matchdays": _columns("matchday int"),
    "teams": _columns("team string"),
}

TEAM_GAMES_COLUMNS = REPORT_TABLE_SCHEMAS["team_games"].names

STANDINGS_COLUMNS = [
    "league", "season", "team", "table_position", "games", "points", "win",
    "ot_win", "ot_loss", "lost", "draw", "scored", "conceded",
    "goal_difference", "goal_difference_txt", "avg_points",
    "avg_points_pregame_ahead", "avg_points_pregame_behind", "avg_scored",
    "avg_conceded", "avg_goals_game", "form", "zone",
]
