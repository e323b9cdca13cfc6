"""Badge letters and classes of results and five-game form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.functions.columns import result_classes, result_letters

RESULT_BADGES_COLUMNS = ["game_key", "h_a", "form_badges", "form_classes", "result_badge", "result_class"]


def result_badges(team_games: DataFrame) -> DataFrame:
    """Badges of each row's own result and of its ``last_5_games`` form."""
    return team_games.select(
        "game_key", "h_a",
        result_letters(F.col("last_5_games")).alias("form_badges"),
        result_classes(F.col("last_5_games")).alias("form_classes"),
        result_letters(F.col("result_details")).alias("result_badge"),
        result_classes(F.col("result_details")).alias("result_class"),
    )
