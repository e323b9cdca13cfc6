"""Suggest registered clubs for team names that got deliveries rejected.

Two names at most two edits apart can be made equal by deleting at most two
characters from each. So both are indexed by all their shortened forms, and only
names that share a form are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_DISTANCE = 2


def _one_deleted(text: Column) -> Column:
    """``text`` without its first, second, ... character."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))


def shortened_forms(text: Column, deletions: int = MAX_DISTANCE) -> Column:
    """``text`` and every form of it with at most ``deletions`` characters left out."""
    forms = newest = F.array(text)
    for _ in range(deletions):
        newest = F.array_distinct(F.flatten(F.transform(newest, _one_deleted)))
        forms = F.concat(forms, newest)
    return F.array_distinct(forms)


def unknown_names(classified: DataFrame, teams: DataFrame) -> DataFrame:
    """Team names that are not registered, with the number of deliveries rejected for them.

    ``classified`` holds feed rows with trimmed names and their reason of rejection.
    """
    return (
        classified.where(F.col("reject_reason") == "team")
        .select("game_id", "version", F.explode(F.array("home_team", "away_team")).alias("name"))
        .distinct()
        .join(teams.select(F.col("team").alias("name")), "name", "left_anti")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


def nearest_names(names: DataFrame, teams: DataFrame) -> DataFrame:
    """(name, suggestion, distance): the teams at the smallest distance of at most two edits, case aside."""
    lowered = F.lower("name")
    forms = names.select("name", lowered.alias("low_name"), F.explode(shortened_forms(lowered)).alias("form"))
    registered = teams.select(F.col("team").alias("suggestion")).where("suggestion IS NOT NULL").distinct()
    low_team = F.lower("suggestion")
    index = registered.select("suggestion", low_team.alias("low_team"), F.explode(shortened_forms(low_team)).alias("form"))
    compared = (
        forms.join(index, "form").select("name", "suggestion", "low_name", "low_team").distinct()
        .select("name", "suggestion", F.levenshtein("low_name", "low_team").alias("distance"))
        .where(F.col("distance") <= MAX_DISTANCE)
    )
    nearest = F.min("distance").over(Window.partitionBy("name"))
    return compared.withColumn("nearest", nearest).where("distance = nearest").drop("nearest")


def team_name_suggestions(classified: DataFrame, teams: DataFrame) -> DataFrame:
    """Every unknown team name with the registered clubs nearest to it; NULL where none is near."""
    names = unknown_names(classified, teams)
    return names.join(nearest_names(names.select("name"), teams), "name", "left").select("name", "suggestion", "distance", "deliveries")
