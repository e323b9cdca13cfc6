"""Ready-made report tables: conversion, clear failures, and reports without a feed."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from rinkside.operators.feed import current_games
from rinkside.operators.season import head_to_head, team_current_metrics, team_season_metrics
from rinkside.operators.team_games import team_games
from rinkside.plans import jobs
from rinkside.schemas import REPORT_TABLE_SCHEMAS
from rinkside.sources.report_tables import ReportTables, TableMismatchError, conform, load_report_tables, load_table
from tests.helpers import GOLDEN_GAMES, feed_row, feed_tables, rows_of


@pytest.fixture(scope="module")
def built(spark):
    # a made-up game of a second league on the date of the last one of the first
    inputs = feed_tables(spark, [*GOLDEN_GAMES, feed_row(9, 1, "2024-09-14", "B", "D", 2, 2, False, league="zeta")])
    rows = team_games(current_games(inputs.game_feed, inputs.leagues, inputs.teams)).cache()
    metrics = team_season_metrics(rows, inputs.leagues)
    return {
        "team_games": rows, "team_season_metrics": metrics, "team_headtohead": head_to_head(rows),
        "team_current_metrics": team_current_metrics(rows, metrics),
        "matchdays": rows.select("matchday").distinct(), "teams": rows.select("team").distinct(),
    }


def test_loads_text_files_of_other_column_order(spark, built):
    root = tempfile.mkdtemp(prefix="rinkside-csv-")
    for name, table in built.items():
        shuffled = table.select(*reversed(table.columns), F.lit("x").alias("extra"))
        shuffled.write.csv(f"{root}/{name}", header=True)
    loaded = load_report_tables(spark, {name: f"{root}/{name}" for name in built}, "csv", header="true")
    for name, table in built.items():
        found = getattr(loaded, name)
        assert found.schema.simpleString() == REPORT_TABLE_SCHEMAS[name].simpleString()
        assert rows_of(found) == rows_of(table)


def test_loads_from_the_catalogue(spark, built):
    built["teams"].createOrReplaceTempView("club_names")
    assert rows_of(load_table(spark, "teams", "club_names")) == rows_of(built["teams"])


@pytest.mark.parametrize("job", [
    jobs.standings_job, jobs.standings_views_job, jobs.game_results_job, jobs.game_list_job, jobs.matchday_progress_job,
    jobs.point_distribution_job, jobs.point_boxplot_job, jobs.team_profile_job, jobs.team_comparison_job,
    jobs.league_season_overview_job, jobs.parameter_values_job, jobs.top_opponents_job, jobs.team_status_job,
])
def test_reports_need_no_feed(spark, built, job):
    root = tempfile.mkdtemp(prefix="rinkside-ready-")
    for name, table in built.items():
        table.write.parquet(f"{root}/{name}")
    tables = load_report_tables(spark, {name: f"{root}/{name}" for name in built}, "parquet")
    assert job(spark, tables).count() >= (0 if job is jobs.top_opponents_job else 1)


@pytest.mark.parametrize(("value", "kind", "fits"), [
    ("7", "string", True), ("7.0", "string", True), ("7.5", "string", False), ("x", "string", False), ("", "string", False),
    (7.0, "double", True), (7.5, "double", False), (float("nan"), "double", False), (7, "bigint", True), (2**40, "bigint", False),
    (None, "string", True), (True, "boolean", True),
])
def test_values_convert_without_loss_or_fail(spark, value, kind, fits):
    table = spark.createDataFrame([(value,)], f"matchday {kind}")
    if fits:
        assert conform(table, "matchdays").first()["matchday"] == (None if value is None else int(float(value)))
    else:
        with pytest.raises(TableMismatchError, match="table matchdays: column matchday holds"):
            conform(table, "matchdays")


def test_names_the_missing_column(spark, built):
    with pytest.raises(TableMismatchError, match="table team_headtohead: column games is missing"):
        conform(built["team_headtohead"].drop("games"), "team_headtohead")
    with pytest.raises(TableMismatchError, match="no source given for matchdays"):
        load_report_tables(spark, {name: name for name in built if name != "matchdays"})
    with pytest.raises(TableMismatchError, match="table teams"):
        conform(spark.createDataFrame([([1],)], "matchday array<int>").withColumnRenamed("matchday", "club"), "teams")
    with pytest.raises(TableMismatchError, match="table matchdays: a column can't be converted"):
        conform(spark.createDataFrame([([1],)], "matchday array<int>"), "matchdays")


def test_game_list_runs_over_all_leagues(spark, built):
    games = jobs.game_list_job(spark, ReportTables(**{name: conform(table, name) for name, table in built.items()})).orderBy("game_order").collect()
    assert [g.game_order for g in games] == list(range(1, len(games) + 1))
    assert [(g.league, -g.date.toordinal(), g.team, g.game_id) for g in games] == sorted((g.league, -g.date.toordinal(), g.team, g.game_id) for g in games)
    shown = [before is None or before.date != game.date for before, game in zip([None, *games], games, strict=False)]
    assert [g.date_adjusted for g in games] == [str(g.date) if new else "" for g, new in zip(games, shown, strict=True)]
    assert games[-1].league == "zeta" and games[-1].date_adjusted == ""
