"""Physical-plan checks: no Python in the hot path, pruned and pushed scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rinkside.operators.feed import feed_validation
from rinkside.plans import jobs
from rinkside.plans.refresh import stored_table
from rinkside.sources.feed import load_feed_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.standings_job, jobs.standings_views_job, jobs.game_results_job, jobs.matchday_progress_job,
        jobs.point_distribution_job, jobs.point_boxplot_job, jobs.team_comparison_job,
        jobs.feed_validation_job, jobs.cumulative_points_job, jobs.parameter_values_job,
    ],
)
def test_no_python_udf(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_windows_are_partitioned(spark, small_dir):
    for job in (jobs.standings_job, jobs.cumulative_points_job, jobs.game_results_job):
        plan = _plan(job(spark, small_dir))
        assert "SinglePartition" not in plan, plan


def test_feed_scan_reads_only_needed_columns(spark, small_dir):
    inputs = load_feed_tables(spark, small_dir)
    plan = _plan(feed_validation(inputs.game_feed, inputs.leagues, inputs.teams))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "game_feed" in line]
    assert scans
    assert all("note" not in line and "spectators" not in line for line in scans), scans


def test_season_filter_prunes_stored_team_games(spark, small_dir):
    tg = stored_table(spark, small_dir, "team_games").where(F.col("season") == "2024/25")
    plan = _plan(tg)
    assert "PartitionFilters: [isnotnull(season" in plan and "2024/25" in plan, plan


def test_league_filter_reaches_stored_scan(spark, small_dir):
    df = jobs.standings_job(spark, small_dir)
    plan = _plan(jobs.team_games(spark, small_dir).where(F.col("league") == "shl"))
    assert "PushedFilters: [IsNotNull(league), EqualTo(league,shl)]" in plan, plan
    assert df.count() > 0
