"""Every report job returns exactly the rows of its plain-SQL statement."""

from __future__ import annotations

import pytest

from rinkside.plans import jobs, refresh
from rinkside.plans import statements as sql
from tests.helpers import rows_of, sql_rows

CASES = {
    "feed_validation": (jobs.feed_validation_job, sql.FEED_VALIDATION_SQL),
    "ingest_game_feed": (refresh.ingest_game_feed_job, sql.INGEST_GAME_FEED_SQL),
    "team_game_rows": (jobs.team_game_rows_job, sql.TEAM_GAME_ROWS_SQL),
    "score_outcomes": (jobs.score_outcomes_job, sql.SCORE_OUTCOMES_SQL),
    "cumulative_points": (jobs.cumulative_points_job, sql.CUMULATIVE_POINTS_SQL),
    "matchday_positions": (jobs.matchday_positions_job, sql.MATCHDAY_POSITIONS_SQL),
    "pregame_points": (jobs.pregame_points_job, sql.PREGAME_POINTS_SQL),
    "build_team_games": (refresh.build_team_games_job, sql.BUILD_TEAM_GAMES_SQL),
    "build_team_season_metrics": (refresh.build_team_season_metrics_job, sql.BUILD_TEAM_SEASON_METRICS_SQL),
    "build_head_to_head": (refresh.build_head_to_head_job, sql.BUILD_HEAD_TO_HEAD_SQL),
    "build_team_current_metrics": (refresh.build_team_current_metrics_job, sql.BUILD_TEAM_CURRENT_METRICS_SQL),
    "standings": (jobs.standings_job, sql.STANDINGS_SQL),
    "standings_views": (jobs.standings_views_job, sql.STANDINGS_VIEWS_SQL),
    "standings_pages": (jobs.standings_pages_job, sql.STANDINGS_PAGES_SQL),
    "standings_by_matchday": (jobs.standings_by_matchday_job, sql.STANDINGS_BY_MATCHDAY_SQL),
    "result_badges": (jobs.result_badges_job, sql.RESULT_BADGES_SQL),
    "game_results": (jobs.game_results_job, sql.GAME_RESULTS_SQL),
    "game_list": (jobs.game_list_job, sql.GAME_LIST_SQL),
    "matchday_progress": (jobs.matchday_progress_job, sql.MATCHDAY_PROGRESS_SQL),
    "latest_position": (jobs.latest_position_job, sql.LATEST_POSITION_SQL),
    "series_extent": (jobs.series_extent_job, sql.SERIES_EXTENT_SQL),
    "point_distribution": (jobs.point_distribution_job, sql.POINT_DISTRIBUTION_SQL),
    "point_boxplot": (jobs.point_boxplot_job, sql.POINT_BOXPLOT_SQL),
    "schedule_conflicts": (jobs.schedule_conflicts_job, sql.SCHEDULE_CONFLICTS_SQL),
    "parameter_values": (jobs.parameter_values_job, sql.PARAMETER_VALUES_SQL),
    "league_season_overview": (jobs.league_season_overview_job, sql.LEAGUE_SEASON_OVERVIEW_SQL),
    "score_corrections": (jobs.score_corrections_job, sql.SCORE_CORRECTIONS_SQL),
    "overdue_games": (jobs.overdue_games_job, sql.OVERDUE_GAMES_SQL),
    "current_season_summary": (jobs.current_season_summary_job, sql.CURRENT_SEASON_SUMMARY_SQL),
    "team_season_history": (jobs.team_season_history_job, sql.TEAM_SEASON_HISTORY_SQL),
    "team_result_grid": (jobs.team_result_grid_job, sql.TEAM_RESULT_GRID_SQL),
    "top_opponents": (jobs.top_opponents_job, sql.TOP_OPPONENTS_SQL),
    "team_status": (jobs.team_status_job, sql.TEAM_STATUS_SQL),
    "team_comparison": (jobs.team_comparison_job, sql.TEAM_COMPARISON_SQL),
    "metric_transpose": (jobs.metric_transpose_job, sql.METRIC_TRANSPOSE_SQL),
    "similar_seasons": (jobs.similar_seasons_job, sql.SIMILAR_SEASONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_small_data(spark, small_dir, name):
    job, statement = CASES[name]
    assert rows_of(job(spark, small_dir)) == sql_rows(small_dir, statement)


ODD_CASES = ["feed_validation", "build_team_games", "standings", "standings_by_matchday",
             "point_distribution", "score_corrections", "team_current_metrics", "team_comparison", "similar_seasons"]


@pytest.mark.parametrize("name", [n for n in ODD_CASES if n in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    job, statement = CASES[name]
    assert rows_of(job(spark, odd_dir)) == sql_rows(odd_dir, statement)
