"""Report and table jobs: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding ``game_feed``, ``leagues`` and ``teams`` as
Parquet. Reports read the derived tables (current games, team games and the
season tables) from the store that :func:`rinkside.plans.refresh.materialized_store`
keeps for those inputs: built once, on first use, and reused while the
input files are unchanged, so a report runs over the stored team-game table
(partitioned by season) rather than re-deriving it from the raw feed. Jobs
that audit the raw deliveries read the feed itself. All others also take
:class:`rinkside.sources.report_tables.ReportTables`, ready-made report tables,
in place of ``data_dir``, and then need no feed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rinkside.operators import attendance as attendance_ops
from rinkside.operators import badges as badge_ops
from rinkside.operators import comparison as comparison_ops
from rinkside.operators import distribution as dist_ops
from rinkside.operators import elimination as elimination_ops
from rinkside.operators import feed as feed_ops
from rinkside.operators import forecast as forecast_ops
from rinkside.operators import form as form_ops
from rinkside.operators import name_repair as name_ops
from rinkside.operators import outlook as outlook_ops
from rinkside.operators import published as published_ops
from rinkside.operators import ratings as rating_ops
from rinkside.operators import schedule as schedule_ops
from rinkside.operators import similar as similar_ops
from rinkside.operators import standings as standings_ops
from rinkside.operators import team_games as tg_ops
from rinkside.operators import teams as teams_ops
from rinkside.plans.refresh import stored_table
from rinkside.sources.feed import load_feed_tables
from rinkside.sources.store import TableStore, new_run_dir, portions


def current_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid delivery of every game."""
    return stored_table(spark, data_dir, "current_games")


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team-game table."""
    return stored_table(spark, data_dir, "team_games")


def team_season_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season metrics per league, season and team."""
    return stored_table(spark, data_dir, "team_season_metrics")


def in_portions(spark: SparkSession, rows: DataFrame, keys: Sequence[str], name: str,
                report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``report(rows)``, for a report that treats each value of ``keys`` on its own.

    Over a large table it is worked out and stored portion by portion. That suits
    reports whose result is much smaller than what they shuffle.
    """
    cuts = portions(rows.count(), keys)
    if len(cuts) == 1:
        return report(rows)
    store = TableStore(spark, new_run_dir(spark, name))
    store.write("report", (report(rows.where(cut)) for cut in cuts))
    return store.read("report")


def feed_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every invalid delivery, with the first rule it breaks, to a quarantine table and return it."""
    t = load_feed_tables(spark, data_dir)
    store = TableStore(spark, new_run_dir(spark, "feed-validation"))
    store.write("quarantine", feed_ops.feed_validation(t.game_feed, t.leagues, t.teams))
    return store.read("quarantine")


def score_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose final score was corrected between valid deliveries."""
    t = load_feed_tables(spark, data_dir)
    return schedule_ops.score_corrections(feed_ops.valid_deliveries(t.game_feed, t.leagues, t.teams))


def team_game_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two mirrored rows per current game."""
    return tg_ops.team_game_rows(current_games(spark, data_dir))


def score_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome, points and flags of every team-game row."""
    rows = tg_ops.score_outcomes(tg_ops.side_rows(current_games(spark, data_dir)))
    return rows.select(*tg_ops.ROW_KEY, *tg_ops.SCORE_OUTCOME_COLUMNS)


def cumulative_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running points, goal difference and form of every team-game row."""
    rows = tg_ops.season_rows(current_games(spark, data_dir), lambda rows, together: tg_ops.cumulative_points(rows))
    return rows.select(*tg_ops.ROW_KEY, "points_cum", "goal_diff_cum", "last_5_games")


def _placed_rows(rows: DataFrame, together: bool) -> DataFrame:
    return tg_ops.matchday_positions(tg_ops.cumulative_points(rows), together)


def matchday_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table position of every team-game row after its matchday."""
    rows = tg_ops.season_rows(current_games(spark, data_dir), _placed_rows)
    return rows.select(*tg_ops.ROW_KEY, "league", "season", "matchday", "team", "table_position")


def pregame_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of played rows split by the pregame table order."""
    rows = tg_ops.season_rows(
        current_games(spark, data_dir), lambda rows, together: tg_ops.pregame_points(_placed_rows(rows, together))
    )
    return rows.select(*tg_ops.ROW_KEY, "points_ahead_pregame", "points_behind_pregame")


def standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The league table of every league-season."""
    return standings_ops.standings(team_games(spark, data_dir))


def standings_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings under all nine venue and last-N views."""
    return in_portions(spark, team_games(spark, data_dir), ["season"], "standings-views", standings_ops.standings_views)


def standings_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings re-sorted by mean points and paged by twelve."""
    rows = team_games(spark, data_dir)
    return standings_ops.standings_pages(standings_ops.standings(rows), sizes=rows)


def standings_by_matchday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table as it stood after every matchday."""
    return standings_ops.standings_by_matchday(team_games(spark, data_dir))


def head_to_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head record of every team against every opponent."""
    return stored_table(spark, data_dir, "team_headtohead")


def team_current_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-season position and previous and next game of every team."""
    return stored_table(spark, data_dir, "team_current_metrics")


def result_badges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Badge letters and classes of every team-game row."""
    return badge_ops.result_badges(team_games(spark, data_dir))


def game_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played games, newest first, per league-season."""
    return schedule_ops.game_results(team_games(spark, data_dir))


def game_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every played game of all leagues in one numbered list."""
    return schedule_ops.game_list(team_games(spark, data_dir))


def matchday_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions and points pace through the completed rounds."""
    return schedule_ops.matchday_progress(team_games(spark, data_dir))


def latest_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's position at its last completed matchday."""
    return in_portions(
        spark, team_games(spark, data_dir), ["season"], "latest-position",
        lambda rows: schedule_ops.latest_position(schedule_ops.matchday_progress(rows)),
    )


def series_extent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis extents of the progress chart per league-season."""
    return schedule_ops.series_extent(team_games(spark, data_dir))


def point_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread and cut-off lines of accumulated points per matchday snapshot."""
    return dist_ops.point_distribution(dist_ops.point_snapshots(team_games(spark, data_dir)))


def point_boxplot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of accumulated points per matchday snapshot."""
    return dist_ops.point_boxplot(dist_ops.point_snapshots(team_games(spark, data_dir)))


def approx_point_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of accumulated points per matchday snapshot."""
    return dist_ops.approx_point_quantiles(dist_ops.point_snapshots(team_games(spark, data_dir)))


def schedule_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams scheduled twice in one matchday."""
    return schedule_ops.schedule_conflicts(current_games(spark, data_dir))


def parameter_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal report parameters: leagues, seasons, matchdays and teams."""
    return schedule_ops.parameter_values(current_games(spark, data_dir))


def league_season_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every league-season."""
    return schedule_ops.league_season_overview(current_games(spark, data_dir))


def overdue_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unplayed games hiding later rounds from the progress view."""
    return schedule_ops.overdue_games(current_games(spark, data_dir))


def current_season_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-season line of every team page."""
    return teams_ops.current_season_summary(team_season_metrics(spark, data_dir))


def team_season_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-by-season league and position of every team."""
    return teams_ops.team_season_history(team_season_metrics(spark, data_dir))


def team_result_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result grid rows of every team."""
    return teams_ops.team_result_grid(team_games(spark, data_dir))


def top_opponents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best opponents of every team by mean points."""
    return teams_ops.top_opponents(head_to_head_job(spark, data_dir))


def team_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status panel of every team."""
    return teams_ops.team_status(team_current_metrics_job(spark, data_dir))


def metric_transpose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored, conceded and points averages per team and season as metric rows."""
    return teams_ops.metric_transpose(team_season_metrics(spark, data_dir))


def team_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One headline row per team gathered from the six team-page sections."""
    sections = teams_ops.team_profile(
        team_games(spark, data_dir), team_season_metrics(spark, data_dir),
        head_to_head_job(spark, data_dir), team_current_metrics_job(spark, data_dir),
    )
    return teams_ops.team_profile_overview(sections)


def team_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-by-season comparison of seven metrics with heat bins."""
    return comparison_ops.team_comparison(team_season_metrics(spark, data_dir))


def team_season_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison metrics as one line per team with a cell per season."""
    return comparison_ops.team_season_matrix(team_comparison_job(spark, data_dir))


def home_advantage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of points won at home and away per league-season."""
    return outlook_ops.home_advantage(team_games(spark, data_dir))


def record_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest winning, unbeaten, winless and losing run of every team."""
    return in_portions(spark, team_games(spark, data_dir), ["team"], "record-streaks", outlook_ops.record_streaks)


def secured_places_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each team was sure to reach or miss the playoffs and to stay up or not."""
    return outlook_ops.secured_places(team_games(spark, data_dir), standings_job(spark, data_dir))


def finish_odds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final zones of the teams that stood at each position after each matchday."""
    def counts(rows: DataFrame) -> DataFrame:
        return outlook_ops.finish_counts(rows, standings_ops.standings_by_matchday(rows), standings_ops.standings(rows))

    return outlook_ops.odds_of_counts(in_portions(spark, team_games(spark, data_dir), ["season"], "finish-odds", counts))


def team_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating of every team and season by goal difference, adjusted for its opponents."""
    return rating_ops.team_ratings(team_games(spark, data_dir))


def table_as_published_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every league table as it was known on every past day."""
    t = load_feed_tables(spark, data_dir)
    return published_ops.table_as_published(feed_ops.valid_deliveries(t.game_feed, t.leagues, t.teams))


def team_name_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered clubs that the unknown team names of rejected deliveries most likely stand for."""
    t = load_feed_tables(spark, data_dir)
    return name_ops.team_name_suggestions(feed_ops.classify_feed(t.game_feed, t.leagues, t.teams), t.teams)


def attendance_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance and share of seats filled at every level of detail."""
    clubs = load_feed_tables(spark, data_dir).teams
    return attendance_ops.attendance_cube(attendance_ops.attendance_cells(current_games(spark, data_dir), clubs))


def form_change_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of steady form of every team."""
    return in_portions(spark, team_games(spark, data_dir), ["team"], "form-change-points", form_ops.form_change_points)


def exact_elimination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst place that every team can still reach."""
    return elimination_ops.exact_elimination(team_games(spark, data_dir))


def similar_seasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five team seasons whose points grew most like those of each team's season."""
    return similar_ops.similar_seasons(team_games(spark, data_dir), team_season_metrics(spark, data_dir))


def season_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected final points and chance of every zone for the teams of unfinished seasons."""
    return in_portions(spark, team_games(spark, data_dir), ["season"], "season-forecast", forecast_ops.season_forecast)
