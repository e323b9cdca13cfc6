"""Plain SQL statements of what the jobs compute, for cross-checking.

Each constant is one self-contained statement over the views ``game_feed``,
``leagues`` and ``teams``, written for DuckDB. They state the results
row by row, with plain windows and joins, and are used by the test-suite to
check the Spark jobs on real inputs. They are not used by the jobs.
"""

# Feed rows with trimmed names and the first rule each breaks (NULL if valid),
# then the current games: the highest valid version of every game.
CURRENT_GAMES_CTES = """
known_leagues AS (SELECT DISTINCT league FROM leagues WHERE league IS NOT NULL),
known_teams AS (SELECT DISTINCT team FROM teams WHERE team IS NOT NULL),
classified AS (
  SELECT f.game_id, f.version, f.updated_at, f.status, f.league, f.season, f.matchday, f.date,
         trim(f.home_team) AS home_team, trim(f.away_team) AS away_team,
         f.home_score, f.away_score, f.overtime, f.periodscore, f.spectators, f.note,
         CASE
           WHEN f.status IS NULL OR f.status NOT IN ('scheduled', 'postponed', 'final') THEN 'status'
           WHEN f.league IS NULL OR f.league NOT IN (SELECT league FROM known_leagues) THEN 'league'
           WHEN f.home_team IS NULL OR f.away_team IS NULL
                OR trim(f.home_team) NOT IN (SELECT team FROM known_teams)
                OR trim(f.away_team) NOT IN (SELECT team FROM known_teams) THEN 'team'
           WHEN trim(f.home_team) = trim(f.away_team) THEN 'same_team'
           WHEN f.matchday IS NULL OR f.matchday < 1 THEN 'matchday'
           WHEN f.status = 'final' AND (f.home_score IS NULL OR f.away_score IS NULL OR f.overtime IS NULL
                OR f.home_score < 0 OR f.away_score < 0
                OR (f.overtime AND abs(f.home_score - f.away_score) <> 1)) THEN 'score'
           WHEN f.status <> 'final' AND (f.home_score IS NOT NULL OR f.away_score IS NOT NULL
                OR f.overtime IS NOT NULL) THEN 'score'
         END AS reason
  FROM game_feed f
),
current_games AS (
  SELECT game_id, version, updated_at, status, league, season, matchday, date, home_team, away_team,
         home_score, away_score, overtime, periodscore, spectators, note
  FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY version DESC) AS rn
    FROM classified WHERE reason IS NULL
  ) WHERE rn = 1
)"""

# Two rows per current game, outcomes, running totals, positions and pregame split.
TEAM_GAMES_CTES = CURRENT_GAMES_CTES + """,
sides AS (
  SELECT league, season, matchday, date, game_id AS game_key,
         CASE WHEN status = 'final' THEN game_id END AS game_id,
         home_team AS team, away_team AS opponent, 'home' AS h_a,
         home_team || ' - ' || away_team AS game,
         CASE WHEN status = 'final' THEN home_score || '-' || away_score END AS score,
         periodscore, home_score AS score_team, away_score AS score_opponent,
         home_score + away_score AS goals_game, spectators, overtime
  FROM current_games
  UNION ALL
  SELECT league, season, matchday, date, game_id,
         CASE WHEN status = 'final' THEN game_id END,
         away_team, home_team, 'away',
         home_team || ' - ' || away_team,
         CASE WHEN status = 'final' THEN home_score || '-' || away_score END,
         periodscore, away_score, home_score,
         home_score + away_score, spectators, overtime
  FROM current_games
),
details AS (
  SELECT *,
         CASE WHEN game_id IS NULL THEN NULL
              WHEN score_team = score_opponent THEN 'draw'
              WHEN score_team > score_opponent AND overtime THEN 'ot win'
              WHEN score_team > score_opponent THEN 'win'
              WHEN overtime THEN 'ot loss'
              ELSE 'lost' END AS result_details
  FROM sides
),
outcomes AS (
  SELECT *,
         CASE WHEN result_details IN ('win', 'lost') THEN result_details
              WHEN result_details IS NOT NULL THEN 'draw' END AS result,
         CAST(CASE WHEN game_id IS NOT NULL THEN (result_details = 'win')::INT END AS INT) AS win,
         CAST(CASE WHEN game_id IS NOT NULL THEN (result_details = 'lost')::INT END AS INT) AS lost,
         CAST(CASE WHEN game_id IS NOT NULL THEN (result_details = 'draw')::INT END AS INT) AS draw,
         CAST(CASE WHEN game_id IS NOT NULL THEN (result_details = 'ot win')::INT END AS INT) AS ot_win,
         CAST(CASE WHEN game_id IS NOT NULL THEN (result_details = 'ot loss')::INT END AS INT) AS ot_lost,
         CAST(CASE result_details WHEN 'win' THEN 3 WHEN 'ot win' THEN 2 WHEN 'ot loss' THEN 1
                                  WHEN 'draw' THEN 1 WHEN 'lost' THEN 0 END AS INT) AS points
  FROM details
),
played_form AS (
  SELECT game_key, h_a,
         concat_ws(',',
           lag(result_details, 4) OVER w, lag(result_details, 3) OVER w, lag(result_details, 2) OVER w,
           lag(result_details, 1) OVER w, result_details) AS last_5_games
  FROM outcomes WHERE game_id IS NOT NULL
  WINDOW w AS (PARTITION BY league, season, team ORDER BY date, matchday, game_key)
),
cumulative AS (
  SELECT o.*,
         CAST(sum(coalesce(o.points, 0)) OVER w AS BIGINT) AS points_cum,
         CAST(sum(coalesce(o.score_team - o.score_opponent, 0)) OVER w AS BIGINT) AS goal_diff_cum,
         p.last_5_games
  FROM outcomes o LEFT JOIN played_form p ON o.game_key = p.game_key AND o.h_a = p.h_a
  WINDOW w AS (PARTITION BY o.league, o.season, o.team ORDER BY o.matchday
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
positioned AS (
  SELECT *,
         CAST(row_number() OVER (PARTITION BY league, season, matchday
              ORDER BY points_cum DESC, goal_diff_cum DESC, team, game_key, h_a) AS INT) AS table_position
  FROM cumulative
),
position_lookup AS (
  SELECT league, season, matchday, team, min(table_position) AS table_position, count(*) AS n
  FROM positioned GROUP BY ALL
),
team_games AS (
  SELECT p.league, p.season, p.matchday, p.date, p.game_key, p.game_id, p.team, p.opponent, p.h_a,
         p.game, p.score, p.periodscore, p.score_team, p.score_opponent, p.goals_game, p.spectators,
         p.result, p.result_details, p.win, p.lost, p.draw, p.ot_win, p.ot_lost, p.points,
         p.points_cum, p.goal_diff_cum, p.last_5_games, p.table_position,
         CAST(CASE WHEN p.game_id IS NOT NULL AND p.matchday > 1 AND mine.n = 1 AND theirs.n = 1
                    AND mine.table_position < theirs.table_position THEN p.points END AS INT)
           AS points_ahead_pregame,
         CAST(CASE WHEN p.game_id IS NOT NULL AND p.matchday > 1 AND mine.n = 1 AND theirs.n = 1
                    AND mine.table_position > theirs.table_position THEN p.points END AS INT)
           AS points_behind_pregame
  FROM positioned p
  LEFT JOIN position_lookup mine
    ON mine.league = p.league AND mine.season = p.season AND mine.matchday = p.matchday - 1
       AND mine.team = p.team
  LEFT JOIN position_lookup theirs
    ON theirs.league = p.league AND theirs.season = p.season AND theirs.matchday = p.matchday - 1
       AND theirs.team = p.opponent
)"""

FEED_VALIDATION_SQL = "WITH " + CURRENT_GAMES_CTES + """
SELECT DISTINCT game_id, version, status, league, reason
FROM classified WHERE reason IS NOT NULL
"""

INGEST_GAME_FEED_SQL = "WITH " + CURRENT_GAMES_CTES + """
SELECT * FROM current_games
"""

TEAM_GAME_ROWS_SQL = "WITH " + TEAM_GAMES_CTES + """
SELECT league, season, matchday, date, game_key, game_id, team, opponent, h_a, game, score,
       periodscore, score_team, score_opponent, goals_game, spectators
FROM sides
"""

SCORE_OUTCOMES_SQL = "WITH " + TEAM_GAMES_CTES + """
SELECT game_key, h_a, result, result_details, win, lost, draw, ot_win, ot_lost, points
FROM outcomes
"""

CUMULATIVE_POINTS_SQL = "WITH " + TEAM_GAMES_CTES + """
SELECT game_key, h_a, points_cum, goal_diff_cum, last_5_games FROM cumulative
"""

MATCHDAY_POSITIONS_SQL = "WITH " + TEAM_GAMES_CTES + """
SELECT game_key, h_a, league, season, matchday, team, table_position FROM positioned
"""

PREGAME_POINTS_SQL = "WITH " + TEAM_GAMES_CTES + """
SELECT game_key, h_a, points_ahead_pregame, points_behind_pregame FROM team_games
"""

BUILD_TEAM_GAMES_SQL = "WITH " + TEAM_GAMES_CTES + """
SELECT * FROM team_games
"""


def _table_sql(source: str, keys: str) -> str:
    """Standings columns of the played rows in ``source`` grouped by ``keys``.

    ``source`` must carry ``rk``: 1 for a team's latest row within ``keys``.
    """
    return f"""
  SELECT {keys}, team,
         count(*)::BIGINT AS games, sum(points)::BIGINT AS points, sum(win)::BIGINT AS win,
         sum(ot_win)::BIGINT AS ot_win, sum(ot_lost)::BIGINT AS ot_loss, sum(lost)::BIGINT AS lost,
         sum(draw)::BIGINT AS draw, sum(score_team)::BIGINT AS scored,
         sum(score_opponent)::BIGINT AS conceded,
         (sum(score_team) - sum(score_opponent))::BIGINT AS goal_difference,
         sum(score_team) || '-' || sum(score_opponent) || ' (' || (sum(score_team) - sum(score_opponent)) || ')'
           AS goal_difference_txt,
         coalesce(round_even(avg(points) * 100, 0) / 100, 0) AS avg_points,
         coalesce(round_even(avg(points_ahead_pregame) * 100, 0) / 100, 0) AS avg_points_pregame_ahead,
         coalesce(round_even(avg(points_behind_pregame) * 100, 0) / 100, 0) AS avg_points_pregame_behind,
         coalesce(round_even(avg(score_team) * 100, 0) / 100, 0) AS avg_scored,
         coalesce(round_even(avg(score_opponent) * 100, 0) / 100, 0) AS avg_conceded,
         coalesce(round_even(avg(goals_game) * 100, 0) / 100, 0) AS avg_goals_game,
         string_agg(CASE result_details WHEN 'win' THEN 'W' WHEN 'lost' THEN 'L' ELSE 'T' END, ' '
                    ORDER BY date, matchday, game_key) FILTER (WHERE rk <= 5) AS form
  FROM {source} GROUP BY {keys}, team"""


def _ranked_table_sql(table: str, keys: str) -> str:
    return f"""
  SELECT *, CAST(row_number() OVER (PARTITION BY {keys}
                 ORDER BY points DESC, goal_difference DESC, team) AS INT) AS table_position
  FROM {table}"""


_ZONE = """CASE WHEN table_position BETWEEN 1 AND 6 THEN 'playoff'
            WHEN table_position BETWEEN 7 AND 10 THEN 'play_in'
            WHEN table_position BETWEEN 11 AND 12 THEN 'safe'
            WHEN table_position BETWEEN 13 AND 14 THEN 'relegation' END"""

_STANDINGS_SELECT = """league, season, team, table_position, games, points, win, ot_win, ot_loss, lost,
       draw, scored, conceded, goal_difference, goal_difference_txt, avg_points,
       avg_points_pregame_ahead, avg_points_pregame_behind, avg_scored, avg_conceded,
       avg_goals_game, form, """ + _ZONE + " AS zone"

# The league table of every league-season.
STANDINGS_CTES = TEAM_GAMES_CTES + """,
played AS (SELECT * FROM team_games WHERE game_id IS NOT NULL),
recent AS (
  SELECT *, row_number() OVER (PARTITION BY league, season, team
                               ORDER BY date DESC, matchday DESC, game_key DESC) AS rk
  FROM played
),
standings_totals AS (""" + _table_sql("recent", "league, season") + """),
standings_ranked AS (""" + _ranked_table_sql("standings_totals", "league, season") + """),
standings AS (SELECT """ + _STANDINGS_SELECT + """ FROM standings_ranked)"""

STANDINGS_SQL = "WITH " + STANDINGS_CTES + """
SELECT * FROM standings
"""

STANDINGS_VIEWS_SQL = "WITH " + STANDINGS_CTES + """,
venue_rows AS (SELECT *, 'total' AS venue FROM played UNION ALL SELECT *, h_a AS venue FROM played),
venue_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY venue, league, season, team
                               ORDER BY date DESC, matchday DESC, game_key DESC) AS rk
  FROM venue_rows
),
kept AS (
  SELECT r.*, n.last_n FROM venue_ranked r, (VALUES (0), (5), (10)) AS n(last_n)
  WHERE n.last_n = 0 OR r.rk <= n.last_n
),
view_totals AS (""" + _table_sql("kept", "venue, last_n, league, season") + """),
view_ranked AS (""" + _ranked_table_sql("view_totals", "venue, last_n, league, season") + """)
SELECT venue, CAST(last_n AS INT) AS last_n, """ + _STANDINGS_SELECT + """ FROM view_ranked
"""

STANDINGS_PAGES_SQL = "WITH " + STANDINGS_CTES + """,
paged AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY league, season ORDER BY avg_points DESC, team) AS INT)
              AS sort_rank
  FROM standings
)
SELECT league, season, team, avg_points, table_position, sort_rank,
       CAST((sort_rank - 1) // 12 + 1 AS INT) AS page, CAST((sort_rank - 1) % 12 + 1 AS INT) AS row_in_page
FROM paged
"""

STANDINGS_BY_MATCHDAY_SQL = "WITH " + STANDINGS_CTES + """,
rounds AS (SELECT DISTINCT league, season, matchday AS d FROM team_games),
upto AS (
  SELECT r.d, p.league, p.season, p.team, count(*)::BIGINT AS games, sum(p.points)::BIGINT AS points,
         sum(p.win)::BIGINT AS win, sum(p.ot_win)::BIGINT AS ot_win, sum(p.ot_lost)::BIGINT AS ot_loss,
         sum(p.lost)::BIGINT AS lost, sum(p.draw)::BIGINT AS draw, sum(p.score_team)::BIGINT AS scored,
         sum(p.score_opponent)::BIGINT AS conceded,
         (sum(p.score_team) - sum(p.score_opponent))::BIGINT AS goal_difference
  FROM rounds r JOIN played p ON p.league = r.league AND p.season = r.season AND p.matchday <= r.d
  GROUP BY r.d, p.league, p.season, p.team
)
SELECT d AS matchday, league, season, team,
       CAST(row_number() OVER (PARTITION BY league, season, d
            ORDER BY points DESC, goal_difference DESC, team) AS INT) AS table_position,
       games, points, win, ot_win, ot_loss, lost, draw, scored, conceded, goal_difference
FROM upto
"""

# Season metrics, head-to-head and current metrics.
SEASON_CTES = TEAM_GAMES_CTES + """,
season_totals AS (
  SELECT league, season, team,
         coalesce(sum(points) FILTER (WHERE game_id IS NOT NULL), 0)::BIGINT AS points,
         coalesce(sum(score_team - score_opponent) FILTER (WHERE game_id IS NOT NULL), 0) AS gd,
         count(*) FILTER (WHERE game_id IS NOT NULL) AS nbr_played,
         count(*) FILTER (WHERE game_id IS NOT NULL AND result = 'win') AS nbr_win,
         count(*) FILTER (WHERE game_id IS NOT NULL AND result = 'draw') AS nbr_draw,
         count(*) FILTER (WHERE game_id IS NOT NULL AND result = 'lost') AS nbr_lost,
         avg(points) FILTER (WHERE game_id IS NOT NULL) AS avg_points,
         avg(points) FILTER (WHERE game_id IS NOT NULL AND h_a = 'home') AS avg_points_home,
         avg(points) FILTER (WHERE game_id IS NOT NULL AND h_a = 'away') AS avg_points_away,
         avg(score_team) FILTER (WHERE game_id IS NOT NULL) AS avg_scored,
         avg(score_opponent) FILTER (WHERE game_id IS NOT NULL) AS avg_conceded,
         avg(spectators) FILTER (WHERE game_id IS NOT NULL AND h_a = 'home') AS avg_spectators,
         avg(spectators) FILTER (WHERE game_id IS NOT NULL AND h_a = 'away') AS avg_spectators_away
  FROM team_games GROUP BY ALL
),
team_season_metrics AS (
  SELECT s.league, l.league_short, s.season, s.team,
         s.season = (SELECT max(season) FROM team_games) AS is_current_season,
         CAST(CASE WHEN s.nbr_played > 0 THEN row_number() OVER (
                PARTITION BY s.league, s.season, s.nbr_played > 0
                ORDER BY s.points DESC, s.gd DESC, s.team) END AS INT) AS table_position,
         s.points, s.nbr_played, s.nbr_win, s.nbr_draw, s.nbr_lost, s.avg_points, s.avg_points_home,
         s.avg_points_away, s.avg_scored, s.avg_conceded, s.avg_spectators, s.avg_spectators_away
  FROM season_totals s LEFT JOIN (SELECT DISTINCT league, league_short FROM leagues) l USING (league)
),
team_headtohead AS (
  SELECT team, opponent, count(*)::BIGINT AS games, avg(points) AS avg_points
  FROM team_games WHERE game_id IS NOT NULL AND league <> 'preseason'
  GROUP BY team, opponent
),
current_rows AS (
  SELECT * FROM team_games
  WHERE league <> 'preseason' AND season = (SELECT max(season) FROM team_games)
),
home_league AS (
  SELECT team, league FROM (
    SELECT team, league, row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, league) AS rn
    FROM current_rows GROUP BY team, league
  ) WHERE rn = 1
),
previous_game AS (
  SELECT team, game, date, result_details, score FROM (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY date DESC, matchday DESC, game_key DESC) AS rn
    FROM current_rows WHERE game_id IS NOT NULL
  ) WHERE rn = 1
),
next_game AS (
  SELECT team, game, date FROM (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY date, matchday, game_key) AS rn
    FROM current_rows WHERE game_id IS NULL
  ) WHERE rn = 1
),
team_current_metrics AS (
  SELECT h.team, h.league, m.table_position, m.points,
         p.game AS game_previous, p.date AS date_previous, p.result_details AS result_previous,
         p.score AS score_previous, n.game AS game_next, n.date AS date_next
  FROM home_league h
  LEFT JOIN team_season_metrics m
    ON m.team = h.team AND m.league = h.league AND m.season = (SELECT max(season) FROM team_games)
  LEFT JOIN previous_game p ON p.team = h.team
  LEFT JOIN next_game n ON n.team = h.team
)"""

BUILD_TEAM_SEASON_METRICS_SQL = "WITH " + SEASON_CTES + """
SELECT * FROM team_season_metrics
"""

BUILD_HEAD_TO_HEAD_SQL = "WITH " + SEASON_CTES + """
SELECT * FROM team_headtohead
"""

BUILD_TEAM_CURRENT_METRICS_SQL = "WITH " + SEASON_CTES + """
SELECT * FROM team_current_metrics
"""

RESULT_BADGES_SQL = "WITH " + TEAM_GAMES_CTES + """
SELECT game_key, h_a,
  coalesce(array_to_string(list_transform(string_split(last_5_games, ','), lambda x: CASE x
    WHEN 'win' THEN 'W' WHEN 'lost' THEN 'L' WHEN 'draw' THEN 'T' WHEN 'ot win' THEN 'T'
    WHEN 'ot loss' THEN 'T' ELSE '' END), ' '), '') AS form_badges,
  coalesce(array_to_string(list_transform(string_split(last_5_games, ','), lambda x: CASE x
    WHEN 'win' THEN 'win' WHEN 'lost' THEN 'loss' WHEN 'draw' THEN 'draw' WHEN 'ot win' THEN 'ot-win'
    WHEN 'ot loss' THEN 'ot-loss' ELSE '' END), ' '), '') AS form_classes,
  coalesce(array_to_string(list_transform(string_split(result_details, ','), lambda x: CASE x
    WHEN 'win' THEN 'W' WHEN 'lost' THEN 'L' WHEN 'draw' THEN 'T' WHEN 'ot win' THEN 'T'
    WHEN 'ot loss' THEN 'T' ELSE '' END), ' '), '') AS result_badge,
  coalesce(array_to_string(list_transform(string_split(result_details, ','), lambda x: CASE x
    WHEN 'win' THEN 'win' WHEN 'lost' THEN 'loss' WHEN 'draw' THEN 'draw' WHEN 'ot win' THEN 'ot-win'
    WHEN 'ot loss' THEN 'ot-loss' ELSE '' END), ' '), '') AS result_class
FROM team_games
"""

GAME_RESULTS_SQL = "WITH " + TEAM_GAMES_CTES + """,
home AS (
  SELECT league, season, game_id, date, team AS home_team, score_team AS home_score,
         score_opponent AS away_score, periodscore, opponent AS away_team, result_details
  FROM team_games WHERE h_a = 'home' AND game_id IS NOT NULL
),
ordered AS (
  SELECT *,
    CAST(row_number() OVER w AS INT) AS game_order,
    lag(date) OVER w AS prev_date
  FROM home
  WINDOW w AS (PARTITION BY league, season ORDER BY date DESC, home_team, game_id)
)
SELECT league, season, game_id, game_order, date,
       CASE WHEN prev_date IS NULL OR prev_date <> date THEN strftime(date, '%Y-%m-%d') ELSE '' END
         AS date_adjusted,
       home_team, home_score, away_score, periodscore, away_team, result_details,
       coalesce(contains(result_details, 'win'), false) AS home_won,
       coalesce(contains(result_details, 'los'), false) AS away_won
FROM ordered
"""

GAME_LIST_SQL = "WITH " + TEAM_GAMES_CTES + """,
listed AS (
  SELECT *, row_number() OVER w AS game_order, lag(date) OVER w AS date_before
  FROM team_games WHERE h_a = 'home' AND game_id IS NOT NULL
  WINDOW w AS (ORDER BY league, date DESC, team, game_id)
)
SELECT game_order, league, season, date,
       CASE WHEN date_before IS NULL OR date_before <> date THEN strftime(date, '%Y-%m-%d') ELSE '' END
         AS date_adjusted,
       team, score_team, periodscore, score_opponent, opponent, game_id
FROM listed
"""

PROGRESS_CTES = TEAM_GAMES_CTES + """,
cut AS (
  SELECT league, season, min(matchday) FILTER (WHERE game_id IS NULL) AS m FROM team_games GROUP BY ALL
),
progress AS (
  SELECT t.league, t.season, t.team, t.matchday, t.game_key, t.table_position, t.points_cum,
         CASE WHEN t.matchday = 0 THEN NULL ELSE t.points_cum / t.matchday END AS avg_points
  FROM team_games t JOIN cut c ON c.league = t.league AND c.season = t.season
  WHERE t.game_id IS NOT NULL AND (c.m IS NULL OR t.matchday < c.m)
)"""

MATCHDAY_PROGRESS_SQL = "WITH " + PROGRESS_CTES + """
SELECT * FROM progress
"""

LATEST_POSITION_SQL = "WITH " + PROGRESS_CTES + """,
last_day AS (SELECT *, max(matchday) OVER (PARTITION BY league, season, team) AS last_md FROM progress)
SELECT league, season, team, matchday, min(table_position) AS table_position
FROM last_day WHERE matchday = last_md GROUP BY league, season, team, matchday
"""

SERIES_EXTENT_SQL = "WITH " + PROGRESS_CTES + """
SELECT league, season, max(table_position) AS max_position,
       CAST((max(table_position) + 1) // 2 AS INT) AS middle_position,
       max(matchday) AS matchday_max, max(avg_points) AS max_avg_points
FROM progress GROUP BY league, season
"""

SNAPSHOT_CTES = TEAM_GAMES_CTES + """,
snap AS (
  SELECT league, matchday, season, points_cum FROM team_games
  WHERE result IS NOT NULL AND NOT (league = 'shl' AND season = '2014/15')
)"""

POINT_DISTRIBUTION_SQL = "WITH " + SNAPSHOT_CTES + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league, matchday, season ORDER BY points_cum DESC) AS rn
  FROM snap
),
stats AS (
  SELECT league, matchday, season, count(*)::BIGINT AS teams, min(points_cum) AS "min",
         max(points_cum) AS "max", max(points_cum) - min(points_cum) AS max_min_diff,
         quantile_cont(points_cum, 0.5)::DOUBLE AS median,
         CASE WHEN count(*) > 1 THEN sqrt(
           CAST(count(*)::HUGEINT * sum(points_cum * points_cum)::HUGEINT
                - sum(points_cum)::HUGEINT * sum(points_cum)::HUGEINT AS DOUBLE)
           / CAST(count(*) * (count(*) - 1) AS DOUBLE)) END AS std,
         max(points_cum) FILTER (WHERE rn = 6) AS top_6_limit,
         max(points_cum) FILTER (WHERE rn = 12) AS top_12_limit
  FROM ranked GROUP BY league, matchday, season
)
SELECT league, matchday, season, teams, "min", "max", max_min_diff, median, std, top_6_limit, top_12_limit,
  list_filter([
    CASE WHEN "min" = min("min") OVER w THEN 'min' END,
    CASE WHEN "max" = min("max") OVER w THEN 'max' END,
    CASE WHEN max_min_diff = min(max_min_diff) OVER w THEN 'max_min_diff' END,
    CASE WHEN median = min(median) OVER w THEN 'median' END,
    CASE WHEN std = min(std) OVER w THEN 'std' END,
    CASE WHEN top_6_limit = min(top_6_limit) OVER w THEN 'top_6_limit' END,
    CASE WHEN top_12_limit = min(top_12_limit) OVER w THEN 'top_12_limit' END], lambda x: x IS NOT NULL)
    AS lowest_of,
  list_filter([
    CASE WHEN "min" = max("min") OVER w THEN 'min' END,
    CASE WHEN "max" = max("max") OVER w THEN 'max' END,
    CASE WHEN max_min_diff = max(max_min_diff) OVER w THEN 'max_min_diff' END,
    CASE WHEN median = max(median) OVER w THEN 'median' END,
    CASE WHEN std = max(std) OVER w THEN 'std' END,
    CASE WHEN top_6_limit = max(top_6_limit) OVER w THEN 'top_6_limit' END,
    CASE WHEN top_12_limit = max(top_12_limit) OVER w THEN 'top_12_limit' END], lambda x: x IS NOT NULL)
    AS highest_of
FROM stats
WINDOW w AS (PARTITION BY league, matchday)
"""

POINT_BOXPLOT_SQL = "WITH " + SNAPSHOT_CTES + """,
sorted AS (
  SELECT league, matchday, season, list_sort(list(points_cum)) AS v, count(*)::BIGINT AS n
  FROM snap GROUP BY league, matchday, season
),
idx AS (
  SELECT *,
    greatest(0, least(n * 0.25 - 0.5, n - 1)) AS h1,
    greatest(0, least(n * 0.5 - 0.5, n - 1)) AS h2,
    greatest(0, least(n * 0.75 - 0.5, n - 1)) AS h3
  FROM sorted
),
quart AS (
  SELECT *,
    v[floor(h1)::BIGINT + 1] + (h1 - floor(h1)) * (v[least(floor(h1)::BIGINT + 2, n)] - v[floor(h1)::BIGINT + 1]) AS q1,
    v[floor(h2)::BIGINT + 1] + (h2 - floor(h2)) * (v[least(floor(h2)::BIGINT + 2, n)] - v[floor(h2)::BIGINT + 1]) AS median,
    v[floor(h3)::BIGINT + 1] + (h3 - floor(h3)) * (v[least(floor(h3)::BIGINT + 2, n)] - v[floor(h3)::BIGINT + 1]) AS q3
  FROM idx
),
whisk AS (
  SELECT *,
    list_min(list_filter(v, lambda x: x >= q1 - 1.5 * (q3 - q1))) AS lower_whisker,
    list_max(list_filter(v, lambda x: x <= q3 + 1.5 * (q3 - q1))) AS upper_whisker
  FROM quart
)
SELECT league, matchday, season, n, q1::DOUBLE AS q1, median::DOUBLE AS median, q3::DOUBLE AS q3,
       lower_whisker, upper_whisker,
       len(list_filter(v, lambda x: x < lower_whisker OR x > upper_whisker))::BIGINT AS outliers,
       v AS points
FROM whisk
"""

SCHEDULE_CONFLICTS_SQL = "WITH " + CURRENT_GAMES_CTES + """,
sides AS (
  SELECT league, season, matchday, home_team AS team, game_id FROM current_games
  UNION ALL
  SELECT league, season, matchday, away_team, game_id FROM current_games
)
SELECT league, season, matchday, team, count(*)::BIGINT AS games, list_sort(list(game_id)) AS game_ids
FROM sides GROUP BY league, season, matchday, team HAVING count(*) >= 2
"""

PARAMETER_VALUES_SQL = "WITH " + CURRENT_GAMES_CTES + """,
names AS (SELECT home_team AS team FROM current_games UNION SELECT away_team FROM current_games)
SELECT 'league' AS dimension, league AS value, CAST(row_number() OVER (ORDER BY league) AS INT) AS sort_order
FROM (SELECT DISTINCT league FROM current_games)
UNION ALL
SELECT 'season', season, CAST(row_number() OVER (ORDER BY season) AS INT)
FROM (SELECT DISTINCT season FROM current_games)
UNION ALL
SELECT 'matchday', CAST(matchday AS VARCHAR), CAST(row_number() OVER (ORDER BY matchday) AS INT)
FROM (SELECT DISTINCT matchday FROM current_games)
UNION ALL
SELECT 'team', team, CAST(row_number() OVER (ORDER BY team) AS INT) FROM names
"""

LEAGUE_SEASON_OVERVIEW_SQL = "WITH " + CURRENT_GAMES_CTES + """,
names AS (
  SELECT league, season, home_team AS team FROM current_games
  UNION SELECT league, season, away_team FROM current_games
),
team_counts AS (SELECT league, season, count(*)::BIGINT AS teams FROM names GROUP BY ALL),
game_counts AS (
  SELECT league, season, count(*)::BIGINT AS games,
         count(*) FILTER (WHERE status = 'final')::BIGINT AS played,
         count(*) FILTER (WHERE status = 'final' AND overtime)::BIGINT AS overtime_games,
         coalesce(sum(home_score + away_score) FILTER (WHERE status = 'final'), 0)::BIGINT AS goals,
         avg(spectators) FILTER (WHERE status = 'final') AS avg_spectators,
         min(date) AS first_date, max(date) AS last_date,
         min(matchday) FILTER (WHERE status <> 'final') AS first_unplayed_matchday
  FROM current_games GROUP BY ALL
)
SELECT g.league, g.season, t.teams, g.games, g.played, g.games - g.played AS unplayed, g.overtime_games,
       g.goals, CASE WHEN g.played = 0 THEN NULL ELSE g.goals / g.played END AS avg_goals,
       g.avg_spectators, g.first_date, g.last_date, g.first_unplayed_matchday
FROM game_counts g JOIN team_counts t USING (league, season)
"""

SCORE_CORRECTIONS_SQL = "WITH " + CURRENT_GAMES_CTES + """,
finals AS (
  SELECT DISTINCT game_id, version, league, season, home_score, away_score
  FROM classified WHERE reason IS NULL AND status = 'final'
)
SELECT game_id, arg_max(league, version) AS league, arg_max(season, version) AS season,
       arg_min(home_score || '-' || away_score, version) AS first_score,
       arg_max(home_score || '-' || away_score, version) AS current_score,
       count(DISTINCT version)::BIGINT AS versions
FROM finals GROUP BY game_id
HAVING count(DISTINCT home_score || '-' || away_score) >= 2
"""

OVERDUE_GAMES_SQL = "WITH " + CURRENT_GAMES_CTES + """,
last_played AS (
  SELECT league, season, max(matchday) AS p FROM current_games WHERE status = 'final' GROUP BY ALL
)
SELECT c.game_id, c.league, c.season, c.matchday, c.date, c.status, c.home_team, c.away_team,
       CAST(l.p - c.matchday + 1 AS INT) AS rounds_hidden
FROM current_games c JOIN last_played l ON l.league = c.league AND l.season = c.season
WHERE c.status <> 'final' AND c.matchday < l.p
"""

CURRENT_SEASON_SUMMARY_SQL = "WITH " + SEASON_CTES + """
SELECT league, season, team, table_position,
       CASE WHEN table_position BETWEEN 1 AND 5 THEN 'playoff'
            WHEN table_position BETWEEN 6 AND 9 THEN 'play_in'
            WHEN table_position BETWEEN 10 AND 11 THEN 'safe'
            WHEN table_position BETWEEN 12 AND 13 THEN 'relegation' END AS zone_by_value,
       points, nbr_played, nbr_win, nbr_draw, nbr_lost,
       round_even(avg_points * 100, 0) / 100 AS avg_points,
       round_even(avg_points_home * 100, 0) / 100 AS avg_points_home,
       round_even(avg_points_away * 100, 0) / 100 AS avg_points_away,
       round_even(avg_scored * 100, 0) / 100 AS avg_scored,
       round_even(avg_conceded * 100, 0) / 100 AS avg_conceded
FROM team_season_metrics WHERE is_current_season AND league <> 'preseason'
"""

TEAM_SEASON_HISTORY_SQL = "WITH " + SEASON_CTES + """
SELECT team, season, league, upper(league) AS league_upper, league_short, table_position,
       league_short || ': ' || CAST(table_position AS VARCHAR) AS label,
       CAST(row_number() OVER (PARTITION BY team ORDER BY season, league) AS INT) AS season_rank
FROM team_season_metrics WHERE league <> 'preseason'
"""

TEAM_RESULT_GRID_SQL = "WITH " + TEAM_GAMES_CTES + """
SELECT team, league, season, matchday, game_key, result,
       CASE result WHEN 'win' THEN 'circle' WHEN 'lost' THEN 'x' WHEN 'draw' THEN 'diamond'
            ELSE 'circle-open' END AS marker,
       game || '<br>Score: ' || score || '<br>Date: ' || strftime(date, '%Y-%m-%d') || '<br>Result: '
         || coalesce(result, 'No Result') AS description,
       league || chr(9) || season AS season_league
FROM team_games WHERE league <> 'preseason'
"""

TOP_OPPONENTS_SQL = "WITH " + SEASON_CTES + """
SELECT team, opponent, games, avg_points, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY team ORDER BY avg_points DESC, opponent) AS INT) AS rank
  FROM team_headtohead WHERE games >= 15
) WHERE rank <= 14
"""

TEAM_STATUS_SQL = "WITH " + SEASON_CTES + """
SELECT team, upper(league) AS league_upper, CAST(table_position AS VARCHAR) AS position_text,
       CAST(points AS VARCHAR) AS points_text, game_previous, date_previous, result_previous,
       score_previous, game_next, date_next
FROM team_current_metrics
"""

TEAM_COMPARISON_SQL = "WITH " + SEASON_CTES + """,
wide AS (
  SELECT league, team, season, avg_points::DOUBLE AS avg_points, avg_scored::DOUBLE AS avg_scored,
         avg_conceded::DOUBLE AS avg_conceded, avg_spectators::DOUBLE AS avg_spectators,
         avg_spectators_away::DOUBLE AS avg_spectators_away,
         avg_points_home::DOUBLE AS avg_points_home, avg_points_away::DOUBLE AS avg_points_away
  FROM team_season_metrics WHERE league <> 'preseason'
),
long AS (
  SELECT league, 'avg_points' AS metric, team, season, avg_points AS value FROM wide
  UNION ALL
  SELECT league, 'avg_scored' AS metric, team, season, avg_scored AS value FROM wide
  UNION ALL
  SELECT league, 'avg_conceded' AS metric, team, season, avg_conceded AS value FROM wide
  UNION ALL
  SELECT league, 'avg_spectators' AS metric, team, season, avg_spectators AS value FROM wide
  UNION ALL
  SELECT league, 'avg_spectators_away' AS metric, team, season, avg_spectators_away AS value FROM wide
  UNION ALL
  SELECT league, 'avg_points_home' AS metric, team, season, avg_points_home AS value FROM wide
  UNION ALL
  SELECT league, 'avg_points_away' AS metric, team, season, avg_points_away AS value FROM wide
),
bounds AS (
  SELECT *,
    CASE WHEN metric IN ('avg_spectators', 'avg_spectators_away') THEN 4000.0
         ELSE min(value) OVER (PARTITION BY league, metric) END AS lo,
    max(value) OVER (PARTITION BY league, metric) AS hi
  FROM long
)
SELECT league, metric, team, season, value,
  CASE WHEN value IS NULL THEN ''
       WHEN metric IN ('avg_spectators', 'avg_spectators_away') THEN format('{:,}', trunc(value)::BIGINT)
       ELSE printf('%.1f', value) END AS formatted,
  CAST(CASE WHEN value IS NULL OR value < lo THEN NULL
       WHEN value >= (hi - lo) * (4 * (1::DOUBLE / 5)) + lo THEN 5
       WHEN value >= (hi - lo) * (3 * (1::DOUBLE / 5)) + lo THEN 4
       WHEN value >= (hi - lo) * (2 * (1::DOUBLE / 5)) + lo THEN 3
       WHEN value >= (hi - lo) * (1 * (1::DOUBLE / 5)) + lo THEN 2
       ELSE 1 END AS INT) AS heat_bin
FROM bounds
"""

METRIC_TRANSPOSE_SQL = "WITH " + SEASON_CTES + """
SELECT team, league, season, 'avg_scored' AS "Metric", avg_scored::DOUBLE AS value
FROM team_season_metrics WHERE league <> 'preseason'
UNION ALL
SELECT team, league, season, 'avg_conceded', avg_conceded::DOUBLE FROM team_season_metrics
WHERE league <> 'preseason'
UNION ALL
SELECT team, league, season, 'avg_points', avg_points::DOUBLE FROM team_season_metrics
WHERE league <> 'preseason'
"""

SIMILAR_SEASONS_SQL = "WITH " + SEASON_CTES + PROGRESS_CTES.removeprefix(TEAM_GAMES_CTES) + """,
members AS (SELECT DISTINCT league, season, team FROM progress WHERE league <> 'preseason'),
rounds AS (
  SELECT *, max(matchday) OVER (PARTITION BY league, season) AS last_round
  FROM (SELECT DISTINCT league, season, matchday FROM progress WHERE league <> 'preseason')
),
course AS (
  SELECT m.league, m.season, m.team, d.matchday, coalesce(sum(t.points), 0)::BIGINT AS total
  FROM members m CROSS JOIN (SELECT DISTINCT matchday FROM rounds) d
  LEFT JOIN team_games t ON t.league = m.league AND t.season = m.season AND t.team = m.team
    AND t.matchday <= d.matchday AND t.game_id IS NOT NULL
  GROUP BY ALL
),
compared AS (
  SELECT a.league, a.season, a.team, b.league AS similar_league, b.season AS similar_season, b.team AS similar_team,
         sum((a.total - b.total) * (a.total - b.total))::BIGINT AS distance
  FROM course a JOIN rounds r USING (league, season, matchday)
  JOIN course b ON b.matchday = a.matchday AND (b.league, b.season, b.team) <> (a.league, a.season, a.team)
  JOIN (SELECT DISTINCT league, season, last_round FROM rounds) l ON l.league = b.league AND l.season = b.season
  WHERE l.last_round >= r.last_round
  GROUP BY ALL
),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY league, season, team
    ORDER BY distance, similar_season, similar_league, similar_team) AS INT) AS rank
  FROM compared
)
SELECT n.league, n.season, n.team, n.rank, similar_league, similar_season, similar_team, distance,
       m.table_position AS similar_position
FROM numbered n LEFT JOIN team_season_metrics m
  ON m.league = similar_league AND m.season = similar_season AND m.team = similar_team
WHERE n.rank <= 5
"""
