"""Season outlook reports against plain loops over the team-game rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from rinkside.operators import comparison
from rinkside.plans import jobs

ALLOWED = {"winning": {"win"}, "unbeaten": {"win", "draw"}, "winless": {"draw", "lost"}, "losing": {"lost"}}


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return jobs.team_games(spark, small_dir).drop("note").collect()


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return {(r.league, r.season, r.team): r for r in jobs.standings_job(spark, small_dir).collect()}


def test_home_advantage(spark, small_dir, rows, tables):
    expected = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        if r.game_id is not None:
            sums = expected[r.league, r.season]
            sums[0] += r.h_a == "home"
            sums[1 if r.h_a == "home" else 2] += r.points
    points = defaultdict(int)
    for (league, season, _), line in tables.items():
        points[league, season] += line.points
    got = jobs.home_advantage_job(spark, small_dir).collect()
    assert {(r.league, r.season): [r.games, r.home_points, r.away_points] for r in got} == dict(expected)
    for r in got:
        assert r.home_points + r.away_points == points[r.league, r.season]
        assert r.home_share == r.home_points / (r.home_points + r.away_points)
        assert r.home_share + r.away_share == pytest.approx(1)


def test_record_streaks(spark, small_dir, rows):
    games = defaultdict(list)
    for r in rows:
        if r.game_id is not None and r.league != "preseason":
            games[r.team].append(((r.date, r.matchday, r.game_key), r.result))
    expected = {}
    for team, played in games.items():
        played.sort()
        for kind, allowed in ALLOWED.items():
            start = None
            for at, (_, result) in enumerate(played):
                if result not in allowed:
                    start = None
                    continue
                start = at if start is None else start
                if at - start + 1 > expected.get((team, kind), (0,))[0]:
                    expected[team, kind] = (at - start + 1, played[start][0][0], played[at][0][0], at == len(played) - 1)
    got = jobs.record_streaks_job(spark, small_dir).collect()
    assert {(r.team, r.kind): (r.length, r.first_date, r.last_date, r.ongoing) for r in got} == expected


def test_secured_places(spark, small_dir, rows, tables):
    seasons = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r.league != "preseason":
            seasons[r.league, r.season][r.team].append(r)
    expected = {}
    for key, teams in seasons.items():
        days = sorted({r.matchday for own in teams.values() for r in own})
        complete = all(r.game_id is not None for own in teams.values() for r in own)
        found = {team: [None] * 4 for team in teams}
        for day in days:
            points, ceiling = {}, {}
            for team, own in teams.items():
                done = [r.points for r in own if r.game_id is not None and r.matchday <= day]
                points[team] = sum(done)
                ceiling[team] = points[team] + 3 * (len(own) - len(done))
            for team, marks in found.items():
                for i, places in ((0, 6), (2, 12)):
                    reach = sum(ceiling[o] >= points[team] for o in teams if o != team)
                    above = sum(points[o] > ceiling[team] for o in teams if o != team)
                    if marks[i] is None and reach < places:
                        marks[i] = day
                    if marks[i + 1] is None and above >= places:
                        marks[i + 1] = day
        for team, marks in found.items():
            for i, places in ((0, 6), (2, 12)):
                if complete and marks[i] is None and marks[i + 1] is None:
                    marks[i if tables[*key, team].table_position <= places else i + 1] = days[-1]
            expected[*key, team] = tuple(marks)
    got = {tuple(r[:3]): tuple(r[3:]) for r in jobs.secured_places_job(spark, small_dir).collect()}
    assert got == expected


def test_team_season_matrix(spark, small_dir):
    cells = {(r.league, r.metric, r.team, r.season): r.value for r in jobs.team_comparison_job(spark, small_dir).collect()}
    lines = jobs.team_season_matrix_job(spark, small_dir).collect()
    assert {(r.league, r.metric, r.team) for r in lines} == {key[:3] for key in cells}
    for r in lines:
        assert r.seasons == sorted({key[3] for key in cells if key[0] == r.league})
        assert r["values"] == [cells.get((r.league, r.metric, r.team, season)) for season in r.seasons]


def test_matrix_refuses_two_values_for_one_cell(spark):
    # Made-up comparison rows with a repeated cell.
    twice = spark.createDataFrame([("shl", "avg_points", "A", "2023/24", 1.0)] * 2, "league string, metric string, team string, season string, value double")
    with pytest.raises(Exception, match="DUPLICATE"):
        comparison.team_season_matrix(twice).collect()


@pytest.mark.parametrize("report", [
    jobs.standings_views_job, jobs.latest_position_job, jobs.record_streaks_job, jobs.finish_odds_job, jobs.season_forecast_job,
    jobs.form_change_points_job,
])
def test_reports_in_portions_give_the_same_rows(spark, small_dir, monkeypatch, report):
    whole = report(spark, small_dir)
    monkeypatch.setattr("rinkside.sources.store.PORTION_ROWS", 2000)
    cut = report(spark, small_dir)
    assert all("/report/" in file for file in cut.inputFiles())  # what is left to do reads only the small result
    assert cut.schema.simpleString() == whole.schema.simpleString()
    assert sorted(map(repr, cut.collect())) == sorted(map(repr, whole.collect()))
