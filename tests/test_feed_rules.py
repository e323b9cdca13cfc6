"""Validation rules and the current-games merge on made-up deliveries."""

from __future__ import annotations

from rinkside.operators import feed as feed_ops
from tests.helpers import feed_row, feed_tables, rows_of


def _tables(spark, rows):
    return feed_tables(spark, rows, teams=["A", "B", "Åby IK"], leagues=["shl"])


def test_first_broken_rule_is_reported(spark):
    # Deliveries made up for the test, one per broken rule plus two valid ones.
    rows = [
        feed_row(1, 1, "2024-09-14", "A", "B", 1, 0, False, status="FT"),
        feed_row(2, 1, "2024-09-14", "A", "B", 1, 0, False, status="final "),
        feed_row(3, 1, "2024-09-14", "A", "B", 1, 0, False, league="SHL"),
        feed_row(4, 1, "2024-09-14", "a", "B", 1, 0, False),
        feed_row(5, 1, "2024-09-14", " A", "A ", 1, 0, False),
        feed_row(6, 0, "2024-09-14", "A", "B", 1, 0, False),
        feed_row(7, 1, "2024-09-14", "A", "B", -1, 0, False),
        feed_row(8, 1, "2024-09-14", "A", "B", 3, 1, True),
        feed_row(9, 1, "2024-09-14", "A", "B", 2, 1, None),
        feed_row(10, 1, "2024-09-14", "A", "B", 2, 1, False, status="scheduled"),
        feed_row(11, 1, "2024-09-14", "  Åby IK ", "B", 2, 1, True),
        feed_row(12, 1, "2024-09-14", "A", "B", 2, 2, False),
    ]
    t = _tables(spark, rows + rows[:2])
    reasons = {r.game_id: r.reason for r in feed_ops.feed_validation(t.game_feed, t.leagues, t.teams).collect()}
    assert reasons == {1: "status", 2: "status", 3: "league", 4: "team", 5: "same_team", 6: "matchday",
                       7: "score", 8: "score", 9: "score", 10: "score"}
    current = {r.game_id: r for r in feed_ops.current_games(t.game_feed, t.leagues, t.teams).collect()}
    assert set(current) == {11, 12} and current[11].home_team == "Åby IK"


def test_merge_in_any_split_equals_one_pass(spark):
    rows = [
        feed_row(g, 1 + g % 3, "2024-09-14", "A", "B", g % 4, (g + 1) % 4, False, version=v)
        for g in range(1, 6) for v in (1, 2)
    ]
    t = _tables(spark, rows)
    valid = feed_ops.valid_deliveries(t.game_feed, t.leagues, t.teams)
    whole = feed_ops.merge_current_games(None, valid)
    first = feed_ops.merge_current_games(None, valid.where("version = 2"))
    both = feed_ops.merge_current_games(first, valid.where("version = 1"))
    assert rows_of(both) == rows_of(whole)


def test_registries_are_looked_up_without_shuffling_the_feed(spark, monkeypatch):
    # Made-up deliveries, one of an unknown club and one of an unknown league.
    rows = [feed_row(k, 1, "2024-09-14", "A", "B", k, 0, False) for k in range(5)]
    rows += [feed_row(8, 1, "2024-09-14", "A", "X", 1, 0, False), feed_row(9, 1, "2024-09-14", "A", "B", 1, 0, False, league="none")]
    made_up = feed_tables(spark, rows, teams=["A", "B"], leagues=["shl"])
    checked = feed_ops.classify_feed(made_up.game_feed, made_up.leagues, made_up.teams)
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert not any("Exchange hashpartitioning" in line and "home_team" in line for line in plan.splitlines()), plan
    monkeypatch.setattr(feed_ops, "REGISTRY_IN_TASKS", 0)
    larger = feed_ops.classify_feed(made_up.game_feed, made_up.leagues, made_up.teams)
    columns = ["game_id", "reject_reason"]
    assert rows_of(checked.select(*columns)) == rows_of(larger.select(*columns))
