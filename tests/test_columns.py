"""Scalar column functions on hand-made values, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from rinkside.functions import columns as C
from rinkside.operators.comparison import heat_bin


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_result_letters_and_classes(spark):
    values = [None, "", "win,bogus,lost", "Win", " win", "draw,ot win,ot loss", "lost"]
    assert _one(spark, C.result_letters(F.col("v")), values) == ["", "", "W  L", "", "", "T T T", "L"]
    assert _one(spark, C.result_classes(F.col("v")), values) == [
        "", "", "win  loss", "", "", "draw ot-win ot-loss", "loss"
    ]


def test_round_half_even_scales_first(spark):
    got = _one(spark, C.round_half_even(F.col("v")), [1.125, 1.015, 2.5, None], "v double")
    assert got == [1.12, 1.01, 2.5, None]


def test_position_zones(spark):
    standings = _one(spark, C.position_zone(F.col("v")), [1, 6, 7, 10, 11, 12, 13, 14, 15], "v int")
    assert standings == ["playoff", "playoff", "play_in", "play_in", "safe", "safe", "relegation",
                         "relegation", None]
    page = _one(spark, C.position_zone(F.col("v"), C.TEAM_PAGE_ZONE_BOUNDS), [5, 6, 14, 15], "v int")
    assert page == ["playoff", "play_in", None, None]


def test_format_metric(spark):
    df = spark.createDataFrame(
        [(0.25, "avg_points"), (0.35, "avg_points"), (5999.9, "avg_spectators"), (12345.0, "avg_spectators_away"),
         (None, "avg_points")],
        "v double, m string",
    )
    got = [r[0] for r in df.select(C.format_metric(F.col("v"), F.col("m"))).collect()]
    assert got == ["0.2", "0.3", "5,999", "12,345", ""]


def test_goal_difference_text(spark):
    df = spark.createDataFrame([(10, 5), (5, 8)], "s long, c long")
    got = [r[0] for r in df.select(C.goal_difference_text(F.col("s"), F.col("c"))).collect()]
    assert got == ["10-5 (5)", "5-8 (-3)"]


def test_game_description_null_when_unplayed(spark):
    df = spark.createDataFrame(
        [("A - B", "3-1", "2024-09-14", "win"), ("A - B", "2-2", "2024-09-14", None), ("A - B", None, "2024-09-14", None)],
        "g string, s string, d string, r string",
    )
    got = [r[0] for r in df.select(C.game_description(F.col("g"), F.col("s"), F.to_date("d"), F.col("r"))).collect()]
    assert got[0] == "A - B<br>Score: 3-1<br>Date: 2024-09-14<br>Result: win"
    assert got[1].endswith("Result: No Result")
    assert got[2] is None


def test_result_marker_default(spark):
    assert _one(spark, C.result_marker(F.col("v")), ["win", "lost", "draw", None, "x"]) == [
        "circle", "x", "diamond", "circle-open", "circle-open"
    ]


def test_heat_bins(spark):
    df = spark.createDataFrame([(1.0,), (1.5,), (2.0,), (3.0,), (None,), (0.5,)], "v double")
    got = [r[0] for r in df.select(heat_bin(F.col("v"), F.lit(1.0), F.lit(3.0))).collect()]
    assert got == [1, 2, 3, 5, None, None]
    flat = [r[0] for r in df.select(heat_bin(F.col("v"), F.lit(2.0), F.lit(2.0))).collect()]
    assert flat[2] == 5 and flat[3] == 5
    floor = [r[0] for r in spark.createDataFrame([(3500.0,)], "v double")
             .select(heat_bin(F.col("v"), F.lit(4000.0), F.lit(9000.0))).collect()]
    assert floor == [None]
