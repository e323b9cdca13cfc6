"""Attendance by league, season, home team and weekday, at every level of detail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ["league", "season", "home_team", "weekday"]
ATTENDANCE_CUBE_COLUMNS = [*DIMENSIONS, "games", "counted", "spectators", "avg_spectators", "median_spectators", "fill_rate"]
SKETCH_SIZE = 2000  # ranks are off by about 0.25 %, and exact up to this many games

_SUMS = ["games", "counted", "spectators", "seated", "seats"]


def attendance_cells(current: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per league, season, home team and weekday with a final game; rows can be merged.

    All columns are sums but ``sketch``, a quantile sketch of the attendances.
    ``seated`` and ``seats`` cover the counted games in arenas of known capacity.
    """
    capacity = teams.where("arena_capacity > 0").groupBy(F.col("team").alias("home_team")).agg(F.max("arena_capacity").alias("capacity"))
    counted = F.col("spectators").isNotNull()
    measured = counted & F.col("capacity").isNotNull()
    return (
        current.where("status = 'final'")
        .select("league", "season", "home_team", (F.weekday("date") + 1).alias("weekday"), F.col("spectators").cast("long").alias("spectators"))
        .join(capacity, "home_team", "left")
        .groupBy(*DIMENSIONS)
        .agg(
            F.count(F.lit(1)).alias("games"), F.count("spectators").alias("counted"),
            F.coalesce(F.sum("spectators"), F.lit(0)).alias("spectators"),
            F.coalesce(F.sum(F.when(measured, F.col("spectators"))), F.lit(0)).alias("seated"),
            F.coalesce(F.sum(F.when(measured, F.col("capacity").cast("long"))), F.lit(0)).alias("seats"),
            F.kll_sketch_agg_bigint("spectators", SKETCH_SIZE).alias("sketch"),
        )
    )


def attendance_cube(cells: DataFrame) -> DataFrame:
    """Attendance for every choice of the four dimensions, down to the grand total; those left out are NULL.

    Only the merged cells are read, never single games. The median is a value
    of the games whose rank is off by less than one percent.
    """
    merged = cells.cube(*DIMENSIONS).agg(
        *[F.sum(name).alias(name) for name in _SUMS],
        F.kll_merge_agg_bigint(F.when(F.col("counted") > 0, F.col("sketch")), SKETCH_SIZE).alias("sketch"),
    )
    counted = F.col("counted")
    return merged.select(
        *DIMENSIONS, "games", "counted", "spectators",
        F.try_divide(F.col("spectators").cast("double"), counted).alias("avg_spectators"),
        F.when(counted > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5))).cast("int").alias("median_spectators"),
        F.try_divide(F.col("seated").cast("double"), F.col("seats")).alias("fill_rate"),
    )
