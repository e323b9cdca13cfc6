"""Column-level functions: result codes, badges, zones, labels and formats.

All of them are compositions of built-in Spark expressions, so they stay
inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Badge letter and CSS class of each result_details value shown in the tables.
RESULT_LETTERS = {"win": "W", "lost": "L", "draw": "T", "ot win": "T", "ot loss": "T"}
RESULT_CLASSES = {"win": "win", "lost": "loss", "draw": "draw", "ot win": "ot-win", "ot loss": "ot-loss"}

# Marker symbol of each result on the team result grid; anything else is "circle-open".
RESULT_MARKERS = {"win": "circle", "lost": "x", "draw": "diamond"}
DEFAULT_MARKER = "circle-open"

# League-table zones: last position of each zone, and its label.
ZONE_LABELS = ("playoff", "play_in", "safe", "relegation")
STANDINGS_ZONE_BOUNDS = (6, 10, 12, 14)
TEAM_PAGE_ZONE_BOUNDS = (5, 9, 11, 13)

# Metrics whose values are attendance figures rather than per-game rates.
SPECTATOR_METRICS = ("avg_spectators", "avg_spectators_away")


def _literal_map(mapping: dict[str, str]) -> Column:
    items = []
    for key, value in mapping.items():
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)


def lookup(col: Column, mapping: dict[str, str], default: str | None = None) -> Column:
    """Map ``col`` through a literal dictionary, ``default`` when absent."""
    found = F.try_element_at(_literal_map(mapping), col)
    return found if default is None else F.coalesce(found, F.lit(default))


def _map_pieces(text: Column, mapping: dict[str, str]) -> Column:
    # split() takes a regular expression; ',' has no special meaning in one.
    pieces = F.split(text, ",")
    mapped = F.transform(pieces, lambda piece: F.coalesce(F.try_element_at(_literal_map(mapping), piece), F.lit("")))
    return F.coalesce(F.array_join(mapped, " "), F.lit(""))


def result_letters(text: Column) -> Column:
    """``'win,bogus,lost'`` -> ``'W  L'``; unknown pieces keep their place as ``''``."""
    return _map_pieces(text, RESULT_LETTERS)


def result_classes(text: Column) -> Column:
    """Badge classes of a comma-separated result list, e.g. ``'win  loss'``."""
    return _map_pieces(text, RESULT_CLASSES)


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round by scaling and rounding half to even: 1.125 -> 1.12, 1.015 -> 1.01."""
    scale = float(10**digits)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def goal_difference_text(scored: Column, conceded: Column) -> Column:
    """``'10-5 (5)'``, ``'5-8 (-3)'``: scored, conceded and their difference."""
    return F.format_string("%d-%d (%d)", scored, conceded, scored - conceded)


def position_zone(position: Column, bounds: Sequence[int] = STANDINGS_ZONE_BOUNDS,
                  labels: Sequence[str] = ZONE_LABELS) -> Column:
    """Zone label of a 1-based table position; NULL beyond the last bound."""
    expr = None
    low = 1
    for bound, label in zip(bounds, labels):
        cond = (position >= low) & (position <= bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        low = bound + 1
    return expr


def result_marker(result: Column) -> Column:
    return lookup(result, RESULT_MARKERS, DEFAULT_MARKER)


def integer_text(value: Column) -> Column:
    """An integer as decimal text, NULL stays NULL."""
    return value.cast("long").cast("string")


def date_text(value: Column) -> Column:
    return F.date_format(value, "yyyy-MM-dd")


def game_description(game: Column, score: Column, date: Column, result: Column) -> Column:
    """Hover text of a result-grid point; NULL when the game or score is NULL."""
    return F.concat(
        game,
        F.lit("<br>Score: "),
        score,
        F.lit("<br>Date: "),
        date_text(date),
        F.lit("<br>Result: "),
        F.coalesce(result, F.lit("No Result")),
    )


def format_metric(value: Column, metric: Column | str) -> Column:
    """Display text of a comparison cell.

    Attendance is truncated to an integer with comma thousands (5999.9 ->
    '5,999'); rates are rounded half to even on the exact double to one
    decimal (0.25 -> '0.2'); NULL gives ''.
    """
    metric = F.lit(metric) if isinstance(metric, str) else metric
    spectators = F.format_number(value.cast("long"), 0)
    rate = F.call_function("format_number", value, F.lit("0.0"))
    text = F.when(metric.isin(*SPECTATOR_METRICS), spectators).otherwise(rate)
    return F.coalesce(text, F.lit(""))
