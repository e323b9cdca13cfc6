"""Load report tables that were built elsewhere.

The reports read six tables (:data:`rinkside.schemas.REPORT_TABLE_SCHEMAS`).
They may come from a catalogue or from files of any format that Spark reads, in
any column order and with extra columns. A column stored as another type, such
as text from a CSV file, is converted if every value survives it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkside.schemas import REPORT_TABLE_SCHEMAS


class TableMismatchError(ValueError):
    """A table lacks a declared column or holds a value that does not fit it."""


@dataclass(frozen=True)
class ReportTables:
    """The six tables that the reports read; every report job takes them in place of a data folder."""

    team_games: DataFrame
    team_season_metrics: DataFrame
    team_headtohead: DataFrame
    team_current_metrics: DataFrame
    matchdays: DataFrame
    teams: DataFrame


def _exact(value: Column, stored: T.DataType, declared: T.DataType) -> tuple[Column, Column]:
    """``value`` converted to the declared type, and whether nothing was lost."""
    if isinstance(stored, T.StringType):
        # a number in text may have a fraction of zeros, a date a time of midnight
        if isinstance(declared, T.IntegralType):
            stored = T.DecimalType(38, 10)
        elif isinstance(declared, T.DateType):
            stored = T.TimestampType()
        else:
            converted = value.try_cast(declared)
            return converted, converted.isNotNull()
        value = value.try_cast(stored)
    converted = value.try_cast(declared)
    return converted, F.coalesce(converted.try_cast(stored) == value, F.lit(False))


def conform(table: DataFrame, name: str) -> DataFrame:
    """The declared columns of the report table ``name``, in their declared types.

    Raises :class:`TableMismatchError` with the table and the column that is missing or has a
    value that can't be converted without loss. Only columns stored as another
    type are read for that; a table of the declared types isn't scanned.
    """
    declared = REPORT_TABLE_SCHEMAS[name]
    stored = {field.name.lower(): field for field in table.schema.fields}
    columns, unfit = [], {}
    for field in declared.fields:
        found = stored.get(field.name.lower())
        if found is None:
            raise TableMismatchError(f"table {name}: column {field.name} is missing")
        value = F.col(f"`{found.name}`")
        if found.dataType != field.dataType:
            converted, exact = _exact(value, found.dataType, field.dataType)
            unfit[field.name] = F.max(F.when(value.isNotNull() & ~exact, value.cast("string")))
            value = converted
        columns.append(value.alias(field.name))
    try:
        if unfit:
            wrong = table.agg(*[check.alias(column) for column, check in unfit.items()]).first().asDict()
            for column, value in wrong.items():
                if value is not None:
                    raise TableMismatchError(f"table {name}: column {column} holds {value!r}, which is no {declared[column].dataType.simpleString()}")
        return table.select(*columns)
    except AnalysisException as error:
        kinds = {column: stored[column.lower()].dataType.simpleString() for column in unfit}
        raise TableMismatchError(f"table {name}: a column can't be converted to its declared type; stored as {kinds}") from error


def load_table(spark: SparkSession, name: str, source: str, fmt: str | None = None, **options: str) -> DataFrame:
    """One report table from a catalogue (``source`` is its name there) or, given ``fmt``, from files."""
    table = spark.table(source) if fmt is None else spark.read.format(fmt).options(**options).load(source)
    return conform(table, name)


def load_report_tables(spark: SparkSession, sources: Mapping[str, str], fmt: str | None = None, **options: str) -> ReportTables:
    """All six report tables; ``sources`` maps each name to its catalogue name or path."""
    missing = sorted(set(REPORT_TABLE_SCHEMAS) - set(sources))
    if missing:
        raise TableMismatchError(f"no source given for {', '.join(missing)}")
    return ReportTables(**{name: load_table(spark, name, sources[name], fmt, **options) for name in REPORT_TABLE_SCHEMAS})
