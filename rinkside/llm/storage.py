"""Intermediate tables on the shared folder of the session."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.sources.store import DROP_SHUFFLES, new_run_dir, shuffles_dropped

_passing: list[list[str]] = []


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the session's shared folder and read it back.

    The lineage ends at the written files, so a lost executor costs no
    recomputation and a table used twice is computed once.
    """
    path = new_run_dir(df.sparkSession, purpose)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(f"{path}/{purpose}")
    if _passing:
        _passing[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/{purpose}")


def saved_alone(spark: SparkSession, build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Save the table that ``build`` returns, and then remove the tables that it saved on its way."""
    _passing.append([])
    try:
        result = build()
        path = f"{new_run_dir(spark, purpose)}/{purpose}"
        with shuffles_dropped(spark):
            result.write.parquet(path)
    finally:
        for made in _passing.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return spark.read.schema(result.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(documents: DataFrame, name: str, stored: bool = False) -> DataFrame:
    """``documents`` with a column ``name`` that gives every row a number of its own.

    The number is made of the row's file and its place there, so it is the same
    whenever the table is read. Only if ``documents`` is a table as read from
    files, and the caller says so by ``stored``, is there no need to write a copy first.
    """
    documents = documents if stored else saved(documents, "rows")
    file, place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")
    files = documents.select(file).distinct().coalesce(1).select("file", F.monotonically_increasing_id().alias("at"))
    files = saved(files, "files")  # one short line for each file
    placed = documents.select(F.struct(*documents.columns).alias("row"), file, place).join(F.broadcast(files), "file")
    return placed.select("row.*", (F.shiftleft("at", 40) + F.col("place")).alias(name))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
