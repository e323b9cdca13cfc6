"""Intermediate tables leave no shuffle files behind."""

from __future__ import annotations

from pyspark.sql import functions as F

from rinkside.llm import storage


def test_saved_tables_need_no_shuffle_files(spark):
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    before = set(tracker.shuffleStatuses().keys().mkString(",").split(","))
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    stored = storage.saved(counts, "counts")
    assert set(tracker.shuffleStatuses().keys().mkString(",").split(",")) <= before | {""}
    assert sorted(stored.collect()) == sorted(counts.collect())
    assert spark.conf.get(storage.DROP_SHUFFLES) == "false"
