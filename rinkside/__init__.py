"""rinkside: league analytics for ice-hockey results on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
transformation built from Spark's own functions, so one job answers a
question for every league, season and team at once.

Layers:

* ``rinkside.sources``   - typed readers for the raw feed and registries, and a
  versioned table store on any Hadoop-compatible file system.
* ``rinkside.functions`` - scalar column functions and the skew-safe ranking
  helper used for league tables.
* ``rinkside.operators`` - validation, team-game derivations and the reports.
* ``rinkside.plans``     - runnable jobs: ``(spark, data_dir) -> DataFrame``
  entry points, the batch ingest and the daily / incremental refresh.
* ``rinkside.streaming`` - Structured Streaming versions of the ingest and the
  live standings.
"""

__version__ = "0.1.0"
