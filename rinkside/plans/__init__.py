"""Runnable jobs over a folder of input tables.

Every job in :mod:`rinkside.plans.jobs` takes ``(spark, data_dir)``, where
``data_dir`` holds ``game_feed``, ``leagues`` and ``teams`` as Parquet, and
returns a lazy DataFrame. Jobs that maintain stored tables live in
:mod:`rinkside.plans.refresh`.
"""
