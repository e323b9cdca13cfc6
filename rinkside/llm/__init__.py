"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or vectors) and a
thin query function ``(spark, data_dir) -> DataFrame`` that applies it to the
whole table.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code of this package, so executors need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
