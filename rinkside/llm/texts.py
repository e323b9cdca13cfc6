"""Run vectorised functions over the texts of a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkside.llm.arrays import text_slices


def map_texts(rows: DataFrame, fields: str, function: Callable[..., dict], extra: str | None = None) -> DataFrame:
    """Replace the column ``text`` by the ``fields`` that ``function`` finds in it.

    ``function(bytes, offsets)`` gets about 64 kilobytes of whole texts at a time
    and returns one array (or list) per field. All other columns are kept; the
    texts' values of the column ``extra``, if given, are its third argument.
    """
    keep = [c for c in rows.columns if c != "text"]
    added = StructType.fromDDL(fields)
    schema = StructType([*rows.select(*keep).schema.fields, *added.fields])
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, offsets in text_slices(batch.column(len(keep))):
                kept = [batch.column(i).slice(first, len(offsets) - 1) for i in range(len(keep))]
                given = [] if extra is None else [kept[keep.index(extra)].to_numpy(zero_copy_only=False)]
                found = function(raw, offsets, *given)
                made = [pa.array(found[f.name], type=arrow_schema.field(f.name).type) for f in added.fields]
                yield pa.RecordBatch.from_arrays([*kept, *made], schema=arrow_schema)

    return rows.select(*keep, F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def explode_texts(rows: DataFrame, fields: str, function: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, dict]]) -> DataFrame:
    """Turn each ``text`` into any number of rows.

    ``function(bytes, offsets)`` returns, for every new row, the index of its
    text and the ``fields``. All other columns are kept.
    """
    keep = [c for c in rows.columns if c != "text"]
    added = StructType.fromDDL(fields)
    schema = StructType([*rows.select(*keep).schema.fields, *added.fields])
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, offsets in text_slices(batch.column(len(keep))):
                source, found = function(raw, offsets)
                kept = [batch.column(i).take(pa.array(first + source)) for i in range(len(keep))]
                made = [pa.array(found[f.name], type=arrow_schema.field(f.name).type) for f in added.fields]
                yield pa.RecordBatch.from_arrays([*kept, *made], schema=arrow_schema)

    return rows.select(*keep, F.col("text").alias("text")).mapInArrow(run, schema)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(label, text) of at most ``limit`` labelled documents, drawn by a hash of the id.

    The ids are chosen first, so only the chosen texts leave the scan.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).alias("label"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64(F.col("doc_id"), F.lit("sample")), "doc_id")
        .limit(limit)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")


def held_out_fold() -> Column:
    """True for the fifth of the documents from which no label is learnt."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
