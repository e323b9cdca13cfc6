"""Deal documents into shards of equal size by vector bin packing.

Equal texts form a group, and a group stays together in one shard unless it
is too large for one. Small groups are gathered into a fixed
number of lots, each with a vector of bytes, tokens and rows; a larger group
is a load of its own. The loads are placed one by one, largest first, in the
shard where the dot product of the load's vector with the shard's residual
capacity is highest, and placed again once all are in. A group that exceeds a
whole shard is cut by id into loads of a quarter of one, so no text, however
often it occurs, can unbalance a shard.

Rows are numbered lot by lot. A large group has several lots, which share its
place, so that it does not fill a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkside.llm.storage import saved, table

ROW_OVERHEAD = 8
ROUNDS = 5
LOTS_PER_SHARD = 512
CUT_LOTS = LOTS_PER_SHARD // 4  # a group that no shard can hold is cut into loads of this many lots


def pack_vectors(loads: np.ndarray, bins: int) -> np.ndarray:
    """Place each load vector in the bin where it meets the most residual capacity.

    ``loads`` is (items, dimensions). Every bin's capacity is an equal share
    of the total, all dimensions count alike, and items go in from the largest
    to the smallest. Items are then taken out and placed again, as those that
    came later may have left more room elsewhere. Returns the bin of each item.
    """
    shares = loads / np.maximum(loads.sum(0), 1) * bins
    residual = np.ones((bins, loads.shape[1]))
    placed = np.full(len(loads), -1)
    order = np.argsort(-shares.max(1), kind="stable")
    for _ in range(ROUNDS):
        before = placed.copy()
        for item in order:
            if placed[item] >= 0:
                residual[placed[item]] += shares[item]
            placed[item] = best = int(np.argmax(residual @ shares[item]))
            residual[best] -= shares[item]
        if (placed == before).all():
            break
    return placed


def _load_of(lots: np.ndarray, first: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """The load that each lot is placed with, named by its first lot.

    ``first`` holds the first lot of each large group, ascending, and ``parts`` how many lots it has.
    """
    group = np.searchsorted(first, lots, side="right") - 1
    begin = np.where(group >= 0, np.append(first, 0)[group], lots)
    too_large = (group >= 0) & (np.append(parts, 0)[group] > LOTS_PER_SHARD)
    return np.where(too_large, lots - (lots - begin) % CUT_LOTS, begin)


def shard(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Give every row of ``documents`` (doc_id, text, ...) a shard and a slot in it.

    Adds size (UTF-8 bytes of the text plus 8), text_crc32, shard and slot
    (0, 1, ... within the shard) and returns them with doc_id. A null text
    counts as no bytes and no tokens; null or repeated ids are dealt out like
    any other row. Shards are near equal in bytes, tokens and rows, and equal
    texts share a shard unless they exceed a whole one.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = saved(
        documents.select(
            "doc_id",
            (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        ),
        "sizes",
    )
    lots = shards * LOTS_PER_SHARD
    loads = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*loads).first()
    whole = {name: max(total[name] or 0, 1) / lots for name in ("size", "tokens", "rows")}

    # at most three times ``lots`` groups can exceed a lot's fair share in some dimension; they get lots of their own
    parts = F.ceil(F.greatest(*[F.col(name) / F.lit(value) for name, value in whole.items()])).cast("long")
    large = rows.groupBy("group", "text_crc32").agg(*loads).withColumn("parts", parts).where("parts > 1 AND rows > 1")
    large = large.select("group", "text_crc32", "parts").orderBy("group", "text_crc32").toPandas()
    large["first"] = lots + large["parts"].cumsum() - large["parts"]
    own = spark.createDataFrame(large.astype("int64"), "group long, text_crc32 long, parts long, first long")
    part = F.col("first") + F.pmod(F.xxhash64("doc_id", "group"), F.col("parts"))
    dealt = rows.join(F.broadcast(own), ["group", "text_crc32"], "left").withColumn(
        "lot", F.coalesce(part, F.pmod(F.xxhash64("group"), F.lit(lots))).cast("int")
    )
    sums = dealt.groupBy("lot").agg(*loads).orderBy("lot").toPandas()
    if sums.empty:
        sums["shard"], sums["offset"] = 0, 0
    else:
        load = _load_of(sums["lot"].to_numpy(), large["first"].to_numpy(), large["parts"].to_numpy())
        together = sums.groupby(load)[["size", "tokens", "rows"]].sum()
        sums["shard"] = pd.Series(pack_vectors(together.to_numpy(float), shards), together.index).loc[load].to_numpy()
        sums["offset"] = sums.groupby("shard")["rows"].cumsum() - sums["rows"]
    places = spark.createDataFrame(sums[["lot", "shard", "offset"]].astype("int64"), "lot int, shard int, offset long")
    within = Window.partitionBy("lot").orderBy("doc_id", "text_crc32")
    return (
        dealt.join(F.broadcast(places), "lot")
        .withColumn("slot", F.col("offset") + F.row_number().over(within) - 1)
        .select("doc_id", "size", "text_crc32", "shard", "slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in 24 shards whose byte sizes are near equal."""
    return shard(table(spark, data_dir, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
