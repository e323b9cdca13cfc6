"""Windows of a text that occur again, found without comparing all windows.

The windows of a text are cut into segments of neighbours that share an
anchor: the first piece of smallest fingerprint inside the window. Equal
windows have equal anchors wherever they stand, so only segments of a repeated
anchor can hold a repeated window. A segment whose whole text occurs again is
repeated as one; what is left lies at the ends of repeated passages and is
settled window by window.

All counting is by fingerprint with partial sums in each task, so neither a
passage in a third of all documents nor a group of a million copies gathers
anywhere.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.llm.arrays import SpanHash, sliding_min
from rinkside.llm.storage import saved

SEGMENT = "start int, n int, anchor bigint, whole bigint"
TEXT = ["doc_id", "part"]


def identified(documents: DataFrame) -> DataFrame:
    """(doc_id, part, text), where ``part`` tells apart different texts that share an id."""
    return documents.select("doc_id", F.hash("text").alias("part"), "text")


def segments(sequence: SpanHash, offsets: np.ndarray, width: int, piece: int) -> tuple[np.ndarray, dict]:
    """Cut the windows of ``width`` symbols of each text into segments of one anchor.

    Returns each segment's text and its first window (counted from the text's
    start), number of windows, anchor and fingerprint of all it covers.
    """
    length = int(offsets[-1])
    if length < width:
        return np.zeros(0, np.int64), {name: np.zeros(0, np.int64) for name in ("start", "n", "anchor", "whole")}
    pieces = sequence.windows(piece)
    anchor = sliding_min(pieces, width - piece + 1)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = owner[: len(anchor)] == owner[width - 1 :]
    new = np.ones(len(anchor) + 1, bool)
    new[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]) | (owner[1 : len(anchor)] != owner[: len(anchor) - 1])
    new[1:-1] |= anchor[:-1] == pieces[: len(anchor) - 1]  # the anchor left the window and an equal one took over
    edges = np.flatnonzero(new)
    start, end = edges[:-1], edges[1:]
    kept = inside[start]
    start, end = start[kept], end[kept]
    text = owner[start]
    whole = sequence.spans(start, end + width - 1)
    return text, {"start": start - offsets[text], "n": end - start, "anchor": anchor[start].view(np.int64), "whole": whole.view(np.int64)}


def repeated_segments(found: DataFrame, earlier: bool) -> DataFrame:
    """Judge segments (doc_id, start, anchor, whole and other columns) by where else their text occurs.

    Returns those with a repeated anchor, with ``repeated`` and ``open`` in place of whole.
    ``repeated`` segments occur again as a whole: anywhere, or, with
    ``earlier``, in a document of a smaller id. ``open`` ones must be looked at
    window by window, as other segments share their anchor; of equal segments
    only the first document's are open.
    """
    # both counts are stored, as Spark splits the rows of a frequent key only if its join reads them straight from a shuffle
    anchors = found.groupBy("anchor").agg(F.count("*").alias("times"), (F.min("whole") != F.max("whole")).alias("varied"))
    anchors = saved(anchors.where("times > 1").drop("times"), "anchors")
    again = saved(found.join(anchors, "anchor"), "repeated-anchors")
    first = again.groupBy("anchor", "whole").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "start")).alias("first"))
    judged = again.join(saved(first, "wholes"), ["anchor", "whole"])
    is_first = F.col("first.doc_id") == F.col("doc_id")
    repeated = ~is_first if earlier else F.col("times") > 1
    if not earlier:
        is_first &= F.col("first.start") == F.col("start")
    kept = [c for c in found.columns if c != "whole"]
    return judged.select(*kept, repeated.alias("repeated"), (is_first & F.col("varied")).alias("open")).where("repeated OR open")


def repeated_windows(found: DataFrame, earlier: bool) -> DataFrame:
    """The windows (doc_id, part, start, whole) that occur again, by the same rule."""
    first = found.groupBy("whole").agg(F.count("*").alias("times"), F.min("doc_id").alias("first"))
    judged = found.join(first.where("times > 1"), "whole")
    return judged.where("first < doc_id" if earlier else "times > 1").select(*TEXT, "start", F.lit(1).alias("n"))


def spans_by_document(found: DataFrame, name: str) -> DataFrame:
    """(doc_id, part, name): the spans (start, n) of each text in one array of numbers start * 2**32 + n."""
    span = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("n")
    return found.groupBy(*TEXT).agg(F.collect_list(span).alias(name))


def unpack(spans: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of packed spans; none for null."""
    spans = np.zeros(0, np.int64) if spans is None else np.asarray(spans, np.int64)
    return spans >> 32, spans & 0xFFFFFFFF


def covered(spans: np.ndarray | None, width: int, length: int) -> np.ndarray:
    """Which of ``length`` symbols lie in a window that begins in one of the spans."""
    start, n = unpack(spans)
    change = np.bincount(start, minlength=length + 1) - np.bincount(start + n + width - 1, minlength=length + 1)
    return np.cumsum(change[:length]) > 0
