"""Remove every long byte string that occurs more than once in a corpus.

Repeated blocks of text are found by fingerprint; where a repeated string
begins or ends inside a block, its exact extent comes from a suffix array. The
blocks that share an anchor are dealt out together, in order of the anchor, and
each task sorts the suffixes of its blocks: strings that occur again stand next
to each other. To keep the arrays short, the long piece that a group of windows
has in common is written as a single symbol. The anchors at the edges of a
task, whose blocks may continue in the next, are settled by fingerprints over
all tasks: their blocks are cut again at longer anchors, and only pieces that
differ around one of those are compared window by window. So an anchor of any
number of blocks is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.llm.arrays import SpanHash, text_slices
from rinkside.llm.repeats import (
    SEGMENT,
    TEXT,
    covered,
    identified,
    repeated_segments,
    repeated_windows,
    segments,
    spans_by_document,
    unpack,
)
from rinkside.llm.storage import saved, table
from rinkside.llm.suffix_array import suffix_array
from rinkside.llm.texts import explode_texts

WINDOW_BYTES = 200
ANCHOR_BYTES = 24
CHUNK_BYTES = 1 << 21
BLOCK = "doc_id bigint, part int, start bigint, anchor bigint, block binary"
SETTLED = "doc_id bigint, part int, start bigint, n bigint, anchor bigint, whole bigint, windows array<bigint>"
COMPARED = "doc_id bigint, part int, start bigint, n bigint, whole bigint"


def _long_piece(width: int) -> int:
    """Length of the piece that neighbouring windows have in common."""
    return width * 7 // 8


def _cut_segments(width: int):
    return lambda raw, offsets: segments(SpanHash(raw), offsets, width, min(ANCHOR_BYTES, width))


def _anchors(blocks: list[bytes], width: int) -> np.ndarray:
    """The anchor that all windows of each block share."""
    anchors = [np.zeros(0, np.int64)]
    for _, raw, offsets in text_slices(pa.array(blocks, pa.large_binary())):
        block, cut = segments(SpanHash(raw), offsets, width, min(ANCHOR_BYTES, width))
        anchors.append(cut["anchor"][np.searchsorted(block, np.arange(len(offsets) - 1))])
    return np.concatenate(anchors)


def _block_texts(width: int):
    """The bytes that the open blocks of each document cover, with the anchor they share."""

    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, part, text, blocks in zip(frame["doc_id"], frame["part"], frame["text"], frame["blocks"], strict=True):
                raw = text.encode()
                rows += [(doc_id, part, at, raw[at : at + n + width - 1]) for at, n in zip(*unpack(blocks), strict=True)]
            found = pd.DataFrame(rows, columns=["doc_id", "part", "start", "block"])
            found.insert(3, "anchor", _anchors(found["block"].to_list(), width))
            yield found

    return fetch


def _runs(rows: pd.DataFrame, row: np.ndarray, step: np.ndarray) -> pd.DataFrame:
    """Spans (doc_id, part, start, n) of neighbouring windows, each given by its row and its distance from the row's start."""
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (step[1:] != step[:-1] + 1)
    edge = np.flatnonzero(new)
    found = rows[["doc_id", "part", "start"]].iloc[row[edge]].reset_index(drop=True)
    found["start"] += step[edge]
    return found.assign(n=np.diff(np.append(edge, len(row))))


def _compare_windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Find the windows that occur again in pieces sorted by anchor.

    The first and the last anchor of a frame may go on in another one, so their
    different windows are listed as well, by fingerprint.
    """
    for frame in frames:
        if frame.empty:
            continue
        sizes = frame["windows"].str.len().to_numpy()
        row = np.repeat(np.arange(len(frame)), sizes)
        step = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        whole, first, which, times = np.unique(np.concatenate(frame["windows"].to_list()), return_index=True, return_inverse=True, return_counts=True)
        again = times[which] > 1
        anchor = frame["anchor"].to_numpy()[row[first]]
        shared = (anchor == frame["anchor"].iloc[0]) | (anchor == frame["anchor"].iloc[-1])
        listed = frame[["doc_id", "part", "start"]].iloc[row[first[shared]]].reset_index(drop=True)
        listed["start"] += step[first[shared]]
        found = _runs(frame, row[again], step[again])
        yield pd.concat([found.assign(whole=pd.array([None] * len(found), "Int64")), listed.assign(n=1, whole=pd.array(whole[shared], "Int64"))])


def windows_again(blocks: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every window that occurs more than once in the blocks, as (block, start)."""
    raw = np.frombuffer(b"".join(blocks), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(b) for b in blocks])])
    common = _long_piece(width)
    sequence = SpanHash(raw)
    owner, cut = segments(sequence, offsets, width, common)
    start, n = offsets[owner] + cut["start"], cut["n"]
    _, first, which, times = np.unique(cut["whole"], return_index=True, return_inverse=True, return_counts=True)
    spans = [(start[times[which] > 1], n[times[which] > 1])]

    # only pieces that stand in different surroundings are left to sort
    piece = cut["anchor"][first]
    _, symbol, varied = np.unique(piece, return_inverse=True, return_counts=True)
    open_ = varied[symbol] > 1
    start, n, piece, symbol = start[first][open_], n[first][open_], piece[open_], symbol[open_]
    if len(start):
        hashes = sequence.windows(common).view(np.int64)
        reach = width - common + 1
        at = np.full(len(start), -1)
        for step in range(reach):
            at[(at < 0) & (hashes[start + step] == piece)] = step
        spans.append(_sorted_out(raw, start, n, at, symbol, common, reach))
    change = np.zeros(len(raw) + 1, np.int64)
    for begin, n in spans:
        np.add.at(change, begin, 1)
        np.add.at(change, begin + n, -1)
    again = np.flatnonzero(np.cumsum(change) > 0)
    block = np.searchsorted(offsets, again, side="right") - 1
    return block, again - offsets[block]


def _sorted_out(raw, start, n, at, symbol, common, reach) -> tuple[np.ndarray, np.ndarray]:
    """Windows (begin, 1) whose shortened text occurs again, by suffix array.

    Each stretch of ``n`` windows is written as its bytes with the common piece,
    ``at`` bytes from its start, as one symbol; a window is ``reach`` symbols.
    """
    size = n + reach  # with a separator
    total = int(size.sum())
    row = np.repeat(np.arange(len(n)), size)
    step = np.arange(total) - np.repeat(np.cumsum(size) - size, size)
    source = start[row] + step + np.where(step > at[row], common - 1, 0)
    text = raw[np.minimum(source, len(raw) - 1)].astype(np.int64) + 1
    text = np.where(step == at[row], 257 + symbol[row], text)
    text[step == size[row] - 1] = 0
    order = suffix_array(text)
    order = order[step[order] < n[row[order]]]
    same = np.ones(len(order) + 1, bool)
    same[0] = same[-1] = False
    for k in range(reach):
        same[1:-1] &= text[order[1:] + k] == text[order[:-1] + k]
    again = order[same[1:] | same[:-1]]
    return start[row[again]] + step[again], np.ones(len(again), np.int64)


def _settle(width: int):
    """Judge the windows of blocks that come sorted by anchor.

    Yields spans (start, n) that occur again. For anchors that may go on in
    another task or are too large for one chunk, each different piece of a longer
    anchor comes on top, with the fingerprints of its windows, to be compared over
    all tasks.
    """

    def shared_by_tasks(rows: pd.DataFrame) -> pd.DataFrame:
        """What occurs again here, and one line for each different piece of a longer anchor."""
        raw = np.frombuffer(b"".join(rows["block"]), np.uint8)
        offsets = np.concatenate([[0], np.cumsum(rows["block"].str.len())])
        sequence = SpanHash(raw)
        row, cut = segments(sequence, offsets, width, _long_piece(width))
        _, first = np.unique(cut["whole"], return_index=True)
        row, cut = row[first], {name: values[first] for name, values in cut.items()}
        hashes = sequence.windows(width).view(np.int64)
        begin = offsets[row] + cut["start"]
        pieces = rows[["doc_id", "part"]].iloc[row].reset_index(drop=True)
        pieces["start"] = rows["start"].to_numpy()[row] + cut["start"]
        for name in ("n", "anchor", "whole"):
            pieces[name] = pd.array(cut[name], "Int64")
        pieces["windows"] = [hashes[at : at + n] for at, n in zip(begin, cut["n"], strict=True)]
        return pd.concat([spans(rows), pieces])

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        block, start = windows_again(rows["block"].to_list(), width)
        found = _runs(rows, block, start)
        nothing = pd.array([None] * len(found), "Int64")
        return found.assign(anchor=nothing, whole=nothing, windows=None)

    def settle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = None  # an anchor whose blocks are not all here
        held = pd.DataFrame()
        for frame in frames:
            if shared is None and len(frame):
                shared = frame["anchor"].iloc[0]
            if (frame["anchor"] == shared).any():
                yield shared_by_tasks(frame[frame["anchor"] == shared])
            held = pd.concat([held, frame[frame["anchor"] != shared]], ignore_index=True)
            if len(held) and held["block"].str.len().sum() >= CHUNK_BYTES:
                last = held["anchor"] == held["anchor"].iloc[-1]
                if last.all():
                    shared = held["anchor"].iloc[-1]
                    yield shared_by_tasks(held)
                else:
                    yield spans(held[~last])
                held = held[last & (held["anchor"] != shared)]
        if len(held):
            last = held["anchor"] == held["anchor"].iloc[-1]
            yield shared_by_tasks(held[last])
            if not last.all():
                yield spans(held[~last])

    return settle


def repeated_spans(documents: DataFrame, width: int = WINDOW_BYTES) -> DataFrame:
    """(doc_id, part, spans): where the strings of ``width`` bytes begin that occur again anywhere."""
    texts = identified(documents.where("doc_id IS NOT NULL"))
    blocks = saved(repeated_segments(explode_texts(texts, SEGMENT, _cut_segments(width)), earlier=False).drop("anchor"), "blocks")
    open_blocks = spans_by_document(blocks.where("open"), "blocks")
    fetched = texts.join(open_blocks, TEXT).mapInPandas(_block_texts(width), BLOCK)
    dealt = saved(fetched, "open-blocks").repartitionByRange("anchor", "doc_id", "start").sortWithinPartitions("anchor")
    settled = saved(dealt.mapInPandas(_settle(width), SETTLED), "settled")
    shared = saved(repeated_segments(settled.where("whole IS NOT NULL"), earlier=False), "shared-pieces")
    dealt = shared.where("open").repartitionByRange("anchor", "doc_id", "start").sortWithinPartitions("anchor")
    compared = saved(dealt.mapInPandas(_compare_windows, COMPARED), "compared-windows")
    known = (blocks.where("repeated"), settled.where("whole IS NULL"), shared.where("repeated"), compared.where("whole IS NULL"))
    over_tasks = repeated_windows(compared.where("whole IS NOT NULL"), earlier=False)
    return spans_by_document(reduce(DataFrame.unionByName, (rows.select(*TEXT, "start", "n") for rows in known), over_tasks), "spans")


def remove_repeated_bytes(documents: DataFrame, width: int = WINDOW_BYTES, with_bytes: bool = True) -> DataFrame:
    """Cut every byte that lies in a string of ``width`` bytes which also starts elsewhere.

    Takes (doc_id, text) and returns doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs), kept_sha256 and, ``with_bytes``, the kept bytes.
    Strings are judged on the input and never cross texts; the other place may
    lie in the same text and overlap. Null texts are empty. Rows without an id
    are compared with nothing and stay whole; rows that share an id are texts of their own.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, spans in zip(frame["text"], frame["spans"], strict=True):
                raw = np.frombuffer((text or "").encode(), np.uint8)
                gone = covered(spans, width, len(raw))
                kept = raw[~gone].tobytes()
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept if with_bytes else None))
            done = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            done.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield done

    return identified(documents).join(repeated_spans(documents, width), TEXT, "left").mapInPandas(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents`` without strings of 200 bytes that occur more than once."""
    return remove_repeated_bytes(table(spark, data_dir, "documents"), with_bytes=False).drop("kept")
