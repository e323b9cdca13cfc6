"""Remove passages of fifty words or more that an earlier document holds.

Every document is compared with the documents of smaller id. Texts are cut
into segments where the text itself decides, so equal passages are cut alike
wherever they stand, and segments are grouped by fingerprint. Where a segment
does not repeat as a whole but part of it may, its fifty-word windows are
grouped by fingerprint, which gives the exact ends of the repeated passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.llm.arrays import SpanHash, words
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
from rinkside.llm.texts import explode_texts

WINDOW_WORDS = 50
ANCHOR_WORDS = 8


def _word_sequence(raw: np.ndarray, offsets: np.ndarray) -> tuple[SpanHash, np.ndarray]:
    starts, ends, first = words(raw, offsets)
    return SpanHash(SpanHash(raw).spans(starts, ends)), first


def _blocks(width: int):
    def cut(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, dict]:
        return segments(*_word_sequence(raw, offsets), width, min(ANCHOR_WORDS, width))

    return cut


def _boundary_windows(width: int):
    """Fingerprints of the windows that begin in the open blocks of a document."""

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, part, text, blocks in zip(frame["doc_id"], frame["part"], frame["text"], frame["blocks"], strict=True):
                raw = np.frombuffer(text.encode(), np.uint8)
                sequence, _ = _word_sequence(raw, np.array([0, len(raw)]))
                start = np.concatenate([np.arange(at, at + n) for at, n in zip(*unpack(blocks), strict=True)])
                whole = sequence.spans(start, start + width).view(np.int64)
                yield pd.DataFrame({"doc_id": doc_id, "part": part, "start": start, "whole": whole})

    return expand


def duplicate_factors(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, part, factors): window starts (start, n) of each text that an earlier document holds."""
    texts = identified(documents.where("doc_id IS NOT NULL"))
    blocks = saved(repeated_segments(explode_texts(texts, SEGMENT, _blocks(width)), earlier=True).drop("anchor"), "blocks")
    open_blocks = spans_by_document(blocks.where("open"), "blocks")
    windows = texts.join(open_blocks, TEXT).mapInPandas(_boundary_windows(width), "doc_id bigint, part int, start int, whole bigint")
    ends = repeated_windows(saved(windows, "boundary-windows"), earlier=True)
    return spans_by_document(blocks.where("repeated").select(*TEXT, "start", "n").unionByName(ends), "factors")


def remove_repeated_passages(documents: DataFrame, width: int = WINDOW_WORDS, with_text: bool = True) -> DataFrame:
    """Cut every word that lies in ``width`` words which a document of smaller id also holds.

    Takes (doc_id, text) and returns doc_id, n_words, n_removed, kept_sha256
    and, ``with_text``, kept_text, the kept words joined by single spaces.
    Windows are judged on the input. Null texts have no words. Rows without an id are compared
    with nothing and stay whole; rows that share an id are one document, and
    do not repeat each other.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, factors in zip(frame["text"], frame["factors"], strict=True):
                found = (text or "").encode()
                raw = np.frombuffer(found, np.uint8)
                starts, ends, _ = words(raw, np.array([0, len(raw)]))
                gone = covered(factors, width, len(starts))
                kept = b" ".join(found[i:j] for i, j in zip(starts[~gone], ends[~gone], strict=True))
                rows.append((len(starts), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode() if with_text else None))
            done = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "kept_text"])
            done.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield done

    return identified(documents).join(duplicate_factors(documents, width), TEXT, "left").mapInPandas(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents`` without passages of fifty words that repeat earlier ones."""
    return remove_repeated_passages(table(spark, data_dir, "documents"), with_text=False).drop("kept_text")
