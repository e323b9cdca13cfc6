"""Toxicity by a subsequence string kernel.

The kernel counts the four-letter subsequences that two short strings share,
each weighted down for every letter it skips, so "i.d.i-o.t" still resembles
"idiot". A support vector machine is trained on sentences of labelled
documents in the space of Nystroem landmarks: strings that toxic training
documents use and clean ones avoid. As only documents are labelled, each round
trains on the passage of every document that the last machine found most
toxic.

The trained machine is linear in subsequences, so it is applied as a table of
subsequence weights slid over whole texts; a document is as toxic as its worst
passage.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.llm.arrays import IS_SPACE, text_slices
from rinkside.llm.storage import table
from rinkside.llm.texts import held_out_fold, labelled_sample, map_texts

TRAINING_ROWS = 4000
LANDMARKS = 160
STARTS = 8  # a passage holds the subsequences that begin at this many successive letters
REACH = 7  # and each of them spans at most this many letters
DECAY = 0.7

#: Letter codes 1 to 26; digits and signs that stand in for letters count as those.
_LETTERS = np.zeros(256, np.int32)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
for _sign, _letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}.items():
    _LETTERS[ord(_sign)] = ord(_letter) - ord("a") + 1
_LETTERS[128:] = 27 + np.arange(128) % 5


def _readable(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts without signs between the letters; spaces stay."""
    kept = (_LETTERS[raw] > 0) | IS_SPACE[raw]
    return raw[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def _letters(raw: np.ndarray) -> np.ndarray:
    """Letter codes, with room after the end for the longest subsequence."""
    return np.concatenate([_LETTERS[raw], np.zeros(REACH, np.int32)])


def _apart(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes with room after every text, so that nothing reaches into the next one, and the place of each byte in them."""
    texts = len(offsets) - 1
    place = np.arange(len(raw)) + REACH * np.repeat(np.arange(texts), np.diff(offsets))
    letters = np.zeros(len(raw) + REACH * max(texts, 1), np.int32)
    letters[place] = _LETTERS[raw]
    return letters, place


def _subsequences(letters: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Codes of the four-letter subsequences that begin at every position, and the letters they skip.

    Works along the last axis; one array for each way to place the letters.
    """
    n = letters.shape[-1] - REACH
    high, middle = letters << 10, letters << 5
    first = letters[..., :n] << 15
    for a in range(1, REACH - 2):
        two = first | high[..., a : n + a]
        for b in range(a + 1, REACH - 1):
            three = two | middle[..., b : n + b]
            for c in range(b + 1, REACH):
                yield three | letters[..., c : n + c], c - 3


def passage_scores(raw: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of the passage that begins at every byte; the sum of its subsequence weights.

    Passages end with their text.
    """
    letters, place = _apart(raw, offsets)
    total = np.zeros(len(letters) + STARTS)
    unit = max(float(np.abs(weights).max()), 1e-9) / 3000  # ten such weights still fit in 16 bits
    weights = np.rint(weights / unit).astype(np.int16)
    for start in range(0, len(letters) - REACH, 1 << 15):  # pieces that stay in the cache
        piece = letters[start : start + (1 << 15) + REACH]
        length = len(piece) - REACH
        skipped = np.zeros((REACH - 3, length), np.int16)
        for code, skips in _subsequences(piece):
            skipped[skips] += weights.take(code)
        total[start : start + length] = unit * (DECAY ** np.arange(REACH - 3) @ skipped)
    sums = np.concatenate([[0.0], np.cumsum(total)])
    return sums[place + STARTS] - sums[place]


def _worst(raw: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest passage score of each text and where the passage begins (0 and -1 for empty texts)."""
    best, place = np.zeros(len(offsets) - 1), np.full(len(offsets) - 1, -1)
    scores = passage_scores(raw, offsets, weights)
    for i in np.flatnonzero(np.diff(offsets)):
        place[i] = offsets[i] + int(np.argmax(scores[offsets[i] : offsets[i + 1]]))
        best[i] = scores[place[i]]
    return best, place


def _landmarks(texts: list[str], toxic: np.ndarray) -> list[bytes]:
    """Words and beginnings of words that set toxic documents apart, by likelihood ratio."""
    seen = {True: Counter(), False: Counter()}
    for text, label in zip(texts, toxic, strict=True):
        found = set(text.lower().split())
        seen[bool(label)].update(found | {w[:n] for w in found for n in (5, 6) if len(w) > n})
    share = toxic.mean()

    def surprise(word: str) -> float:
        t, c = seen[True][word], seen[False][word]
        if t < 2 or t / (t + c) <= share:
            return 0.0
        total = t + c
        return t * np.log(t / total / share) + (c * np.log(c / total / (1 - share)) if c else 0.0)

    known = {w: surprise(w) for w in seen[True] if len(w.encode()) >= 4}
    by_chance = np.log(len(known) + 1)  # what one of so many words reaches without meaning anything
    return [w.encode() for w in sorted(known, key=lambda w: (-known[w], w))[:LANDMARKS] if known[w] > by_chance]


class _Kernel:
    """Subsequence kernel of passages with the landmarks."""

    def __init__(self, landmarks: list[bytes]):
        self.codes = np.zeros(0, np.int64)
        pieces = [_letters(np.frombuffer(mark, np.uint8)) for mark in landmarks]
        self.codes = np.unique(np.concatenate([code for piece in pieces for code, _ in _subsequences(piece)]))
        self.codes = self.codes[self._whole(self.codes)]
        self.marks = np.stack([self.features(piece[None, :])[0] for piece in pieces])
        self.marks /= np.maximum(np.linalg.norm(self.marks, axis=1, keepdims=True), 1e-9)

    @staticmethod
    def _whole(codes: np.ndarray) -> np.ndarray:
        return ((codes & 31) > 0) & ((codes >> 5 & 31) > 0) & ((codes >> 10 & 31) > 0) & ((codes >> 15) > 0)

    def features(self, passages: np.ndarray) -> np.ndarray:
        """Weighted counts of the known subsequences in each row of letters."""
        width = len(self.codes) + 1
        found = np.zeros(len(passages) * width)
        rows = np.arange(len(passages))[:, None] * width
        for code, skips in _subsequences(passages):
            at = np.minimum(np.searchsorted(self.codes, code), width - 2)
            known = np.where(self.codes[at] == code, at, width - 1)
            found += DECAY**skips * np.bincount((rows + known).ravel(), minlength=len(found))
        return found.reshape(-1, width)[:, :-1]


def _support_vectors(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss, both classes weighted alike."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    rate = 0.5 / ((share[:, None] * x**2).sum() + penalty)
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (-2 * x.T @ (share * y * slack) + penalty * ahead)
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w[:-1], float(w[-1])


def train(labelled: DataFrame, rounds: int = 3) -> tuple[np.ndarray, float]:
    """Subsequence weights and bias from the bounded table (label, text); label 1 is toxic.

    Without examples of both labels nothing is toxic.
    """
    rows = labelled.where("text IS NOT NULL AND label IS NOT NULL").toArrow()
    toxic = rows["label"].to_numpy() == 1
    weights = np.zeros(1 << 20, np.float32)
    landmarks = _landmarks(rows["text"].to_pylist(), toxic) if toxic.any() and not toxic.all() else []
    if not landmarks:
        return weights, -2.0
    kernel = _Kernel(landmarks)
    values, vectors = np.linalg.eigh(kernel.marks @ kernel.marks.T)
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3))  # Nystroem map of the landmark kernel
    weights[kernel.codes] = kernel.marks.sum(0)
    slices = [(first, *_readable(*texts)) for first, *texts in text_slices(rows["text"].combine_chunks())]

    def worst(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Highest score of each text, its passage in landmark space, and which texts have any."""
        best, passages, chosen = np.zeros(len(toxic)), [], []
        for first, raw, offsets in slices:
            scores, place = _worst(raw, offsets, weights)
            best[first : first + len(scores)] = scores
            filled = np.flatnonzero(place >= 0)
            letters, at = _apart(raw, offsets)
            letters = np.concatenate([letters, np.zeros(STARTS, np.int32)])
            found = letters[at[place[filled]][:, None] + np.arange(STARTS + REACH)]
            passages.append(kernel.features(found) @ kernel.marks.T @ whiten)
            chosen.append(first + filled)
        return best, np.vstack(passages), np.concatenate(chosen)

    harmless = np.zeros((0, len(landmarks)))
    for _ in range(rounds):
        _, passages, chosen = worst(weights)
        harmless = np.vstack([harmless, passages[~toxic[chosen]]])
        examples = np.vstack([passages[toxic[chosen]], harmless])
        answers = np.where(np.arange(len(examples)) < toxic[chosen].sum(), 1.0, -1.0)
        weights[kernel.codes] = whiten @ _support_vectors(examples, answers)[0] @ kernel.marks
    best = worst(weights)[0]
    low, high = np.quantile(best[~toxic], 0.99), np.quantile(best[toxic], 0.5)
    scale = 2 / max(high - low, 1e-3)
    edge = low + 0.35 * (high - low)  # between the worst harmless texts and an ordinary toxic one
    return (weights * scale).astype(np.float32), -scale * edge


def score(documents: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """Replace the text by ``score``, the toxicity from 0 to 1 of its worst passage.

    Empty and null texts have no passage and score as harmless.
    """
    model = documents.sparkSession.sparkContext.broadcast(weights)

    def judge(raw: np.ndarray, offsets: np.ndarray) -> dict:
        return {"score": 1 / (1 + np.exp(-3 * (_worst(*_readable(raw, offsets), model.value)[0] + bias)))}

    return map_texts(documents, "score double", judge)


def _labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    return labelled_sample(documents, labels.where(~held_out_fold()), "toxic", TRAINING_ROWS)


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that score below 0.5."""
    weights, bias = train(_labelled(documents, labels))
    scored = score(documents.select(F.struct("*").alias("document"), "text"), weights, bias)
    return scored.where("score < 0.5").select("document.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from four fifths of the ``labels``."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(documents, *train(_labelled(documents, table(spark, data_dir, "labels"))))
    return scored.select("doc_id", held_out_fold().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
