"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded, a gated attention
network weighs the encodings, and the weighted mean is classified, so a
document's label teaches which of its passages speak for or against it. The
network is small and trained on a bounded sample of labelled documents;
scoring runs over whole texts, every passage of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.llm.arrays import hashed_ngrams
from rinkside.llm.storage import table
from rinkside.llm.texts import held_out_fold, labelled_sample, map_texts

TRAINING_ROWS = 3000
PASSAGE_BYTES = 768
SINGLES, TRIPLES = 64, 256
FEATURES = SINGLES + TRIPLES
HIDDEN = 24


def passages(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage and the passages' places by text; an empty text has one passage."""
    counts = np.maximum(-(-np.diff(offsets) // PASSAGE_BYTES), 1)
    at = np.concatenate([[0], np.cumsum(counts)])
    inner = np.arange(at[-1]) - np.repeat(at[:-1], counts)
    cuts = np.append(np.repeat(offsets[:-1], counts) + inner * PASSAGE_BYTES, offsets[-1])
    found = np.hstack([hashed_ngrams(raw, cuts, 1, SINGLES), hashed_ngrams(raw, cuts, 3, TRIPLES)])
    return np.sqrt(found / np.maximum(np.diff(cuts), 1)[:, None]), at


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(model: dict, x: np.ndarray, at: np.ndarray) -> dict:
    h = np.tanh(x @ model["encode"] + model["encode_bias"])
    value, gate = np.tanh(h @ model["value"]), _sigmoid(h @ model["gate"])
    energy = np.exp(np.clip(value * gate @ model["attend"], -20, 20))
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    attention = energy / np.add.reduceat(energy, at[:-1])[owner]
    bag = np.add.reduceat(attention[:, None] * h, at[:-1])
    score = _sigmoid(bag @ model["classify"] + model["classify_bias"])
    return {"h": h, "value": value, "gate": gate, "attention": attention, "owner": owner, "bag": bag, "score": score}


def _gradient(model: dict, x: np.ndarray, at: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict:
    f = _forward(model, x, at)
    error = (f["score"] - y) * weight
    bag = np.outer(error, model["classify"])[f["owner"]]
    pull = ((f["h"] - f["bag"][f["owner"]]) * bag).sum(1) * f["attention"]
    gated = np.outer(pull, model["attend"])
    value = gated * f["gate"] * (1 - f["value"] ** 2)
    gate = gated * f["value"] * f["gate"] * (1 - f["gate"])
    h = bag * f["attention"][:, None] + value @ model["value"].T + gate @ model["gate"].T
    h *= 1 - f["h"] ** 2
    return {
        "encode": x.T @ h,
        "encode_bias": h.sum(0),
        "value": f["h"].T @ value,
        "gate": f["h"].T @ gate,
        "attend": (f["value"] * f["gate"]).T @ pull,
        "classify": f["bag"].T @ error,
        "classify_bias": error.sum(keepdims=True),
    }


def train(labelled: DataFrame, steps: int = 250, rate: float = 0.02) -> dict:
    """Fit the network to the bounded table (label, text) with Adam; label 1 is good.

    Without labelled rows the network is blank and scores everything 0.5.
    """
    draw = np.random.default_rng(7)
    shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "value": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "classify": (HIDDEN,), "classify_bias": (1,)}

    def encoded(raw: np.ndarray, offsets: np.ndarray) -> dict:
        x, at = passages(raw, offsets)
        return {"features": [x[i:j].astype(np.float16).tobytes() for i, j in zip(at[:-1], at[1:], strict=True)]}

    rows = map_texts(labelled.where("label IS NOT NULL"), "features binary", encoded).toArrow()
    if not len(rows):
        return {name: np.zeros(shape) for name, shape in shapes.items()}
    bags = [np.frombuffer(b, np.float16).reshape(-1, FEATURES) for b in rows["features"].to_pylist()]
    x, at = np.vstack(bags).astype(np.float32), np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    y = (rows["label"].to_numpy() == 1).astype(np.float32)
    weight = np.full(len(y), 1 / len(y), np.float32)
    model = {name: draw.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32) for name, shape in shapes.items()}
    model["encode"] *= 3
    mean = {name: np.zeros_like(v) for name, v in model.items()}
    spread = {name: np.zeros_like(v) for name, v in model.items()}
    for step in range(1, steps + 1):
        for name, g in _gradient(model, x, at, y, weight).items():
            g = g + 1e-5 * model[name]
            mean[name] = 0.9 * mean[name] + 0.1 * g
            spread[name] = 0.99 * spread[name] + 0.01 * g**2
            model[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
    return model


def score(documents: DataFrame, model: dict) -> DataFrame:
    """Replace the text by ``score``, the chance from 0 to 1 that the document is good."""
    return map_texts(documents, "score double", lambda raw, offsets: {"score": _forward(model, *passages(raw, offsets))["score"]})


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``, learnt from four fifths of the ``labels``."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~held_out_fold())
    scored = score(documents, train(labelled_sample(documents, labels, "quality", TRAINING_ROWS)))
    return scored.select("doc_id", held_out_fold().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
