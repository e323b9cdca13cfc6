"""Mix documents of several domains to target weights.

A softmax classifier, trained on a table of texts with known domains, gives
every document a soft membership in each domain. Document rates (expected
numbers of copies) are then fitted by projected gradient descent on the least
squares between the expected domain token totals and their targets. A rate
depends only on its document's memberships and on the few domain residuals of
each step, so a step is one aggregation over the corpus, and rates are
replayed from the residuals instead of being stored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.llm.arrays import hashed_ngrams, words
from rinkside.llm.storage import saved, table
from rinkside.llm.texts import labelled_sample, map_texts

#: Share of the tokens that each language is to have.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
TRAINING_ROWS = 4000
DIMS = 1024


def _features(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.sqrt(hashed_ngrams(raw, offsets, 3, DIMS))
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def train_domains(labelled: DataFrame, domains: list[str], steps: int = 300) -> np.ndarray:
    """Softmax weights (DIMS + 1, domains) from the bounded table (label, text)."""
    encoded = map_texts(labelled, "features binary", lambda raw, offsets: {"features": [row.tobytes() for row in _features(raw, offsets)]})
    rows = encoded.where(F.col("label").isin(domains)).collect()
    weights = np.zeros((DIMS + 1, len(domains)))
    if not rows:
        return weights
    x = np.stack([np.frombuffer(r["features"], np.float32) for r in rows])
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.eye(len(domains))[[domains.index(r["label"]) for r in rows]]
    speed = np.zeros_like(weights)
    for _ in range(steps):
        speed = 0.9 * speed - 2.0 * (x.T @ (_softmax(x @ weights) - y) / len(x) + 1e-5 * weights)
        weights += speed
    return weights


def memberships(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Replace the text by its number of tokens and its posterior for each domain."""

    def judge(raw: np.ndarray, offsets: np.ndarray) -> dict:
        x = _features(raw, offsets)
        return {
            "tokens": np.diff(words(raw, offsets)[2]),
            "memberships": list(_softmax(x @ weights[:-1] + weights[-1])),
        }

    return map_texts(documents, "tokens bigint, memberships array<double>", judge)


def fit_rates(judged: DataFrame, weights: dict[str, float], least: float = 0.0, steps: int = 60) -> Column:
    """The rate of each row of ``judged`` (tokens, memberships) as a column.

    The token budget is the smallest at which no domain has to shrink. Rates
    never fall below ``least``. A domain that no text belongs to stays empty.
    """
    share = np.array(list(weights.values()), float)
    share /= share.sum()
    residuals: list[np.ndarray] = []

    def rate() -> Column:
        """Replay the projected steps taken so far, starting from one copy."""
        steps_taken = F.array(*[F.array(*map(F.lit, map(float, step))) for step in residuals])

        def stepped(current: Column, step: Column) -> Column:
            products = F.zip_with("memberships", step, lambda p, g: p * g)
            return F.greatest(F.lit(float(least)), current - F.aggregate(products, F.lit(0.0), lambda total, x: total + x))

        return F.aggregate(steps_taken, F.lit(1.0), stepped)

    def totals(rate: Column) -> np.ndarray:
        row = judged.agg(*[F.sum(F.col("tokens") * rate * F.get("memberships", F.lit(k))) for k in range(len(share))]).first()
        return np.array([value or 0.0 for value in row], float)

    present = reached = totals(F.lit(1.0))
    wanted = share * max((p / s for p, s in zip(present, share, strict=True) if s > 0), default=0.0)
    for _ in range(steps):
        residuals.append(np.where(present > 0, (reached - wanted) / np.maximum(present, 1e-9), 0.0))
        before, reached = reached, totals(rate())
        if np.abs(reached - before).max() <= 1e-4 * wanted.sum():
            break
    return rate()


def mixed_rates(documents: DataFrame, labelled: DataFrame, weights: dict[str, float] = LANGUAGE_WEIGHTS, least: float = 0.0) -> DataFrame:
    """Replace the text of ``documents`` by tokens, memberships, rate and copies.

    ``labelled`` holds (label, text); other labels than the keys of ``weights``
    are ignored. ``copies`` rounds the rate up or down by a hash of the row's
    id, so that the expected number of copies is the rate. Null and empty texts
    have no tokens and get the rate of a text without evidence.
    """
    model = train_domains(labelled, list(weights))
    judged = saved(memberships(documents, model), "memberships")
    chance = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("copies")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return judged.withColumn("rate", fit_rates(judged, weights, least)).withColumn(
        "copies", (F.floor("rate") + F.when(chance < F.col("rate") - F.floor("rate"), 1).otherwise(0)).cast("int")
    )


def language_labels(documents: DataFrame) -> DataFrame:
    """A bounded sample of the texts with their recorded language."""
    return labelled_sample(documents, documents, "lang", TRAINING_ROWS)


def mixed(documents: DataFrame, weights: dict[str, float] = LANGUAGE_WEIGHTS) -> DataFrame:
    """``documents`` with rows repeated so that languages have their target weights; none is lost.

    Rates are rounded up or down by a hash of the whole row, so rows may share an id or have none.
    """
    model = train_domains(language_labels(documents), list(weights))
    rate = fit_rates(saved(memberships(documents.select("text"), model), "memberships"), weights, least=1.0)
    # the row goes through the classifier once more as one column, and is repeated where it is
    rows = memberships(documents.select(F.struct(*documents.columns).alias("row"), "text"), model).withColumn("rate", rate)
    chance = F.pmod(F.xxhash64("row", F.lit("copies")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    copies = F.floor("rate") + F.when(chance < F.col("rate") - F.floor("rate"), 1).otherwise(0)
    return rows.select("row", F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("copy")).select("row.*")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate of every document that brings the languages of ``documents`` to their weights."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return mixed_rates(documents.select("doc_id", "text"), language_labels(documents))
