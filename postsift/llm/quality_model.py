"""Quality scores from positive-unlabelled learning.

Trusted good documents are the positives; all other text is unlabelled, a mixture of good and bad.
A logistic model over hashed byte bigrams and a few shape measures minimises the non-negative
unbiased risk: the risk of calling positives bad is taken off the unlabelled risk, weighted by the
share of good text, and what remains is not let below zero. The share is estimated from judgements.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.llm.text_features import in_blocks, ngram_counts, sampled, vectors_to_driver

DIMS = 1024
GOOD, OPEN = 1, 0


def quality_vector(text: str) -> np.ndarray:
    """Root frequencies of bigrams, then how much repeats, letter case and length."""
    data = text.encode()
    grams = ngram_counts(data, 2, DIMS)
    words, lines = text.split(), [line for line in text.split("\n") if line]
    n = max(1, len(words))
    pairs = len(set(zip(words, words[1:]))) / max(1, n - 1) if n > 1 else 1.0
    shape = [len(set(words)) / n * min(1.0, n / 200) ** 0.5, pairs, len(set(lines)) / max(1, len(lines)),
             sum(map(str.istitle, words)) / n, sum(map(str.isupper, words)) / n,
             min(1.0, n / 50), min(1.0, len(text) / n / 20), 1.0]
    return np.concatenate([np.sqrt(grams / max(1.0, grams.sum())), np.array(shape, np.float32)])


@dataclass
class QualityModel:
    weights: np.ndarray
    good_share: float

    def score(self, vectors: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(vectors @ self.weights).clip(-30, 30)))


def minimise_risk(good: np.ndarray, mixed: np.ndarray, good_share: float, rounds: int = 300,
                  step: float = 0.1, decay: float = 1e-5) -> np.ndarray:
    """Weights of least non-negative unbiased logistic risk, found by Adam over all rows."""
    w = np.zeros(good.shape[1], np.float32)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, rounds + 1):
        zg, zm = good @ w, mixed @ w
        pg, pm = 1 / (1 + np.exp(-zg)), 1 / (1 + np.exp(-zm))
        as_bad = good.T @ pg / len(good)
        rest = np.logaddexp(0, zm).mean() - good_share * np.logaddexp(0, zg).mean()
        bad = mixed.T @ pm / len(mixed) - good_share * as_bad
        gradient = good_share * (good.T @ (pg - 1)) / len(good) + bad if rest >= 0 else -bad
        gradient = gradient + decay * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        w -= np.float32(step) * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def fit(docs: DataFrame, labels: DataFrame, per_kind: int = 4000) -> QualityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Up to ``per_kind`` trusted positives and as many documents of any kind are used, chosen by a
    hash of their id. Without positives every text scores one half.
    """
    docs = docs.select("doc_id", "text")
    judged = labels.select("doc_id", "quality").dropna().join(docs.select("doc_id"), "doc_id", "left_semi")
    share = judged.agg(F.avg("quality")).first()[0]
    if not share:
        return QualityModel(np.zeros(DIMS + 8), 0.5)
    kinds = (judged.where("quality = 1").select("doc_id", F.lit(GOOD).alias("kind"))
             .unionByName(docs.select("doc_id", F.lit(OPEN).alias("kind"))))
    kind, vectors = vectors_to_driver(docs.join(F.broadcast(sampled(kinds, "kind", per_kind)), "doc_id"),
                                      "kind", quality_vector)
    share = min(float(share), 0.99)
    return QualityModel(minimise_risk(vectors[kind == GOOD], vectors[kind == OPEN], share), share)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1 (it replaces a column of that name).

    Null texts score as empty ones. Every other column and row is kept.
    """
    kept = docs.drop("quality_score")

    def rate(batches):
        for b in batches:
            blocks = [model.score(x) for x in in_blocks(b["text"].to_pylist(), quality_vector)]
            scores = np.concatenate(blocks) if blocks else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(scores, pa.float64())],
                                             [*b.schema.names, "quality_score"])

    return kept.mapInArrow(rate, kept.withColumn("quality_score", F.lit(0.0)).schema)
