"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed byte trigrams over its lower-cased letters. Spherical
k-means finds a few centroids for each language in a bounded sample of labelled documents. A text
gets the language of the centroid with the largest cosine, and is rejected where that cosine is
far below what the language's own documents of its length reach.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.llm.text_features import in_blocks, ngram_counts, sampled, vectors_to_driver

DIMS = 4096
#: Cosines of texts with fewer trigrams shrink with the root of their number.
FULL_LENGTH = 1000
UNKNOWN = "und"
#: ASCII bytes that are not lower-case letters become blanks; bytes of other letters stay.
ONLY_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def letter_trigrams(text: str) -> np.ndarray:
    words = text.lower().encode().translate(ONLY_LETTERS).split()
    return ngram_counts(b" " + b" ".join(words) + b" ", 3, DIMS)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    #: The least cosine at which each centroid accepts a text.
    least: np.ndarray

    def weighted(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(np.log1p(counts) * self.idf)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest centroid of each row, its cosine, and whether that is too far away."""
        cosines = self.weighted(counts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        cosine = cosines[np.arange(len(best)), best].clip(0, 1)
        length = np.sqrt(np.minimum(1, counts.sum(axis=1) / FULL_LENGTH))
        return best, cosine, cosine < self.least[best] * length


def clustered(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from rows spread over the sample; clusters that empty are dropped."""
    centroids = x[np.linspace(0, len(x) - 1, min(k, len(x)), dtype=int)]
    for _ in range(rounds):
        nearest = (x @ centroids.T).argmax(axis=1)
        centroids = unit_rows(np.stack([x[nearest == c].sum(axis=0) for c in np.unique(nearest)]))
    return centroids


def fit(labelled: DataFrame, per_language: int = 1000, per_centroid: int = 4,
        slack: float = 0.5) -> LanguageModel:
    """Learn from up to ``per_language`` rows (``doc_id``, ``text``, ``lang``) of each language.

    Rows without language or text teach nothing. A text is rejected below ``slack`` times the
    cosine that 99 of 100 sampled documents of the language reach.
    """
    labelled = labelled.select("doc_id", "text", "lang").dropna()
    chosen = sampled(labelled, "lang", per_language)
    languages, counts = vectors_to_driver(
        labelled.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi"), "lang", letter_trigrams)
    if not len(languages):
        return LanguageModel(np.ones(DIMS, np.float32), np.zeros((0, DIMS), np.float32), [], np.zeros(0))
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32)
    model = LanguageModel(idf, np.zeros((0, DIMS), np.float32), [], np.zeros(0))
    weighted, centroids, names, least = model.weighted(counts), [], [], []
    for language in np.unique(languages):
        own = weighted[languages == language]
        found = clustered(own, per_centroid)
        usual = np.quantile((own @ found.T).max(axis=1), 0.01)
        centroids.append(found)
        names += [str(language)] * len(found)
        least += [slack * usual] * len(found)
    return LanguageModel(idf, np.concatenate(centroids), names, np.array(least))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine) and ``lang_rejected``, which replace their like.

    Texts that are null or have no letter, and all texts where nothing was learned, get ``und``
    with score 0 and are rejected. Every other column and row is kept.
    """
    names = ("lang_pred", "score", "lang_rejected")
    kept = docs.drop(*names)

    def label(batches):
        for b in batches:
            texts = b["text"].to_pylist()
            known = [bool(model.languages and t and any(map(str.isalpha, t))) for t in texts]
            found, score, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
            rows = np.flatnonzero(known)
            at = 0
            for counts in in_blocks([texts[i] for i in rows], letter_trigrams):
                best, cosine, far = model.nearest(counts)
                for i, c, s, r in zip(rows[at:at + len(best)], best, cosine, far):
                    found[i], score[i], rejected[i] = model.languages[c], s, r
                at += len(best)
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(found, pa.string()), pa.array(score), pa.array(rejected)],
                [*b.schema.names, *names])

    schema = kept.select("*", F.lit("").alias(names[0]), F.lit(0.0).alias(names[1]),
                         F.lit(True).alias(names[2])).schema
    return kept.mapInArrow(label, schema)
