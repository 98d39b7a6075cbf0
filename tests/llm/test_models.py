"""Learned scores on held-out rows, and results on odd and empty input."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsift.llm import elias_fano_trie, language_id, language_model, quality_model, queries
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def larger():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_quality_on_held_out_documents(spark, larger):
    labels = spark.read.parquet(f"{larger}/labels.parquet")
    rows = queries.document_quality(spark, larger).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert np.mean([r.predicted for r in rows if r.quality == 1]) > 0.98


def test_language_on_held_out_documents(spark, larger):
    docs = spark.read.parquet(f"{larger}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, larger).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.98


def test_models_keep_odd_rows(spark, odd_docs, no_docs, sf001):
    learned = language_id.fit(queries.learning_documents(spark, sf001))
    rows = language_id.predict(odd_docs, learned).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for r in rows:
        letters = any(map(str.isalpha, r.text or ""))
        assert (r.lang_pred == language_id.UNKNOWN) == (not letters) and 0 <= r.score <= 1
    nothing = language_id.fit(no_docs.withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in language_id.predict(odd_docs, nothing).collect()} == {language_id.UNKNOWN}
    labels = spark.createDataFrame([(1, 1), (4, 0), (5, 1), (9, None)], "doc_id long, quality int")
    model = quality_model.fit(odd_docs, labels)
    rows = quality_model.score(odd_docs, model).collect()
    assert len(rows) == len(ODD_TEXTS) + 1 and all(0 <= r.quality_score <= 1 for r in rows)
    assert quality_model.score(no_docs, quality_model.fit(no_docs, labels)).count() == 0


def test_context_probabilities_sum_to_one():
    other = elias_fano_trie.OTHER
    grams = np.array([(0, 1, 0, 9), (0, 1, 2, 8), (0, 1, other, 8), (0, other, other, 25), (1, 0, other, 12),
                      (1, 2, other, 10), (1, other, other, 8), (2, other, other, 20)], np.uint64).T
    count = grams[3].astype(int)
    buffer, _, _ = elias_fano_trie.build(grams[:3], count, np.array([50, 30, 20])[grams[0].astype(int)], least=2)
    trie = elias_fano_trie.Trie(np.frombuffer(buffer, np.uint8))
    own = np.array([0.5, 0.3, 0.15, 0.05])
    for before in ((other, 0), (0, 1), (2, 1), (1, 2), (other, other)):
        word = np.array([0, 1, 2, other], np.uint64)
        longest = np.stack([np.full_like(word, before[0]), np.full_like(word, before[1]), word])
        shorter = np.stack([longest[1], word, np.full_like(word, other)])
        share, free = elias_fano_trie.restored(trie.weights(longest)[2:])
        pair_share, pair_free = elias_fano_trie.restored(trie.weights(shorter)[:2])
        chance = share + free * (pair_share + pair_free * own)
        assert chance.sum() == pytest.approx(1, abs=1e-3)
    assert chance.tolist() == own.tolist()


def test_n_grams_seen_twice_count_in_a_large_corpus(spark, odd_docs):
    # Made-up words; a few n-grams occur three times among 200,000 tokens.
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.3, 2000) % 5000) for _ in range(100)]
    texts += ["seldom seen words " + t for t in texts[:3]] + ["seldom seen words", "seldom words seen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.log_probabilities(docs, F.col("doc_id") < 103, 100_000).collect()}
    words = [[b"", *language_model.words_of(t)] for t in texts]
    counts = [Counter(tuple(t[i:i + n]) for t in words[:103] for i in range(n == 1, len(t) - n + 1)) for n in (1, 2, 3)]
    kept = [{}, {}]
    for n, held in enumerate(kept, 1):
        for gram, count in counts[n].items():
            if count > 1:
                held[gram[:-1]] = held.get(gram[:-1], 0) + count - elias_fano_trie.DISCOUNT
    tokens, once = sum(counts[0].values()), sum(c == 1 for c in counts[0].values())

    def chance(gram):
        if len(gram) == 1:
            return (1 - once / tokens) * counts[0][gram] / tokens if gram in counts[0] else once / tokens
        times, taken = counts[len(gram) - 2][gram[:-1]], kept[len(gram) - 2].get(gram[:-1], 0)
        count = counts[len(gram) - 1][gram]
        share = (count - elias_fano_trie.DISCOUNT) / times if count > 1 else 0
        return share + (1 - taken / max(1, times)) * chance(gram[1:])

    for i, t in enumerate(words):
        want = sum(np.log10(chance(tuple(t[max(0, j - 2):j + 1]))) for j in range(1, len(t)))
        assert rows[i].score == pytest.approx(want, rel=1e-3)
    assert rows[103].score > rows[104].score + 3


def test_word_counts_and_scores(odd_docs, no_docs):
    rows = {r.doc_id: r for r in language_model.log_probabilities(odd_docs, F.col("doc_id") % 2 == 0).collect()}
    learned = [w for i, t in enumerate(ODD_TEXTS) if i % 2 == 0
               for w in language_model.words_of(t or "") * (2 if i == 14 else 1)]
    for i, text in enumerate(ODD_TEXTS):
        words, r = language_model.words_of(text or ""), rows[i]
        counts = np.array([learned.count(w) for w in dict.fromkeys(words)])
        times = np.array([words.count(w) for w in dict.fromkeys(words)])
        assert (r.n_tokens, r.train_tokens, r.held_out) == (len(words), len(learned), i % 2 == 1)
        assert r.n_known == times[counts > 0].sum()
        assert r.base_score == pytest.approx((times * np.log10((counts + 1) / (len(learned) + len(set(learned)) + 1))).sum())
        assert r.score < 0
    assert language_model.log_probabilities(no_docs, F.lit(True)).count() == 0


def test_context_model_beats_word_counts_on_held_out_text(spark, sf001):
    sums = queries.document_log_probabilities(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]
