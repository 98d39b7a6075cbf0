"""Importance resampling, sketch duplicates and lexical search against brute force."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from postsift.llm import importance_resampling, lexical_search, minhash_duplicates, queries
from postsift.llm.substring_crc import run_crcs


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_crcs_of_word_runs():
    rng = random.Random(1)
    words = [bytes(rng.choices(range(33, 256), k=k)) for k in (1, 3, 255, 2, 256, 70_000, 5, 1, 8)]
    assert run_crcs(words, 4).tolist() == [zlib.crc32(b" ".join(words[i:i + n])) for n in range(1, 5) for i in range(10 - n)]
    assert run_crcs(words[:1], 4).tolist() == [zlib.crc32(words[0])] and not len(run_crcs([], 2))


def drawn_by_hand(docs, target, n, percent=10, least=20):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000 for k in range(1, n + 1) for i in range(len(words) - k + 1)]

    found = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for x in target for b in features(x)[1])
    rows = []
    for i, n_words, f in found:
        gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in f]
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain) // len(gain) if gain else 0
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n_words >= least))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(able[:percent * len(able) // 100], 1)}
    return Counter((*r[:4], rank.get(r[0])) for r in rows)


def test_draws_match_brute_force(spark, sf001, odd_docs, no_docs):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    texts = [r.text for r in items.collect()]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = queries.resampled_documents(spark, sf001).collect()
    assert Counter(map(tuple, got)) == drawn_by_hand([(r.doc_id, r.text) for r in docs.collect()], texts, 1)
    odd = odd_docs.dropDuplicates(["doc_id"])
    got = importance_resampling.resample(odd, items, percent=50, max_words=3).collect()
    assert Counter(map(tuple, got)) == drawn_by_hand([(r.doc_id, r.text) for r in odd.collect()], texts, 3, 50)
    nameless = importance_resampling.resample(odd.withColumn("doc_id", F.lit(None)), items).collect()
    assert len(nameless) == odd.count() and {(r.score, r["rank"]) for r in nameless} == {(None, None)}
    assert importance_resampling.resample(no_docs, items).count() == 0


def best_by_hand(docs, text, k=20):
    def terms(t):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(t)))

    held = [(i, terms(t)) for i, t in docs]
    n, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holders, scores = Counter(t for _, c in held for t in c), []
    for i, c in held:
        m = 75 + 25 * c.total() * n // max(total, 1)
        score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                    for t, times in terms(text).items() if t in c)
        scores += [(-score, i)] if score > 0 else []
    return [(r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]


def test_search_matches_brute_force(spark, sf001, odd_docs, no_docs, monkeypatch):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    found = {}
    for r in queries.benchmark_matches(spark, sf001).collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    for item in spark.read.parquet(f"{sf001}/benchmark.parquet").collect():
        assert sorted(found.get(item.item_id, [])) == best_by_hand(docs, item.text)
    # Made-up items, searched in several passes.
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 2)
    texts = {1: "same WORDS words", 2: None, 3: "long naïve über", 4: "nothingofthekind", 5: "漢字 a b the end"}
    items = spark.createDataFrame([*texts.items(), (None, "same"), (1, texts[1])], "item_id long, text string")
    nameless = odd_docs.limit(3).withColumn("doc_id", F.lit(None).cast("long"))
    got = lexical_search.search(odd_docs.unionByName(nameless), items, 4).collect()
    for item, text in texts.items():
        assert sorted((r["rank"], r.doc_id, r.score) for r in got if r.item_id == item) == best_by_hand(
            [(r.doc_id, r.text) for r in odd_docs.collect()], text, 4)
    assert lexical_search.search(no_docs, items).count() == 0 == lexical_search.search(odd_docs, items.limit(0)).count()


def test_search_stops_before_the_lists_end():
    # One rare term decides: documents without it can't reach the best scores.
    n = 20_000
    doc, term = np.concatenate([np.arange(n), np.arange(50)]), np.concatenate([np.zeros(n, int), np.ones(50, int)])
    order = np.lexsort((term, doc))
    impact = np.where(term == 1, 1000, 5)
    lists = lexical_search.ImpactLists(doc[order], term[order], impact[order], n, 2)
    docs, scores, read = lists.search(np.array([0, 1]), np.array([1, 1]), 20, np.zeros(0, np.int64))
    assert set(range(50)) <= set(docs[scores == 1005].tolist()) and read < n // 10


def components_by_hand(texts, size, percent):
    sets, group = [], list(range(len(texts)))
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


def check_duplicates(spark, texts, size, percent):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    sizes, groups = components_by_hand(texts, size, percent)
    got = minhash_duplicates.near_duplicates(docs, size, percent).collect()
    assert sorted(map(tuple, got)) == [(i, n, g, i == g) for i, (n, g) in enumerate(zip(sizes, groups))]
    return groups


def test_duplicates_match_brute_force(spark, odd_docs, no_docs, monkeypatch):
    # Made-up texts: copies with edits of one text, and others that all quote one passage.
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    edited = [" ".join(f"e{rng.random()}" if rng.random() < rate else w for w in base) for rate in [0.01, 0.02, 0.03, 0.04] * 15]
    quoting = [" ".join(base[:90] + [f"q{rng.random()}" for _ in range(30)]) for _ in range(30)]
    short = ["", None, " ", "one", "one", "One two", "one two three four five six seven eight", "one two three four five six seven"]
    groups = check_duplicates(spark, edited + quoting + short, 3, 85)
    assert 30 < len(set(groups)) < 90
    # The way for crowded buckets.
    monkeypatch.setattr(minhash_duplicates, "FEW", 3)
    check_duplicates(spark, edited + quoting, 3, 85)
    got = minhash_duplicates.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count() and sum(r.doc_id == 14 and r.kept for r in got) == 2
    assert minhash_duplicates.near_duplicates(no_docs).count() == 0


def test_a_crowd_of_near_copies_costs_few_checks(spark, monkeypatch):
    # Made-up texts: many copies with edits of one text, some just too different from all others.
    rng = random.Random(5)
    texts = [" ".join(f"e{rng.random()}" if rng.random() < rate else f"w{i}" for i in range(150)) for rate in [0.01, 0.02, 0.03, 0.05] * 75]
    checked, similar = [], minhash_duplicates.similar

    def counting(pairs, *others):
        checked.append(pairs.count())
        return similar(pairs, *others)

    monkeypatch.setattr(minhash_duplicates, "similar", counting)
    check_duplicates(spark, texts, 3, 85)
    assert 0 < sum(checked) < 5 * len(texts)


def test_parity_maps_rule_out_no_link():
    rng = np.random.default_rng(6)
    for size in (8, 15, 16, 17, 100, 3000):
        one = np.unique(rng.integers(0, 2 ** 63, size).astype(np.uint64))
        # The least similar set that still links, larger by its own shingles.
        other = np.concatenate([one, rng.integers(0, 2 ** 63, size * 15 // 85).astype(np.uint64)])
        rows = pa.table({"block": [1, 1], "component": [1, 2], "size": [len(one), len(other)],
                         "map": [minhash_duplicates.parity_map(s) for s in (one, other)]})
        assert [(a.tolist(), b.tolist()) for a, b in minhash_duplicates.near_pairs(rows, 85)] == [([0], [1])]


def test_duplicates_without_or_with_shared_ids(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    docs = spark.createDataFrame([(1, a), (None, a), (1, b), (None, c), (None, None)], "doc_id long, text string")
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in minhash_duplicates.near_duplicates(docs).collect()}
    assert got == {(1, 36, 1, True), (None, 36, 1, False), (None, 36, None, True), (None, 0, None, True)}
