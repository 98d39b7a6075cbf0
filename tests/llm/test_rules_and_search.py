"""Quality rules, near-duplicates and vector search against brute force; the pipeline as a whole."""

import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from postsift.llm import near_duplicates, quality_rules, queries, vector_search
from postsift.operators.components import components
from tests.llm.conftest import ODD_TEXTS

WORD = r"[^\x20\x09-\x0D]+"


def measured(text):
    words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_rules_measure_as_plain_python_does(odd_docs, no_docs):
    entries = quality_rules.ledger(odd_docs)
    for r in entries.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(ODD_TEXTS[r.doc_id] or "")
    assert quality_rules.ledger(no_docs).count() == 0
    rows = entries.select("failures").collect()
    for a in quality_rules.ablations(entries, [quality_rules.BASE, quality_rules.STRICT]).collect():
        policy = {p.version: p for p in (quality_rules.BASE, quality_rules.STRICT)}[a.policy]
        bit = 1 << list(quality_rules.RULES).index(a.rule)
        assert a.failed == sum(bool(r.failures & bit) for r in rows)
        assert a.failed_only == sum(r.failures & policy.bits == bit for r in rows)


def test_windows_repeat_only_if_their_whole_hashes_agree(spark):
    # The hashes of the first two windows agree in their low 44 bits; all other words are made up, too.
    words = ["x1622621", "and", "so", "on", "x4098984", "and", "so", "forth", *"one two three four one two three".split()]
    text = " ".join(words + [f"w{i}" for i in range(600_000)])
    row = quality_rules.ledger(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.n_repeat_words == 6


def test_distinct_words_do_not_depend_on_length(spark):
    # Made-up texts: a book that draws on 6,000 words, and one that draws on 60.
    book = " ".join(f"word{i % 6000}" for i in range(125_000))
    poor = " ".join(f"word{i % 60}" for i in range(125_000))
    rows = quality_rules.ledger(spark.createDataFrame(list(enumerate([book, poor])), "doc_id long, text string")).collect()
    bit = 1 << list(quality_rules.RULES).index("few_distinct_words")
    assert {r.doc_id: (r.n_distinct_words, bool(r.failures & bit)) for r in rows} == {
        0: (12 * 6000 + 5000, False), 1: (13 * 60, True)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    found = components(spark.createDataFrame(links, "u long, v long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 160)}
    assert components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_trees_find_all_links_within_the_radius():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2 ** 63, 40, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (60, 40), np.uint64)
    prints = np.unique(np.concatenate([base, *np.bitwise_xor.accumulate(flips, axis=0) ^ base]))
    label = near_duplicates.BKForest(np.zeros(len(prints), np.int64), prints).groups(3)
    near, want = np.bitwise_count(prints[:, None] ^ prints) <= 3, np.arange(len(prints))
    while True:
        lower = np.where(near, want, len(want)).min(axis=1)
        if (lower == want).all():
            break
        want = lower
    assert (label == want).all()


def test_near_duplicates_match_brute_force(odd_docs, no_docs):
    def fingerprint(text):
        words = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in ODD_TEXTS]
    for r in near_duplicates.near_duplicates(odd_docs).collect():
        assert r.fingerprint % 2 ** 64 == prints[r.doc_id]
        assert r.component_id == min(i for i, p in enumerate(prints) if (p ^ prints[r.doc_id]).bit_count() <= 3)
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_search_handles_copies_ties_and_unusable_vectors(spark, odd_docs):
    rng = np.random.default_rng(2)
    vectors = [*rng.normal(size=(1500, 8)) * rng.uniform(0.5, 2, (1500, 1)), *[np.ones(8)] * 60]
    rows = [(i, v.astype("f4").tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(5000, None, "x"), (5020, [0.0] * 8, "x"), (5040, [float("nan")] + [1.0] * 7, "x"), (5060, [None] + [1.0] * 7, "x"),
             (5080, [1.0] * 9, "x"), (0, [9.0] * 8, "x"), (None, [1.0] * 8, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = {}
    for r in vector_search.nearest(table, table.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    x, hits = np.array([r[1] for r in rows[:1560]]), 0
    assert sorted(got) == list(range(0, 1560, 20))
    for q, found in got.items():
        score = (x * x[q]).sum(axis=1)
        true = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != q][:20]
        assert sorted(found) == list(range(1, 21))
        assert [i for i, _ in (found[k] for k in sorted(found))] == sorted((i for i, _ in found.values()), key=lambda i: (-score[i], i))
        hits += len(set(true) & {i for i, _ in found.values()})
    assert hits / 20 / len(got) >= 0.9
    assert vector_search.nearest(table.limit(0), table).count() == 0


def test_search_visits_few_leaves_of_clustered_vectors(spark):
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(40, 16)) * 9, 100, axis=0) + rng.normal(size=(4000, 16))
    tree = vector_search.grow(x, 50, float(np.sqrt((x ** 2).sum(axis=1)).max()))
    filed = spark.createDataFrame([(i, v.tolist(), int(leaf)) for i, (v, leaf) in enumerate(zip(x, tree.leaves_of(tree.lengthened(x))))],
                                  "vec_id long, embedding array<double>, leaf long")
    asked = filed.where("vec_id % 40 = 0").withColumnRenamed("vec_id", "query")
    visits, leaves = vector_search.calibrated_visits(filed, asked, tree, 20, 0.95, 100), int(tree.leaf.max()) + 1
    assert visits < leaves / 2 and len(tree.bins(vector_search.as_query(x[:1])[0], visits)) == visits


def test_search_recall_on_the_embeddings_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    found = {(r.query_id, r.vec_id) for r in queries.nearest_vectors(spark, sf001).collect()}
    true = {(ids[q], ids[i]) for q in np.flatnonzero(ids % 20 == 0)
            for i in [i for i in np.argsort(-(x @ x[q]), kind="stable") if i != q][:20]}
    assert len(found & true) >= 0.9 * len(true)


def test_near_copies_without_or_with_shared_ids(spark, sf001):
    # Made-up texts; the long ones differ in all words.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(80)) for x in "abcd")
    rows = [(1, a), (1, b), (None, c), (None, c), (None, d), (7, d), (5, d), (5, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, sf001).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (1, b), (None, c), (5, d)])


def test_pipeline_stages_keep_the_values_of_clashing_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 60").select(
        "doc_id", "text", *(F.concat(F.lit(c), "doc_id").alias(c) for c in ("quality_score", "score", "lang_pred", "lang_rejected", "row", "document")))
    given = set(map(tuple, docs.collect()))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        found = set(map(tuple, kept.collect()))
        assert kept.columns == docs.columns and found and found <= given


def test_pipeline_stages_keep_columns_and_clean_documents(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = odd_docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang"), "score")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for rows in (docs, odd, no_docs):
            kept = stage(spark, rows, sf001)
            assert kept.columns == rows.columns and kept.count() <= rows.count()
    packed = corpus_pipeline.run(spark, sf001)
    good = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1").join(docs, "doc_id")
    one_of_each = good.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    assert one_of_each.join(packed, "doc_id", "left_semi").count() > 0.9 * one_of_each.count()
