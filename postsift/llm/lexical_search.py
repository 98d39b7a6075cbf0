"""Ranked lexical search with the Best Position Algorithm.

Each term has a list of the documents that hold it, highest impact first. A search reads the lists
of an item's terms side by side. Every document it meets is looked up directly in all of them, which
gives its whole score and marks its places there. The best position of a list is the last one
before which every place is marked, by reading or by look-up. No document that is still unmet can
score more than the impacts at the best positions together, so the search stops as soon as that
sum lies strictly below the k-th score. It never stops at equality, as ties go to smaller ids.

Documents are spread over tasks that each search their own lists; the statistics behind the
impacts cover all documents. A task goes through its documents in blocks and keeps the scores it
has to beat.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.session import scratch_path

#: Items searched in one pass over the documents; more items take more passes.
ITEMS_AT_ONCE = 2000
#: Entries of the lists that a task holds at once, which bounds a worker's memory.
ENTRIES_AT_ONCE = 2_000_000
#: Places read from each list at first; the number doubles with every step.
FIRST_DEPTH = 32
#: Lower-cases A-Z and turns every ASCII character but digits and letters into a blank.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


class ImpactLists:
    """The lists of a block of documents, and each document's places in them.

    Entries are given in document order: ``doc`` counts from 0, ``impact`` belongs to ``term``.
    """

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        self.term, self.impact, self.doc = term, impact, doc
        self.first = np.searchsorted(doc, np.arange(n_docs + 1))
        self.order = np.lexsort((-impact, term))
        self.place = np.empty(len(doc), np.int64)
        self.place[self.order] = np.arange(len(doc))
        self.start = np.searchsorted(term[self.order], np.arange(n_terms + 1))

    def entries_of(self, docs: np.ndarray) -> np.ndarray:
        """All entries of some documents."""
        n = self.first[docs + 1] - self.first[docs]
        return np.repeat(self.first[docs] - np.cumsum(n) + n, n) + np.arange(n.sum())

    def search(self, asked: np.ndarray, times: np.ndarray, k: int, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Documents met and their scores for an item's terms, and how many places were read.

        ``best`` holds scores found elsewhere, of which the ``k`` highest must be beaten.
        """
        weight = np.zeros(len(self.start), np.int64)
        weight[asked] = times
        start, end = self.start[asked], self.start[asked + 1]
        seen, met = np.zeros(len(self.doc), bool), np.zeros(len(self.first), bool)
        position, docs, scores = start.copy(), [], []
        depth, step, read = 0, FIRST_DEPTH, 0
        while (position < end).any():
            places = np.concatenate([np.arange(min(a + depth, b), min(a + depth + step, b)) for a, b in zip(start, end)])
            new = np.unique(self.doc[self.order[places]])
            new = new[~met[new]]
            met[new] = True
            entries = self.entries_of(new)
            entries = entries[weight[self.term[entries]] > 0]
            seen[self.place[entries]] = True
            score = np.zeros(len(new), np.int64)
            np.add.at(score, np.searchsorted(new, self.doc[entries]), self.impact[entries] * weight[self.term[entries]])
            docs.append(new)
            scores.append(score)
            best = np.sort(np.concatenate([best, score]))[-k:]
            for i, (at, stop) in enumerate(zip(position, end)):
                unseen = seen[at:stop].argmin() if at < stop else 0
                position[i] = stop if at < stop and seen[at + unseen] else at + unseen
            # The impact at the last marked place; nothing is left in a list read to its end.
            bound = np.where(position < end, self.impact[self.order[np.maximum(position - 1, 0)]], 0) @ times
            read, depth, step = read + len(places), depth + step, 2 * step
            if len(best) == k and bound < best[0]:
                break
        if not docs:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), read
        return np.concatenate(docs), np.concatenate(scores), read


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its number of terms, and which terms of the vocabulary it holds how often."""
    def count(batches):
        for b in batches:
            lengths, held, uses = [], [], []
            for text in b["text"].to_pylist():
                words = terms(text)
                found = np.fromiter((i for i in map(vocabulary.get, words) if i is not None), np.int64)
                term, n = np.unique(found, return_counts=True)
                lengths.append(len(words))
                held.append(term.astype(np.int32))
                uses.append(n.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                 pa.array(uses, pa.list_(pa.int32()))], ["doc_id", "n_terms", "terms", "uses"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
            .mapInArrow(count, "doc_id long, n_terms long, terms array<int>, uses array<int>"))


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """Each item's ``k`` best documents: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``items``; ids are integers.
    Null texts hold no term. Rows without an id take no part. Documents that share an id are ranked
    one by one; the different texts of an item are searched together. Only scores above 0 count,
    and equal ones rank by ``doc_id``.
    """
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null").distinct()
    passes = max(1, math.ceil(asked.count() / ITEMS_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    return reduce(DataFrame.unionByName, (search_some(docs, asked.where(part == i), k) for i in range(passes)))


def search_some(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Search as many items as a task can hold."""
    spark = docs.sparkSession
    wanted: defaultdict[int, Counter] = defaultdict(Counter)
    for row in items.collect():
        wanted[row.item_id].update(terms(row.text))
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted.values())))}
    path = scratch_path(spark, "postings")
    postings(docs, vocabulary).write.parquet(path)
    held = spark.read.parquet(path)
    n_docs, n_terms = held.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row.term] = row["count"]
    weight = np.floor(1000 * np.log((2.0 * n_docs + 2) / (2.0 * holders + 1))).astype(np.int64)
    questions = [(item, np.array([vocabulary[t] for t in found], np.int64), np.array(list(found.values()), np.int64))
                 for item, found in wanted.items() if found]

    def blocks(batches):
        waiting, entries = [], 0
        for b in batches:
            waiting.append(b)
            entries += len(b["terms"].flatten())
            if entries >= ENTRIES_AT_ONCE:
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting, entries = [], 0
        if waiting:
            yield pa.Table.from_batches(waiting).combine_chunks()

    def find(batches):
        none = np.zeros(0, np.int64)
        best = {item: (none, none) for item, _, _ in questions}
        for block in blocks(batches):
            ids, length = block["doc_id"].to_numpy(), block["n_terms"].to_numpy()
            held, uses = block["terms"].combine_chunks(), block["uses"].combine_chunks()
            doc = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy())
            term, uses = held.flatten().to_numpy().astype(np.int64), uses.flatten().to_numpy().astype(np.int64)
            share = 75 + 25 * length * n_docs // max(n_terms, 1)
            impact = weight[term] * (1_000_000_000 * uses // (1000 * uses + 12 * share[doc]))
            lists = ImpactLists(doc, term, impact, len(ids), len(weight))
            for item, asked, times in questions:
                found, scores, _ = lists.search(asked, times, k, best[item][1])
                found, scores = np.concatenate([best[item][0], ids[found]]), np.concatenate([best[item][1], scores])
                first = np.lexsort((found, -scores))[:k]
                best[item] = found[first], scores[first]
        for item, (found, scores) in best.items():
            found, scores = found[scores > 0], scores[scores > 0]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), item)), pa.array(found), pa.array(scores)],
                                             ["item_id", "doc_id", "score"])

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (held.mapInArrow(find, "item_id long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
