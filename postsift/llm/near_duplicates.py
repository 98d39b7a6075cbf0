"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints are cut into blocks of bits. Two that differ in at most ``max_bits`` bits agree in all
but that many blocks, so each is filed once under every choice of blocks that may agree, and
partners always share a file. The files are the shards: each gets a BK-tree, whose children are
keyed by their distance to the parent, and a search follows only edges within the radius. Shards
are dealt by a shuffle rather than broadcast, because their total size grows with the input. A
shard returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators.components import components
from postsift.session import scratch_path

SEED = 42
#: Pairs of query and tree node looked at together, which bounds a worker's memory.
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of word shingles, ASCII letters lower-cased; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - n + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[n - 1:] - 1).tolist())],
                      "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    on = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(on, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def mark(batches):
        for b in batches:
            found = np.array([fingerprint(t, shingle_words) for t in b["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(mark, "doc_id long, fingerprint long"))


class BKForest:
    """One BK-tree for each run of equal ``shard``; fingerprints are distinct within a shard."""

    def __init__(self, shard: np.ndarray, prints: np.ndarray):
        self.prints = prints
        first = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
        self.root = np.repeat(first, np.diff(np.append(first, len(shard))))
        item = np.flatnonzero(self.root != np.arange(len(shard)))
        parent, edges, children = self.root[item], [], []
        while len(item):
            edge = parent * 65 + self._distance(item, parent)
            key, taken, back = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(key)
            children.append(item[taken])
            parent = item[taken][back]
            item, parent = item[item != parent], parent[item != parent]
        edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        order = edges.argsort()
        self.edges = edges[order]
        self.children = (np.concatenate(children) if children else np.zeros(0, np.int64))[order]

    def _distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.prints[a] ^ self.prints[b]).astype(np.int64)

    def groups(self, radius: int) -> np.ndarray:
        """For each fingerprint the first one of its shard that links of this radius lead to."""
        label = np.arange(len(self.prints))
        step = max(1, PAIRS_AT_ONCE // 64)
        for start in range(0, len(label), step):
            query = np.arange(start, min(start + step, len(label)))
            waiting = [(query, self.root[query])]
            while waiting:
                query, node = waiting.pop()
                if len(query) > PAIRS_AT_ONCE:
                    half = len(query) // 2
                    waiting += [(query[half:], node[half:]), (query[:half], node[:half])]
                    continue
                distance = self._distance(query, node)
                near = (distance <= radius) & (query != node)
                merge(label, query[near], node[near])
                low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
                high = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), "right")
                n = high - low
                if n.any():
                    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    waiting.append((np.repeat(query, n), self.children[np.repeat(low, n) + within]))
        return label


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked items the smallest label of their group; labels point to group heads."""
    while len(a):
        x, y = label[a], label[b]
        open_ = x != y
        if not open_.any():
            return
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def shard_keys(max_bits: int, blocks: int) -> list[int]:
    """Masks over the blocks that two fingerprints within the distance may agree in."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    found = [sum(chosen) for chosen in combinations(masks, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in found]


def whole_shards(batches: Iterator[pa.RecordBatch], rows: int = 1_000_000) -> Iterator[pa.Table]:
    """Rows that are ordered by ``shard`` in tables of about ``rows``, none of which cuts a shard in two."""
    held = []
    for batch in filter(len, batches):
        shard = batch["shard"].to_numpy()
        last = int(np.searchsorted(shard, shard[-1]))
        if last and sum(map(len, held)) + last >= rows:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
            batch = batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def links(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Links ``(u, v)`` between the rows of ``fingerprint``, which are distinct."""
    filed = prints.select("fingerprint", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for i, mask in enumerate(shard_keys(max_bits, blocks))))).alias("shard"))

    def search(batches):
        for rows in whole_shards(batches):
            found = rows["fingerprint"].to_numpy()
            label = BKForest(rows["shard"].to_numpy(), found.view(np.uint64)).groups(max_bits)
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(found[linked]), pa.array(found[label[linked]])], ["u", "v"])

    return filed.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, blocks: int = 5) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    Documents link where their fingerprints differ in at most ``max_bits`` bits; a component is
    named by its smallest ``doc_id``. Texts that are null or hold no word have fingerprint 0 and
    link like any other; repeated rows get a row each. So do rows without ``doc_id``, which link like
    others; a component in which no row has one has no name. Reads ``doc_id`` (an integer) and ``text``.
    """
    spark: SparkSession = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    marked = spark.read.parquet(path)
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    linked = components(links(prints, max_bits, blocks)).withColumnRenamed("node", "fingerprint")
    names = linked.join(prints, "fingerprint").groupBy("component").agg(F.min("first").alias("name"))
    named = prints.join(linked.join(names, "component"), "fingerprint", "left").select(
        "fingerprint", F.when(F.isnull("component"), F.col("first")).otherwise(F.col("name")).alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
