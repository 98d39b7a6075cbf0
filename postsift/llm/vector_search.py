"""Nearest neighbours by inner product through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under a leaf. A query walks the
tree best bin first: a priority queue holds the branches seen so far by their distance, and the
nearest is opened next until enough leaves are visited. How many are enough is calibrated: the
true neighbours of some queries are found by brute force over all vectors, and the number of visits
widens until the leaves visited hold the wanted share of them. Neighbouring leaves form shards, so
a query travels once to each shard and not to each leaf. It goes to its nearest shard first, then to
twice as many with each step, and takes along the score that a vector must reach to be among its
best. So a shard answers with few vectors, and the answers grow with the queries alone.

Inner product becomes distance by one more component that gives all vectors the same length.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BRANCHES = 8
LEAVES_PER_SHARD = 16
#: Rows of a shard's score matrix, and vectors of a shard before it is split, which bound a worker's memory.
QUERIES_AT_ONCE, SHARD_ROWS = 256, 20_000
#: Scores that differ by less may be equal but for rounding, and are computed anew.
ROUNDING = 1e-9


@dataclass
class Tree:
    """Nodes in depth-first order; node 0 is the root, and leaves have no children."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaf: np.ndarray
    longest: float

    def bins(self, query: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves of a query, nearest bin first."""
        waiting, found = [(0.0, 0)], []
        while waiting and len(found) < visits:
            _, node = heapq.heappop(waiting)
            if self.leaf[node] >= 0:
                found.append(int(self.leaf[node]))
                continue
            below = self.children[node]
            distance = ((self.centres[below] - query) ** 2).sum(axis=1)
            for branch in zip(distance.tolist(), below.tolist()):
                heapq.heappush(waiting, branch)
        return found

    def leaves_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row ends in when it always follows the nearest centre."""
        node = np.zeros(len(x), np.int64)
        active = np.arange(len(x)) if self.leaf[0] < 0 else np.zeros(0, np.int64)
        while len(active):
            for parent in np.unique(node[active]):
                rows, below = active[node[active] == parent], self.children[parent]
                centres = self.centres[below]
                nearest = (x[rows] @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
                node[rows] = below[nearest]
            active = active[self.leaf[node[active]] < 0]
        return self.leaf[node]

    def lengthened(self, x: np.ndarray) -> np.ndarray:
        """Stored vectors with the component that brings them to equal length."""
        rest = np.sqrt(np.maximum(0, self.longest ** 2 - (x ** 2).sum(axis=1, keepdims=True)))
        return np.hstack([x, rest])


def as_query(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.zeros((len(x), 1))])


def split(x: np.ndarray, rng: np.random.Generator, rounds: int = 8) -> list[np.ndarray]:
    """Rows of up to ``BRANCHES`` k-means clusters; one part if all rows are equal."""
    centres = x[rng.choice(len(x), min(BRANCHES, len(x)), replace=False)]
    for _ in range(rounds):
        part = (x @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        centres = np.stack([x[part == c].mean(axis=0) for c in np.unique(part)])
    part = (x @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
    return [np.flatnonzero(part == c) for c in np.unique(part)]


def grow(sample: np.ndarray, leaf_rows: int, longest: float, seed: int = 0) -> Tree:
    """Split the sample until no leaf holds more than ``leaf_rows`` of its rows."""
    rng, centres, children, leaf = np.random.default_rng(seed), [], [], []
    tree = Tree(np.zeros(0), children, np.zeros(0), longest)
    sample = tree.lengthened(sample)
    n_leaves = 0

    def add(rows: np.ndarray) -> int:
        nonlocal n_leaves
        node = len(centres)
        centres.append(sample[rows].mean(axis=0) if len(rows) else np.zeros(sample.shape[1]))
        children.append(np.zeros(0, np.int64))
        leaf.append(-1)
        parts = split(sample[rows], rng) if len(rows) > leaf_rows else []
        if len(parts) > 1:
            children[node] = np.array([add(rows[p]) for p in parts])
        else:
            leaf[node] = n_leaves
            n_leaves += 1
        return node

    add(np.arange(len(sample)))
    tree.centres, tree.leaf = np.stack(centres), np.array(leaf)
    return tree


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column as a double-precision matrix."""
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if isinstance(column, pa.ChunkedArray) \
        else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Neither null, nor zero, nor holding a null or non-finite component."""
    return vector.isNotNull() & ~F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (
        F.abs(v) == float("inf"))) & F.exists(vector, lambda v: v != 0)


def best(scores_of: np.ndarray, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Row, id and exact score of each query's ``k`` best vectors, ties to smaller ids.

    Vectors whose rough score is minus infinity take no part.
    """
    for row, rough in enumerate(scores_of):
        least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
        slack = ROUNDING * max(1.0, abs(least)) if np.isfinite(least) else 0.0
        near = np.flatnonzero((rough >= least - slack) & (rough > -np.inf))
        exact = (vectors[near] * queries[row]).sum(axis=1)
        order = np.lexsort((ids[near], -exact))[:k]
        yield row, ids[near][order], exact[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97,
            leaf_rows: int = 128, sample_rows: int = 50_000, calibration_queries: int = 200) -> DataFrame:
    """Each query's ``k`` nearest vectors: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` (long) and ``embedding``; other columns are ignored. A query is
    never its own neighbour. Vectors that are null, zero or hold null or non-finite components take
    no part, nor do those of another length than most; of several vectors with one id the smallest
    counts. Equal vectors count by their smallest ids, as no more than ``k`` + 1 can be among the
    nearest. The tree is fitted on up to ``sample_rows`` vectors and calibrated on up to
    ``calibration_queries`` queries, both chosen by a hash of the id.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding")).where(
            usable(F.col("embedding")) & F.col("vec_id").isNotNull() & (F.size("embedding") == usual)).groupBy(
            "vec_id").agg(F.min("embedding").alias("embedding"))

    spark, schema = vectors.sparkSession, "query_id long, rank int, vec_id long, score double"
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().where("length > 0").orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    usual = lengths.length
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    stored = clean(vectors).withColumn("copy", F.row_number().over(copies)).where(
        F.col("copy") <= k + 1).drop("copy").checkpoint()
    asked = clean(queries).withColumn("vector_key", F.xxhash64("embedding"))
    distinct = asked.groupBy("vector_key", "embedding").agg(F.min("vec_id").alias("query")).checkpoint()
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v * v))
    n_rows, longest = stored.agg(F.count("*"), F.max(length)).first()
    if not n_rows:
        return spark.createDataFrame([], schema)

    sample = matrix(stored.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("embedding").toArrow()["embedding"])
    tree = grow(sample, max(8, leaf_rows * len(sample) // n_rows), longest)
    tree_on_workers = spark.sparkContext.broadcast(tree)

    def file(batches):
        for b in batches:
            leaves = tree_on_workers.value.leaves_of(tree_on_workers.value.lengthened(matrix(b["embedding"])))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaves, pa.int64())],
                                             ["vec_id", "embedding", "leaf"])

    filed = stored.mapInArrow(file, "vec_id long, embedding array<double>, leaf long").withColumn(
        "shard", F.expr(f"leaf div {LEAVES_PER_SHARD}"))
    visits = calibrated_visits(filed, distinct, tree, k, recall, calibration_queries)

    sizes = filed.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("parts")).checkpoint()
    parts = {r.shard: r.parts for r in sizes.collect()}
    filed = filed.join(F.broadcast(sizes), "shard").withColumn("part", F.expr("pmod(xxhash64(vec_id), parts)")).drop("parts")

    def route(batches):
        tree = tree_on_workers.value
        for b in batches:
            rows, shards, part, steps, leaves = [], [], [], [], []
            for row, query in enumerate(as_query(matrix(b["embedding"]))):
                bins = np.array(tree.bins(query, visits))
                shard, first = np.unique(bins // LEAVES_PER_SHARD, return_index=True)
                stops = [(s, p) for s in shard[first.argsort()].tolist() for p in range(parts.get(s, 0))]
                for place, (s, p) in enumerate(stops, 1):
                    rows.append(row)
                    shards.append(s)
                    part.append(p)
                    steps.append(place.bit_length())
                    leaves.append(bins[bins // LEAVES_PER_SHARD == s])
            same = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b["query"].take(same), b["embedding"].take(same), pa.array(leaves, pa.list_(pa.int64())),
                 *(pa.array(c, pa.int64()) for c in (shards, part, steps))],
                ["query", "embedding", "leaves", "shard", "part", "step"])

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
        if len(asked) and len(held):
            queries, stored = matrix(asked["embedding"]), matrix(held["embedding"])
            names, ids, leaf = (c.to_numpy() for c in (asked["query"], held["vec_id"], held["leaf"]))
            least = asked["least"].to_numpy()
            least = (least - ROUNDING * np.maximum(1.0, np.abs(least)))[:, None]
            bins = asked["leaves"].combine_chunks()
            visited = np.zeros((len(asked), LEAVES_PER_SHARD), bool)
            visited[np.repeat(np.arange(len(asked)), bins.value_lengths().to_numpy()),
                    bins.flatten().to_numpy() % LEAVES_PER_SHARD] = True
            for i in range(0, len(asked), QUERIES_AT_ONCE):
                some = slice(i, i + QUERIES_AT_ONCE)
                rough = queries[some] @ stored.T
                rough[~visited[some][:, leaf % LEAVES_PER_SHARD] | (rough < least[some])] = -np.inf
                for row, near, score in best(rough, queries[some], stored, ids, k + 1):
                    rows.append((np.full(len(near), names[i + row]), near, score))
        return pa.table([np.concatenate(c) for c in zip(*rows)], names=["query", "vec_id", "score"])

    def first(rows: DataFrame, key: str, n: int) -> DataFrame:
        order = Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    routed = distinct.select("query", "embedding").repartition(tasks, "query").mapInArrow(
        route, "query long, embedding array<double>, leaves array<long>, shard long, part long, step long").checkpoint()
    found = spark.createDataFrame([], "query long, vec_id long, score double")
    for step in range(1, (routed.agg(F.max("step")).first()[0] or 0) + 1):
        # The score of the last of the best, once there are enough.
        known = found.groupBy("query").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") > k).drop("n")
        going = routed.where(F.col("step") == step).join(known, "query", "left").fillna(float(np.finfo(float).min), ["least"])
        new = going.groupBy("shard", "part").cogroup(filed.groupBy("shard", "part")).applyInArrow(
            search, "query long, vec_id long, score double")
        found = first(found.unionByName(new), "query", k + 1).drop("rank").checkpoint()
    per_query = asked.join(distinct, ["vector_key", "embedding"]).select(F.col("vec_id").alias("query_id"), "query")
    return first(per_query.join(found, "query").where("vec_id != query_id"), "query_id", k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def calibrated_visits(filed: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float, most: int) -> int:
    """The least number of leaves that hold ``recall`` of some queries' true neighbours."""
    some = queries.orderBy(F.xxhash64("query")).limit(most).select("query", "embedding").toArrow()
    if not len(some):
        return 1
    asked = matrix(some["embedding"])

    def brute_force(batches):
        for b in batches:
            stored, ids, leaf = matrix(b["embedding"]), b["vec_id"].to_numpy(), b["leaf"].to_numpy()
            home = dict(zip(ids.tolist(), leaf.tolist()))
            for row, near, score in best(asked @ stored.T, asked, stored, ids, k + 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(near), row)), pa.array(near), pa.array(score),
                     pa.array([home[i] for i in near.tolist()], pa.int64())], ["query", "vec_id", "score", "leaf"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = (filed.select("vec_id", "embedding", "leaf")
            .mapInArrow(brute_force, "query long, vec_id long, score double, leaf long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1).toArrow())
    n_leaves = int(tree.leaf.max()) + 1
    bins = [tree.bins(q, n_leaves) for q in as_query(asked)]
    place = np.array([bins[q].index(leaf) for q, leaf in zip(true["query"].to_pylist(), true["leaf"].to_pylist())])
    return int(np.quantile(place, recall, method="higher")) + 1
