"""Near-duplicate documents by word shingles: fast similarity sketches, banding, exact verification.

A sketch has a fixed number of bins. In each round every shingle is thrown into one bin with a
random value, and a bin keeps the least it ever saw, earlier rounds first. The rounds go on until
all bins are full; from a certain round on all shingles go to one given bin, so that this always
ends. Two sets agree in a bin with a chance equal to their similarity, and the share of bins they
agree in strays less from it than that of independent minima.

Bins form bands, and documents that agree in a whole band share a bucket. Besides its full set, a
document has a parity map: each shingle flips one bit. Two maps differ in no more bits than their
sets differ in shingles, so most pairs that are not similar enough are ruled out by their maps alone,
and no link is. Members of a bucket are compared by their maps, large buckets in blocks.

Of the pairs left, each document first proposes one from another component, and only that is
checked by full sets. In a crowd of near-copies nearly all of these are links, so the crowd soon is
one component. In the end all pairs left between different components are checked. So a large group
costs a few checks for each of its members, and no link within a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.llm.staging import spent_shuffles_removed
from postsift.operators.components import components
from postsift.session import scratch_path

#: Forty bands of seven bins miss two sets of similarity 0.85 twice in ten million times.
BANDS, BINS_A_BAND = 40, 7
#: How often each document proposes one pair before all pairs left are checked.
PROPOSALS = 2
#: Members of a bucket that are compared in one block; larger buckets are cut.
FEW = 1000
#: Bits of a parity map for each shingle, at least.
MAP_BITS = 4
#: Shingles turned to sketches at once, which bounds a worker's memory.
SHINGLES_AT_ONCE = 200_000
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits of the result depend on all bits of the value."""
    x = (x ^ (x >> np.uint64(32))) * ODD[0]
    x = (x ^ (x >> np.uint64(29))) * ODD[1]
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; of all words if there are fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    run = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        run = mixed(run + hashes[i:len(words) - size + 1 + i])
    return np.unique(run)


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` values for each set; sets must not be empty."""
    size = np.array([len(s) for s in sets])
    found = np.full(len(sets) * bins, np.iinfo(np.uint64).max)
    items, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    seeds = mixed(np.arange(1, 2 * bins + 1, dtype=np.uint64) * ODD[2])
    for turn in range(2 * bins):
        thrown = mixed(items ^ seeds[turn])
        value = (thrown & np.uint64(0xFFFFFFFF)) | np.uint64(turn << 32)
        place = (thrown >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32) if turn < bins else turn - bins
        np.minimum.at(found, row * bins + np.asarray(place, np.int64), value)
        open_ = (found.reshape(-1, bins) == np.iinfo(np.uint64).max).any(axis=1)
        if not open_.any():
            break
        if turn % 8 == 7 or open_.mean() < 0.5:
            left = open_[row]
            items, row = items[left], row[left]
    return found.reshape(-1, bins)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bucket keys for each set."""
    if not sets:
        return np.zeros((0, BANDS), np.int64)
    bands = sketches(sets, BANDS * BINS_A_BAND).reshape(len(sets), BANDS, BINS_A_BAND)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * ODD[0], (len(sets), BANDS))
    for i in range(BINS_A_BAND):
        key = mixed(key + bands[:, :, i])
    return key.view(np.int64)


def marked(docs: DataFrame, shingle_words: int, least: int) -> DataFrame:
    """``doc_id``, ``text_key``, the number of shingles, a digest that names their set, and its buckets.

    Sets of fewer than ``least`` shingles lie in no bucket. Among ten billion different sets about
    three pairs share a digest by chance.
    """
    def mark(batches):
        for b in batches:
            texts, start = b["text"].to_pylist(), 0
            while start < len(texts):
                sets, total = [], 0
                while start + len(sets) < len(texts) and total < SHINGLES_AT_ONCE:
                    sets.append(shingles(texts[start + len(sets)], shingle_words))
                    total += len(sets[-1])
                size = np.array([len(s) for s in sets])
                keys = band_keys([s for s in sets if len(s) >= least])
                ends = np.concatenate([[0], np.cumsum((size >= least) * BANDS)])
                yield pa.RecordBatch.from_arrays(
                    [b["doc_id"].slice(start, len(sets)), b["text_key"].slice(start, len(sets)), pa.array(size), digests(sets),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))],
                    ["doc_id", "text_key", "size", "node", "buckets"])
                start += len(sets)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(mark, "doc_id long, text_key long, size long, node long, buckets array<long>"))


def digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(np.array([mixed(s ^ ODD[1]).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64))


def parity_map(shingles: np.ndarray) -> bytes:
    """A power of two of bits, each 1 if an odd number of shingles fall on it."""
    bits = max(64, 1 << (MAP_BITS * len(shingles)).bit_length())
    places = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(bool), bitorder="little").tobytes()


def full_sets(docs: DataFrame, text_keys: DataFrame, shingle_words: int) -> DataFrame:
    """``node``, ``shingles`` and parity ``map`` of the sets whose texts are asked for."""
    def read(batches):
        for b in batches:
            for i in range(0, len(b), 500):
                sets = [shingles(t, shingle_words) for t in b["text"].slice(i, 500).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [digests(sets), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                     pa.array(map(parity_map, sets), pa.binary())], ["node", "shingles", "map"])

    return (docs.select("text", F.xxhash64("text").alias("text_key")).join(text_keys, "text_key", "left_semi").select("text")
            .mapInArrow(read, "node long, shingles array<long>, map binary").dropDuplicates(["node"]))


def unsettled(members: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one component, and how many (``n``) each holds."""
    several = (members.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("n"))
               .where("a < b").select("bucket", "n"))
    return members.join(several, "bucket")


def near_pairs(rows: pa.Table, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of rows of one block but different components whose maps don't rule out that they are similar.

    ``rows`` are sorted by block. No place comes twice on the same side of one answer.
    """
    block, size, component = (rows[c].to_numpy() for c in ("block", "size", "component"))
    maps = rows["map"].to_pylist()
    length = np.array([len(m) for m in maps])
    for least in np.unique(length):
        # Longer maps are folded to the length of the shorter; sets of similar size have similar lengths.
        place = np.flatnonzero((length >= least) & (percent * length <= 200 * least))
        bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(maps[i], np.uint64).reshape(-1, least // 8), axis=0) for i in place])
        for step in range(1, len(place)):
            one = np.flatnonzero(block[place[step:]] == block[place[:-step]])
            if not len(one):
                break
            a, b = place[one], place[one + step]
            fits = ((np.minimum(length[a], length[b]) == least) & (component[a] != component[b])
                    & (100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])))
            one, a, b = one[fits], a[fits], b[fits]
            apart = np.bitwise_count(bits[one] ^ bits[one + step]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * apart <= (100 - percent) * (size[a] + size[b])
            if near.any():
                yield a[near], b[near]


def proposed(rows: pa.Table, percent: int, turn: int) -> Iterator[pa.RecordBatch]:
    """For each row the near one that comes first in the order of this ``turn``."""
    node = rows["node"].to_numpy()
    order = mixed(node.view(np.uint64) ^ ODD[turn % len(ODD)]).view(np.int64)
    last = np.iinfo(np.int64).max
    first, chosen = np.full(len(node), last), np.zeros(len(node), np.int64)
    for a, b in near_pairs(rows, percent):
        for one, other in ((a, b), (b, a)):
            better = order[other] < first[one]
            first[one[better]], chosen[one[better]] = order[other[better]], node[other[better]]
    some = first < last
    yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (node, chosen, first)], ["u", "v", "place"])


def all_left(rows: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """All near pairs."""
    node = rows["node"].to_numpy()
    for a, b in near_pairs(rows, percent):
        yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b]), pa.array(np.zeros(len(a), np.int64))], ["u", "v", "place"])


def candidates(members: DataFrame, sets: DataFrame, percent: int, turn: int | None) -> DataFrame:
    """Pairs (``u``, ``v``) to check: one for each set, or all that are left if ``turn`` is None."""
    def compare(batches):
        held = []
        for b in batches:
            held.append(b)
            if held[0]["block"][0] != b["block"][-1]:
                # The last block may go on in the next batch.
                rows = pa.Table.from_batches(held)
                block = rows["block"].to_numpy()
                whole = int(np.argmax(block == block[-1]))
                yield from answer(rows.slice(0, whole))
                held = rows.slice(whole).combine_chunks().to_batches()
        if held:
            yield from answer(pa.Table.from_batches(held))

    def answer(rows):
        return all_left(rows, percent) if turn is None else proposed(rows, percent, turn)

    # A bucket of several parts has a block for every two of them, so a task never holds more than a block.
    parts = F.ceil(F.col("n") / FEW).cast("int")
    part = F.pmod(F.xxhash64("node"), parts).cast("int")
    blocks = (members.withColumn("part", part).withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select(F.xxhash64("bucket", F.least("part", "with"), F.greatest("part", "with")).alias("block"), "node", "size", "component")
              .join(sets.select("node", "map"), "node").repartition("block").sortWithinPartitions("block"))
    pairs = blocks.mapInArrow(compare, "u long, v long, place long")
    if turn is not None:
        pairs = pairs.groupBy("u").agg(F.min(F.struct("place", "v")).alias("first")).select("u", F.col("first.v").alias("v"))
    return pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``u``, ``v``) whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("node").alias("u"), F.col("shingles").alias("one")), "u")
            .join(sets.select(F.col("node").alias("v"), F.col("shingles").alias("other")), "v"))
    common = F.size(F.array_intersect("one", "other"))
    return both.where(100 * common >= percent * (F.size("one") + F.size("other") - common)).select("u", "v")


def linked(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of the sets that have links.

    ``members`` lists the sets in each bucket that holds several (``bucket``, ``node``, ``size``,
    ``component`` and their number ``n``), and ``sets`` their ``shingles`` and ``map``.
    """
    found = None
    for turn in [*range(PROPOSALS), None]:
        links = similar(candidates(members, sets, percent, turn), sets, percent)
        if found is not None:
            links = links.unionByName(found.select(F.col("node").alias("u"), F.col("component").alias("v")))
        found = components(links)
        if turn is not None:
            members = unsettled(members.select("bucket", "node", "size").join(found, "node", "left").withColumn(
                "component", F.coalesce("component", "node"))).checkpoint()
    return found


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents link where the shingles they share are at least ``percent`` hundredths of those that
    either has. ``component_id`` is the smallest ``doc_id`` that links lead to, and that document is
    ``kept``. Reads ``doc_id`` (an integer) and ``text``. A text that is null or holds no word has no
    shingle and links with nothing. Rows that share an id are compared each by its own text. Rows
    without an id link like others; if no row of their component has one, they have no
    ``component_id`` and are kept.
    """
    spark = docs.sparkSession
    path, keys_path = scratch_path(spark, "sketches"), scratch_path(spark, "text-keys")
    # Smaller sets are similar enough only if they are equal.
    least = next((n for n in range(1, 100) if 100 * n >= percent * (n + 1)), 100)
    with spent_shuffles_removed(spark):
        marked(docs, shingle_words, least).write.parquet(path)
        rows = spark.read.parquet(path)
        filed = rows.dropDuplicates(["node"]).select("node", "size", F.explode("buckets").alias("bucket"))
        members = unsettled(filed.withColumn("component", F.col("node"))).checkpoint()
        # One text of each set that shares a bucket; written, so that Spark knows how few they are.
        (rows.groupBy("node").agg(F.min("text_key").alias("text_key"))
         .join(members.select("node").distinct(), "node", "left_semi").select("text_key").write.parquet(keys_path))
        found = linked(members, full_sets(docs, spark.read.parquet(keys_path), shingle_words).checkpoint(), percent)
    named = (rows.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(found, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least_id = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least_id, "component").select("node", "component_id")
    alone = F.col("size") == 0
    return rows.select("doc_id", "size", "node").join(named, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.isnull("component_id")))
