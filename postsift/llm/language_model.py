"""Scoring documents with a word n-gram model learned from the whole corpus.

Words are counted over all documents that may be learned from. A word's own probability is its
share of the text, less what is set aside for unknown words: the share of words seen once, an
estimate of how often a new one comes. The one and two words before it correct that: every n-gram
that occurs at least twice counts, however large the corpus. All counts stay distributed. Texts are
read once, in blocks of bounded size, and kept as places in their block's list of words. A block
sends its words to parts of the vocabulary, which answer with each word's count and number. It sends
its n-grams to shards by their first word, those after a frequent word also by their second. A shard
builds a trie of what all blocks sent and answers each block for the n-grams that it holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count as numbers
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.elias_fano_trie import OTHER, Trie, build, distinct, restored
from postsift.llm.staging import spent_shuffles_removed
from postsift.session import scratch_path

TEXT_END = b""
#: Words and n-grams that occur less often are in no context.
LEAST = 2


def words_of(text: str) -> list[bytes]:
    """Words between ASCII blanks, ASCII letters lower-cased, then the end of the text."""
    return [*text.encode().lower().split(), TEXT_END]


def packed(values: np.ndarray) -> bytes:
    """The numbers' lowest bytes, then their next ones and so on, compressed."""
    return zstandard.compress(values.reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def unpacked(data: bytes, kind: str, rows: int) -> np.ndarray:
    parts = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(parts.T).view(kind).reshape(rows, -1)


@dataclass
class CorpusTotals:
    tokens: int
    words: int
    seen_once: int

    def base_log10(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 1) / (self.tokens + self.words + 1))

    def share(self, count: np.ndarray) -> np.ndarray:
        """A word's own probability; all unknown words share one."""
        new = min(max(self.seen_once, 1) / max(2, self.tokens), 0.5) if self.tokens else 1.0
        return np.where(count > 0, (1 - new) * count / max(1, self.tokens), new)


def packed_grams(grams: np.ndarray) -> bytes:
    """N-grams ordered by their first words, of which only the steps from one to the next are kept."""
    return packed(np.concatenate([np.diff(grams[:2], prepend=grams.dtype.type(0)), grams[2:]]))


def unpacked_grams(data: bytes) -> np.ndarray:
    grams = unpacked(data, "<u4", 4)
    grams[:2] = np.cumsum(grams[:2], axis=1, dtype=np.uint32)
    return grams


def runs_of_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """All rows in tables of about ``size`` bytes of ``text``; a longer text gets its own."""
    held, room = [], size
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = before = 0
        while start < len(ends):
            stop = min(int(np.searchsorted(ends, before + room)) + 1, len(ends))
            held.append(batch.slice(start, stop - start))
            room -= ends[stop - 1] - before
            start, before = stop, ends[stop - 1]
            if room <= 0:
                yield pa.Table.from_batches(held)
                held, room = [], size
    if held:
        yield pa.Table.from_batches(held)


def coded_block(block: int, rows: pa.Table, parts: int) -> pa.RecordBatch:
    """One row with the documents and their words as places in the block's list, and that list by part."""
    found: dict[bytes, int] = defaultdict(numbers().__next__)
    texts = [np.fromiter(map(found.__getitem__, words_of(t.as_py())), np.int32) for t in rows["text"]]
    lengths, words = np.array([len(t) for t in texts]), np.concatenate(texts)
    learned = words[np.repeat(rows["learn"].to_numpy(), lengths)]
    part = np.fromiter((crc32(w) % parts for w in found), np.int64, len(found))
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), "<i4")
    place[order] = np.arange(len(order))
    listed, n = np.array([*found], object)[order], np.bincount(learned, minlength=len(found))[order]

    documents = pa.BufferOutputStream()
    table = rows.select(["doc_id", "learn"]).append_column("n_tokens", pa.array(lengths, pa.int64()))
    with pa.ipc.new_stream(documents, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    held, starts = np.unique(part[order], return_index=True)
    bounds = list(zip(starts, np.append(starts[1:], len(order))))
    none = [None] * len(held)
    return pa.record_batch({
        "block": pa.array([block] * (1 + len(held)), pa.int64()), "part": pa.array([None, *held.tolist()], pa.int64()),
        "documents": pa.array([documents.getvalue().to_pybytes(), *none], pa.binary()),
        "learned": pa.array([len(learned), *none], pa.int64()),
        "words": pa.array([packed(place[words]), *(zstandard.compress(b" ".join(listed[a:b]), 1) for a, b in bounds)], pa.binary()),
        "n": pa.array([None, *(packed(n[a:b]) for a, b in bounds)], pa.binary())})


def numbered_words(lists: pa.Table, parts: int, frequent: float) -> pa.Table:
    """For each block's words in one part of the vocabulary their count in all blocks and their number.

    Frequent words have low numbers, which take less room. A row without a block tells how many words
    were learned, how many of them once, and the counts and numbers of those above ``frequent``.
    """
    sent = [zstandard.decompress(w.as_py()).split(b" ") for w in lists["words"]]
    words = pa.array(chain.from_iterable(sent), pa.binary()).dictionary_encode()
    place = words.indices.to_numpy()
    count = np.bincount(place, np.concatenate([unpacked(n.as_py(), "<i8", 1)[0] for n in lists["n"]])).astype(np.int64)
    told = np.stack([count, np.empty_like(count)])
    told[1, np.argsort(-count, kind="stable")] = np.arange(len(count)) * parts + lists["part"][0].as_py()
    said = [packed(x) for x in np.split(told[:, place], np.cumsum([len(s) for s in sent])[:-1], axis=1)]
    none = [None] * len(sent)
    return pa.table({
        "block": pa.array([*lists["block"].to_pylist(), None], pa.int64()),
        "part": pa.array([*lists["part"].to_pylist(), None], pa.int64()),
        "told": pa.array([*said, packed(told[:, count > frequent])], pa.binary()),
        "known": pa.array([*none, int((count > 0).sum())], pa.int64()),
        "once": pa.array([*none, int((count == 1).sum())], pa.int64())})


@dataclass
class Shards:
    """Where n-grams go. Those after a frequent word are spread over several shards."""

    number: int
    frequent: np.ndarray
    count: np.ndarray
    parts: np.ndarray

    @classmethod
    def planned(cls, number: int, frequent: list[np.ndarray], tokens: int) -> Shards:
        """``frequent`` lists counts and numbers of the words with over a quarter of a shard's share."""
        count, word = np.concatenate([np.zeros((2, 0), np.int64), *frequent], axis=1)
        order = np.argsort(word)
        # The last entry is above all words, so that a search always ends at one.
        count, word = np.append(count[order], 0), np.append(word[order], OTHER + 1)
        return cls(number, word.astype(np.uint64), count, np.minimum(number, 1 + 4 * number * count // max(1, tokens)))

    def place(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the frequent ones, and whether it is one."""
        at = np.searchsorted(self.frequent, word)
        return at, self.frequent[at] == word

    def of(self, grams: np.ndarray) -> np.ndarray:
        first, second = (grams[:2] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
        at, frequent = self.place(grams[0])
        return (first + second % np.where(frequent, self.parts[at], 1)) % self.number


class Block:
    """A block's documents, the place of each word in its list, and the distinct n-grams by shard.

    ``count`` and ``number`` are those of the listed words.
    """

    def __init__(self, coded: pa.Table, told: pa.Table, shards: Shards):
        self.documents = pa.ipc.open_stream(coded["documents"][0].as_py()).read_all()
        self.words = unpacked(coded["words"][0].as_py(), "<i4", 1)[0]
        lengths = self.documents["n_tokens"].to_numpy()
        self.starts = np.cumsum(lengths) - lengths
        self.count, number = np.concatenate(
            [unpacked(x.as_py(), "<i8", 2) for x in told.sort_by("part")["told"]], axis=1)

        number = np.where(self.count >= LEAST, number, OTHER).astype(np.uint64)
        word = number[self.words]
        before, after = np.roll(word, 1), np.roll(word, -1)
        # The last word of every text is its end, which also stands before the first.
        before[self.starts], after[self.starts - 1] = word[-1], OTHER
        word[before == OTHER] = OTHER
        after[word == OTHER] = OTHER
        grams, self.gram = distinct(np.stack([before, word, after]))
        shard = shards.of(grams)
        order = np.argsort(shard, kind="stable")
        self.grams, self.shard = grams[:, order], shard[order]
        moved = np.empty(len(order), np.int32)
        moved[order] = np.arange(len(order))
        self.gram = moved[self.gram]


def sent_grams(coded: pa.Table, told: pa.Table, shards: Shards) -> pa.Table:
    """For each shard a block's n-grams and how often the texts to learn from hold them."""
    b = Block(coded, told, shards)
    learn = np.repeat(b.documents["learn"].to_numpy(), b.documents["n_tokens"].to_numpy())
    grams = np.concatenate([b.grams, [np.bincount(b.gram[learn], minlength=len(b.shard))]]).astype("<u4")
    shard, starts = np.unique(b.shard, return_index=True)
    sent = [packed_grams(grams[:, start:end]) for start, end in zip(starts, np.append(starts[1:], len(b.shard)))]
    return pa.table({"shard": pa.array(shard, pa.int64()), "block": pa.array([coded["block"][0].as_py()] * len(sent), pa.int64()),
                     "grams": pa.array(sent, pa.binary())})


def answers(sent: pa.Table, shards: Shards) -> pa.Table:
    """What a shard's trie says of each block's n-grams, and the shares it takes of frequent words."""
    parts = [unpacked_grams(x.as_py()) for x in sent["grams"]]
    ends = np.cumsum([p.shape[1] for p in parts])
    rows = np.concatenate(parts, axis=1)
    grams, place = distinct(rows[:3].astype(np.uint64))
    count = np.bincount(place, rows[3]).astype(np.int64)
    _, word = np.unique(grams[0], return_inverse=True)
    at, frequent = shards.place(grams[0])
    first_count = np.where(frequent, shards.count[at], np.bincount(word, count)[word])
    trie, firsts, taken = build(grams, count, first_count, LEAST)
    found = Trie(np.frombuffer(trie, np.uint8)).weights(grams)[:, place]
    said = [packed(x) for x in np.split(found, ends[:-1], axis=1)]
    at, frequent = shards.place(firsts)
    at, taken = at[frequent], taken[frequent]
    return pa.table({**{c: pa.array(sent[c].to_pylist() + [None] * len(at), pa.int64()) for c in ("block", "shard")},
                     "said": pa.array(said + [None] * len(at), pa.binary()),
                     "frequent": pa.array([None] * len(said) + at.tolist(), pa.int64()),
                     "taken": pa.array([None] * len(said) + taken.tolist(), pa.float64())})


def context_log10(b: Block, said: np.ndarray, left: np.ndarray, shards: Shards, share: np.ndarray) -> np.ndarray:
    """Each text's log-probability from its words' contexts and own probabilities.

    ``left`` is the weight that the n-grams after each frequent word leave, over all shards.
    """
    pair_share, pair_free, share_after, free_after = restored(np.arange(1 << 16))[said]
    at, frequent = shards.place(b.grams[0])
    pair_free = np.where(frequent, left[at], pair_free)
    # An n-gram's third word is the next word of the text.
    longest_share, longest_free = np.roll(share_after[b.gram], 1), np.roll(free_after[b.gram], 1)
    longest_share[b.starts], longest_free[b.starts] = 0, 1
    shorter = pair_share[b.gram] + pair_free[b.gram] * share[b.words]
    return np.add.reduceat(np.log10(longest_share + longest_free * shorter), b.starts)


def log_probabilities(docs: DataFrame, learn: Column, block_bytes: int = 6_000_000) -> DataFrame:
    """Log-probabilities to base 10 of every text, learned from the rows where ``learn`` holds.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens that the
    learned texts hold), ``train_tokens``, ``base_score`` (word counts plus one) and ``score``.
    Null texts count as empty: they hold their end only. Repeated rows count and return each, and so do
    rows without ``doc_id``; a null ``learn`` means not to learn. Other columns than ``doc_id`` and
    ``text`` are ignored.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // block_bytes + 1

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, rows in enumerate(runs_of_rows(batches, block_bytes)):
            yield coded_block(first + i, rows, parts)

    def written(result: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        with spent_shuffles_removed(spark):
            result.write.parquet(path)
        return spark.read.parquet(path)

    coded = written(texts.mapInArrow(
        code, "block long, part long, documents binary, learned long, words binary, n binary"), "coded-texts")
    blocks = coded.where("part is null").select("block", "documents", "words")
    tokens = coded.agg(F.sum("learned")).first()[0] or 0
    vocabulary = written(coded.where("part is not null").select("block", "part", "words", "n").groupBy("part").applyInArrow(
        lambda lists: numbered_words(lists, parts, tokens / (4 * parts)),
        "block long, part long, told binary, known long, once long"), "word-counts")
    totals = CorpusTotals(tokens, *(x or 0 for x in vocabulary.agg(F.sum("known"), F.sum("once")).first()))
    frequent = vocabulary.where("block is null").select("told").toArrow()["told"]
    shards = Shards.planned(parts, [unpacked(x.as_py(), "<i8", 2) for x in frequent], tokens)

    words = vocabulary.where("block is not null").select("block", "part", "told")
    sent = blocks.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
        lambda coded, told: sent_grams(coded, told, shards), "shard long, block long, grams binary")
    answered = written(sent.groupBy("shard").applyInArrow(
        lambda sent: answers(sent, shards),
        "block long, shard long, said binary, frequent long, taken double"), "contexts")
    taken = answered.where("frequent is not null").groupBy("frequent").agg(F.sum("taken").alias("taken")).toArrow()
    left = np.ones(len(shards.frequent))
    left[taken["frequent"].to_numpy()] -= taken["taken"].to_numpy()
    left = np.clip(left, 1e-6, 1)

    def score(coded: pa.Table, replies: pa.Table) -> pa.Table:
        b = Block(coded, replies.filter(pc.is_valid(replies["told"])), shards)
        own = replies.filter(pc.is_valid(replies["said"])).sort_by("shard")["said"]
        said = np.concatenate([unpacked(x.as_py(), "<u2", 4) for x in own], axis=1)
        known, base, share = (b.count > 0).astype(int), totals.base_log10(b.count), totals.share(b.count)
        return pa.table({
            "doc_id": b.documents["doc_id"], "held_out": pc.invert(b.documents["learn"]),
            "n_tokens": b.documents["n_tokens"], "n_known": np.add.reduceat(known[b.words], b.starts),
            "train_tokens": pa.array([totals.tokens] * len(b.starts), pa.int64()),
            "base_score": np.add.reduceat(base[b.words], b.starts),
            "score": context_log10(b, said, left, shards, share)})

    columns = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, "
               "n_known long, train_tokens long, base_score double, score double")
    replies = words.unionByName(answered.where("said is not null").select("block", "shard", "said"),
                                allowMissingColumns=True)
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, columns)
