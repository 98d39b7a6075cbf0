"""Token counts of whole documents, long ones counted in overlapping chunks.

A document of more than ``chunk_chars`` characters is cut into chunks that reach over into the
next one. Neighbours are encoded apart, on any executors, and meet at the first place behind the
cut where a word ends and a blank begins: no token crosses such a place (see ``word_tokens``), so
both encodings agree from there on. Where the overlap holds no such place it is widened until it
does or the text ends. Each chunk then counts the tokens between its two meeting places.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.llm.word_tokens import SEPARATORS, loaded

MEETING_PLACE = re.compile(r"(?<=\S)[ \t\n\r]")


def overlap_after(text: str, cut: int, overlap: int) -> int:
    """How far behind ``cut`` two chunks must both reach to share a meeting place."""
    while cut + overlap < len(text) and not MEETING_PLACE.search(text, cut + 1, cut + overlap):
        overlap *= 2
    return min(overlap, len(text) - cut)


def chunks_of(text: str, chunk_chars: int, overlap: int) -> Iterator[tuple[str, bool, int]]:
    """Chunks as (text, whether it begins the document, where its own part ends or -1).

    A text with separators on which the tokenizer and Python disagree stays in one chunk.
    """
    start, first, whole = 0, True, SEPARATORS.search(text) is not None
    while True:
        cut = start + chunk_chars
        if cut >= len(text) or whole:
            yield text[start:], first, -1
            return
        reach = overlap_after(text, cut, overlap)
        if cut + reach >= len(text):
            yield text[start:], first, -1
            return
        yield text[start:cut + reach], first, chunk_chars
        start, first = cut, False


def count_chunk(tokens, text: str, first: bool, own_end: int) -> int:
    """Tokens from the meeting place behind the chunk's start to the one behind its own end."""
    words, counts = tokens.parts(text)
    starts = list(accumulate(map(len, words), initial=0))
    before = list(accumulate(counts, initial=0))

    def up_to(char: int) -> int:
        return before[_index(starts, MEETING_PLACE.search(text, char + 1).start())]

    return (before[-1] if own_end < 0 else up_to(own_end)) - (0 if first else up_to(0))


def _index(starts: list[int], place: int) -> int:
    at = bisect_left(starts, place)
    if starts[at] != place:
        raise ValueError("neighbouring chunks do not agree on a token boundary")
    return at


def token_counts(docs: DataFrame, tokenizer_path: str, chunk_chars: int = 16_384,
                 overlap: int = 128) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` for every row of ``docs`` (``doc_id``, ``text``).

    The tokenizer is a byte-level one in the tokenizers library's format. A null text counts as
    empty; repeated rows give a row each; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    is_long = F.length("text") > chunk_chars
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count_whole(batches):
        tokens = loaded(tokenizer_path, keeps_blanks=True, count_only=True)
        for b in batches:
            counts = pa.array([tokens.count(t) for t in b["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["n_bytes"], counts],
                                             ["doc_id", "n_bytes", "n_tokens"])

    def cut(batches):
        for b in batches:
            for i, text in enumerate(b["text"].to_pylist()):
                parts, first, own_end = zip(*chunks_of(text, chunk_chars, overlap))
                same = pa.array([i] * len(parts))
                yield pa.RecordBatch.from_arrays(
                    [*(b[c].take(same) for c in ("doc_id", "n_bytes", "text_hash")),
                     pa.array(range(len(parts)), pa.int32()), pa.array(parts), pa.array(first),
                     pa.array(own_end, pa.int32())],
                    ["doc_id", "n_bytes", "text_hash", "chunk", "part", "first", "own_end"])

    def count_parts(batches):
        tokens = loaded(tokenizer_path, keeps_blanks=True, count_only=True)
        for b in batches:
            parts = zip(*(b[c].to_pylist() for c in ("part", "first", "own_end")))
            counts = pa.array([count_chunk(tokens, *x) for x in parts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["n_bytes"], b["text_hash"], b["first"], counts],
                ["doc_id", "n_bytes", "text_hash", "first", "n_tokens"])

    keys = f"doc_id {id_type}, n_bytes long"
    short = texts.where(~is_long).mapInArrow(count_whole, f"{keys}, n_tokens long")
    chunks = (texts.where(is_long).withColumn("text_hash", F.xxhash64("text"))
              .mapInArrow(cut, f"{keys}, text_hash long, chunk int, part string, first boolean, "
                               "own_end int")
              .repartition("doc_id", "chunk")
              .mapInArrow(count_parts, f"{keys}, text_hash long, first boolean, n_tokens long"))
    # Rows that repeat a document share a group: each copy has one first chunk.
    summed = (chunks.groupBy("doc_id", "n_bytes", "text_hash")
              .agg(F.sum("n_tokens").alias("n"), F.count_if("first").alias("copies"))
              .select("doc_id", "n_bytes", F.expr("n div copies").alias("n_tokens"),
                      F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
              .drop("copy"))
    return short.unionByName(summed)
