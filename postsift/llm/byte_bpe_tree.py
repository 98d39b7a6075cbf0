"""Byte-level BPE by tree reduction: halves are encoded apart and joined; decoding joins bytes.

Encoded spans form a monoid. To join two neighbours, a window around their seam is encoded anew
and grows on either side until it ends where a word meets a blank and both old encodings have a
token boundary there. The split pattern never matches across such a place, so the tokens outside
the window are final. Ranks come from a file of base64 tokens, merged by the tiktoken library.
"""

from __future__ import annotations

import base64
import os
import re
from array import array

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_END = re.compile(r"(?<=\S)[ \t\n\r]")


class TreeEncoder:
    def __init__(self, ranks_path: str, leaf_chars: int = 8192, window: int = 32):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding(os.path.basename(ranks_path), pat_str=SPLIT,
                                     mergeable_ranks=ranks, special_tokens={})
        self.n_bytes = {rank: len(token) for token, rank in ranks.items()}
        self.leaf_chars, self.window = leaf_chars, window

    def encode(self, text: str) -> array:
        return self._span(text, 0, len(text))

    def _span(self, text: str, start: int, end: int) -> array:
        if end - start <= self.leaf_chars:
            return array("I", self.bpe.encode_ordinary(text[start:end]))
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._span(text, start, middle),
                          self._span(text, middle, end))

    def _join(self, text: str, start: int, seam: int, end: int, left: array, right: array) -> array:
        reach = self.window
        while True:
            low, high = self._window(text, start, seam, end, reach)
            kept = self._tokens_over(reversed(left), text[low:seam])
            skipped = self._tokens_over(right, text[seam:high])
            if kept is not None and skipped is not None:
                inner = array("I", self.bpe.encode_ordinary(text[low:high]))
                return left[:len(left) - kept] + inner + right[skipped:]
            reach *= 2

    @staticmethod
    def _window(text: str, start: int, seam: int, end: int, reach: int) -> tuple[int, int]:
        """The nearest word ends at least ``reach`` characters away on both sides of the seam."""
        low = start
        while seam - reach > start:
            found = WORD_END.search(text, max(start + 1, seam - reach), seam)
            if found:
                low = found.start()
                break
            reach *= 2
        found = WORD_END.search(text, seam + reach, end) if seam + reach < end else None
        return low, found.start() if found else end

    def _tokens_over(self, tokens, part: str) -> int | None:
        """How many tokens make up exactly this part; None where a token crosses its edge."""
        rest, n = len(part.encode()), 0
        for token in tokens:
            if rest <= 0:
                break
            rest -= self.n_bytes[token]
            n += 1
        return n if rest == 0 else None

    def decode(self, ids: array) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.bpe.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


_LOADED: dict[str, TreeEncoder] = {}


def loaded(ranks_path: str) -> TreeEncoder:
    if ranks_path not in _LOADED:
        _LOADED[ranks_path] = TreeEncoder(ranks_path)
    return _LOADED[ranks_path]


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) for every row.

    Null and empty texts give no ids; repeated rows give a row each; only ``doc_id`` and ``text``
    are read. A text is one row, so its ids are too; texts are spread as the input is.
    """
    def encode(batches):
        tree = loaded(ranks_path)
        for b in batches:
            ids = [tree.encode(t) if t else array("I") for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(map(len, ids), pa.int64()),
                 pa.array([i.tobytes() for i in ids], pa.binary())], ["doc_id", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``, the bytes that the ids stand for."""
    def decode(batches):
        tree = loaded(ranks_path)
        for b in batches:
            texts = [tree.decode(array("I", ids)) for ids in b["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["n_tokens"], b["ids"], pa.array(texts, pa.binary())],
                ["doc_id", "n_tokens", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(
        decode, f"doc_id {kind}, n_tokens long, ids binary, decoded binary")
