"""A compact trie of word n-grams with quantised smoothed probabilities, one flat block of bytes.

Each level holds its nodes' last words, ordered within each parent, and 16-bit codes of two
probabilities: the discounted share of its context that the n-gram takes, and the weight that it
leaves to shorter contexts when it is a context itself. Where a node's children begin is a monotone
sequence: its low bits are stored as they are and its high bits in unary, as Elias and Fano do. A
lookup searches for a word's successor among the children of its context only. All arrays are
views on one buffer.
"""

from __future__ import annotations

import json
import struct

import numpy as np

#: Words are numbers of 32 bits; this one stands for every word that is in no kept n-gram.
BITS, OTHER = 32, 0xFFFFFFFF
DISCOUNT = 0.75
#: Logarithms to base 10 are stored as steps of 1/4096 from 0 down to -16.
STEPS, DEEPEST = 4096, 65535


def quantised(probability: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-np.log10(np.maximum(probability, 1e-30)) * STEPS), 0, DEEPEST).astype("<u2")


def restored(code: np.ndarray) -> np.ndarray:
    return np.where(code == DEEPEST, 0.0, 10.0 ** (-code.astype(float) / STEPS))


def monotone_arrays(values: np.ndarray) -> dict[str, np.ndarray]:
    """Low bytes, unary high parts as 64-bit words, and the ones before each word."""
    high = (values >> 8) + np.arange(len(values))
    bits = np.zeros((int(high[-1]) // 64 + 1) * 64, np.uint8)
    bits[high] = 1
    words = np.packbits(bits, bitorder="little").view("<u8")
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
    return {"low": (values & 255).astype(np.uint8), "high": words, "before": before.astype("<u4")}


def monotone_at(part: dict[str, np.ndarray], i: np.ndarray) -> np.ndarray:
    """The i-th values: the place of the i-th one gives the high part."""
    word = np.searchsorted(part["before"], i, "right") - 1
    bits, rank = part["high"][word], i - part["before"][word] + 1
    place = word * 64 - i
    for width in (32, 16, 8, 4, 2, 1):
        ones = np.bitwise_count(bits & np.uint64((1 << width) - 1))
        above = rank > ones
        rank = rank - above * ones
        step = above * np.uint64(width)
        bits = bits >> step
        place = place + step.astype(np.int64)
    return (place << 8) | part["low"][i]


class Trie:
    def __init__(self, buffer: np.ndarray):
        size = struct.unpack("<Q", buffer[:8].tobytes())[0]
        self.levels: list[dict] = []
        for level in json.loads(buffer[8:8 + size].tobytes()):
            self.levels.append({name: buffer[at:at + n].view(kind) for name, (at, n, kind) in level.items()})

    @staticmethod
    def packed(levels: list[dict[str, np.ndarray]]) -> bytes:
        """The buffer of these arrays: a length, a table of contents, then the arrays."""
        def contents(start: int) -> list[dict]:
            found, at = [], start
            for level in levels:
                entry = {}
                for name, values in level.items():
                    entry[name] = (at, values.nbytes, values.dtype.str)
                    at += -(-values.nbytes // 8) * 8
                found.append(entry)
            return found

        room = len(json.dumps(contents(1 << 40))) // 8 * 8 + 8
        head = json.dumps(contents(8 + room)).encode().ljust(room)
        body = b"".join(v.tobytes() + b"\0" * (-v.nbytes % 8) for level in levels for v in level.values())
        return struct.pack("<Q", room) + head + body

    def child(self, depth: int, node: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The child with this word of each node of level ``depth`` (from 1), or -1; node -1 has none."""
        if depth >= len(self.levels) or not len(self.levels[depth]["last"]):
            return np.full(len(node), -1)
        held, alive = self.levels[depth]["last"], np.maximum(node, 0)
        low, end = monotone_at(self.levels[depth - 1], alive), monotone_at(self.levels[depth - 1], alive + 1)
        high = end
        while (low < high).any():
            middle = (low + high) // 2
            less = (low < high) & (held[np.minimum(middle, len(held) - 1)] < word)
            low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
        found = (node >= 0) & (low < end) & (held[np.minimum(low, len(held) - 1)] == word)
        return np.where(found, low, -1)

    def weights(self, grams: np.ndarray) -> np.ndarray:
        """Four codes for each n-gram, given as three rows of words.

        They are the share of the second word after the first and the weight left there, then the
        share of the third word after both and the weight left there.
        """
        found = np.zeros((4, grams.shape[1]), "<u2")
        found[::2] = DEEPEST
        firsts = self.levels[0]["last"]
        if not len(firsts):
            return found
        node = np.minimum(np.searchsorted(firsts, grams[0]), len(firsts) - 1)
        node = np.where(firsts[node] == grams[0], node, -1)
        for depth in (1, 2):
            known = node >= 0
            found[2 * depth - 1, known] = self.levels[depth - 1]["free"][node[known]]
            node = self.child(depth, node, grams[depth])
            known = node >= 0
            found[2 * depth - 2, known] = self.levels[depth]["share"][node[known]]
        return found


def distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of three rows of words in order, and where each column went."""
    pairs, pair = np.unique(grams[0] << BITS | grams[1], return_inverse=True)
    codes, place = np.unique(pair.astype(np.uint64) << BITS | grams[2], return_inverse=True)
    pairs = pairs[codes >> BITS]
    return np.stack([pairs >> BITS, pairs & OTHER, codes & OTHER]), place


def build(grams: np.ndarray, count: np.ndarray, first_count: np.ndarray,
          least: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """A trie's buffer from distinct ordered n-grams of three words and their counts.

    ``first_count`` is how often each n-gram's first word occurs in all. N-grams of two and three
    words are kept from a count of ``least``. Also returns the first words kept and what share of
    each the kept n-grams take; with the free weight it makes one.
    """
    def level(parent: np.ndarray, share: np.ndarray, size: int) -> tuple[dict, np.ndarray]:
        taken = np.bincount(parent, share, size)
        ends = np.cumsum(np.bincount(parent, minlength=size))
        return {"free": quantised(np.clip(1 - taken, 1e-6, 1)), **monotone_arrays(np.concatenate([[0], ends]))}, taken

    pair_at = np.flatnonzero(np.append(True, (grams[:2, 1:] != grams[:2, :-1]).any(axis=0)))
    pair_count = np.add.reduceat(count, pair_at)
    pair_kept = (pair_count >= least) & (grams[1, pair_at] != OTHER)
    pair_of = np.repeat(np.arange(len(pair_at)), np.diff(np.append(pair_at, grams.shape[1])))
    kept = (count >= least) & (grams[2] != OTHER) & pair_kept[pair_of]

    pairs = pair_at[pair_kept]
    firsts, first = np.unique(grams[0, pairs], return_inverse=True)
    pair_share = (pair_count[pair_kept] - DISCOUNT) / first_count[pairs]
    share = (count[kept] - DISCOUNT) / pair_count[pair_of[kept]]
    top, taken = level(first, pair_share, len(firsts))
    middle, _ = level((np.cumsum(pair_kept) - 1)[pair_of[kept]], share, len(pairs))
    return Trie.packed([
        {"last": firsts.astype("<u4"), **top},
        {"last": grams[1, pairs].astype("<u4"), "share": quantised(pair_share), **middle},
        {"last": grams[2, kept].astype("<u4"), "share": quantised(share)}]), firsts, taken
