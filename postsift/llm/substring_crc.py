"""CRC-32 of any run of words, from the running CRCs of the text before and after it.

CRCs are linear: the CRC of a text and what follows it is the CRC of the text, shifted by the
length of the rest, combined by exclusive or with the CRC of the rest. So one scan that stores the
CRC before and after each word gives the CRC of every run of words without reading it again.
"""

from __future__ import annotations

from itertools import accumulate
from zlib import crc32

import numpy as np

ALL_ONES = np.uint32(0xFFFFFFFF)
#: Runs of fewer bytes take one table look-up; longer ones take one more for each bit of the rest.
SHORT = 256


def _byte_steps() -> np.ndarray:
    """What one zero byte makes of each value of a register's lowest byte (polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


STEPS = _byte_steps()


def _shift_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Shifts by 0 to ``SHORT`` - 1 bytes, and by ``SHORT`` times each power of two, byte by byte."""
    tables = np.empty((SHORT + 1, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    for i in range(SHORT):
        tables[i + 1] = STEPS[tables[i] & 255] ^ (tables[i] >> 8)
    powers = [tables[SHORT]]
    while len(powers) < 32:
        powers.append(_apply(powers[-1], powers[-1]))
    return tables[:SHORT], powers


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24])


SHORT_SHIFTS, LONG_SHIFTS = _shift_tables()


def shifted(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Each CRC moved past ``length`` further bytes."""
    rest, short = length // SHORT, length % SHORT
    crc = (SHORT_SHIFTS[short, 0, crc & 255] ^ SHORT_SHIFTS[short, 1, crc >> 8 & 255]
           ^ SHORT_SHIFTS[short, 2, crc >> 16 & 255] ^ SHORT_SHIFTS[short, 3, crc >> 24])
    for bit in range(int(rest.max(initial=0)).bit_length()):
        on = np.flatnonzero(rest >> bit & 1)
        crc[on] = _apply(LONG_SHIFTS[bit], crc[on])
    return crc


def run_crcs(words: list[bytes], longest: int) -> np.ndarray:
    """CRC-32 of all runs of 1 to ``longest`` consecutive words, joined by one space.

    Runs of one word come first, then those of two, each in text order.
    """
    after = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0),
                        np.uint32, len(words) + 1)
    register = after[:-1] ^ ALL_ONES
    before = STEPS[(register ^ 32) & 255] ^ (register >> 8) ^ ALL_ONES
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1)
    starts = ends - lengths
    runs = [after[n:] ^ shifted(before[:len(words) - n + 1], ends[n - 1:] - starts[:len(words) - n + 1])
            for n in range(1, min(longest, len(words)) + 1)]
    return np.concatenate(runs) if runs else np.zeros(0, np.uint32)
