"""Packing documents into training sequences of several context sizes.

Whole windows are cut from long documents first. What remains of each document goes to the
smallest context tier that holds it. Each tier is packed into windows of its own size, largest
tier first; the gap behind a long piece is filled with pieces of the same or shorter tiers, whole
ones while any fits, then one that is cut to fit exactly. Each partition packs for itself, so no
text is shuffled, and only the last window of a partition can be left partly empty. Windows of one
size are dealt to step groups of equal token count, which run on from partition to partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.llm.word_tokens import loaded
from postsift.session import scratch_path

END_ID = (1).to_bytes(4, "little")
SCHEMA = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, window int, place long")
#: Bits of a sequence id below its partition, and of a step group below its window size.
PARTITION_BITS, GROUP_BITS = 33, 40


@dataclass
class Piece:
    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:4 * n], self.doc_tokens),
                Piece(self.doc_id, self.start + n, self.ids[4 * n:], self.doc_tokens))


@dataclass
class Packer:
    """Packs one partition's documents; ``first_id`` keeps sequence ids of partitions apart."""

    tiers: tuple[int, ...]
    first_id: int
    pools: dict[int, list[Piece]] = field(default_factory=dict)
    made: dict[int, int] = field(default_factory=dict)

    def __post_init__(self):
        self.tiers = tuple(sorted(self.tiers))
        self.pools = {t: [] for t in self.tiers}
        self.made = {t: 0 for t in self.tiers}

    def route(self, piece: Piece) -> None:
        if len(piece):
            self.pools[next(t for t in self.tiers if len(piece) <= t)].append(piece)

    def add(self, piece: Piece) -> Iterator[tuple]:
        longest = self.tiers[-1]
        while len(piece) > longest:
            window, piece = piece.cut(longest)
            yield from self._close(longest, [window])
        self.route(piece)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Fill windows, largest tier first; pieces that fill none wait for the next call."""
        for pool in self.pools.values():
            pool.sort(key=len, reverse=True)
        for tier in reversed(self.tiers):
            while self.pools[tier]:
                window = [self.pools[tier].pop()]
                gap = tier - len(window[0])
                while gap and (piece := self._filler(tier, gap)):
                    window.append(piece)
                    gap -= len(piece)
                if gap and tier != self.tiers[-1]:
                    # Too little is left for this tier: the pieces close the last long window.
                    self.pools[self.tiers[-1]].extend(window)
                    break
                if gap and not last:
                    self.pools[tier].extend(window)
                    return
                yield from self._close(tier, window)
        if last and self.pools[self.tiers[-1]]:
            yield from self.pack(last)

    def _filler(self, tier: int, gap: int) -> Piece | None:
        """A whole piece of the longest tier that fits, else the start of one that doesn't."""
        shorter = [t for t in reversed(self.tiers) if t <= tier and self.pools[t]]
        for t in shorter:
            if len(self.pools[t][-1]) <= gap:
                return self.pools[t].pop()
        if not shorter:
            return None
        start, rest = self.pools[shorter[-1]].pop().cut(gap)
        self.route(rest)
        return start

    def _close(self, tier: int, pieces: list[Piece]) -> Iterator[tuple]:
        sequence = self.first_id + sum(self.made.values())
        place, offset = self.made[tier], 0
        self.made[tier] += 1
        for p in pieces:
            yield (p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, sequence, offset,
                   tier, place)
            offset += len(p)


def pack_documents(docs: DataFrame, tokenizer_path: str, tiers: tuple[int, ...] = (256, 512, 1024, 2048),
                   step_tokens: int = 262_144) -> DataFrame:
    """One row for each piece of a document in a sequence; every token lies in exactly one piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document is its text's
    ids and then id 1, so null and empty texts hold one token. Repeated rows are packed each.
    ``window`` is the sequence's tier; ``step_group`` numbers groups of ``step_tokens`` tokens
    within a tier, of which only the last can hold fewer.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(c.split()[0] for c in SCHEMA.split(", "))]

    def pack(batches):
        tokens = loaded(tokenizer_path, keeps_blanks=False)
        packer = Packer(tiers, TaskContext.get().partitionId() << PARTITION_BITS)
        doc_id = pa.null()

        def rows(found):
            columns = list(zip(*found)) or [()] * len(names)
            types = [doc_id, *[pa.int64()] * 6, pa.int32(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for b in batches:
            doc_id, found = b["doc_id"].type, []
            for key, text in zip(b["doc_id"].to_pylist(), b["text"].to_pylist()):
                ids = tokens.ids(text) + END_ID
                found.extend(packer.add(Piece(key, 0, ids, len(ids) // 4)))
            found.extend(packer.pack(last=False))
            yield rows(found)
        if doc_id != pa.null():
            yield rows(packer.pack(last=True))

    path = scratch_path(docs.sparkSession, "sequences")
    docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, {SCHEMA}").write.parquet(path)
    packed = docs.sparkSession.read.parquet(path).withColumn("partition", F.shiftright("sequence_id", PARTITION_BITS))
    earlier = Window.partitionBy("window").orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    made = packed.groupBy("window", "partition").agg((F.max("place") + 1).alias("made")).select(
        "window", "partition", F.coalesce(F.sum("made").over(earlier), F.lit(0)).alias("before"))
    group = F.expr(f"shiftleft(bigint(window), {GROUP_BITS}) + (before + place) * window div {step_tokens}")
    return packed.join(F.broadcast(made), ["window", "partition"]).select(*names[:-1], group.alias("step_group"))
