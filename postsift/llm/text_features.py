"""Hashed byte n-gram counts of whole texts, and bounded samples of labelled documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Texts turned to vectors at once, which bounds a worker's memory.
ROWS_AT_ONCE = 512


def ngram_counts(data: bytes, n: int, dims: int) -> np.ndarray:
    """How often each hashed run of ``n`` bytes occurs; ``dims`` is a power of two."""
    if len(data) < n:
        return np.zeros(dims, np.float32)
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    grams = codes[:len(codes) - n + 1].copy()
    for i in range(1, n):
        grams <<= 8
        grams |= codes[i:len(codes) - n + 1 + i]
    grams *= np.uint32(2654435761)
    grams >>= np.uint32(32 - dims.bit_length() + 1)
    return np.bincount(grams, minlength=dims).astype(np.float32)


def learning_part(doc_id: Column, parts: int, held_out: int) -> Column:
    """Whether a document may be learned from: the checksum of its id leaves another remainder.

    A document without an id is held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts != held_out, F.lit(False))


def sampled(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """Up to ``per_label`` rows (``doc_id``, ``label``) of each label, the same ones every time.

    Rows are taken in the order of a hash of their id. Only those with small hashes, twice as many
    as wanted at the label's size, are ranked, so a frequent label's rows don't meet in one task.
    Labels are few: what is learned for each of them lies on the driver.
    """
    sizes = rows.groupBy(label).agg(F.count("*").alias("size"))
    place = F.xxhash64("doc_id")
    # The hash as a share of its range, from 0 to 1.
    near = place / F.lit(2.0 ** 64) + 0.5 <= F.lit(2.0 * per_label) / F.col("size")
    order = Window.partitionBy(label).orderBy(place, "doc_id")
    return (rows.select("doc_id", label).join(F.broadcast(sizes), label).where(near)
            .withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= per_label).select("doc_id", label))


def vectors_to_driver(labelled: DataFrame, label: str, vector: Callable[[str], np.ndarray]
                      ) -> tuple[np.ndarray, np.ndarray]:
    """Labels and vectors of a bounded sample (``text`` and ``label``), made on the executors."""
    def to_vectors(batches):
        for b in batches:
            rows = [vector(t or "").astype("<f4").tobytes() for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([b["label"], pa.array(rows, pa.binary())],
                                             ["label", "vector"])

    kind = labelled.schema[label].dataType.simpleString()
    found = (labelled.select(F.col(label).alias("label"), "text")
             .mapInArrow(to_vectors, f"label {kind}, vector binary").toArrow())
    flat = np.frombuffer(b"".join(found["vector"].to_pylist()), "<f4")
    labels = np.array(found["label"].to_pylist())
    return labels, flat.reshape(len(labels), -1) if len(labels) else np.zeros((0, 0), np.float32)


def in_blocks(texts: list, vector: Callable[[str], np.ndarray]):
    """Matrices of the texts' vectors, a bounded number of rows at a time."""
    for i in range(0, len(texts), ROWS_AT_ONCE):
        yield np.stack([vector(t or "") for t in texts[i:i + ROWS_AT_ONCE]])
