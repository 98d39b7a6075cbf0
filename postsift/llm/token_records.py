"""Token ids on disk: length-delimited binary records with checksums, and an index of offsets.

A record is an unsigned 64-bit length, the masked checksum of those 8 bytes, the payload and the
masked checksum of the payload, all little-endian. The payload is the document's id (signed 64
bit), the width of a token id in bytes (one byte, its top bit set where there is no document id)
and the ids. Checksums are CRC-32, masked as ``rotate right by 15, then add 0xa282ead8`` so that a
checksum over checksums stays telling.
Beside each ``.records`` file lies an ``.index`` file: the offset of every record as an unsigned
64-bit integer, so that any record can be read without those before it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postsift.llm.word_tokens import loaded

LENGTH, CHECKSUM, HEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<qB")
NARROW_VOCABULARY = 1 << 16
#: Added to the width byte of a record whose document has no id.
NO_ID = 1 << 7
LEAST_ID = -(1 << 63)


def masked(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return CHECKSUM.pack((((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF)


def record(doc_id: int | None, width: int, ids: bytes) -> bytes:
    payload = (HEAD.pack(0, width | NO_ID) if doc_id is None else HEAD.pack(doc_id, width)) + ids
    length = LENGTH.pack(len(payload))
    return b"".join((length, masked(length), payload, masked(payload)))


def next_payload(stream) -> bytes | None:
    """The payload at the stream's position; None at its end; an error where a checksum is wrong."""
    length = stream.read(LENGTH.size)
    if not length:
        return None
    if stream.read(CHECKSUM.size) != masked(length):
        raise ValueError("damaged record length")
    payload = stream.read(*LENGTH.unpack(length))
    if stream.read(CHECKSUM.size) != masked(payload):
        raise ValueError("damaged record")
    return payload


def parsed(payload: bytes) -> tuple[int | None, np.ndarray]:
    """A payload's document id, if it has one, and its token ids."""
    doc_id, width = HEAD.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width & ~NO_ID}", offset=HEAD.size)
    return None if width & NO_ID else doc_id, ids


def opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def records(path: str) -> Iterator[tuple[int, np.ndarray]]:
    """All records of a file in order."""
    store, name = opened(path)
    with store.open_input_stream(f"{name}.records", buffer_size=1 << 20) as stream:
        while (payload := next_payload(stream)) is not None:
            yield parsed(payload)


def records_at(path: str, numbers: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """The records with these numbers (from 0) in the order asked for."""
    store, name = opened(path)
    with store.open_input_file(f"{name}.index") as index, store.open_input_file(f"{name}.records") as data:
        for number in numbers:
            index.seek(number * LENGTH.size)
            data.seek(*LENGTH.unpack(index.read(LENGTH.size)))
            yield parsed(next_payload(data))


def write_token_records(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2) -> DataFrame:
    """Write every document's ids and ``end_id``, in ascending ``doc_id``; return the files' list.

    ``folder`` must be one that driver and executors share. The list (``file_no``, ``path``
    without ending, ``n_records``, ``n_tokens``, ``start``: ids in the files before) is kept there
    as Parquet. It names the files of tasks that ended well only, so a task that runs twice does
    no harm. Ranges of ``doc_id`` are cut at its quantiles, so texts are read once and only their
    ids are shuffled. ``doc_id`` is an integer; rows without one come first; null texts count as
    empty; repeated rows give a record each; other columns are ignored.
    """
    spark = docs.sparkSession
    width = 2 if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= NARROW_VOCABULARY else 4
    end = end_id.to_bytes(width, "little")
    store, name = opened(folder)
    store.create_dir(name, recursive=True)
    texts, n_files = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), _tasks(spark)
    shares = [i / n_files for i in range(1, n_files)] or [1.0]
    ends = np.array(texts.agg(F.percentile_approx("doc_id", shares, 10 * n_files)).first()[0] or [], np.int64)

    def encode(batches):
        tokens = loaded(tokenizer_path, keeps_blanks=False, width=width)
        for b in batches:
            file_no = np.searchsorted(ends[:n_files - 1], b["doc_id"].fill_null(LEAST_ID).to_numpy())
            ids = [tokens.ids(text) + end for text in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(file_no, pa.int32()), b["doc_id"], pa.array(ids, pa.binary())],
                ["file_no", "doc_id", "ids"])

    def write(batches):
        path, offsets, at, n_tokens, file_no = f"{folder}/{uuid.uuid4().hex}", [], 0, 0, None
        store, name = opened(path)
        with store.open_output_stream(f"{name}.records", buffer_size=1 << 20) as data:
            for b in batches:
                for doc_id, ids in zip(b["doc_id"].to_pylist(), b["ids"].to_pylist()):
                    offsets.append(at)
                    at += data.write(record(doc_id, width, ids))
                    n_tokens += len(ids) // width
                file_no = b["file_no"][0].as_py() if len(b) else file_no
        with store.open_output_stream(f"{name}.index") as index:
            index.write(np.array(offsets, "<u8").tobytes())
        if offsets:
            yield pa.RecordBatch.from_pylist([dict(
                file_no=file_no, path=path, n_records=len(offsets), n_tokens=n_tokens)],
                pa.schema(dict(file_no=pa.int32(), path=pa.string(), n_records=pa.int64(), n_tokens=pa.int64())))

    files = (texts.mapInArrow(encode, "file_no int, doc_id long, ids binary")
             .repartitionById(n_files, "file_no").sortWithinPartitions("doc_id")
             .mapInArrow(write, "file_no int, path string, n_records long, n_tokens long"))
    files.write.parquet(f"{folder}/files")
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files").withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_records(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids`` from the files."""
    def read(batches):
        for b in batches:
            for path, start in zip(b["path"].to_pylist(), b["start"].to_pylist()):
                rows: list[tuple] = []
                for doc_id, ids in records(path):
                    rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                    start += len(ids)
                    if len(rows) == 1000:
                        yield batch(rows)
                        rows = []
                yield batch(rows)

    def batch(rows):
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()])],
            ["doc_id", "start", "n_tokens", "ids"])

    spread = files.select("path", "start").repartition(_tasks(files.sparkSession), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
