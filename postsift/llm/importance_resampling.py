"""Draw the documents that look most like a target collection, by hashed word runs.

Each text is scanned once (see ``substring_crc``) and kept as the buckets of its features. How much
more often the target uses a bucket than all documents do is the bucket's gain; a document weighs
as much as its features gain on average. Adding Gumbel noise, which depends only on the
document's id, to the weights and taking the highest draws without replacement in proportion to
importance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.llm.substring_crc import run_crcs
from postsift.session import scratch_path

#: Lower-cases A-Z and turns every ASCII character but digits and letters into a blank.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def features(rows: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and the features' buckets as unsigned 32-bit integers."""
    def scan(batches):
        for b in batches:
            n_words, found = [], []
            for text in b["text"].to_pylist():
                words = (text or "").encode().translate(WORD_BYTES).split()
                n_words.append(len(words))
                found.append((run_crcs(words, max_words) % np.uint32(buckets)).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(n_words, pa.int64()), pa.array(found, pa.binary())],
                                             ["doc_id", "n_words", "features"])

    return (rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(scan, "doc_id long, n_words long, features binary"))


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows lie in each bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for row in b["features"]:
                total += np.bincount(np.frombuffer(row.as_buffer(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "uses"])

    rows = found.select("features").mapInArrow(count, "bucket long, uses long").groupBy("bucket").agg(
        F.sum("uses").alias("uses")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[rows["bucket"].to_numpy()] = rows["uses"].to_numpy()
    return total


def gains(all_uses: np.ndarray, target_uses: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier the target uses each bucket, smoothed by one."""
    s, t, n = all_uses.astype(float), target_uses.astype(float), len(all_uses)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
             max_words: int = 2, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``.

    Draws ``percent`` of the documents of at least ``min_words`` words; ``rank`` is 1 for the
    highest score and null if not drawn. Reads ``doc_id`` (an integer) and ``text`` of ``docs`` and
    ``text`` of ``target``. Null texts have no features and weight 0. A row without ``doc_id`` has
    a weight, but no score, and is never drawn. Rows that repeat an id are weighed and drawn one
    by one. Equal scores rank by ``doc_id``.
    """
    spark = docs.sparkSession
    path, scored_path = scratch_path(spark, "features"), scratch_path(spark, "resampling")
    features(docs, max_words, buckets).write.parquet(path)
    found = spark.read.parquet(path)
    wanted = features(target.select(F.lit(0).alias("doc_id"), "text"), max_words, buckets)
    gain = gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets))

    def weigh(batches):
        for b in batches:
            rows = [np.frombuffer(row.as_buffer(), "<u4") for row in b["features"]]
            weights = [int(gain[r].sum()) // len(r) if len(r) else 0 for r in rows]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["n_words"], pa.array([len(r) for r in rows], pa.int64()), pa.array(weights, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0 ** 32
    (found.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
     .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))).write.parquet(scored_path))
    return ranked(spark.read.parquet(scored_path), percent, min_words)


def ranked(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Number the highest scores without sorting all rows in one task.

    Scores are whole numbers within some tens of thousands, whatever the number of documents, so
    their counts are few. They tell where each score's ranks begin and which scores can be drawn.
    """
    able = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    counts = scored.where(able).groupBy("score").count()
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    quota = F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100)
    starts = (counts.select("score", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("before"), quota.alias("quota"))
              .where("before < quota").checkpoint())
    least = starts.agg(F.min("score")).first()[0]
    drawable = able & (F.col("score") >= least) if least is not None else F.lit(False)
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = scored.where(drawable).join(starts, "score").select(
        *columns, "quota", place.alias("rank")).select(*columns, F.when(F.col("rank") <= F.col("quota"), F.col("rank")).alias("rank"))
    return drawn.unionByName(scored.where(~F.coalesce(drawable, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank")))
