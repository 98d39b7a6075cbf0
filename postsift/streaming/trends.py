"""Trending hashtags over a post stream.

``start_trend_batches`` mirrors a per-interval report: each micro-batch's
counts are sorted, stamped with one emit time and written to the batch's own
directory, which a retry of that batch replaces. ``start_windowed_counts``
is the event-time form: windows close after the allowed lateness and are
appended once. ``start_running_totals`` keeps updating counts as late posts
arrive and counts each post once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsift.operators.hashtags import explode_entity_hashtags
from postsift.operators.windows import TEN_SECONDS, sort_by_count, stamp_batch, windowed_tag_counts
from postsift.streaming.common import batch_dir, once_per_post


def trend_batch(posts: DataFrame, duration: str = TEN_SECONDS, now=None) -> DataFrame:
    """Sorted, stamped ``(window_start, window_end, tag, n, emitted_at)`` of a batch that holds each post once."""
    counts = windowed_tag_counts(posts, duration, with_end=True)
    return sort_by_count(stamp_batch(counts, now))


def start_trend_batches(posts: DataFrame, root: str, checkpoint: str, duration: str = TEN_SECONDS,
                        now=None, available_now: bool = True, fmt: str = "parquet"
                        ) -> StreamingQuery:
    """Write each micro-batch's sorted counts to ``root/batch_id=N``, replaced on retry.

    A post counts in the first batch that delivers it with its hashtags, and in no later one. Without
    ``now`` each batch carries the time at which it was counted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = trend_batch(batch, duration, now)
        if fmt == "text":
            from postsift.operators.windows import trend_line
            out = out.select(trend_line(F.col("tag"), F.col("n"), F.col("emitted_at")).alias("value"))
        out.write.mode("overwrite").format(fmt).save(batch_dir(root, batch_id))

    tagged = once_per_post(posts.where("hashtags is not null"))
    writer = tagged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_trend_batches(spark: SparkSession, root: str) -> DataFrame:
    """All batches written by ``start_trend_batches``, with their ``batch_id``."""
    return spark.read.parquet(root)


def total_trends(batches: DataFrame, now=None) -> DataFrame:
    """One row per window and tag: the sum over all batches, all with one emit time."""
    counts = batches.groupBy("window_start", "window_end", "tag").agg(F.sum("n").alias("n"))
    return stamp_batch(counts, now or dt.datetime.now(dt.UTC))


def start_windowed_counts(posts: DataFrame, path: str, checkpoint: str,
                          duration: str = TEN_SECONDS, lateness: str = "10 seconds",
                          available_now: bool = True) -> StreamingQuery:
    """Append ``(window_start, window_end, tag, n)`` once a window is past the watermark.

    Each post counts once (redeliveries are dropped). Posts behind the watermark are dropped; a post
    without hashtags does not advance it.
    """
    tagged = once_per_post(posts.where("exists(hashtags, t -> t is not null)").withWatermark("created_at", lateness))
    uses = explode_entity_hashtags(tagged, "created_at")
    counts = (uses.groupBy(F.window("created_at", duration).alias("w"), "tag")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "tag", "n"))
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_running_totals(posts: DataFrame, root: str, checkpoint: str,
                         duration: str = TEN_SECONDS,
                         available_now: bool = True) -> StreamingQuery:
    """Keep ``(window_start, tag, n)`` up to date as posts, late ones included, arrive.

    Each post counts once (redeliveries are dropped). Every batch writes
    the rows whose totals changed to ``root/batch_id=N``; the latest row of a
    key is its current total.
    """
    uses = explode_entity_hashtags(once_per_post(posts.where("hashtags is not null")), "created_at")
    totals = (uses.groupBy(F.window("created_at", duration).start.alias("window_start"), "tag")
              .agg(F.count(F.lit(1)).alias("n")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_dir(root, batch_id))

    writer = (totals.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_totals(updates: DataFrame) -> DataFrame:
    """The latest total per ``(window_start, tag)`` from the update batches (``batch_id`` kept
    as the partition column of the directories)."""
    return (updates.groupBy("window_start", "tag")
            .agg(F.max_by("n", "batch_id").alias("n")))
