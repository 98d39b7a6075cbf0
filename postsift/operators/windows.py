"""Event-time windows, windowed hashtag counts and their presentation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.time import seconds_between
from postsift.operators.hashtags import count_tags, explode_entity_hashtags

TEN_SECONDS = "10 seconds"
ONE_HOUR = "1 hour"


def tumble(posts: DataFrame, duration: str = TEN_SECONDS, ts: str = "created_at") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the half-open, epoch-aligned window of ``ts``."""
    w = F.window(ts, duration)
    return posts.withColumn("window_start", w.start).withColumn("window_end", w.end)


def windowed_tag_counts(posts: DataFrame, duration: str = TEN_SECONDS, with_end: bool = False
                        ) -> DataFrame:
    """``(window_start[, window_end], tag, n)``: entity uses per event-time window.

    Works on a stream as well: with a watermark on ``created_at`` the window state
    is bounded.
    """
    uses = explode_entity_hashtags(posts, "created_at")
    counted = count_tags(uses.withColumn("window", F.window("created_at", duration)), "window")
    ends = [F.col("window.end").alias("window_end")] if with_end else []
    return counted.select(F.col("window.start").alias("window_start"), *ends, "tag", "n")


def sort_by_count(counts: DataFrame, ascending: bool = True) -> DataFrame:
    """Order by window, then count (ascending puts the most used tag last), then tag."""
    n = F.col("n").asc() if ascending else F.col("n").desc()
    return counts.orderBy(F.col("window_start").asc(), n, F.col("tag").asc())


def stamp_batch(df: DataFrame, now: str | dt.datetime | None = None) -> DataFrame:
    """Add ``emitted_at``: the given time, or one current time read once for the whole result."""
    if now is None:
        stamp = F.current_timestamp()
    else:
        from postsift.operators.posts import parse_instant
        stamp = F.lit(parse_instant(now))
    return df.withColumn("emitted_at", stamp)


def utc_iso_millis(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, whatever the session time zone."""
    as_utc = F.to_utc_timestamp(ts, F.current_timezone())
    return F.date_format(as_utc, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def trend_line(tag: Column, n: Column, emitted_at: Column) -> Column:
    """The text form ``((tag,count),time)`` of one count."""
    return F.concat(F.lit("(("), tag, F.lit(","), n.cast("string"), F.lit("),"),
                    utc_iso_millis(emitted_at), F.lit(")"))


def format_trend_lines(stamped: DataFrame) -> DataFrame:
    """``(window_start, tag, line)`` for stamped counts."""
    return stamped.select("window_start", "tag",
                          trend_line(F.col("tag"), F.col("n"), F.col("emitted_at")).alias("line"))


def late_arrivals(feed: DataFrame, lateness_seconds: float = 10.0, duration: str = ONE_HOUR
                  ) -> DataFrame:
    """Per event-time window: posts, posts that first arrived later than ``lateness``, worst delay.

    The delay of a post is its earliest arrival minus its creation time.
    """
    first = feed.groupBy("post_id").agg(F.min("created_at").alias("created_at"),
                                        F.min("received_at").alias("received_at"))
    delayed = first.select(F.window("created_at", duration).start.alias("window_start"),
                           seconds_between(F.col("received_at"), F.col("created_at")).alias("delay"))
    return delayed.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("delay") > F.lit(float(lateness_seconds)), 1)).alias("late"),
        F.max("delay").alias("max_delay_s"))


def repost_share(posts: DataFrame, duration: str = ONE_HOUR) -> DataFrame:
    """Per window: posts, posts flagged as reposts, posts whose text starts with ``RT @``."""
    marked = F.coalesce(F.col("text").startswith("RT @"), F.lit(False))
    return (posts.select(F.window("created_at", duration).start.alias("window_start"),
                         "is_retweeted", marked.alias("marked"))
            .groupBy("window_start").agg(
                F.count(F.lit(1)).alias("posts"),
                F.count(F.when(F.col("is_retweeted"), 1)).alias("flagged"),
                F.count(F.when(F.col("marked"), 1)).alias("marked")))
