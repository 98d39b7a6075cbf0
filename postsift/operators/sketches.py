"""Approximate hashtag statistics with bounded error.

Distinct authors use HyperLogLog++ (``approx_count_distinct``) and like-count
quantiles use Spark's Greenwald-Khanna ``percentile_approx``; both merge
partial sketches map-side, so a hot tag never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.operators.hashtags import explode_entity_hashtags, folded_tag_uses
from postsift.operators.windows import ONE_HOUR, windowed_tag_counts


def distinct_posters_per_tag(feed: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """``(tag, posters_estimate)`` per lowercased tag.

    Redeliveries repeat a post's author and tags, so they cannot change a
    distinct count; no deduplication of posts is needed. A relative standard
    error of 1% keeps estimates within 5% of the truth with high confidence.
    """
    uses = feed.select("user_id", F.explode(folded_tag_uses("hashtags")).alias("u"))
    return (uses.groupBy(F.col("u.tag").alias("tag"))
            .agg(F.approx_count_distinct("user_id", relative_error).cast("double")
                 .alias("posters_estimate")))


def favorite_quantiles_per_tag(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(tag, posts, p50, p90)`` of like counts per lowercased tag.

    ``latest`` holds one row per post with its latest ``favorite_count``. The
    rank error of ``percentile_approx`` is at most ``posts / accuracy``.
    """
    rows = latest.select("favorite_count", F.explode(folded_tag_uses("hashtags")).alias("u"))
    return (rows.groupBy(F.col("u.tag").alias("tag"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.percentile_approx("favorite_count", [0.5, 0.9], accuracy).alias("q"))
            .select("tag", "posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def top_tags_per_window(posts: DataFrame, k: int = 10, duration: str = ONE_HOUR) -> DataFrame:
    """``(window_start, tag, n_estimate)``: the ``k`` most used tags of each window.

    Counts per (window, tag) are exact, so the error bound holds trivially; the
    aggregate combines map-side and the ranking sorts only the per-window
    counts, whose number is bounded by the tag vocabulary, never by the posts.
    """
    counts = windowed_tag_counts(posts, duration)
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.col("n").desc(),
                                                                           F.col("tag").asc()))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("window_start", "tag", F.col("n").alias("n_estimate")))


def exact_tag_counts(posts: DataFrame) -> DataFrame:
    """Exact ``(tag, n)`` per case-sensitive tag, for checking the estimates."""
    return explode_entity_hashtags(posts).groupBy("tag").count()
