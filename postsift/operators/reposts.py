"""Reposts linked to the posts they repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.time import seconds_between

#: ``RT @name: body``, where the body goes on to the end of the text.
REPOST = r"(?s)\ART @([A-Za-z0-9_]+): (.+)\z"


def repost_links(reposts: DataFrame, originals: DataFrame, within: str = "24 hours") -> DataFrame:
    """Every repost with every post by the named account and of the same text up to ``within`` earlier.

    Both sides have ``post_id``, ``created_at``, ``user_name`` and ``text``, as tables or as streams.
    """
    said = reposts.select(
        F.col("post_id").alias("repost_id"), F.col("created_at").alias("reposted_at"),
        F.regexp_extract("text", REPOST, 1).alias("name"), F.regexp_extract("text", REPOST, 2).alias("body")).where("body != ''")
    posts = originals.select(F.col("post_id").alias("original_id"), "created_at", "user_name", "text")
    return said.join(posts, F.expr(
        f"name = user_name and body = text and created_at < reposted_at and created_at >= reposted_at - interval {within}")).select(
        "repost_id", "reposted_at", "original_id", "created_at")


def earliest_originals(links: DataFrame) -> DataFrame:
    """``(repost_id, original_id, delay_s)`` with the earliest of each repost's posts; ties to the smallest id."""
    first = F.min(F.struct("created_at", "original_id")).alias("first")
    return links.groupBy("repost_id", "reposted_at").agg(first).select(
        "repost_id", "first.original_id", seconds_between(F.col("reposted_at"), F.col("first.created_at")).alias("delay_s"))
