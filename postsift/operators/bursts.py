"""Bursts of hashtag use, separated by silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hashtag_bursts(posts: DataFrame, silence_s: int = 600) -> DataFrame:
    """``(tag, burst_start, burst_end, uses)``: runs of posts at most ``silence_s`` seconds apart.

    ``posts`` holds one row per post with ``created_at`` and ``hashtags``; tags are lowercased. Posts in
    one span of that length always belong together, so they are merged before the shuffle, and a
    tag's spans grow with the time covered and not with its uses.
    """
    micros, span = F.unix_micros("created_at"), silence_s * 1_000_000
    uses = posts.select("created_at", F.explode("hashtags").alias("tag")).where("tag is not null")
    spans = (uses.groupBy(F.lower("tag").alias("tag"), F.floor(micros / span).alias("span"))
             .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count("*").alias("uses")))
    order = Window.partitionBy("tag").orderBy("span")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    numbered = spans.withColumn("starts", F.coalesce((pause > span).cast("int"), F.lit(1))).withColumn("burst", F.sum("starts").over(order))
    return numbered.groupBy("tag", "burst").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("uses").alias("uses")).drop("burst")
