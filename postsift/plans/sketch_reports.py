"""Approximate hashtag reports over ``feed_posts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import posts as P
from postsift.operators import sketches as K
from postsift.sources.tables import feed_posts


def approx_top_hashtags_per_hour(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    posts = P.distinct_posts(feed_posts(spark, tables_dir), "created_at", "hashtags")
    return K.top_tags_per_window(posts, k)


def approx_distinct_posters_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.distinct_posters_per_tag(feed_posts(spark, tables_dir).select("user_id", "hashtags"))


def approx_favorite_quantiles_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_post = feed_posts(spark, tables_dir).groupBy("post_id").agg(
        F.max_by("favorite_count", "received_at").alias("favorite_count"),
        F.first("hashtags", ignorenulls=True).alias("hashtags"))
    return K.favorite_quantiles_per_tag(per_post)
