"""How topics and posts spread: phrases, bursts, reach, likes over time, reposts, posts seen before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators.bursts import hashtag_bursts as bursts
from postsift.operators.phrases import match_phrases
from postsift.operators.posts import distinct_posts, values_after
from postsift.operators.reach import HOUR_S, daily_reach, hourly_authors
from postsift.operators.reposts import earliest_originals, repost_links
from postsift.session import scratch_path
from postsift.sources.tables import FEED_POSTS, feed_posts, read_table, stream_table
from postsift.streaming.common import drain
from postsift.streaming.seen import register, start_seen_posts


def track_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that mention a tracked phrase, one row per phrase and post."""
    posts = distinct_posts(feed_posts(spark, tables_dir), "created_at", "text")
    return match_phrases(posts, read_table(spark, tables_dir, "watch_phrases"), "post_id", "created_at")


def hashtag_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each hashtag flared up and died down, with ten minutes of silence between bursts."""
    return bursts(distinct_posts(feed_posts(spark, tables_dir), "created_at", "hashtags"))


def hashtag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day, how many authors used each hashtag in the last seven days, from stored sketches."""
    posts, path = feed_posts(spark, tables_dir), scratch_path(spark, "hourly-authors")
    hourly_authors(posts).write.parquet(path)
    last = posts.agg(F.max(F.unix_seconds("created_at"))).first()[0]
    return daily_reach(spark.read.parquet(path), (last or 0) // (24 * HOUR_S))


def likes_after_posting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likes that each post had one hour and one day after it was created."""
    return values_after(feed_posts(spark, tables_dir), "favorite_count", {"likes_1h": 3600, "likes_1d": 86_400})


def link_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repost with the earliest post of the day before that it repeats."""
    posts = distinct_posts(read_table(spark, tables_dir, "account_posts"), "created_at", "user_name", "text")
    return earliest_originals(repost_links(posts, posts))


def seen_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register of all posts after the feed has been read as a stream."""
    base = scratch_path(spark, "seen-posts")
    drain(start_seen_posts(stream_table(spark, tables_dir, FEED_POSTS), f"{base}/register", f"{base}/checkpoint"))
    return register(spark, f"{base}/register")


TRACK_PHRASES_SQL = r"""
WITH said AS (SELECT post_id, any_value(created_at) AS created_at,
    ' ' || array_to_string(regexp_extract_all(lower(any_value(text)), '[\p{L}\p{Nd}_]+'), ' ') || ' ' AS said FROM feed_posts GROUP BY post_id),
  words AS (SELECT post_id, created_at, said, unnest(list_distinct(string_split(trim(said), ' '))) AS word FROM said),
  wanted AS (SELECT phrase_id, regexp_extract_all(lower(phrase), '[\p{L}\p{Nd}_]+') AS words FROM watch_phrases WHERE phrase IS NOT NULL)
SELECT phrase_id, post_id, created_at FROM wanted JOIN words ON word = words[1]
WHERE len(words) > 0 AND contains(said, ' ' || array_to_string(words, ' ') || ' ')"""
HASHTAG_BURSTS_SQL = """
WITH posts AS (SELECT post_id, any_value(created_at) AS made, any_value(hashtags) AS hashtags FROM feed_posts GROUP BY post_id),
  uses AS (SELECT lower(tag) AS tag, made FROM (SELECT made, unnest(hashtags) AS tag FROM posts) WHERE tag IS NOT NULL),
  marked AS (SELECT tag, made, CASE WHEN made - lag(made) OVER (PARTITION BY tag ORDER BY made) <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS starts FROM uses),
  numbered AS (SELECT tag, made, sum(starts) OVER (PARTITION BY tag ORDER BY made ROWS UNBOUNDED PRECEDING) AS burst FROM marked)
SELECT tag, min(made) AS burst_start, max(made) AS burst_end, count(*) AS uses FROM numbered GROUP BY tag, burst"""
LIKES_AFTER_POSTING_SQL = """
SELECT post_id, min(created_at) AS created_at,
  arg_max(favorite_count, received_at) FILTER (received_at <= created_at + INTERVAL 1 HOUR) AS likes_1h,
  arg_max(favorite_count, received_at) FILTER (received_at <= created_at + INTERVAL 24 HOUR) AS likes_1d
FROM feed_posts GROUP BY post_id"""
LINK_REPOSTS_SQL = r"""
WITH posts AS (SELECT post_id, any_value(created_at) AS made, any_value(user_name) AS name, any_value(text) AS text FROM account_posts GROUP BY post_id),
  reposts AS (SELECT post_id, made, regexp_extract(text, '^RT @([A-Za-z0-9_]+): ', 1) AS name,
    regexp_replace(text, '^RT @[A-Za-z0-9_]+: ', '') AS body FROM posts WHERE regexp_matches(text, '^RT @[A-Za-z0-9_]+: '))
SELECT r.post_id AS repost_id, arg_min(p.post_id, (p.made, p.post_id)) AS original_id, epoch_us(r.made - min(p.made)) / 1e6 AS delay_s
FROM reposts r JOIN posts p ON r.name = p.name AND r.body = p.text AND p.made < r.made AND p.made >= r.made - INTERVAL 24 HOUR
WHERE r.body <> '' GROUP BY r.post_id, r.made"""
SEEN_POSTS_SQL = """
SELECT post_id, min(created_at) AS created_at, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
  count(DISTINCT received_at) AS deliveries
FROM feed_posts GROUP BY post_id"""
