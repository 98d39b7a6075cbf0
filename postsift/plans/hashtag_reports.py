"""Hashtag jobs over ``feed_posts``: explode, count, compare and window.

Every job first reduces deliveries to one row per post (a narrow shuffle on
``post_id`` that combines map-side), then explodes and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import hashtags as H
from postsift.operators import posts as P
from postsift.operators import windows as W
from postsift.sources.tables import feed_posts

# One row per post with its creation time and entity array.
POST_TAGS_SQL = "(SELECT post_id, any_value(created_at) AS created_at, any_value(hashtags) AS hashtags FROM feed_posts GROUP BY post_id)"
# One row per entity use: post, 1-based position, tag.
TAG_USES_SQL = f"""(SELECT post_id, created_at, pos, tag FROM (
    SELECT post_id, created_at, generate_subscripts(hashtags, 1) AS pos, unnest(hashtags) AS tag
    FROM {POST_TAGS_SQL}) WHERE tag IS NOT NULL)"""


def _post_tags(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return P.distinct_posts(feed_posts(spark, tables_dir), "created_at", "hashtags", *extra)


def explode_entity_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.explode_entity_hashtags(_post_tags(spark, tables_dir), "post_id", "created_at")


EXPLODE_ENTITY_HASHTAGS_SQL = f"SELECT post_id, created_at, pos, tag FROM {TAG_USES_SQL}"


def explode_text_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = P.distinct_posts(feed_posts(spark, tables_dir), "text")
    return H.explode_text_hashtags(posts, "post_id")


EXPLODE_TEXT_HASHTAGS_SQL = """
SELECT post_id, generate_subscripts(pieces, 1) AS pos, unnest(pieces) AS tag FROM (
  SELECT post_id, list_filter(flatten(list_transform(
           list_filter(regexp_split_to_array(text, '[ \\t\\n\\x0B\\f\\r]'), lambda t: starts_with(t, '#')),
           lambda t: string_split(t, ','))), lambda p: p <> '') AS pieces
  FROM (SELECT post_id, any_value(text) AS text FROM feed_posts GROUP BY post_id) WHERE text IS NOT NULL)"""


def lower_entity_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.lower_entity_hashtags(_post_tags(spark, tables_dir))


LOWER_ENTITY_HASHTAGS_SQL = f"""
SELECT post_id, list_transform(hashtags, lambda t: lower(t)) AS tags FROM {POST_TAGS_SQL}"""


def text_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.text_hashtags(P.distinct_posts(feed_posts(spark, tables_dir), "text"))


TEXT_HASHTAGS_SQL = """
SELECT post_id,
       list_transform(list_filter(string_split(text, ' '), lambda t: starts_with(t, '#')),
                      lambda t: lower(t)) AS text_tags
FROM (SELECT post_id, any_value(text) AS text FROM feed_posts GROUP BY post_id)"""


def count_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.hashtag_counts(_post_tags(spark, tables_dir))


COUNT_HASHTAGS_SQL = f"SELECT tag, count(*) AS n FROM {TAG_USES_SQL} GROUP BY tag"


def hourly_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.windowed_tag_counts(_post_tags(spark, tables_dir), W.ONE_HOUR)


HOURLY_HASHTAG_COUNTS_SQL = f"""
SELECT to_timestamp((epoch_us(created_at) // 3600000000) * 3600) AS window_start, tag, count(*) AS n
FROM {TAG_USES_SQL} GROUP BY ALL"""


def sort_by_count(spark: SparkSession, tables_dir: str, ascending: bool = True) -> DataFrame:
    return W.sort_by_count(hourly_hashtag_counts(spark, tables_dir), ascending)


SORT_BY_COUNT_SQL = HOURLY_HASHTAG_COUNTS_SQL


def trending_counts(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Sorted, stamped 10-second counts over all posts, as one batch."""
    counts = W.windowed_tag_counts(_post_tags(spark, tables_dir), W.TEN_SECONDS, with_end=True)
    return W.sort_by_count(W.stamp_batch(counts, now))


def stamp_batch(spark: SparkSession, tables_dir: str, now: str | None = "2024-04-01T00:00:00Z"
                ) -> DataFrame:
    counts = W.windowed_tag_counts(_post_tags(spark, tables_dir), W.TEN_SECONDS, with_end=True)
    return W.stamp_batch(counts, now)


TEN_SECOND_COUNTS_SQL = f"""
SELECT to_timestamp((epoch_us(created_at) // 10000000) * 10) AS window_start,
       to_timestamp((epoch_us(created_at) // 10000000) * 10 + 10) AS window_end, tag, count(*) AS n
FROM {TAG_USES_SQL} GROUP BY ALL"""
STAMP_BATCH_SQL = f"""
SELECT *, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS emitted_at FROM ({TEN_SECOND_COUNTS_SQL})"""


def format_trend_lines(spark: SparkSession, tables_dir: str, now: str = "2024-04-01T00:00:00Z"
                       ) -> DataFrame:
    return W.format_trend_lines(stamp_batch(spark, tables_dir, now))


FORMAT_TREND_LINES_SQL = f"""
SELECT window_start, tag, '((' || tag || ',' || CAST(n AS VARCHAR) || '),2024-04-01T00:00:00.000Z)' AS line
FROM ({TEN_SECOND_COUNTS_SQL})"""


def hashtag_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.case_variants(_post_tags(spark, tables_dir))


def daily_hashtag_counts_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.daily_counts_by_language(_post_tags(spark, tables_dir, "lang"))


def user_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.user_tag_counts(_post_tags(spark, tables_dir, "user_id"))


def place_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.place_tag_counts(_post_tags(spark, tables_dir, "place_name"))


def entity_vs_text_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.entity_vs_text(_post_tags(spark, tables_dir, "text"))


def late_arrivals_per_window(spark: SparkSession, tables_dir: str, lateness_seconds: float = 10.0
                             ) -> DataFrame:
    return W.late_arrivals(feed_posts(spark, tables_dir), lateness_seconds)


def repost_share_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = P.distinct_posts(feed_posts(spark, tables_dir), "created_at", "is_retweeted", "text")
    return W.repost_share(posts)


HASHTAG_CASE_VARIANTS_SQL = f"""
SELECT lower(tag) AS tag, list_sort(list_distinct(list(tag))) AS variants, count(*) AS uses
FROM {TAG_USES_SQL} GROUP BY lower(tag)"""
_FOLDED_USES_SQL = """(SELECT post_id, created_at, lang, user_id, lower(tag) AS tag FROM (
    SELECT post_id, created_at, lang, user_id, unnest(hashtags) AS tag FROM (
      SELECT post_id, any_value(created_at) AS created_at, any_value(lang) AS lang, any_value(user_id) AS user_id, any_value(hashtags) AS hashtags FROM feed_posts GROUP BY post_id))
  WHERE tag IS NOT NULL)"""
DAILY_HASHTAG_COUNTS_BY_LANGUAGE_SQL = f"""
SELECT CAST(to_timestamp(epoch_us(created_at) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       lang, tag, count(*) AS uses, count(DISTINCT post_id) AS posts
FROM {_FOLDED_USES_SQL} GROUP BY ALL"""
USER_HASHTAG_COUNTS_SQL = f"""
SELECT user_id, tag, count(DISTINCT post_id) AS posts, count(*) AS uses
FROM {_FOLDED_USES_SQL} GROUP BY ALL"""
PLACE_HASHTAG_COUNTS_SQL = """
SELECT place_name, tag, count(*) AS n FROM (
  SELECT place_name, unnest(hashtags) AS tag
  FROM (SELECT post_id, any_value(place_name) AS place_name, any_value(hashtags) AS hashtags
        FROM feed_posts GROUP BY post_id) WHERE place_name IS NOT NULL)
WHERE tag IS NOT NULL GROUP BY ALL"""
LATE_ARRIVALS_PER_WINDOW_SQL = """
SELECT to_timestamp((epoch_us(created_at) // 3600000000) * 3600) AS window_start, count(*) AS posts,
       count(*) FILTER (WHERE delay > 10) AS late, max(delay) AS max_delay_s
FROM (SELECT post_id, min(created_at) AS created_at,
             (epoch_us(min(received_at)) - epoch_us(min(created_at))) / 1000000.0 AS delay
      FROM feed_posts GROUP BY post_id)
GROUP BY ALL"""
REPOST_SHARE_PER_WINDOW_SQL = """
SELECT to_timestamp((epoch_us(created_at) // 3600000000) * 3600) AS window_start, count(*) AS posts,
       count(*) FILTER (WHERE is_retweeted) AS flagged,
       count(*) FILTER (WHERE starts_with(text, 'RT @')) AS marked
FROM (SELECT post_id, any_value(created_at) AS created_at, any_value(is_retweeted) AS is_retweeted, any_value(text) AS text FROM feed_posts GROUP BY post_id) GROUP BY ALL"""
ENTITY_VS_TEXT_HASHTAGS_SQL = """
SELECT post_id, only_entity, only_text FROM (
  SELECT post_id, list_sort(list_filter(e, lambda x: NOT list_contains(h, x))) AS only_entity,
         list_sort(list_filter(h, lambda x: NOT list_contains(e, x))) AS only_text
  FROM (
    SELECT post_id,
           list_distinct(list_transform(coalesce(hashtags, []), lambda t: lower(t))) AS e,
           list_distinct(list_transform(list_filter(coalesce(list_filter(flatten(list_transform(
               list_filter(regexp_split_to_array(text, '[ \\t\\n\\x0B\\f\\r]'), lambda t: starts_with(t, '#')),
               lambda t: string_split(t, ','))), lambda p: p <> ''), []), lambda p: starts_with(p, '#')),
             lambda p: lower(substr(p, 2)))) AS h
    FROM (SELECT post_id, any_value(hashtags) AS hashtags, any_value(text) AS text FROM feed_posts GROUP BY post_id)))
WHERE len(only_entity) > 0 OR len(only_text) > 0"""


def rising_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's hashtags, those first that exceed their average of the day before by most."""
    return H.rising_tags(_post_tags(spark, tables_dir))


RISING_HASHTAGS_SQL = f"""
WITH c AS (SELECT epoch_us(created_at) // 3600000000 AS hour, lower(tag) AS tag,
                  count(DISTINCT post_id) AS n FROM {TAG_USES_SQL} GROUP BY ALL),
b AS (SELECT *, CAST(coalesce(sum(n) OVER (PARTITION BY tag ORDER BY hour
        RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS before FROM c)
SELECT to_timestamp(hour * 3600) AS window_start, tag, n, before, n - before / 24 AS rise,
       CAST(row_number() OVER (PARTITION BY hour ORDER BY 24 * n - before DESC, tag) AS INTEGER) AS rank
FROM b"""
