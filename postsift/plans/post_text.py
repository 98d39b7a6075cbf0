"""Per-post projections, filters and text transforms over ``feed_posts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions import text as T
from postsift.operators import posts as P
from postsift.operators.windows import tumble
from postsift.sources.tables import feed_posts

# Deliveries of a post share its text, so one row per post_id is unambiguous.
DISTINCT_TEXTS_SQL = "(SELECT post_id, any_value(text) AS text FROM feed_posts GROUP BY post_id)"


def filter_language(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Deliveries whose supplied language code equals ``lang`` exactly."""
    return P.filter_language(feed_posts(spark, tables_dir), lang).select(
        "post_id", "received_at", "lang", "text")


FILTER_LANGUAGE_SQL = "SELECT post_id, received_at, lang, text FROM feed_posts WHERE lang = 'en'"


def select_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.select_text(feed_posts(spark, tables_dir))


SELECT_TEXT_SQL = "SELECT post_id, created_at, text FROM feed_posts"


def select_attributes(spark: SparkSession, tables_dir: str, wide: bool = True) -> DataFrame:
    return P.select_attributes(feed_posts(spark, tables_dir), wide=wide)


SELECT_ATTRIBUTES_SQL = """
SELECT post_id, text, created_at, latitude, longitude, is_retweeted, user_id, favorite_count,
       place_name, hashtags
FROM feed_posts"""


def time_box(spark: SparkSession, tables_dir: str, start: str = "2024-03-10T00:00:00Z",
             amount: int = 10, unit: str = "m") -> DataFrame:
    sliced = P.time_box(feed_posts(spark, tables_dir), start, amount, unit)
    return sliced.select("post_id", "created_at", "received_at", "text")


TIME_BOX_SQL = """
SELECT post_id, created_at, received_at, text FROM feed_posts
WHERE created_at >= TIMESTAMPTZ '2024-03-10 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2024-03-10 00:10:00+00'"""


def dedupe_redelivered_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.drop_repeated_deliveries(feed_posts(spark, tables_dir))


DEDUPE_REDELIVERED_POSTS_SQL = "SELECT DISTINCT * FROM feed_posts"


def geo_tagged_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = P.distinct_posts(feed_posts(spark, tables_dir), "created_at", "user_id", "latitude",
                             "longitude", "place_name")
    return P.geo_tagged(posts)


GEO_TAGGED_POSTS_SQL = """
SELECT * FROM (
  SELECT post_id, any_value(created_at) AS created_at, any_value(user_id) AS user_id,
         any_value(latitude) AS latitude, any_value(longitude) AS longitude,
         any_value(place_name) AS place_name
  FROM feed_posts GROUP BY post_id)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""


def tumble_windows(spark: SparkSession, tables_dir: str, duration: str = "10 seconds"
                   ) -> DataFrame:
    posts = P.distinct_posts(feed_posts(spark, tables_dir), "created_at")
    return tumble(posts, duration)


TUMBLE_WINDOWS_SQL = """
SELECT post_id, created_at,
       to_timestamp((epoch_us(created_at) // 10000000) * 10) AS window_start,
       to_timestamp((epoch_us(created_at) // 10000000) * 10 + 10) AS window_end
FROM (SELECT post_id, any_value(created_at) AS created_at FROM feed_posts GROUP BY post_id)"""


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.distinct_posts(feed_posts(spark, tables_dir), "text")


def _rewrite(spark: SparkSession, tables_dir: str, expr, name: str = "text") -> DataFrame:
    return _texts(spark, tables_dir).select("post_id", expr(F.col("text")).alias(name))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round brackets removed, lowercased."""
    return _rewrite(spark, tables_dir, T.normalize_text)


def normalize_text_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``normalize_text``, and white space after commas removed."""
    return _rewrite(spark, tables_dir, lambda c: T.normalize_text(c, csv=True))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rewrite(spark, tables_dir, T.tokenize, "tokens")


def first_field(spark: SparkSession, tables_dir: str, sep: str = "|") -> DataFrame:
    return _rewrite(spark, tables_dir, lambda c: T.first_field(c, sep))


def repost_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rewrite(spark, tables_dir, T.repost_body)


def repost_body_keep_originals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rewrite(spark, tables_dir, lambda c: T.repost_body(c, keep_originals=True))


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rewrite(spark, tables_dir, T.strip_urls)


def strip_urls_keep_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rewrite(spark, tables_dir, lambda c: T.strip_urls(c, keep_tail=True))


def hashtag_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rewrite(spark, tables_dir, T.hashtag_candidates)


def strip_dots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rewrite(spark, tables_dir, T.strip_dots)


def strip_dots_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rewrite(spark, tables_dir, lambda c: T.strip_dots(c, all_dots=True))


# DuckDB's regex engine differs from Java's on '.', '\s' and '$', so the classes are spelled out.
_BLANK_EDGES = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
NORMALIZE_TEXT_SQL = f"SELECT post_id, lower(translate(text, '()', '')) AS text FROM {DISTINCT_TEXTS_SQL}"
NORMALIZE_TEXT_CSV_SQL = f"""
SELECT post_id, regexp_replace(lower(translate(text, '()', '')), ',[ \\t\\n\\x0B\\f\\r]+', ',', 'g') AS text
FROM {DISTINCT_TEXTS_SQL}"""
FIRST_FIELD_SQL = f"""
SELECT post_id, split_part(replace(text, '|', '    '), '    ', 1) AS text FROM {DISTINCT_TEXTS_SQL}"""
STRIP_DOTS_SQL = f"SELECT post_id, replace(text, '\\.*', '') AS text FROM {DISTINCT_TEXTS_SQL}"
STRIP_DOTS_ALL_SQL = f"SELECT post_id, replace(text, '.', '') AS text FROM {DISTINCT_TEXTS_SQL}"
REPOST_BODY_KEEP_ORIGINALS_SQL = f"""
SELECT post_id, regexp_replace(text, '^RT @[A-Za-z0-9_]+:[ \\t\\n\\x0B\\f\\r]', '') AS text
FROM {DISTINCT_TEXTS_SQL}"""
REPOST_BODY_SQL = f"""
SELECT post_id,
       regexp_extract(text, '[A-Za-z0-9_]{{2}}[ \\t\\n\\x0B\\f\\r]@[^\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]+:[ \\t\\n\\x0B\\f\\r]([^\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]+)', 1) AS text
FROM {DISTINCT_TEXTS_SQL}"""
STRIP_URLS_SQL = f"""
SELECT post_id,
       regexp_replace(regexp_replace(text, 'http[^\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]*', '', 'g'), {_BLANK_EDGES}, '', 'g') AS text
FROM {DISTINCT_TEXTS_SQL}"""
STRIP_URLS_KEEP_TAIL_SQL = f"""
SELECT post_id,
       regexp_replace(regexp_replace(text, 'https?://[^ \\t\\n\\x0B\\f\\r]+', '', 'g'), {_BLANK_EDGES}, '', 'g') AS text
FROM {DISTINCT_TEXTS_SQL}"""
HASHTAG_CANDIDATES_SQL = f"""
SELECT post_id,
       array_to_string(list_filter(regexp_split_to_array(text, '[ \\t\\n\\x0B\\f\\r_]'), lambda p: contains(p, '#')), ' ') AS text
FROM {DISTINCT_TEXTS_SQL}"""
TOKENIZE_SQL = f"""
SELECT post_id,
       CASE WHEN text IS NULL THEN NULL
            ELSE string_split(regexp_replace(text, {_BLANK_EDGES}, '', 'g'), ' ') END AS tokens
FROM {DISTINCT_TEXTS_SQL}"""


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)``: non-empty single-space tokens of every post's trimmed text."""
    from postsift.operators.archive import word_counts
    return word_counts(_texts(spark, tables_dir))


WORD_FREQUENCIES_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(string_split(regexp_replace(text, {_BLANK_EDGES}, '', 'g'), ' ')) AS word
  FROM {DISTINCT_TEXTS_SQL} WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word"""


def accounts_repeating_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each author posts the same text, to find accounts that flood the feed."""
    texts = feed_posts(spark, tables_dir).where("text is not null")
    return P.repeated_texts(P.distinct_posts(texts, "user_id", "text"))


ACCOUNTS_REPEATING_TEXTS_SQL = """
WITH t AS (SELECT user_id, trim(regexp_replace(regexp_replace(lower(text),
             'https?://[^ \\t\\n\\x0B\\f\\r]*', '', 'g'), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' ') AS text
           FROM (SELECT post_id, any_value(user_id) AS user_id, any_value(text) AS text
                 FROM feed_posts GROUP BY post_id) WHERE text IS NOT NULL),
c AS (SELECT user_id, text, count(*) AS n FROM t GROUP BY ALL)
SELECT user_id, CAST(sum(n) AS BIGINT) AS posts, count(*) AS distinct_texts,
       first(text ORDER BY n DESC, text) AS top_text, max(n) AS top_posts
FROM c GROUP BY user_id"""
