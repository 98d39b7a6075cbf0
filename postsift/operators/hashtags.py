"""Hashtag operators: explode, count and compare hashtags.

Two meanings of "hashtag" stay apart: the entity array supplied with a post
(``hashtags``, no ``#``) and tags harvested from the text itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions import text as T
from postsift.functions.time import utc_day


def explode_entity_hashtags(posts: DataFrame, *keep: str) -> DataFrame:
    """One row per supplied hashtag entity: ``pos`` (1-based) and ``tag``, case and repeats kept.

    Null arrays, empty arrays and null elements give no row.
    """
    exploded = posts.select(*keep, F.posexplode("hashtags").alias("pos0", "tag"))
    return (exploded.where(F.col("tag").isNotNull())
            .select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "tag"))


def explode_text_hashtags(posts: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """One row per comma-separated piece of each ``#`` token in the text, in text order."""
    exploded = posts.select(*keep, F.posexplode(T.text_hashtag_pieces(text)).alias("pos0", "tag"))
    return exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "tag")


def lower_entity_hashtags(posts: DataFrame) -> DataFrame:
    """Each post's entity array lowercased, order and repeats kept; null stays null."""
    return posts.select("post_id", T.lower_all("hashtags").alias("tags"))


def text_hashtags(posts: DataFrame) -> DataFrame:
    """Each post's lowercased ``#`` pieces of its text split at single spaces."""
    return posts.select("post_id", T.text_tags("text").alias("text_tags"))


def count_tags(tag_rows: DataFrame, *by: str) -> DataFrame:
    """Exact, case-sensitive uses per tag (and per ``by`` keys).

    Partial aggregation combines map-side, so a hot tag costs one row per task
    in the shuffle, not one row per use.
    """
    return tag_rows.groupBy(*by, "tag").agg(F.count(F.lit(1)).alias("n"))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """``(tag, n)`` over distinct posts: every supplied entity use, repeats within a post counted."""
    return count_tags(explode_entity_hashtags(posts))


def folded_tag_uses(tags: Column | str) -> Column:
    """Per post, each distinct lowercased tag with its number of occurrences.

    Returns ``array<struct<tag, occ>>``; null elements are ignored. Counting inside
    the post lets one aggregation produce both distinct posts and total uses.
    """
    lowered = F.filter(T.lower_all(tags), lambda t: t.isNotNull())
    return F.transform(
        F.array_distinct(lowered),
        lambda d: F.struct(d.alias("tag"), F.size(F.filter(lowered, lambda x: x == d)).alias("occ")))


def distinct_folded_tags(tags: Column | str) -> Column:
    """Per post, its distinct lowercased tags; null elements are ignored."""
    return F.array_distinct(F.filter(T.lower_all(tags), lambda t: t.isNotNull()))


def rising_tags(posts: DataFrame, hours: int = 24) -> DataFrame:
    """Rank each hour's lowercased tags by how far their posts exceed the mean of the ``hours`` before.

    ``posts`` holds one row per post. Hours without the tag count as zero.
    """
    hour = F.floor(F.unix_micros("created_at") / F.lit(3_600_000_000)).alias("hour")
    counts = (posts.select(hour, F.explode(distinct_folded_tags("hashtags")).alias("tag"))
              .groupBy("hour", "tag").agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("tag").orderBy("hour").rangeBetween(-hours, -1)
    # Whole numbers, so that equal rises compare as equal.
    rise = F.col("n") * hours - F.col("before")
    by_rise = Window.partitionBy("hour").orderBy(F.desc("excess"), "tag")
    return (counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("bigint"))
            .withColumn("excess", rise)
            .select(F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"), "tag", "n", "before",
                    (F.col("excess") / hours).alias("rise"), F.row_number().over(by_rise).alias("rank")))


def _folded_rows(posts: DataFrame, *keep: str) -> DataFrame:
    return (posts.select(*keep, F.explode(folded_tag_uses("hashtags")).alias("u"))
            .select(*keep, "u.tag", "u.occ"))


def case_variants(posts: DataFrame) -> DataFrame:
    """Per lowercased tag: the distinct spellings in use (code-point order) and total uses."""
    uses = explode_entity_hashtags(posts).select(F.lower("tag").alias("folded"), "tag")
    return (uses.groupBy("folded")
            .agg(F.array_sort(F.collect_set("tag")).alias("variants"), F.count(F.lit(1)).alias("uses"))
            .select(F.col("folded").alias("tag"), "variants", "uses"))


def daily_counts_by_language(posts: DataFrame) -> DataFrame:
    """Uses and distinct posts per UTC day, supplied language and lowercased tag."""
    rows = _folded_rows(posts.withColumn("day", utc_day("created_at")), "day", "lang")
    return rows.groupBy("day", "lang", "tag").agg(
        F.sum("occ").cast("bigint").alias("uses"), F.count(F.lit(1)).alias("posts"))


def user_tag_counts(posts: DataFrame) -> DataFrame:
    """Distinct posts and uses per author and lowercased tag.

    A prolific author is a hot key; the per-post pre-count and the map-side
    partial aggregate keep its shuffle volume at one row per task and tag.
    """
    rows = _folded_rows(posts, "user_id")
    return rows.groupBy("user_id", "tag").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("occ").cast("bigint").alias("uses"))


def place_tag_counts(posts: DataFrame) -> DataFrame:
    """Entity uses per named place and case-sensitive tag."""
    placed = posts.where(F.col("place_name").isNotNull())
    return count_tags(explode_entity_hashtags(placed, "place_name"), "place_name")


def entity_vs_text(posts: DataFrame) -> DataFrame:
    """Posts whose supplied entities and text-harvested tags differ, as two sorted sets."""
    entities = F.array_distinct(F.filter(T.lower_all(F.coalesce("hashtags", F.array())),
                                         lambda t: t.isNotNull()))
    harvested = F.array_distinct(F.transform(
        F.filter(F.coalesce(T.text_hashtag_pieces("text"), F.array()), lambda t: t.startswith("#")),
        lambda t: F.lower(F.substring(t, 2, 1 << 30))))
    compared = posts.select(
        "post_id",
        F.array_sort(F.array_except(entities, harvested)).alias("only_entity"),
        F.array_sort(F.array_except(harvested, entities)).alias("only_text"))
    return compared.where((F.size("only_entity") > 0) | (F.size("only_text") > 0))
