"""Phrase tracking: find posts in which all words of a phrase stand next to each other.

A post is looked up only under the rarest word of each phrase, so a phrase costs no more than its
rarest word occurs; then the neighbouring words are compared. The phrases go to all executors, so
that texts stay where they are, however many words they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}_]+"


def words(text: str) -> Column:
    """Lowercased runs of letters, digits and underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def _in_blanks(found: str) -> Column:
    return F.concat(F.lit(" "), F.array_join(found, " "), F.lit(" "))


def match_phrases(posts: DataFrame, phrases: DataFrame, *keep: str) -> DataFrame:
    """``(phrase_id, *keep)`` for each phrase and post that match.

    ``posts`` holds one row per post with its ``text``; ``phrases`` has ``phrase_id`` and ``phrase``.
    Nulls and phrases without a word match nothing.
    """
    wanted = phrases.select("phrase_id", words("phrase").alias("words")).where(F.size("words") > 0)
    listed = wanted.select("phrase_id", _in_blanks("words").alias("phrase"), F.explode(F.array_distinct("words")).alias("word"))
    held = posts.select(*keep, words("text").alias("words")).where(F.size("words") > 0)
    uses = (held.select(F.explode(F.array_distinct("words")).alias("word"))
            .join(F.broadcast(listed.select("word").distinct()), "word", "left_semi").groupBy("word").count())
    # A phrase with a word that no post holds can't match.
    rarest = (listed.join(uses, "word", "left").groupBy("phrase_id", "phrase")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word")).alias("rarest"))
              .where("rarest.count > 0").select("phrase_id", "phrase", F.col("rarest.word").alias("word")))
    return (held.select(*keep, _in_blanks("words").alias("said"), F.explode(F.array_distinct("words")).alias("word"))
            .join(F.broadcast(rarest), "word").where(F.col("said").contains(F.col("phrase"))).select("phrase_id", *keep))
