"""How many authors a hashtag reached, from stored hourly sketches that merge for any range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches of 2^14 registers have a standard error below 1%.
REGISTERS_LOG2 = 14
HOUR_S = 3600


def hourly_authors(posts: DataFrame) -> DataFrame:
    """``(tag, hour, authors)``: one sketch of the distinct ``user_id`` per lowercased tag and hour.

    ``hour`` counts from the epoch. Rows of repeated deliveries do no harm.
    """
    uses = posts.select("user_id", F.floor(F.unix_seconds("created_at") / HOUR_S).alias("hour"), F.explode("hashtags").alias("tag"))
    return uses.where("tag is not null").groupBy(F.lower("tag").alias("tag"), "hour").agg(
        F.hll_sketch_agg("user_id", REGISTERS_LOG2).alias("authors"))


def reach(sketches: DataFrame, *by: str) -> DataFrame:
    """Estimated distinct authors per tag (and ``by``) over all hours given."""
    merged = sketches.groupBy(*by, "tag").agg(F.hll_union_agg("authors").alias("authors"))
    return merged.select(*by, "tag", F.hll_sketch_estimate("authors").cast("double").alias("authors_estimate"))


def daily_reach(sketches: DataFrame, last_day: int, days: int = 7) -> DataFrame:
    """``(day, tag, authors_estimate)`` over each day and the ``days`` - 1 before it, up to ``last_day``.

    Hours are merged to days first, so each hour is read once.
    """
    by_day = sketches.groupBy(F.floor(F.col("hour") / 24).alias("used"), "tag").agg(F.hll_union_agg("authors").alias("authors"))
    spread = by_day.select("tag", "authors", F.explode(F.sequence(
        F.col("used"), F.least(F.col("used") + days - 1, F.lit(last_day)))).alias("day"))
    return reach(spread, "day").withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))
