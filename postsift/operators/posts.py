"""Post-level operators: deduplication of deliveries, projections and filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.schema import NARROW_ATTRIBUTES, WIDE_EXTRA_ATTRIBUTES


def distinct_posts(feed: DataFrame, *columns: str) -> DataFrame:
    """One row per ``post_id`` with the given columns.

    Deliveries of one post agree on everything but ``received_at`` and
    ``favorite_count``, except that a delivery may miss a field; each column
    takes the post's non-null value when any delivery has one. Projecting
    first keeps the shuffle narrow, and the aggregate combines map-side.
    """
    cols = [c for c in (columns or feed.columns) if c != "post_id"]
    return feed.groupBy("post_id").agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """One row per ``post_id``: the delivery with the greatest ``received_at``.

    Rows equal in ``post_id`` and ``received_at`` are copies, so the choice is exact.
    """
    others = [c for c in feed.columns if c != "post_id"]
    latest = F.max_by(F.struct(*others), F.col("received_at")).alias("d")
    return feed.groupBy("post_id").agg(latest).select("post_id", "d.*")


def values_after(feed: DataFrame, value: str, seconds: dict[str, int]) -> DataFrame:
    """``post_id``, ``created_at`` and a post's ``value`` some seconds after it was created.

    Each column of ``seconds`` takes the latest delivery that had arrived by then, and is null if none had.
    """
    age = F.unix_micros("received_at") - F.unix_micros("created_at")
    known = {name: age <= s * 1_000_000 for name, s in seconds.items()}
    return feed.groupBy("post_id").agg(F.min("created_at").alias("created_at"), *(
        F.max_by(value, F.when(by_then, F.col("received_at"))).alias(name) for name, by_then in known.items()))


def drop_repeated_deliveries(feed: DataFrame) -> DataFrame:
    """Keep each distinct delivery once; redeliveries with a newer arrival stay.

    Rows equal in ``post_id`` and ``received_at`` are exact copies, so those two
    columns are the whole key.
    """
    return feed.dropDuplicates(["post_id", "received_at"])


def filter_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Exact match on the supplied language code; null never matches. Nothing is detected."""
    return posts.where(F.col("lang") == F.lit(lang))


def select_text(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", "created_at", "text")


def select_attributes(posts: DataFrame, wide: bool = False) -> DataFrame:
    """Descriptive attributes; the wide form adds place name and hashtags."""
    return posts.select(*NARROW_ATTRIBUTES, *(WIDE_EXTRA_ATTRIBUTES if wide else []))


_UNITS = {"h": "hours", "m": "minutes", "s": "seconds"}


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """An aware UTC datetime from ISO-8601 text (``Z`` allowed) or a datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def time_slice(start: str | dt.datetime, amount: int, unit: str
               ) -> tuple[dt.datetime, dt.datetime | None]:
    """``[start, start + amount units)``; the end is ``None`` when it lies past any timestamp."""
    if unit not in _UNITS:
        raise ValueError(f"unknown time unit {unit!r}; use 'h', 'm' or 's'")
    if int(amount) != amount or amount < 0:
        raise ValueError(f"amount must be a non-negative integer, got {amount!r}")
    begin = parse_instant(start)
    try:
        end = begin + dt.timedelta(**{_UNITS[unit]: int(amount)})
    except OverflowError:
        end = None
    return begin, end


def time_box(posts: DataFrame, start: str | dt.datetime = "2024-03-10T00:00:00Z",
             amount: int = 10, unit: str = "m", ts: str = "created_at") -> DataFrame:
    """Posts with ``start <= ts < start + amount units``; units are 'h', 'm' or 's'."""
    begin, end = time_slice(start, amount, unit)
    cond = F.col(ts) >= F.lit(begin)
    if end is not None:
        cond = cond & (F.col(ts) < F.lit(end))
    return posts.where(cond)


def geo_tagged(posts: DataFrame) -> DataFrame:
    """Posts that carry a point location (both coordinates set)."""
    return (posts.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("post_id", "created_at", "user_id", "latitude", "longitude", "place_name"))


def repeated_texts(posts: DataFrame) -> DataFrame:
    """Per author: posts, different texts, and the text that most of the posts have.

    Texts are compared without links, letter case and the length of white space. ``posts`` holds
    one row per post; those without a text don't count. Equal texts of an author are counted before
    they are gathered by author.
    """
    unlinked = F.regexp_replace(F.lower("text"), r"https?://\S*", "")
    text = F.btrim(F.regexp_replace(unlinked, r"\s+", " "))
    counts = (posts.where("text is not null").groupBy("user_id", text.alias("text"))
              .agg(F.count("*").alias("n")))
    top = F.min(F.struct((-F.col("n")).alias("less"), "text"))
    return (counts.groupBy("user_id")
            .agg(F.sum("n").alias("posts"), F.count("*").alias("distinct_texts"), top.alias("top"))
            .select("user_id", "posts", "distinct_texts", F.col("top.text").alias("top_text"),
                    (-F.col("top.less")).alias("top_posts")))
