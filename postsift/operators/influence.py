"""Which accounts are named by accounts that are themselves often named."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MENTION = "@([A-Za-z0-9_]+)"


def mentions(posts: DataFrame) -> DataFrame:
    """``(source, account, weight)``: in how many posts an account names another. ``posts`` has one row per post."""
    named = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(MENTION), F.lit(1)), F.lower))
    return (posts.select(F.lower("user_name").alias("source"), F.explode(named).alias("account"))
            .groupBy("source", "account").agg(F.count("*").alias("weight")))


def influential_accounts(posts: DataFrame, follow: float = 0.85, tolerance: float = 0.005) -> DataFrame:
    """``(account, mentions, score)`` for all authors and all accounts that texts name.

    A reader goes on from an account to one that it names, by how often it does, with probability
    ``follow``, and else (or where it names nobody) to any account. ``score`` is the share of time
    spent at an account. Naming oneself doesn't count.

    Up to a common factor, scores solve ``x = 1 + follow * (x passed on along mentions)``. Each round
    adds what the last one passed on. Once no account gets more than ``tolerance``, every sum lies
    within that share of its solution, as all later rounds add at most ``tolerance * x``. Rounds are
    checkpointed, and their number grows with the logarithm of the most named account's share.
    """
    named = mentions(posts)
    accounts = posts.select(F.lower("user_name").alias("account")).union(named.select("account")).where("account is not null").distinct()
    named = named.where("source != account").checkpoint()
    out = named.groupBy("source").agg(F.sum("weight").alias("total"))
    # Kept in memory by source, so that rounds don't shuffle the links again.
    links = named.join(out, "source").select("source", "account", (follow * F.col("weight") / F.col("total")).alias("share")).persist()
    got = named.groupBy("account").agg(F.sum("weight").alias("mentions"))
    now = accounts.join(got, "account", "left").select(
        "account", F.coalesce("mentions", F.lit(0)).alias("mentions"), F.lit(1.0).alias("x"), F.lit(1.0).alias("new")).checkpoint()
    while (now.agg(F.max("new")).first()[0] or 0) > tolerance:
        passed = (links.join(now.where("new > 0").select(F.col("account").alias("source"), "new"), "source")
                  .groupBy("account").agg(F.sum(F.col("share") * F.col("new")).alias("passed")))
        new = F.coalesce("passed", F.lit(0.0))
        now = now.join(passed, "account", "left").select("account", "mentions", (F.col("x") + new).alias("x"), new.alias("new")).checkpoint()
    links.unpersist()
    total = now.agg(F.sum("x")).first()[0]
    return now.select("account", "mentions", (F.col("x") / F.lit(total)).alias("score"))
