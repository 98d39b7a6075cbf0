"""Phrases, bursts, reach, likes over time, linked reposts and seen posts on hand-written rows."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from postsift.operators.bursts import hashtag_bursts
from postsift.operators.phrases import match_phrases
from postsift.operators.posts import values_after
from postsift.operators.reach import daily_reach, hourly_authors, reach
from postsift.operators.reposts import earliest_originals, repost_links
from postsift.plans import spread_reports
from postsift.streaming.seen import note_batch, register

START = dt.datetime(2024, 3, 1, 12)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_phrases_match_neighbouring_words_only(spark):
    posts = spark.createDataFrame([
        (1, "Machine-Learning!"), (2, "#machine   learning, naïve"), (3, "machine and learning"), (4, "learning machine"),
        (5, "machine learnings"), (6, None), (7, ""), (8, "the machine\nlearning the machine learning"), (9, "ÜBER uns")], "post_id long, text string")
    phrases = spark.createDataFrame([
        (1, " machine  learning"), (2, "MACHINE learning"), (3, None), (4, " - "), (5, "über"), (6, "the machine learning the"),
        (7, "machine unknownword"), (8, "machine")], "phrase_id long, phrase string")
    assert rows(match_phrases(posts, phrases, "post_id")) == sorted(
        [(p, i) for p in (1, 2) for i in (1, 2, 8)] + [(5, 9), (6, 8)] + [(8, i) for i in (1, 2, 3, 4, 5, 8)], key=str)


def test_bursts_end_after_silence(spark):
    posts = spark.createDataFrame([
        (at(0), ["A", "a", None]), (at(600), ["a"]), (at(1200), ["a", "b"]), (at(1801), ["a"]), (at(9000), None), (at(9000), [])],
        "created_at timestamp, hashtags array<string>")
    assert rows(hashtag_bursts(posts)) == [("a", at(0), at(1200), 4), ("a", at(1801), at(1801), 1), ("b", at(1200), at(1200), 1)]
    # A late post joins two bursts.
    late = spark.createDataFrame([(at(1500), ["a"])], posts.schema)
    assert rows(hashtag_bursts(posts.unionByName(late)))[0] == ("a", at(0), at(1801), 6)
    # Pauses within and between spans of an odd length.
    rng = random.Random(3)
    times = sorted(rng.sample(range(40_000), 300))
    want = [[times[0]]]
    for t in times[1:]:
        want[-1].append(t) if t - want[-1][-1] <= 97 else want.append([t])
    got = hashtag_bursts(spark.createDataFrame([(at(t), ["x"]) for t in times], posts.schema), 97)
    assert sorted(map(tuple, got.collect())) == [("x", at(b[0]), at(b[-1]), len(b)) for b in want]


def test_reach_is_within_five_percent_for_any_hours(spark, sf001):
    posts = spark.range(60_000).select(
        (F.col("id") % 9000).alias("user_id"), F.timestamp_seconds(F.lit(1_709_251_200) + F.col("id") * 10).alias("created_at"),
        F.array(F.lit("Big"), F.when(F.col("id") % 100 == 0, "rare")).alias("hashtags"))
    sketches = hourly_authors(posts).cache()
    uses = posts.select("user_id", F.floor(F.unix_seconds("created_at") / 3600).alias("hour"), F.explode("hashtags").alias("tag")).where("tag is not null")
    first = 1_709_251_200 // 3600
    for low, high in ((0, 1), (3, 20), (0, 200)):
        hours = F.col("hour").between(first + low, first + high)
        exact = {r.tag.lower(): r.n for r in uses.where(hours).groupBy("tag").agg(F.countDistinct("user_id").alias("n")).collect()}
        found = {r.tag: r.authors_estimate for r in reach(sketches.where(hours)).collect()}
        assert found.keys() == exact.keys() and all(abs(found[t] - n) <= 0.05 * n for t, n in exact.items())
    days = {(r.day.day, r.tag) for r in daily_reach(sketches, 1_709_251_200 // 86_400 + 7, 2).collect()}
    assert days == {(d, t) for d in range(1, 9) for t in ("big", "rare")}
    feed = spark.read.parquet(f"{sf001}/feed_posts.parquet").select("user_id", F.to_date("created_at").alias("on"), F.explode("hashtags").alias("tag"))
    exact = (feed.where("tag is not null").select("user_id", F.lower("tag").alias("tag"), F.explode(F.sequence("on", F.date_add("on", 6))).alias("day"))
             .groupBy("day", "tag").agg(F.countDistinct("user_id").alias("n")).where(F.col("day") <= feed.agg(F.max("on")).first()[0]))
    both = spread_reports.hashtag_reach(spark, sf001).join(exact, ["day", "tag"], "full")
    assert both.where("n is null or authors_estimate is null or abs(authors_estimate - n) > 0.05 * n").count() == 0


def test_likes_known_at_a_time(spark):
    feed = spark.createDataFrame(
        [(1, at(0), at(5), 3), (1, at(0), at(3600), 9), (1, at(0), at(3600), 9), (1, at(0), at(3601), 7), (1, at(0), at(86_401), 99),
         (2, at(0), at(4000), 1), (3, at(0), at(90_000), 1)], "post_id long, created_at timestamp, received_at timestamp, likes long")
    assert rows(values_after(feed, "likes", {"hour": 3600, "day": 86_400})) == [
        (1, at(0), 9, 7), (2, at(0), None, 1), (3, at(0), None, None)]


POSTS = [(1, at(0), "ann", "hello\nworld"), (2, at(0), "ann", "hello\nworld"), (3, at(9), "bob", "RT @ann: hello\nworld"),
         (4, at(10.5), "cat", "RT @bob: RT @ann: hello\nworld"), (5, at(86_400), "dan", "RT @ann: hello\nworld"),
         (6, at(86_401), "eve", "RT @ann: hello\nworld"), (7, at(9), "fay", "RT @Ann: hello\nworld"), (8, at(20), "gus", "say RT @ann: hello\nworld"),
         (9, at(30), "hal", "RT @ann: "), (10, at(31), "ian", None), (11, at(0), "jo", "RT @ann: hello\nworld")]
LINKS = [(3, 1, 9.0), (4, 3, 1.5), (5, 1, 86_400.0)]


def test_reposts_find_their_earliest_original(spark):
    posts = spark.createDataFrame(POSTS, "post_id long, created_at timestamp, user_name string, text string")
    assert rows(earliest_originals(repost_links(posts, posts))) == LINKS


@pytest.fixture
def deliveries(spark):
    def make(*found):
        return spark.createDataFrame([(i, at(made), at(came)) for i, made, came in found],
                                     "post_id long, created_at timestamp, received_at timestamp")
    return make


def test_posts_count_once_however_late_or_often(spark, deliveries):
    root = tempfile.mkdtemp(prefix="postsift-seen-")
    first = deliveries((1, 0, 5), (1, 0, 5), (2, 0, 6), (2, 0, 7))
    late = 10 * 86_400
    second = deliveries((1, 0, late), (3, 1, late), (4, late, late), (4, late, late + 1))
    assert rows(note_batch(first, 0, root).select("post_id")) == [(1,), (2,)]
    assert rows(note_batch(second, 1, root).select("post_id")) == [(3,), (4,)]
    want = rows(register(spark, root))
    assert want == [(1, at(0), at(5), at(late), 2), (2, at(0), at(6), at(7), 2), (3, at(1), at(late), at(late), 1),
                    (4, at(late), at(late), at(late + 1), 2)]
    # Retried batches pass on the same posts and change nothing.
    assert rows(note_batch(second, 1, root).select("post_id")) == [(3,), (4,)]
    assert rows(note_batch(first, 0, root).select("post_id")) == [(1,), (2,)]
    assert rows(register(spark, root)) == want
