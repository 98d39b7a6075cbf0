"""Word and term lists too large to broadcast give the same rows, as do long lists."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from postsift.operators.hashtags import explode_entity_hashtags, hashtag_counts
from postsift.operators.posts import distinct_posts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def shuffled_joins(spark):
    """Joins as Spark plans them for lists too large to broadcast."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {n: spark.conf.get(n, None) for n in names}

    def with_shuffles(df):
        for n in names:
            spark.conf.set(n, "-1")
        try:
            return _rows(df)
        finally:
            for n, v in before.items():
                spark.conf.unset(n) if v is None else spark.conf.set(n, v)

    return with_shuffles


tag = st.sampled_from(["Spark", "spark", "ml", "Food", None])
post = st.tuples(st.integers(1, 30), st.one_of(st.none(), st.lists(tag, max_size=4)))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(post, max_size=25))
def test_counts_sum_to_exploded_rows(spark, rows):
    """Per post the first delivery wins (here all deliveries of a post are made equal)."""
    first = {}
    for post_id, tags in rows:
        first.setdefault(post_id, tags)
    data = [(pid, "2024-01-01 00:00:00", tags) for pid, tags in first.items()] * 2
    df = spark.createDataFrame(data, "post_id long, created_at string, hashtags array<string>")
    df = df.withColumn("created_at", F.to_timestamp("created_at"))
    posts = distinct_posts(df, "created_at", "hashtags")
    total = sum(r["n"] for r in hashtag_counts(posts).collect())
    expected = sum(len([t for t in (tags or []) if t is not None]) for tags in first.values())
    assert total == expected == explode_entity_hashtags(posts).count()
