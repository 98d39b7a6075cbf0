"""Work on very many files: what is written per folder, and what the driver is spared."""

import glob
import gzip
import os
import tempfile

import pytest

from postsift.operators.phrases import match_phrases
from postsift.session import checkpoint_root
from postsift.sinks.snapshots import merge_posts, read_posts


def test_a_merge_writes_posts_once(spark):
    target = tempfile.mkdtemp(prefix="postsift-merge-") + "/posts"
    first = spark.sql("SELECT 1L AS post_id, timestamp_seconds(5) AS received_at, 'old' AS text")
    second = spark.sql("SELECT 1L AS post_id, timestamp_seconds(6) AS received_at, 'new' AS text")
    for batch in (first, second, first):
        merge_posts(spark, batch, target)
    assert [r.text for r in read_posts(spark, target).collect()] == ["new"]
    assert not os.path.exists(checkpoint_root(spark).removeprefix("file://") + "/postsift/merge-stage")


def test_texts_are_not_shuffled_by_word(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        posts = spark.createDataFrame([(1, "Machine-Learning!")], "post_id long, text string")
        phrases = spark.createDataFrame([(7, "machine learning")], "phrase_id long, phrase string")
        found = match_phrases(posts, phrases, "post_id")
        assert found.collect() == [(7, 1)]
        last_join = next(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line)
        assert "BroadcastHashJoin" in last_join
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
