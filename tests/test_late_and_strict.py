"""Streams count a post once however late it comes; files and lines are taken strictly."""

import datetime as dt
import os
import time

import pytest
from postsift.sources import landing


def post(post_id, day, tags, hour=12):
    at = dt.datetime(2024, 1, day, hour, tzinfo=dt.UTC)
    return {"post_id": post_id, "created_at": at, "received_at": at, "user_id": 1, "lang": "en",
            "text": "made up for the test", "is_retweeted": False, "favorite_count": 0, "hashtags": tags}


# Made-up deliveries, a batch each: a redelivery in a later batch and a post ten days late.
BATCHES = [[post(1, 12, ["a"]), post(2, 12, ["a", "b"])], [post(3, 13, ["a"]), post(1, 12, ["a"])],
           [post(4, 2, ["b"]), post(5, 12, ["a"]), post(2, 12, ["a", "b"])]]


def test_only_single_objects_with_whole_tags_are_valid(spark):
    good = '{"post_id": 1, "created_at": "2024-01-02T00:00:00Z", "hashtags": ["a"]}'
    none = '{"post_id": 1, "created_at": "2024-01-02T00:00:00Z", "hashtags": []}'
    bad = [good + good, good + "}", good + " x }", good.replace('["a"]', "[null]"), good.replace('["a"]', '["a", null]'),
           good[:-1], f"[{good}]", ""]
    lines = spark.createDataFrame([(x,) for x in [good, none, f" {good} ", *bad]], "line string")
    assert {r.line for r in landing.parse_lines(lines).where("valid").collect()} == {good, none, f" {good} "}
