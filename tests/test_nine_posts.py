"""Capture, clean, harvest, trend and topic sentiment on nine posts written for the test."""

import datetime as dt
import os
import tempfile

import pytest

from postsift.operators.archive import harvest
from postsift.operators.posts import filter_language, select_text
from postsift.operators.windows import sort_by_count, windowed_tag_counts
from postsift.sources.posts import read_posts

# Made-up posts; the last line is deliberately not JSON.
LINES = r'''{"post_id": 1, "created_at": "2024-01-01T00:00:00Z", "lang": "en", "text": "RT @u1: a nice day #Spark #big_data http://example.com/1 #lost", "hashtags": ["Spark", "big_data", "lost"]}
{"post_id": 2, "created_at": "2024-01-01T00:00:03Z", "lang": "en", "text": "Spark is good #spark #spark", "hashtags": ["spark", "spark"]}
{"post_id": 3, "created_at": "2024-01-01T00:00:09.999Z", "lang": "fr", "text": "RT @u2: bonjour #Spark", "hashtags": ["Spark"]}
{"post_id": 4, "created_at": "2024-01-01T00:00:10Z", "lang": "en", "text": "RT @u3: News: spark tips #a,b (#ml)|via #app", "hashtags": ["a", "ml", "app"]}
{"post_id": 5, "created_at": "2024-01-01T00:00:12Z", "lang": "en", "text": "very nice lunch #BigData #Food", "hashtags": ["BigData", "Food"]}
{"post_id": 6, "created_at": "2024-01-01T00:00:15Z", "lang": "de", "text": "sad #food #bigdata", "hashtags": ["food", "bigdata"]}
{"post_id": 7, "created_at": "2024-01-01T00:00:19Z", "lang": "en", "text": "sparkling #bigdata, #food", "hashtags": ["bigdata", "food"]}
{"post_id": 8, "created_at": "2024-01-01T00:00:31Z", "text": "spark", "hashtags": []}
{"post_id": 9, "created_at": "2024-01-01T00:00:32Z", "lang": "en"}
this line is not JSON
'''
WORDS = [("good", 1), ("great", 1), ("happy", 1), ("nice", 1),
         ("bad", -1), ("frustrated", -1), ("sad", -1), ("slow", -1)]


@pytest.fixture(scope="module")
def posts(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="postsift-nine-"), "posts.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        f.write(LINES)
    return read_posts(spark, path)


def test_source_drops_bad_line(posts):
    assert sorted(r["post_id"] for r in posts.collect()) == list(range(1, 10))


def test_trend_windows(posts):
    rows = sort_by_count(windowed_tag_counts(posts, "10 seconds")).collect()
    by_window = {}
    for r in rows:
        by_window.setdefault(r["window_start"].second, []).append((r["tag"], r["n"]))
    assert by_window == {
        0: [("big_data", 1), ("lost", 1), ("Spark", 2), ("spark", 2)],
        10: [("BigData", 1), ("Food", 1), ("a", 1), ("app", 1), ("ml", 1), ("bigdata", 2),
             ("food", 2)],
    }
    assert all(r["window_start"].date() == dt.date(2024, 1, 1) for r in rows)
