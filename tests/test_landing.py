"""Strict validation of landed JSON lines. All lines here are made up for the test."""

import pytest
from pyspark.sql import functions as F
from postsift.sources.landing import earliest_copies, parse_lines, quarantine_report, valid_posts

GOOD = '{"post_id": 1, "created_at": "2024-03-01T00:00:00.5Z", "text": "hi", "hashtags": ["a"]}'
LINES = [
    (GOOD, True),
    ('{"created_at": "2024-03-01T00:00:00Z", "post_id": 2, "client": {"v": 1}}', True),
    ('{"post_id": "3", "created_at": "2024-03-01T00:00:00Z"}', False),
    ('{"post_id": 4.0, "created_at": "2024-03-01T00:00:00Z"}', False),
    ('{"post_id": 99999999999999999999, "created_at": "2024-03-01T00:00:00Z"}', False),
    ('{"post_id": 5, "created_at": "2024-03-01 00:00:00"}', False),
    ('{"post_id": 6, "created_at": "2024-02-30T00:00:00Z"}', False),
    ('{"post_id": 7, "created_at": 1709251200}', False),
    ('{"post_id": 8, "created_at": "2024-03-01T00:00:00Z", "favorite_count": "3"}', False),
    ('{"post_id": 9, "created_at": "2024-03-01T00:00:00Z", "lang": 5}', False),
    ('{"post_id": 10, "created_at": "2024-03-01T00:00:00Z", "hashtags": [1]}', False),
    ('{"post_id": 11, "created_at": "2024-03-01T00:00:00Z", "latitude": 1, "longitude": 2.5}', True),
    ('{"post_id": 12, "created_at": "2024-03-01T00:00:00Z"', False),
    ('<html><body>502 Bad Gateway</body></html>', False),
    ('', False),
    ('[{"post_id": 13, "created_at": "2024-03-01T00:00:00Z"}]', False),
    ('{"post_id": 14, "created_at": "2024-03-01T00:00:00Z"} trailing', False),
    ('{"created_at": "2024-03-01T00:00:00Z"}', False),
    (GOOD, True),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [("landing/a.jsonl", i + 1, line) for i, (line, _) in enumerate(LINES)]
    return parse_lines(spark.createDataFrame(rows, "path string, line_no int, line string"))


def test_validity(parsed):
    got = {r["line_no"]: r["valid"] for r in parsed.collect()}
    assert got == {i + 1: ok for i, (_, ok) in enumerate(LINES)}


def test_valid_posts_are_typed(parsed):
    first = valid_posts(parsed, "path", "line_no").where(F.col("line_no") == 1).first()
    assert first["post_id"] == 1 and first["hashtags"] == ["a"] and first["text"] == "hi"
    assert first["created_at"].microsecond == 500000


def test_report_and_dedup(parsed):
    report = quarantine_report(parsed).first()
    assert (report["lines"], report["valid"]) == (len(LINES), sum(ok for _, ok in LINES))
    assert report["valid"] + report["quarantined"] == report["lines"]
    dedup = earliest_copies(valid_posts(parsed, "path", "line_no"))
    assert dedup.where("post_id = 1").first()["line_no"] == 1
    assert dedup.count() == 3
