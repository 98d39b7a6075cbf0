"""Plan shape: no Python in any job, no shuffle where none is needed, pushdown at the scan."""

import inspect

import pytest

from postsift.plans import (hashtag_reports
                            )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trend_counts_reads_only_needed_columns(spark, sf001):
    plan = _plan(hashtag_reports.hourly_hashtag_counts(spark, sf001))
    assert "ReadSchema: struct<post_id:bigint,created_at:timestamp,hashtags:array<string>>" in plan
