"""Intermediate results that don't keep the shuffle files that made them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def spent_shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that end within this block leave no shuffle files behind.

    Spark otherwise keeps them until the driver happens to collect its garbage, so that a job of
    several written steps holds the shuffles of all at once. Use it where results are written or
    checkpointed: to run the same query again, Spark would have to shuffle again.
    """
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)
