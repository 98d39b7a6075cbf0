"""Jobs for preparing language-model training data: tokens, quality, language, duplicates, search."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession


def let_workers_import(spark: SparkSession) -> None:
    """Point new Python workers to this package where the driver found it.

    Enough where machines share the code's folder. Elsewhere install the package on them or pass
    it with ``--py-files``.
    """
    root = str(Path(__file__).parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(":")
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = ":".join(filter(None, [root, *paths]))
