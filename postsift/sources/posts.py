"""Posts landed as JSON lines or Parquet, read with the fixed post layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.schema import POST
from postsift.sources.tables import FILES_FOREVER


def read_posts(spark: SparkSession, path: str, fmt: str = "json", streaming: bool = False,
               schema=POST) -> DataFrame:
    """Posts with a declared schema, as a table or as a stream of new files.

    Lines that do not parse, and rows without a ``post_id``, are dropped; use
    ``sources.landing`` to keep them in a quarantine instead.
    """
    reader = (spark.readStream if streaming else spark.read).schema(schema).format(fmt)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE").option("allowSingleQuotes", "false")
    if streaming:
        reader = reader.options(**FILES_FOREVER)
    return reader.load(path).where(F.col("post_id").isNotNull())
