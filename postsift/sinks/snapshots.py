"""A posts table kept at each post's latest delivered state, merged batch by batch.

The table is partitioned into hash buckets of ``post_id``. A merge reads only
the buckets its batch touches, keeps the delivery with the greatest
``received_at`` per post, and replaces just those buckets (dynamic partition
overwrite). Because "latest wins" is commutative and
idempotent, batches may be applied in any order and any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators.posts import latest_deliveries

BUCKETS = 64


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("post_id"), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def merge_posts(spark: SparkSession, batch: DataFrame, target: str, buckets: int = BUCKETS) -> None:
    """Merge a batch of deliveries into the table at ``target``."""
    # At most ``buckets`` small integers reach the driver.
    touched = [r["bucket"] for r in batch.select(_bucket(buckets).alias("bucket")).distinct().collect()]
    if not touched:
        return
    deliveries = batch
    if _exists(spark, target):
        current = spark.read.parquet(target).where(F.col("bucket").isin(touched))
        deliveries = current.drop("bucket").unionByName(batch)
    # Spark stages the new partitions itself, and replaces the old ones when all have been read.
    (latest_deliveries(deliveries).withColumn("bucket", _bucket(buckets)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(target))


def read_posts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop("bucket")
