"""A register of posts already seen, kept batch by batch.

Each batch of deliveries adds one folder, split by the day on which posts were created, and never
touches those of other batches. To tell which of its posts are new, a batch looks only at what
earlier batches noted for the days it touches. A retried batch replaces its own folder and finds the
same posts new as before. No post is forgotten, however old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsift.functions.time import utc_day
from postsift.streaming.common import batch_dir

NOTED = "post_id long, created_at timestamp, received array<timestamp>, batch_id long, day date"


def _noted(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(NOTED).parquet(f"{root}/seen")


def note_batch(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Note a batch's deliveries and return its new posts, once each: ``post_id`` and ``created_at``."""
    spark = batch.sparkSession
    posts = (batch.groupBy("post_id").agg(F.min("created_at").alias("created_at"), F.collect_set("received_at").alias("received"))
             .withColumn("day", utc_day("created_at")))
    folder = batch_dir(f"{root}/seen", batch_id)
    posts.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(folder)
    noted = _noted(spark, root)
    own = noted.where(F.col("batch_id") == batch_id)
    # The days of one batch: a short list, which selects the folders to read.
    days = [r.day for r in own.select("day").distinct().collect()]
    earlier = noted.where((F.col("batch_id") < batch_id) & F.col("day").isin(days)).select("post_id", "day")
    return own.select("post_id", "created_at", "day").join(earlier, ["day", "post_id"], "left_anti").select("post_id", "created_at")


def start_seen_posts(deliveries: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the register at ``root`` and write each batch's new posts to ``root/new/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        note_batch(batch, batch_id, root).write.mode("overwrite").parquet(batch_dir(f"{root}/new", batch_id))

    writer = (deliveries.select("post_id", "created_at", "received_at").writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def register(spark: SparkSession, root: str) -> DataFrame:
    """One row per post: when it was created, first and last received, and how often."""
    received = F.array_distinct(F.flatten(F.collect_list("received")))
    return (_noted(spark, root).groupBy("post_id").agg(F.min("created_at").alias("created_at"), received.alias("received"))
            .select("post_id", "created_at", F.array_min("received").alias("first_received_at"),
                    F.array_max("received").alias("last_received_at"), F.size("received").cast("long").alias("deliveries")))
