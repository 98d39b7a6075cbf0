"""Topic sentiment as posts stream in: each qualifying post labelled once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postsift.operators.sentiment import classify_sentiment, enrich, require_hashtags
from postsift.streaming.common import batch_dir, once_per_post


def start_topic_sentiment(posts: DataFrame, lexicon: DataFrame, root: str, checkpoint: str,
                          tags=("#bigdata", "#food"),
                          available_now: bool = True) -> StreamingQuery:
    """Label posts whose text carries every tag; write ``(post_id, text, sentiment, tags)``.

    Redeliveries are dropped in the stream (its state holds the ids of topical posts), and
    each micro-batch replaces its own ``root/batch_id=N`` directory, so a
    restart or retry never writes a post twice. The word list is a static table
    joined inside each micro-batch.
    """
    topical = once_per_post(require_hashtags(posts, list(tags)))

    def write(batch: DataFrame, batch_id: int) -> None:
        labelled = enrich(classify_sentiment(batch, lexicon))
        labelled.write.mode("overwrite").parquet(batch_dir(root, batch_id))

    writer = (topical.select("post_id", "created_at", "text", "hashtags").writeStream
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_labelled(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root).select("post_id", "text", "sentiment", "tags")


def start_prediction_stream(posts: DataFrame, model_path: str, lexicon: DataFrame, root: str,
                            checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Score streaming posts with a saved classifier; ``(post_id, predicted)`` per batch directory.

    The model is loaded once on the driver; each micro-batch adds the lexicon
    score the model uses as a feature, predicts, and replaces its own
    ``root/batch_id=N`` directory. Redeliveries are dropped.
    """
    from postsift.models import sentiment_model as M
    model = M.load(model_path)
    fresh = once_per_post(posts.select("post_id", "created_at", "text"))

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = (classify_sentiment(batch, lexicon).withColumnRenamed("score", "lexicon_score")
                  .drop("sentiment"))
        M.predict(model, scored).select("post_id", "predicted").write.mode("overwrite").parquet(
            batch_dir(root, batch_id))

    writer = fresh.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
