"""Continuous ingest of landed JSON-lines files, each file exactly once.

New files under the landing folder are picked up as they appear; the file
source's checkpoint remembers every file it has taken, so a file touched again
is not ingested twice. Each micro-batch writes its valid posts and its
quarantined lines to directories named by the batch id, replaced on retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsift.operators.archive import split_lines
from postsift.sources import landing as L
from postsift.sources.tables import FILES_FOREVER
from postsift.streaming.common import batch_dir

# The fixed layout of Spark's binaryFile source.
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def landed_lines(files: DataFrame, base: str) -> DataFrame:
    """``(path, line_no, line)`` of files read as ``binaryFile``; ``path`` relative to ``base``.

    Lines are joined by ``\\n``; the last piece of a file is a line as well.
    """
    relative = F.regexp_replace("path", "^\\Q" + base.rstrip("/") + "/\\E", "")
    text = F.decode("content", "UTF-8")
    return (files.select(relative.alias("path"), F.posexplode(split_lines(text, terminated=False))
                         .alias("i", "line"))
            .select("path", (F.col("i") + 1).cast("int").alias("line_no"), "line"))


def start_ingest(spark: SparkSession, landing: str, base: str, posts_root: str,
                 quarantine_root: str, checkpoint: str, pattern: str = "*.jsonl",
                 available_now: bool = True) -> StreamingQuery:
    """Ingest new files below ``landing`` (any depth) matching ``pattern``.

    ``base`` is the folder that landed paths are reported relative to.
    """
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
             .options(**FILES_FOREVER).option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(landing))
    parsed = L.parse_lines(landed_lines(files, _qualified(spark, base)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            L.valid_posts(batch, "path", "line_no").write.mode("overwrite").parquet(
                batch_dir(posts_root, batch_id))
            L.quarantine(batch, "path", "line_no").write.mode("overwrite").parquet(
                batch_dir(quarantine_root, batch_id))
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root).drop("batch_id")
