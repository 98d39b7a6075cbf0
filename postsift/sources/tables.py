"""Reading the project's tables.

Each table is a Parquet dataset named ``<name>.parquet`` below a tables folder;
it may be one file or a directory of files. Column pruning and filters reach the
Parquet scan because every operator is declared on the DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_POSTS = "feed_posts"
LANDING_LINES = "landing_lines"
ARCHIVE_FILES = "archive_files"
LEXICON = "lexicon"
WATCH_TERMS = "watch_terms"
POST_LABELS = "post_labels"

#: A file stream forgets files older than this, and then skips or repeats them. A century keeps all.
FILES_FOREVER = {"maxFileAge": "36500d"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def feed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivery of a post, in arrival order."""
    return read_table(spark, tables_dir, FEED_POSTS)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None
                 ) -> DataFrame:
    """A table read as a file stream: every file of the table, then any file added later."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).options(**FILES_FOREVER)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    parent, _, leaf = path.rpartition("/")
    # A stream needs a directory; a single-file table is streamed through a glob filter.
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", leaf).parquet(parent)
