"""Capture-archive operators: batch files, lines, cleaning and hashtag harvest.

An archive holds one directory per 10-second capture batch (``-<epoch ms>``)
with ``part-NNNNN`` files of post texts, one per line. Input rows are files as
``(path, text)``, whether they come from a table or from ``read_whole_files``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions import text as T

# A batch part file: <root>/-<digits>/part-<digits>; group 1 is the batch name.
BATCH_FILE_PATTERN = r"^(?:.*/)?(-[0-9]+)/part-[0-9]+$"


def batch_files(files: DataFrame, path: str = "path") -> DataFrame:
    """Part files of batch directories, with their ``batch`` name; markers and strays drop out."""
    return (files.where(F.col(path).rlike(BATCH_FILE_PATTERN))
            .withColumn("batch", F.regexp_extract(path, BATCH_FILE_PATTERN, 1)))


def split_lines(text: Column | str, terminated: bool = True) -> Column:
    """Lines of a file's text.

    With ``terminated`` a line ends at ``\\n`` and whatever follows the final
    ``\\n`` is not a line (an empty file has none); otherwise the last piece is
    a line too, as for lines joined by ``\\n``.
    """
    pieces = F.split(T.col(text), "\n")
    if not terminated:
        return pieces
    return F.slice(pieces, 1, F.size(pieces) - 1)


def explode_lines(files: DataFrame, *keep: str, terminated: bool = True) -> DataFrame:
    """One row per line: ``*keep``, 1-based ``line_no`` and ``text``.

    A file is held as one row until it is split, so a file must fit a task's
    memory; capture part files hold one micro-batch each.
    """
    return (files.select(*keep, F.posexplode(split_lines("text", terminated)).alias("i", "text"))
            .select(*keep, (F.col("i") + 1).cast("int").alias("line_no"), "text"))


def clean_line(text: Column | str) -> Column:
    """First field, then the repost body, then URLs to the end removed and trimmed."""
    return T.strip_urls(T.repost_body(T.first_field(text)))


def clean_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Cleaned, non-empty lines beside ``*keep``."""
    cleaned = lines.select(*keep, clean_line("text").alias("text"))
    return cleaned.where(F.col("text") != "")


def clean_whole_files(files: DataFrame) -> DataFrame:
    """Clean each batch file as one string, so at most one post per file survives."""
    cleaned = batch_files(files).select("batch", "path", clean_line("text").alias("text"))
    return cleaned.where(F.col("text") != "")


def harvest(cleaned: DataFrame, *keep: str) -> DataFrame:
    """One row per hashtag piece of each cleaned text: ``*keep``, 1-based ``pos``, ``tag``."""
    return (cleaned.select(*keep, F.posexplode(T.harvest_tags("text")).alias("i", "tag"))
            .select(*keep, (F.col("i") + 1).cast("int").alias("pos"), "tag"))


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: non-empty single-space tokens of trimmed texts, compared exactly."""
    words = texts.select(F.explode(T.tokenize(text)).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
