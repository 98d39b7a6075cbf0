"""Archives whose files each cover a small range of authors and of time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_slice_of(created_at: Column, starts: list[int]) -> Column:
    """How many of the ``starts`` (in microseconds) are not later than a time."""
    return sum((F.when(F.unix_micros(created_at) >= s, 1).otherwise(0) for s in starts), F.lit(0))


def write_clustered(posts: DataFrame, path: str, files: int = 64) -> None:
    """Write all rows of ``posts`` into ``files`` files of about the same size, at a new ``path``.

    Posts are cut into slices of time, and each slice by author. An author's posts lie in about one
    file per slice and an hour's in the files of one slice, so that a reader who filters by either
    skips most files by their smallest and greatest values. A slice's last file may go on into the
    next one and then covers many authors, so there are fewer slices than files in a slice. A
    prolific author's posts spread over several files. Fewer different posts than files give fewer files.
    """
    slices = max(1, round(math.sqrt(files / 2)))
    shares = [i / slices for i in range(1, slices)]
    starts = posts.agg(F.approx_percentile(F.unix_micros("created_at"), shares or [0.0], F.lit(10_000))).first()[0] if shares else []
    (posts.repartitionByRange(files, time_slice_of(F.col("created_at"), starts or []), "user_id", "created_at", "post_id")
     .sortWithinPartitions("user_id", "created_at").write.parquet(path))
