"""Landed JSON-lines posts: strict parsing with a quarantine for every invalid line.

Each line is parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps the JSON token types, so a post id given as a string or a count given as
a float is caught rather than silently coerced. Unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import jtrim

_INTEGER = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER = _INTEGER + ["FLOAT", "DOUBLE"]
# ISO-8601 UTC time as landed: date, 'T', time, optional fraction, final 'Z'.
CREATED_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"

# Known fields: name, Spark type of the value, JSON types allowed (besides null or absent).
FIELDS = [
    ("user_id", "bigint", _INTEGER),
    ("lang", "string", ["STRING"]),
    ("text", "string", ["STRING"]),
    ("latitude", "double", _NUMBER),
    ("longitude", "double", _NUMBER),
    ("place_name", "string", ["STRING"]),
    ("is_retweeted", "boolean", ["BOOLEAN"]),
    ("favorite_count", "bigint", _INTEGER),
    ("hashtags", "array<string>", ["ARRAY<STRING>", "ARRAY<VOID>"]),
]
POST_COLUMNS = ["post_id", "created_at", "user_id", "lang", "text", "latitude", "longitude",
                "place_name", "is_retweeted", "favorite_count", "hashtags"]


def _json_type(doc: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, f"$.{name}", "variant"))


def _allowed(doc: Column, name: str, types: list[str]) -> Column:
    t = _json_type(doc, name)
    ok = t.isNull() | t.isin("VOID", *types)
    if "DOUBLE" in types:
        ok = ok | t.startswith("DECIMAL")
    return ok


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the typed post fields and a ``valid`` flag to each line.

    A line is valid when it is one JSON object whose ``post_id`` is a JSON
    integer within 64 bits, whose ``created_at`` is ISO text ending in ``Z``
    naming a real instant, and whose other known fields are null, absent or of
    their type.
    """
    doc = F.try_parse_json(F.col(line))
    created_text = F.try_variant_get(doc, "$.created_at", "string")
    created_at = created_text.try_cast("timestamp")
    checks = [
        F.schema_of_variant(doc).startswith("OBJECT"),
        jtrim(F.col(line)).endswith("}"),
        # The parser stops behind the first value; text after that breaks a list and an object.
        F.try_parse_json(F.concat(F.lit("["), F.col(line), F.lit("]"))).isNotNull(),
        F.try_parse_json(F.concat(F.lit('{"d":'), F.col(line), F.lit("}"))).isNotNull(),
        F.coalesce(F.forall(F.try_variant_get(doc, "$.hashtags", "array<string>"), F.isnotnull), F.lit(True)),
        _json_type(doc, "post_id").isin(*_INTEGER),
        _json_type(doc, "created_at") == "STRING",
        created_text.rlike(CREATED_AT_PATTERN),
        created_at.isNotNull(),
    ] + [_allowed(doc, name, types) for name, _, types in FIELDS]
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    fields = [F.try_variant_get(doc, f"$.{name}", spark_type).alias(name)
              for name, spark_type, _ in FIELDS]
    return (lines.withColumn("_doc", doc)
            .select("*", F.coalesce(valid, F.lit(False)).alias("valid"),
                    F.try_variant_get(F.col("_doc"), "$.post_id", "bigint").alias("post_id"),
                    created_at.alias("created_at"), *fields)
            .drop("_doc"))


def valid_posts(parsed: DataFrame, *keep: str) -> DataFrame:
    """Typed posts from valid lines, beside ``*keep`` (such as ``path``, ``line_no``)."""
    return parsed.where("valid").select(*POST_COLUMNS, *keep)


def quarantine(parsed: DataFrame, *keep: str, line: str = "line") -> DataFrame:
    """Invalid lines, unchanged, beside ``*keep``."""
    return parsed.where(~F.col("valid")).select(*keep, line)


def quarantine_report(parsed: DataFrame) -> DataFrame:
    """Per file: lines, valid lines, quarantined lines."""
    return parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(~F.col("valid"), 1)).alias("quarantined"))


def earliest_copies(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: the copy with the smallest ``(path, line_no)``."""
    others = [c for c in posts.columns if c != "post_id"]
    first = F.min_by(F.struct(*others), F.struct("path", "line_no")).alias("r")
    return posts.groupBy("post_id").agg(first).select("post_id", "r.*")
