"""The corpus pipeline: drop poor text, foreign languages and near-copies, then pack what is left.

Each stage takes ``(spark, docs, tables_dir)``, works on all rows of ``docs`` and returns a
DataFrame that is written and read again as the next stage's ``docs``. All but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm import language_id, let_workers_import, near_duplicates, packing, quality_model
from postsift.llm.queries import GOOD_ENOUGH, learning_documents, tokenizer
from postsift.session import scratch_path
from postsift.sources.tables import read_table


def beside_text(docs: DataFrame) -> DataFrame:
    """``text`` and each whole row as ``document``, so that no result can replace one of its columns."""
    return docs.select("text", F.struct(*(docs[c] for c in docs.columns)).alias("document"))


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below its threshold."""
    model = quality_model.fit(learning_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return quality_model.score(beside_text(docs), model).where(F.col("quality_score") >= GOOD_ENOUGH).select("document.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every learned language."""
    model = language_id.fit(learning_documents(spark, tables_dir))
    return language_id.predict(beside_text(docs), model).where("not lang_rejected").select("document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-copies, once.

    Documents are told apart by id and text, so different texts may share an id. One without an id
    is kept if no near-copy has one; of several such, one is kept.
    """
    let_workers_import(spark)
    row = F.xxhash64("doc_id", "text")
    found = near_duplicates.near_duplicates(docs.select(row.alias("doc_id"), "text"))
    ids = docs.select(row.alias("row"), "doc_id").distinct()
    kept = (found.select(F.col("doc_id").alias("row"), "component_id").distinct().join(ids, "row")
            .groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"))
            .select(F.col("first.row").alias("row")))
    return (beside_text(docs).select(F.xxhash64("document.doc_id", "text").alias("row"), "document")
            .join(kept, "row", "left_semi").dropDuplicates(["row"]).select("document.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents that are left into training sequences."""
    let_workers_import(spark)
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "pipeline", name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
