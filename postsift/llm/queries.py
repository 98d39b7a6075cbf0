"""The jobs of this package over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm import (byte_bpe_tree, importance_resampling, language_id, language_model, let_workers_import,
                          lexical_search, minhash_duplicates, near_duplicates, packing, quality_model, quality_rules,
                          token_counts, token_records, vector_search)
from postsift.llm.text_features import learning_part
from postsift.session import scratch_path
from postsift.sources.tables import read_table


#: Documents whose quality score reaches this count as good.
GOOD_ENOUGH = 0.7
#: Models that learn from labels leave out this remainder of the checksum of ``doc_id``.
PARTS, HELD_OUT = 4, 2


def tokenizer(name: str) -> str:
    """A vocabulary file of the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    let_workers_import(spark)
    return read_table(spark, tables_dir, "documents")


def learning_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that models may learn from."""
    return documents(spark, tables_dir).where(learning_part(F.col("doc_id"), PARTS, HELD_OUT))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each whole document, and whether they exceed a 512-token context."""
    counts = token_counts.token_counts(documents(spark, tables_dir), tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each document, decode the ids, and give digests of both."""
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe_tree.encode_texts(documents(spark, tables_dir), ranks)
    return byte_bpe_tree.decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer("word_bpe_49k.json"))


def token_record_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records, read the files back and list what they hold."""
    files = token_records.write_token_records(
        documents(spark, tables_dir), tokenizer("word_bpe_49k.json"), scratch_path(spark, "token-records"))
    return token_records.read_token_records(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a model of the judged ones that are not held out."""
    model = quality_model.fit(learning_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return quality_model.score(documents(spark, tables_dir), model).select(
        "doc_id", (~learning_part(F.col("doc_id"), PARTS, HELD_OUT)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language from centroids of those that are not held out."""
    model = language_id.fit(learning_documents(spark, tables_dir))
    return language_id.predict(documents(spark, tables_dir), model).select(
        "doc_id", (~learning_part(F.col("doc_id"), PARTS, HELD_OUT)).alias("held_out"),
        "lang_pred", "score", F.col("lang_rejected").alias("rejected"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose fingerprints of three-word shingles differ in at most three bits."""
    found = near_duplicates.near_duplicates(documents(spark, tables_dir), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document against the quality rules and apply the current policy."""
    return quality_rules.ledger(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STRICT).alias("kept"), "failures")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    let_workers_import(spark)
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model of six sevenths of them."""
    return language_model.log_probabilities(
        documents(spark, tables_dir), learning_part(F.col("doc_id"), parts=7, held_out=2))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the longer documents, those likest to the benchmark's texts first."""
    return importance_resampling.resample(
        documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), max_words=1)


def shingle_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles."""
    return minhash_duplicates.near_duplicates(documents(spark, tables_dir), shingle_words=3, percent=85)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
