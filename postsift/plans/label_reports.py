"""Jobs over annotator judgements (``post_labels``) and the lexicon rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postsift.operators import labels as L
from postsift.operators import posts as P
from postsift.operators.sentiment import classify_sentiment
from postsift.sources.lexicon import clean_lexicon
from postsift.sources.tables import LEXICON, POST_LABELS, feed_posts, read_table


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POST_LABELS)


def consensus_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.consensus(_labels(spark, tables_dir))


# Each annotator's latest judgement of a post, skipped ones dropped.
COUNTING_JUDGEMENTS_SQL = """(SELECT post_id, annotator, label FROM (
    SELECT post_id, annotator, arg_max(label, labelled_at) AS label
    FROM (SELECT DISTINCT * FROM post_labels) GROUP BY post_id, annotator)
  WHERE label IS NOT NULL)"""
CONSENSUS_LABELS_SQL = f"""
SELECT post_id, CAST(count(*) AS INTEGER) AS annotators,
       CASE WHEN min(label) = max(label) THEN min(label) END AS label,
       min(label) = max(label) AS agreed
FROM {COUNTING_JUDGEMENTS_SQL} GROUP BY post_id"""


def annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.agreement_by_annotator(_labels(spark, tables_dir))


ANNOTATOR_AGREEMENT_SQL = f"""
WITH j AS {COUNTING_JUDGEMENTS_SQL},
p AS (SELECT post_id, count(*) AS k, min(label) = max(label) AS same FROM j GROUP BY post_id)
SELECT annotator, count(*) AS judged, count(*) FILTER (WHERE k > 1) AS shared,
       count(*) FILTER (WHERE k > 1 AND same) AS agreed
FROM j JOIN p USING (post_id) GROUP BY annotator"""


def evaluate_rule_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = P.distinct_posts(feed_posts(spark, tables_dir), "text")
    examples = L.agreed_examples(_labels(spark, tables_dir), posts)
    lexicon = clean_lexicon(read_table(spark, tables_dir, LEXICON))
    return L.confusion(classify_sentiment(examples, lexicon))


def label_coverage_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = P.distinct_posts(feed_posts(spark, tables_dir), "created_at")
    return L.coverage_by_day(posts, _labels(spark, tables_dir))


LABEL_COVERAGE_PER_DAY_SQL = f"""
WITH c AS ({CONSENSUS_LABELS_SQL})
SELECT CAST(to_timestamp(epoch_us(p.created_at) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS posts, count(c.agreed) AS judged, count(*) FILTER (WHERE c.agreed) AS agreed
FROM (SELECT post_id, any_value(created_at) AS created_at FROM feed_posts GROUP BY post_id) p LEFT JOIN c USING (post_id)
GROUP BY ALL"""


def _evaluate_sql() -> str:
    from postsift.plans.sentiment_reports import SCORED_POSTS_SQL
    return f"""
WITH c AS ({CONSENSUS_LABELS_SQL})
SELECT c.label, l.sentiment AS predicted, count(*) AS posts
FROM c JOIN {SCORED_POSTS_SQL} l USING (post_id) WHERE c.agreed GROUP BY ALL"""


EVALUATE_RULE_SENTIMENT_SQL = _evaluate_sql()
