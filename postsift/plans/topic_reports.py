"""Reports on watched topics: a daily digest, and hashtags worth adding to a topic's terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.functions.time import utc_day
from postsift.operators import keywords as K
from postsift.operators import posts as P
from postsift.operators import sentiment as S
from postsift.operators.hashtags import distinct_folded_tags
from postsift.plans.keyword_reports import TOPIC_TERMS_SQL, TRACK_WATCH_TOPICS_SQL, watch_terms
from postsift.plans.sentiment_reports import SCORED_POSTS_SQL, lexicon
from postsift.schema import NEGATIVE, NEUTRAL, POSITIVE, VERY_POSITIVE
from postsift.sources.tables import feed_posts


def daily_topic_digest(spark: SparkSession, tables_dir: str, tags: int = 5) -> DataFrame:
    """Per topic and UTC day: posts, authors, their sentiment and the ``tags`` most used hashtags."""
    feed, terms = feed_posts(spark, tables_dir), watch_terms(spark, tables_dir)
    posts = P.distinct_posts(feed, "created_at", "user_id", "text", "hashtags").withColumn(
        "day", utc_day("created_at"))
    labelled = S.classify_sentiment(posts.drop("hashtags"), lexicon(spark, tables_dir))
    counts = (K.match_topics(labelled, terms, "post_id", "day", "user_id", "sentiment")
              .groupBy("topic", "day").agg(
                  F.count("*").alias("posts"), F.count_distinct("user_id").alias("authors"),
                  F.count_if(F.col("sentiment") == NEGATIVE).alias("negative"),
                  F.count_if(F.col("sentiment") == NEUTRAL).alias("neutral"),
                  F.count_if(F.col("sentiment").isin(POSITIVE, VERY_POSITIVE)).alias("positive")))
    uses = (K.match_topics(posts, terms, "post_id", "day", "hashtags")
            .select("topic", "day", F.explode(distinct_folded_tags("hashtags")).alias("tag"))
            .groupBy("topic", "day", "tag").agg(F.count("*").alias("n")))
    most_used = Window.partitionBy("topic", "day").orderBy(F.desc("n"), "tag")
    top = (uses.withColumn("place", F.row_number().over(most_used)).where(F.col("place") <= tags)
           .groupBy("topic", "day")
           .agg(F.array_sort(F.collect_list(F.struct("place", "tag")))["tag"].alias("top_tags")))
    return (counts.join(top, ["topic", "day"], "left")
            .withColumn("top_tags", F.coalesce("top_tags", F.array().cast("array<string>"))))


def suggest_watch_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags of a topic's posts that its terms lack, with how typical of the topic they are."""
    terms = watch_terms(spark, tables_dir)
    posts = P.distinct_posts(feed_posts(spark, tables_dir), "text", "hashtags")
    tag = F.explode(distinct_folded_tags("hashtags")).alias("tag")
    everywhere = posts.select(tag).groupBy("tag").agg(F.count("*").alias("all_posts"))
    matches = K.match_topics(posts, terms, "post_id", "hashtags")
    sizes = matches.groupBy("topic").agg(F.count("*").alias("matching"))
    tracked = K.topic_terms(terms).where(F.col("term").startswith("#")).select(
        "topic", F.expr("substring(term, 2)").alias("tag"))
    found = (matches.select("topic", tag).groupBy("topic", "tag").agg(F.count("*").alias("topic_posts"))
             .join(tracked, ["topic", "tag"], "left_anti").join(everywhere, "tag").join(sizes, "topic"))
    total = posts.agg(F.count("*")).scalar()
    lift = F.col("topic_posts") / F.col("matching") / (F.col("all_posts") / total)
    return found.select("topic", "tag", "topic_posts", "all_posts", lift.alias("lift"))


_POST_TAGS_SQL = """(SELECT DISTINCT post_id, tag FROM (
  SELECT post_id, lower(unnest(hashtags)) AS tag FROM feed_posts) WHERE tag IS NOT NULL)"""
DAILY_TOPIC_DIGEST_SQL = f"""
WITH m AS (SELECT topic, post_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day
           FROM ({TRACK_WATCH_TOPICS_SQL})),
p AS (SELECT post_id, sentiment FROM {SCORED_POSTS_SQL}),
a AS (SELECT post_id, any_value(user_id) AS user_id FROM feed_posts GROUP BY post_id),
c AS (SELECT topic, day, count(*) AS posts, count(DISTINCT user_id) AS authors,
             count(*) FILTER (sentiment = 'NEGATIVE') AS negative,
             count(*) FILTER (sentiment = 'NEUTRAL') AS neutral,
             count(*) FILTER (sentiment IN ('POSITIVE', 'VERY_POSITIVE')) AS positive
      FROM m JOIN p USING (post_id) JOIN a USING (post_id) GROUP BY ALL),
u AS (SELECT topic, day, tag, count(*) AS n FROM m JOIN {_POST_TAGS_SQL} USING (post_id) GROUP BY ALL),
t AS (SELECT topic, day, list(tag ORDER BY n DESC, tag)[1:5] AS top_tags FROM u GROUP BY ALL)
SELECT topic, day, posts, authors, negative, neutral, positive, coalesce(top_tags, []) AS top_tags
FROM c LEFT JOIN t USING (topic, day)"""
SUGGEST_WATCH_TERMS_SQL = f"""
WITH m AS (SELECT topic, post_id FROM ({TRACK_WATCH_TOPICS_SQL})),
s AS (SELECT topic, count(*) AS matching FROM m GROUP BY topic),
e AS (SELECT tag, count(*) AS all_posts FROM {_POST_TAGS_SQL} GROUP BY tag),
u AS (SELECT topic, tag, count(*) AS topic_posts FROM m JOIN {_POST_TAGS_SQL} USING (post_id) GROUP BY ALL)
SELECT topic, tag, topic_posts, all_posts, (topic_posts / matching)
       / (all_posts / (SELECT count(DISTINCT post_id) FROM feed_posts)) AS lift
FROM u JOIN e USING (tag) JOIN s USING (topic)
WHERE (topic, '#' || tag) NOT IN (SELECT (topic, term) FROM {TOPIC_TERMS_SQL} WHERE term IS NOT NULL)"""
