"""postsift: a Spark-native toolkit for streams and archives of short social-media posts.

Posts are captured by keyword and language, their text is cleaned, hashtags are
harvested and counted per event-time window, posts are labelled with a lexicon
sentiment rule or a learned classifier, and results are written, compacted and
read back. Every operator is a function from DataFrame to DataFrame built from
Spark's own functions, so the same code serves batch tables and Structured
Streaming, and Catalyst plans it end to end.
"""

__version__ = "0.1.0"
