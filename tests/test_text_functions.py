"""Edge cases of the text transforms, one small DataFrame per case."""

import pytest
from pyspark.sql import functions as F

from postsift.functions import text as T

CASES = [
    (T.normalize_text, "Hello (World),  X", "hello world,  x"),
    (T.normalize_text, None, None),
    (lambda c: T.normalize_text(c, csv=True), "Hello (World),  X", "hello world,x"),
    (lambda c: T.normalize_text(c, csv=True), "a,sun", "a,sun"),
    (T.tokenize, " a  b ", ["a", "", "b"]),
    (T.tokenize, "", [""]),
    (T.tokenize, "\ta\tb c\n", ["a\tb", "c"]),
    (T.first_field, "a|b", "a"),
    (T.first_field, "a    b", "a"),
    (T.first_field, "a  |b", "a"),
    (T.first_field, "a   b", "a   b"),
    (T.first_field, "|b", ""),
    (T.repost_body, "RT @a: hi", "hi"),
    (T.repost_body, "RT @a: News: hi", "hi"),
    (T.repost_body, "thanks @a: hi", "hi"),
    (T.repost_body, "plain post", ""),
    (T.repost_body, "RT @a:hi", ""),
    (T.repost_body, "RT @a: one\nRT @b: two", "one"),
    (lambda c: T.repost_body(c, keep_originals=True), "RT @a: News: hi", "News: hi"),
    (lambda c: T.repost_body(c, keep_originals=True), "plain post", "plain post"),
    (lambda c: T.repost_body(c, keep_originals=True), "  RT @a: x", "  RT @a: x"),
    (T.strip_urls, "see http://x.y #tag", "see"),
    (T.strip_urls, "run httpd now", "run"),
    (T.strip_urls, "HTTP://X", "HTTP://X"),
    (T.strip_urls, "a http://x\nb", "a \nb"),
    (lambda c: T.strip_urls(c, keep_tail=True), "see http://x.y #tag", "see  #tag"),
    (lambda c: T.strip_urls(c, keep_tail=True), "bare http:// end", "bare http:// end"),
    (T.hashtag_candidates, "x #big_data (#ml) C# #a,b", "#big (#ml) C# #a,b"),
    (T.hashtag_candidates, "no tags", ""),
    (T.strip_dots, "#news...", "#news..."),
    (T.strip_dots, "#a\\.*b", "#ab"),
    (lambda c: T.strip_dots(c, all_dots=True), "#news...", "#news"),
    (lambda c: T.strip_dots(c, all_dots=True), "wait….", "wait…"),
    (T.text_hashtag_pieces, "#big (#ml) C# #a,b", ["#big", "#a", "b"]),
    (T.text_hashtag_pieces, "#x, #y", ["#x", "#y"]),
    (T.text_hashtag_pieces, "", []),
    (T.text_tags, "#BigData, #Food x", ["#bigdata,", "#food"]),
    (T.text_tags, "a\n#b", []),
    (T.harvest_tags, "x #big_data (#ml) #a,b #news...", ["#big", "#a", "b", "#news..."]),
]


@pytest.mark.parametrize("fn,value,expected", CASES)
def test_text_case(spark, fn, value, expected):
    df = spark.createDataFrame([(value,)], "t string")
    assert df.select(fn(F.col("t")).alias("r")).first()["r"] == expected
