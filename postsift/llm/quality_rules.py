"""Quality rules kept as a ledger: measurements and one bit for each rule that a text fails.

Every rule is evaluated once. A policy is a version name and the bits that reject a text, so a new
policy, or the effect of leaving a rule out, needs bit operations on the ledger and no text. All
work is done by Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
#: Distinct words are counted in stretches of so many words, as their share falls with a text's length.
STRETCH = 10_000

#: Each rule's condition to fail, over the columns of ``measured``; its place here is its bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "few_distinct_words": "n_words >= 50 and 10 * n_distinct_words < n_words",
    "shouting": "2 * n_upper > word_chars",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 30 * n_words",
}


@dataclass(frozen=True)
class Policy:
    version: str
    rules: tuple[str, ...]

    @property
    def bits(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STRICT = Policy("2024-1", tuple(RULES))


def repeated_words(text_with_words: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows that occur twice or more.

    Windows are compared by a 64-bit hash. Most texts repeat none, which the number of distinct
    hashes tells. In others the hashes are sorted with their windows' places, which brings repeats
    together, and each repeated window adds those of its three words that the one before did not
    cover.
    """
    windows = F.when(F.size("words") > 2, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    hashed = text_with_words.withColumn("windows", windows)
    with_places = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("place")))
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(with_places))

    repeated = F.filter("ordered", lambda w, j: (w.hash == F.get("ordered", j + 1).hash)
                        | (w.hash == F.get("ordered", j - 1).hash))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w.place)),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
        lambda a, i: F.struct((a.n + F.least(F.lit(3).cast("long"), i - a.last)).alias("n"), i.alias("last")),
        lambda a: a.n)
    return (hashed.withColumn("ordered", ordered)
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
            .drop("windows", "ordered"))


def distinct_words() -> Column:
    """Distinct words of each stretch of ``words``, summed over the whole text."""
    def distinct(words: Column) -> Column:
        return F.size(F.array_distinct(words)).cast("long")

    starts = F.sequence(F.lit(1), F.size("words"), F.lit(STRETCH))
    summed = F.aggregate(starts, F.lit(0).cast("long"), lambda n, i: n + distinct(F.slice("words", i, STRETCH)))
    return F.when(F.size("words") > STRETCH, summed).otherwise(distinct(F.col("words")))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and what the rules look at, for every row of ``docs`` (``doc_id``, ``text``)."""
    def count(column: Column) -> Column:
        return column.cast("long")

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = texts.withColumn("words", F.array_remove(F.split("text", BLANKS), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    return repeated_words(words.withColumn("lines", lines)).select(
        "doc_id", count(F.size("words")).alias("n_words"),
        count(F.length(F.array_join("words", ""))).alias("word_chars"),
        count(F.regexp_count("text", F.lit(SYMBOLS))).alias("n_symbols"),
        count(F.size("lines")).alias("n_lines"),
        count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        "n_repeat_words", distinct_words().alias("n_distinct_words"),
        count(F.length(F.regexp_replace("text", r"[^\p{Lu}]+", ""))).alias("n_upper"))


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every row with ``failures``, the bits of the rules it fails.

    Null and empty texts measure 0 throughout. Repeated rows give a row each, and columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    return measured(docs).withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: Policy) -> Column:
    return F.col("failures").bitwiseAND(F.lit(policy.bits)) == 0


def ablations(entries: DataFrame, policies: list[Policy]) -> DataFrame:
    """For each policy and each of its rules: ``failed`` and ``failed_only``, texts that it alone rejects.

    The ledger is first counted by its bits, so the policies see one row for each combination.
    """
    combinations = entries.groupBy("failures").agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(
        F.struct(F.lit(p.version).alias("policy"), F.lit(rule).alias("rule"),
                 F.lit(p.bits).cast("long").alias("bits"),
                 F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
        for p in policies for rule in p.rules)))
    failed = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    alone = F.col("failures").bitwiseAND(F.col("r.bits")) == F.col("r.bit")
    return (combinations.select("failures", "n", rules.alias("r")).groupBy("r.policy", "r.rule")
            .agg(F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("failed_only")))
