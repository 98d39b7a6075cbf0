import os

import pytest

from postsift.llm import let_workers_import

#: Made-up texts with what may trip a tokenizer or a word splitter.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "don't STOP!! at 12,5% or ½", "tab\tand\x0bfeed\x0c end ",
    "a\x1cb \x1d c", "wide blank  and line", "é and ́ alone", "漢字 かな 한국어 слово",
    "<|endoftext|> in<|endoftext|>side <|startoftext|>", "emoji 👩‍👩‍👧 x", "same words same words same words",
    "no-blank-" * 3000, "long " * 6000, ("Übergröße, naïve café. " * 900) + "end",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """One row for each odd text, one row repeated, and columns that clash with results."""
    let_workers_import(spark)
    rows = [(i, t, 1, "x", 0.5) for i, t in enumerate(ODD_TEXTS)] + [(14, ODD_TEXTS[14], 1, "x", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, start string, score double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]
