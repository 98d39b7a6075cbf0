"""Documents without an id get a defined result from every operator that groups or learns by it."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postsift.llm import language_model, let_workers_import, near_duplicates
from postsift.llm.text_features import learning_part

#: Made up for the test.
SAME, OTHER = "one two three four five six seven eight", "quite another text that stands alone here"


@pytest.fixture(scope="module")
def docs(spark):
    let_workers_import(spark)
    return spark.createDataFrame([(None, SAME), (7, SAME), (3, SAME), (None, OTHER), (None, OTHER)], "doc_id long, text string")


def test_near_copies_link_without_an_id(docs):
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 3), (3, 3), (7, 3)]


def test_a_document_without_an_id_is_held_out(docs):
    held_out = docs.where(~learning_part(F.col("doc_id"), 4, 2))
    assert held_out.where("doc_id is null").count() == 3


def test_scores_without_an_id(docs):
    found = language_model.log_probabilities(docs, F.col("doc_id") > 0).collect()
    scores = {(r.n_tokens, r.held_out, round(r.score, 6)) for r in found}
    assert len(found) == 5 and len({s[2] for s in scores}) == 2
    assert sorted(r.held_out for r in found) == [False, False, True, True, True]


def test_no_table_cuts_a_shard_in_two():
    shards = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4, 4, 5]
    batches = [pa.record_batch({"shard": pa.array(shards[i:i + 2], pa.int64())}) for i in range(0, len(shards), 2)]
    tables = [t["shard"].to_pylist() for t in near_duplicates.whole_shards(iter(batches), 3)]
    assert sum(tables, []) == shards and len(tables) > 2
    assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))
