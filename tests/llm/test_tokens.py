"""Token jobs against the tokenizer libraries themselves, and exact round trips."""

import base64
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postsift.llm import byte_bpe_tree, packing, token_counts, token_records
from postsift.llm.word_tokens import WordTokens
from postsift.session import scratch_path
from tests.llm.conftest import ODD_TEXTS

TRICKY = st.text(st.sampled_from("aB's .,\n\t\x1c é́ß1²_<|>漢-"), max_size=60)


def texts_by_row(docs):
    return sorted((r.doc_id, r.text or "") for r in docs.collect())


@pytest.mark.parametrize("name,keeps_blanks", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_word_tokens_equal_the_library(vocabularies, name, keeps_blanks):
    path = os.path.join(vocabularies, name)
    own, library = WordTokens(path, keeps_blanks), Tokenizer.from_file(path)

    @settings(max_examples=400, deadline=None)
    @given(TRICKY)
    def check(text):
        assert np.frombuffer(own.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids

    check()
    for text in ODD_TEXTS:
        assert np.frombuffer(own.ids(text), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_counts_of_chunked_texts(odd_docs, no_docs, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = [(i, len(t.encode()), len(library.encode(t).ids)) for i, t in texts_by_row(odd_docs)]
    for chunk_chars, overlap in ((16_384, 128), (100, 4)):
        got = token_counts.token_counts(odd_docs, path, chunk_chars, overlap).collect()
        assert sorted(map(tuple, got)) == want
    assert token_counts.token_counts(no_docs, path).count() == 0


def test_tree_encoding_equals_the_library_and_decodes(odd_docs, no_docs, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe_tree.SPLIT, mergeable_ranks=ranks, special_tokens={})
    tree = byte_bpe_tree.TreeEncoder(path, leaf_chars=7, window=1)
    for text in ODD_TEXTS:
        assert tree.encode((text or "")[:3000]).tolist() == library.encode_ordinary((text or "")[:3000])
    rows = byte_bpe_tree.decode_ids(byte_bpe_tree.encode_texts(odd_docs, path), path).collect()
    assert sorted((r.doc_id, bytes(r.decoded).decode()) for r in rows) == texts_by_row(odd_docs)
    assert byte_bpe_tree.encode_texts(no_docs, path).count() == 0


def test_step_groups_fill_across_partitions(spark, sf001, vocabularies):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").repartition(7)
    packed = packing.pack_documents(docs, f"{vocabularies}/word_bpe_49k.json", step_tokens=16_384)
    sizes = {}
    for r in packed.select("window", "step_group", "sequence_id").distinct().collect():
        groups = sizes.setdefault(r.window, {})
        groups[r.step_group] = groups.get(r.step_group, 0) + r.window
    for groups in sizes.values():
        assert {groups[g] for g in sorted(groups)[:-1]} <= {16_384} and groups[max(groups)] <= 16_384
    assert len({g for groups in sizes.values() for g in groups}) == sum(map(len, sizes.values()))


def test_packing_places_every_token_once(odd_docs, no_docs, vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    own = WordTokens(path, keeps_blanks=False)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(odd_docs.dropDuplicates(["doc_id"]), path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(ODD_TEXTS):
        ids, at = own.ids(text) + packing.END_ID, 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids) // 4)
            at += p.length
            assert zlib.crc32(ids[4 * p.start:4 * at]) == p.ids_crc32
        assert at == len(ids) // 4
    for rows in sequences.values():
        at = 0
        for p in sorted(rows, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= rows[0].window <= 2048
    assert packing.pack_documents(no_docs, path).count() == 0


def test_records_are_read_back_in_order_and_by_number(spark, odd_docs, no_docs, vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    own = WordTokens(path, keeps_blanks=False)
    files = token_records.write_token_records(odd_docs, path, scratch_path(spark, "records"))
    start = 0
    for r in token_records.read_token_records(files).orderBy("start").collect():
        assert bytes(r.ids) == own.ids(ODD_TEXTS[r.doc_id]) + (2).to_bytes(4, "little")
        assert r.start == start
        start += r.n_tokens
    one = files.first()
    in_order = [(i, ids.tolist()) for i, ids in token_records.records(one.path)]
    shuffled = list(range(one.n_records))[::-1]
    assert [(i, ids.tolist()) for i, ids in token_records.records_at(one.path, shuffled)] == in_order[::-1]
    assert token_records.read_token_records(
        token_records.write_token_records(no_docs, path, scratch_path(spark, "records"))).count() == 0


def test_a_document_without_id_comes_first_and_stays_without(spark, odd_docs, vocabularies):
    docs = odd_docs.selectExpr("nullif(doc_id, 4) AS doc_id", "text")
    files = token_records.write_token_records(
        docs, f"{vocabularies}/word_bpe_49k.json", scratch_path(spark, "records"))
    read = token_records.read_token_records(files).orderBy("start").collect()
    assert [r.doc_id for r in read] == [None, 0, 1, 2, 3, *range(5, 15), 14, *range(15, docs.count() - 1)]


def test_a_damaged_record_is_noticed():
    import io
    whole = token_records.record(7, 2, b"\1\0\2\0")
    assert token_records.parsed(token_records.next_payload(io.BytesIO(whole)))[0] == 7
    with pytest.raises(ValueError):
        token_records.next_payload(io.BytesIO(whole[:-6] + b"\7" + whole[-5:]))
