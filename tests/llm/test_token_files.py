"""Token stores give back exactly what the tokenizer made."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from marquee.llm import token_files

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_files.TOKENIZER)
needs_tokenizer = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer")


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=40))
def test_packed_ranks_come_back(ranks):
    ranks = np.array(ranks, np.uint32)
    assert token_files.unpack(*token_files.pack(ranks), len(ranks)).tolist() == ranks.tolist()


@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 70000), max_size=9), max_size=6))
def test_documents_packed_together_are_as_if_packed_alone(docs):
    counts = np.array([len(doc) for doc in docs], np.int64)
    ranks = np.array([rank for doc in docs for rank in doc], np.uint32)
    control, data = token_files.pack_all(ranks, counts)
    assert list(zip(control, data)) == [token_files.pack(np.array(doc, np.uint32)) for doc in docs]
    assert token_files.unpack_all(control, data, counts).tolist() == ranks.tolist()


@needs_tokenizer
@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from(list("ab's1.!\n\t  　\x1cé#")), max_size=14))
def test_pieces_give_the_tokenizers_ids(text):
    encoder = token_files.encoder(PATH)
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text])[0], encoder.kind).tolist() == [*want, 2]


@needs_tokenizer
def test_store_round_trip(spark):
    texts = [None, "", "one two  three   four", "é\n \n x ", "again again " * 3000, *(f"text {at} of many" for at in range(300))]
    rows = [(at * 2, text, "extra") for at, text in enumerate(texts)][::-1]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    folder = token_files.write_tokens(docs, PATH)
    found = token_files.map_documents(spark, folder, lambda ids: (zlib.crc32(ids.tobytes()),), "crc long").orderBy("doc_id").collect()
    plain, start = token_files.encoder(PATH).tokenizer, 0
    for row, (key, text, _) in zip(found, rows[::-1], strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], np.uint32)
        assert (row.doc_id, row.start, row.n_tokens, row.crc) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@needs_tokenizer
def test_repeated_null_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    read = lambda table: token_files.map_documents(spark, token_files.write_tokens(table, PATH), lambda ids: (len(ids),), "n long").orderBy("start").collect()
    assert [(row.doc_id, row.start) for row in read(docs)] == [(None, 0), (1, 2), (1, 4)]
    assert read(docs.limit(0)) == []
