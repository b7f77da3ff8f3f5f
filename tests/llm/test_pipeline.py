"""Pipeline stages on documents made up here, with null and repeated ids."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline
from marquee.llm import repeated_text, simhash, token_files


def _text(seed):
    return " ".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=60))


def _rows(df):
    return sorted(((row.doc_id, row.text) for row in df.collect()), key=str)


def test_near_duplicates_with_null_and_repeated_ids(spark):
    a, b, c, d, e, f = map(_text, range(6))
    rows = [(None, a), (None, b), (1, c), (1, d), (1, d), (3, e), (2, e), (None, e), (None, f), (None, f)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert _rows(kept) == sorted([(None, a), (None, b), (1, c), (1, d), (2, e), (None, f)], key=str)


def test_benchmark_items_under_null_and_repeated_ids(spark):
    item, clean = _text(10), _text(11)
    folder = tempfile.mkdtemp(prefix="marquee-test-")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (None, clean), (1, item), (1, clean)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_items(spark, docs, folder)
    assert _rows(kept) == sorted([(None, clean), (1, clean)], key=str)


CLASHING = ["measures", "failed_rules", "_words", "_row", "_id", "copy", "shard", "document", "key", "size", "doc"]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, _text(10))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def _sentences(seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(60))


def test_stages_keep_columns_with_any_name(spark, folder):
    schema = "doc_id long, text string, source string, " + ", ".join(f"{name} int" for name in CLASHING)
    docs = spark.createDataFrame([(at, _sentences(at), "s", *range(len(CLASHING))) for at in range(30)], schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names
        assert kept.select(*CLASHING).distinct().collect() == [tuple(range(len(CLASHING)))]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
@pytest.mark.parametrize("n", [0, 40])
def test_run(spark, folder, n):
    rows = [(at, _sentences(at % 35), f"s{at % 2}") for at in range(n)] + [(99, _text(10), "s0"), (98, None, None)][: n or 0]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert {row.doc_id for row in found} <= set(range(35)) and bool(found) == bool(n)
    # The files hold the shuffled mix, not documents in the order of their ids.
    ids = [row.doc_id for row in found]
    assert not n or ids != sorted(ids)


def test_ids_keep_their_value_beside_null_ones(spark):
    big, text = 2**60 + 1, _sentences(1)
    docs = spark.createDataFrame([(None, text), (big, text + " x"), (big + 1, None)], "doc_id long, text string").coalesce(1)
    ids = {None, big, big + 1}
    assert {row.id for row in simhash.fingerprints(docs).collect()} == ids
    assert {row.id: len(row.kept) for row in repeated_text.without_repeats(docs).collect()} == {None: 0, big: 2, big + 1: 0}
    if "TOKENIZER_DIR" in os.environ:
        store = token_files.write_tokens(docs, f"{os.environ['TOKENIZER_DIR']}/{token_files.TOKENIZER}")
        assert {row.doc_id for row in token_files.map_documents(spark, store, lambda ids: (len(ids),), "n long").collect()} == ids
