"""Mixes of small made-up sources."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from marquee.llm import mixing, queries


def test_targets_are_shared_again():
    assert mixing.targets([100, 100, 100], [1, 2, 3], 300) == pytest.approx([50, 100, 150])
    assert mixing.targets([1000, 10, 10], [1, 2, 3], 1020) == pytest.approx([960, 30, 30])
    assert mixing.targets([0, 5], [1, 1], 5) == pytest.approx([0, 5])


def test_quotas_are_exact():
    quotas = mixing.split_quotas([100, 0, 7, 33], 8)
    assert quotas.sum(axis=0).tolist() == [100, 0, 7, 33]
    assert set(quotas.sum(axis=1)) <= {17, 18}
    assert mixing.split_quotas([100, 0, 7, 33], 8).tolist() == quotas.tolist()


def test_sources_come_near_their_targets(spark):
    pick = random.Random(2)
    sizes = {"a": 900, "b": 60, "c": 40, None: 200}
    rows, key = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            key += 1
            rows.append((key, " ".join(["w"] * pick.randrange(80)) or None, source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(mixing.word_counts(docs), block_words=500)
    mixed = mixing.mix(docs, plan).select("document.*", "copy", "shard").collect()
    assert mixed == mixing.mix(docs, plan).select("document.*", "copy", "shard").collect()
    size = {key: len((text or "").split()) for key, text, _ in rows}
    assert {share.source: share.size for share in plan} == {name: sum(size[key] for key, _, source in rows if source == name) for name in sizes}
    for share in plan:
        taken = sum(size[row.doc_id] for row in mixed if row.source == share.source)
        assert abs(taken - share.target) <= 8
    assert max(Counter(row.doc_id for row in mixed).values()) <= 3
    assert len({row.shard for row in mixed}) == mixing.SHARDS


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", None), (1, "a b c", "x", None), (None, None, "y", None)], "doc_id long, text string, source string, copy_note string")
    assert mixing.mix_documents(docs).count() == 3
    assert mixing.mix_documents(docs.limit(0)).columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_documents_without_ids_are_drawn_one_by_one(spark):
    rows = [(None, f"w{at} " * 10, "a" if at % 2 else "b") for at in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(mixing.word_counts(docs), block_words=300)
    mixed = mixing.mix(docs, plan).groupBy("document.source").count().collect()
    assert {row.source: 10 * row["count"] for row in mixed} == pytest.approx({share.source: share.target for share in plan}, abs=10)


def test_a_shard_takes_what_its_quota_says(spark, monkeypatch):
    docs = spark.createDataFrame([(at, "w " * 10, "a") for at in range(400)], "doc_id long, text string, source string")
    plan = mixing.plan_mix(mixing.word_counts(docs), block_words=100)
    whole = mixing.mix(docs, plan, shards=4).count()
    split = mixing.split_quotas
    monkeypatch.setattr(mixing, "split_quotas", lambda *args: split(*args) * [[1], [1], [0], [1]])
    less = mixing.mix(docs, plan, shards=4).groupBy("shard").count().collect()
    assert {row.shard for row in less} == {0, 1, 3}
    assert 0.6 * whole < sum(row["count"] for row in less) < 0.9 * whole


def test_repeated_rows_are_reported_one_by_one(spark, tmp_path):
    rows = [(1, "a b c", "x")] * 2 + [(None, "d e", "x"), (None, "f", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.mix_sources(spark, str(tmp_path)).collect()
    assert sorted((row.doc_id or 0, row["size"]) for row in found) == [(0, 1), (0, 2), (1, 3), (1, 3)]
    assert all(row.taken % row["size"] == 0 and row.taken <= 3 * row["size"] for row in found)
