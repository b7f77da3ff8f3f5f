"""Blocked scoring equals a plain comparison of all vectors, however the rows
fall into blocks and chunks."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.operators import blocked

SCHEMA = "id long, idx array<int>, w array<double>, group string, part string"


def _rows(n, seed):
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        idx = sorted(pick.sample(range(12), pick.randrange(0, 5)))
        rows.append((i, idx, [pick.choice([0.25, 0.5, 1.0]) for _ in idx], pick.choice(["a", "b", None]),
                     pick.choice(["hot", "hot", "hot", "x", "y"])))
    return rows


def _plain(left, right, k, threshold, same_table=False, by_part=False):
    found = []
    for i, idx, w, group, part in left:
        scores = []
        for j, jdx, v, other, where in right:
            if (same_table and i == j) or (group is not None and group == other) or (by_part and part != where):
                continue
            theirs = dict(zip(jdx, v))
            score = sum(x * theirs.get(t, 0.0) for t, x in zip(idx, w))
            if threshold is None or score >= threshold:
                scores.append((-score, j))
        found += [(i, j, -s) for s, j in sorted(scores)[:k]]
    return sorted(found)


def _merged(df, k):
    """The best ``k`` of what the groups returned."""
    best = {}
    for left, right, score in map(tuple, df.collect()):
        best.setdefault(left, []).append((-score, right))
    return sorted((left, right, -s) for left, pairs in best.items() for s, right in sorted(pairs)[:k])


@pytest.fixture
def small(monkeypatch):
    monkeypatch.setattr(blocked, "CHUNK_ROWS", 4)


def test_self_pairs(spark, small):
    rows = _rows(60, 1)
    df = spark.createDataFrame(rows, SCHEMA)
    assert _merged(blocked.self_pairs(df, k=3, threshold=0.2, block_rows=9), 3) == _plain(rows, rows, 3, 0.2, True)
    assert sorted(map(tuple, blocked.self_pairs(df, threshold=0.3).collect())) == _plain(rows, rows, None, 0.3, True)


def test_partitioned_pairs_give_each_value_its_own_blocks(spark, small):
    left, right = _rows(40, 2), [(i + 100, *rest) for i, *rest in _rows(70, 3)]
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (left, right)]
    got = blocked.partitioned_pairs(*frames, "part", k=4, block_rows=10)
    assert _merged(got, 4) == _plain(left, right, 4, None, by_part=True)


def _group(n, terms=40):
    """One group of the kernel: two blocks of random vectors of length 1."""
    draw = np.random.default_rng(5)
    rows = []
    for i in range(n):
        w = draw.random(6) ** 4
        rows.append((i, np.sort(draw.choice(terms, 6, replace=False)), w / np.sqrt((w ** 2).sum()), i % 2, 0, 1))
    return pd.DataFrame(rows, columns=["id", "idx", "w", "block", "bi", "bj"])


def test_most_pairs_of_a_top_k_are_ruled_out_by_their_bound(monkeypatch):
    monkeypatch.setattr(blocked, "BOUND_COLUMNS", 24)  # fewer than there are terms
    scored, plain = [], blocked._scores
    monkeypatch.setattr(blocked, "_scores", lambda mat, right, r, c: scored.append(r.size) or plain(mat, right, r, c))
    rows = _group(600)
    got = pd.concat(blocked._kernel(3, 0.1, True)(iter([rows])))
    vectors = np.zeros((600, 40))
    for i, (idx, w) in enumerate(zip(rows["idx"], rows["w"])):
        vectors[i, idx] = w
    best = {i: sorted((j for j in range(1 - i % 2, 600, 2)), key=lambda j: -(vectors[i] @ vectors[j]))[:3] for i in range(600)}
    assert sorted(zip(got["left_id"], got["right_id"])) == sorted((i, j) for i, js in best.items() for j in js)
    assert sum(scored) < 600 * 300 / 4


@pytest.mark.parametrize("columns", [2, 8, 30])
def test_coarse_bounds_spare_finer_ones_and_lose_no_pair(monkeypatch, columns):
    monkeypatch.setattr(blocked, "COARSE_COLUMNS", columns)
    monkeypatch.setattr(blocked, "BOUND_COLUMNS", 36)
    monkeypatch.setattr(blocked, "BOUND_ROWS", 20)
    rows = _group(300)
    vectors = np.zeros((300, 40))
    for i, (idx, w) in enumerate(zip(rows["idx"], rows["w"])):
        vectors[i, idx] = w
    got = pd.concat(blocked._kernel(2, 0.1, True)(iter([rows])))
    best = {i: sorted((j for j in range(1 - i % 2, 300, 2)), key=lambda j: -(vectors[i] @ vectors[j]))[:2] for i in range(300)}
    assert sorted(zip(got["left_id"], got["right_id"])) == sorted((i, j) for i, js in best.items() for j in js)


def test_pairs_above_a_threshold_leave_a_task_in_parts(monkeypatch):
    monkeypatch.setattr(blocked, "CHUNK_ROWS", 10)
    parts = list(blocked._kernel(None, 0.0, True)(iter([_group(60)])))
    assert sum(map(len, parts)) == 2 * 30 * 30 and max(map(len, parts)) <= 100


def test_a_score_known_to_be_reached_spares_exact_scores(monkeypatch):
    monkeypatch.setattr(blocked, "BOUND_COLUMNS", 24)
    scored, plain = [], blocked._scores
    monkeypatch.setattr(blocked, "_scores", lambda mat, right, r, c: scored.append(r.size) or plain(mat, right, r, c))
    rows = _group(600)
    monkeypatch.setattr(blocked, "BOUND_ROWS", 3)  # nothing is found out from the first rows alone
    first = pd.concat(blocked._kernel(3, 0.1, True)(iter([rows])))
    before = sum(scored)
    scored.clear()
    again = pd.concat(blocked._kernel(3, 0.1, True)(iter([rows.assign(reached=rows["id"].map(first.groupby("left_id")["score"].min()))])))
    assert sorted(zip(again["left_id"], again["right_id"])) == sorted(zip(first["left_id"], first["right_id"]))
    assert sum(scored) < before / 2


def test_dense_pairs(spark, monkeypatch):
    """Also over several tiles and blocks, with equal vectors and long lists."""
    pick = random.Random(5)
    rows = [[(i, [0, 1, 2], [pick.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(3)], None, "x") for i in range(n)] for n in (40, 60)]
    left, right = (spark.createDataFrame(r, SCHEMA) for r in rows)
    monkeypatch.setattr(blocked, "TILE_COLUMNS", 7)
    monkeypatch.setattr(blocked, "TILE_ROWS", 6)
    monkeypatch.setattr(blocked, "DENSE_BYTES", 8 * 3 * 25)
    for k in (3, 80):
        assert _merged(blocked.dense_pairs(left, right, k, 3), k) == _plain(*rows, k, None)
    assert blocked.dense_pairs(left, right.limit(0), 3, 3).count() == 0


def test_few_rows_leave_a_dense_search(spark):
    """The right rows of a small search are in one block, so no more than the
    result leaves the tasks, however many cores there are."""
    right = spark.range(2000).select("id", F.array(F.sin("id"), F.cos("id")).alias("w"))
    assert blocked.dense_pairs(right.limit(50), right, 10, 2).count() == 500
