"""Approximate neighbour searches: exact scores and recall against exact search."""

from __future__ import annotations

import support
from marquee.plans import jobs

SCALE = "sf0.01"


def _check(exact, approx, key):
    e = {(r[0], r[key]): r.score for r in exact.collect()}
    a = approx.collect()
    got = {(r[0], r[key]): r.score for r in a}
    assert len(got) == len(a)
    common = set(e) & set(got)
    assert len(common) >= 0.9 * len(e)
    for pair in common:
        assert abs(e[pair] - got[pair]) <= 1e-6 * max(1.0, abs(e[pair]))


def test_semantic_search_approx_recall(spark):
    root = support.data_dir(SCALE)
    _check(jobs.semantic_search(spark, root), jobs.semantic_search_approx(spark, root), "movie_id")


def test_similar_movies_approx_recall(spark):
    root = support.data_dir(SCALE)
    _check(jobs.similar_movies(spark, root), jobs.similar_movies_approx(spark, root), "neighbor_id")
