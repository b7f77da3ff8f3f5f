"""Physical plans: no pairing of every row with every row, no row-at-a-time
Python, and scans that read only the needed columns."""

from __future__ import annotations

import pytest

import support
from marquee.plans import jobs

QUERIES = ["catalog_with_genres", "user_history", "search_titles", "seed_movies", "latest_watches",
           "franchise_candidates", "recommend_from_history", "semantic_search", "session_summaries",
           "upsert_ratings", "preference_profile", "similar_movies"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_or_row_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, support.data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_scans_are_pruned(spark):
    plan = _plan(jobs.user_ratings(spark, support.data_dir("sf0.001")))
    assert "movie_id:bigint,title:string,poster_url:string>" in plan
    assert "overview" not in plan


@pytest.mark.parametrize("name", ["seed_movies", "session_summaries", "similar_movies"])
def test_top_k_is_limited_before_the_shuffle(spark, name):
    df = getattr(jobs, name)(spark, support.data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["preference_match_score", "search_titles"])
def test_many_rows_of_a_result_arise_last(spark, name):
    """Pairs of users or searches with movies are never shuffled or joined."""
    plan = _plan(getattr(jobs, name)(spark, support.data_dir("sf0.001")))
    last = plan.index("Generate explode")
    assert "Exchange" not in plan[:last] and "Join" not in plan[:last]
