"""Every query with an SQL statement of its result returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

import support
from marquee.operators import sql
from marquee.plans import jobs
from marquee.streaming import jobs as stream_jobs

SMALL_SCALE = "sf0.001"
# Tables with nulls, exact repeats and repeated keys.
ODD = "odd"
ODD_QUERIES = ["catalog_with_genres", "user_history", "session_summaries", "latest_user_messages",
               "current_vectors", "upsert_ratings", "apply_preference_requests", "admit_users",
               "similar_movies", "semantic_search", "parse_predictions", "ground_selections",
               "recommend_from_history", "franchise_candidates", "search_titles", "cascade_orphans",
               "append_watch_events", "delete_chat_sessions", "session_tail", "preference_match_score",
               "build_memory_records", "movie_features", "load_catalog", "attribute_viewings", "also_watched",
               "evaluate_predictions", "replay_request_log", "reconcile_vector_index", "stream_trending_movies",
               "backtest_recommendations"]


def _check(spark, scale, name):
    folder = support.data_dir(scale)
    job = getattr(jobs, name, None) or getattr(stream_jobs, name)
    got = support.spark_rows(job(spark, folder))
    want = support.duck_rows(folder, sql.load(name))
    problem = support.diff(got, want)
    assert problem is None, f"{name} at {scale}: {problem}"


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_statement(spark, name):
    _check(spark, SMALL_SCALE, name)
