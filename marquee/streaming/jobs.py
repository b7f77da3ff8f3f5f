"""Streaming jobs over a folder of tables: each reads its log as a stream,
runs until everything available is processed, and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import materialize, run_folder
from marquee.sources.tables import Tables
from marquee.streaming import streams
from marquee.streaming.sinks import read_stream


def stream_watch_events(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return streams.stream_watch_events(read_stream(spark, root, "api_requests"), t.watch_history,
                                       run_folder(spark, "stream_watch_events"))


def stream_trending_movies(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_trending_movies(read_stream(spark, root, "watch_history"), Tables(spark, root).movies,
                                          run_folder(spark, "stream_trending_movies"))


def stream_rating_upserts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return streams.stream_rating_upserts(read_stream(spark, root, "api_requests"), t.ratings,
                                         run_folder(spark, "stream_rating_upserts"))


def stream_session_summaries(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_session_summaries(read_stream(spark, root, "chat_messages"),
                                            run_folder(spark, "stream_session_summaries"))


def stream_guest_session_context(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_guest_session_context(read_stream(spark, root, "chat_messages"),
                                                run_folder(spark, "stream_guest_session_context"))


def stream_memory_records(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_memory_records(read_stream(spark, root, "chat_messages"),
                                         read_stream(spark, root, "vectors"),
                                         run_folder(spark, "stream_memory_records"))


def stream_request_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_request_quarantine(read_stream(spark, root, "api_requests"),
                                             run_folder(spark, "stream_request_quarantine"))


def stream_movie_chat_state(spark: SparkSession, root: str) -> DataFrame:
    """Movie chats of the service's log and of their own server's log; a chat
    may go on, or be cleared, in the other log."""
    from marquee.operators import catalog, profiles

    t = Tables(spark, root)
    # A chat's context has the number of watched movies, not the movies.  All
    # batches read the same profiles.
    taste = materialize(profiles.taste_summary(t.users, t.user_preferences, t.genres, t.watch_history, t.movies, t.ratings))
    facts = catalog.movie_facts(t.movies, t.movie_genres, t.genres, t.franchises)
    requests = read_stream(spark, root, "api_requests").unionByName(read_stream(spark, root, "movie_chat_requests"))
    return streams.stream_movie_chat_state(requests, taste, facts,
                                           run_folder(spark, "stream_movie_chat_state"))
