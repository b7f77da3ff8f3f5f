"""Streams fed in several micro-batches, with a restart, end equal to batch runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

import support
from marquee.operators import chat, maintenance, vectors
from marquee.sources import requests as R
from marquee.sources.tables import SCHEMAS, Tables
from marquee.streaming import jobs, streams
from marquee.streaming.sinks import read_folder_stream

SCALE = "sf0.001"


def _split(df, folder, parts, key):
    """Write ``df`` as ``parts`` files in ``folder``, rows dealt by ``key``
    so that later files also hold older rows (late arrivals)."""
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        df.filter(F.pmod(F.col(key) * 7919, F.lit(parts)) == i).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(spark, name, df, key, parts=3):
    """A stream source folder; the first files now, the last one later."""
    src = tempfile.mkdtemp(prefix="marquee-src-")
    stage = tempfile.mkdtemp(prefix="marquee-stage-")
    staged = _split(df, stage, parts, key)
    for p in staged[:-1]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(src, f"{os.path.basename(p)}-{f}"))

    def add_last():
        p = staged[-1]
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(src, f"{os.path.basename(p)}-{f}"))

    return src, add_last


def _same(a, b):
    problem = support.diff(support.spark_rows(a), support.spark_rows(b))
    assert problem is None, problem


def test_watch_and_rating_streams_equal_batch(spark):
    t = Tables(spark, support.data_dir(SCALE))
    src, add_last = _feed(spark, "api_requests", t.api_requests, "request_id")
    out_w = tempfile.mkdtemp(prefix="marquee-out-")
    out_r = tempfile.mkdtemp(prefix="marquee-out-")
    # Run over the first files, add the last one, then restart from the checkpoint.
    streams.stream_watch_events(read_folder_stream(spark, src, "api_requests", 1), t.watch_history, out_w)
    streams.stream_rating_upserts(read_folder_stream(spark, src, "api_requests", 1), t.ratings, out_r)
    add_last()
    watch = streams.stream_watch_events(read_folder_stream(spark, src, "api_requests", 1), t.watch_history, out_w)
    rate = streams.stream_rating_upserts(read_folder_stream(spark, src, "api_requests", 1), t.ratings, out_r)
    log = t.api_requests
    _same(watch, maintenance.append_watch_events(t.watch_history, R.watch_requests(log).filter("problem IS NULL")))
    _same(rate, maintenance.upsert_ratings(t.ratings, R.rating_requests(log).filter("problem IS NULL")))


def test_session_streams_equal_batch(spark):
    t = Tables(spark, support.data_dir(SCALE))
    src, add_last = _feed(spark, "chat_messages", t.chat_messages, "chat_id")
    out_s = tempfile.mkdtemp(prefix="marquee-out-")
    out_g = tempfile.mkdtemp(prefix="marquee-out-")
    streams.stream_session_summaries(read_folder_stream(spark, src, "chat_messages", 1), out_s)
    streams.stream_guest_session_context(read_folder_stream(spark, src, "chat_messages", 1), out_g)
    add_last()
    summaries = streams.stream_session_summaries(read_folder_stream(spark, src, "chat_messages", 1), out_s)
    guests = streams.stream_guest_session_context(read_folder_stream(spark, src, "chat_messages", 1), out_g)
    _same(summaries, chat.session_stats(t.chat_messages))
    _same(guests, chat.session_tail(t.chat_messages, 10))


def test_memory_stream_equals_batch(spark):
    t = Tables(spark, support.data_dir(SCALE))
    csrc, add_c = _feed(spark, "chat_messages", t.chat_messages, "chat_id")
    vsrc, add_v = _feed(spark, "vectors", t.vectors, "vector_id")
    out = tempfile.mkdtemp(prefix="marquee-out-")
    streams.stream_memory_records(read_folder_stream(spark, csrc, "chat_messages", 1),
                                  read_folder_stream(spark, vsrc, "vectors", 1), out)
    add_c()
    add_v()
    got = streams.stream_memory_records(read_folder_stream(spark, csrc, "chat_messages", 1),
                                        read_folder_stream(spark, vsrc, "vectors", 1), out)
    _same(got, vectors.build_memory_records(t.chat_messages, vectors.current_vectors(t.vectors)))


def test_movie_chat_state_is_dropped_by_a_clear(spark):
    """Made-up request log: two turns, a clear, then one more turn."""
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (1, t0, "POST /ai/chat", 5, 200, '{"user_id": 5, "movie_id": 9, "message": "hi"}', "hello"),
        (2, t0 + dt.timedelta(minutes=1), "POST /ai/chat", 5, 200, '{"user_id": 5, "movie_id": 9, "message": "more"}', "sure"),
        (3, t0 + dt.timedelta(minutes=2), "DELETE /ai/chat", 5, 200, '{"user_id": 5, "movie_id": 9}', None),
        (4, t0 + dt.timedelta(minutes=3), "POST /ai/chat", 5, 200, '{"user_id": 5, "movie_id": 9, "message": "again"}', "yes"),
        (5, t0, "POST /ai/chat", 6, 200, '{"user_id": 6, "movie_id": 9, "message": "x"}', "y"),
    ]
    src = tempfile.mkdtemp(prefix="marquee-src-")
    spark.createDataFrame(rows, SCHEMAS["api_requests"]).coalesce(1).write.mode("overwrite").parquet(src + "/log")
    taste = spark.createDataFrame([(5, "a", None, 0), (6, "b", None, 0)],
                                  "user_id long, username string, preferences string, history_count int")
    facts = spark.createDataFrame([(9, "Nine")], "movie_id long, title string")
    out = tempfile.mkdtemp(prefix="marquee-out-")
    got = streams.stream_movie_chat_state(read_folder_stream(spark, src + "/log", "api_requests"), taste, facts, out)
    state = {(r.user_id, r.movie_id): [t.message for t in r.turns] for r in got.collect()}
    assert state == {(5, 9): ["again"], (6, 9): ["x"]}


def test_movie_chats_of_both_logs_end_at_their_last_clear(spark):
    root = support.data_dir(SCALE)
    t = Tables(spark, root)
    want, last = {}, {}
    logs = (t.api_requests, t.movie_chat_requests)
    for row in (row for log in logs for row in R.movie_chat_clear_requests(log).filter("problem IS NULL").collect()):
        key, at = (row.user_id, row.movie_id), (row.received_at, row.request_id)
        last[key] = max(last.get(key, at), at)
    for row in (row for log in logs for row in R.movie_chat_requests(log).filter("problem IS NULL").collect()):
        key, at = (row.user_id, row.movie_id), (row.received_at, row.request_id)
        if key not in last or at > last[key]:
            want.setdefault(key, []).append((*at, row.message))
    got = jobs.stream_movie_chat_state(spark, root).collect()
    assert last and {(r.user_id, r.movie_id): [(x.received_at, x.request_id, x.message) for x in r.turns] for r in got} == {
        key: sorted(turns) for key, turns in want.items()}


def _add(spark, src, name, rows):
    """Append one file of made-up rows to a stream source."""
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(src)


def test_guest_session_that_resumes_after_its_timeout_keeps_its_messages(spark):
    src, out = tempfile.mkdtemp(prefix="marquee-src-"), tempfile.mkdtemp(prefix="marquee-out-")
    day = dt.datetime(2024, 1, 1)

    def message(number, session, days):
        return (number, None, session, "user", f"made-up message {number}", None, day + dt.timedelta(days=days))

    for rows in ([message(1, "a", 0), message(2, "a", 400)], [message(3, "b", 900)], [message(4, "a", 901), message(5, "c", 1)],
                 [message(6, "a", 200)]):
        _add(spark, src, "chat_messages", rows)
        got = streams.stream_guest_session_context(read_folder_stream(spark, src, "chat_messages"), out, 3, "1 second")
        time.sleep(1.5)
    found = {(r.session_id, r.pos): r.chat_id for r in got.collect()}
    assert found == {("a", 1): 6, ("a", 2): 2, ("a", 3): 4, ("b", 1): 3, ("c", 1): 5}


def test_vectors_that_arrive_late_still_reach_their_message(spark):
    chats, vecs = tempfile.mkdtemp(prefix="marquee-src-"), tempfile.mkdtemp(prefix="marquee-src-")
    out = tempfile.mkdtemp(prefix="marquee-out-")
    t = Tables(spark, support.data_dir(SCALE))
    t.chat_messages.coalesce(1).write.mode("append").parquet(chats)
    early = F.col("vector_id") % 2 == 0
    for part in (t.vectors.filter(early), t.vectors.filter(~early)):
        part.coalesce(1).write.mode("append").parquet(vecs)
        got = streams.stream_memory_records(read_folder_stream(spark, chats, "chat_messages"),
                                            read_folder_stream(spark, vecs, "vectors"), out, "1 second")
        time.sleep(1.5)
    _same(got, vectors.build_memory_records(t.chat_messages, vectors.current_vectors(t.vectors)))


def test_a_late_clear_drops_only_the_turns_before_it(spark):
    src, out = tempfile.mkdtemp(prefix="marquee-src-"), tempfile.mkdtemp(prefix="marquee-out-")
    start = dt.datetime(2024, 1, 1)
    taste = spark.createDataFrame([(5, "a", None, 0)], "user_id long, username string, preferences string, history_count int")
    facts = spark.createDataFrame([(9, "Nine")], "movie_id long, title string")

    def event(number, route, days, message=None):
        text = f', "message": "{message}"' if message else ""
        return (number, start + dt.timedelta(days=days), route, 5, 200, f'{{"user_id": 5, "movie_id": 9{text}}}', "made-up reply")

    batches = [[event(1, "POST /ai/chat", 0, "old"), event(3, "POST /ai/chat", 200, "kept")], [event(2, "DELETE /ai/chat", 100)],
               [event(4, "POST /ai/chat", 50, "older")], [event(5, "POST /ai/chat", 150, "late")]]
    for rows in batches:
        _add(spark, src, "api_requests", rows)
        got = streams.stream_movie_chat_state(read_folder_stream(spark, src, "api_requests"), taste, facts, out)
    (state,) = got.collect()
    assert [turn.message for turn in state.turns] == ["late", "kept"]
    assert '"Nine"' in state.context
