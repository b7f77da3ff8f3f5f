"""Logged requests become typed records of their kind, questions included."""

from __future__ import annotations

import support
from marquee.plans import jobs
from marquee.sources import requests as R
from marquee.sources.tables import SCHEMAS, Tables
from marquee.streaming import streams

# All requests here are made up for the tests.
LOG = [
    (1, "POST /ratings", 200, '{"User_id": 5, "Movie_id": 9, "Score": "7"}'),
    (1, "POST /ratings", 200, '{"User_id": 5, "Movie_id": 9, "Score": "7"}'),
    (2, "POST /ratings", 200, '{"User_id": 5, "Movie_id": 9, "Score": 11}'),
    (3, "DELETE /preferences", 200, '{"user_id": 5}'),
    (4, "POST /history", 200, '{"User_id": 5, "Movie_id": 9'),
    (5, "POST /history", 200, '{"User_id": 5, "Movie_id": 9} trailing'),
    (6, "GET /health", 200, "{}"),
    (7, "POST /history", 200, '{"User_id": 5, "Movie_id": 8}'),
]


def _log(spark, rows):
    full = [(i, None, route, None, status, body, None) for i, route, status, body in rows]
    return spark.createDataFrame(full, SCHEMAS["api_requests"])


def _check(parsed):
    assert [tuple(r)[5:] for r in R.records(parsed, "rating").collect()] == [(5, 9, 7)]
    assert [(r.request_id, r.user_id, r.movie_id) for r in R.records(parsed, "watch").collect()] == [(7, 5, 8)]
    assert [(r.action, r.user_id) for r in R.records(parsed, "preference").collect()] == [("clear", 5)]
    assert sorted((r.request_id, r.problem) for r in R.quarantine(parsed).collect()) == [
        (2, "Score is outside 1 to 10"), (4, "body is not a JSON object"), (5, "body is not a JSON object"), (6, "unknown route")]
    assert dict(R.records(parsed, "rating").dtypes)["score"] == "int"


def test_records_are_typed_by_kind(spark):
    _check(R.parse_api_requests(_log(spark, LOG)))


def test_streamed_requests_reach_the_same_records(spark, tmp_path):
    log = str(tmp_path / "log")
    for part in (LOG[:3], LOG[3:]):
        _log(spark, part).coalesce(1).write.mode("append").parquet(log)
    stream = spark.readStream.schema(SCHEMAS["api_requests"]).option("maxFilesPerTrigger", 1).parquet(log)
    _check(streams.stream_request_quarantine(stream, str(tmp_path / "out")))


def test_every_question_is_stored_and_replies_follow_theirs(spark):
    folder = support.data_dir("sf0.001")
    rows = jobs.answer_assistant_questions(spark, folder).collect()
    questions = {r.request_id: r for r in R.ask_requests(Tables(spark, folder).api_requests).filter("problem IS NULL").collect()}
    asked = {r.request_id: r for r in rows if r.role == "user"}
    replies = {r.request_id: r for r in rows if r.role == "assistant"}
    assert {i: r.message for i, r in asked.items()} == {i: q.query for i, q in questions.items()}
    assert len(rows) == len(asked) + len(replies) == len({r.chat_id for r in rows})
    assert 0 < len(replies) < len(asked)
    assert all(r.chat_id == asked[i].chat_id + 1 and r.session_id == asked[i].session_id for i, r in replies.items())
    assert all(questions[i].model_output is not None for i in replies)
