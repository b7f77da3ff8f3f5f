"""Model answers are read strictly, and requests act for their own user only.
All bodies and answers are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

import support
from marquee.functions import json as J
from marquee.operators import chat
from marquee.sources import requests as R
from marquee.streaming import jobs as stream_jobs

T0 = dt.datetime(2024, 5, 1, 12)
LOG = "request_id long, received_at timestamp_ntz, route string, user_id long, status int, body string, model_output string"


def test_text_after_the_json_value_is_rejected(spark):
    good = ['{"a": 1}', ' {"a": [1, 2]} ', "[1]"]
    bad = ['{"a": 1} thanks', '{"a": 1}] x', '{"a": 1}} x', '{"a": 1}, {"b": 2}', '1, "b": 2', "", "prose", None]
    rows = spark.createDataFrame([(text,) for text in good + bad], "t string").coalesce(1)
    found = [row[0] for row in rows.select(J.parse("t").isNotNull()).collect()]
    assert found == [True] * len(good) + [False] * len(bad)


def test_a_body_cannot_name_another_user(spark):
    log = spark.createDataFrame([(1, T0, R.ASK, None, 200, '{"query": "q", "userId": 7}', None)], LOG)
    assert R.ask_requests(log).first().user_id is None


def test_only_earlier_messages_of_the_same_user(spark):
    minutes = lambda n: T0 + dt.timedelta(minutes=n)
    said = [(at, user, "s", "user", f"m{at}", minutes(at)) for user in (7, None) for at in range(user or 100, (user or 100) + 14)]
    said = [(key, user, session, role, text, minutes(key % 100 - (7 if user else 0))) for key, user, session, role, text, _ in said]
    chats = spark.createDataFrame(said, "chat_id long, user_id long, session_id string, role string, message string, created_at timestamp_ntz")
    asked = spark.createDataFrame([(1, 7, "s", minutes(12)), (2, None, "s", minutes(12)), (3, 8, "s", minutes(12))], "request_id long, user_id long, session_id string, received_at timestamp_ntz")
    rows = chat.earlier_messages(asked, chats).orderBy("request_id", "pos").collect()
    assert [row.chat_id for row in rows if row.request_id == 1] == list(range(7, 17))
    assert [row.chat_id for row in rows if row.request_id == 2] == list(range(102, 112))
    assert not [row for row in rows if row.request_id == 3]


@pytest.mark.parametrize("job, tables", [("stream_session_summaries", ["chat_messages"]), ("stream_watch_events", ["api_requests", "watch_history"])])
def test_streams_read_folder_tables(spark, tmp_path, job, tables):
    source = support.data_dir("sf0.001")
    for name in tables:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    run = getattr(stream_jobs, job)
    assert run(spark, str(tmp_path)).count() == run(spark, source).count() > 0
