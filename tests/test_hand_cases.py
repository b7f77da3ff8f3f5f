"""Hand-worked cases: small rows built here, with the expected answers
worked out from the rules each operator implements."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pytest
from pyspark.sql import functions as F
from marquee.functions.ordering import global_rank, group_position
from marquee.functions.text import tokens, unigrams_and_bigrams
from marquee.operators import chat, maintenance, vectors
from marquee.operators.catalog import popular_movies
from marquee.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def movies_df(spark, rows):
    """rows: dicts with any movie columns; the rest are null."""
    cols = [c.split()[0] for c in SCHEMAS["movies"].split(", ")]

    def value(r, c):
        v = r.get(c)
        if v is not None and c in ("average_rating", "popularity_score"):
            return decimal.Decimal(str(v))
        return v

    full = [tuple(value(r, c) for c in cols) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["movies"])


def test_tokens_and_bigrams(spark):
    df = spark.createDataFrame([("The Sci-Fi R PG-13",)], "t string")
    got = df.select(unigrams_and_bigrams(tokens(F.col("t")))).first()[0]
    assert got == ["sci", "fi", "pg", "13", "sci fi", "fi pg", "pg 13"]


def test_popularity_order_puts_nulls_first(spark):
    m = movies_df(spark, [
        {"movie_id": 1, "title": "a", "popularity_score": 50, "average_rating": 5, "release_year": 2000},
        {"movie_id": 2, "title": "b", "popularity_score": None, "average_rating": 5, "release_year": 2000},
        {"movie_id": 3, "title": "c", "popularity_score": 50, "average_rating": 5, "release_year": 2000},
    ])
    empty = spark.createDataFrame([], SCHEMAS["movie_genres"])
    genres = spark.createDataFrame([], SCHEMAS["genres"])
    got = [r.movie_id for r in popular_movies(m, empty, genres).orderBy("rank").collect()]
    assert got == [2, 1, 3]


def test_upsert_keeps_first_id_and_time(spark):
    stored = spark.createDataFrame([(1, 5, 9, 4, ts(0))], SCHEMAS["ratings"])
    subs = spark.createDataFrame([(10, ts(5), 5, 9, 7), (11, ts(6), 5, 9, 9)],
                                 "request_id long, received_at timestamp_ntz, user_id long, movie_id long, score int")
    row = maintenance.upsert_ratings(stored, subs).first()
    assert (row.rating_id, row.score, row.rated_at) == (1, 9, ts(0))
    again = maintenance.upsert_ratings(maintenance.upsert_ratings(stored, subs), subs).collect()
    assert [(r.rating_id, r.score) for r in again] == [(1, 9)]


def _chats(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["chat_messages"])


def test_session_head_and_tail_of_twelve(spark):
    signed = _chats(spark, [(i, 1, "s", "user", str(i), None, ts(i)) for i in range(1, 13)])
    head = [r.chat_id for r in chat.session_head(signed, 10).orderBy("pos").collect()]
    assert head == list(range(1, 11))
    guests = _chats(spark, [(i, None, "g", "user", str(i), None, ts(i)) for i in range(1, 13)])
    tail = [r.chat_id for r in chat.session_tail(guests, 10).orderBy("pos").collect()]
    assert tail == list(range(3, 13))


def test_shared_session_ids_stay_apart(spark):
    rows = _chats(spark, [(1, 1, "s", "user", "from one", None, ts(1)), (2, 2, "s", "user", "from two", None, ts(0))])
    got = {r.user_id: r.first_message for r in chat.session_summaries(rows).collect()}
    assert got == {1: "from one", 2: "from two"}


def test_recall_keeps_own_memories_above_threshold(spark):
    def vec(angle):
        return [math.cos(angle), math.sin(angle)] + [0.0] * 30

    cur = spark.createDataFrame([
        ("queries", 100, 1, ts(0), vec(0.0)),
        ("memories", 1, 2, ts(0), vec(math.acos(0.9))),
        ("memories", 2, 3, ts(0), vec(math.acos(0.7))),
        ("memories", 3, 4, ts(0), vec(math.acos(0.6))),
        ("memories", 4, 5, ts(0), vec(0.0)),
    ], SCHEMAS["vectors"].replace("vector_id bigint, ", "").replace("namespace string, ref_id bigint, ", "namespace string, ref_id bigint, vector_id bigint, "))
    cur = cur.select("namespace", "ref_id", "vector_id", "embedded_at", F.col("embedding").cast("array<float>"))
    chats_ = _chats(spark, [(1, 7, "s", "user", "a", None, ts(0)), (2, 7, "s", "user", "b", None, ts(0)),
                            (3, 7, "s", "user", "c", None, ts(0)), (4, 8, "t", "user", "d", None, ts(0))])
    questions = spark.createDataFrame([(100, 7)], "request_id long, user_id long")
    got = [(r.rank, r.chat_id) for r in vectors.recall_memories(questions, cur, chats_).collect()]
    assert got == [(1, 1)]


def test_signups_need_first_name_and_first_email(spark):
    users = spark.createDataFrame([(1, "taken", "t@x", ts(0))], SCHEMAS["users"])
    signups = spark.createDataFrame([(10, ts(1), "a", "x"), (11, ts(2), "a", "y"), (12, ts(3), "b", "y")],
                                    "request_id long, received_at timestamp_ntz, username string, email string")
    got = [(r.request_id, r.user_id) for r in maintenance.admit_users(users, signups).collect()]
    assert got == [(10, 2)]


def test_numbering_splits_a_hot_group(spark):
    """A group holding most rows is numbered exactly like a window would."""
    rows = [(1 if i % 3 else i % 7, i, (i * 37) % 101) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, id long, v long")
    got = {(r.g, r.id): r.pos for r in group_position(df, ["g"], [F.col("v").desc(), F.col("id")], partitions=7).collect()}
    expect = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        for pos, r in enumerate(ordered, start=1):
            expect[(g, r[1])] = pos
    assert got == expect
    ranks = [r.rank for r in global_rank(df, [F.col("id")], partitions=5).orderBy("id").collect()]
    assert ranks == list(range(1, 3001))


def test_cascade_delete_keeps_genres_named_by_preferences(spark):
    genres = spark.createDataFrame([(1, "Drama"), (2, "War")], SCHEMAS["genres"])
    links = spark.createDataFrame([(10, 1), (10, 2), (11, 2)], SCHEMAS["movie_genres"])
    prefs = spark.createDataFrame([(1, 5, 1, None, None, None, None, None, None, ts(0), None)],
                                  SCHEMAS["user_preferences"])
    tables = {"genres": genres, "movie_genres": links, "user_preferences": prefs}
    keys = spark.createDataFrame([(1,), (2,)], "genre_id long")
    nxt = maintenance.cascade_delete(tables, "genres", keys)
    assert [r.genre_id for r in nxt["genres"].collect()] == [1]
    assert sorted((r.movie_id, r.genre_id) for r in nxt["movie_genres"].collect()) == [(10, 1)]
