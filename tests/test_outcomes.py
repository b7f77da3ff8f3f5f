"""Outcomes of recommendations and predictions, audiences and the rating model on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators import audience, maintenance, outcomes, rating_model, vectors
from marquee.sources.tables import SCHEMAS

DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 3, 1, 12)
MOVIE_COLUMNS = len(SCHEMAS["movies"].replace("decimal(4,2)", "d").replace("decimal(10,2)", "d").split(","))


def _table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def _movies(spark, ids):
    return _table(spark, "movies", [(i, f"Movie {i}") + (None,) * (MOVIE_COLUMNS - 2) for i in ids])


def _reply(chat_id, at, movie_ids, user=1, role="assistant"):
    return (chat_id, user, "s", role, "made up", movie_ids, at)


def test_viewings_follow_for_exactly_thirty_days(spark):
    chats = _table(spark, "chat_messages", [
        _reply(1, START, [5, 5, None]), _reply(1, START, [5, 5, None]), _reply(2, START, [5]),
        _reply(3, START + 10 * DAY, [5]), _reply(4, START, [5], role="user"), _reply(5, START, [6], user=None)])
    tick = dt.timedelta(microseconds=1)
    watched = _table(spark, "watch_history", [
        (1, 1, 5, START), (2, 1, 5, START + 30 * DAY), (3, 1, 5, START + 30 * DAY + tick), (3, 1, 5, START + 30 * DAY + tick),
        (4, 1, 5, START + 41 * DAY), (5, 2, 5, START + DAY), (6, 1, 6, START + DAY)])
    rows = {r.watchhistory_id: r for r in outcomes.attribute_viewings(chats, watched).collect()}
    assert {k: (r.chat_id, r.messages, r.first_viewing) for k, r in rows.items()} == {2: (3, 3, False), 3: (3, 1, False)}


def test_predictions_are_judged_by_later_events_of_any_month(spark):
    schema = "request_id bigint, user_id bigint, movie_id bigint, predicted_at timestamp_ntz, parsed boolean, prediction string, match_percentage int"
    asked = spark.createDataFrame([(1, 1, 5, START, True, "YES", 90), (2, 1, 5, START + 2 * DAY, True, "YES", 90),
                                   (3, 2, 5, START, False, "MAYBE", 50)], schema)
    watches = spark.createDataFrame([(1, 5, START + 2 * DAY), (1, 5, START + 200 * DAY), (1, 5, START + 90 * DAY)],
                                    "user_id bigint, movie_id bigint, watched_date timestamp_ntz")
    ratings = _table(spark, "ratings", [(9, 1, 5, 7, START + 100 * DAY), (8, 2, 5, 11, START + DAY)])
    sent = spark.createDataFrame([(1, 1, 5, 3, START + 100 * DAY)],
                                 "request_id bigint, user_id bigint, movie_id bigint, score int, received_at timestamp_ntz")
    found = outcomes.evaluate_predictions(asked, watches, ratings, sent)
    assert {r.request_id: (r.known, r.watched_at, r.score) for r in found.collect()} == {
        1: (False, START + 2 * DAY, 7), 2: (True, START + 90 * DAY, 7), 3: (False, None, None)}
    summary = {r.prediction: (r.requests, r.watched_share, r.mean_score) for r in outcomes.prediction_summary(found).collect()}
    assert summary == {"YES": (1, 1.0, 7.0), "MAYBE": (1, 0.0, None)}


def test_shared_audience_score(spark, monkeypatch):
    # 10 and 40 viewers, 8 of them shared; users are counted in several chunks.
    monkeypatch.setattr(audience, "CHUNK_PAIRS", 7)
    monkeypatch.setattr(audience, "COUNTERS", 3)
    seen = [(u, 1) for u in range(10)] + [(u, 2) for u in range(2, 42)] + [(u, 3) for u in range(4)]
    rows = [(i, u, m, START) for i, (u, m) in enumerate(seen * 2)]
    found = audience.also_watched(_table(spark, "watch_history", rows), _movies(spark, [1, 2, 3]))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 8, 0.4), (2, 1, 1, 8, 0.4)]


def test_counting_shared_viewers_equals_brute_force():
    import numpy as np

    draw = np.random.default_rng(3)
    lists = [draw.choice(40, size=draw.integers(2, 30), replace=False) * 7 for _ in range(60)]
    want: dict[tuple[int, int], int] = {}
    for viewed in lists:
        for a in viewed:
            for b in viewed:
                if a < b:
                    want[int(a), int(b)] = want.get((int(a), int(b)), 0) + 1
    for counters in (1, 50, 100_000):
        audience_counters, audience.COUNTERS = audience.COUNTERS, counters
        try:
            got: dict[tuple[int, int], int] = {}
            for part in audience._shared_in_chunk(lists):
                for a, b, n in part.itertuples(index=False):
                    got[int(a), int(b)] = got.get((int(a), int(b)), 0) + int(n)
        finally:
            audience.COUNTERS = audience_counters
        assert got == want


def test_more_viewings_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(audience, "TASK_DAYS", 10)
    kept, plain = [], audience.materialize
    monkeypatch.setattr(audience, "materialize", lambda df: kept.append(df._jdf.queryExecution().optimizedPlan().toString()) or plain(df))
    days = spark.range(400).selectExpr("id user_id", "5L movie_id", "date'2024-01-01' day")
    found = audience.trending_movies(days, _movies(spark, [5]))
    assert [tuple(r)[1:] for r in found.collect()] == [(1, 5, 400)]
    assert "RepartitionByExpression" in kept[0] and "], 40" in kept[0]


def test_trending_lists_cover_seven_days(spark):
    rows = [(1, 1, 5, START), (2, 1, 5, START + 3 * DAY), (3, 2, 6, START + 20 * DAY), (4, 3, 99, START + 40 * DAY)]
    days = audience.viewer_days(_table(spark, "watch_history", rows))
    found = audience.trending_movies(days, _movies(spark, [5, 6])).orderBy("day").collect()
    first = START.date()
    assert [(r.day, r.rank, r.movie_id, r.viewers) for r in found] == [
        (first + i * DAY, 1, 5, 1) for i in range(10)] + [(first + 20 * DAY, 1, 6, 1)]


def test_replay_keeps_what_comes_after_an_erasure(spark):
    at = [START + i * DAY for i in range(6)]
    preferences = spark.createDataFrame([], "request_id bigint, received_at timestamp_ntz, action string, user_id bigint, "
                                        "preferred_genre_id bigint, preferred_language string, preferred_country string, min_runtime int, "
                                        "max_runtime int, preferred_age_rating string, preference_weight decimal(4,2), preferred_franchise string")
    watches = spark.createDataFrame([(1, at[1], 1, 5), (2, at[4], 1, 5)],
                                    "request_id bigint, received_at timestamp_ntz, user_id bigint, movie_id bigint")
    scores = spark.createDataFrame([(3, at[1], 1, 5, 4), (4, at[4], 1, 5, 9)],
                                   "request_id bigint, received_at timestamp_ntz, user_id bigint, movie_id bigint, score int")
    erasures = spark.createDataFrame([(5, at[2], 1), (6, at[2], 3)], "request_id bigint, received_at timestamp_ntz, user_id bigint")
    tables = maintenance.replay_request_log(
        _table(spark, "user_preferences", []), _table(spark, "watch_history", [(70, 1, 5, at[0]), (71, 2, 5, at[0])]),
        _table(spark, "ratings", [(80, 1, 6, 2, at[0])]), preferences, watches, scores, erasures)
    # Ids of erased rows are not used again.
    assert sorted(r.watchhistory_id for r in tables["watch_history"].collect()) == [71, 72]
    assert [(r.rating_id, r.score) for r in tables["ratings"].collect()] == [(81, 9)]
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    totals = {tuple(r)[:5]: r.last_watched for r in maintenance.activity_totals(users, tables).collect()}
    assert totals == {(1, 0, 1, 1, 9): at[4], (2, 0, 1, 0, 0): at[0], (3, 0, 0, 0, 0): None}


def test_index_keeps_the_latest_usable_vector(spark):
    good, broken = [1.0] * 32, [0.0] * 32
    stored = _table(spark, "vectors", [
        (1, "movies", 5, START, good), (2, "movies", 5, START + DAY, good), (2, "movies", 5, START + DAY, good),
        (3, "movies", 6, START, broken), (4, "movies", 8, START, good), (5, "queries", 9, START, good),
        (6, "memories", 1, START, good), (7, "memories", 2, START, None)])
    chats = _table(spark, "chat_messages", [(1, 1, "s", "user", " ", None, START), (2, 1, "s", "user", "", None, START),
                                            (3, None, "s", "user", "made up", None, START)])
    found = vectors.reconcile_index(stored, _movies(spark, [5, 6, 7]), chats)
    assert {(r.namespace, r.ref_id): (r.action, r.obsolete) for r in found.collect()} == {
        ("movies", 5): ("keep", 1), ("movies", 6): ("embed", 1), ("movies", 7): ("embed", 0), ("movies", 8): ("delete", 1),
        ("memories", 1): ("keep", 0), ("memories", 2): ("delete", 1)}
    assert sorted(r.vector_id for r in vectors.without_obsolete(stored, found).collect()) == [2, 5, 6]


@pytest.fixture(scope="module")
def tastes(spark):
    """Half of the users give 9 to the movies that the others give 2."""
    rows = spark.range(200 * 24).select(
        F.col("id").alias("rating_id"), F.floor(F.col("id") / 24).alias("user_id"), (F.col("id") % 24).alias("pick"))
    movie = F.pmod(F.col("user_id") * 11 + F.col("pick") * 7, F.lit(60))
    liked = (movie % 2) == (F.col("user_id") % 2)
    return rows.select("rating_id", "user_id", movie.alias("movie_id"), F.when(liked, 9).otherwise(2).alias("score"),
                       (F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(F.pmod(F.xxhash64("rating_id"), F.lit(300)).cast("int"))).alias("rated_at"))


def test_shared_tastes_are_learned_and_picked(spark, tastes):
    found = rating_model.predict_ratings(tastes, _table(spark, "watch_history", [(1, 0, 58, START)]), _movies(spark, range(61)))
    errors = found["errors"].first()
    assert errors.ratings == 200 and errors.error < errors.error_of_mean / 2
    assert found["predictions"].filter("predicted IS NULL OR predicted < 1 OR predicted > 10").count() == 0
    picks = found["picks"]
    assert picks.groupBy("user_id").count().filter("count = 10").count() == 200
    assert picks.join(tastes, ["user_id", "movie_id"]).count() == 0 and picks.filter("user_id = 0 AND movie_id = 58").count() == 0
    alike = picks.filter("rank <= 5").agg(F.avg(((F.col("movie_id") % 2) == (F.col("user_id") % 2)).cast("int"))).first()[0]
    assert alike > 0.95


def test_rating_model_on_no_ratings(spark):
    found = rating_model.predict_ratings(_table(spark, "ratings", []), _table(spark, "watch_history", []), _movies(spark, [1]))
    assert found["predictions"].count() == 0 and found["picks"].count() == 0


def test_only_pairs_with_enough_shared_viewers_leave_a_task():
    import numpy as np
    import pandas as pd

    # Movies 0 and 1 share three viewers; every other pair shares one at most.
    lists = [[0, 1, 2], [0, 1, 3], [0, 1, 4], [2, 5]]
    found = []
    for block in (0, 1):
        batch = pd.DataFrame({"viewed": [np.array(x) for x in lists], "block": block})
        found += [tuple(map(int, row)) for part in audience._shared_viewers(2, 2)(iter([batch]))
                  for row in part.itertuples(index=False)]
    assert found == [(0, 1, 3)]
