"""What users did after a recommendation or a prediction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators import candidates as C
from marquee.operators.history import viewings
from marquee.operators.recommend import recommend_from_history
from marquee.session import materialize

FOLLOW_DAYS = 30
BACKTEST_CUT = dt.datetime(2026, 1, 1)
LIST_LENGTH = 10
PAIR = ["user_id", "movie_id"]


def attribute_viewings(chats: DataFrame, watch_history: DataFrame, days: int = FOLLOW_DAYS) -> DataFrame:
    """Viewings that came at most ``days`` days after the assistant recommended
    the movie to the user, with the latest such message.

    Messages and viewings of a user and movie meet per stretch of ``days``
    days, and are counted along time instead of being joined pair by pair.
    """
    told = (
        chats.filter((F.col("role") == "assistant") & F.col("user_id").isNotNull()).dropDuplicates(["chat_id"])
        .select("user_id", "chat_id", "created_at", F.explode(F.array_distinct("movie_ids")).alias("movie_id"))
        .filter(F.col("movie_id").isNotNull())
    )
    viewed = materialize(watch_history.join(told.select(*PAIR).distinct(), PAIR, "left_semi")
                         .dropDuplicates(["watchhistory_id"]))

    def stretch(at: str) -> Column:
        return F.floor(F.datediff(F.col(at), F.lit("1970-01-01").cast("date")) / days)

    # A message is seen from its own stretch and from the next one.
    messages = told.select(
        *PAIR, F.explode(F.array(stretch("created_at"), stretch("created_at") + 1)).alias("stretch"),
        F.col("created_at").alias("at"), F.lit(1).alias("message"), F.struct("created_at", "chat_id").alias("latest"))
    # Messages before the viewing, less those before the time that still counts.
    ends = viewed.select(*PAIR, stretch("watched_date").alias("stretch"), "watchhistory_id", "watched_date", F.explode(F.array(
        F.struct(F.col("watched_date").alias("at"), F.lit(1).alias("sign")),
        F.struct((F.col("watched_date") - F.make_dt_interval(F.lit(days))).alias("at"), F.lit(-1).alias("sign")))).alias("end"))
    ends = ends.select("*", "end.*", F.lit(0).alias("message")).drop("end")
    # At equal times ends come first, so they count earlier messages only.
    so_far = Window.partitionBy(*PAIR, "stretch").orderBy("at", "message").rowsBetween(Window.unboundedPreceding, 0)
    counted = messages.unionByName(ends, allowMissingColumns=True).withColumns(
        {"n": F.sum("message").over(so_far), "latest": F.max("latest").over(so_far)}).filter("message = 0")
    followed = counted.groupBy(*PAIR, "stretch", "watchhistory_id", "watched_date").agg(
        F.sum(F.col("n") * F.col("sign")).alias("messages"),
        F.max(F.when(F.col("sign") == 1, F.col("latest"))).alias("latest")).filter("messages > 0")
    first = viewed.groupBy(*PAIR).agg(F.min(F.struct("watched_date", "watchhistory_id")).alias("first"))
    return followed.join(first, PAIR).select(
        "watchhistory_id", *PAIR, "watched_date", "latest.chat_id", F.col("latest.created_at").alias("recommended_at"),
        "messages", (F.col("first.watchhistory_id") == F.col("watchhistory_id")).alias("first_viewing"))


def evaluate_predictions(predictions: DataFrame, watches: DataFrame, ratings: DataFrame,
                         submissions: DataFrame) -> DataFrame:
    """Each match prediction with what its user then did about the movie.

    ``predictions``: ``request_id``, ``user_id``, ``movie_id``,
    ``predicted_at`` and the parsed answer; ``watches``: all viewings;
    ``submissions``: accepted rating requests, which count beside the stored
    ``ratings``.  ``known`` says that the user had viewed or rated the movie
    before.  The next viewing and rating are looked for in the month of the
    prediction, then in the first later month that has one.
    """
    asked = materialize(predictions)
    stored = ratings.filter(F.col("score").between(1, 10)).distinct().select(
        *PAIR, F.struct(F.col("rated_at").alias("at"), F.lit(0).alias("source"), F.col("rating_id").alias("id"), "score").alias("rated"))
    sent = submissions.select(*PAIR, F.struct(
        F.col("received_at").alias("at"), F.lit(1).alias("source"), F.col("request_id").alias("id"), "score").alias("rated"))
    done = stored.unionByName(sent).withColumn("at", F.col("rated.at")).unionByName(
        watches.select(*PAIR, F.col("watched_date").alias("at"), F.col("watched_date").alias("viewed")), allowMissingColumns=True)
    done = done.join(asked.select(*PAIR).distinct(), PAIR, "left_semi")
    events = done.unionByName(asked.select(*PAIR, F.col("predicted_at").alias("at"), "request_id"), allowMissingColumns=True)
    events = materialize(events.withColumn("month", F.year("at") * 12 + F.month("at")))

    months = events.groupBy(*PAIR, "month").agg(
        F.min("viewed").alias("viewed"), F.min("rated").alias("rated"),
        F.min(F.when(F.col("request_id").isNull(), F.col("at"))).alias("first"))
    pair = Window.partitionBy(*PAIR)
    later = pair.orderBy(F.col("month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(*PAIR, "month", F.min("viewed").over(later).alias("viewed_later"),
                           F.min("rated").over(later).alias("rated_later"), F.min("first").over(pair).alias("first"))
    # From the latest event back; at equal times predictions come first, so
    # they find strictly later events only.
    in_month = Window.partitionBy(*PAIR, "month").orderBy(
        F.col("at").desc(), F.col("request_id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    after = events.withColumns({"viewed": F.min("viewed").over(in_month), "rated": F.min("rated").over(in_month)}).filter(
        "request_id IS NOT NULL").join(months, [*PAIR, "month"]).select(
        "request_id", F.coalesce(F.col("first") <= F.col("at"), F.lit(False)).alias("known"),
        F.coalesce("viewed", "viewed_later").alias("watched_at"), F.coalesce("rated", "rated_later")["score"].alias("score"))
    return asked.join(after, "request_id").select(
        "request_id", *PAIR, "predicted_at", "parsed", "prediction", "match_percentage", "known", "watched_at", "score")


def prediction_summary(evaluated: DataFrame) -> DataFrame:
    """Per predicted answer, over movies new to the user: requests, the share
    watched afterwards and the mean score given."""
    return evaluated.filter(~F.col("known")).groupBy("prediction").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg(F.col("watched_at").isNotNull().cast("int")).alias("watched_share"), F.avg("score").alias("mean_score"))


def backtest_recommendations(watch_history: DataFrame, ratings: DataFrame, movies: DataFrame, table: DataFrame,
                             features: DataFrame, cut: dt.datetime = BACKTEST_CUT) -> DataFrame:
    """How many of the movies that users viewed first from ``cut`` on were on
    the list recommended from their earlier history, and on the list of popular
    movies they had not seen.  ``table``: the content neighbours of movies."""
    at = F.lit(cut).cast("timestamp_ntz")
    firsts = materialize(viewings(watch_history, movies).groupBy(*PAIR).agg(F.min("watched_date").alias("first")))
    past, future = firsts.filter(F.col("first") < at).select(*PAIR), firsts.filter(F.col("first") >= at).select(*PAIR)
    users = materialize(past.select("user_id").distinct().join(
        future.groupBy("user_id").agg(F.count(F.lit(1)).alias("future")), "user_id"))

    history = recommend_from_history(
        users.select("user_id"), watch_history.filter(F.col("watched_date") < at), movies,
        ratings.filter(F.col("rated_at") < at), table, features, k=LIST_LENGTH, watched=past)
    catalog = C.ranked_catalog(movies).select("place", "movie_id")
    seen = past.join(catalog, "movie_id").groupBy("user_id").agg(F.collect_set("place").alias("seen"))
    wants = users.select("user_id", F.lit("popular").alias("list_key"), F.lit(LIST_LENGTH).alias("k"))
    popular = C.unseen_of_lists(wants, catalog.select(F.lit("popular").alias("list_key"), "place"), seen, "user_id")
    place = Window.partitionBy("user_id").orderBy("place")
    popular = popular.join(catalog, "place").withColumn("rank", F.row_number().over(place))

    lists = history.select(*PAIR, "rank", F.lit("history").alias("recommender")).unionByName(
        popular.select(*PAIR, "rank", F.lit("popular").alias("recommender")))
    hit = F.when(F.col("hit"), F.col("rank"))
    found = lists.join(future.withColumn("hit", F.lit(True)), PAIR, "left").groupBy("user_id", "recommender").agg(
        F.count(F.lit(1)).alias("listed"), F.count(hit).alias("hits"), F.min(hit).alias("first_hit"))
    every = users.withColumn("recommender", F.explode(F.array(F.lit("history"), F.lit("popular"))))
    return every.join(found, ["user_id", "recommender"], "left").select(
        "user_id", "recommender", F.coalesce("listed", F.lit(0)).cast("int").alias("listed"), "future",
        F.coalesce("hits", F.lit(0)).cast("int").alias("hits"), F.col("first_hit").cast("int").alias("first_hit"))


def backtest_summary(results: DataFrame) -> DataFrame:
    """Per recommender: users, the share of them with a hit, and mean hits."""
    return results.groupBy("recommender").agg(
        F.count(F.lit(1)).alias("users"), F.avg((F.col("hits") > 0).cast("int")).alias("hit_share"),
        F.avg("hits").alias("mean_hits"))
