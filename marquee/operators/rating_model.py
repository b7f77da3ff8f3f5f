"""Collaborative filtering: scores that users would give to movies.

A predicted score is the mean score, plus how the movie and the user deviate
from it, plus what the user's taste and the movie have in common (alternating
least squares on the rest).  Each part counts as much as it helps on ratings
held back from it, so parts that are only noise are left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.ordering import global_rank
from marquee.operators import blocked
from marquee.operators.catalog import distinct_movies
from marquee.session import materialize, shared_dir

RANK = 8
DAMPING = 5.0  # ratings of average score that every movie and user starts with
PARTS = ["movie_part", "user_part", "taste_part"]
PICKS = 10
FIRST_DEPTH = 64
SENT_PLACES = 1_000_000  # places on lists that every task may hold


@dataclass
class Fit:
    mean: float
    users: DataFrame  # user_id, user_part, taste
    movies: DataFrame  # movie_id, movie_part, traits


def usable_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings with a score from 1 to 10 of movies in the catalog, copies once."""
    known = distinct_movies(movies).select("movie_id")
    return ratings.filter(F.col("score").between(1, 10)).distinct().join(known, "movie_id", "left_semi")


def mark_newest(ratings: DataFrame) -> DataFrame:
    """Adds ``test``: true for the newest rating of each user with two or more."""
    newest = ratings.groupBy("user_id").agg(
        F.max(F.struct("rated_at", "rating_id")).alias("newest"), F.count(F.lit(1)).alias("n"))
    return ratings.join(newest, "user_id").withColumn(
        "test", (F.col("n") > 1) & (F.col("rating_id") == F.col("newest.rating_id"))).drop("newest", "n")


def _numbered(ratings: DataFrame, column: str) -> DataFrame:
    # The factorization takes 32-bit ids.
    return global_rank(ratings.select(column).distinct(), [column], name=f"{column}_no")


def fit(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> Fit:
    """Learn the parts from ``ratings``; ``users`` and ``movies`` number the ids."""
    mean = ratings.agg(F.avg("score")).first()[0] or 0.0
    off = ratings.withColumn("off", F.col("score") - F.lit(mean))
    movie = off.groupBy("movie_id").agg((F.sum("off") / (F.count("off") + DAMPING)).alias("movie_part"))
    off = off.join(movie, "movie_id").withColumn("off", F.col("off") - F.col("movie_part"))
    user = off.groupBy("user_id").agg((F.sum("off") / (F.count("off") + DAMPING)).alias("user_part"))
    rest = off.join(user, "user_id").join(users, "user_id").join(movies, "movie_id").select(
        F.col("user_id_no").cast("int").alias("user"), F.col("movie_id_no").cast("int").alias("item"),
        (F.col("off") - F.col("user_part")).cast("float").alias("rating"))
    rest = materialize(rest)
    if rest.isEmpty():
        none = F.array().cast("array<float>")
        return Fit(mean, user.withColumn("taste", none), movie.withColumn("traits", none))
    model = ALS(rank=RANK, maxIter=10, regParam=0.1, seed=7).fit(rest)

    def factors(rows: DataFrame, ids: DataFrame, found: DataFrame, key: str, name: str) -> DataFrame:
        found = found.select(F.col("id").cast("long").alias(f"{key}_no"), F.col("features").alias(name))
        return materialize(rows.join(ids, key).join(found, f"{key}_no", "left").drop(f"{key}_no"))

    return Fit(mean, factors(user, users, model.userFactors, "user_id", "taste"),
               factors(movie, movies, model.itemFactors, "movie_id", "traits"))


def _parts(ratings: DataFrame, found: Fit) -> DataFrame:
    """Adds the parts of each rating's prediction; 0 for what is unknown."""
    common = F.aggregate(F.zip_with("taste", "traits", lambda a, b: (a * b).cast("double")), F.lit(0.0), lambda s, x: s + x)
    rows = ratings.join(found.users, "user_id", "left").join(found.movies, "movie_id", "left").withColumn("taste_part", common)
    return rows.withColumns({p: F.coalesce(p, F.lit(0.0)) for p in PARTS}).drop("taste", "traits")


def part_weights(held_back: DataFrame, found: Fit) -> list[float]:
    """How much each part helps on ratings it was not learned from (least
    squares), between 0 and 1."""
    rows = _parts(held_back, found).withColumn("off", F.col("score") - F.lit(found.mean))
    sums = rows.agg(*[F.sum(F.col(a) * F.col(b)) for a in PARTS for b in [*PARTS, "off"]]).first()
    table = np.array([x or 0.0 for x in sums]).reshape(len(PARTS), len(PARTS) + 1)
    weights = np.linalg.solve(table[:, :-1] + np.eye(len(PARTS)), table[:, -1])
    return [float(w) for w in np.clip(weights, 0, 1)]


def _score(mean: float, weights: list[float]) -> Column:
    total = F.lit(mean)
    for part, weight in zip(PARTS, weights):
        total = total + F.col(part) * F.lit(weight)
    return F.greatest(F.lit(1.0), F.least(F.lit(10.0), total))


def predict_ratings(ratings: DataFrame, watch_history: DataFrame, movies: DataFrame) -> dict[str, DataFrame]:
    """``predictions`` for the newest rating of every user with two or more,
    learned from all others; ``picks``, the ten movies of highest predicted
    score that each user has neither rated nor viewed; and ``errors``, the
    root-mean-square error beside that of always predicting the mean."""
    shared_dir(ratings.sparkSession)  # the factorization cuts its lineage there
    marked = materialize(mark_newest(usable_ratings(ratings, movies)))
    learn = marked.filter(~F.col("test"))
    users, items = _numbered(learn, "user_id"), _numbered(learn, "movie_id")
    held_back = F.pmod(F.xxhash64("rating_id"), F.lit(10)) == 0
    weights = part_weights(learn.filter(held_back), fit(learn.filter(~held_back), users, items))
    found = fit(learn, users, items)
    predictions = _parts(marked.filter("test"), found).select(
        "rating_id", "user_id", "movie_id", "score", _score(found.mean, weights).alias("predicted"))
    predictions = materialize(predictions)

    def rmse(value: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("score") - value, 2)))

    errors = predictions.agg(F.count(F.lit(1)).alias("ratings"), rmse(F.col("predicted")).alias("error"),
                             rmse(F.lit(found.mean)).alias("error_of_mean"))
    seen = ratings.select("user_id", "movie_id").unionByName(watch_history.select("user_id", "movie_id")).distinct()
    return {"predictions": predictions, "errors": errors, "picks": pick_movies(found, weights, seen, movies)}


def pick_movies(found: Fit, weights: list[float], seen: DataFrame, movies: DataFrame, k: int = PICKS) -> DataFrame:
    """The ``k`` unseen movies of highest predicted score for every user.

    All users read the best few movies; those who have seen too many of them
    read more, until they have enough or the catalog ends.  Users of equal
    taste read the same list, which is made once."""
    movie_weight, user_weight, taste_weight = weights
    zeros = F.array_repeat(F.lit(0.0), RANK)

    def vector(factors: str, last: Column) -> Column:
        known = F.when(F.size(factors) == RANK, F.col(factors).cast("array<double>"))
        return F.concat(F.coalesce(known, zeros), F.array(last))

    # Adding 0.0 turns negative zeros into plain ones.
    taste = F.transform(vector("taste", F.lit(1.0)), lambda x, i: F.when(i < RANK, x * F.lit(taste_weight) + F.lit(0.0)).otherwise(x))
    left = materialize(found.users.select(F.col("user_id").alias("left_id"), taste.alias("w"), "user_part"))
    tastes = materialize(left.groupBy("w").agg(F.min("left_id").alias("id")))
    catalog = distinct_movies(movies).select("movie_id").join(found.movies, "movie_id", "left")
    right = materialize(catalog.select(F.col("movie_id").alias("id"), vector(
        "traits", F.coalesce("movie_part", F.lit(0.0)) * F.lit(movie_weight)).alias("w")))
    known = seen.groupBy(F.col("user_id").alias("left_id")).agg(F.collect_set("movie_id").alias("seen"))
    open_users = materialize(left.select("left_id", "w").join(tastes, "w").drop("w").join(known, "left_id", "left"))
    n, n_tastes, depth, picks = right.count(), tastes.count(), FIRST_DEPTH, None
    while True:
        wanted = tastes if picks is None else tastes.join(open_users.select("id").distinct(), "id", "left_semi")
        local = blocked.dense_pairs(wanted, right, depth, RANK + 1, n_right=n)
        place = F.struct((-F.round("score", 10)).alias("place"), "right_id", "score")
        lists = local.groupBy(F.col("left_id").alias("id")).agg(F.slice(F.array_sort(F.collect_list(place)), 1, depth).alias("best"))
        if n_tastes * min(depth, n) <= SENT_PLACES:
            lists = F.broadcast(lists)  # the many users of one taste need not meet in one task
        ids = F.transform("best", lambda x: x["right_id"])
        unseen = F.slice(F.array_except(ids, F.coalesce("seen", F.array().cast("array<bigint>"))), 1, k)
        read = open_users.join(lists, "id").withColumn("unseen", unseen)
        read = materialize(read.withColumn("picks", F.filter("best", lambda x: F.array_contains("unseen", x["right_id"]))).drop("best", "unseen"))
        enough = F.size("picks") >= (k if depth < n else 0)
        got = read.filter(enough).select("left_id", F.posexplode("picks").alias("pos", "pick")).select(
            "left_id", (F.col("pos") + 1).alias("rank"), "pick.right_id", "pick.score")
        picks = got if picks is None else picks.unionByName(got)
        open_users = read.filter(~enough).drop("picks")
        if depth >= n or open_users.isEmpty():
            break
        depth *= 8
    user = left.select("left_id", (F.col("user_part") * F.lit(user_weight) + F.lit(found.mean)).alias("base"))
    return picks.join(user, "left_id").select(
        F.col("left_id").alias("user_id"), F.col("rank").cast("int").alias("rank"), F.col("right_id").alias("movie_id"),
        F.greatest(F.lit(1.0), F.least(F.lit(10.0), F.col("base") + F.col("score"))).alias("predicted"))
