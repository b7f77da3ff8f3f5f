"""What movies share in their audiences, and what is trending."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.ordering import global_rank, top_per_group
from marquee.functions.portable import by_value
from marquee.operators.catalog import distinct_movies
from marquee.session import materialize

by_value(__name__)

NEIGHBOURS = 20
MIN_SHARED = 5
TRENDING = 10
TRENDING_DAYS = 7
TASK_DAYS = 1_000_000  # (user, movie, day) rows that a task brings together
TASK_PAIRS = 400_000  # (user, movie) pairs that are worth a task of their own
# Bounds of what a task works on at a time: list entries, and counters.
CHUNK_PAIRS = 8_000_000
COUNTERS = 8_000_000


def _shared_in_chunk(lists: list[np.ndarray], block: int = 0, blocks: int = 1, min_shared: int = 1) -> Iterator[pd.DataFrame]:
    """How many of the given users viewed both movies, for pairs of movies whose
    first one, the smaller number, belongs to ``block``."""
    length = np.array([len(x) for x in lists])
    start, viewed = np.cumsum(length) - length, np.concatenate(lists)
    n = int(viewed.max()) + 1
    entry = np.flatnonzero(viewed % blocks == block)
    entry = entry[np.argsort(viewed[entry], kind="stable")]
    movie, user = viewed[entry], np.searchsorted(start, entry, side="right") - 1
    work = np.r_[0, np.cumsum(length[user])]  # list entries read before each viewer
    movies, first = np.unique(movie, return_index=True)
    first = np.r_[first, movie.size]
    held = max(1, COUNTERS // n)  # movies that are counted at a time
    for low in range(0, movies.size, held):
        mine = movies[low: low + held]
        counts, at, end = np.zeros(mine.size * n, dtype=np.int64), first[low], first[low + mine.size]
        while at < end:
            stop = int(np.searchsorted(work, work[at] + CHUNK_PAIRS, side="right")) - 1
            stop = min(max(stop, at + 1), end)
            reps = length[user[at:stop]]
            other = viewed[np.arange(reps.sum()) + np.repeat(start[user[at:stop]] - (np.cumsum(reps) - reps), reps)]
            row = np.repeat(np.searchsorted(mine, movie[at:stop]), reps)
            counts += np.bincount(row * n + other, minlength=counts.size)
            at = stop
        hit = np.flatnonzero(counts >= min_shared)
        one, other = mine[hit // n], hit % n
        later = other > one
        yield pd.DataFrame({"a": one[later], "b": other[later], "shared": counts[hit[later]]})


def _shared_viewers(blocks: int, min_shared: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lists, block = [], 0
        for batch in batches:
            block = int(batch["block"].iloc[0])
            lists.extend(np.asarray(viewed, dtype=np.int32) for viewed in batch["viewed"])
        yield from _shared_in_chunk(lists, block, blocks, min_shared)

    return run


def also_watched(watch_history: DataFrame, movies: DataFrame, k: int = NEIGHBOURS,
                 min_shared: int = MIN_SHARED) -> DataFrame:
    """Per movie, the ``k`` movies with the most similar audience.

    The score of two movies is their number of shared viewers over the root of
    the product of their viewer counts; pairs with fewer than ``min_shared``
    shared viewers are left out.  The movies are dealt into blocks, and every
    block gets the lists of its viewers.  So a task knows all viewers of its
    movies, and only pairs with enough shared viewers leave it.
    """
    known = distinct_movies(movies).select("movie_id")
    pairs = watch_history.select("user_id", "movie_id").distinct().join(known, "movie_id", "left_semi")
    pairs = materialize(pairs)
    # A movie with fewer viewers can't share enough of them.
    viewers = pairs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("viewers")).filter(F.col("viewers") >= min_shared)
    viewers = materialize(global_rank(viewers, ["movie_id"], name="no").withColumn("no", (F.col("no") - 1).cast("int")))
    cores = watch_history.sparkSession.sparkContext.defaultParallelism
    blocks = min(math.ceil(pairs.count() / TASK_PAIRS) or 1, 4 * cores)
    lists = pairs.join(viewers, "movie_id").groupBy("user_id").agg(F.collect_list("no").alias("viewed")).filter(F.size("viewed") > 1)
    dealt = lists.select("viewed", F.explode(F.array_distinct(F.transform("viewed", lambda x: x % blocks))).alias("block"))
    shared = dealt.groupBy("block").applyInPandas(_shared_viewers(blocks, max(min_shared, 1)), "a int, b int, shared bigint")

    def side(no: str, movie: str, count: str) -> DataFrame:
        return viewers.select(F.col("no").alias(no), F.col("movie_id").alias(movie), F.col("viewers").alias(count))

    scored = shared.join(side("a", "one", "va"), "a").join(side("b", "other", "vb"), "b").withColumn(
        "score", F.round(F.col("shared") / F.sqrt(F.col("va").cast("double") * F.col("vb")), 10))
    both = scored.withColumn("way", F.explode(F.array(
        F.struct(F.col("one").alias("movie_id"), F.col("other").alias("neighbor_id")),
        F.struct(F.col("other").alias("movie_id"), F.col("one").alias("neighbor_id")))))
    top = top_per_group(both.select("way.*", "shared", "score"), ["movie_id"],
                        [F.col("score").desc(), F.col("neighbor_id")], k, name="rank")
    return top.select("movie_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "shared", "score")


def viewer_days(watch_history: DataFrame) -> DataFrame:
    """``(user_id, movie_id, day)``: who viewed what on which day.  Rows may
    repeat, so that no task has to bring them together."""
    return watch_history.select("user_id", "movie_id", F.to_date("watched_date").alias("day"))


def trending_movies(days: DataFrame, movies: DataFrame, k: int = TRENDING, span: int = TRENDING_DAYS) -> DataFrame:
    """For every day, the ``k`` movies that most users viewed in the ``span``
    days ending with it.  ``days``: rows of :func:`viewer_days`.

    A viewing counts for ``span`` days, less those that the user's previous
    viewing of the movie covers already.  So a user adds to a movie's count on
    one day and leaves it on another, and only these changes are summed up."""
    known = distinct_movies(movies).select("movie_id")
    days = days.select("user_id", "movie_id", "day")
    # More rows make more tasks, not larger ones.
    tasks = max(math.ceil(days.count() / TASK_DAYS), days.sparkSession.sparkContext.defaultParallelism)
    seen = materialize(days.repartition(tasks, "user_id", "movie_id").distinct().join(known, "movie_id", "left_semi"))
    last = seen.agg(F.max("day")).first()[0]
    before = F.lag("day").over(Window.partitionBy("user_id", "movie_id").orderBy("day"))
    covered = seen.repartition(tasks, "user_id", "movie_id").withColumn("from", F.greatest(F.col("day"), F.date_add(before, span)))
    steps = covered.select("movie_id", F.explode(F.array(
        F.struct(F.col("from").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("day", span).alias("day"), F.lit(-1).alias("step")))).alias("s"))
    changes = steps.select("movie_id", "s.*").repartition(tasks, "movie_id", "day").groupBy("movie_id", "day").agg(
        F.sum("step").alias("step")).repartition(tasks, "movie_id")
    by_day = Window.partitionBy("movie_id").orderBy("day")
    levels = changes.select(
        "movie_id", F.col("day").alias("since"), F.sum("step").over(by_day).alias("viewers"),
        F.least(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last)).alias("until"))
    daily = levels.filter((F.col("viewers") > 0) & (F.col("since") <= F.col("until"))).select(
        F.explode(F.sequence("since", "until")).alias("day"), "movie_id", "viewers")
    top = top_per_group(daily, ["day"], [F.col("viewers").desc(), F.col("movie_id")], k, name="rank")
    return top.select("day", F.col("rank").cast("int").alias("rank"), "movie_id", "viewers")
