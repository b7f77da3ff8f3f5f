"""Embedding records: current vectors, nearest-neighbour search, memories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.ordering import top_per_group
from marquee.operators import blocked
from marquee.operators.catalog import distinct_movies, genre_names

DIMENSIONS = 32
SEARCH_K = 10
RECALL_K = 3
RECALL_THRESHOLD = 0.7
EXCERPT_CHARS = 500


def is_usable(dimensions: int = DIMENSIONS) -> Column:
    """The embedding is non-null, ``dimensions`` long and not all zero."""
    return (F.col("embedding").isNotNull() & (F.size("embedding") == dimensions)
            & F.exists("embedding", lambda x: x != 0.0))


def current_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """The current usable vector of every (namespace, ref_id): the latest
    embedding wins, ties by the larger vector_id."""
    usable = vectors.filter(is_usable(dimensions))
    latest = usable.groupBy("namespace", "ref_id").agg(
        F.max_by(F.struct("vector_id", "embedded_at", "embedding"), F.struct("embedded_at", "vector_id")).alias("v")
    )
    return latest.select("namespace", "ref_id", "v.vector_id", "v.embedded_at", "v.embedding")


def unit_vectors(current: DataFrame, namespace: str, id_name: str = "id") -> DataFrame:
    """``(id, idx, w)`` unit-length vectors of one namespace, for blocked scoring."""
    idx, w = blocked.unit_dense("embedding")
    return current.filter(F.col("namespace") == namespace).select(
        F.col("ref_id").alias(id_name), idx.alias("idx"), w.alias("w"))


def semantic_search(questions: DataFrame, current: DataFrame, k: int = SEARCH_K) -> DataFrame:
    """The ``k`` movie vectors closest (cosine) to each question's vector.

    ``questions``: ``request_id`` of the questions to answer.  Exact: every
    (question block, movie block) pair is scored with a matrix product and
    only each question's local top ``k`` leaves the task.
    """
    q = unit_vectors(current, "queries").join(
        questions.select(F.col("request_id").alias("id")).distinct(), "id", "left_semi")
    m = unit_vectors(current, "movies")
    local = blocked.dense_pairs(q, m, k, DIMENSIONS)
    top = top_per_group(local, ["left_id"], [F.round("score", 10).desc(), F.col("right_id").asc()], k,
                        name="rank")
    return top.select(F.col("left_id").alias("request_id"), F.col("rank").cast("int").alias("rank"),
                      F.col("right_id").alias("movie_id"), "score")


def recall_memories(questions: DataFrame, current: DataFrame, chats: DataFrame, k: int = RECALL_K,
                    threshold: float = RECALL_THRESHOLD) -> DataFrame:
    """Up to ``k`` of the asking user's own memories closest to each signed-in
    question, kept only when the cosine is strictly above ``threshold``.

    Questions and memories are scored per user, so no result crosses users.
    The top ``k`` is taken first, then the threshold, and ranks keep their
    positions.
    """
    owners = chats.filter(F.col("user_id").isNotNull()).select(
        F.col("chat_id").alias("id"), "user_id").distinct()
    mem = unit_vectors(current, "memories").join(owners, "id")
    q = unit_vectors(current, "queries").join(
        questions.filter(F.col("user_id").isNotNull()).select(F.col("request_id").alias("id"), "user_id"), "id")
    # Per-user blocked scoring: the group column keeps users apart.
    local = blocked.partitioned_pairs(q, mem, "user_id", k, block_rows=blocked.dense_block_rows(DIMENSIONS))
    top = top_per_group(local, ["left_id"], [F.round("score", 10).desc(), F.col("right_id").asc()], k,
                        name="rank")
    return top.filter(F.col("score") > threshold).select(
        F.col("left_id").alias("request_id"), F.col("rank").cast("int").alias("rank"),
        F.col("right_id").alias("chat_id"), "score")


def hydrate_matches(matches: DataFrame, movies: DataFrame, movie_genres: DataFrame,
                    genres: DataFrame) -> DataFrame:
    """Search matches with catalog details; ids missing from the catalog are
    dropped and ranks are kept."""
    info = distinct_movies(movies).select("movie_id", "title", "overview", "release_year", "age_rating",
                                          "runtime")
    names = genre_names(movie_genres, genres, movie_ids=matches)
    return matches.join(info, "movie_id").join(names, "movie_id", "left").select(
        "request_id", "rank", "movie_id", "title", F.coalesce("overview", F.lit("")).alias("overview"),
        "release_year", "age_rating", "runtime",
        F.coalesce(F.array_join("names", ", "), F.lit("")).alias("genres"),
    )


def build_memory_records(chats: DataFrame, current: DataFrame) -> DataFrame:
    """One memory record per embedded chat message, with a 500-character excerpt."""
    mem = current.filter(F.col("namespace") == "memories").select(
        F.col("ref_id").alias("chat_id"), "embedding")
    return memory_records(chats.dropDuplicates(["chat_id"]), mem)


def memory_records(messages: DataFrame, embeddings: DataFrame) -> DataFrame:
    return messages.join(embeddings, "chat_id").select(
        "chat_id", "user_id", "session_id", "role", "created_at",
        F.substring(F.coalesce("message", F.lit("")), 1, EXCERPT_CHARS).alias("excerpt"), "embedding",
    )


def semantic_search_approx(questions: DataFrame, current: DataFrame, k: int = SEARCH_K,
                           probe_fraction: float = 0.3) -> DataFrame:
    """Approximate ``k`` nearest movie vectors per question: exact cosine
    against the movies of the question's nearest k-means clusters only."""
    from marquee.operators import approx
    from marquee.session import materialize

    q = materialize(unit_vectors(current, "queries").join(
        questions.select(F.col("request_id").alias("id")).distinct(), "id", "left_semi"))
    m = materialize(unit_vectors(current, "movies"))
    n = m.count()
    top = approx.approx_top_k(q, m, approx.dense_of(q), approx.dense_of(m), k, n, probe_fraction, dense=True)
    return top.select(F.col("left_id").alias("request_id"), F.col("rank").cast("int").alias("rank"),
                      F.col("right_id").alias("movie_id"), "score")


def reconcile_index(vectors: DataFrame, movies: DataFrame, chats: DataFrame) -> DataFrame:
    """What the vector index needs, per movie and per chat message.

    Every catalog movie needs a vector, and every signed-in user's message with
    text.  ``action`` is ``keep`` with a usable vector, ``embed`` without one,
    and ``delete`` for records of what needs none; ``obsolete`` counts the
    records to remove, and ``vector_id`` is the one to keep.
    """
    needed = distinct_movies(movies).select(F.lit("movies").alias("namespace"), F.col("movie_id").alias("ref_id")).unionByName(
        chats.filter(F.col("user_id").isNotNull() & (F.col("message") != "")).select(
            F.lit("memories").alias("namespace"), F.col("chat_id").alias("ref_id")).distinct())
    # Only ids are shuffled, no embeddings.
    records = vectors.filter(F.col("namespace").isin("movies", "memories")).select(
        "namespace", "ref_id", "vector_id", "embedded_at", is_usable().alias("usable")).dropDuplicates(["vector_id"])
    held = records.groupBy("namespace", "ref_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max(F.when(F.coalesce("usable", F.lit(False)), F.struct("embedded_at", "vector_id"))).alias("current"))
    both = needed.withColumn("needed", F.lit(True)).join(held, ["namespace", "ref_id"], "full_outer")
    action = F.when(F.col("needed").isNull(), "delete").when(F.col("current").isNull(), "embed").otherwise("keep")
    keep = F.col("action") == "keep"
    return both.withColumn("action", action).select(
        "namespace", "ref_id", "action",
        (F.coalesce("records", F.lit(0)) - keep.cast("int")).cast("long").alias("obsolete"),
        F.when(keep, F.col("current.vector_id")).alias("vector_id"))


def without_obsolete(vectors: DataFrame, reconciled: DataFrame) -> DataFrame:
    """The next vectors table: current records of what needs one, each once,
    and all records of other namespaces."""
    ours = F.col("namespace").isin("movies", "memories")
    current = reconciled.filter(F.col("vector_id").isNotNull()).select("vector_id")
    kept = vectors.filter(ours).join(current, "vector_id", "left_semi").dropDuplicates(["vector_id"])
    return vectors.filter(~ours).unionByName(kept)
