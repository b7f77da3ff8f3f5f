"""Jobs: read the stored tables under a folder, run an operator, return its result.

Every job takes ``(spark, root)`` where ``root`` holds one ``<table>.parquet``
per stored table.  Jobs whose purpose is to produce a new table snapshot
write it under the session's shared folder and return a scan of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import (
    audience, candidates, catalog, chat, constraints, context, features, history, maintenance, outcomes, profiles,
    rating_model, recommend, similarity, vectors,
)
from marquee.session import materialize, run_folder
from marquee.sources import requests as R
from marquee.sources.tables import Tables, write_snapshot, write_together


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Catalog -----------------------------------------------------------------

def list_users(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_users(_t(spark, root).users)


def list_genres(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_genres(_t(spark, root).genres)


def catalog_with_genres(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.catalog_with_genres(t.movies, t.movie_genres, t.genres)


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Typed scans of the four catalog tables, written as one catalog snapshot."""
    t = _t(spark, root)
    snap = catalog.load_catalog(t.movies, t.genres, t.movie_genres, t.franchises)
    return write_snapshot(snap, run_folder(spark, "catalog") + "/catalog")


def distinct_franchises(spark: SparkSession, root: str) -> DataFrame:
    return catalog.distinct_franchises(_t(spark, root).franchises)


def popular_movies(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.popular_movies(t.movies, t.movie_genres, t.genres)


def movie_detail(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.movie_detail(t.movies, t.movie_genres, t.genres, t.movie_streaming)


def movie_context(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.movie_context(t.movies, t.movie_genres, t.genres, t.franchises)


def movie_facts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.movie_facts(t.movies, t.movie_genres, t.genres, t.franchises)


def search_titles(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    searches = R.search_requests(t.api_requests).filter("problem IS NULL")
    return catalog.search_titles(searches, t.movies)


# History and profiles ----------------------------------------------------

def user_history(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return history.user_history(t.watch_history, t.movies, t.ratings)


def user_ratings(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return history.user_ratings(t.ratings, t.movies)


def user_data_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return history.user_data_counts(t.users, t.user_preferences, t.watch_history, t.ratings)


def seed_movies(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return history.seed_movies(t.watch_history, t.movies, t.ratings)


def latest_watches(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return history.latest_watches(t.watch_history, t.movies, t.movie_genres, t.genres, t.ratings)


def recommendation_cohorts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return history.recommendation_cohorts(t.users, t.watch_history, t.movies, t.user_preferences)


def preference_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profiles.preference_profile(t.user_preferences, t.genres)


def first_row_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profiles.first_row_profile(t.user_preferences, t.genres)


def taste_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profiles.taste_profile(t.users, t.user_preferences, t.genres, t.watch_history,
                                  t.movies, t.movie_genres, t.ratings)


def parse_api_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.parse_api_requests(_t(spark, root).api_requests)


# Content model -----------------------------------------------------------

def _model(spark: SparkSession, root: str) -> features.ContentModel:
    t = _t(spark, root)
    return features.ContentModel(t.movies, t.movie_genres, t.genres, t.franchises)


def movie_features(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).features


def bucket_features(spark: SparkSession, root: str) -> DataFrame:
    return features.bucket_features(_t(spark, root).movies)


def weighted_documents(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).documents


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).counts


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).vocabulary


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).weights


def cosine_pairs(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return similarity.cosine_pairs(m.weights, m.vocabulary, n_movies=m.n_documents)


def _neighbours(spark: SparkSession, root: str, depth: int) -> DataFrame:
    m = _model(spark, root)
    return similarity.neighbours(m.weights, m.vocabulary, m.features, depth=depth, n_movies=m.n_documents)


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    return similarity.similar_movies(_neighbours(spark, root, similarity.TOP_N), _t(spark, root).movies)


def build_similarity_table(spark: SparkSession, root: str) -> DataFrame:
    """The model refresh: fit TF-IDF, store vocabulary and weights, then store
    the top 20 neighbours of every movie for the recommendation jobs."""
    return build_model_tables(spark, root)["neighbours"]


def build_model_tables(spark: SparkSession, root: str, out: str | None = None) -> dict[str, DataFrame]:
    out = out or run_folder(spark, "model")
    m = _model(spark, root)
    n = m.n_documents
    if n == 0:
        empty = spark.createDataFrame([], "movie_id bigint, rank int, neighbor_id bigint, score double")
        return {"neighbours": empty}
    vocab = write_snapshot(m.vocabulary, f"{out}/vocabulary")
    weights = write_snapshot(features.tfidf_weights(m.counts, vocab), f"{out}/weights")
    table = similarity.similarity_table(
        similarity.neighbours(weights, vocab, m.features, depth=similarity.TABLE_DEPTH, n_movies=n)
    )
    return {"vocabulary": vocab, "weights": weights,
            "neighbours": write_snapshot(table, f"{out}/neighbours")}


def refresh_recommendations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    table = similarity.similarity_table(_neighbours(spark, root, similarity.TOP_N))
    return similarity.refresh_recommendations(table, t.movies)


# Recommendations ---------------------------------------------------------

def franchise_candidates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    sig = candidates.user_signals(t.user_preferences, t.genres).filter(F.size("franchises") > 0)
    return candidates.franchise_candidates(sig, t.franchises, t.movies)


def preference_match_score(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return candidates.preference_match_score(t.user_preferences, t.genres, t.movies, t.movie_genres)


def _table(spark: SparkSession, root: str, depth: int = similarity.TABLE_DEPTH) -> DataFrame:
    """The neighbour table, computed once: several joins of a job read it."""
    return materialize(similarity.similarity_table(_neighbours(spark, root, depth)))


def recommend_from_history(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    cohorts = history.recommendation_cohorts(t.users, t.watch_history, t.movies, t.user_preferences)
    users = materialize(cohorts.filter(F.col("recommendation_type") == "collaborative").select("user_id"))
    top = recommend.recommend_from_history(users, t.watch_history, t.movies, t.ratings,
                                           _table(spark, root, 10), _model(spark, root).features)
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id",
                      "similarity_score", "source", "weight")


def _cohort(t: Tables, kind: str) -> DataFrame:
    cohorts = history.recommendation_cohorts(t.users, t.watch_history, t.movies, t.user_preferences)
    return cohorts.filter(F.col("recommendation_type") == kind).select("user_id")


def recommend_cold_start(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    cat = recommend.Catalog(t.movies, t.movie_genres, t.genres, t.franchises)
    sig = candidates.user_signals(t.user_preferences, t.genres).join(
        _cohort(t, "preference_based"), "user_id", "left_semi")
    return recommend.recommend_cold_start(sig, cat)


def recommend_hybrid(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    cat = recommend.Catalog(t.movies, t.movie_genres, t.genres, t.franchises)
    sig = candidates.user_signals(t.user_preferences, t.genres)
    out = recommend.recommend_hybrid(materialize(_cohort(t, "preference_collaborative")), materialize(sig),
                                     t.watch_history,
                                     t.movies, t.ratings, _table(spark, root), cat)
    return out.select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "similarity_score",
                      "source", "weight")


def recommend_for_users(spark: SparkSession, root: str) -> DataFrame:
    """The nightly job: refresh the neighbour table, then write one ranked
    list for every registered user."""
    t = _t(spark, root)
    out = run_folder(spark, "recommendations")
    model = build_model_tables(spark, root, out=f"{out}/model")
    recs = recommend.recommend_for_users(
        t.users, t.watch_history, t.ratings, t.movies, t.movie_genres, t.genres, t.franchises,
        t.user_preferences, model["neighbours"], _model(spark, root).features,
    )
    return write_snapshot(recs, f"{out}/user_recommendations")


def resolve_guest_genres(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return recommend.resolve_guest_genres(t.api_requests, t.genres)


def recommend_for_guests(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    cat = recommend.Catalog(t.movies, t.movie_genres, t.genres, t.franchises)
    reqs = R.guest_recommend_requests(t.api_requests).filter("problem IS NULL")
    return recommend.recommend_for_guests(reqs, cat, t.genres)


# Table maintenance -------------------------------------------------------

def append_watch_events(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    watches = R.watch_requests(t.api_requests).filter("problem IS NULL")
    nxt = maintenance.append_watch_events(t.watch_history, watches)
    return write_snapshot(nxt, run_folder(spark, "watch_history") + "/watch_history")


def upsert_ratings(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    subs = R.rating_requests(t.api_requests).filter("problem IS NULL")
    nxt = maintenance.upsert_ratings(t.ratings, subs)
    return write_snapshot(nxt, run_folder(spark, "ratings") + "/ratings")


def apply_preference_requests(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    reqs = R.preference_requests(t.api_requests).filter("problem IS NULL")
    nxt = maintenance.apply_preference_requests(t.user_preferences, reqs)
    return write_snapshot(nxt, run_folder(spark, "user_preferences") + "/user_preferences")


def erase_user_data(spark: SparkSession, root: str) -> DataFrame:
    """Erase the requested users' rows; the three snapshots are written
    together under one run folder, then audited."""
    t = _t(spark, root)
    ids = R.erase_requests(t.api_requests).filter("problem IS NULL").select("user_id")
    nxt, audit = maintenance.erase_user_data(t.user_preferences, t.watch_history, t.ratings, ids)
    written = write_together(nxt, run_folder(spark, "erasure"))
    return maintenance.audit_counts(audit, written)


def replay_request_log(spark: SparkSession, root: str) -> DataFrame:
    """All logged changes and erasures together; the three next snapshots are
    written as one, and each user's rows in them counted."""
    t = _t(spark, root)
    parsers = [R.preference_requests, R.watch_requests, R.rating_requests, R.erase_requests]
    # Each kind of request is read by several steps.
    requests = [materialize(parse(t.api_requests).filter("problem IS NULL")) for parse in parsers]
    stored = [t.user_preferences, t.watch_history, t.ratings]
    written = write_together(maintenance.replay_request_log(*stored, *requests), run_folder(spark, "replay"))
    users = stored[0].select("user_id")
    for rows in stored[1:] + requests:
        users = users.unionByName(rows.select("user_id"))
    return maintenance.activity_totals(users, written)


def admit_users(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    signups = R.register_requests(t.api_requests).filter("problem IS NULL")
    out = run_folder(spark, "signups")
    admitted = write_snapshot(maintenance.admit_users(t.users, signups), f"{out}/admitted")
    # The next users snapshot: stored accounts plus the admitted sign-ups.
    write_snapshot(t.users.unionByName(admitted.drop("request_id")), f"{out}/users")
    return admitted


def cascade_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    names = ["movies", "genres", "users", "movie_genres", "franchises", "ratings", "watch_history",
             "movie_streaming", "user_preferences"]
    cleaned, summary = maintenance.cascade_orphans({n: getattr(t, n) for n in names})
    out = run_folder(spark, "cascade")
    for name, df in cleaned.items():
        write_snapshot(df, f"{out}/{name}")
    return summary


def validate_constraints(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    names = ["movies", "genres", "movie_genres", "franchises", "users", "user_preferences", "ratings",
             "watch_history", "movie_streaming"]
    return constraints.validate_constraints({n: getattr(t, n) for n in names})


# Chat log ----------------------------------------------------------------

def append_chat_messages(spark: SparkSession, root: str) -> DataFrame:
    nxt = chat.append_chat_messages(_t(spark, root).chat_messages)
    return write_snapshot(nxt, run_folder(spark, "chat") + "/chat_messages")


def delete_chat_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    dels = R.session_delete_requests(t.api_requests).filter("problem IS NULL")
    nxt, report = chat.delete_chat_sessions(t.chat_messages, dels)
    write_snapshot(nxt, run_folder(spark, "chat") + "/chat_messages")
    return report


def session_summaries(spark: SparkSession, root: str) -> DataFrame:
    return chat.session_summaries(_t(spark, root).chat_messages)


def latest_user_messages(spark: SparkSession, root: str) -> DataFrame:
    return chat.latest_user_messages(_t(spark, root).chat_messages)


def session_head(spark: SparkSession, root: str) -> DataFrame:
    return chat.session_head(_t(spark, root).chat_messages)


def session_tail(spark: SparkSession, root: str) -> DataFrame:
    return chat.session_tail(_t(spark, root).chat_messages)


# Vectors and retrieval ---------------------------------------------------

def current_vectors(spark: SparkSession, root: str) -> DataFrame:
    return vectors.current_vectors(_t(spark, root).vectors)


def _questions(t: Tables) -> DataFrame:
    return R.ask_requests(t.api_requests)


def semantic_search(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return vectors.semantic_search(_questions(t), vectors.current_vectors(t.vectors))


def recall_memories(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return vectors.recall_memories(_questions(t), vectors.current_vectors(t.vectors), t.chat_messages)


def hydrate_matches(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    # Matches are read for their genres too; the search runs once.
    search = materialize(vectors.semantic_search(_questions(t), vectors.current_vectors(t.vectors)))
    return vectors.hydrate_matches(search, t.movies, t.movie_genres, t.genres)


def build_memory_records(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return vectors.build_memory_records(t.chat_messages, vectors.current_vectors(t.vectors))


# Language-model context and answers --------------------------------------

def parse_predictions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    signed = R.predict_requests(t.api_requests).filter("problem IS NULL").select(
        "request_id", "movie_id", "model_output")
    guests = R.guest_predict_requests(t.api_requests).filter("problem IS NULL").select(
        "request_id", "movie_id", "model_output")
    return context.parse_predictions(signed.unionByName(guests), t.movies)


def ground_selections(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    q = _questions(t)
    search = materialize(vectors.semantic_search(q, vectors.current_vectors(t.vectors)))
    matches = vectors.hydrate_matches(search, t.movies, t.movie_genres, t.genres)
    answers = q.join(search.select("request_id").distinct(), "request_id", "left_semi").select(
        "request_id", "model_output")
    return context.ground_selections(answers, matches, search)


def _taste(t: Tables, requests: DataFrame) -> DataFrame:
    """Taste profiles of the users who made ``requests``."""
    asked = requests.select("user_id").distinct()
    users, preferences, watches, ratings = (
        df.join(asked, "user_id", "left_semi") for df in (t.users, t.user_preferences, t.watch_history, t.ratings))
    return profiles.taste_profile(users, preferences, t.genres, watches, t.movies, t.movie_genres, ratings)


def prediction_context(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    reqs = R.predict_requests(t.api_requests).filter("problem IS NULL")
    facts = catalog.movie_facts(t.movies, t.movie_genres, t.genres, t.franchises)
    return context.prediction_context(reqs, _taste(t, reqs), facts)


def guest_prediction_context(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    reqs = R.guest_predict_requests(t.api_requests).filter("problem IS NULL")
    facts = catalog.movie_facts(t.movies, t.movie_genres, t.genres, t.franchises)
    return context.guest_prediction_context(reqs, facts)


def movie_chat_context(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    reqs = R.movie_chat_requests(t.api_requests).filter("problem IS NULL")
    facts = catalog.movie_facts(t.movies, t.movie_genres, t.genres, t.franchises)
    return context.movie_chat_context(reqs, _taste(t, reqs), facts)


def _retrieval(t: Tables):
    q = _questions(t)
    cur = vectors.current_vectors(t.vectors)
    # Matches, context and answers all read the search, which runs once.
    search = materialize(vectors.semantic_search(q, cur))
    matches = vectors.hydrate_matches(search, t.movies, t.movie_genres, t.genres)
    recalled = vectors.recall_memories(q, cur, t.chat_messages, threshold=vectors.RECALL_THRESHOLD)
    memory_text = vectors.build_memory_records(t.chat_messages, cur).select("chat_id", "excerpt")
    profiles_ = profiles.first_row_profile(t.user_preferences, t.genres)
    msgs = chat.earlier_messages(q, t.chat_messages, context.CONTEXT_MESSAGES)
    history_ = msgs.groupBy("request_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("pos", "role", "message"))),
        lambda s: F.struct(s["role"].alias("role"), s["message"].alias("message"))).alias("messages"))
    ctx = context.retrieval_context(q.join(search.select("request_id").distinct(), "request_id", "left_semi"),
                                    matches, profiles_, history_, recalled, memory_text)
    return q, cur, search, matches, ctx


def retrieval_context(spark: SparkSession, root: str) -> DataFrame:
    return _retrieval(_t(spark, root))[4]


def reconcile_vector_index(spark: SparkSession, root: str) -> DataFrame:
    """Compare the vector index with the catalog and the chat log that session
    deletions leave, and write the next index."""
    t = _t(spark, root)
    dels = R.session_delete_requests(t.api_requests).filter("problem IS NULL")
    found = materialize(vectors.reconcile_index(t.vectors, t.movies, chat.delete_chat_sessions(t.chat_messages, dels)[0]))
    write_snapshot(vectors.without_obsolete(t.vectors, found), run_folder(spark, "vectors") + "/vectors")
    return found.drop("vector_id")


def answer_assistant_questions(spark: SparkSession, root: str) -> DataFrame:
    """The assistant's batch path: retrieval context, stored model answers,
    grounded selections.  Every question is appended to the chat log, with its
    reply if there is one, and becomes a memory record."""
    t = _t(spark, root)
    q, cur, search, matches, ctx = _retrieval(t)
    answered = q.join(ctx.select("request_id"), "request_id", "left_semi")
    grounded = context.ground_selections(answered.select("request_id", "model_output"), matches, search)
    picks = grounded.groupBy("request_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "movie_id"))), lambda s: s["movie_id"]).alias("movie_ids"))
    replies = context.reply_messages(answered.select("request_id", "model_output"))
    base = chat.append_chat_messages(t.chat_messages)
    start = base.agg(F.coalesce(F.max("chat_id"), F.lit(0)).alias("_base"))
    from marquee.functions.ordering import attach_scalars, global_rank
    ranked = global_rank(q.filter("problem IS NULL").select("request_id", "received_at", "user_id", "session_id", "query"),
                         [F.col("received_at"), F.col("request_id")], name="n")
    new = attach_scalars(ranked, start)
    question_rows = new.select((F.col("_base") + 2 * F.col("n") - 1).alias("chat_id"), "user_id", "session_id",
                               F.lit("user").alias("role"), F.col("query").alias("message"),
                               F.array().cast("array<bigint>").alias("movie_ids"),
                               F.col("received_at").alias("created_at"), "request_id")
    answers = new.join(replies, "request_id").join(picks, "request_id", "left")
    reply_rows = answers.select((F.col("_base") + 2 * F.col("n")).alias("chat_id"), "user_id", "session_id",
                            F.lit("assistant").alias("role"), F.col("reply").alias("message"),
                            F.coalesce("movie_ids", F.array().cast("array<bigint>")).alias("movie_ids"),
                            F.col("received_at").alias("created_at"), "request_id")
    added = question_rows.unionByName(reply_rows)
    out = run_folder(spark, "assistant")
    write_snapshot(chat.append_chat_messages(base, added.drop("request_id")), f"{out}/chat_messages")
    qvec = cur.filter(F.col("namespace") == "queries").select(F.col("ref_id").alias("request_id"), "embedding")
    asked = question_rows.join(qvec, "request_id")
    mem = vectors.memory_records(asked.drop("request_id", "movie_ids", "embedding"),
                                 asked.select("chat_id", "embedding"))
    write_snapshot(mem, f"{out}/memory_records")
    return added


# Approximate search ------------------------------------------------------

def semantic_search_approx(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return vectors.semantic_search_approx(_questions(t), vectors.current_vectors(t.vectors))


def similar_movies_approx(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    m = _model(spark, root)
    return similarity.similar_movies_approx(m.weights, m.vocabulary, m.features, t.movies, n_movies=m.n_documents)


# Outcomes and audiences --------------------------------------------------

def attribute_viewings(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return outcomes.attribute_viewings(t.chat_messages, t.watch_history)


def evaluate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Match predictions beside what users did afterwards, with a summary per
    predicted answer."""
    t = _t(spark, root)
    asked = R.predict_requests(t.api_requests).filter("problem IS NULL")
    parsed = context.parse_predictions(asked.select("request_id", "movie_id", "model_output"), t.movies)
    predictions = parsed.select("request_id", "movie_id", "parsed", "prediction", "match_percentage").join(
        asked.select("request_id", "user_id", F.col("received_at").alias("predicted_at")), "request_id")
    sent = R.watch_requests(t.api_requests).filter("problem IS NULL")
    watches = t.watch_history.select("user_id", "movie_id", "watched_date").unionByName(
        sent.select("user_id", "movie_id", F.col("received_at").alias("watched_date")))
    submissions = R.rating_requests(t.api_requests).filter("problem IS NULL")
    out = run_folder(spark, "prediction_outcomes")
    found = write_snapshot(outcomes.evaluate_predictions(predictions, watches, t.ratings, submissions), f"{out}/outcomes")
    write_snapshot(outcomes.prediction_summary(found), f"{out}/summary")
    return found


def backtest_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations from earlier history against later viewings, with a
    summary per recommender."""
    t = _t(spark, root)
    out = run_folder(spark, "backtest")
    found = write_snapshot(outcomes.backtest_recommendations(
        t.watch_history, t.ratings, t.movies, _table(spark, root, 10), _model(spark, root).features), f"{out}/results")
    write_snapshot(outcomes.backtest_summary(found), f"{out}/summary")
    return found


def predict_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Learn users' tastes from their ratings; write the test's predictions and
    errors, and ten picks per user."""
    t = _t(spark, root)
    out = run_folder(spark, "rating_model")
    tables = rating_model.predict_ratings(t.ratings, t.watch_history, t.movies)
    return {name: write_snapshot(df, f"{out}/{name}") for name, df in tables.items()}["predictions"]


def also_watched(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return audience.also_watched(t.watch_history, t.movies)
