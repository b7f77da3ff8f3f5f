"""Continuous versions of the table writes and session views.

Every function takes a streaming DataFrame and an output folder, starts a
checkpointed query that processes what is available, and returns a batch
reader of its final table.  Stopping and restarting with the same folder
resumes from the checkpoint; replayed micro-batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import audience, maintenance, vectors
from marquee.operators.chat import session_tail
from marquee.sources import requests as R
from marquee.streaming.sinks import read_batches, run_available, write_batch

WATCH_SCHEMA = "request_id bigint, received_at timestamp_ntz, user_id bigint, movie_id bigint"
VIEWER_DAY_SCHEMA = "user_id bigint, movie_id bigint, day date"
RATING_STATE_SCHEMA = (
    "user_id bigint, movie_id bigint, last struct<received_at:timestamp_ntz,request_id:bigint,score:int>, "
    "first struct<received_at:timestamp_ntz,request_id:bigint>"
)


def stream_watch_events(requests: DataFrame, watch_history: DataFrame, out: str) -> DataFrame:
    """Continuously accept logged watch requests.

    Every batch appends its own requests and reads no earlier ones.  A retried
    delivery that arrives in another batch is an exact copy, of which the
    viewing table takes one.  The table is the stored rows plus the accepted
    requests numbered in (received_at, request_id) order, so late rows land in
    the same place as in a batch run.
    """
    accepted = f"{out}/accepted"

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = R.watch_requests(batch).filter("problem IS NULL").select(
            "request_id", "received_at", "user_id", "movie_id")
        write_batch(rows, accepted, batch_id)

    run_available(requests.writeStream.foreachBatch(each), f"{out}/checkpoint")
    spark = requests.sparkSession
    requests_ = read_batches(spark, accepted, WATCH_SCHEMA).dropDuplicates(["request_id"])
    return maintenance.append_watch_events(watch_history, requests_)


def stream_trending_movies(watch_history: DataFrame, movies: DataFrame, out: str) -> DataFrame:
    """Daily lists of the movies that most users viewed in the last seven days.

    Every batch adds who viewed what on which day, and reads no earlier ones.
    The lists are made from all of them, so late viewings count on their own
    days, and repeated ones once, in whatever batch they arrive.
    """
    days = f"{out}/viewer_days"

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(audience.viewer_days(batch), days, batch_id)

    run_available(watch_history.writeStream.foreachBatch(each), f"{out}/checkpoint")
    return audience.trending_movies(read_batches(watch_history.sparkSession, days, VIEWER_DAY_SCHEMA), movies)


def stream_rating_upserts(requests: DataFrame, ratings: DataFrame, out: str) -> DataFrame:
    """Continuously merge rating submissions.

    Per (user, movie) every batch stores the ordering position of its last
    submission, and of its first.  What is written follows the batch, not the
    table; readers take the last and first of all batches, so a late
    submission arriving after a newer one never overwrites it, and a replayed
    batch changes nothing.
    """
    state_path = f"{out}/pair_changes"

    def each(batch: DataFrame, batch_id: int) -> None:
        changes = R.rating_requests(batch).filter("problem IS NULL").groupBy("user_id", "movie_id").agg(
            F.max(F.struct("received_at", "request_id", "score")).alias("last"),
            F.min(F.struct("received_at", "request_id")).alias("first"),
        )
        write_batch(changes, state_path, batch_id)

    run_available(requests.writeStream.foreachBatch(each), f"{out}/checkpoint")
    pairs = read_batches(requests.sparkSession, state_path, RATING_STATE_SCHEMA).groupBy("user_id", "movie_id").agg(
        F.max("last").alias("last"), F.min("first").alias("first"))
    # Rebuild one submission per pair for the ordinary merge: the last score
    # at the first submission's position.
    subs = pairs.select("user_id", "movie_id", F.col("last.score").alias("score"),
                        F.col("first.received_at").alias("received_at"),
                        F.col("first.request_id").alias("request_id"))
    return maintenance.upsert_ratings(ratings, subs)


def stream_session_summaries(chats: DataFrame, out: str) -> DataFrame:
    """Per signed-in (user, session): start, last activity, distinct message
    count and first user message, maintained in update mode."""
    signed = chats.filter(F.col("user_id").isNotNull())
    first_user = F.min_by(F.col("message"), F.when(F.col("role") == "user", F.struct("created_at", "chat_id")))
    agg = signed.groupBy("user_id", "session_id").agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("last_at"),
        F.size(F.collect_set("chat_id")).cast("long").alias("messages"), first_user.alias("first_message"),
    )
    path = f"{out}/updates"

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    run_available(agg.writeStream.outputMode("update").foreachBatch(each), f"{out}/checkpoint")
    spark = chats.sparkSession
    ups = read_batches(spark, path, "user_id bigint, session_id string, started_at timestamp_ntz, "
                                    "last_at timestamp_ntz, messages bigint, first_message string")
    latest = ups.groupBy("user_id", "session_id").agg(
        F.max_by(F.struct("started_at", "last_at", "messages", "first_message"), F.col("batch_id")).alias("s"))
    return latest.select("user_id", "session_id", "s.started_at", "s.last_at", "s.messages", "s.first_message")


def _arriving(rows: DataFrame, idle_timeout: str) -> DataFrame:
    """Stamp rows with their time of arrival, by which keyed state expires.
    No row is ever late by that clock."""
    stamped = rows.withColumn("arrival", F.current_timestamp()).withWatermark("arrival", idle_timeout)
    return stamped.withColumn("arrival_ms", F.unix_millis("arrival"))


def _store(rows: DataFrame, out: str) -> None:
    """Append what a stream has to ``{out}/rows``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/rows", batch_id)

    run_available(rows.writeStream.foreachBatch(each), f"{out}/checkpoint")


def stream_memory_records(chats: DataFrame, vector_stream: DataFrame, out: str,
                          max_lag: str = "1 day") -> DataFrame:
    """Join streamed chat messages with streamed memory vectors.

    Both sides are stamped with their arrival time; rows join when they
    arrive within ``max_lag`` of each other, and watermarks on the arrival
    stamps let Spark drop older state, so state stays bounded.  Both inputs
    are stored as well, and vectors that came too late for the join find their
    message there.  The final table keeps the current vector (latest
    embedding) per message.
    """
    spark = chats.sparkSession
    _store(chats.select("chat_id", "user_id", "session_id", "role", "created_at", "message"), f"{out}/messages")
    msgs = chats.withColumn("msg_arrival", F.current_timestamp()).withWatermark("msg_arrival", max_lag)
    usable = vector_stream.filter(
        (F.col("namespace") == "memories") & F.col("embedding").isNotNull()
        & (F.size("embedding") == vectors.DIMENSIONS) & F.exists("embedding", lambda x: x != 0.0)
    ).select(F.col("ref_id").alias("v_chat_id"), "vector_id", "embedded_at", "embedding")
    _store(usable, f"{out}/vectors")
    arriving = usable.withColumn("vec_arrival", F.current_timestamp()).withWatermark("vec_arrival", max_lag)
    joined = msgs.join(
        arriving,
        (F.col("chat_id") == F.col("v_chat_id"))
        & (F.col("vec_arrival") >= F.col("msg_arrival") - F.expr(f"INTERVAL {max_lag}"))
        & (F.col("vec_arrival") <= F.col("msg_arrival") + F.expr(f"INTERVAL {max_lag}")),
    ).select("chat_id", "user_id", "session_id", "role", "created_at", "message", "vector_id", "embedded_at",
             "embedding")
    path = f"{out}/joined"

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    run_available(joined.writeStream.foreachBatch(each), f"{out}/checkpoint")
    message = "chat_id bigint, user_id bigint, session_id string, role string, created_at timestamp_ntz, message string"
    vector = "vector_id bigint, embedded_at timestamp_ntz, embedding array<float>"
    rows = read_batches(spark, path, f"{message}, {vector}").drop("batch_id")
    messages = read_batches(spark, f"{out}/messages/rows", message).drop("batch_id")
    stored = read_batches(spark, f"{out}/vectors/rows", f"v_chat_id bigint, {vector}").drop("batch_id")
    late = stored.withColumnRenamed("v_chat_id", "chat_id").join(rows, ["chat_id", "vector_id"], "left_anti")
    rows = rows.unionByName(messages.join(late, "chat_id"))
    current = rows.groupBy("chat_id").agg(
        F.max_by(F.struct("user_id", "session_id", "role", "created_at", "message", "embedding"),
                 F.struct("embedded_at", "vector_id")).alias("r"))
    flat = current.select("chat_id", "r.user_id", "r.session_id", "r.role", "r.created_at", "r.message",
                          "r.embedding")
    return vectors.memory_records(flat.drop("embedding"), flat.select("chat_id", "embedding"))


def stream_request_quarantine(requests: DataFrame, out: str) -> DataFrame:
    """Route every request-log row into the typed output of its kind or the
    quarantine, per micro-batch and idempotently.

    Every kind has its own folder within a micro-batch, so
    ``requests.records(result, kind)`` reads no other."""
    path = f"{out}/routed"
    schema = R.parse_api_requests(requests.sparkSession.createDataFrame([], requests.schema)).schema

    def each(batch: DataFrame, batch_id: int) -> None:
        R.parse_api_requests(batch).write.mode("overwrite").partitionBy("kind").parquet(f"{path}/batch_id={batch_id}")

    run_available(requests.writeStream.foreachBatch(each), f"{out}/checkpoint")
    rows = read_batches(requests.sparkSession, path, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema))
    return rows.dropDuplicates(["request_id"]).select(*schema.names)


def stream_guest_session_context(chats: DataFrame, out: str, keep: int = 10,
                                 idle_timeout: str = "120 days") -> DataFrame:
    """Keep the newest ``keep`` messages of every guest session in keyed
    state; a late message takes its place in time order, however late it is.

    A session that gets no message for ``idle_timeout`` leaves the state.  All
    that was ever kept is stored, so a session that resumes finds its earlier
    messages there.
    """
    from marquee.streaming.state import guest_context_handler, GUEST_OUTPUT, GUEST_STATE

    guests = chats.filter(F.col("user_id").isNull()).select("session_id", "chat_id", "role", "message", "created_at")
    updates = _arriving(guests, idle_timeout).groupBy("session_id").applyInPandasWithState(
        guest_context_handler(keep), GUEST_OUTPUT, GUEST_STATE, "update", "EventTimeTimeout")
    path = f"{out}/updates"

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    run_available(updates.writeStream.outputMode("update").foreachBatch(each), f"{out}/checkpoint")
    kept = read_batches(chats.sparkSession, path, GUEST_OUTPUT)
    return session_tail(kept.withColumn("user_id", F.lit(None).cast("bigint")), keep)


def stream_movie_chat_state(requests: DataFrame, taste: DataFrame, movie_facts: DataFrame, out: str,
                            idle_timeout: str = "30 days") -> DataFrame:
    """Per (user, movie) movie-chat state: the context (profile and movie
    facts) fixed at the first message, and every turn in log order.  A clear
    event (``DELETE /ai/chat``) drops the turns logged before it, whichever
    arrives first.

    Conversations that get no event for ``idle_timeout`` leave the state.
    Every state is stored, so one that resumes finds its earlier turns there.
    """
    from marquee.sources import requests as R
    from marquee.streaming.state import CHAT_OUTPUT, CHAT_STATE, movie_chat_handler

    chats = R.movie_chat_requests(requests, dedup=False).filter("problem IS NULL").select(
        "request_id", "received_at", "user_id", "movie_id", "message", F.col("model_output").alias("reply"),
        F.lit("turn").alias("kind"))
    clears = R.movie_chat_clear_requests(requests, dedup=False).filter("problem IS NULL").select(
        "request_id", "received_at", "user_id", "movie_id", F.lit(None).cast("string").alias("message"),
        F.lit(None).cast("string").alias("reply"), F.lit("clear").alias("kind"))
    profile = taste.select("user_id", F.struct("username", "preferences", "history_count").alias("p"))
    facts = movie_facts.select("movie_id", F.struct(*[c for c in movie_facts.columns if c != "movie_id"]).alias("f"))
    events = (
        # Logs of several servers may use the same request ids.
        chats.unionByName(clears).dropDuplicates(["kind", "request_id", "received_at", "user_id", "movie_id"])
        .join(profile, "user_id", "left").join(facts, "movie_id", "left")
        .withColumn("context", F.to_json(F.struct(F.col("p").alias("profile"), F.col("f").alias("movie"))))
        .drop("p", "f")
    )
    updates = _arriving(events, idle_timeout).groupBy("user_id", "movie_id").applyInPandasWithState(
        movie_chat_handler(), CHAT_OUTPUT, CHAT_STATE, "update", "EventTimeTimeout")
    path = f"{out}/updates"

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    run_available(updates.writeStream.outputMode("update").foreachBatch(each), f"{out}/checkpoint")
    spark = requests.sparkSession
    rows = read_batches(spark, path, CHAT_OUTPUT)
    key = ["user_id", "movie_id"]
    cleared = rows.groupBy(*key).agg(F.max("cleared").alias("last_clear"))
    turns = rows.select(*key, "context", "batch_id", F.explode("turns").alias("turn")).join(cleared, key).filter(
        F.col("last_clear").isNull() | (F.struct("turn.received_at", "turn.request_id") > F.col("last_clear")))
    # The first turn's context, as the last batch that held the turn knew it.
    log_order = F.struct("turn.received_at", "turn.request_id", -F.col("batch_id"))
    return turns.groupBy(*key).agg(
        F.min_by("context", log_order).alias("context"), F.array_sort(F.collect_set("turn")).alias("turns"),
    ).select(*key, "context", F.transform("turns", lambda t: F.struct(
        *[t[c].alias(c) for c in ("request_id", "received_at", "message", "reply")])).alias("turns"),
        F.size("turns").alias("turn_count"))
