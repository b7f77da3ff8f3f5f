"""Assistant chat log: clean messages, session deletions and session views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.ordering import top_per_group

CHAT_COLUMNS = ["chat_id", "user_id", "session_id", "role", "message", "movie_ids", "created_at"]


def append_chat_messages(chats: DataFrame, batch: DataFrame | None = None) -> DataFrame:
    """The clean message table: one row per chat_id, a missing movie id list
    made empty (order and repeats inside lists are kept).  With ``batch``,
    its messages are appended first."""
    rows = chats if batch is None else chats.unionByName(batch.select(*CHAT_COLUMNS))
    return rows.dropDuplicates(["chat_id"]).select(
        *[F.coalesce("movie_ids", F.array().cast("array<bigint>")).alias("movie_ids") if c == "movie_ids"
          else F.col(c) for c in CHAT_COLUMNS]
    )


def delete_chat_sessions(chats: DataFrame, deletions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply (user_id, session_id) deletions.

    Returns the next chat table and, per distinct deletion, the number of
    distinct messages it removed (0 if none).  Guest rows never match.
    """
    keys = deletions.select("user_id", "session_id").distinct()
    clean = chats.dropDuplicates(["chat_id"])
    counts = clean.join(keys, ["user_id", "session_id"]).groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("deleted"))
    report = keys.join(counts, ["user_id", "session_id"], "left").select(
        "user_id", "session_id", F.coalesce("deleted", F.lit(0)).cast("long").alias("deleted"))
    remaining = clean.join(keys, ["user_id", "session_id"], "left_anti")
    return remaining.select(*CHAT_COLUMNS), report


def _signed_in(chats: DataFrame) -> DataFrame:
    return chats.filter(F.col("user_id").isNotNull()).dropDuplicates(["chat_id"])


def session_stats(chats: DataFrame) -> DataFrame:
    """Per signed-in (user, session): start, last activity, message count and
    the first user-written message (ties by chat_id)."""
    first_user = F.min_by(
        F.col("message"),
        F.when(F.col("role") == "user", F.struct("created_at", "chat_id")),
    )
    return _signed_in(chats).groupBy("user_id", "session_id").agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("last_at"),
        F.count(F.lit(1)).alias("messages"),
        first_user.alias("first_message"),
    )


def session_summaries(chats: DataFrame, limit: int = 10) -> DataFrame:
    """Each signed-in user's ``limit`` most recently active sessions."""
    top = top_per_group(session_stats(chats), ["user_id"],
                        [F.col("last_at").desc(), F.col("session_id").asc()], limit, name="rank")
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "session_id", "started_at",
                      "last_at", "messages", "first_message")


def latest_user_messages(chats: DataFrame) -> DataFrame:
    """The newest user-written message of every signed-in session."""
    rows = _signed_in(chats).filter(F.col("role") == "user")
    return rows.groupBy("user_id", "session_id").agg(
        F.max_by(F.struct("chat_id", "message", "created_at"), F.struct("created_at", "chat_id")).alias("m")
    ).select("user_id", "session_id", "m.chat_id", "m.message", "m.created_at")


def earlier_messages(questions: DataFrame, chats: DataFrame, limit: int = 10) -> DataFrame:
    """Per question, up to ``limit`` messages of its own session and user that
    were sent before it: the oldest for signed-in users, the newest for
    guests.  ``pos`` numbers them in time order."""
    asked = questions.select("request_id", F.col("user_id").alias("asker"), F.col("session_id").alias("asked_in"), "received_at")
    sent = chats.dropDuplicates(["chat_id"])
    rows = sent.join(asked, (F.col("session_id") == F.col("asked_in")) & F.col("user_id").eqNullSafe(F.col("asker"))
                     & (F.col("created_at") < F.col("received_at")))
    time, number = F.unix_micros(F.col("created_at").cast("timestamp")), F.col("chat_id")
    side = F.when(F.col("asker").isNull(), F.lit(-1)).otherwise(F.lit(1))
    top = top_per_group(rows, ["request_id"], [(time * side).asc(), (number * side).asc()], limit, name="pick")
    return top.select("request_id", (F.col("pick") * side).alias("pos"), "chat_id", "role", "message", "created_at")


def session_head(chats: DataFrame, limit: int = 20) -> DataFrame:
    """The oldest ``limit`` messages of every signed-in session, in time order."""
    top = top_per_group(_signed_in(chats), ["user_id", "session_id"],
                        [F.col("created_at").asc(), F.col("chat_id").asc()], limit, name="pos")
    return top.select(
        "user_id", "session_id", F.col("pos").cast("int").alias("pos"), "chat_id", "role", "message",
        F.coalesce("movie_ids", F.array().cast("array<bigint>")).alias("movie_ids"), "created_at",
    )


def session_tail(chats: DataFrame, limit: int = 10) -> DataFrame:
    """The newest ``limit`` messages of every guest session, oldest first."""
    guests = chats.filter(F.col("user_id").isNull()).dropDuplicates(["chat_id"])
    top = top_per_group(guests, ["session_id"], [F.col("created_at").desc(), F.col("chat_id").desc()],
                        limit, name="back")
    n = top.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    return top.join(n, "session_id").select(
        "session_id", (F.col("n") - F.col("back") + 1).cast("int").alias("pos"), "chat_id", "role",
        "message", "created_at",
    )
