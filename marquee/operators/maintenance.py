"""Table maintenance: apply logged writes and return next snapshots.

Every mutation is a pure function from the current snapshot and a batch of
typed requests to the next snapshot.  New ids come from the largest stored
id plus a rank in (received_at, request_id) order, so re-running a batch
gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.ordering import attach_scalars, global_rank, largest

PREFERENCE_COLUMNS = [
    "preference_id", "user_id", "preferred_genre_id", "preferred_language", "preferred_country",
    "min_runtime", "max_runtime", "preferred_age_rating", "preference_weight", "created_at",
    "preferred_franchise",
]


def _log_order() -> list[Column]:
    return [F.col("received_at").asc(), F.col("request_id").asc()]


def append_watch_events(watch_history: DataFrame, watches: DataFrame, ids_after: DataFrame | None = None) -> DataFrame:
    """Stored viewings (exact repeats once) plus one new viewing per valid
    watch request, ids continuing from the largest stored id, or from the
    largest in ``ids_after``."""
    stored = watch_history.dropDuplicates(["watchhistory_id"])
    ranked = global_rank(watches.select("request_id", "received_at", "user_id", "movie_id"),
                         _log_order(), name="n")
    new = attach_scalars(ranked, largest(stored if ids_after is None else ids_after, "watchhistory_id", "_base")).select(
        (F.col("_base") + F.col("n")).alias("watchhistory_id"), "user_id", "movie_id",
        F.col("received_at").alias("watched_date"),
    )
    return stored.select("watchhistory_id", "user_id", "movie_id", "watched_date").unionByName(new)


def upsert_ratings(ratings: DataFrame, submissions: DataFrame, ids_after: DataFrame | None = None) -> DataFrame:
    """Merge valid rating submissions into the stored ratings.

    Per (user, movie) the last submission's score wins.  A stored pair keeps
    its rating_id and rated_at; a new pair takes rated_at from its first
    submission and an id after the largest stored one (or the largest in
    ``ids_after``), in order of first submission.  Stored pairs without submissions pass through unchanged.
    Applying the same submissions again gives the same table.
    """
    order = F.struct(F.col("received_at"), F.col("request_id"))
    per_pair = submissions.groupBy("user_id", "movie_id").agg(
        F.max_by("score", order).alias("new_score"),
        F.min(order).alias("first"),
    )
    stored = ratings.select("rating_id", "user_id", "movie_id", "score", "rated_at")
    merged = stored.join(per_pair, ["user_id", "movie_id"], "full_outer")
    kept = merged.filter(F.col("rating_id").isNotNull()).select(
        "rating_id", "user_id", "movie_id",
        F.coalesce(F.col("new_score"), F.col("score")).alias("score"), "rated_at",
    )
    fresh = merged.filter(F.col("rating_id").isNull()).select(
        "user_id", "movie_id", "new_score", F.col("first.received_at").alias("received_at"),
        F.col("first.request_id").alias("request_id"),
    )
    ranked = global_rank(fresh, _log_order(), name="n")
    new = attach_scalars(ranked, largest(stored if ids_after is None else ids_after, "rating_id", "_base")).select(
        (F.col("_base") + F.col("n")).alias("rating_id"), "user_id", "movie_id",
        F.col("new_score").alias("score"), F.col("received_at").alias("rated_at"),
    )
    return kept.unionByName(new)


def apply_preference_requests(user_preferences: DataFrame, requests: DataFrame) -> DataFrame:
    """Replay preference additions and clears in log order.

    A clear removes every stored row of its user and that user's additions
    logged before it; later additions stay.  Additions get ids after the
    largest stored id, in log order.
    """
    adds = requests.filter(F.col("action") == "add")
    clears = requests.filter(F.col("action") == "clear").groupBy("user_id").agg(
        F.max(F.struct("received_at", "request_id")).alias("last_clear")
    )
    ranked = global_rank(adds, _log_order(), name="n")
    new = attach_scalars(ranked, largest(user_preferences, "preference_id", "_base")).select(
        (F.col("_base") + F.col("n")).alias("preference_id"), "user_id", "preferred_genre_id",
        "preferred_language", "preferred_country", "min_runtime", "max_runtime", "preferred_age_rating",
        "preference_weight", F.col("received_at").alias("created_at"), "preferred_franchise",
        F.struct("received_at", "request_id").alias("at"),
    )
    surviving_new = new.join(clears, "user_id", "left").filter(
        F.col("last_clear").isNull() | (F.col("at") > F.col("last_clear"))
    ).select(*PREFERENCE_COLUMNS)
    surviving_old = user_preferences.join(clears.select("user_id"), "user_id", "left_anti").select(
        *PREFERENCE_COLUMNS)
    return surviving_old.unionByName(surviving_new)


def erase_user_data(user_preferences: DataFrame, watch_history: DataFrame, ratings: DataFrame,
                    user_ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove the listed users' preferences, viewings and ratings.

    Returns the three next snapshots and an audit per erased user: rows
    removed from each table (repeats counted) and rows left (zero).  User
    rows, chat messages and vectors are kept: the erasure is partial.
    """
    erased = user_ids.select("user_id").distinct()
    tables = {"user_preferences": user_preferences, "watch_history": watch_history, "ratings": ratings}
    nxt = {name: df.join(erased, "user_id", "left_anti") for name, df in tables.items()}
    audit = erased
    for short, name in (("preferences", "user_preferences"), ("watches", "watch_history"),
                        ("ratings", "ratings")):
        removed = tables[name].join(erased, "user_id", "left_semi").groupBy("user_id").agg(
            F.count(F.lit(1)).alias(f"removed_{short}"))
        audit = audit.join(removed, "user_id", "left")
    return nxt, audit


def audit_counts(audit: DataFrame, snapshots: dict[str, DataFrame]) -> DataFrame:
    """Adds ``remaining_*``: the erased users' rows left in the new snapshots."""
    out = audit
    for short, name in (("preferences", "user_preferences"), ("watches", "watch_history"),
                        ("ratings", "ratings")):
        left = snapshots[name].join(audit.select("user_id"), "user_id", "left_semi").groupBy("user_id").agg(
            F.count(F.lit(1)).alias(f"remaining_{short}"))
        out = out.join(left, "user_id", "left")
    cols = [f"{p}_{s}" for p in ("removed", "remaining") for s in ("preferences", "watches", "ratings")]
    return out.select("user_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


def replay_request_log(user_preferences: DataFrame, watch_history: DataFrame, ratings: DataFrame, preferences: DataFrame,
                       watches: DataFrame, submissions: DataFrame, erasures: DataFrame) -> dict[str, DataFrame]:
    """The next snapshots of the three tables after all logged changes and
    erasures, in log order.

    An erasure removes what its user had until then, so only the last one of
    each user matters: stored rows of erased users go, and of their requests
    those after it are applied.  Ids of erased rows are not given out again.
    """
    at = F.struct("received_at", "request_id")
    last = erasures.groupBy("user_id").agg(F.max(at).alias("erased_at"))

    def stored(table: DataFrame) -> DataFrame:
        return table.distinct().join(last.select("user_id"), "user_id", "left_anti").select(*table.columns)

    def later(requests: DataFrame) -> DataFrame:
        return requests.join(last, "user_id", "left").filter(
            F.col("erased_at").isNull() | (at > F.col("erased_at"))).drop("erased_at")

    # For preferences an erasure is one more clear.
    clears = erasures.select("request_id", "received_at", "user_id", F.lit("clear").alias("action"))
    return {
        "user_preferences": apply_preference_requests(
            user_preferences.distinct(), preferences.unionByName(clears, allowMissingColumns=True)),
        "watch_history": append_watch_events(stored(watch_history), later(watches), ids_after=watch_history),
        "ratings": upsert_ratings(stored(ratings), later(submissions), ids_after=ratings),
    }


def activity_totals(user_ids: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per user: preference, viewing and rating rows, the sum of the scores and
    the latest viewing; zeros, and null for the latter, without rows."""
    none = F.lit(0).cast("long")
    preferences = tables["user_preferences"].groupBy("user_id").agg(F.count(F.lit(1)).alias("preferences"))
    watches = tables["watch_history"].groupBy("user_id").agg(
        F.count(F.lit(1)).alias("watches"), F.max("watched_date").alias("last_watched"))
    ratings = tables["ratings"].groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("score").alias("score_total"))
    out = user_ids.select("user_id").distinct()
    for part in (preferences, watches, ratings):
        out = out.join(part, "user_id", "left")
    return out.select("user_id", *[F.coalesce(c, none).alias(c) for c in ("preferences", "watches", "ratings", "score_total")],
                      "last_watched")


def admit_users(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Sign-ups that become accounts.

    A sign-up is rejected when its username or email (compared exactly)
    already belongs to a stored account.  Of the rest, in log order, one is
    admitted only if it is the earliest for both its username and its email.
    New ids follow the largest stored user_id in that order.
    """
    rest = (
        signups.join(users.select(F.col("username")), "username", "left_anti")
        .join(users.select(F.col("email")), "email", "left_anti")
    )
    at = F.struct("received_at", "request_id")
    rest = rest.withColumn("at", at)
    first_name = rest.groupBy("username").agg(F.min("at").alias("first_name"))
    first_mail = rest.groupBy("email").agg(F.min("at").alias("first_mail"))
    admitted = (
        rest.join(first_name, "username").join(first_mail, "email")
        .filter((F.col("at") == F.col("first_name")) & (F.col("at") == F.col("first_mail")))
    )
    ranked = global_rank(admitted, _log_order(), name="n")
    return attach_scalars(ranked, largest(users, "user_id", "_base")).select(
        "request_id", (F.col("_base") + F.col("n")).alias("user_id"), "username", "email",
        F.col("received_at").alias("created_at"),
    )


# Child table -> (column, parent) references that cascade on delete.
CASCADES: dict[str, list[tuple[str, str]]] = {
    "movie_genres": [("movie_id", "movies"), ("genre_id", "genres")],
    "franchises": [("movie_id", "movies")],
    "ratings": [("movie_id", "movies"), ("user_id", "users")],
    "watch_history": [("movie_id", "movies"), ("user_id", "users")],
    "movie_streaming": [("movie_id", "movies")],
    "user_preferences": [("user_id", "users"), ("preferred_genre_id", "genres")],
}

PARENT_KEYS = {"movies": "movie_id", "genres": "genre_id", "users": "user_id"}


def cascade_orphans(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove child rows whose referenced parent row does not exist.

    Null references never orphan.  Returns the cleaned child tables and one
    ``(table_name, removed, kept)`` row per child table, repeats counted.
    """
    parents = {p: tables[p].select(F.col(k).alias("_ref")).distinct() for p, k in PARENT_KEYS.items()}
    cleaned, counts = {}, []
    for child, refs in CASCADES.items():
        df = tables[child]
        flagged = df
        orphan = F.lit(False)
        for i, (col, parent) in enumerate(refs):
            hit = parents[parent].withColumn(f"_ok{i}", F.lit(True)).withColumnRenamed("_ref", col)
            flagged = flagged.join(hit, col, "left")
            orphan = orphan | (F.col(col).isNotNull() & F.col(f"_ok{i}").isNull())
        flagged = flagged.withColumn("_orphan", orphan)
        cleaned[child] = flagged.filter(~F.col("_orphan")).select(*df.columns)
        counts.append(flagged.agg(
            F.lit(child).alias("table_name"),
            F.sum(F.col("_orphan").cast("long")).alias("removed"),
            F.sum((~F.col("_orphan")).cast("long")).alias("kept"),
        ))
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    summary = summary.select("table_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                             for c in ("removed", "kept")])
    return cleaned, summary


def cascade_delete(tables: dict[str, DataFrame], parent: str, keys: DataFrame) -> dict[str, DataFrame]:
    """Delete parent rows (``keys`` holds the parent's key column) and every
    child row that referenced them, as cascading foreign keys would.

    Deleting a genre that a preference row still names is refused for that
    genre (the preference's reference does not cascade), so such genres stay.
    """
    key = PARENT_KEYS[parent]
    doomed = keys.select(key).distinct()
    if parent == "genres":
        named = tables["user_preferences"].select(F.col("preferred_genre_id").alias(key)).distinct()
        doomed = doomed.join(named, key, "left_anti")
    nxt = dict(tables)
    nxt[parent] = tables[parent].join(doomed, key, "left_anti")
    for child, refs in CASCADES.items():
        for col, ref_parent in refs:
            if ref_parent == parent and child in nxt:
                nxt[child] = nxt[child].join(doomed.withColumnRenamed(key, col), col, "left_anti")
    return nxt
