"""The HTTP request log as typed, per-route records.

Each parser keeps one row per ``request_id`` (retried deliveries are exact
copies), reads the JSON body with the field types the service accepts, and
sets ``problem`` to a short reason when the body cannot be used.  Callers
take ``problem IS NULL`` rows; the rest form the quarantine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import json as J

WATCH = "POST /history"
RATING = "POST /ratings"
PREFERENCE_ADD = "POST /preferences"
PREFERENCE_CLEAR = "DELETE /preferences"
REGISTER = "POST /register"
ERASE = "DELETE /users/data"
SEARCH = "GET /movies/search"
GUEST_RECOMMEND = "POST /recommendations/demo"
PREDICT = "GET /ai/predict"
GUEST_PREDICT = "POST /ai/demo-predict"
MOVIE_CHAT = "POST /ai/chat"
MOVIE_CHAT_CLEAR = "DELETE /ai/chat"
ASK = "POST /assistant/ask"
SESSION_DELETE = "DELETE /assistant/session"


def requests_on(log: DataFrame, routes: str | list[str], ok_only: bool = True, dedup: bool = True) -> DataFrame:
    """Distinct requests of the given routes, with the body parsed as ``v``.

    With ``dedup=False`` the log is taken as already holding one row per
    request_id.
    """
    routes = [routes] if isinstance(routes, str) else routes
    rows = log.filter(F.col("route").isin(*routes))
    if ok_only:
        rows = rows.filter(F.col("status") == 200)
    if dedup:
        rows = rows.dropDuplicates(["request_id"])
    return rows.withColumn("v", J.parse("body"))


def _problem(checks: list[tuple[Column, str]]) -> Column:
    """The first failing check's reason, or null when all pass."""
    if not checks:
        return F.lit(None).cast("string")
    expr = None
    for ok, reason in checks:
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)) if expr is None else expr.when(
            ~F.coalesce(ok, F.lit(False)), F.lit(reason)
        )
    return expr.otherwise(F.lit(None).cast("string"))


def _typed(rows: DataFrame, fields: dict[str, Column], checks: list[tuple[Column, str]]) -> DataFrame:
    obj = J.is_object(F.col("v"))
    problem = F.when(~obj, F.lit("body is not a JSON object")).otherwise(_problem(checks))
    base = [F.col("request_id"), F.col("received_at"), F.col("route"), F.col("status"),
            F.col("user_id").alias("signed_in_user_id")]
    return rows.select(*base, *[c.alias(n) for n, c in fields.items()], problem.alias("problem"))


def watch_requests(log: DataFrame, ok_only: bool = True, dedup: bool = True) -> DataFrame:
    v = F.col("v")
    fields = {"user_id": J.integer(v, "User_id"), "movie_id": J.integer(v, "Movie_id")}
    checks = [(fields["user_id"].isNotNull(), "User_id is not an integer"),
              (fields["movie_id"].isNotNull(), "Movie_id is not an integer")]
    return _typed(requests_on(log, WATCH, ok_only, dedup), fields, checks)


def rating_requests(log: DataFrame, ok_only: bool = True, dedup: bool = True) -> DataFrame:
    v = F.col("v")
    score = J.integer_or_text(v, "Score")
    fields = {
        "user_id": J.integer(v, "User_id"),
        "movie_id": J.integer(v, "Movie_id"),
        "score": F.when(score.between(1, 10), score.cast("int")),
    }
    checks = [(fields["user_id"].isNotNull(), "User_id is not an integer"),
              (fields["movie_id"].isNotNull(), "Movie_id is not an integer"),
              (score.isNotNull(), "Score is not an integer"),
              (score.between(1, 10), "Score is outside 1 to 10")]
    return _typed(requests_on(log, RATING, ok_only, dedup), fields, checks)


def preference_requests(log: DataFrame, ok_only: bool = True, dedup: bool = True) -> DataFrame:
    """Additions and clears together; ``action`` is ``add`` or ``clear``."""
    v = F.col("v")
    is_add = F.col("route") == PREFERENCE_ADD
    user = F.when(is_add, J.integer(v, "User_id")).otherwise(J.integer(v, "user_id"))
    weight = J.number(v, "Preference_Weight", "decimal(12,6)")
    fields = {
        "action": F.when(is_add, F.lit("add")).otherwise(F.lit("clear")),
        "user_id": user,
        "preferred_genre_id": J.integer(v, "Preferred_Genre_id"),
        "preferred_language": J.string(v, "Preferred_Language"),
        "preferred_country": J.string(v, "Preferred_Country"),
        "min_runtime": J.integer(v, "Min_Runtime").try_cast("int"),
        "max_runtime": J.integer(v, "Max_Runtime").try_cast("int"),
        "preferred_age_rating": J.string(v, "Preferred_Age_Rating"),
        "preference_weight": F.round(weight, 2).try_cast("decimal(4,2)"),
        "preferred_franchise": J.string(v, "Preferred_Franchise"),
    }
    checks = [(user.isNotNull(), "user id is not an integer")]
    return _typed(requests_on(log, [PREFERENCE_ADD, PREFERENCE_CLEAR], ok_only, dedup), fields, checks)


def register_requests(log: DataFrame, ok_only: bool = False, dedup: bool = True) -> DataFrame:
    v = F.col("v")
    fields = {"username": J.string(v, "Username"), "email": J.string(v, "Email")}
    checks = [(fields["username"].isNotNull(), "Username is not a string"),
              (fields["email"].isNotNull(), "Email is not a string")]
    return _typed(requests_on(log, REGISTER, ok_only, dedup), fields, checks)


def erase_requests(log: DataFrame, ok_only: bool = True, dedup: bool = True) -> DataFrame:
    v = F.col("v")
    fields = {"user_id": J.integer(v, "user_id")}
    return _typed(requests_on(log, ERASE, ok_only, dedup), fields,
                  [(fields["user_id"].isNotNull(), "user_id is not an integer")])


def search_requests(log: DataFrame, ok_only: bool = True, dedup: bool = True) -> DataFrame:
    v = F.col("v")
    fields = {"query": J.string(v, "query")}
    return _typed(requests_on(log, SEARCH, ok_only, dedup), fields,
                  [(fields["query"].isNotNull(), "query is not a string")])


def session_delete_requests(log: DataFrame, ok_only: bool = True, dedup: bool = True) -> DataFrame:
    v = F.col("v")
    fields = {"user_id": J.integer(v, "user_id"), "session_id": J.string(v, "session_id")}
    checks = [(fields["user_id"].isNotNull(), "user_id is not an integer"),
              (fields["session_id"].isNotNull(), "session_id is not a string")]
    return _typed(requests_on(log, SESSION_DELETE, ok_only, dedup), fields, checks)


def predict_requests(log: DataFrame, ok_only: bool = True, dedup: bool = True) -> DataFrame:
    v = F.col("v")
    fields = {"user_id": J.integer(v, "user_id"), "movie_id": J.integer(v, "movie_id"),
              "model_output": F.col("model_output")}
    checks = [(fields["user_id"].isNotNull(), "user_id is not an integer"),
              (fields["movie_id"].isNotNull(), "movie_id is not an integer")]
    return _typed(requests_on(log, PREDICT, ok_only, dedup), fields, checks)


def movie_chat_requests(log: DataFrame, ok_only: bool = True, dedup: bool = True) -> DataFrame:
    v = F.col("v")
    fields = {"user_id": J.integer(v, "user_id"), "movie_id": J.integer(v, "movie_id"),
              "message": J.string(v, "message"), "model_output": F.col("model_output")}
    checks = [(fields["user_id"].isNotNull(), "user_id is not an integer"),
              (fields["movie_id"].isNotNull(), "movie_id is not an integer")]
    return _typed(requests_on(log, MOVIE_CHAT, ok_only, dedup), fields, checks)


def movie_chat_clear_requests(log: DataFrame, ok_only: bool = True, dedup: bool = True) -> DataFrame:
    """Requests that end a movie chat (body with integer user_id and movie_id)."""
    v = F.col("v")
    fields = {"user_id": J.integer(v, "user_id"), "movie_id": J.integer(v, "movie_id")}
    checks = [(fields["user_id"].isNotNull(), "user_id is not an integer"),
              (fields["movie_id"].isNotNull(), "movie_id is not an integer")]
    return _typed(requests_on(log, MOVIE_CHAT_CLEAR, ok_only, dedup), fields, checks)


def ask_requests(log: DataFrame, ok_only: bool = True, dedup: bool = True) -> DataFrame:
    v = F.col("v")
    # Only the log row says who is signed in.  Anyone can write a userId into
    # the body, and must not reach that user's memories by it.
    fields = {"query": J.string(v, "query"), "user_id": F.col("user_id"),
              "is_guest": F.coalesce(J.boolean(v, "isDemo"), F.col("user_id").isNull()),
              "session_id": J.string(v, "sessionId"), "model_output": F.col("model_output")}
    return _typed(requests_on(log, ASK, ok_only, dedup), fields,
                  [(fields["query"].isNotNull(), "query is not a string")])


def _guest_preferences(p: Column) -> dict[str, Column]:
    runtime = J.value(p, "preferredRuntime")
    runtime_ok = J.is_object(runtime)
    return {
        "favorite_genres": J.string_list(p, "favoriteGenres"),
        "favorite_franchises": J.string_list(p, "favoriteFranchises"),
        "watch_history": J.long_list(p, "watchHistory"),
        "ratings": F.when(
            J.is_object(J.value(p, "ratings")),
            F.try_variant_get(J.value(p, "ratings"), "$", "map<string,int>"),
        ),
        "preferred_language": J.string(p, "preferredLanguage"),
        "preferred_country": J.string(p, "preferredCountry"),
        "preferred_age_rating": J.string(p, "preferredAgeRating"),
        "min_runtime": F.when(runtime_ok, J.integer(runtime, "min").try_cast("int")),
        "max_runtime": F.when(runtime_ok, J.integer(runtime, "max").try_cast("int")),
    }


def guest_recommend_requests(log: DataFrame, ok_only: bool = True, dedup: bool = True) -> DataFrame:
    fields = _guest_preferences(F.col("v"))
    return _typed(requests_on(log, GUEST_RECOMMEND, ok_only, dedup), fields, [])


def guest_predict_requests(log: DataFrame, ok_only: bool = True, dedup: bool = True) -> DataFrame:
    v = F.col("v")
    prefs = J.value(v, "preferences")
    fields = {"guest_id": J.string(v, "demoUserId"), "movie_id": J.integer(v, "movieId"),
              **_guest_preferences(prefs), "model_output": F.col("model_output")}
    checks = [(fields["movie_id"].isNotNull(), "movieId is not an integer")]
    return _typed(requests_on(log, GUEST_PREDICT, ok_only, dedup), fields, checks)


# Kind of record -> its parser, for splitting the whole log.
PARSERS: dict[str, Callable[..., DataFrame]] = {
    "watch": watch_requests,
    "rating": rating_requests,
    "preference": preference_requests,
    "sign_up": register_requests,
    "erasure": erase_requests,
    "title_search": search_requests,
    "guest_recommendation": guest_recommend_requests,
    "prediction": predict_requests,
    "guest_prediction": guest_predict_requests,
    "movie_chat": movie_chat_requests,
    "movie_chat_clear": movie_chat_clear_requests,
    "question": ask_requests,
    "session_deletion": session_delete_requests,
}
ROUTES = [WATCH, RATING, PREFERENCE_ADD, PREFERENCE_CLEAR, REGISTER, ERASE, SEARCH, GUEST_RECOMMEND, PREDICT,
          GUEST_PREDICT, MOVIE_CHAT, MOVIE_CHAT_CLEAR, ASK, SESSION_DELETE]
COMMON = ["request_id", "received_at", "route", "status", "signed_in_user_id"]


def parse_api_requests(log: DataFrame) -> DataFrame:
    """Every distinct request as a typed record of its kind, with a verdict.

    One row per request_id: ``kind``, ``valid``, ``problem``, and one struct
    column per kind, named for it, of which the row's own one is filled.  Rows
    of routes the service does not know, or whose body lacks a required field,
    are the quarantine (``valid`` false); they keep their ``body``.
    """
    # One shuffle: every parser reads the same de-duplicated log.
    unique = log.dropDuplicates(["request_id"])
    parts = []
    for kind, parser in PARSERS.items():
        typed = parser(unique, ok_only=False, dedup=False)
        fields = [c for c in typed.columns if c not in (*COMMON, "problem")]
        parts.append(typed.select(
            *COMMON, F.lit(kind).alias("kind"), F.col("problem").isNull().alias("valid"), "problem",
            F.when(F.col("problem").isNull(), F.struct(*fields)).alias(kind)))
    parts.append(unique.filter(~F.col("route").isin(*ROUTES)).select(
        "request_id", "received_at", "route", "status", F.col("user_id").alias("signed_in_user_id"),
        F.lit(None).cast("string").alias("kind"), F.lit(False).alias("valid"), F.lit("unknown route").alias("problem")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    bodies = unique.select("request_id", "body")
    return out.join(bodies, "request_id").withColumn("body", F.when(~F.col("valid"), F.col("body")))


def records(parsed: DataFrame, kind: str) -> DataFrame:
    """The valid records of one kind as a table of their own."""
    return parsed.filter(F.col("valid") & (F.col("kind") == kind)).select(*COMMON, f"{kind}.*")


def quarantine(parsed: DataFrame) -> DataFrame:
    """The requests that could not be used, and why."""
    return parsed.filter(~F.col("valid")).select(*COMMON, "problem", "body")
