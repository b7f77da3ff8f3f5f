"""Declared constraints of the source schema, checked as one violations table.

Each violation is one row ``(table_name, row_key, rule, column_name)``:
``row_key`` renders the offending row's key as text.  NOT NULL, length and
CHECK rules are row filters; UNIQUE rules report every row of a repeated key;
foreign keys are anti-joins against the parent's keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# table -> primary key columns
PRIMARY_KEYS = {
    "movies": ["movie_id"], "genres": ["genre_id"], "movie_genres": ["movie_id", "genre_id"],
    "franchises": ["franchise_id"], "users": ["user_id"], "user_preferences": ["preference_id"],
    "ratings": ["rating_id"], "watch_history": ["watchhistory_id"],
    "movie_streaming": ["moviestreaming_id"],
}

# table -> columns declared NOT NULL
NOT_NULL = {
    "movies": ["movie_id", "title", "release_year"],
    "genres": ["genre_id", "genre_name"],
    "movie_genres": ["movie_id", "genre_id"],
    "franchises": ["franchise_id", "movie_id"],
    "users": ["user_id", "username", "email", "created_at"],
    "user_preferences": ["preference_id", "user_id", "created_at"],
    "ratings": ["rating_id", "user_id", "movie_id", "score", "rated_at"],
    "watch_history": ["watchhistory_id", "user_id", "movie_id", "watched_date"],
    "movie_streaming": ["moviestreaming_id", "movie_id", "streaming_service_id", "streaming_url"],
}

# table -> {column: maximum length}
MAX_LENGTH = {
    "movies": {"title": 200, "original_title": 200, "language": 50, "country": 50, "age_rating": 20,
               "poster_url": 500},
    "genres": {"genre_name": 50},
    "franchises": {"media_franchise": 50, "sequel_franchise": 50},
    "users": {"username": 50, "email": 100},
    "user_preferences": {"preferred_language": 50, "preferred_country": 50, "preferred_age_rating": 20},
    "movie_streaming": {"streaming_url": 500},
}

# table -> CHECK rules, as SQL conditions that must not be false
CHECKS = {
    "movies": ["runtime > 0", "average_rating BETWEEN 0 AND 10", "popularity_score >= 0",
               "release_year BETWEEN 1888 AND 2100"],
    "ratings": ["score BETWEEN 1 AND 10"],
    "user_preferences": ["min_runtime >= 0", "max_runtime >= 0", "preference_weight BETWEEN 0 AND 1"],
}

# table -> list of (unique column set)
UNIQUE = {
    "genres": [["genre_name"]], "users": [["username"], ["email"]],
    "ratings": [["user_id", "movie_id"]], "movie_streaming": [["movie_id", "streaming_service_id"]],
}

# table -> list of (column, parent table, parent column)
FOREIGN_KEYS = {
    "movie_genres": [("movie_id", "movies", "movie_id"), ("genre_id", "genres", "genre_id")],
    "franchises": [("movie_id", "movies", "movie_id")],
    "ratings": [("user_id", "users", "user_id"), ("movie_id", "movies", "movie_id")],
    "watch_history": [("user_id", "users", "user_id"), ("movie_id", "movies", "movie_id")],
    "movie_streaming": [("movie_id", "movies", "movie_id")],
    "user_preferences": [("user_id", "users", "user_id"), ("preferred_genre_id", "genres", "genre_id")],
}


def _key_text(cols: list[str]) -> Column:
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def _row_rules(table: str) -> list[tuple[str, str, Column]]:
    """Rule, column and the condition that breaks it, for all rules that a row
    meets or breaks by itself."""
    rules = [("not null", c, F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
    rules += [(f"length <= {n}", c, F.length(c) > n) for c, n in MAX_LENGTH.get(table, {}).items()]
    return rules + [(f"check {rule}", rule.split()[0], ~F.expr(rule)) for rule in CHECKS.get(table, [])]


def _report(df: DataFrame, table: str, key: list[str], broken: Column) -> DataFrame:
    """One row for each entry of ``broken``, an array of (rule, column)."""
    return df.select(F.lit(table).alias("table_name"), _key_text(key).alias("row_key"), F.explode(broken).alias("b")).select(
        "table_name", "row_key", F.col("b.rule").alias("rule"), F.col("b.column_name").alias("column_name"))


def _entry(rule: str, column: str) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def validate_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of the declared constraints in the stored tables.

    One scan of a table checks all rules that concern single rows."""
    parts = []
    for table, df in tables.items():
        if table not in PRIMARY_KEYS:
            continue
        key = PRIMARY_KEYS[table]
        broken = F.array(*(F.when(breaks, _entry(rule, column)) for rule, column, breaks in _row_rules(table)))
        parts.append(_report(df, table, key, F.filter(broken, lambda entry: entry.isNotNull())))
        for cols in [key] + UNIQUE.get(table, []):
            kind = "primary key" if cols == key else "unique"
            # Rows with a null in the key have no equal.
            repeated = df.select(*cols).dropna().groupBy(*cols).count().filter(F.col("count") > 1)
            parts.append(_report(df.join(repeated, cols, "left_semi"), table, key, F.array(_entry(kind, ",".join(cols)))))
        for col, parent, pcol in FOREIGN_KEYS.get(table, []):
            if parent not in tables:
                continue
            pk = tables[parent].select(F.col(pcol).alias(col)).distinct()
            missing = df.filter(F.col(col).isNotNull()).join(pk, col, "left_anti")
            parts.append(_report(missing, table, key, F.array(_entry(f"foreign key {parent}", col))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
