"""Catalog queries: users, genres, movies with genre names, search and details."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.ordering import global_rank, popularity_order, spread
from marquee.functions.text import like_pattern_contains

MOVIE_FIELDS = [
    "movie_id", "title", "original_title", "overview", "runtime", "language", "country",
    "age_rating", "average_rating", "popularity_score", "poster_url", "release_year",
    "audience_reception",
]
ANSWER_PARTS = 16  # parts into which the answer to a title search is dealt


def as_double(name: str):
    return F.col(name).cast("double").alias(name)


def zero_as_null(name: str):
    """A stored 0.00 reads as "no value", as the service shows it."""
    c = F.col(name).cast("double")
    return F.when(c != 0.0, c).alias(name)


def distinct_movies(movies: DataFrame) -> DataFrame:
    """One row per movie: exact repeats share their movie_id."""
    return movies.dropDuplicates(["movie_id"])


def list_users(users: DataFrame) -> DataFrame:
    """Id, username and email of every registered user, exactly as stored."""
    return users.select("user_id", "username", "email")


def list_genres(genres: DataFrame) -> DataFrame:
    return genres.select("genre_id", "genre_name")


def genre_names(movie_genres: DataFrame, genres: DataFrame, movie_ids: DataFrame | None = None) -> DataFrame:
    """``(movie_id, names)``: distinct names of a movie's known genres, sorted.

    Repeated links count once and links to unknown genre ids are ignored.
    With ``movie_ids`` only those movies are looked up.
    """
    links = movie_genres.select("movie_id", "genre_id")
    if movie_ids is not None:
        links = links.join(movie_ids.select("movie_id").distinct(), "movie_id", "left_semi")
    return (
        links.join(genres.select("genre_id", "genre_name"), "genre_id")
        .groupBy("movie_id")
        .agg(F.array_sort(F.collect_set("genre_name")).alias("names"))
    )


def with_genre_string(movies: DataFrame, movie_genres: DataFrame, genres: DataFrame,
                      sep: str = ", ", name: str = "genres") -> DataFrame:
    """Adds the movie's genre names joined by ``sep`` (``''`` when none)."""
    names = genre_names(movie_genres, genres)
    return (
        movies.join(names, "movie_id", "left")
        .withColumn(name, F.coalesce(F.array_join("names", sep), F.lit("")))
        .drop("names")
    )


def catalog_with_genres(movies: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Every movie with its catalog fields and comma-joined genre names."""
    catalog = distinct_movies(movies).select(
        *[as_double(c) if c in ("average_rating", "popularity_score") else c for c in MOVIE_FIELDS]
    )
    return with_genre_string(catalog, movie_genres, genres).select(*MOVIE_FIELDS, "genres")


def load_catalog(movies: DataFrame, genres: DataFrame, movie_genres: DataFrame,
                 franchises: DataFrame) -> DataFrame:
    """One clean catalog row per movie with its genre list and franchise count.

    Values pass through as stored (decimals as double); only exact repeats
    are dropped and links to unknown movies ignored.
    """
    catalog = distinct_movies(movies).select(
        *[as_double(c) if c in ("average_rating", "popularity_score") else c for c in MOVIE_FIELDS]
    )
    counts = franchises.groupBy("movie_id").agg(F.countDistinct("franchise_id").alias("franchise_count"))
    return (
        catalog.join(genre_names(movie_genres, genres), "movie_id", "left")
        .join(counts, "movie_id", "left")
        .select(
            *MOVIE_FIELDS,
            F.coalesce("names", F.array().cast("array<string>")).alias("genres"),
            F.coalesce("franchise_count", F.lit(0)).cast("long").alias("franchise_count"),
        )
    )


def distinct_franchises(franchises: DataFrame) -> DataFrame:
    """Distinct non-null media franchise names in code-point order, ranked."""
    names = franchises.filter(F.col("media_franchise").isNotNull()).select("media_franchise").distinct()
    ranked = global_rank(names, ["media_franchise"], name="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "media_franchise")


def popular_movies(movies: DataFrame, movie_genres: DataFrame, genres: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular movies of the whole catalog.

    The global top ``k`` is taken first (a bounded, partial top-k in every
    task), so genre names are looked up for ``k`` movies only.
    """
    top = distinct_movies(movies).orderBy(*popularity_order()).limit(k)
    names = genre_names(movie_genres, genres, movie_ids=top)
    ranked = top.join(names, "movie_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(*popularity_order()))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "movie_id",
        "title",
        F.col("popularity_score").cast("double").alias("popularity_score"),
        zero_as_null("average_rating"),
        F.coalesce(F.array_join("names", ", "), F.lit("")).alias("genres"),
        F.lit(0.5).alias("similarity_score"),
        F.lit("Popular Movies").alias("source"),
        F.lit(0.5).alias("weight"),
    )


def movie_detail(movies: DataFrame, movie_genres: DataFrame, genres: DataFrame,
                 movie_streaming: DataFrame) -> DataFrame:
    """Catalog fields, genre string and every streaming offer of each movie."""
    offers = (
        movie_streaming.select("movie_id", "streaming_service_id", "streaming_url")
        .groupBy("movie_id")
        .agg(F.array_sort(F.collect_set(F.struct("streaming_service_id", "streaming_url"))).alias("offers"))
    )
    base = catalog_with_genres(movies, movie_genres, genres)
    return base.join(offers, "movie_id", "left").select(
        "movie_id", "title", "overview", "runtime", "language", "country", "age_rating",
        "average_rating", "popularity_score", "poster_url", "release_year", "genres",
        F.coalesce(
            "offers", F.array().cast("array<struct<streaming_service_id:bigint,streaming_url:string>>")
        ).alias("offers"),
    )


def first_franchise(franchises: DataFrame) -> DataFrame:
    """``(movie_id, media_franchise, sequel_franchise)`` of each movie's
    franchise row with the lowest franchise_id."""
    first = franchises.groupBy("movie_id").agg(
        F.min_by(F.struct("media_franchise", "sequel_franchise"), F.col("franchise_id")).alias("f")
    )
    return first.select("movie_id", "f.media_franchise", "f.sequel_franchise")


def movie_context(movies: DataFrame, movie_genres: DataFrame, genres: DataFrame,
                  franchises: DataFrame) -> DataFrame:
    """Per movie, the facts a language model gets: fields, genres and the
    first franchise row, with a placeholder for a missing overview."""
    base = with_genre_string(distinct_movies(movies), movie_genres, genres)
    return base.join(first_franchise(franchises), "movie_id", "left").select(
        "movie_id", "title",
        F.when(F.coalesce(F.col("overview"), F.lit("")) == "", F.lit("No overview available"))
        .otherwise(F.col("overview")).alias("overview"),
        "runtime", "language", "age_rating",
        zero_as_null("average_rating"), zero_as_null("popularity_score"),
        "release_year", "genres", "media_franchise", "sequel_franchise",
    )


def movie_facts(movies: DataFrame, movie_genres: DataFrame, genres: DataFrame,
                franchises: DataFrame) -> DataFrame:
    """Per movie, everything that predictions and movie chats tell the
    language model, original title, country and audience reception included."""
    base = with_genre_string(distinct_movies(movies), movie_genres, genres)
    return base.join(first_franchise(franchises), "movie_id", "left").select(
        "movie_id", "title", "original_title",
        F.coalesce(F.nullif("overview", F.lit("")), F.lit("No overview available.")).alias("overview"),
        "genres", *[F.coalesce(c, F.lit("")).alias(c) for c in ("language", "country", "age_rating")],
        "runtime", "release_year", zero_as_null("average_rating"), zero_as_null("popularity_score"),
        "audience_reception", "media_franchise", "sequel_franchise",
    )


def search_titles(searches: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies whose title contains each search's query, ignoring case.

    ``searches`` has ``request_id`` and ``query``.  ``%`` and ``_`` in a
    query stay wildcards.  Rather than testing every title against every
    query, each query is reduced to its rarest character n-gram (up to 3
    characters) of its literal text; only titles holding that n-gram are
    tested with ILIKE.  A query with no literal character matches every
    title of suitable length, so it is tested against all of them.  Every
    distinct query is answered once, and its searches share the answer.
    """
    titles = distinct_movies(movies).select(
        "movie_id", "title", "release_year", "poster_url", "average_rating", "language"
    )
    low_title = F.lower(F.col("title"))
    q = searches.select("query").distinct().withColumn("pattern", like_pattern_contains(F.col("query")))
    frags = F.filter(F.split(F.lower(F.col("query")), "[%_]"), lambda s: F.length(s) > 0)
    q = q.withColumn("frags", frags).withColumn(
        "n", F.least(F.lit(3), F.coalesce(F.array_max(F.transform("frags", F.length)), F.lit(0)))
    )

    def grams(text, n):
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
            lambda i: F.substr(text, i, n if not isinstance(n, int) else F.lit(n)),
        )

    # Character n-grams of the titles, n = 1..3, plus the empty gram "0:"
    # that every title holds (for queries with no literal character).
    index = titles.select(
        "movie_id",
        F.explode(F.array_distinct(F.flatten(F.array(
            F.array(F.lit("0:")),
            *[F.transform(F.filter(grams(low_title, n), lambda g: F.length(g) == n),
                          lambda g: F.concat(F.lit(f"{n}:"), g)) for n in (1, 2, 3)]
        )))).alias("gram"),
    )
    gram_df = index.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    q_grams = q.select(
        "query",
        F.explode(F.when(F.col("n") == 0, F.array(F.lit("0:"))).otherwise(F.array_distinct(F.flatten(
            F.transform(
                "frags",
                lambda s: F.transform(
                    F.filter(grams(s, F.col("n")), lambda g: F.length(g) == F.col("n")),
                    lambda g: F.concat(F.col("n").cast("string"), F.lit(":"), g),
                ),
            )
        )))).alias("gram"),
    )
    # A gram no title holds means no title can match the query.
    rarest = (
        q_grams.join(gram_df, "gram", "left")
        .groupBy("query")
        .agg(F.min_by("gram", F.coalesce("df", F.lit(0))).alias("gram"))
    )
    matched = (
        rarest.join(index, "gram")
        .join(q.select("query", "pattern"), "query")
        .join(titles, "movie_id")
        .filter(F.ilike(F.col("title"), F.col("pattern")))
    )
    # A query that many sent and many titles match is dealt over several tasks.
    asked = searches.groupBy("query").agg(F.collect_list("request_id").alias("requests")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(ANSWER_PARTS - 1))))
    answers = matched.select(
        "query", F.pmod(F.xxhash64("movie_id"), F.lit(ANSWER_PARTS)).cast("int").alias("part"), "movie_id", "title",
        "release_year", "poster_url", zero_as_null("average_rating"), "language")
    return spread(answers, "query", "part").join(spread(asked, "query", "part"), ["query", "part"]).select(
        F.explode("requests").alias("request_id"), "movie_id", "title", "release_year", "poster_url",
        "average_rating", "language")
