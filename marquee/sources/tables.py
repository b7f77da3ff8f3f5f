"""Stored tables: declared schemas, typed scans and snapshot writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schema of every stored table, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "movies": (
        "movie_id bigint, title string, original_title string, overview string, runtime int, "
        "language string, country string, age_rating string, average_rating decimal(4,2), "
        "popularity_score decimal(10,2), poster_url string, release_year int, "
        "audience_reception string"
    ),
    "genres": "genre_id bigint, genre_name string",
    "movie_genres": "movie_id bigint, genre_id bigint",
    "franchises": (
        "franchise_id bigint, movie_id bigint, media_franchise string, sequel_franchise string"
    ),
    "users": "user_id bigint, username string, email string, created_at timestamp_ntz",
    "user_preferences": (
        "preference_id bigint, user_id bigint, preferred_genre_id bigint, "
        "preferred_language string, preferred_country string, min_runtime int, max_runtime int, "
        "preferred_age_rating string, preference_weight decimal(4,2), created_at timestamp_ntz, "
        "preferred_franchise string"
    ),
    "ratings": (
        "rating_id bigint, user_id bigint, movie_id bigint, score int, rated_at timestamp_ntz"
    ),
    "watch_history": (
        "watchhistory_id bigint, user_id bigint, movie_id bigint, watched_date timestamp_ntz"
    ),
    "movie_streaming": (
        "moviestreaming_id bigint, movie_id bigint, streaming_service_id bigint, "
        "streaming_url string, available_from timestamp_ntz, available_until timestamp_ntz"
    ),
    "chat_messages": (
        "chat_id bigint, user_id bigint, session_id string, role string, message string, "
        "movie_ids array<bigint>, created_at timestamp_ntz"
    ),
    "vectors": (
        "vector_id bigint, namespace string, ref_id bigint, embedded_at timestamp_ntz, "
        "embedding array<float>"
    ),
    "api_requests": (
        "request_id bigint, received_at timestamp_ntz, route string, user_id bigint, "
        "status int, body string, model_output string"
    ),
    "movie_chat_requests": (
        "request_id bigint, received_at timestamp_ntz, route string, user_id bigint, "
        "status int, body string, model_output string"
    ),
}

# Key of each table whose exact repeats carry no meaning: two rows with the
# same key are copies of one another, so keeping one row per key is exact.
COPY_KEYS: dict[str, list[str]] = {
    "movies": ["movie_id"],
    "watch_history": ["watchhistory_id"],
    "movie_streaming": ["moviestreaming_id"],
    "chat_messages": ["chat_id"],
    "vectors": ["vector_id"],
    "api_requests": ["request_id"],
    "movie_chat_requests": ["request_id"],
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop exact repeats of a stored table, keyed by its copy key."""
    key = COPY_KEYS.get(name)
    return df.dropDuplicates(key) if key else df.dropDuplicates()


class Tables:
    """Lazy, cached access to the stored tables under one folder.

    ``tables.movies`` is the typed scan; ``tables.clean("movies")`` is the
    same scan with exact repeats dropped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._scans: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._scans:
            self._scans[name] = read_table(self.spark, self.root, name)
        return self._scans[name]

    def clean(self, name: str) -> DataFrame:
        return distinct_rows(getattr(self, name), name)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot and return a scan of it.

    Each snapshot goes to a new path: plain Parquet has no in-place update,
    and readers of the previous snapshot keep a consistent view.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_together(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write next snapshots that only make sense together.

    The list of tables is written last.  ``read_together`` needs it, so a job
    that fails half-way leaves nothing that a reader would take for whole.
    """
    for name, df in tables.items():
        write_snapshot(df, f"{folder}/{name}")
    spark = next(iter(tables.values())).sparkSession
    write_snapshot(spark.createDataFrame([(name,) for name in tables], "name string").coalesce(1), f"{folder}/complete")
    return read_together(spark, folder)


def read_together(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The snapshots of ``write_together``; fails unless all were written."""
    names = [row.name for row in spark.read.parquet(f"{folder}/complete").collect()]
    return {name: spark.read.parquet(f"{folder}/{name}") for name in names}
