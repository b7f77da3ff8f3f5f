"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marquee.session import run_folder

# Words are separated by spaces, tabs, line feeds, vertical tabs, form feeds
# and carriage returns.
SPACES = " \t\n\x0b\f\r"

WINDOW = 5  # words in a shingle

# Largest stored table that a join may copy to every executor.
BROADCAST_ROWS = 100_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed != "", F.split(trimmed, f"[{SPACES}]+")).otherwise(F.array().cast("array<string>"))


def with_window_hashes(df: DataFrame, words: str, name: str) -> DataFrame:
    """Add the 64-bit hashes of every run of five words of array ``words``.

    A run's hash is put together in three steps: pairs of words, pairs of
    pairs, and the fifth word.  That reads each word's text once.
    """
    size = F.size(words)

    def beside(left: str, right: str, step: int) -> Column:
        return F.zip_with(left, F.slice(right, step + 1, F.greatest(size - step, F.lit(0))), lambda a, b: F.xxhash64(a, b))

    hashed = df.withColumn("_hashes", F.transform(words, lambda word: F.xxhash64(word)))
    hashed = hashed.withColumn("_pairs", beside("_hashes", "_hashes", 1))
    hashed = hashed.withColumn("_fours", beside("_pairs", "_pairs", 2))
    hashed = hashed.withColumn(name, F.slice(beside("_fours", "_hashes", 4), 1, F.greatest(size - (WINDOW - 1), F.lit(0))))
    return hashed.drop("_hashes", "_pairs", "_fours")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared checkpoint folder and
    read it back, so that later steps survive lost executors without
    computing it again."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, row_limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for a broadcast join if it has at most
    ``row_limit`` rows; a larger one joins by a shuffle."""
    return F.broadcast(df) if df.count() <= row_limit else df


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str], least: int = 1) -> Iterator[pd.DataFrame]:
    """Regroup batches that are sorted by ``keys``, so that rows with equal
    keys come together and, but for the last, at least ``least`` at a time."""
    held, size, wanted = [], 0, least
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size < max(wanted, 1):
            continue
        rows = pd.concat(held, ignore_index=True)
        last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1)
        if not last.all():
            yield rows[~last]
        held, size = [rows[last]], int(last.sum())
        wanted = max(least, 2 * size)
    if size:
        yield pd.concat(held, ignore_index=True)
