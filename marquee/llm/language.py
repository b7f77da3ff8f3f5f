"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a text, most frequent
first.  A document is given the language whose profile is nearest by
out-of-place distance: for each of the document's n-grams, how far its rank is
from its rank in the language's profile, or the largest possible distance if
the language lacks it.

Letters are lower-cased; every run of other characters counts as one space.
A null text, or one without a letter, is ``und`` with score 0.  Equal
distances go to the alphabetically first language.  Without labelled rows
every document is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

LENGTHS = (1, 2, 3)
PROFILE = 400  # n-grams in a language's profile
TEXT_PROFILE = 300  # n-grams taken from a document
TRAINING_ROWS = 4000  # texts per language to learn from, about
UNKNOWN = "und"

BITS = 21  # of one character in an n-gram's number
SPACE = 32

_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """For every code point: itself if it is a letter, else a space."""
    global _letters
    if _letters is None:
        codes = np.arange(0x110000, dtype=np.int64)
        codes[[not chr(code).isalpha() for code in range(0x110000)]] = SPACE
        _letters = codes
    return _letters


def grams(text: str | None) -> np.ndarray:
    """The n-grams of a text as numbers, repeats included; none without a letter."""
    lowered = f" {(text or '').lower()} ".encode("utf-32-le", "replace")
    codes = _letter_table()[np.frombuffer(lowered, np.uint32)]
    codes = codes[np.r_[True, (codes[1:] != SPACE) | (codes[:-1] != SPACE)]]
    if len(codes) < 3:
        return np.empty(0, np.int64)
    found = []
    for length in LENGTHS:
        number = codes[: len(codes) - length + 1].copy()
        for step in range(1, length):
            number = number << BITS | codes[step : len(codes) - length + 1 + step]
        found.append(number[number != SPACE])
    return np.concatenate(found)


def ranked(numbers: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams; equal counts by number."""
    return numbers[np.lexsort((numbers, -counts))[:size]]


def learn(rows: DataFrame, text: str = "text", language: str = "lang", size: int = PROFILE, row_limit: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """One profile per language of ``rows``.

    About ``row_limit`` texts per language are read, chosen by a hash of the
    text; a language with fewer gives all of them.
    """
    labelled = rows.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = {row[0]: row[1] for row in labelled.groupBy(language).count().collect()}
    if not sizes:
        return {}
    shares = F.create_map(*(F.lit(part) for name, n in sizes.items() for part in (name, min(1.0, row_limit / n))))
    draw = F.pmod(F.xxhash64(F.col(text)), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.where(draw < shares[F.col(language)]).select(F.col(language).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                # About a million characters at a time.
                for _, part in texts.groupby(texts.str.len().cumsum() // 1_000_000):
                    numbers, n = np.unique(np.concatenate([grams(value) for value in part]), return_counts=True)
                    yield pd.DataFrame({"lang": name, "gram": numbers, "n": n})

    counts = chosen.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).orderBy("lang", "place").collect()
    return {name: np.array([row.gram for row in top if row.lang == name], np.int64) for name in sorted(sizes) if any(row.lang == name for row in top)}


def distances(text: str | None, known: np.ndarray, ranks: np.ndarray, size: int, text_size: int = TEXT_PROFILE) -> np.ndarray | None:
    """Mean out-of-place distance to every language, from 0 to 1."""
    found = grams(text)
    if not len(found):
        return None
    mine = ranked(*np.unique(found, return_counts=True), text_size)
    at = np.minimum(np.searchsorted(known, mine), len(known) - 1)
    places = np.where((known[at] == mine)[:, None], ranks[at], -1)
    away = np.where(places < 0, size, np.minimum(np.abs(places - np.arange(len(mine))[:, None]), size))
    return away.mean(axis=0) / size


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row.  The score is the share
    by which the nearest language is nearer than the second, plus the
    closeness to the nearest, halved."""
    names = sorted(profiles)
    size = max((len(profile) for profile in profiles.values()), default=1)
    known = np.unique(np.concatenate([np.empty(0, np.int64), *profiles.values()]))
    ranks = np.full((len(known), len(names)), -1, np.int64)
    for column, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), column] = np.arange(len(profiles[name]))

    @F.pandas_udf("lang string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            away = distances(value, known, ranks, size) if names else None
            if away is None:
                rows.append((UNKNOWN, 0.0))
                continue
            best = int(away.argmin())
            others = np.delete(away, best)
            lead = 1.0 - away[best] / others.min() if len(others) and others.min() > 0 else 0.0
            rows.append((names[best], float((1.0 - away[best] + lead) / 2)))
        return pd.DataFrame(rows, columns=["lang", "score"])

    return docs.withColumn("_guess", guess(text)).select(*docs.columns, F.col("_guess.lang").alias("lang_pred"), F.col("_guess.score").alias("score"))
