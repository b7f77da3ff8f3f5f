"""Text expressions: trimming, tokenising and stop words."""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more Unicode letters, digits or
# underscores (Java's \w is ASCII-only, so the classes are spelled out).
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """The 318-word English stop-word list of the content model."""
    path = Path(__file__).with_name("english_stop_words.txt")
    return tuple(path.read_text(encoding="utf-8").split())


def strip(col: Column) -> Column:
    """Remove leading and trailing spaces, tabs and newlines.

    Spark's ``trim`` removes spaces only.
    """
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def clean_text(col: Column) -> Column:
    """Null becomes ``''``; surrounding whitespace is removed; case is kept."""
    return strip(F.coalesce(col, F.lit("")))


def title_key(col: Column) -> Column:
    """Trimmed, lower-cased title: two titles with the same key are the same."""
    return F.lower(strip(F.coalesce(col, F.lit(""))))


def tokens(text: Column, stop_words: tuple[str, ...] | list[str] | None = None) -> Column:
    """Lower-cased tokens of ``text`` in order, with stop words removed."""
    words = english_stop_words() if stop_words is None else tuple(stop_words)
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    if not words:
        return found
    # A long literal IN list is planned as a hash-set lookup.
    return F.filter(found, lambda t: ~t.isin(*words))


def unigrams_and_bigrams(toks: Column) -> Column:
    """Tokens followed by each pair of adjacent tokens joined by a space."""
    n = F.size(toks)
    pairs = F.when(
        n >= 2,
        F.zip_with(
            F.slice(toks, 1, n - 1),
            F.slice(toks, 2, n - 1),
            lambda a, b: F.concat(a, F.lit(" "), b),
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(toks, pairs)


def like_pattern_contains(query: Column) -> Column:
    """``'%' + query + '%'``: a LIKE pattern that finds ``query`` anywhere.

    ``%`` and ``_`` inside the query keep their wildcard meaning; a
    backslash is taken literally.
    """
    escaped = F.regexp_replace(query, r"\\", r"\\\\")
    return F.concat(F.lit("%"), escaped, F.lit("%"))
