"""Group spelling variants of words by an index of variable-length grams.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words are found in four steps:

1. A dictionary holds the frequent grams of the vocabulary.  Its size is
   bounded: what counts as frequent grows with the vocabulary.
2. A word gets one gram for each place where one can start: two letters, and
   one more as long as the gram is frequent, up to ``LONGEST``.  Where a gram
   ends depends on nothing beyond it, so an edit affects only the grams that
   cover it.
3. If no edit affects more than ``a`` grams of a word, then of its ``a + 1``
   rarest grams at least one also stands among the rarest of every near word,
   at the same distance from the start or from the end.  Only the lists of
   these grams are merged.
4. Words that meet in a list are compared by their letters.

A null text has no words.  Repeated rows count each time.  Every word is
compared as a whole, however long it is; an empty table gives no words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from marquee.llm.tables import stored, whole_groups

MIN_LETTERS = 5
MIN_COUNT = 3
SHORTEST, LONGEST = 2, 5  # letters in a gram, marks at both ends of a word included
FREQUENT = 100  # words, at least, that share a frequent gram
MOST_FREQUENT = 100_000  # frequent grams of each length, at most
DISTINCT = 500_000  # words that a task counts before it passes them on
PAIRS = 1_000_000  # pairs whose letters are compared at a time
COMPARED = 48  # letters from either end that are compared for many pairs at once

# Letters are those of Latin-1: A-Z, a-z and the characters from U+00C0 on.
# Everything else separates words, and only A to Z are lower-cased.
LETTERS = bytes(code + 32 if 65 <= code <= 90 else code if 97 <= code <= 122 or code >= 0xC0 else 32 for code in range(256))


def letters(text: str) -> bytes:
    """One byte for each character of ``text``: its letter, or a space."""
    return text.encode("latin-1", "replace").translate(LETTERS)


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for all long and frequent enough words."""

    def rows(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": [word.decode("latin-1") for word in counts], "n": list(counts.values())}).astype({"word": object, "n": "int64"})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                if value:
                    counts.update([word for word in letters(value).split() if len(word) >= min_letters])
                if len(counts) > DISTINCT:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    found = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Starts:
    """All places in a list of words where a gram can start."""

    def __init__(self, words: list[str]):
        marked = [b"\1" + word.encode("latin-1") + b"\2" for word in words]
        self.text = np.frombuffer(b"".join(marked) + bytes(LONGEST), np.uint8).astype(np.int64)
        self.sizes = np.fromiter(map(len, marked), np.int64, len(marked))
        ends = np.cumsum(self.sizes)
        self.word = np.repeat(np.arange(len(words)), self.sizes)
        self.place = np.arange(len(self.word)) - (ends - self.sizes)[self.word]
        self.left = self.sizes[self.word] - self.place  # letters from here to the word's end

    def codes(self, size: int) -> np.ndarray:
        """The ``size`` letters from every place on as one number."""
        code = np.zeros(len(self.word), np.int64)
        for at in range(size):
            code = code << 8 | self.text[at : at + len(code)]
        return code


def frequent_grams(words: DataFrame, frequent: int = FREQUENT, most: int = MOST_FREQUENT) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length of gram the frequent ones in ascending order, and their
    counts.  A gram needs more than one in ``most`` of all places, so there
    are fewer than ``most`` of each length."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            starts = Starts(batch["word"].tolist())
            for size in range(SHORTEST, LONGEST + 1):
                code, n = np.unique(starts.codes(size)[starts.left >= size], return_counts=True)
                yield pd.DataFrame({"size": size, "code": code, "n": n})

    letters_ = words.agg(F.coalesce(F.sum(F.length("word") + 2), F.lit(0))).first()[0]
    counts = words.select("word").mapInPandas(count, "size int, code long, n long").groupBy("size", "code").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") > max(frequent, letters_ // most)).toPandas().sort_values("code")
    return {size: (rows["code"].to_numpy(), rows["n"].to_numpy()) for size, rows in found.groupby("size")}


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def decompose(words: list[str], frequent: dict[int, tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """The variable-length grams of ``words``: the ``word``'s number, the
    ``place`` and ``size`` of the gram, its ``code``, and ``uses``, which is 0
    unless the gram is frequent."""
    starts = Starts(words)
    size = np.full(len(starts.word), SHORTEST)
    code, uses = starts.codes(SHORTEST), np.zeros(len(size), np.int64)
    open_ = starts.left >= SHORTEST
    for length in range(SHORTEST, LONGEST + 1):
        grown = starts.codes(length)
        open_ = open_ & (starts.left >= length)
        code[open_], size[open_] = grown[open_], length
        known, counts = frequent.get(length, (np.empty(0, np.int64),) * 2)
        at = np.minimum(np.searchsorted(known, grown), max(len(known) - 1, 0))
        again = known[at] == grown if len(known) else np.zeros(len(size), bool)
        uses[open_] = np.where(again, counts[at], 0)[open_] if len(known) else 0
        open_ = open_ & again
    kept = starts.left >= SHORTEST
    return pd.DataFrame({"word": starts.word, "place": starts.place, "size": size, "code": code, "uses": uses, "left": starts.left})[kept]


def most_affected(grams: pd.DataFrame, n_words: int) -> np.ndarray:
    """How many grams of each word a single edit can affect at most."""
    # Count the grams that cover each place, over all words laid end to end.
    ends = np.cumsum(np.bincount(grams["word"], minlength=n_words) + 1)
    begin = grams["word"].map(dict(enumerate(np.r_[0, ends[:-1]]))).to_numpy() if n_words else np.empty(0, int)
    first = begin + grams["place"].to_numpy()
    total = int(ends[-1]) if n_words else 0
    change = np.bincount(first, minlength=total + 1) - np.bincount(first + grams["size"].to_numpy(), minlength=total + 1)
    return np.maximum.reduceat(np.cumsum(change)[:total], np.r_[0, ends[:-1]]) if n_words else np.empty(0, int)


def list_keys(words: list[str], frequent: dict[int, tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lists that each word joins: the word's number, the list's key, and
    whether the list counts places from the end."""
    grams = decompose(words, frequent)
    bound = most_affected(grams, len(words))
    # The same order for all words: rare grams first, equal grams together.
    grams["turn"] = _mixed(grams["code"].to_numpy())
    grams = grams.sort_values(["word", "uses", "turn"], kind="stable")
    group = grams.groupby("word", sort=False)
    fresh = (grams["turn"] != grams["turn"].shift()) | (grams["word"] != grams["word"].shift())
    # Equal grams all have the rank of the first of them.
    rank = group.cumcount().where(fresh).ffill()
    chosen = grams[rank.to_numpy() <= bound[grams["word"].to_numpy()]]
    number, turn = chosen["word"].to_numpy(), chosen["turn"].to_numpy()
    keys = [_mixed(turn ^ _mixed(2 * chosen[side].to_numpy() + last)) for last, side in enumerate(("place", "left"))]
    return np.r_[number, number], np.concatenate(keys).view(np.int64), np.repeat([False, True], len(number))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((at for at, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def near_in_lists(keys: np.ndarray, from_end: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of near words among rows with equal keys, which stand together."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = [word.encode("latin-1") for word in words]
    heads = np.frombuffer(b"".join(code[:COMPARED].ljust(COMPARED, b"\0") for code in codes), np.uint8).reshape(-1, COMPARED)
    tails = np.frombuffer(b"".join(code[-COMPARED:].rjust(COMPARED, b"\0") for code in codes), np.uint8).reshape(-1, COMPARED)[:, ::-1]
    # One bit for each letter that occurs an odd number of times.  An edit
    # changes two at most.
    bits = np.r_[np.uint64(0), np.uint64(1) << (np.arange(1, 256, dtype=np.uint64) & np.uint64(63))]
    odd = np.zeros(len(words), np.uint64)
    for column in heads.T:
        odd ^= bits[column]
    odd[sizes > COMPARED] = 0

    def verified(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        long, short = np.maximum(sizes[a], sizes[b]), np.minimum(sizes[a], sizes[b])
        same = [np.where((differs := side[a] != side[b]).any(axis=1), differs.argmax(axis=1), COMPARED) for side in (heads, tails)]
        near = (np.minimum(same[0], short) + np.minimum(same[1], short) >= long - 1) & (same[0] < COMPARED)
        for at in np.flatnonzero(long > COMPARED):
            near[at] = one_edit_apart(words[a[at]], words[b[at]])
        return a[near], b[near]

    held, n = [], 0
    first, step = np.arange(len(keys)), 1
    while len(first := first[first < len(keys) - step]):
        first = first[keys[first] == keys[first + step]]
        apart = np.abs(sizes[first] - sizes[first + step])
        # Words of one length also meet in the list that counts from the start.
        maybe = (apart <= 1) & ((apart == 1) | ~from_end[first])
        maybe &= (np.bitwise_count(odd[first] ^ odd[first + step]) <= 2) | (np.maximum(sizes[first], sizes[first + step]) > COMPARED)
        held.append((first[maybe], first[maybe] + step))
        n += int(maybe.sum())
        if n > PAIRS:
            yield verified(*map(np.concatenate, zip(*held)))
            held, n = [], 0
        step += 1
    if n:
        yield verified(*map(np.concatenate, zip(*held)))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``, the count of the near word, for every
    ordered pair of near words.  ``words`` has distinct ``word`` and their ``n``."""
    frequent = frequent_grams(words)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number, key, from_end = list_keys(batch["word"].tolist(), frequent)
            yield pd.DataFrame({"key": key, "from_end": from_end, "word": batch["word"].to_numpy()[number], "n": batch["n"].to_numpy()[number]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["key"], 200_000):
            word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
            for a, b in near_in_lists(rows["key"].to_numpy(), rows["from_end"].to_numpy(), word):
                yield pd.DataFrame({"word": word[np.r_[a, b]], "near": word[np.r_[b, a]], "near_n": n[np.r_[b, a]]})

    lists = words.select("word", "n").mapInPandas(place, "key long, from_end boolean, word string, n long")
    ordered = lists.repartition("key").sortWithinPartitions("key")
    return ordered.mapInPandas(compare, "word string, near string, near_n long").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of forms that starts at the word
    ends.  ``forms`` has ``word`` and its ``form``; chains have no circles."""
    ends = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        # Every round doubles the length of the chains that are followed.
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(ends.join(onward, "root", "left"), "spelling")
        if moved.where("next is not null").isEmpty():
            return ends
        ends = moved.select("word", F.coalesce("next", "root").alias("root"))


def variants(words: DataFrame, lead: int = 2) -> DataFrame:
    """Every word with its ``form``, the near word that occurs most often (of
    equals the first in code-point order) if it occurs at least ``lead`` times
    as often as the word itself; with the ``root`` of its chain of forms, and
    with ``n_near``, its number of near words."""
    words = stored(words, "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.less") >= lead * F.col("n")
    rows = words.join(found, "word", "left").select(
        "word",
        "n",
        F.when(leads, F.col("best.near")).alias("form"),
        F.when(leads, -F.col("best.less")).alias("form_n"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
    )
    rows = stored(rows, "spelling")
    chains = roots(rows.where("form is not null"))
    return rows.join(chains, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
