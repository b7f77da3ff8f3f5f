"""Remove long passages that occur more than once in a corpus.

A byte is removed if it lies in a string of ``length`` bytes that also starts
anywhere else, in any document.  Texts are UTF-8 bytes; a null text is empty,
and repeated rows count as other places.

Every string of ``length`` bytes has an anchor: among the short strings in it,
the first one with the lowest hash.  Equal strings have equal anchors at equal
distances, so only the surroundings of equal anchors need comparing, and those
of an anchor that occurs once need not.  Surroundings that are equal as a
whole are repeated as a whole.  The others meet by their anchor, one of each
kind, and are put in order as suffixes: a mergesort whose comparisons find the
common extension of two suffixes by binary search over prefix hashes.  What a
suffix shares with its neighbours in that order is the most that it shares with
any other, so where that is ``length`` bytes or more, all of it is repeated.  The
bytes are compared before it counts.  A string with a hash of its own has no
equal, and of strings that follow one another at both places only the first
takes part, since its extension covers the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from marquee.llm.tables import stored, whole_groups

LENGTH = 200
ANCHOR = 64  # bytes of an anchor

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)
PARTS = 5000  # surroundings that are compared at a time, more if one anchor has them


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[0] = 1
    return np.cumprod(found)


# Random 64-bit values for the bytes make short equal patterns unlikely to
# cancel out in the polynomial.
BYTES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)


class PrefixHashes:
    """Polynomial hashes, modulo 2^64, of all prefixes of a byte string."""

    def __init__(self, text: np.ndarray):
        self.powers = _powers(BASE, len(text) + 1)
        self.inverses = _powers(INVERSE, len(text) + 1)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(BYTES[text] * self.powers[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hashes of substrings; equal substrings have equal hashes."""
        return (self.sums[starts + lengths] - self.sums[starts]) * self.inverses[starts]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def anchors(text: np.ndarray, length: int = LENGTH, size: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes: each anchor's place and
    hash, and the first and last start of the strings that it stands for."""
    if len(text) < length:
        return (np.empty(0, np.int64),) * 4
    hashes = _mixed(PrefixHashes(text).of(np.arange(len(text) - size + 1), size))
    # The place of the lowest hash in every window, by doubling.
    width, reach = length - size + 1, 1
    low, place = hashes, np.arange(len(hashes))
    while reach < width:
        step = min(reach, width - reach)
        later = low[step:] < low[: len(low) - step]
        place = np.where(later, place[step:], place[: len(place) - step])
        low = hashes[place]
        reach += step
    cuts = np.flatnonzero(place[1:] != place[:-1]) + 1
    first, last = np.r_[0, cuts], np.r_[cuts, len(place)] - 1
    return place[first], hashes[place[first]], first, last


def common_extension(prefix: PrefixHashes, a: np.ndarray, b: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """For each pair of suffixes, how many of the first ``most`` bytes agree."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), most)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = prefix.of(a, middle) == prefix.of(b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(text: np.ndarray, prefix: PrefixHashes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``starts`` in the order of the bytes from each one to its end, which
    ``ends`` holds at the place of the start."""

    def after(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        rest_a, rest_b = ends[a] - a, ends[b] - b
        most = np.minimum(rest_a, rest_b)
        same = common_extension(prefix, a, b, most)
        at = np.minimum(same, most - 1)
        return np.where(same < most, text[a + at] > text[b + at], rest_a > rest_b)

    order, width, n = starts.copy(), 1, len(starts)
    while width < n:
        # Each element moves to its own place in its half plus the number of
        # elements of the other half that come before it.
        index = np.arange(n)
        run = index // (2 * width) * (2 * width)
        right = index - run >= width
        low = np.where(right, run, np.minimum(run + width, n))
        base, high = low.copy(), np.where(right, run + width, np.minimum(run + 2 * width, n))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            mine, other, is_right = order[open_], order[middle], right[open_]
            before = after(np.where(is_right, other, mine), np.where(is_right, mine, other)) != is_right
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        place = run + (index - run - np.where(right, width, 0)) + (low - base)
        merged = np.empty_like(order)
        merged[place] = order
        order, width = merged, 2 * width
    return order


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which of the ascending ``starts`` begin a string of ``length`` bytes
    that another of them begins too."""
    found = np.zeros(len(starts), bool)
    if not len(starts):
        return found
    prefix = PrefixHashes(text)
    hashes = prefix.of(starts, length)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    # A string whose hash is alone has no equal.  The others get a partner: the
    # one before them with the same hash, or for the first of them the next.
    partner = np.full(len(starts), -1)
    partner[order[:-1][same]] = starts[order[1:][same]]
    partner[order[1:][same]] = starts[order[:-1][same]]
    index = np.flatnonzero(partner >= 0)
    if not len(index):
        return found
    # Where neighbouring starts have neighbouring partners, the first start
    # stands for all of them.
    place, away = starts[index], partner[index] - starts[index]
    first = np.r_[True, (np.diff(place) != 1) | (np.diff(away) != 0)]
    # Starts without a gap belong to one piece of text, where a suffix ends.
    last = np.flatnonzero(np.r_[np.diff(starts) != 1, True])
    ends = np.zeros(len(text), np.int64)
    ends[starts] = np.repeat(starts[last] + length, np.diff(last, prepend=-1))

    order = sort_suffixes(text, prefix, np.unique(np.r_[place[first], partner[index][first]]), ends)
    a, b = order[:-1], order[1:]
    shared = common_extension(prefix, a, b, np.minimum(ends[a] - a, ends[b] - b))
    a, b, shared = (values[shared >= length] for values in (a, b, shared))
    data = text.tobytes()
    for at, (one, other, n) in enumerate(zip(a.tolist(), b.tolist(), shared.tolist())):
        if data[one : one + n] != data[other : other + n]:  # equal hashes of different bytes
            shared[at] = np.argmax(text[one : one + n] != text[other : other + n])
    covered = np.zeros(len(text) + 1, np.int64)
    for begin in (a, b):
        np.add.at(covered, begin, 1)
        np.add.at(covered, begin + np.maximum(shared - length + 1, 0), -1)
    return np.cumsum(covered)[starts] > 0


def _spans(hits: np.ndarray, offset: int, length: int) -> list[tuple[int, int]]:
    """Runs of repeated starts, as the byte ranges that they cover."""
    at = np.flatnonzero(hits)
    if not len(at):
        return []
    cuts = np.flatnonzero(np.diff(at) > length) + 1
    return [(int(run[0]) + offset, int(run[-1]) + offset + length) for run in np.split(at, cuts)]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same bytes in maximal runs."""
    found: list[list[int]] = []
    for low, high in sorted(spans):
        if found and low <= found[-1][1]:
            found[-1][1] = max(found[-1][1], high)
        else:
            found.append([low, high])
    return [(low, high) for low, high in found]


KEY = ("id", "text_hash")


def _anchor_rows(texts: DataFrame, length: int, size: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for from_ in range(0, len(batch), 1000):
                made = []
                for row in batch.iloc[from_ : from_ + 1000].itertuples(index=False):
                    text = row.text.encode()
                    place, value, first, last = anchors(np.frombuffer(text, np.uint8), length, size)
                    around = np.fromiter(
                        (xxhash.xxh3_64_intdigest(text[a : b + length], p - a) for p, a, b in zip(place.tolist(), first.tolist(), last.tolist())), np.uint64, len(place)
                    )
                    made.append((np.full(len(place), row.text_hash), value.view(np.int64), around.view(np.int64), first, last - first + 1))
                columns = [np.concatenate(parts) for parts in zip(*made)]
                ids = batch["id"].iloc[from_ : from_ + 1000].repeat([len(one[0]) for one in made]).reset_index(drop=True)
                yield pd.DataFrame({"id": ids, **dict(zip(("text_hash", "anchor", "around", "first", "n"), columns))})

    return texts.mapInPandas(find, "id string, text_hash long, anchor long, around long, first int, n int")


def _compare(parts: DataFrame, length: int) -> DataFrame:
    """Spans of surroundings that repeat a part of others with their anchor."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["anchor"], PARTS):
            text = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
            sizes = rows["bytes"].str.len().to_numpy()
            counts = sizes - length + 1
            begins, ends = np.cumsum(sizes) - sizes, np.cumsum(counts)
            hits = repeated_starts(text, np.arange(ends[-1]) + np.repeat(begins - (ends - counts), counts), length)
            found = [
                (row.id, row.text_hash, low, high)
                for row, end, n in zip(rows.itertuples(index=False), ends, counts)
                if row.alone
                for low, high in _spans(hits[end - n : end], row.first, length)
            ]
            yield pd.DataFrame(found, columns=["id", "text_hash", "low", "high"])

    ordered = parts.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInPandas(compare, "id string, text_hash long, low int, high int")


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = LENGTH, size: int = ANCHOR) -> DataFrame:
    """Every row of ``docs`` as ``id`` and ``text``, with ``spans``: the byte
    ranges to remove, which may overlap.  The id comes as text, which keeps its
    value beside null ones."""
    value = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(id_column).cast("string").alias("id"), F.xxhash64(value).alias("text_hash"), value.alias("text"))
    alike = Window.partitionBy("anchor").orderBy("around")
    found = _anchor_rows(texts, length, size).withColumns(
        {
            "same": F.count("*").over(Window.partitionBy("anchor", "around")),
            "all": F.count("*").over(alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
            "place": F.row_number().over(Window.partitionBy("anchor", "around").orderBy("around")),
        }
    )
    found = stored(found.where(F.col("all") > 1), "repeated")
    whole = found.where("same > 1").select(*KEY, F.col("first").alias("low"), (F.col("first") + F.col("n") + length - 1).alias("high"))

    # One of each kind of surroundings, where an anchor has several kinds.
    mixed = found.where(F.col("all") > F.col("same")).where("place = 1")
    data = F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("n") + length - 1)
    parts = _with_text(mixed.select(*KEY, "anchor", "first", "n", (F.col("same") == 1).alias("alone")), texts, "inner")
    parts = parts.select(*KEY, "anchor", "first", "alone", data.alias("bytes"))
    spans = whole.union(_compare(parts, length)).groupBy(*KEY).agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    return _with_text(texts, spans, "left").select("id", "text", "spans")


def _with_text(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join what belongs to the same text; null ids match one another."""
    right = right.withColumnsRenamed({name: f"_{name}" for name in KEY})
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_text_hash"))
    return left.join(right, same, how).drop("_id", "_text_hash")


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of
    every row.  What is left may begin or end inside a character."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for row in batch.itertuples(index=False):
                text, at, kept = row.text.encode(), 0, []
                spans = merged([(span["low"], span["high"]) for span in row.spans] if row.spans is not None else [])
                for low, high in spans:
                    kept.append(text[at:low])
                    at = high
                made.append((row.id, len(text), [{"low": low, "high": high} for low, high in spans], b"".join([*kept, text[at:]])))
            yield pd.DataFrame(made, columns=["id", "n_bytes", "spans", "kept"])

    schema = "id string, n_bytes long, spans array<struct<low: int, high: int>>, kept binary"
    return repeated_spans(docs, id_column, text, length).mapInPandas(cut, schema).withColumn("id", F.col("id").cast("long"))
