"""Removed passages against brute force over texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from marquee.llm import repeated_text as repeats


def plain(texts, length):
    places = Counter(text[at : at + length] for text in texts for at in range(len(text) - length + 1))
    kept = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - length + 1):
            if places[text[at : at + length]] > 1:
                gone[at : at + length] = True
        kept.append(bytes(np.frombuffer(text, np.uint8)[~gone]))
    return kept


def texts():
    pick = random.Random(8)
    say = lambda n: "".join(pick.choice("abcdefgé ") for _ in range(n))
    shared = [say(n) for n in (150, 199, 200, 201, 230, 400, 900)]
    made = [None, "", "short", "x" * 199, "y" * 200, "z" * 201, "ab" * 150, shared[5], shared[5], shared[6] + shared[6]]
    for _ in range(70):
        parts = [say(pick.randrange(300))]
        for _ in range(pick.randrange(4)):
            part = pick.choice(shared)
            low = pick.choice([0, 0, pick.randrange(len(part))])
            parts += [part[low:], say(pick.choice([0, 1, 200]))]
        made.append("".join(parts))
    return made


def test_kept_bytes_equal_brute_force(spark):
    given = texts()
    docs = spark.createDataFrame([(at, text, "x") for at, text in enumerate(given)], "doc_id long, text string, spans string")
    rows = repeats.without_repeats(docs.repartition(3)).orderBy("id").collect()
    assert [bytes(row.kept) for row in rows] == plain([(text or "").encode() for text in given], 200)
    assert all(row.n_bytes == len(row.kept) + sum(span.high - span.low for span in row.spans) for row in rows)


def test_repeated_rows_and_an_empty_table(spark):
    long = "".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, long), (1, long), (1, "other"), (None, long + "!"), (None, "a")], "doc_id long, text string")
    rows = repeats.without_repeats(docs).collect()
    assert sorted((row.id or 0, bytes(row.kept)) for row in rows) == [(0, b"!"), (0, b"a"), (1, b""), (1, b""), (1, b"other")]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 50, 333])
def test_suffixes_are_sorted(n):
    pick = np.random.default_rng(n)
    text = pick.integers(97, 99, 2000).astype(np.uint8)
    text[500:900] = text[100:500]
    starts = pick.permutation(1900)[:n]
    ends = (np.arange(2000) // 700 + 1) * 700
    ends[ends > 2000] = 2000
    order = repeats.sort_suffixes(text, repeats.PrefixHashes(text), starts, ends)
    told = [text[at : ends[at]].tobytes() for at in order]
    assert told == sorted(told) and sorted(order) == sorted(starts)


@pytest.mark.parametrize("seed", range(20))
def test_neighbours_in_suffix_order_tell_what_repeats(seed, monkeypatch):
    pick = np.random.default_rng(seed)
    pieces = [pick.integers(97, 100, n).astype(np.uint8) for n in pick.integers(12, 90, 30)]
    for one, other in pick.integers(0, 30, (25, 2)):
        n = min(len(pieces[one]), len(pieces[other])) - pick.integers(0, 5)
        pieces[one][-n:] = pieces[other][:n].copy()
    text, length = np.concatenate(pieces), 12
    begins = np.cumsum([0, *map(len, pieces)])
    starts = np.concatenate([np.arange(low, high - length + 1) for low, high in zip(begins, begins[1:])])
    strings = [text[at : at + length].tobytes() for at in starts]
    places = Counter(strings)
    want = [places[string] > 1 for string in strings]
    assert repeats.repeated_starts(text, starts, length).tolist() == want

    monkeypatch.setattr(repeats, "sort_suffixes", lambda text, prefix, starts, ends: starts)
    assert repeats.repeated_starts(text, starts, length).tolist() != want
