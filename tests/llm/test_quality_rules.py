"""The rule ledger against a plain count, on texts made up for the test."""

from __future__ import annotations

import random
import re

from marquee.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = {}
    for at in range(len(words) - 4):
        windows.setdefault(tuple(words[at : at + 5]), []).append(at)
    repeated = {at + k for found in windows.values() if len(found) > 1 for at in found for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def texts():
    pick = random.Random(5)
    made = [" ".join(pick.choice(["a", "bb", "é#", "d|", "\n", "x\t", " ", "&&"]) for _ in range(pick.randrange(60))) for _ in range(150)]
    return [None, "", " ", "\n", "#", " one ", "a b c d e", "a b c d e a b c d e", "same\nsame\n\nsame", "w " * 3000, *made]


def test_measures_equal_a_plain_count(spark):
    given = texts()
    docs = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
    rows = rules.ledger(docs).orderBy("doc_id").collect()
    assert [tuple(row.measures)[:5] for row in rows] == [plain(text) for text in given]


def test_policies_read_the_same_bits(spark):
    good = " ".join(f"word{at}" for at in range(30))
    docs = spark.createDataFrame(
        [(1, good, "x"), (1, good, "x"), (2, "too short", None), (3, good.replace(" ", " ### "), "x"), (None, None, None)],
        "doc_id long, text string, measures_note string",
    )
    rows = rules.ledger(docs)
    base = {(r.doc_id, r.ok) for r in rows.select("doc_id", rules.passes("base").alias("ok")).collect()}
    assert base == {(1, True), (2, False), (3, True), (None, False)}
    strict = {(r.doc_id, r.ok) for r in rows.select("doc_id", rules.passes("2024-1").alias("ok")).collect()}
    assert strict == {(1, True), (2, False), (3, False), (None, False)}
    left_out = {r.rule: (r.n_failed, r.n_failed_alone) for r in rules.ablations(rows, "2024-1").collect()}
    assert left_out == {"few_words": (2, 2), "repeated_words": (0, 0), "many_symbols": (1, 1)}


def test_empty_table(spark):
    assert rules.ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0
