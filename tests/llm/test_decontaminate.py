"""Containment search against brute force over texts made up for the test."""

from __future__ import annotations

import random

from marquee.llm import decontaminate


def shingles(text):
    words = (text or "").lower().split()
    return {" ".join(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()


def test_pairs_equal_brute_force(spark):
    pick = random.Random(9)
    say = lambda n: [f"w{pick.randrange(500)}" for _ in range(n)]
    items = [say(n) for n in (3, 5, 8, 14, 30, 60, 60)] + [[]]
    docs = [None, "", "Nothing here"]
    for item in items * 6:
        told = list(item)
        for _ in range(pick.randrange(4)):
            if told:
                told[pick.randrange(len(told))] = "Other"
        docs.append(" ".join(say(pick.randrange(400)) + told + say(pick.randrange(2000))).upper())
    docs.append(" ".join(items[2] + say(5) + items[4] + items[4]))
    tests = spark.createDataFrame([(at, " ".join(item)) for at, item in enumerate(items)] + [(90, None)], "item_id long, text string")
    table = spark.createDataFrame([(at, text, at) for at, text in enumerate(docs)] + [(None, docs[-1], 0)], "doc_id long, text string, item_id long")
    want = set()
    for at, text in enumerate(docs):
        for key, item in enumerate(items):
            asked = shingles(" ".join(item))
            if asked and len(asked & shingles(text)) / len(asked) >= 0.8:
                want.add((at, key))
    found = decontaminate.contained_items(table, tests).collect()
    assert {(row.doc_id, row.item_id) for row in found} == want and len(found) == len(want)
    kept = decontaminate.without_benchmark(table, tests)
    assert kept.columns == table.columns
    assert {row.doc_id for row in kept.collect()} == set(range(len(docs))) - {at for at, _ in want} | {None}
    assert decontaminate.contained_items(table.limit(0), tests).count() == 0


def test_an_item_is_found_whichever_text_of_an_id_holds_it(spark):
    item, other = " ".join(map(str, range(20))), "0 1 2 3 4 " + "x " * 30
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    for texts in ([item, other], [other, item]):
        docs = spark.createDataFrame([(1, text) for text in texts], "doc_id long, text string").coalesce(1)
        assert [(row.doc_id, row.item_id, row.containment) for row in decontaminate.contained_items(docs, items).collect()] == [(1, 7, 1.0)]
