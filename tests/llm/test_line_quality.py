"""The line model against enumeration, and on made-up good and bad texts."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from marquee.llm import line_quality


def test_marginals_equal_enumeration():
    pick = np.random.default_rng(1)
    counts, links = np.array([3, 1, 5, 2]), pick.normal(size=(2, 2))
    scores = pick.normal(size=counts.sum()) * 2
    good, pairs = line_quality.marginals(scores, counts, links)
    want, seen, at = [], np.zeros((2, 2)), 0
    for n in counts:
        total, ones = 0.0, np.zeros(n)
        moves = np.zeros((2, 2))
        for labels in product((0, 1), repeat=int(n)):
            steps = list(zip(labels, labels[1:]))
            weight = np.exp(sum(scores[at + k] * (label - 0.5) for k, label in enumerate(labels)) + sum(links[step] for step in steps))
            total += weight
            ones += weight * np.array(labels)
            for step in steps:
                moves[step] += weight
        want.extend(ones / total)
        seen += moves / total
        at += n
    assert np.allclose(good, want) and np.allclose(pairs, seen)


def test_held_out_texts_are_told_apart(spark):
    pick = random.Random(6)
    say = lambda: " ".join(pick.choice(["some", "plain", "words", "here."]) for _ in range(pick.randrange(3, 20)))
    rows = []
    for key in range(300):
        lines = [say() for _ in range(pick.randrange(1, 9))]
        if key % 4 == 0:
            lines = [line.replace(" ", " ### ") + "#" for line in lines]
        rows.append((key, "\n".join(lines), int(key % 4 != 0)))
    docs = spark.createDataFrame([(key, text) for key, text, _ in rows] + [(900, None), (901, ""), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(key, quality) for key, _, quality in rows[:200]] + [(5, None), (None, 1)], "doc_id long, quality int")
    found = {row.doc_id: row.score for row in line_quality.score(docs, line_quality.learn(docs, labels)).collect()}
    assert all((found[key] >= 0.3) == bool(quality) for key, _, quality in rows[200:])
    assert found[900] == found[901] and all(0 <= value <= 1 for value in found.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = line_quality.learn(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert line_quality.score(docs, model).first().score == 0.5
    assert line_quality.score(docs.limit(0), model).count() == 0
