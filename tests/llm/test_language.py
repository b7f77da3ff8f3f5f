"""Language guesses on texts made up from a few common words."""

from __future__ import annotations

import random

import numpy as np

from marquee.llm import language

WORDS = {"en": "the and of that with from this have which would", "de": "der und die nicht mit auch eine wird über für", "fr": "les des une dans pour que avec être où même"}


def test_held_out_texts(spark):
    pick = random.Random(7)
    rows = [(key, " ".join(pick.choice(WORDS[lang].split()) for _ in range(pick.randrange(5, 60))), lang) for key in range(100) for lang in WORDS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn(docs.where("doc_id < 50"))
    found = language.identify(docs.where("doc_id >= 50"), profiles).collect()
    assert all(row.lang == row.lang_pred and 0 < row.score <= 1 for row in found)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", None), (3, "123 !?", "en"), (4, "Ünder", None), (4, "ünder", "de"), (5, "a", "en")], "doc_id long, text string, lang string")
    profiles = language.learn(docs)
    found = [(row.doc_id, row.lang_pred) for row in language.identify(docs, profiles).orderBy("doc_id").collect()]
    assert found == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "de"), (5, "en")]
    assert {row.lang_pred for row in language.identify(docs, {}).collect()} == {"und"}
    assert language.learn(docs.limit(0)) == {}


def test_distance_by_hand():
    # Both texts consist of the n-grams "a", " a", "a " and " a ", once each.
    known = np.unique(language.grams("a"))
    ranks = np.arange(4)[:, None]
    assert len(known) == 4
    assert language.distances("A!", known, ranks, 4).tolist() == [0.0]
    assert language.distances("b", known, ranks, 4).tolist() == [1.0]
    assert language.distances("1 2", known, ranks, 4) is None
