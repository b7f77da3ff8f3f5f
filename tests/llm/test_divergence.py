"""Source divergence against a plain count of every term of every source."""

import random
import re
from collections import Counter

import pytest

from marquee.llm import divergence

SCHEMA = "text string, lang string, source string, term string, n int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_docs, top):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))) for text, lang, source in rows]
    found = []
    for lang in {lang for lang, _, _ in docs}:
        seen = Counter(term for other, _, terms in docs if other == lang for term in set(terms))
        kept = [term for term in seen if seen[term] >= min_docs]
        counts = {source: Counter() for other, source, _ in docs if other == lang}
        for other, source, terms in docs:
            if other == lang:
                counts[source].update(terms)

        def shares(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 5) // (total + 5 * len(kept)) for term in kept}

        own = {source: shares(count) for source, count in counts.items()}
        whole = shares(sum(counts.values(), Counter()))
        for source in own:
            pairs = sorted((-sum(abs(own[source][term] - own[other][term]) for term in kept), other) for other in own if other != source)
            terms = sorted((whole[term] - own[source][term], term) for term in kept if counts[source][term] and own[source][term] > whole[term])[:top]
            for part, ranked in (("pair", pairs), ("term", terms)):
                found += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(found)


def audited(spark, rows, min_docs, top=5):
    docs = spark.createDataFrame([(*row, "kept", 1) for row in rows], SCHEMA)
    return sorted(map(tuple, divergence.audit(docs, min_docs, top).collect()))


@pytest.mark.parametrize("block", [3, 10**6])
def test_equals_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK", block)
    pick = random.Random(4)
    words = ["The", "the", "Écrit", "écrit", "naïve", "x", "été là", "don't", "日本"]
    rows = [(" ".join(pick.choices(words, k=pick.randrange(9))), pick.choice("ab"), pick.choice(["s1", "s2", "s3", "é"])) for _ in range(60)]
    rows += [(None, "a", "s1"), ("the the", None, None), ("the", "a", None), ("", "a", "silent"), ("the " * 50_000, "b", "s1"), ("only", "c", "s1"), ("words", "c", "s2")]
    rows += rows[:5]
    assert audited(spark, rows, 3) == plain(rows, 3, 5)


def test_empty_table(spark):
    assert audited(spark, [], 1) == []
