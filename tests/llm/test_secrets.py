"""Secrets: every strict match, and loose ones that only their owner has.

All credentials here are made up for the tests."""

import hashlib

from marquee.llm import secrets

SCHEMA = "doc_id long, text string, repository string, owner string, spans string, row int"


def key(name):
    return hashlib.sha256(name.encode()).hexdigest().upper()[:30]


def found(spark, rows, schema=SCHEMA):
    docs = spark.createDataFrame([(*row, "kept", 1) for row in rows], schema)
    return [(row.id, [(span.start, span.kind, span.end, span.verdict) for span in row.spans]) for row in secrets.find_secrets(docs).collect()]


def test_strict_matches_are_reported_whoever_has_them(spark):
    text = f"é Password = \"{key('a')}\" AKIA{key('b')}; token: short {key('c').lower()}"
    rows = [(at, text, f"r{at}", f"o{at}") for at in range(3)]
    expected = [(2, "assign", 44, "example"), (46, "access", 80, "example"), (95, "hex", 125, "example")]
    assert dict(found(spark, rows)) == {at: expected for at in range(3)}


def test_loose_matches_need_few_owners(spark):
    private, copied = f"uses {key('mine')} here", f"uses {key('manual')} here"
    rows = [(1, private, "r1", "o1"), (2, private, "r2", "o1"), *((at, copied, f"r{at}", f"o{at}") for at in range(3, 6))]
    spans = dict(found(spark, rows))
    assert spans[1] == spans[2] == [(5, "opaque", 35, "live")]
    assert spans[3] == spans[4] == spans[5] == []


def test_many_repositories_of_one_owner_make_an_example(spark):
    text = f"uses {key('template')} here"
    rows = [(at, text, f"r{at}", "o") for at in range(secrets.MOST_REPOSITORIES + 1)]
    assert all(spans == [] for _, spans in found(spark, rows))
    assert all(spans != [] for _, spans in found(spark, rows[1:]))


def test_odd_rows(spark):
    big, text = 2**60 + 1, f"postgres://app:{key('p')}@db"
    rows = [(None, text, None, None), (big, text, None, None), (big, None, "r", "o"), (3, "", "r", "o"), (4, "word " * 200_000 + text, None, None)]
    spans = found(spark, rows)
    assert sorted((doc or 0, len(found_)) for doc, found_ in spans) == [(0, 1), (3, 0), (4, 1), (big, 0), (big, 1)]
    assert found(spark, []) == []


def test_what_a_strict_pattern_matched_is_reported_once():
    assert [kind for _, kind, _, _ in secrets.matches(f"token={key('a')} {key('b')}")] == [0, secrets.KINDS.index("opaque")]


def test_placeholders_do_not_look_random():
    assert secrets.looks_random(key("a"))
    assert not secrets.looks_random("EXAMPLE" + key("a")) and not secrets.looks_random("1111111111111111111111112")
