"""Spelling variants against a comparison of all words with one another."""

import random

from hypothesis import given, settings, strategies as st

from marquee.llm import spelling


def near(a, b):
    """Plain edit distance of one, by trying every edit."""
    if len(a) < len(b):
        a, b = b, a
    cuts = [a[:at] + a[at + 1 :] for at in range(len(a))]
    return a != b and (b in cuts or (len(a) == len(b) and any(cut == b[:at] + b[at + 1 :] for at, cut in enumerate(cuts))))


def plain(counts):
    rows, forms = {}, {}
    for word, n in counts.items():
        close = sorted((-counts[other], other) for other in counts if near(word, other))
        forms[word] = close[0][1] if close and -close[0][0] >= 2 * n else None
        rows[word] = len(close)
    found = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.append((word, forms[word], root, n, rows[word], counts[forms[word]] if forms[word] else None))
    return sorted(found)


def grouped(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return sorted(map(tuple, spelling.variants(words).collect()))


def test_equals_a_comparison_of_all_words(spark):
    pick = random.Random(3)
    parts = ["an", "ana", "tion", "é", "e", "s", "ab", "ÿ"]
    counts = {}
    while len(counts) < 700:
        word = "".join(pick.choices(parts, k=pick.randrange(2, 7)))
        if len(word) >= 5:
            counts[word] = pick.choice([3, 4, 7, 8, 20, 90])
    long = "abc" * 40
    counts |= {long: 3, long + "d": 9, "x" + long: 9, long[:60] + "d" + long[61:]: 50, "z" * 5000: 3, "z" * 5001: 6}
    assert grouped(spark, counts) == plain(counts)


def test_frequent_grams_stay_exact(spark, monkeypatch):
    # Nearly all words share their start, which makes it a frequent gram.
    monkeypatch.setattr(spelling, "FREQUENT", 5)
    pick = random.Random(5)
    counts = {"prefix" + "".join(pick.choices("abc", k=pick.randrange(1, 6))): pick.randrange(3, 99) for _ in range(300)}
    assert grouped(spark, counts) == plain(counts)


word_lists = st.lists(st.text("abé", min_size=5, max_size=9), min_size=2, max_size=12, unique=True)


@settings(max_examples=200, deadline=None)
@given(word_lists)
def test_near_words_share_a_list(words):
    number, keys, from_end = spelling.list_keys(words, {})
    lists = [set(zip(keys[number == at], from_end[number == at])) for at in range(len(words))]
    for a, one in enumerate(words):
        for b, other in enumerate(words):
            assert spelling.one_edit_apart(one, other) == near(one, other)
            if near(one, other):
                assert lists[a] & lists[b]


def test_words_are_counted_in_whole_texts(spark):
    rows = [("Hello-hello HELLO ÉCOLE école abcd", "x"), ("hello " * 100_000, "x"), ("école", "x"), (None, None), ("", "x"), ("école\U0001f600école", "x")]
    docs = spark.createDataFrame(rows, "text string, word string")
    assert sorted(map(tuple, spelling.count_words(docs).collect())) == [("hello", 100_003), ("école", 4)]
    assert grouped(spark, {"hello": 3}) == [("hello", None, "hello", 3, 0, None)]


def test_empty_table(spark):
    assert spelling.variants(spelling.count_words(spark.createDataFrame([], "text string"))).count() == 0
