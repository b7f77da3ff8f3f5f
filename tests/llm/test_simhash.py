"""SimHash groups against a brute-force search over texts made up here."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from marquee.llm import simhash
from marquee.llm.components import components


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\f\r":
        words = words.replace(space, " ")
    words = [word for word in words.split(" ") if word]
    runs = [" ".join(words[at : at + 3]) for at in range(len(words) - 2)] if len(words) >= 3 else [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    root = {node: node for node in nodes}

    def top(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in pairs:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    return {node: top(node) for node in nodes}


def test_groups_equal_brute_force(spark):
    pick = random.Random(3)
    texts = [None, "", " ", "One", "one", "É b", "a b c"]
    for _ in range(12):
        words = [f"w{pick.randrange(400)}" for _ in range(250)]
        for _ in range(pick.randrange(1, 9)):
            texts.append(" ".join(words))
            words[pick.randrange(250)] = "Changed"
    docs = spark.createDataFrame([(at * 3, text) for at, text in enumerate(texts)], "doc_id long, text string")
    prints = {at * 3: plain_fingerprint(text) for at, text in enumerate(texts)}
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    rows = simhash.near_duplicates(docs).withColumn("digits", simhash.hex_digits("fingerprint")).collect()
    assert {row.id: row.digits for row in rows} == {key: f"{value:016x}" for key, value in prints.items()}
    assert {row.id: row.component for row in rows} == groups(close, prints)


def test_close_pairs_always_meet(spark):
    pick = random.Random(4)
    prints = set()
    for _ in range(60):
        base = pick.getrandbits(64)
        for _ in range(5):
            flipped = base
            for bit in pick.sample(range(64), pick.randrange(4)):
                flipped ^= 1 << bit
            prints.add(int(np.uint64(flipped).astype(np.int64)))
    found = simhash.close_links(spark.createDataFrame([(value,) for value in prints], "fingerprint long")).collect()
    close = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    assert groups(((row.a, row.b) for row in found), prints) == groups(close, prints)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(at, at + 1) for at in range(40)] + [(100, at) for at in range(101, 160)] + [(7, 7), (None, 3)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.root for row in rows} == {**{at: 0 for at in range(1, 41)}, **{at: 100 for at in range(101, 160)}}


def test_repeated_rows_and_an_empty_table(spark):
    rows = simhash.near_duplicates(spark.createDataFrame([(4, "x y z"), (4, "x y z"), (None, "x y z")], "doc_id long, text string"))
    assert [row.component for row in rows.collect()] == [4, 4, 4]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
