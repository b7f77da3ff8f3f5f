"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits, each the majority vote of the hashes of the
document's word shingles.  Two fingerprints within ``max_bits`` differing bits
leave at least two of ``max_bits + 2`` blocks of bits equal, so every close
pair meets under the value of some pair of blocks.  There the fingerprints are
compared by their true Hamming distance.

Equal fingerprints are merged before the search, so copies never form pairs.
Within one group of equal blocks only a spanning set of links is kept: enough
to join all that belong together, and fewer than the group has members.

A null or empty text has fingerprint zero, which links like any other.
Repeated rows keep their rows and share a component.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from marquee.llm.components import components
from marquee.llm.tables import stored, whole_groups

SHINGLE = 3
MAX_BITS = 3
SEED = 42
BITS = 64

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of one text as a signed 64-bit number."""
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return 0
    runs = [" ".join(words[at : at + shingle]) for at in range(max(1, len(words) - shingle + 1))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), np.uint64, len(runs))
    votes = np.zeros(BITS, np.int64)
    # Long texts are counted in pieces, to keep the table of bits small.
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    chosen = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(chosen.view(np.int64)[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``id`` and ``fingerprint`` of every row."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "fingerprint": [fingerprint(value, shingle) for value in batch["text"]]})

    # As text, an id keeps its value beside null ones.
    rows = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text).alias("text"))
    return rows.mapInPandas(of, "id string, fingerprint long").withColumn("id", F.col("id").cast("long"))


def block_masks(max_bits: int = MAX_BITS) -> list[int]:
    """One signed mask for each pair of the ``max_bits + 2`` blocks."""
    edges = np.linspace(0, BITS, max_bits + 3).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    return [value - (1 << BITS) if value >> (BITS - 1) else value for value in (a | b for a, b in combinations(blocks, 2))]


def spanning_links(members: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join all of ``members`` reachable from one another in steps
    of at most ``max_bits`` bits; never more links than members."""
    links: list[tuple[int, int]] = []
    rest, reached = members[1:], [members[0]]
    while len(rest):
        if not reached:
            rest, reached = rest[1:], [rest[0]]
        node = reached.pop()
        near = np.bitwise_count((rest ^ node).view(np.uint64)) <= max_bits
        if near.any():
            found = rest[near]
            links.extend((int(node), int(other)) for other in found)
            reached.extend(found)
            rest = rest[~near]
    return links


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between the distinct fingerprints of column ``fingerprint``."""
    masks = F.array(*(F.lit(mask).cast("long") for mask in block_masks(max_bits)))
    placed = distinct.select("fingerprint", F.posexplode(masks).alias("blocks", "mask"))
    keyed = placed.select("blocks", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"), "fingerprint")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["blocks", "value"]):
            keys = rows[["blocks", "value"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(rows)]
            prints = rows["fingerprint"].to_numpy()
            found = [pair for at in np.flatnonzero(ends - starts > 1) for pair in spanning_links(prints[starts[at] : ends[at]], max_bits)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    ordered = keyed.repartition("blocks", "value").sortWithinPartitions("blocks", "value")
    return ordered.mapInPandas(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` of every row.  The component
    is the smallest id that the row reaches over links, itself included."""
    prints = stored(fingerprints(docs, id_column, text, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprints")
    roots = components(close_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    members = stored(members, "fingerprints")
    # Most fingerprints are alone; only the others need the group's minimum.
    lows = members.groupBy("root").agg(F.min("first").alias("component"))
    labels = members.join(lows, "root").select("fingerprint", "component")
    return prints.join(labels, "fingerprint").select("id", "fingerprint", "component")


def hex_digits(value: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
