"""Audit how far the sources of each language differ in the words they use.

Every source of a language has a smoothed share for each of the language's
frequent terms, in whole parts of a billion.  Two sources are as far apart as
these shares add up to in differences; a term stands out in a source as far as
its share exceeds that of the whole language.

All pairs of sources are measured without pairing their terms.  For a block of
terms there is an index: for each term, the sources that use it.  A source
sends its own terms through this index and adds what it meets to one dense row
with a number for each other source.  A source that lacks a term still has the
smoothed share of a count of zero, its baseline; rows start from the
differences between baselines and correct them wherever a source has a term.

The result has a row for every pair of sources of a language, so the number of
sources must be moderate; the list of a language's sources is part of every
block of its terms.

A null text, language or source is read as an empty one.  Repeated rows count
each time.  An empty table has no groups.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from marquee.llm.tables import stored, whole_groups

MIN_DOCS = 30  # documents of a language that a term must occur in
TOP_TERMS = 50
PARTS = 1_000_000_000
SMOOTHING = 5  # added to every count
DISTINCT = 500_000  # counts that a task holds before it passes them on
BLOCK = 1_000_000  # counts in a block of terms

# Bytes of UTF-8 text: A to Z in lower case, a to z and all bytes of other
# characters as they are; everything else separates terms.
LETTERS = bytes(code + 32 if 65 <= code <= 90 else code if 97 <= code <= 122 or code >= 128 else 32 for code in range(256))


def count_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``n``, the occurrences, and ``docs``, the documents, of every ``term`` of
    every ``lang`` and ``source``.  Each group also has an empty term."""

    def rows(counts: dict[tuple[str, str], Counter], docs: dict[tuple[str, str], Counter]) -> pd.DataFrame:
        found = [(*group, term.decode(), n, docs[group][term]) for group, terms in counts.items() for term, n in terms.items()]
        return pd.DataFrame(found, columns=["lang", "source", "term", "n", "docs"]).astype({"n": "int64", "docs": "int64"})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, docs = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = text.encode().translate(LETTERS).split()
                counts[lang, source].update(terms)
                docs[lang, source].update({b"", *terms})
                counts[lang, source][b""] = 0
            if sum(map(len, counts.values())) > DISTINCT:
                yield rows(counts, docs)
                counts, docs = defaultdict(Counter), defaultdict(Counter)
        yield rows(counts, docs)

    filled = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(as_) for name, as_ in ((lang, "lang"), (source, "source"), (text, "text"))))
    found = filled.mapInPandas(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of ``n`` in whole parts, never zero."""
    wide = lambda value: value.cast("decimal(20,0)")
    return F.call_function("div", F.lit(PARTS).cast("decimal(10,0)") * (wide(n) + SMOOTHING), wide(total) + SMOOTHING * wide(terms)) + 1


def shares(counts: DataFrame, min_docs: int = MIN_DOCS) -> tuple[DataFrame, DataFrame]:
    """The groups and their terms.

    ``groups``: ``lang``, ``source``, ``terms`` (kept terms of the language),
    ``base`` (the share of a count of zero) and ``blocks`` (of the language).
    ``used``: ``lang``, ``term``, ``source``, ``share``, ``lang_share`` and the
    group's ``base``, for each kept term that the group uses."""
    counts = stored(counts, "divergence")
    posting = F.collect_list(F.when(F.col("n") > 0, F.struct("source", "n")))
    index = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), posting.alias("sources"))
    index = stored(index.where(F.col("docs") >= min_docs).drop("docs"), "divergence")
    postings = index.select("lang", "term", "lang_n", F.explode("sources").alias("posting")).select("lang", "term", "lang_n", "posting.*")

    langs = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"), F.sum(F.size("sources")).alias("size"))
    totals = postings.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term = ''").select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.na.fill(0, ["terms", "lang_total", "size", "total"])
    # Without kept terms there are no shares.
    base = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    groups = stored(groups.withColumn("base", base).withColumn("blocks", F.floor(F.col("size") / BLOCK) + 1), "divergence")

    used = postings.join(groups, ["lang", "source"]).select(
        "lang",
        "term",
        "source",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
        "base",
        "blocks",
    )
    return groups.select("lang", "source", "terms", "base", "blocks"), stored(used, "divergence")


def row_distances(base: np.ndarray, term: np.ndarray, source: np.ndarray, share: np.ndarray) -> Iterator[np.ndarray]:
    """For each source in turn, the differences that its own terms add to its
    distance from every other source, beyond the difference of their baselines.

    ``base`` has a baseline for each source; the other arrays have an entry for
    each term that a source uses.  A term that two sources share is counted in
    the row of the one that comes first."""
    order = np.argsort(term, kind="stable")
    index_source, index_share = source[order], share[order]
    starts = np.searchsorted(term[order], np.arange(int(term.max(initial=-1)) + 2))
    rows = np.argsort(source, kind="stable")
    ends = np.searchsorted(source[rows], np.arange(len(base) + 1))
    for at, own in enumerate(base):
        mine = rows[ends[at] : ends[at + 1]]
        terms, shares_ = term[mine], np.sort(share[mine])
        # As if no other source used these terms: the sum of |share - baseline|.
        below, sums = np.searchsorted(shares_, base), np.r_[0, np.cumsum(shares_)]
        row = sums[-1] - 2 * sums[below] + (2 * below - len(mine)) * base - len(mine) * np.abs(own - base)
        # The entries of all these terms in the index, one list after the other.
        sizes = starts[terms + 1] - starts[terms]
        entry = np.arange(sizes.sum()) + np.repeat(starts[terms] - (np.cumsum(sizes) - sizes), sizes)
        peer, theirs, share_ = index_source[entry], index_share[entry], np.repeat(share[mine], sizes)
        first = peer > at
        peer, theirs, share_ = peer[first], theirs[first], share_[first]
        both = np.abs(share_ - theirs) + np.abs(own - base[peer]) - np.abs(share_ - base[peer]) - np.abs(own - theirs)
        np.add.at(row, peer, both)
        yield row


def distances(groups: DataFrame, used: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and their
    distance ``value``, for all ordered pairs."""
    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    peers = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), "base", "terms")
    entries = used.select("lang", block.alias("block"), "source", "term", F.col("share").alias("base"), F.lit(0).cast("long").alias("terms"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for several in whole_groups(batches, ["lang", "block"]):
            for (lang, block), rows in several.groupby(["lang", "block"]):
                is_peer = rows["term"].isna()
                peers, entries = rows[is_peer], rows[~is_peer]
                names, base = peers["source"].to_numpy(), peers["base"].to_numpy()
                term = pd.factorize(entries["term"])[0]
                source = pd.Index(names).get_indexer(entries["source"])
                # The first block also adds the baselines, once for each pair.
                terms = int(peers["terms"].iloc[0]) if block == 0 else 0
                for at, row in enumerate(row_distances(base, term, source, entries["base"].to_numpy())):
                    row[at + 1 :] += terms * np.abs(base[at] - base[at + 1 :])
                    others = np.arange(len(names)) != at
                    yield pd.DataFrame({"lang": lang, "a": np.minimum(names[others], names[at]), "b": np.maximum(names[others], names[at]), "value": row[others]})

    ordered = peers.union(entries).repartition("lang", "block").sortWithinPartitions("lang", "block")
    found = ordered.mapInPandas(measure, "lang string, a string, b string, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return found.select("lang", ways.alias("way"), "value").select("lang", "way.*", "value")


def audit(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, **columns: str) -> DataFrame:
    """For every source of every language, ranked by ``value``: part ``pair``,
    its distance from each other source, and part ``term``, the terms that
    stand out most in it."""
    groups, used = shares(count_terms(docs, **columns), min_docs)
    pairs = distances(groups, used).withColumn("part", F.lit("pair"))
    terms = used.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"), F.lit("term").alias("part"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)) for rows in (pairs, terms)]
    both = ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))
    return both.select("lang", "source", "part", "item", "value", "rank")
