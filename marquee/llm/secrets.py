"""Find credentials in texts, and tell live ones from widely copied examples.

A credential that leaked belongs to somebody: it appears where its owner
publishes, and hardly anywhere else.  A value from a manual or a template is
copied by many.  So every candidate is hashed, and the whole corpus says in how
many repositories and with how many owners its hash occurs.

Strict patterns report every match, with the verdict beside it.  Loose patterns
(``LOOSE``) match much that is harmless; their matches are reported only where
the corpus shows a value that few owners have and that looks random.

A null text is empty.  Rows are judged one by one, so null and repeated ids are
kept, but repeated rows count as one repository.  Rows without an owner have
the same unknown one.  Places in a text are code points.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from math import log2

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from marquee.llm.repeated_text import merged
from marquee.llm.tables import stored

# Each pattern with the group that holds the secret value, and the fewest
# characters it needs.
STRICT = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
LOOSE = {
    "private_key": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END"), 1, 64),
    "url_password": (re.compile(r"\b[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,100}:([^\s/@]{1,200})@"), 1, 8),
    "opaque": (re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{24,}"), 0, 24),
}
# A cheap test for each loose pattern: without this a text has no match.
HINTS = {"private_key": re.compile("PRIVATE KEY-----"), "url_password": re.compile("://"), "opaque": re.compile(r"[A-Za-z0-9+/_=-]{24}")}
KINDS = [*STRICT, *LOOSE]

MOST_OWNERS = 2  # a value that more have is an example
MOST_REPOSITORIES = 20  # for each of its owners
MIN_BITS = 3.0  # entropy for each character of a random value
PLACEHOLDER = re.compile(r"example|sample|dummy|placeholder|changeme|your|test|xxxx|0000|1234567|abcdef", re.I)


def looks_random(value: str) -> bool:
    """Whether a value could be a generated credential."""
    counts, size = Counter(value), len(value)
    bits = -sum(n / size * log2(n / size) for n in counts.values())
    return bits >= MIN_BITS and any(char.isdigit() for char in value) and not PLACEHOLDER.search(value)


def matches(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end and secret value of every match, in order.  A loose
    pattern does not report again what one before it matched."""

    def of(kind: str, pattern: re.Pattern, group: int, least: int) -> list[tuple[int, int, int, str]]:
        return [(match.start(), KINDS.index(kind), match.end(), match[group]) for match in pattern.finditer(text) if len(match[group]) >= least]

    found = [match for kind, rule in STRICT.items() for match in of(kind, *rule)]
    for kind, rule in LOOSE.items():
        if HINTS[kind].search(text):
            known = merged([(start, end) for start, _, end, _ in found])
            # The last known stretch that begins before the match ends.
            before = lambda end: known[at - 1][1] if (at := bisect_left(known, (end,))) else 0
            found.extend(match for match in of(kind, *rule) if before(match[2]) <= match[0])
    return sorted(found)


SPANS = "array<struct<start: int, kind: int, end: int, value: long, random: boolean>>"


def candidates(docs: DataFrame, id_column: str, text: str, repository: str, owner: str) -> DataFrame:
    """``id``, hashes of the ``repository`` and ``owner``, and the matches of every row."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [
                [
                    {"start": start, "kind": kind, "end": end, "value": xxhash.xxh64_intdigest(value) - 2**63, "random": looks_random(value)}
                    for start, kind, end, value in matches(text)
                ]
                for text in batch["text"]
            ]
            yield batch[["id", "repository", "owner"]].assign(spans=spans)

    # As text, an id keeps its value beside null ones.
    rows = docs.select(
        F.col(id_column).cast("string").alias("id"),
        F.xxhash64(repository).alias("repository"),
        F.xxhash64(owner).alias("owner"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    return rows.mapInPandas(scan, f"id string, repository long, owner long, spans {SPANS}")


def ownership(spans: DataFrame) -> DataFrame:
    """In how many repositories, and with how many owners, each ``value`` occurs."""
    # Copies within a repository go first, then those within an owner, so that
    # a value in a third of all rows is counted in many small steps.
    places = spans.groupBy("value", "owner", "repository").agg(F.count("*").alias("n"))
    owners = places.groupBy("value", "owner").agg(F.count("*").alias("repositories"), F.sum("n").alias("n"))
    return owners.groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"), F.sum("n").alias("n"))


def is_example(owners: str = "owners", repositories: str = "repositories") -> Column:
    return (F.col(owners) > MOST_OWNERS) | (F.col(repositories) > MOST_REPOSITORIES * F.col(owners))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text: str = "text", repository: str = "repository", owner: str = "owner") -> DataFrame:
    """``id`` and ``spans`` of every row: what strict patterns match, and what
    loose ones match if it looks live.  Each span has ``start``, ``kind`` (its
    name), ``end`` and ``verdict``: ``example``, ``live`` or ``unclear``."""
    rows = candidates(docs, id_column, text, repository, owner).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "secrets")  # fixes the row numbers
    spans = rows.select("row", "repository", "owner", F.explode("spans").alias("span")).select("row", "repository", "owner", "span.*")
    seen = stored(ownership(spans), "secrets")

    # Only values that many rows hold could crowd one task of the join.  There
    # are few of them, as each has more than a thousandth of all matches.
    total = seen.agg(F.sum("n")).first()[0] or 0
    crowded = seen.where(F.col("n") * 1000 > total + 1000).select("value", is_example().alias("crowded_example"))
    others = seen.where(F.col("n") * 1000 <= total + 1000).select("value", is_example().alias("example"))
    split = spans.drop("repository", "owner").join(F.broadcast(crowded), "value", "left")
    judged = split.where("crowded_example is not null").withColumnRenamed("crowded_example", "example").unionByName(
        split.where("crowded_example is null").drop("crowded_example").join(others, "value")
    )
    verdict = F.when(F.col("example"), "example").when(F.col("random"), "live").otherwise("unclear")
    kept = judged.withColumn("verdict", verdict).where((F.col("kind") < len(STRICT)) | (F.col("verdict") == "live"))
    name = F.array(*map(F.lit, KINDS))
    lists = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "verdict"))).alias("found"))
    found = F.transform("found", lambda span: span.withField("kind", F.get(name, span.kind)))
    ids = F.col("id").cast(docs.schema[id_column].dataType).alias("id")
    return rows.select("row", "id").join(lists, "row", "left").select(ids, F.coalesce(found, F.array()).alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")
