"""Connected components of a table of links.

Each round points every node at the smallest node it can see, first for the
larger neighbours of a node and then for the smaller ones, until every
component is a star around its smallest node.  Only two checksums reach the
driver, and a node with very many links only ever keeps their minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.llm.tables import stored


def _toward(edges: DataFrame, least: DataFrame) -> DataFrame:
    return edges.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of node numbers.  Returns ``node`` and
    ``root``, the smallest node of its component, for every node that is not
    itself a root.  Rows with a null end are ignored."""
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where((F.col(a) != F.col(b)))
    edges = stored(edges.distinct(), "components")
    before = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if tuple(seen) == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = tuple(seen)
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        # Larger neighbours of u point at the smallest node that u knows.
        large = _toward(both.where("v > u"), least).where("u > v").distinct()
        # u and its smaller neighbours point at the smallest of them.
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = _toward(large, low).where("u > v").union(low.select("u", F.col("low").alias("v")))
        edges = stored(small.distinct(), "components")
