"""Mix sources to target weights.

Every source gets a target of words.  The documents of a source are dealt into
blocks by a hash; a mix takes whole passes over a source and then as many of
its blocks, in order, as the rest of the target needs, with a part of the last
one.  The blocks are then shared out among the output shards
by a tree: each node draws, by a multivariate hypergeometric distribution, how
many of its blocks of every source go to its left half, so the quotas are exact
and every shard is a fair sample.  A shard takes its quota from a permutation
of the source's blocks, disjoint from all others, and shuffles its rows.

The driver holds a few numbers per source and per source and shard, so the
number of sources must be moderate.  Everything follows from the seed and the
documents' ids: a rerun gives the same mix.

A null source is a source of its own, after all others.  Documents without
words have size 0 and come along with their block.  Repeated rows are taken
together.  An empty table gives an empty mix.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, gcd

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from marquee.llm.tables import stored, words

SEED = 17
MOST_PASSES = 3.0  # a source is taken this many times at most
BLOCK_WORDS = 50_000
SHARDS = 16
CYCLE = (1.0, 2.0, 3.0)


@dataclass(frozen=True)
class Share:
    """How much of one source a mix takes."""

    source: str | None
    size: int
    target: float
    blocks: int
    passes: int  # whole passes over the source
    cut_block: int  # blocks before this one are taken once more
    cut_draw: int | None  # and this block's documents up to this draw
    last_draw: int | None  # and the one that fills what is left best


def targets(sizes: list[int], weights: list[float], total: float, most: float = MOST_PASSES) -> list[float]:
    """Share ``total`` by weight, but give no source more than ``most`` times
    its size; what is left over is shared again among the others."""
    given = [0.0] * len(sizes)
    open_sources = {at for at, size in enumerate(sizes) if size > 0}
    left = total
    while open_sources:
        unit = left / sum(weights[at] for at in open_sources)
        full = {at for at in open_sources if unit * weights[at] > most * sizes[at]}
        for at in full or open_sources:
            given[at] = most * sizes[at] if full else unit * weights[at]
            left -= given[at]
        open_sources -= full or open_sources
    return given


def row_key(id_column: str = "doc_id", text: str = "text") -> Column:
    """What a document's draw depends on.  Ids may be null or repeated."""
    return F.xxhash64(id_column, text)


def _draw(key: Column, seed: int) -> Column:
    return F.xxhash64(key, F.lit(seed))


def _block(draw: Column, blocks: Column | int) -> Column:
    return F.pmod(draw, F.lit(blocks) if isinstance(blocks, int) else blocks)


def word_counts(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``id``, ``key``, ``source`` and ``size`` in words of every document."""
    return docs.select(F.col(id_column).alias("id"), row_key(id_column, text).alias("key"), F.col(source).alias("source"), F.size(words(F.col(text))).cast("long").alias("size"))


def _by_source(source: Column, values: dict[str | None, Column], otherwise: Column) -> Column:
    """The value of each row's source, from a small table in the plan."""
    named = [part for name, value in values.items() if name is not None for part in (F.lit(name), value)]
    found = F.element_at(F.create_map(*named), source) if named else otherwise
    return F.when(source.isNull(), values.get(None, otherwise)).otherwise(found)


def plan_mix(
    sizes: DataFrame, cycle: tuple[float, ...] = CYCLE, total: float = 1.0, most: float = MOST_PASSES, block_words: int = BLOCK_WORDS, seed: int = SEED
) -> list[Share]:
    """Decide what to take of every source.  ``sizes`` has ``key``, ``source``
    and ``size``.  Sources in code point order, null last, weigh ``cycle``,
    repeated; together they get ``total`` times all words."""
    found = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows = sorted(found, key=lambda row: (row.source is None, row.source or ""))
    given = targets([row["size"] for row in rows], [cycle[at % len(cycle)] for at in range(len(rows))], total * sum(row["size"] for row in rows), most)
    if not rows:
        return []
    blocks = {row.source: max(1, ceil(row["size"] / block_words)) for row in rows}
    passes = {row.source: int(target // row["size"]) if row["size"] else 0 for row, target in zip(rows, given)}
    rests = {row.source: target - passes[row.source] * row["size"] for row, target in zip(rows, given)}

    literal = lambda values, kind: {name: F.lit(value).cast(kind) for name, value in values.items()}
    source, nothing = F.col("source"), F.lit(None)
    dealt = sizes.withColumn("draw", _draw(F.col("key"), seed)).withColumn("block", _block(F.col("draw"), _by_source(source, literal(blocks, "long"), nothing)))
    rest = _by_source(source, literal(rests, "double"), nothing)
    # The first block of each source that the rest of its target does not fill.
    counts = dealt.groupBy("source", "block").agg(F.sum("size").alias("size"))
    counts = counts.withColumn("until", F.sum("size").over(Window.partitionBy("source").orderBy("block")))
    cuts = {
        row.source: (row.block, row.before)
        for row in counts.where(F.col("until") > rest)
        .groupBy("source")
        .agg(F.min("block").alias("block"), F.min_by(F.col("until") - F.col("size"), "block").alias("before"))
        .collect()
    }
    # Within it, the documents that fit, and of the others the one that comes
    # nearest to what is left.
    at_cut = F.col("block") == _by_source(source, {name: F.lit(cut[0]).cast("long") for name, cut in cuts.items()}, nothing)
    order = Window.partitionBy("source").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    before = _by_source(source, {name: F.lit(cut[1]).cast("double") for name, cut in cuts.items()}, nothing)
    inner = dealt.where(at_cut & (F.col("size") > 0)).withColumn("left", rest - before - F.sum("size").over(order))
    draws = {row.source: row for row in inner.where("left >= 0").groupBy("source").agg(F.max("draw").alias("draw"), F.min("left").alias("left")).collect()}
    lefts = {name: draws[name].left if name in draws else rests[name] - cut[1] for name, cut in cuts.items()}
    left = _by_source(source, literal(lefts, "double"), nothing)
    others = inner.where((F.col("left") < 0) & (F.abs(F.col("size") - left) < left))
    lasts = {row.source: row.draw for row in others.groupBy("source").agg(F.min_by("draw", F.struct(F.abs(F.col("size") - left), "draw")).alias("draw")).collect()}
    return [
        Share(row.source, row["size"], target, blocks[row.source], passes[row.source], cuts.get(row.source, (blocks[row.source],))[0], draws[row.source].draw if row.source in draws else None, lasts.get(row.source))
        for row, target in zip(rows, given)
    ]


def split_quotas(blocks: list[int], shards: int, seed: int = SEED) -> np.ndarray:
    """``shards`` rows of block quotas per source, which add up to ``blocks``."""
    pick = np.random.default_rng(seed)
    quotas = np.zeros((shards, len(blocks)), np.int64)

    def share(amounts: np.ndarray, low: int, high: int) -> None:
        if high - low == 1:
            quotas[low] = amounts
            return
        middle = (low + high) // 2
        left = round(int(amounts.sum()) * (middle - low) / (high - low))
        # Blocks are drawn one source after the other: each draw is
        # hypergeometric given the draws before it.
        drawn, rest = np.zeros_like(amounts), int(amounts.sum())
        for at, amount in enumerate(amounts):
            rest -= int(amount)
            drawn[at] = pick.hypergeometric(int(amount), rest, left) if left and amount else 0
            left -= int(drawn[at])
        share(drawn, low, middle)
        share(amounts - drawn, middle, high)

    if blocks:
        share(np.array(blocks, np.int64), 0, shards)
    return quotas


def _permutation(size: int, pick: np.random.Generator) -> tuple[int, int]:
    """``a`` and ``b`` so that ``(a * n + b) % size`` permutes 0 to size - 1."""
    step = int(pick.integers(1, max(2, min(size, 2**20))))
    while gcd(step, size) > 1:
        step += 1
    return step, int(pick.integers(size))


def mix(
    docs: DataFrame, plan: list[Share], key: Column | None = None, source: str = "source", shards: int = SHARDS, seed: int = SEED
) -> DataFrame:
    """The mixed rows as ``document``, a struct of the columns of ``docs``, with
    ``copy`` (which pass a row belongs to) and ``shard``, shuffled within each
    shard.  A shard takes as many blocks as its quota says."""
    if not plan:
        return docs.limit(0).select(F.struct("*").alias("document"), F.lit(0).alias("copy"), F.lit(0).alias("shard"))
    units = [share.blocks * share.passes + min(share.blocks, share.cut_block + 1) for share in plan]
    ends = split_quotas(units, shards, seed).cumsum(axis=0)
    pick = np.random.default_rng(seed)
    settings = {}
    for at, share in enumerate(plan):
        step, shift = _permutation(units[at], pick)
        settings[share.source] = F.struct(
            F.lit(share.blocks).cast("long").alias("blocks"),
            F.lit(share.passes).alias("passes"),
            F.lit(share.cut_block).cast("long").alias("cut_block"),
            F.lit(share.cut_draw).cast("long").alias("cut_draw"),
            F.lit(share.last_draw).cast("long").alias("last_draw"),
            F.lit(units[at]).cast("long").alias("units"),
            F.lit(step).cast("long").alias("step"),
            F.lit(shift).cast("long").alias("shift"),
            F.array(*(F.lit(int(end)).cast("long") for end in ends[:, at])).alias("ends"),
        )
    share = F.col("_share")
    rows = docs.select(F.struct("*").alias("document"), _draw(row_key() if key is None else key, seed).alias("_draw"), _by_source(F.col(source), settings, F.lit(None)).alias("_share"))
    rows = rows.withColumn("_block", _block(F.col("_draw"), share.blocks))
    fits = F.coalesce(F.col("_draw") <= share.cut_draw, F.lit(False)) | F.col("_draw").eqNullSafe(share.last_draw)
    once_more = (F.col("_block") < share.cut_block) | ((F.col("_block") == share.cut_block) & fits)
    copies = share.passes + once_more.cast("int")
    taken = rows.withColumn("copy", F.explode(F.slice(F.array(*(F.lit(at) for at in range(max(s.passes for s in plan) + 1))), F.lit(1), copies)))
    unit = F.pmod((F.col("copy") * share.blocks + F.col("_block")) * share.step + share.shift, share.units)
    placed = taken.withColumn("shard", F.size(F.filter(share.ends, lambda end: end <= unit)))
    spread = placed.where(F.col("shard") < shards).select("document", "copy", "shard", F.xxhash64("_draw", "copy", "shard").alias("_order"))
    # Split between the shards' rows at random points too, so that the number
    # of tasks follows the data and not the number of shards.
    return spread.repartitionByRange("shard", "_order").sortWithinPartitions("shard", "_order").drop("_order")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """Mix documents with the default weights; repeated documents appear once
    for each pass.  Returns the columns of ``docs``."""
    sizes = stored(word_counts(docs), "mix")
    return mix(docs, plan_mix(sizes, **options)).select("document.*")
