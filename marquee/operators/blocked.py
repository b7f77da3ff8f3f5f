"""Blocked nearest-neighbour scoring of sparse or dense vectors.

Rows are split into blocks by a hash of their id.  Every (left block,
right block) pair becomes one group of ``applyInPandas``.  A block holds many
rows, which are small, so each row is copied to few tasks.  Only what the
caller needs leaves the task: the local top ``k`` per row, or the pairs above
a threshold, which stream out chunk by chunk, so no all-pairs table is ever
shuffled.  Memory per task is bounded by the block and chunk sizes, not by the
data size.

For a top ``k`` most pairs need no exact score.  A short form of each vector
gives an upper bound of every score in one small matrix product.  Rows with a
bound that reaches their ``k``-th best score so far get finer bounds, and only
pairs that still reach it are scored.
That score need not be found again in every group: rows may bring one that
``k`` others are known to reach, in an optional ``reached`` column.

Vectors are given as ``(id, idx array<int>, w array<double>)`` plus an
optional ``group`` column: pairs with equal non-null ``group`` are skipped
(used for "same title" exclusions).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.portable import by_value

by_value(__name__)

OUT_SCHEMA = "left_id long, right_id long, score double"
DEFAULT_BLOCK_ROWS = 32768
CHUNK_ROWS = 1024  # rows that are dense at a time
LOOK_ROWS = 4096  # right rows that a first look covers
BOUND_ROWS = 512  # right rows whose bounds are held at a time; they fit a core's cache
COARSE_COLUMNS = 128  # length of the short vectors that rule out most rows
BOUND_COLUMNS = 512  # length of those that give the others finer bounds
WAITING = 8  # pairs a left row, on average, that are collected before they are scored
SCORED_PAIRS = 200_000  # pairs scored exactly at a time
DENSE_BYTES = 64 << 20  # dense right vectors of a task
TILE_ROWS, TILE_COLUMNS = 256, 1024  # dense rows scored at a time; their scores fit a core's cache


def dense_block_rows(dims: int, budget_bytes: int = 64 << 20, cap: int = 65536) -> int:
    """Rows per block for dense ``dims``-long vectors within a memory budget."""
    return max(DEFAULT_BLOCK_ROWS, min(cap, budget_bytes // (8 * max(dims, 1))))


def block_count(n_rows: int, parallelism: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> int:
    """Blocks so that each holds at most ``block_rows`` rows and there are
    several block pairs for every core, as some take longer than others."""
    by_size = math.ceil(max(n_rows, 1) / block_rows)
    by_cores = math.ceil(math.sqrt(4 * max(parallelism, 1)))
    return max(1, min(max(by_size, by_cores), max(n_rows, 1)))


class Side:
    """The rows of one side of a group, in order of their ids."""

    def __init__(self, rows: pd.DataFrame, cols: np.ndarray):
        self.ids = rows["id"].to_numpy(np.int64)
        lengths = np.array([len(x) for x in rows["idx"]], dtype=np.int64)
        self.start = np.r_[0, np.cumsum(lengths)]
        none = [np.empty(0)]
        self.col = np.searchsorted(cols, np.concatenate([*rows["idx"], *none]).astype(np.int64))
        self.w = np.concatenate([*rows["w"], *none]).astype(np.float64)
        self.width = cols.size
        self.group = self.short = self.finer = None
        # Scores are compared at 10 places; the last may differ between groups.
        self.reached = rows["reached"].fillna(-np.inf).to_numpy(np.float64) - 2e-10 if "reached" in rows else None

    def dense(self, part: slice) -> np.ndarray:
        """The rows of ``part`` as a dense matrix."""
        ids = self.ids[part]
        at = slice(self.start[part.start], self.start[part.start + ids.size])
        mat = np.zeros((ids.size, self.width))
        lengths = np.diff(self.start[part.start: part.start + ids.size + 1])
        mat[np.repeat(np.arange(ids.size), lengths), self.col[at]] = self.w[at]
        return mat

    def chunks(self, size: int) -> Iterator[slice]:
        for start in range(0, self.ids.size, size):
            yield slice(start, min(start + size, self.ids.size))

    def lengths(self) -> np.ndarray:
        """The length of every vector."""
        row = np.repeat(np.arange(self.ids.size), np.diff(self.start))
        return np.sqrt(np.bincount(row, self.w ** 2, minlength=self.ids.size))

    def shorten(self, place: np.ndarray, shared_from: int, width: int) -> np.ndarray:
        """Short vectors: term ``t`` goes to column ``place[t]``.  Columns from
        ``shared_from`` on take several terms and hold the length of what they
        take, so the product of two short vectors is never below their score."""
        row = np.repeat(np.arange(self.ids.size), np.diff(self.start))
        at, alone = place[self.col], place[self.col] < shared_from
        short = np.zeros((self.ids.size, width), dtype=np.float32)
        short[row[alone], at[alone]] = self.w[alone]
        if not alone.all():
            squares = np.bincount(row[~alone] * width + at[~alone], self.w[~alone] ** 2, minlength=short.size)
            short[:, shared_from:] = np.sqrt(squares.reshape(short.shape)[:, shared_from:])
        return short


def _shorten(left: Side, right: Side) -> None:
    """Give both sides short vectors, and longer ones for finer bounds: the
    heaviest terms have a column each, the others share the rest."""
    terms = left.width
    weight = sum(np.bincount(side.col, side.w ** 2, minlength=terms) for side in (left, right))
    order = np.argsort(-weight, kind="stable")
    forms = []
    for width in (min(terms, columns) for columns in (COARSE_COLUMNS, BOUND_COLUMNS)):
        alone = terms if terms <= width else width // 2
        place = np.empty(terms, dtype=np.int64)
        place[order[:alone]] = np.arange(alone)
        place[order[alone:]] = alone + np.arange(terms - alone) % max(width - alone, 1)
        forms.append([side.shorten(place, alone, width) for side in (left, right)])
    (left.short, right.short), (left.finer, right.finer) = forms


def _best(left: np.ndarray, right: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best entries of every left id: score rounded to
    10 places descending, then right id."""
    order = np.lexsort((right, -np.round(score, 10), left))
    sorted_left = left[order]
    starts = np.flatnonzero(np.r_[True, sorted_left[1:] != sorted_left[:-1]])
    rank = np.arange(order.size) - np.repeat(starts, np.diff(np.r_[starts, order.size]))
    return order[rank < k]


def _scores(mat: np.ndarray, right: Side, r: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Exact scores of rows ``r`` of ``mat`` with rows ``c`` of ``right``."""
    out = np.zeros(r.size)
    for at in range(0, r.size, SCORED_PAIRS):
        rows, others = r[at: at + SCORED_PAIRS], c[at: at + SCORED_PAIRS]
        first, length = right.start[others], right.start[others + 1] - right.start[others]
        pair = np.repeat(np.arange(rows.size), length)
        entry = np.arange(pair.size) + np.repeat(first - (np.cumsum(length) - length), length)
        out[at: at + rows.size] = np.bincount(
            pair, mat[rows[pair], right.col[entry]] * right.w[entry], minlength=rows.size)
    return out


def _allowed(left: Side, right: Side, r: np.ndarray, c: np.ndarray, same_table: bool) -> np.ndarray:
    keep = left.ids[r] != right.ids[c] if same_table else np.ones(np.broadcast(r, c).shape, dtype=bool)
    return keep if left.group is None else keep & (left.group[r] != right.group[c])


def _first_look(left: Side, right: Side, mat: np.ndarray, rows: np.ndarray, k: int, same_table: bool) -> np.ndarray:
    """A score that ``k`` right rows reach, for each of the ``rows`` of the left
    side, whose dense form is ``mat``: that of the pairs of highest bound."""
    others = np.arange(min(right.ids.size, LOOK_ROWS))
    bound = left.finer[rows] @ right.finer[others].T
    free = np.where(_allowed(left, right, rows[:, None], others[None], same_table), bound, -np.inf)
    first = np.argpartition(free, -k, axis=1)[:, -k:].reshape(-1)
    at = np.repeat(np.arange(rows.size), k)
    tried = _scores(mat, right, at, first)
    tried[np.isneginf(free[at, first])] = -np.inf
    return np.round(tried.reshape(-1, k).min(axis=1), 10)


def _top(left: Side, right: Side, k: int, threshold: float | None, same_table: bool):
    """Left ids, right ids and scores of each left row's best ``k``, one chunk
    of left rows at a time."""
    floor = -np.inf if threshold is None else threshold
    lengths, longest = left.lengths(), right.lengths().max()
    for part in left.chunks(CHUNK_ROWS):
        mat, short, finer = left.dense(part), left.short[part], left.finer[part]
        rows = np.arange(part.start, part.stop)
        # Bounds are in single precision; this is more than they can be off.
        slack = (max(short.shape[1], finer.shape[1]) + 8) * 2.0 ** -23 * longest * lengths[part]
        least = np.full(rows.size, floor)  # what a score must reach
        if left.reached is not None:
            least = np.maximum(least, left.reached[part])
        unknown = np.flatnonzero(least == floor)
        if unknown.size and min(right.ids.size, LOOK_ROWS) > k:
            least[unknown] = np.maximum(floor, _first_look(left, right, mat[unknown], rows[unknown], k, same_table))
        r, c, s = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        waiting, n_waiting = [], 0
        limit = (least - slack - 1e-9).astype(np.float32)
        for other in right.chunks(BOUND_ROWS):
            some = np.flatnonzero((short @ right.short[other].T).max(axis=1) >= limit)
            if some.size:
                bound = finer[some] @ right.finer[other].T
                at, column = np.divmod(np.flatnonzero(bound >= limit[some, None]), bound.shape[1])
                waiting.append((some[at], column + other.start))
                n_waiting += at.size
            if not n_waiting or (n_waiting < WAITING * rows.size and other.stop < right.ids.size):
                continue
            new_r, new_c = (np.concatenate(x) for x in zip(*waiting))
            waiting, n_waiting = [], 0
            keep = _allowed(left, right, rows[new_r], new_c, same_table)
            order = np.argsort(new_r[keep], kind="stable")  # pairs of a row together
            new_r, new_c = new_r[keep][order], new_c[keep][order]
            new_s = _scores(mat, right, new_r, new_c)
            keep = (new_s >= floor) & (np.round(new_s, 10) >= least[new_r])
            r, c, s = (np.r_[old, new[keep]] for old, new in ((r, new_r), (c, new_c), (s, new_s)))
            if r.size:
                best = _best(r, right.ids[c], s, k)
                r, c, s = r[best], c[best], s[best]
                full = np.flatnonzero(np.bincount(r, minlength=rows.size) == k)
                last = np.searchsorted(r, full, side="right") - 1
                least[full] = np.maximum(least[full], np.round(s[last], 10))
                limit = (least - slack - 1e-9).astype(np.float32)
        yield left.ids[part][r], right.ids[c], s


def _reaching(left: Side, right: Side, threshold: float | None, same_table: bool):
    """Left ids, right ids and scores of all pairs at or above ``threshold``,
    one pair of chunks at a time."""
    for part in left.chunks(CHUNK_ROWS):
        mat, rows = left.dense(part), np.arange(part.start, part.stop)
        for other in right.chunks(CHUNK_ROWS):
            scores = mat @ right.dense(other).T
            keep = _allowed(left, right, rows[:, None], np.arange(other.start, other.stop)[None], same_table)
            r, c = np.nonzero(keep if threshold is None else keep & (scores >= threshold))
            yield left.ids[part][r], right.ids[other][c], scores[r, c]


def _kernel(k: int | None, threshold: float | None, symmetric: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
        if symmetric:
            sides = [pdf[pdf["block"] == b].drop_duplicates("id") for b in (bi, bj)]
        else:
            sides = [pdf[pdf["side"] == side] for side in (0, 1)]
        if sides[0].empty or sides[1].empty:
            return
        sides = [rows.sort_values("id") for rows in sides]
        cols = np.unique(np.concatenate([*pdf["idx"], np.empty(0)]).astype(np.int64))
        left, right = (Side(rows, cols) for rows in sides)
        if "grp" in pdf.columns:
            codes, _ = pd.factorize(pd.concat([rows["grp"] for rows in sides], ignore_index=True))
            # Rows without a group exclude nothing.
            left.group, right.group = codes[: left.ids.size], np.where(codes[left.ids.size:] < 0, -2, codes[left.ids.size:])
        del pdf, sides
        if k is not None:
            _shorten(left, right)
        both = symmetric and bi != bj
        found = _reaching(left, right, threshold, symmetric) if k is None else _top(left, right, k, threshold, symmetric)
        for l, r, s in found:
            yield pd.DataFrame({"left_id": l, "right_id": r, "score": s})
            if both and k is None:
                yield pd.DataFrame({"left_id": r, "right_id": l, "score": s})
        if both and k is not None:
            if left.group is not None:
                left.group, right.group = np.where(left.group < 0, -2, left.group), np.where(right.group < 0, -1, right.group)
            for l, r, s in _top(right, left, k, threshold, symmetric):
                yield pd.DataFrame({"left_id": l, "right_id": r, "score": s})

    return run


def _prepare(vectors: DataFrame, has_group: bool, *more: str) -> DataFrame:
    cols = [F.col("id").cast("long").alias("id"), F.col("idx").cast("array<int>").alias("idx"),
            F.col("w").cast("array<double>").alias("w")]
    if has_group:
        cols.append(F.col("group").cast("string").alias("grp"))
    if "reached" in vectors.columns:
        cols.append("reached")
    return vectors.select(*cols, *more)


def _parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def self_pairs(vectors: DataFrame, k: int | None = None, threshold: float | None = None,
               n_rows: int | None = None, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Scores of every row against every other row of the same table.

    With ``k``: each row's best ``k`` others within every block pair (the
    caller merges them into a global top ``k``).  Without: every ordered
    pair at or above ``threshold``.
    """
    has_group = "group" in vectors.columns
    n = n_rows if n_rows is not None else vectors.count()
    nb = block_count(n, _parallelism(vectors), block_rows)
    rows = _prepare(vectors, has_group).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(nb)).cast("int"))
    pairs = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(nb - 1)))).select(
        F.least("block", "other").alias("bi"), F.greatest("block", "other").alias("bj"), "*"
    ).drop("other")
    return pairs.groupBy("bi", "bj").applyInPandas(_kernel(k, threshold, symmetric=True), OUT_SCHEMA)


def cross_pairs(left: DataFrame, right: DataFrame, k: int, threshold: float | None = None,
                n_left: int | None = None, n_right: int | None = None,
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each left row's best ``k`` right rows within every block pair."""
    nl = n_left if n_left is not None else left.count()
    nr = n_right if n_right is not None else right.count()
    par = _parallelism(left)
    bl = block_count(nl, par, block_rows)
    br = block_count(nr, par, block_rows)
    has_group = "group" in left.columns and "group" in right.columns
    lrows = _prepare(left, has_group).withColumn("bi", F.pmod(F.xxhash64("id"), F.lit(bl)).cast("int"))
    rrows = _prepare(right, has_group).withColumn("bj", F.pmod(F.xxhash64("id"), F.lit(br)).cast("int"))
    lrep = lrows.withColumn("bj", F.explode(F.sequence(F.lit(0), F.lit(br - 1)))).withColumn("side", F.lit(0))
    rrep = rrows.withColumn("bi", F.explode(F.sequence(F.lit(0), F.lit(bl - 1)))).withColumn("side", F.lit(1))
    both = lrep.unionByName(rrep)
    return both.groupBy("bi", "bj").applyInPandas(_kernel(k, threshold, symmetric=False), OUT_SCHEMA)


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of a batch that fall into one block, as one row of bytes."""
    for rows in batches:
        if rows.empty:
            continue
        blocks = rows["block"].to_numpy()
        order = np.argsort(blocks, kind="stable")
        ids = rows["id"].to_numpy(np.int64)[order]
        w = np.stack(rows["w"].tolist()).astype(np.float64)[order]
        found, starts = np.unique(blocks[order], return_index=True)
        parts = [slice(low, high) for low, high in zip(starts, [*starts[1:], ids.size])]
        yield pd.DataFrame({"block": found, "ids": [ids[p].tobytes() for p in parts], "w": [w[p].tobytes() for p in parts]})


def _dense_top(left: np.ndarray, right: np.ndarray, right_ids: np.ndarray, k: int):
    """Left rows, right rows and scores of each left row's best ``k``, some left
    rows at a time.  Scores in single precision show which pairs can be among
    them; only those are scored in double precision."""
    short, dims = right.astype(np.float32), right.shape[1]
    longest = np.sqrt(np.einsum("ij,ij->i", right, right).max())
    # More than a score in single precision can be off.
    slacks = (dims + 8) * 2.0 ** -23 * longest * np.sqrt(np.einsum("ij,ij->i", left, left)) + 1e-9
    size = max(1, min(TILE_ROWS, (1 << 20) // k))
    for low in range(0, len(left), size):
        mat, slack = left[low: low + size], slacks[low: low + size]
        rough, least = mat.astype(np.float32), np.full(len(mat), -np.inf, dtype=np.float32)
        r, c, s = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        waiting, n_waiting = [], 0
        for start in range(0, len(right), TILE_COLUMNS):
            scores = rough @ short[start: start + TILE_COLUMNS].T
            if start == 0 and scores.shape[1] > k:
                least = (np.partition(scores, -k, axis=1)[:, -k] - 2 * slack).astype(np.float32)
            rows = np.flatnonzero(scores.max(axis=1) >= least)
            if rows.size:
                at, column = np.divmod(np.flatnonzero(scores[rows] >= least[rows, None]), scores.shape[1])
                waiting.append((rows[at], column + start))
                n_waiting += at.size
            if n_waiting and (n_waiting > k * len(mat) or start + TILE_COLUMNS >= len(right)):
                new_r, new_c = (np.concatenate(x) for x in zip(*waiting))
                waiting, n_waiting = [], 0
                parts = range(0, new_r.size, SCORED_PAIRS)
                new_s = np.concatenate([np.einsum("ij,ij->i", mat[new_r[p: p + SCORED_PAIRS]],
                                                  right[new_c[p: p + SCORED_PAIRS]]) for p in parts])
                r, c, s = np.r_[r, new_r], np.r_[c, new_c], np.r_[s, new_s]
                best = _best(r, right_ids[c], s, k)
                r, c, s = r[best], c[best], s[best]
                full = np.flatnonzero(np.bincount(r, minlength=len(mat)) == k)
                last = np.searchsorted(r, full, side="right") - 1
                least[full] = s[last] - 2 * slack[full]
        yield r + low, c, s


def _dense_kernel(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        sides = []
        for side in (0, 1):
            rows = pdf[pdf["side"] == side]
            ids = np.frombuffer(b"".join(rows["ids"]), np.int64)
            if not ids.size:
                return
            sides.append((ids, np.frombuffer(b"".join(rows["w"])).reshape(ids.size, -1)))
        del pdf, rows
        (left_ids, left), (right_ids, right) = sides
        for r, c, s in _dense_top(left, right, right_ids, k):
            yield pd.DataFrame({"left_id": left_ids[r], "right_id": right_ids[c], "score": s})

    return run


def dense_pairs(left: DataFrame, right: DataFrame, k: int, dims: int, n_left: int | None = None,
                n_right: int | None = None) -> DataFrame:
    """Each left row's best ``k`` right rows within every block pair, for
    vectors ``(id, w)`` that are all ``dims`` long.

    Few, large blocks of right rows keep the local results few; the left rows
    are split further, so that every core gets work."""
    nl = n_left if n_left is not None else left.count()
    nr = n_right if n_right is not None else right.count()
    br = max(1, math.ceil(8 * dims * nr / DENSE_BYTES))
    bl = max(math.ceil(nl / 65536), math.ceil(4 * _parallelism(left) / br))

    def packed(rows: DataFrame, side: int, own: tuple[str, int], other: tuple[str, int]) -> DataFrame:
        placed = rows.select(F.col("id").cast("long").alias("id"), F.col("w").cast("array<double>").alias("w"),
                             F.pmod(F.xxhash64("id"), F.lit(own[1])).cast("int").alias("block"))
        return placed.mapInPandas(_pack, "block int, ids binary, w binary").select(
            F.lit(side).alias("side"), F.col("block").alias(own[0]), "ids", "w",
            F.explode(F.sequence(F.lit(0), F.lit(other[1] - 1))).alias(other[0]))

    both = packed(left, 0, ("bi", bl), ("bj", br)).unionByName(packed(right, 1, ("bj", br), ("bi", bl)))
    return both.groupBy("bi", "bj").applyInPandas(_dense_kernel(k), OUT_SCHEMA)


def unit_dense(vector_col: str) -> tuple:
    """``idx`` and ``w`` expressions of a dense vector scaled to unit length."""
    v = F.col(vector_col).cast("array<double>")
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))
    idx = F.sequence(F.lit(0), F.size(v) - 1)
    w = F.transform(v, lambda x: x / norm)
    return idx, w


def partitioned_pairs(left: DataFrame, right: DataFrame, partition: str, k: int,
                      block_rows: int = DEFAULT_BLOCK_ROWS, threshold: float | None = None) -> DataFrame:
    """Each left row's best ``k`` right rows with the same ``partition`` value.

    Each partition value has its own number of blocks on either side, so a
    value with a large share of the rows spreads over many bounded tasks, and
    the rows of all others are not copied for it.
    """
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(F.col(partition).alias("part")).agg(
            F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name))

    # Values that only one side has drop out here.
    counts = blocks(left, "bl").join(blocks(right, "br"), "part")
    has_group = "group" in left.columns and "group" in right.columns

    def placed(rows: DataFrame, side: int, own: tuple[str, str], other: tuple[str, str]) -> DataFrame:
        parts = _prepare(rows.withColumn("part", F.col(partition)), has_group, "part").join(counts, "part")
        return (parts.withColumn(own[0], F.pmod(F.xxhash64("id"), F.col(own[1])).cast("int"))
                .withColumn(other[0], F.explode(F.sequence(F.lit(0), F.col(other[1]) - 1)))
                .withColumn("side", F.lit(side)).drop("bl", "br"))

    both = placed(left, 0, ("bi", "bl"), ("bj", "br")).unionByName(placed(right, 1, ("bj", "br"), ("bi", "bl")))
    return both.groupBy("part", "bi", "bj").applyInPandas(_kernel(k, threshold, symmetric=False), OUT_SCHEMA)
