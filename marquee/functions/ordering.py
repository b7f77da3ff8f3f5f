"""Ordering helpers: popularity order, top-k per group and skew-safe numbering.

A window with no partition key, or one keyed by a value that owns a large
share of the rows (the demo user, the blockbuster movie), runs in a single
task.  The numbering helpers here range-partition on the full sort key
instead, so a hot key is spread over many tasks, and turn per-partition
positions into global ones through a table of partition sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def popularity_order(prefix: str = "") -> list[Column]:
    """Most popular first: popularity, then rating, both descending with nulls
    first, then movie id."""
    return [
        F.col(f"{prefix}popularity_score").desc_nulls_first(),
        F.col(f"{prefix}average_rating").desc_nulls_first(),
        F.col(f"{prefix}movie_id").asc(),
    ]


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnLike],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k in ``name``.

    The filter on ``row_number`` lets Spark insert a partial group limit
    before the shuffle, so each map task forwards at most ``k`` rows per
    group and a hot group cannot overload one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*[_col(c) for c in order_cols])
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def global_rank(
    df: DataFrame,
    order_cols: Sequence[ColumnLike],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Number all rows 1, 2, ... in a total order, distributed.

    ``order_cols`` must make the order total (end with a unique key) so
    that the numbering is deterministic and survives task retries.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [_col(c) for c in order_cols]
    # The partition sizes and the rows must come from the same physical
    # partitioning: range bounds are sampled, and a second evaluation could
    # place rows differently.  Storing the rows fixes one partitioning and
    # survives executor loss.
    tagged = materialize(
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_rank_part", F.spark_partition_id())
        .withColumn("_rank_local", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id puts the partition index in the upper bits
    # and the position inside the partition in the lower 33.
    local = F.col("_rank_local") - F.shiftleft(F.col("_rank_part").cast("long"), 33)
    sizes = tagged.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("_rank_n"))
    before = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_rank_part", F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_offset")
    )
    # One row per shuffle partition: a proven bound, so broadcasting is safe.
    return (
        tagged.join(F.broadcast(offsets), "_rank_part")
        .withColumn(name, (F.col("_rank_offset") + local + 1).cast("long"))
        .drop("_rank_part", "_rank_local", "_rank_offset")
    )


def group_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnLike],
    name: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of each group 1, 2, ... in order, with no row limit.

    Unlike a window over the group key, a group holding a third of all rows
    is still split across tasks: rows get a global rank over (group, order),
    and each group's first rank comes from a partially aggregated minimum.
    """
    keyed = global_rank(df, [*group_cols, *order_cols], name="_grp_rank", partitions=partitions)
    starts = keyed.groupBy(*group_cols).agg(F.min("_grp_rank").alias("_grp_start"))
    return (
        keyed.join(starts, list(group_cols))
        .withColumn(name, (F.col("_grp_rank") - F.col("_grp_start") + 1).cast("int"))
        .drop("_grp_rank", "_grp_start")
    )


def spread(df: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Deal rows by ``keys`` over all shuffle partitions, however small they
    are: for small tables whose join makes very many rows."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the values of a one-row aggregate (such as a table's largest id)
    to every row of ``df`` as literals.  Only that single row is fetched."""
    row = one_row.first()
    for name in one_row.columns:
        df = df.withColumn(name, F.lit(row[name] if row is not None else None))
    return df


def largest(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: the largest value of ``column``, 0 for an empty table."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("long").alias(name))


def with_rows(df: DataFrame, rows: DataFrame, name: str = "_row") -> DataFrame:
    """Every row of ``df`` paired with each row of a small ranked list
    (such as the 10 most popular movies), without a join: the list is
    fetched once and added as a literal array that is exploded."""
    items = rows.collect()
    if not items:
        return df.limit(0).select(*df.columns, *[F.lit(None).alias(c) for c in rows.columns])
    fields = rows.columns
    structs = [F.struct(*[F.lit(r[c]).cast(rows.schema[c].dataType).alias(c) for c in fields]) for r in items]
    return df.withColumn(name, F.explode(F.array(*structs))).select(
        *df.columns, *[F.col(f"{name}.{c}").alias(c) for c in fields])
