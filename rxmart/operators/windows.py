"""Window helpers that stay distributed on large groups."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, partition_by: list[str], order_by: str, cols: list[str],
                 block_size: int = 1 << 16) -> DataFrame:
    """Fill NULLs in ``cols`` from the closest earlier non-NULL row of the same partition.

    A single ordered window over a whole partition would put every row of, say,
    one feed into one task. Instead rows are cut into blocks of ``block_size``
    consecutive ``order_by`` values (an integer column): each block fills
    itself with a bounded window, then the last non-NULL value of every block
    is carried forward over the (few) block summaries and applied to rows that
    their own block could not fill. The result equals the single-window fill.
    """
    blk = "_ff_block"
    staged = df.withColumn(blk, F.floor(F.col(order_by) / F.lit(block_size)))
    inside = Window.partitionBy(*partition_by, blk).orderBy(order_by) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.select("*", *[F.last(c, ignorenulls=True).over(inside).alias(f"_ff_in_{c}") for c in cols])

    tails = df.withColumn(blk, F.floor(F.col(order_by) / F.lit(block_size))) \
        .groupBy(*partition_by, blk) \
        .agg(*[F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(order_by).alias("o"), F.col(c).alias("v"))))
               .getField("v").alias(f"_ff_tail_{c}") for c in cols])
    before = Window.partitionBy(*partition_by).orderBy(blk) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*partition_by, blk,
                         *[F.last(f"_ff_tail_{c}", ignorenulls=True).over(before).alias(f"_ff_carry_{c}")
                           for c in cols])
    joined = staged.join(carry, on=[*partition_by, blk], how="left")
    out = joined.select(*[F.coalesce(F.col(f"_ff_in_{c}"), F.col(f"_ff_carry_{c}")).alias(c) if c in cols
                          else F.col(c) for c in df.columns])
    return out


ROWS_PER_PART = 250_000


def spread_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` dealt by the hash of ``keys`` into parts of about ``ROWS_PER_PART`` rows.

    Groupings and windows on these keys, or on more columns, need no further shuffle. The number of parts grows with the
    rows, so the memory that a task needs for its groups doesn't.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_PART))
    return df.repartition(parts, *keys)


def group_name(keys: list[str]) -> Column:
    """One text for each combination of keys, NULL being a value of its own."""
    return F.concat_ws("\x1f", *[F.coalesce(F.col(k).cast("string"), F.lit("\x00")) for k in keys])


def group_flag_or(df: DataFrame, group: str, flags: list[str]) -> DataFrame:
    """Spread flags over a group: every row gets the group's three-valued OR.

    The group values come from an aggregation (partial ORs combine map-side) joined back on the column ``group``, which
    has no NULLs; unlike a window, no task ever has to hold a whole group. If the rows are stored in buckets of that
    column, neither step shuffles them.
    """
    spread = df.groupBy(group).agg(*[F.bool_or(c).alias(c) for c in flags])
    return df.drop(*flags).join(spread, group).select(*df.columns)


def join_group_values(df: DataFrame, keys: list[str], aggs: list) -> DataFrame:
    """Replace or add per-group aggregate columns on every row, keys matched NULL-safely."""
    groups = df.groupBy(*keys).agg(*aggs)
    names = [c for c in groups.columns if c not in keys]
    g = groups.select(*[F.col(k).alias(f"_g_{k}") for k in keys], *[F.col(n).alias(f"_g_{n}") for n in names])
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = eq if cond is None else cond & eq
    joined = df.join(g, cond, "inner")
    kept = [F.col(f"_g_{c}").alias(c) if c in names else F.col(c) for c in df.columns]
    return joined.select(*kept, *[F.col(f"_g_{n}").alias(n) for n in names if n not in df.columns])


def sums_before(df: DataFrame, group: list[str], order: list, values: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Adds, per name in ``values``, the sum of that value over all earlier rows of the row's group, 0 for the first.

    Equals a running window without holding a group in one task: rows are range-partitioned on (group, order),
    so a large group is cut into consecutive slices across tasks. Each slice is summed locally; the group's
    totals in earlier slices are added as an offset. ``order`` must make rows of a group totally ordered.

    The locally summed rows are checkpointed once, so the slices used for the offsets are exactly the slices
    that were summed, even if a task is re-run.
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    group_cols = [F.col(g).asc_nulls_last() for g in group]
    ranged = df.repartitionByRange(n, *group_cols, *order).withColumn("_slice", F.spark_partition_id())
    earlier = Window.partitionBy("_slice", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = ranged.withColumns({f"_own_{name}": value for name, value in values.items()})
    local = own.withColumns({f"_local_{name}": F.coalesce(F.sum(f"_own_{name}").over(earlier), F.lit(0)) for name in values}).checkpoint()
    totals = local.groupBy(*group, "_slice").agg(*[F.sum(f"_own_{name}").alias(name) for name in values])
    slices = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # Every slice holds at most two groups that continue into a neighbouring slice, so the offset table has
    # at most 2 * n rows: a proven bound.
    offsets = (totals.withColumn("_slices", F.count(F.lit(1)).over(Window.partitionBy(*group)))
               .select(*[F.col(g).alias(f"_o_{g}") for g in group], F.col("_slice").alias("_o_slice"), "_slices",
                       *[F.sum(name).over(slices).alias(f"_offset_{name}") for name in values])
               .where("_slices > 1"))
    cond = F.col("_slice") == F.col("_o_slice")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    total = lambda name: F.col(f"_local_{name}") + F.coalesce(f"_offset_{name}", F.lit(0))
    return local.join(F.broadcast(offsets), cond, "left").select(*df.columns, *[total(name).alias(name) for name in values])


def distributed_row_number(df: DataFrame, group: list[str], order: list, name: str, partitions: int | None = None) -> DataFrame:
    """row_number() over (partition by ``group`` order by ``order``) without holding a group in one task (see ``sums_before``)."""
    return sums_before(df, group, order, {name: F.lit(1)}, partitions).withColumn(name, (F.col(name) + 1).cast("int"))
