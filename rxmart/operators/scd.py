"""Slowly changing dimensions: overwrite merge (type 1) and versioned merge (type 2)."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION_COLS = ["start_ts", "end_ts", "is_active"]


def utc_ts(value: dt.datetime) -> Column:
    """A timestamp literal independent of the session time zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(value.timestamp())))


def latest_per_key(delta: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One change per key: the one with the largest ``order`` tuple.

    An aggregation (max_by over a struct) rather than a sorted window, so
    repeated changes of a key are reduced map-side before the shuffle.
    """
    cols = [c for c in delta.columns if c != key]
    return delta.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r")).select(key, "_r.*")


def same_values(tracked: list[str], left: str = "", right: str = "_d_") -> Column:
    """NULL-safe equality of every tracked column."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in tracked])


def scd1_merge(base: DataFrame, delta: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """A delta row replaces its match whole (NULLs included); other rows stay; new keys are inserted."""
    d = delta.select(*columns)
    return d.unionByName(base.select(*columns).join(d.select(key), key, "left_anti"))


def scd2_initial(base: DataFrame, delta: DataFrame, key: str, columns: list[str], as_of: dt.datetime,
                 open_end: dt.datetime) -> DataFrame:
    """First versioned load: matched base rows close at ``as_of``, everything else opens at ``as_of``."""
    start, end = utc_ts(as_of), utc_ts(open_end)
    keys = delta.select(key).distinct().withColumn("_matched", F.lit(True))
    b = base.select(*columns).join(keys, key, "left")
    closed = F.coalesce(F.col("_matched"), F.lit(False))
    old = b.select(*columns, start.alias("start_ts"), F.when(closed, start).otherwise(end).alias("end_ts"),
                   (~closed).alias("is_active"))
    new = delta.select(*columns, start.alias("start_ts"), end.alias("end_ts"), F.lit(True).alias("is_active"))
    return old.unionByName(new)


def scd2_merge(history: DataFrame, delta: DataFrame, key: str, tracked: list[str], as_of: dt.datetime,
               open_end: dt.datetime) -> DataFrame:
    """Repeatable type 2 merge.

    A delta that differs from its key's active version closes that version at
    ``as_of`` and opens a new one; an identical delta changes nothing; closed
    history and keys without a delta are left exactly as they are.
    """
    start, end = utc_ts(as_of), utc_ts(open_end)
    columns = [c for c in history.columns if c not in VERSION_COLS]
    d = delta.select(key, *[F.col(c).alias(f"_d_{c}") for c in tracked]).withColumn("_has_delta", F.lit(True))
    h = history.join(d, key, "left")
    closing = F.col("is_active") & F.coalesce(F.col("_has_delta"), F.lit(False)) & ~same_values(tracked)
    kept = h.select(*columns, "start_ts", F.when(closing, start).otherwise(F.col("end_ts")).alias("end_ts"),
                    F.when(closing, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"))
    active = history.where(F.col("is_active")).select(key, *[F.col(c).alias(f"_h_{c}") for c in tracked]) \
        .withColumn("_has_active", F.lit(True))
    cand = delta.join(active, key, "left")
    opens = F.col("_has_active").isNull() | ~same_values(tracked, left="", right="_h_")
    new = cand.where(opens).select(*columns, start.alias("start_ts"), end.alias("end_ts"),
                                   F.lit(True).alias("is_active"))
    return kept.unionByName(new)


def as_history(dim: DataFrame, columns: list[str], start_col: str, open_end: dt.datetime) -> DataFrame:
    """An unversioned dimension as active versions starting at ``start_col``."""
    return dim.select(*columns, F.col(start_col).alias("start_ts"), utc_ts(open_end).alias("end_ts"),
                      F.lit(True).alias("is_active"))
