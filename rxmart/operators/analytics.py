"""Field-force analytics: trends, approximate distinct counts and percentiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.operators.windows import distributed_row_number, sums_before


def weekly_trend(facts: DataFrame, last_week: dt.date, weeks: int, keys: list[str], measure: str = "trx"
                 ) -> DataFrame:
    """Least-squares slope of weekly volume over the last ``weeks`` weeks, missing weeks counting 0.

    With x = 1..n and y = 0 for absent weeks, the slope reduces to
    sum((x - mean_x) * y) / sum((x - mean_x)^2), which is additive over
    records: one aggregation with map-side partial sums, no per-key grid.
    Active weeks are counted with a bitmask instead of a distinct count.
    """
    age = F.datediff(F.lit(last_week), F.col("sale_date"))
    x = (F.lit(weeks) - age / 7).cast("int")
    first = last_week - dt.timedelta(days=7 * (weeks - 1))
    in_window = (age >= 0) & (age < 7 * weeks) & (age % 7 == 0)
    rows = facts.where(F.col("sale_date").between(F.lit(first), F.lit(last_week))).where(in_window) \
        .withColumn("_x", x)
    mean_x = (weeks + 1) / 2.0
    sxx = sum((i - mean_x) ** 2 for i in range(1, weeks + 1))
    y = F.coalesce(F.col(measure), F.lit(0.0))
    return rows.groupBy(*keys).agg(
        (F.sum((F.col("_x") - F.lit(mean_x)) * y) / F.lit(sxx)).alias("slope"),
        (F.sum(y) / F.lit(float(weeks))).alias(f"mean_{measure}"),
        F.bit_count(F.bit_or(F.expr("shiftleft(CAST(1 AS BIGINT), _x)"))).cast("int").alias("weeks_active"))


def approx_distinct(facts: DataFrame, keys: list[str], value: str, rsd: float = 0.01,
                    exact_below: int = 200) -> DataFrame:
    """Distinct counts per key from a HyperLogLog++ sketch, exact for small groups.

    The sketch is merged map-side, so the estimate costs one small shuffle.
    At small counts a sketch can be off by one through register collisions,
    so groups whose estimate is below ``exact_below`` (twice the largest
    count that must be exact, far beyond the sketch's error there) are
    recounted exactly from their own rows: a small share of the volume.
    """
    est = facts.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(*keys)
    exact = (facts.where(F.col(value).isNotNull()).join(small, keys, "left_semi")
             .select(*keys, value).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_exact")))
    out = est.join(exact, keys, "left")
    return out.select(*keys, F.when(F.col("_est") < exact_below, F.coalesce(F.col("_exact"), F.lit(0)))
                      .otherwise(F.col("_est")).cast("bigint").alias("n_distinct"))


def approx_percentiles(values: DataFrame, keys: list[str], value: str, qs: list[float],
                       accuracy: int = 100_000) -> DataFrame:
    """Approximate percentiles per key from mergeable quantile summaries.

    ``accuracy`` bounds the rank error at 1/accuracy of the group size; the
    returned values are actual values of the group.
    """
    pct = F.percentile_approx(value, qs, accuracy)
    return values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), pct.alias("_q")) \
        .select(*keys, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(qs))])


def factor_name_matches(pairs: DataFrame, factors: DataFrame) -> DataFrame:
    """Factor rows per (market text, product), matching market names ignoring case and blanks."""
    keyed = factors.select(F.lower(F.trim("market")).alias("_m"), "product_id") \
        .groupBy("_m", "product_id").agg(F.count(F.lit(1)).alias("factor_rows"))
    j = pairs.withColumn("_m", F.lower(F.trim("market"))).join(keyed, ["_m", "product_id"], "left")
    return j.select("market", "product_id", F.coalesce(F.col("factor_rows"), F.lit(0)).cast("bigint")
                    .alias("factor_rows"))


def volume_deciles(volumes: DataFrame, group: str, item: str) -> DataFrame:
    """Deciles 10 to 1 of equal ``volume`` per group, largest first, ties by ``item``; 0 without volume.

    What stands before an item is the volume of all larger items plus that of the equal ones before it.
    The first comes from one row per distinct volume and the second from their numbering, both summed in
    slices, so no task holds a whole group.
    """
    some = volumes.where(F.col("volume") > 0)
    steps = some.groupBy(group, "volume").agg(F.count(F.lit(1)).alias("_n"))
    steps = sums_before(steps, [group], [F.col("volume").desc()], {"_larger": F.col("volume") * F.col("_n"), "_before": F.col("_n")})
    totals = some.groupBy(F.col(group).alias("_group")).agg(F.sum("volume").alias("_total"))
    numbered = distributed_row_number(some, [group], [F.col("volume").desc(), F.col(item).asc()], "_pos")
    ahead = F.col("_larger") + F.col("volume") * (F.col("_pos") - 1 - F.col("_before"))
    same = [F.col(f"i.{group}").eqNullSafe(F.col(f"s.{group}")), F.col("i.volume") == F.col("s.volume")]
    placed = numbered.alias("i").join(steps.alias("s"), same).select("i.*", "_larger", "_before")
    ranked = placed.join(totals, F.col(group).eqNullSafe(F.col("_group"))).select(
        group, item, "volume", (10 - F.floor(10 * ahead / F.col("_total"))).cast("int").alias("decile"))
    return ranked.unionByName(volumes.where(F.col("volume") <= 0).select(group, item, "volume", F.lit(0).alias("decile")))
