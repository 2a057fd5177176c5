"""Time buckets, effective-dated factors and period pivots.

Time buckets are named inclusive date ranges with a current (CURR) and a
previous (PREV) side. A record belongs to every bucket that holds its date.
The range join is turned into an equi-join: each (small) bucket is expanded
to its days and broadcast, so every fact row does one hash lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


OPEN_END = "9999-12-31"


def select_buckets(buckets: DataFrame, app: str, source: str, side: str | None = None) -> DataFrame:
    cond = (F.col("app") == app) & (F.col("source") == source)
    if side is not None:
        cond = cond & (F.col("side") == side)
    return buckets.where(cond)


def bucket_days(buckets: DataFrame) -> DataFrame:
    """One row per bucket and day it covers (both ends included)."""
    return buckets.select("*", F.explode(F.sequence("start_date", "end_date")).alias("_day"))


def bucket_span(buckets: DataFrame):
    """Earliest start and latest end over the buckets: two values from a small table."""
    return buckets.agg(F.min("start_date"), F.max("end_date")).first()


def assign_buckets(facts: DataFrame, buckets: DataFrame, date_col: str = "sale_date",
                   bucket_cols: list[str] | None = None) -> DataFrame:
    """Repeat each record once per bucket holding its date; records in no bucket drop.

    The facts are first limited to the buckets' overall date span with a plain
    range predicate, which reaches the Parquet scan and skips row groups (and
    date partitions) outside every bucket.
    """
    cols = bucket_cols or ["bucket_id", "bucket_code", "side"]
    first, last = bucket_span(buckets)
    if first is not None:
        facts = facts.where(F.col(date_col).between(F.lit(first), F.lit(last)))
    days = bucket_days(buckets).select(F.col("_day").alias(date_col), *cols)
    return facts.join(days, date_col, "inner")


def factor_validity(factors: DataFrame) -> DataFrame:
    return factors.withColumn("_factor_end", F.coalesce(F.col("end_date"), F.lit(OPEN_END).cast("date")))


def apply_factors(facts: DataFrame, factors: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Interval left join on market, product and date; scales counts and adds equivalent units.

    Each record repeats once per applying factor; without one it stays once
    with every factor 1.
    """
    f = factor_validity(factors).select(
        F.col("market_id").alias("_f_market"), F.col("product_id").alias("_f_product"),
        F.col("start_date").alias("_f_start"), "_factor_end",
        "nrx_count", "nrx_unit", "trx_count", "trx_unit", "nbrx_count")
    cond = ((F.col("market_id") == F.col("_f_market")) & (F.col("product_id") == F.col("_f_product"))
            & (F.col(date_col) >= F.col("_f_start")) & (F.col(date_col) <= F.col("_factor_end")))
    joined = facts.join(f, cond, "left")
    hit = F.col("_f_start").isNotNull()

    def scaled(measure: str, factor: str) -> Column:
        return F.when(hit, F.col(measure) * F.col(factor)).otherwise(F.col(measure))

    out = joined
    if "nrx" in facts.columns:
        out = out.withColumn("nrx", scaled("nrx", "nrx_count")).withColumn("trx", scaled("trx", "trx_count")) \
            .withColumn("nrx_eq_units", scaled("nrx_units", "nrx_unit")) \
            .withColumn("trx_eq_units", scaled("trx_units", "trx_unit"))
    if "nbrx" in facts.columns:
        out = out.withColumn("nbrx", scaled("nbrx", "nbrx_count"))
    return out.drop("_f_market", "_f_product", "_f_start", "_factor_end",
                    "nrx_count", "nrx_unit", "trx_count", "trx_unit", "nbrx_count")


def factor_overlaps(factors: DataFrame) -> DataFrame:
    """Markets and products whose factor ranges overlap, found with a sweep instead of pairs.

    Sorted by (start, end) within a market and product, a row overlaps an
    earlier row when the running maximum end before it reaches its start, and
    a later row when the next start is not after its end. The first doubly
    covered day is the smallest start of a row overlapping an earlier one.
    """
    f = factor_validity(factors)
    w = Window.partitionBy("market_id", "product_id").orderBy("start_date", "_factor_end")
    prev_end = F.max("_factor_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead("start_date").over(w)
    swept = f.select("market_id", "product_id", "start_date", "_factor_end",
                     (prev_end >= F.col("start_date")).alias("_hits_earlier"),
                     (next_start <= F.col("_factor_end")).alias("_hits_later"))
    flagged = swept.withColumn("_overlaps", F.coalesce(F.col("_hits_earlier"), F.lit(False))
                               | F.coalesce(F.col("_hits_later"), F.lit(False)))
    return (flagged.groupBy("market_id", "product_id")
            .agg(F.count_if("_overlaps").alias("overlapping_rows"),
                 F.min(F.when(F.col("_hits_earlier"), F.col("start_date"))).alias("earliest_overlap"))
            .where(F.col("overlapping_rows") > 0))


class OverlappingFactors(ValueError):
    """The factor table has overlapping validity ranges that would double facts."""


def assert_no_factor_overlap(factors: DataFrame) -> None:
    """Fail a run when any factor ranges overlap; only the first offending rows reach the driver."""
    bad = factor_overlaps(factors).limit(5).collect()
    if bad:
        raise OverlappingFactors(f"overlapping factor ranges, e.g. {[tuple(r) for r in bad]}")


def canonical_bucket_ids(buckets: DataFrame) -> DataFrame:
    """Each bucket's lowest id of its (app, source, bucket_code), shared by both sides."""
    w = Window.partitionBy("app", "source", "bucket_code")
    return buckets.withColumn("canonical_id", F.min("bucket_id").over(w))


def bucket_order(buckets: DataFrame) -> DataFrame:
    """Whether each code's current side carries its lowest id."""
    agg = buckets.groupBy("app", "source", "bucket_code").agg(
        F.min(F.when(F.col("side") == "CURR", F.col("bucket_id"))).alias("curr_id"),
        F.min(F.when(F.col("side") == "PREV", F.col("bucket_id"))).alias("prev_id"))
    ok = F.col("curr_id").isNotNull() & (F.col("prev_id").isNull() | (F.col("curr_id") < F.col("prev_id")))
    return agg.withColumn("ok", ok)


def bucket_market_filter(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """A bucket code named in the mapping is kept only for its listed markets; other codes stay for all."""
    joined = rows.join(mapping, "bucket_code", "left")
    keep = F.col("bucket_markets").isNull() | F.array_contains(F.col("bucket_markets"), F.col("market_id"))
    return joined.where(F.coalesce(keep, F.lit(False))).drop("bucket_markets")


def current_buckets_only(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Rows of current-side buckets."""
    ids = buckets.where(F.col("side") == "CURR").select("bucket_id").distinct()
    return rows.join(ids, "bucket_id", "left_semi")


def side_sum(measure: str, side: str) -> Column:
    """Sum of a measure on one side of the bucket; 0 when the side has no values."""
    return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(measure))), F.lit(0.0))


def period_pivot(bucketed: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """CURR and PREV rows become cur_<m> and prev_<m> columns per key and bucket code."""
    aggs = []
    for m in measures:
        aggs += [side_sum(m, "CURR").alias(f"cur_{m}"), side_sum(m, "PREV").alias(f"prev_{m}")]
    return bucketed.groupBy(*keys, "bucket_code").agg(*aggs)


def factor_lists(factors: DataFrame) -> DataFrame:
    """(market_id, product_id) -> its factor rows, latest start first, as one small array per key."""
    f = factor_validity(factors)
    entry = F.struct(F.col("start_date").alias("s"), F.col("_factor_end").alias("e"),
                     *[F.col(c).alias(c) for c in ("nrx_count", "nrx_unit", "trx_count", "trx_unit", "nbrx_count")])
    return f.groupBy("market_id", "product_id").agg(
        F.reverse(F.array_sort(F.collect_list(entry))).alias("_factors"))


def factor_segments(factors: DataFrame) -> DataFrame:
    """The factor ranges of each market and product cut where any of them starts or ends, so that no two segments overlap.

    A segment reaches from ``from_date`` up to, but not including, ``to_date``. ``valid`` holds all factors valid in it;
    the first is the one that counts: the latest to start, then the latest to end.
    """
    points = F.array_sort(F.array_distinct(F.flatten(F.transform("_factors", lambda x: F.array(x["s"], F.date_add(x["e"], 1))))))
    spans = F.arrays_zip(F.slice("_points", 1, F.size("_points") - 1).alias("from_date"), F.slice("_points", 2, F.size("_points")).alias("to_date"))
    cut = factor_lists(factors).withColumn("_points", points).select("market_id", "product_id", "_factors", F.inline(spans).alias("from_date", "to_date"))
    valid = F.filter("_factors", lambda x: (x["s"] <= F.col("from_date")) & (F.col("from_date") <= x["e"]))
    return cut.withColumn("valid", valid).where(F.size("valid") > 0).drop("_factors")


def within_segment(date_col: str) -> Column:
    return (F.col(date_col) >= F.col("from_date")) & (F.col(date_col) < F.col("to_date"))


def apply_latest_factor(facts: DataFrame, factors: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Scale by the single factor valid on the date; where ranges overlap the latest start wins.

    Used when overlapping factors must not double facts: a date lies in one segment at most, so each record keeps
    exactly one row.
    """
    segments = factor_segments(factors).select(F.col("market_id").alias("_m"), F.col("product_id").alias("_p"), "from_date", "to_date",
                                               F.get("valid", F.lit(0)).alias("_f"))
    same = (F.col("market_id") == F.col("_m")) & (F.col("product_id") == F.col("_p"))
    out = facts.join(segments, same & within_segment(date_col), "left")

    def scaled(measure: str, factor: str) -> Column:
        return F.col(measure) * F.coalesce(F.col("_f")[factor], F.lit(1.0))

    if "nrx" in facts.columns:
        out = out.withColumn("nrx", scaled("nrx", "nrx_count")).withColumn("trx", scaled("trx", "trx_count")) \
            .withColumn("nrx_eq_units", scaled("nrx_units", "nrx_unit")) \
            .withColumn("trx_eq_units", scaled("trx_units", "trx_unit"))
    if "nbrx" in facts.columns:
        out = out.withColumn("nbrx", scaled("nbrx", "nbrx_count"))
    return out.drop("_m", "_p", "from_date", "to_date", "_f")


def overlap_impact(facts: DataFrame, factors: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Per market, product and date with two or more valid factors: the records, and their volume with one factor and with all."""
    segments = factor_segments(factors).where(F.size("valid") > 1)
    total = F.aggregate("valid", F.lit(0.0), lambda t, x: t + F.coalesce(x["trx_count"], F.lit(1.0)))
    used = F.coalesce(F.get("valid", F.lit(0))["trx_count"], F.lit(1.0))
    scales = segments.select("market_id", "product_id", "from_date", "to_date", F.size("valid").cast("long").alias("factors"), used.alias("used"), total.alias("total"))
    hit = facts.join(scales, ["market_id", "product_id"]).where(within_segment(date_col))
    return hit.groupBy("market_id", "product_id", date_col).agg(
        F.max("factors").alias("factors"), F.count(F.lit(1)).alias("records"),
        F.sum(F.col("trx") * F.col("used")).alias("trx_used"), F.sum(F.col("trx") * F.col("total")).alias("trx_all"))
