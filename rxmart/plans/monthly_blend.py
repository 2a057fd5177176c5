"""Blending a monthly prescription feed into the weekly facts for markets reported monthly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.operators import eligibility as e
from rxmart.operators import periods as p
from rxmart.operators import rules as r


def prepare(facts: DataFrame, cfg: DataFrame, buckets: DataFrame, factors: DataFrame, factor_overlap: str
            ) -> DataFrame:
    """Universe filter, factors and buckets (the weekly bucket set is passed in for both feeds)."""
    kept = e.restrict_to_universe(facts, r.universe(cfg))
    if factor_overlap == "latest":
        scaled = p.apply_latest_factor(kept, factors)
    else:
        p.assert_no_factor_overlap(factors)
        scaled = p.apply_factors(kept, factors)
    return p.assign_buckets(scaled, buckets, bucket_cols=["bucket_id", "bucket_code", "side"])


def blend_monthly_feed(weekly: DataFrame, monthly: DataFrame, buckets: DataFrame, factors: DataFrame,
                       cfg: DataFrame, factor_overlap: str = "fail", replace_weekly: bool = False) -> DataFrame:
    """The weekly facts, with the monthly facts of the configured monthly markets appended.

    Both feeds are bucketed with the same buckets and unioned by column name;
    ``feed`` tells them apart. Where the monthly feed repeats what the weekly
    one holds, ``replace_weekly`` leaves out the weekly rows of monthly markets.
    """
    monthly_markets = r.marked_markets(cfg, "MONTHLY_MARKET")
    w = weekly.join(monthly_markets, "market_id", "left_anti") if replace_weekly else weekly
    m = monthly.join(monthly_markets, "market_id", "left_semi")
    wb = prepare(w, cfg, buckets, factors, factor_overlap).withColumn("feed", F.lit("weekly"))
    mb = prepare(m, cfg, buckets, factors, factor_overlap).withColumn("feed", F.lit("monthly"))
    return wb.unionByName(mb, allowMissingColumns=True)
