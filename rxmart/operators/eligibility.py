"""Which weekly records may be reported at all: universe, channels, sources, product grain, opt-outs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def restrict_to_universe(facts: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep (territory_id, market_id) pairs of the reporting universe; repeated pairs never repeat rows."""
    return facts.join(universe, ["territory_id", "market_id"], "left_semi")


def exclude_team_channels(facts: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop records whose (team_id, channel_id) is excluded."""
    return facts.join(exclusions, ["team_id", "channel_id"], "left_anti")


def restrict_to_sources(facts: DataFrame, allowed: DataFrame) -> DataFrame:
    """Keep records whose (market_id, source_id) is an allowed source for the market."""
    return facts.join(allowed, ["market_id", "source_id"], "left_semi")


def route_product_grain(facts: DataFrame, special_markets: DataFrame, families: DataFrame) -> DataFrame:
    """Ordinary markets drop PFS (and NULL) product levels; configured markets keep brand-level product ids only.

    Both lookups are marker joins against small distinct tables, so the facts
    are scanned once and never multiplied.
    """
    special = special_markets.select("market_id", F.lit(True).alias("_special"))
    brands = families.select("market_id", F.col("brand_id").alias("product_id")).distinct().withColumn("_brand", F.lit(True))
    joined = facts.join(special, "market_id", "left").join(brands, ["market_id", "product_id"], "left")
    ordinary_ok = F.col("product_level").isNotNull() & (F.col("product_level") != "PFS")
    keep = F.when(F.col("_special").isNotNull(), F.col("_brand").isNotNull()).otherwise(ordinary_ok)
    return joined.where(keep).select(*facts.columns)


def market_shard(facts: DataFrame, markets) -> DataFrame:
    """Restrict a run to a list of markets (pushed down to the scan)."""
    return facts.where(F.col("market_id").isin(list(markets)))


def opted_in(customers: DataFrame) -> DataFrame:
    """Customers whose opt-out flag is explicitly false."""
    return customers.where(F.col("opted_out") == F.lit(False)).select("customer_id")


def exclude_opt_outs(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep rows of customers recorded as opted in; missing, opted-out and unknown customers drop."""
    return rows.join(opted_in(customers), "customer_id", "left_semi")
