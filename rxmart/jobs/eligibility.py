"""Eligibility reports: which weekly records a run may report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.context import DEFAULT_RUN, RunContext
from rxmart.operators import eligibility as e
from rxmart.operators import rules as r
from rxmart.sources.tables import Tables


def _count_trx(df: DataFrame, keys: list[str], measure: str = "trx") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"), F.sum(measure).alias(measure))


def universe_restriction(spark: SparkSession, root: str) -> DataFrame:
    """Records kept for the configured (territory, market) reporting universe."""
    t = Tables(spark, root)
    kept = e.restrict_to_universe(t.rx_weekly, r.universe(t.rule_config))
    return _count_trx(kept, ["territory_id", "market_id"])


def team_channel_exclusion(spark: SparkSession, root: str) -> DataFrame:
    """Records left after removing channels a team excludes."""
    t = Tables(spark, root)
    kept = e.exclude_team_channels(t.rx_weekly, r.channel_exclusions(t.rule_config))
    return _count_trx(kept, ["team_id", "channel_id"])


def nbrx_source_restriction(spark: SparkSession, root: str) -> DataFrame:
    """New-to-brand records kept from the source systems configured for their market."""
    t = Tables(spark, root)
    kept = e.restrict_to_sources(t.nbrx_weekly, r.allowed_nbrx_sources(t.rule_config))
    return _count_trx(kept, ["market_id", "source_id"], "nbrx")


def product_grain_routing(spark: SparkSession, root: str) -> DataFrame:
    """Records kept at the right product grain per market."""
    t = Tables(spark, root)
    kept = e.route_product_grain(t.rx_weekly, r.marked_markets(t.rule_config, "PRODUCT_GRAIN_MARKET"),
                                 t.brand_families)
    return _count_trx(kept, ["market_id", "product_level"])


def market_shard(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Records of a subset of markets, per market and sale week."""
    markets = run.markets or ("MKT103", "MKT104")
    return _count_trx(e.market_shard(Tables(spark, root).rx_weekly, markets), ["market_id", "sale_date"])


def opt_out_exclusion(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines left after dropping customers who opted out (or are unknown)."""
    t = Tables(spark, root)
    kept = e.exclude_opt_outs(t.purchases, t.prescribers)
    return kept.groupBy("brand_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"))


UNIVERSE_RESTRICTION_SQL = """
SELECT territory_id, market_id, count(*) AS records, sum(trx) AS trx
FROM rx_weekly f
WHERE EXISTS (SELECT 1 FROM rule_config c WHERE c.kind = 'UNIVERSE' AND c.enabled
              AND c.value = f.territory_id AND c.market_id = f.market_id)
GROUP BY territory_id, market_id"""

TEAM_CHANNEL_EXCLUSION_SQL = """
SELECT team_id, channel_id, count(*) AS records, sum(trx) AS trx
FROM rx_weekly f
WHERE NOT EXISTS (SELECT 1 FROM rule_config c WHERE c.kind = 'CHANNEL_EXCLUDE' AND c.enabled
                  AND c.team_id = f.team_id AND c.value = f.channel_id)
GROUP BY team_id, channel_id"""

NBRX_SOURCE_RESTRICTION_SQL = """
WITH names AS (SELECT value AS source_id, lower(trim(attr1)) AS name FROM rule_config
               WHERE kind = 'SOURCE_SYSTEM' AND enabled),
allowed AS (SELECT market_id, lower(trim(value)) AS name FROM rule_config WHERE kind = 'NBRX_SOURCE' AND enabled)
SELECT market_id, source_id, count(*) AS records, sum(nbrx) AS nbrx
FROM nbrx_weekly f
WHERE EXISTS (SELECT 1 FROM names n JOIN allowed a ON n.name = a.name
              WHERE n.source_id = f.source_id AND a.market_id = f.market_id)
GROUP BY market_id, source_id"""

PRODUCT_GRAIN_ROUTING_SQL = """
WITH special AS (SELECT DISTINCT market_id FROM rule_config WHERE kind = 'PRODUCT_GRAIN_MARKET' AND enabled)
SELECT market_id, product_level, count(*) AS records, sum(trx) AS trx
FROM rx_weekly f
WHERE CASE WHEN f.market_id IN (SELECT market_id FROM special WHERE market_id IS NOT NULL)
           THEN EXISTS (SELECT 1 FROM brand_families b WHERE b.market_id = f.market_id AND b.brand_id = f.product_id)
           ELSE coalesce(f.product_level <> 'PFS', false) END
GROUP BY market_id, product_level"""

MARKET_SHARD_SQL = """
SELECT market_id, sale_date, count(*) AS records, sum(trx) AS trx
FROM rx_weekly WHERE market_id IN ('MKT103', 'MKT104') GROUP BY market_id, sale_date"""

OPT_OUT_EXCLUSION_SQL = """
SELECT brand_id, count(*) AS lines, sum(units) AS units
FROM purchases p
WHERE EXISTS (SELECT 1 FROM prescribers c WHERE c.customer_id = p.customer_id AND c.opted_out = false)
GROUP BY brand_id"""
