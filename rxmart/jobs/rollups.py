"""Roll-up reports over the weekly prescription facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.operators import enrich as en
from rxmart.operators import periods as p
from rxmart.operators import rollups as ro
from rxmart.operators import rules as r
from rxmart.operators.windows import join_group_values, spread_by
from rxmart.sources.tables import Tables

GRAIN = ["customer_id", "territory_id", "market_id", "brand_id", "product_id", "plan_id", "channel_id", "sale_date"]
MERGE_KEYS = ["customer_id", "territory_id", "market_id", "brand_id", "product_id", "plan_id", "payer_id",
              "pay_type", "channel_id", "sale_date"]
SPREAD_FLAGS = ["flag_no_see", "flag_deceased", "flag_compliance", "flag_state_law", "flag_account_excluded",
                "is_target"]


def reporting_grain(rx: DataFrame) -> DataFrame:
    """One row per reporting grain: summed measures, OR-ed flags, latest load."""
    return ro.rollup_to_grain(rx, GRAIN, ["nrx", "trx"], ["is_target", "opted_out"], ["load_date"])


def grain_rollup(spark, root: str) -> DataFrame:
    """The weekly facts at their reporting grain."""
    return reporting_grain(Tables(spark, root).rx_weekly)


def feed_full_merge(spark, root: str) -> DataFrame:
    """Aggregated prescription and new-to-brand feeds merged with a null-safe full outer match."""
    t = Tables(spark, root)
    rx = t.rx_weekly.groupBy(*MERGE_KEYS).agg(F.sum("nrx").alias("nrx"), F.sum("trx").alias("trx"),
                                               F.max("load_date").alias("load_date"))
    nb = t.nbrx_weekly.groupBy(*MERGE_KEYS).agg(F.sum("nbrx").alias("nbrx"), F.max("load_date").alias("load_date"))
    return ro.merge_feeds(rx, nb, MERGE_KEYS, ["nrx", "trx"], ["nbrx"])


def channel_views(spark, root: str) -> DataFrame:
    """Each team's sales across all channels and per configured channel label."""
    t = Tables(spark, root)
    out = ro.channel_views(t.rx_weekly, r.channel_labels(t.rule_config), ["team_id", "brand_id"], ["trx"])
    return out.select("team_id", "brand_id", "channel_view", "records", "trx")


def brand_family_mapping(spark, root: str) -> DataFrame:
    """Brand-level records per brand family; a brand in two families counts in both."""
    t = Tables(spark, root)
    mapped = ro.map_brand_family(t.rx_weekly, t.brand_families)
    return mapped.groupBy("family_id", "market_id").agg(F.count(F.lit(1)).alias("records"),
                                                        F.sum("trx").alias("trx"))


def flag_propagation(spark, root: str) -> DataFrame:
    """Group values of the spread flags per customer, territory and market."""
    rx = Tables(spark, root).rx_weekly
    return rx.groupBy("customer_id", "territory_id", "market_id").agg(
        *[F.bool_or(f).alias(f) for f in SPREAD_FLAGS], F.count(F.lit(1)).alias("records"))


def _bucketed_cur_prev(t: Tables, keys: list[str]) -> DataFrame:
    rows = p.assign_buckets(t.rx_weekly, p.select_buckets(t.time_buckets, "TERR_SALES", "RX"),
                            bucket_cols=["bucket_code", "side"])
    return p.period_pivot(rows, keys, ["trx"])


def market_totals(spark, root: str) -> DataFrame:
    """Market-volume totals for current and previous periods on every row of the group."""
    t = Tables(spark, root)
    group = ["customer_id", "territory_id", "market_id", "channel_id"]
    pivot = _bucketed_cur_prev(t, [*group, "brand_id"])
    out = ro.market_totals(pivot, t.brand_families, [*group, "bucket_code"], "brand_id", ["cur_trx", "prev_trx"])
    return out.select("customer_id", "territory_id", "bucket_code", "market_id", "channel_id", "brand_id",
                      "cur_trx", "prev_trx", "mkt_cur_trx", "mkt_prev_trx")


def payer_market_totals(spark, root: str) -> DataFrame:
    """Market-volume totals split further by payer and pay type."""
    t = Tables(spark, root)
    group = ["customer_id", "territory_id", "market_id", "channel_id", "payer_id", "pay_type"]
    pivot = _bucketed_cur_prev(t, [*group, "brand_id"])
    out = ro.market_totals(pivot, t.brand_families, [*group, "bucket_code"], "brand_id", ["cur_trx", "prev_trx"],
                           prefix="pmkt_")
    return out.select("customer_id", "territory_id", "bucket_code", "market_id", "channel_id", "payer_id",
                      "pay_type", "brand_id", "cur_trx", "prev_trx", "pmkt_cur_trx", "pmkt_prev_trx")


def summary_territory_max(spark, root: str) -> DataFrame:
    """Customer sales re-keyed to summary territories, keeping the largest territory value."""
    t = Tables(spark, root)
    keys = ["customer_id", "brand_id", "sale_date"]
    detail = spread_by(t.rx_weekly, keys).groupBy(*keys, "territory_id").agg(F.sum("trx").alias("trx"))
    out = ro.summary_territories(detail, ro.summary_map(t.geo_closure), keys, "trx")
    return out.select("summary_team_id", "summary_territory_id", *keys, "trx", "territories")


def segment_enrichment(spark, root: str) -> DataFrame:
    """Customer, market and brand family rows with their segments and market specialty."""
    t = Tables(spark, root)
    fam = ro.family_map(t.brand_families)
    rows = (t.rx_weekly.where(F.col("customer_id").isNotNull())
            .select("customer_id", "market_id", "brand_id", "market_specialty")
            .join(fam, ["market_id", "brand_id"])
            .select("customer_id", "market_id", "family_id", "market_specialty").distinct())
    return en.enrich_segments(rows, t.rule_config).distinct()


def bridge_membership_flag(spark, root: str) -> DataFrame:
    """Each weekly customer with whether it is on the bridge member list."""
    t = Tables(spark, root)
    counts = t.rx_weekly.where(F.col("customer_id").isNotNull()).groupBy("customer_id") \
        .agg(F.count(F.lit(1)).alias("records"))
    return en.membership_flag(counts, en.bridge_members(t.rule_config)).select("customer_id", "is_bridge", "records")


def territory_brand_share(spark, root: str) -> DataFrame:
    """Weekly share of each brand in its market's volume within each territory."""
    t = Tables(spark, root)
    keys = ["territory_id", "market_id", "sale_date"]
    per_brand = t.rx_weekly.groupBy(*keys, "brand_id").agg(F.coalesce(F.sum("trx"), F.lit(0.0)).alias("trx"))
    vol = ro.in_market_volume(t.brand_families)
    joined = per_brand.join(vol, ["market_id", "brand_id"], "left") \
        .withColumn("in_volume", F.coalesce(F.col("in_volume"), F.lit(False)))
    market = F.sum(F.when(F.col("in_volume"), F.col("trx")).otherwise(F.lit(0.0))).alias("market_trx")
    out = join_group_values(joined, keys, [market])
    share = F.when(F.col("in_volume") & (F.col("market_trx") != 0), F.col("trx") / F.col("market_trx"))
    return out.select(*keys, "brand_id", "trx", "market_trx", share.alias("share"))


GRAIN_ROLLUP_SQL = """
SELECT customer_id, territory_id, market_id, brand_id, product_id, plan_id, channel_id, sale_date,
       sum(nrx) AS nrx, sum(trx) AS trx, bool_or(is_target) AS is_target, bool_or(opted_out) AS opted_out,
       max(load_date) AS load_date, count(*) AS records
FROM rx_weekly GROUP BY ALL"""

_K = "customer_id, territory_id, market_id, brand_id, product_id, plan_id, payer_id, pay_type, channel_id, sale_date"

FEED_FULL_MERGE_SQL = f"""
WITH a AS (SELECT {_K}, sum(nrx) AS nrx, sum(trx) AS trx, max(load_date) AS load_date FROM rx_weekly GROUP BY ALL),
b AS (SELECT {_K}, sum(nbrx) AS nbrx, max(load_date) AS load_date FROM nbrx_weekly GROUP BY ALL)
SELECT {", ".join(f"coalesce(a.{k}, b.{k}) AS {k}" for k in _K.split(", "))},
       a.nrx, a.trx, b.nbrx, coalesce(a.load_date, b.load_date) AS load_date
FROM a FULL OUTER JOIN b ON {" AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in _K.split(", "))}"""

CHANNEL_VIEWS_SQL = """
WITH labels AS (SELECT DISTINCT team_id, value AS channel_id, attr1 AS label FROM rule_config
                WHERE kind = 'CHANNEL_LABEL' AND enabled AND attr1 IS NOT NULL),
v AS (
  SELECT team_id, brand_id, 'ALL' AS channel_view, trx FROM rx_weekly
  UNION ALL
  SELECT f.team_id, f.brand_id, l.label, f.trx FROM rx_weekly f
  JOIN labels l ON l.team_id = f.team_id AND l.channel_id = f.channel_id AND l.label <> 'ALL'
)
SELECT team_id, brand_id, channel_view, count(*) AS records, sum(trx) AS trx FROM v GROUP BY ALL"""

BRAND_FAMILY_MAPPING_SQL = """
WITH fam AS (SELECT DISTINCT market_id, brand_id, family_id FROM brand_families)
SELECT family_id, f.market_id, count(*) AS records, sum(trx) AS trx
FROM rx_weekly f JOIN fam ON fam.market_id = f.market_id AND fam.brand_id = f.product_id
GROUP BY family_id, f.market_id"""

FLAG_PROPAGATION_SQL = """
SELECT customer_id, territory_id, market_id,
  bool_or(flag_no_see) AS flag_no_see, bool_or(flag_deceased) AS flag_deceased,
  bool_or(flag_compliance) AS flag_compliance, bool_or(flag_state_law) AS flag_state_law,
  bool_or(flag_account_excluded) AS flag_account_excluded, bool_or(is_target) AS is_target, count(*) AS records
FROM rx_weekly GROUP BY customer_id, territory_id, market_id"""


def _totals_sql(extra: list[str], prefix: str) -> str:
    grp = ", ".join(["customer_id", "territory_id", "bucket_code", "market_id", "channel_id", *extra])
    return f"""
WITH bucketed AS (
  SELECT f.*, b.bucket_code, b.side FROM rx_weekly f JOIN time_buckets b
    ON b.app = 'TERR_SALES' AND b.source = 'RX' AND f.sale_date BETWEEN b.start_date AND b.end_date
),
rows AS (
  SELECT {grp}, brand_id,
    coalesce(sum(trx) FILTER (WHERE side = 'CURR'), 0) AS cur_trx,
    coalesce(sum(trx) FILTER (WHERE side = 'PREV'), 0) AS prev_trx
  FROM bucketed GROUP BY ALL
),
vol AS (SELECT market_id, brand_id, bool_or(in_market_volume) AS in_volume FROM brand_families GROUP BY ALL)
SELECT {grp.replace("bucket_code, market_id", "bucket_code, r.market_id")}, r.brand_id, cur_trx, prev_trx,
  sum(CASE WHEN coalesce(v.in_volume, false) THEN cur_trx ELSE 0 END) OVER w AS {prefix}cur_trx,
  sum(CASE WHEN coalesce(v.in_volume, false) THEN prev_trx ELSE 0 END) OVER w AS {prefix}prev_trx
FROM rows r LEFT JOIN vol v ON v.market_id = r.market_id AND v.brand_id = r.brand_id
WINDOW w AS (PARTITION BY {grp.replace("market_id", "r.market_id")})"""


MARKET_TOTALS_SQL = _totals_sql([], "mkt_")
PAYER_MARKET_TOTALS_SQL = _totals_sql(["payer_id", "pay_type"], "pmkt_")

SUMMARY_TERRITORY_MAX_SQL = """
WITH detail AS (SELECT customer_id, territory_id, brand_id, sale_date, sum(trx) AS trx FROM rx_weekly GROUP BY ALL),
smap AS (SELECT DISTINCT territory_id, team_id AS summary_team_id, geo_id AS summary_territory_id
         FROM geo_closure WHERE hierarchy_type = 'SUMMARY')
SELECT summary_team_id, summary_territory_id, customer_id, brand_id, sale_date, max(trx) AS trx,
       count(DISTINCT d.territory_id) AS territories
FROM detail d JOIN smap s ON s.territory_id = d.territory_id
GROUP BY summary_team_id, summary_territory_id, customer_id, brand_id, sale_date"""

SEGMENT_ENRICHMENT_SQL = """
WITH fam AS (SELECT DISTINCT market_id, brand_id, family_id FROM brand_families),
rows AS (
  SELECT DISTINCT f.customer_id, f.market_id, fam.family_id, f.market_specialty
  FROM rx_weekly f JOIN fam ON fam.market_id = f.market_id AND fam.brand_id = f.brand_id
  WHERE f.customer_id IS NOT NULL
),
seg AS (SELECT kind, trim(value) AS cust, market_id, attr2, attr1 FROM rule_config WHERE enabled)
SELECT DISTINCT r.customer_id, r.market_id, r.family_id,
  coalesce(r.market_specialty, 'All Other Specialties') AS market_specialty,
  coalesce((SELECT min(attr1) FROM seg WHERE kind = 'CUSTOMER_GROUP' AND cust = CAST(r.customer_id AS VARCHAR)
            AND seg.market_id = r.market_id), 'UN-SEGMENTED') AS customer_group,
  coalesce((SELECT min(attr1) FROM seg WHERE kind = 'BEHAVIOUR_SEGMENT' AND cust = CAST(r.customer_id AS VARCHAR)
            AND seg.market_id = r.market_id AND seg.attr2 = r.family_id), 'No Tier') AS behaviour_segment,
  coalesce((SELECT min(attr1) FROM seg WHERE kind = 'PRIORITY_SEGMENT' AND cust = CAST(r.customer_id AS VARCHAR)
            AND seg.market_id = r.market_id AND seg.attr2 = r.family_id), 'UN-SEGMENTED') AS priority_segment
FROM rows r"""

BRIDGE_MEMBERSHIP_FLAG_SQL = """
WITH members AS (SELECT DISTINCT TRY_CAST(trim(value) AS BIGINT) AS customer_id FROM rule_config
                 WHERE kind = 'BRIDGE_MEMBER' AND enabled AND regexp_matches(trim(value), '^[+-]?[0-9]+$'))
SELECT customer_id, customer_id IN (SELECT customer_id FROM members WHERE customer_id IS NOT NULL) AS is_bridge,
       count(*) AS records
FROM rx_weekly WHERE customer_id IS NOT NULL GROUP BY customer_id"""

TERRITORY_BRAND_SHARE_SQL = """
WITH b AS (SELECT territory_id, market_id, sale_date, brand_id, coalesce(sum(trx), 0) AS trx FROM rx_weekly GROUP BY ALL),
vol AS (SELECT market_id, brand_id, bool_or(in_market_volume) AS in_volume FROM brand_families GROUP BY ALL),
j AS (
  SELECT b.*, coalesce(v.in_volume, false) AS in_volume,
    sum(CASE WHEN coalesce(v.in_volume, false) THEN b.trx ELSE 0 END)
      OVER (PARTITION BY b.territory_id, b.market_id, b.sale_date) AS market_trx
  FROM b LEFT JOIN vol v ON v.market_id = b.market_id AND v.brand_id = b.brand_id
)
SELECT territory_id, market_id, sale_date, brand_id, trx, market_trx,
       CASE WHEN in_volume AND market_trx <> 0 THEN trx / market_trx END AS share
FROM j"""
