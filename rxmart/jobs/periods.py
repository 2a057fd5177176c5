"""Time bucket, factor and period reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.functions import date_int, date_text, round_half_even
from rxmart.operators import periods as p
from rxmart.operators import rules as r
from rxmart.sources.tables import Tables

RX_BUCKETS = ("TERR_SALES", "RX")


def rx_buckets(t: Tables) -> DataFrame:
    return p.select_buckets(t.time_buckets, *RX_BUCKETS)


def bucket_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Records per time bucket whose inclusive range holds their sale date."""
    t = Tables(spark, root)
    rows = p.assign_buckets(t.rx_weekly, rx_buckets(t))
    return rows.groupBy("bucket_id").agg(F.count(F.lit(1)).alias("records"), F.sum("trx").alias("trx"))


def factor_application(spark: SparkSession, root: str) -> DataFrame:
    """Counts and units scaled by the factors valid on each sale date, per market and product."""
    t = Tables(spark, root)
    rows = p.apply_factors(t.rx_weekly, t.brand_factors)
    return rows.groupBy("market_id", "product_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("nrx").alias("nrx"), F.sum("trx").alias("trx"),
        F.sum("nrx_eq_units").alias("nrx_eq_units"), F.sum("trx_eq_units").alias("trx_eq_units"))


def factor_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """Markets and products with overlapping factor ranges; empty means the table passes."""
    return p.factor_overlaps(Tables(spark, root).brand_factors)


def factor_overlap_impact(spark, root: str) -> DataFrame:
    """Weekly records that overlapping factor ranges affect, and how far applying every factor would inflate them."""
    t = Tables(spark, root)
    return p.overlap_impact(t.rx_weekly, t.brand_factors)


def buckets_for_source(spark: SparkSession, root: str) -> DataFrame:
    """Current-side buckets of the customer performance application."""
    b = p.select_buckets(Tables(spark, root).time_buckets, "CUST_PERF", "SPSD", "CURR")
    return b.select("bucket_id", "bucket_code", "start_date", "end_date")


def canonical_bucket_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each bucket's lowest id of its code."""
    return p.canonical_bucket_ids(Tables(spark, root).time_buckets).select("bucket_id", "canonical_id")


def bucket_order_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each bucket code's current side has its lowest id."""
    return p.bucket_order(Tables(spark, root).time_buckets)


def bucket_market_filter(spark: SparkSession, root: str) -> DataFrame:
    """Bucketed records per bucket and market after limiting configured buckets to their markets."""
    t = Tables(spark, root)
    rows = p.assign_buckets(t.rx_weekly, rx_buckets(t))
    kept = p.bucket_market_filter(rows, r.bucket_markets(t.rule_config))
    return kept.groupBy("bucket_id", "market_id").agg(F.count(F.lit(1)).alias("records"), F.sum("trx").alias("trx"))


def current_bucket_filter(spark: SparkSession, root: str) -> DataFrame:
    """Specialty rows of current-side buckets only."""
    t = Tables(spark, root)
    kept = p.current_buckets_only(t.specialty_weekly, t.time_buckets)
    return kept.groupBy("bucket_id").agg(F.count(F.lit(1)).alias("row_count"),
                                         F.sum("cur_units").alias("cur_units"),
                                         F.sum("prev_units").alias("prev_units"))


def period_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Current and previous period measures per customer, territory, market, brand and bucket code."""
    t = Tables(spark, root)
    rows = p.assign_buckets(t.rx_weekly, rx_buckets(t))
    out = p.period_pivot(rows, ["customer_id", "territory_id", "market_id", "brand_id"], ["nrx", "trx"])
    return out.select("customer_id", "territory_id", "market_id", "brand_id", "bucket_code",
                      "cur_nrx", "prev_nrx", "cur_trx", "prev_trx")


def sale_week_keys(spark: SparkSession, root: str) -> DataFrame:
    """Text and integer yyyymmdd keys of each sale week."""
    rx = Tables(spark, root).rx_weekly
    return rx.groupBy("sale_date").agg(F.count(F.lit(1)).alias("records")) \
        .select("sale_date", date_text("sale_date").alias("date_text"), date_int("sale_date").alias("date_int"),
                "records")


def factor_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Weekly records whose market and product have no factor valid on the sale date, per market and product.

    The complement of the overlap check: such records are reported unscaled
    (factor 1), which is right only when the product is meant to be unfactored.
    """
    t = Tables(spark, root)
    lists = p.factor_lists(t.brand_factors)
    d = F.col("sale_date")
    covered = F.exists(F.coalesce(F.col("_factors"), F.array()), lambda x: (x["s"] <= d) & (d <= x["e"]))
    rows = t.rx_weekly.join(lists, ["market_id", "product_id"],
                            "left")
    gaps = rows.where(~covered)
    return gaps.groupBy("market_id", "product_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("trx").alias("trx"),
        F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"),
        F.max(F.col("_factors").isNotNull()).alias("has_factors"))


def bucket_growth(spark: SparkSession, root: str) -> DataFrame:
    """Current versus previous period volume and growth per market, brand and bucket code."""
    t = Tables(spark, root)
    rows = p.assign_buckets(t.rx_weekly, rx_buckets(t), bucket_cols=["bucket_code", "side"])
    out = p.period_pivot(rows, ["market_id", "brand_id"], ["trx"])
    growth = F.when(F.col("prev_trx") != 0, F.try_divide(F.col("cur_trx") - F.col("prev_trx"), F.col("prev_trx")) * 100)
    return out.select("market_id", "brand_id", "bucket_code", "cur_trx", "prev_trx",
                      round_half_even(growth, 1).alias("growth_pct"))


_RX_BUCKETED = """
bucketed AS (
  SELECT f.*, b.bucket_id, b.bucket_code, b.side
  FROM rx_weekly f JOIN time_buckets b
    ON b.app = 'TERR_SALES' AND b.source = 'RX' AND f.sale_date BETWEEN b.start_date AND b.end_date
)"""

BUCKET_ASSIGNMENT_SQL = f"""WITH {_RX_BUCKETED}
SELECT bucket_id, count(*) AS records, sum(trx) AS trx FROM bucketed GROUP BY bucket_id"""

FACTOR_APPLICATION_SQL = """
WITH j AS (
  SELECT f.market_id, f.product_id, f.nrx, f.trx, f.nrx_units, f.trx_units, b.start_date AS fs,
         b.nrx_count, b.trx_count, b.nrx_unit, b.trx_unit
  FROM rx_weekly f LEFT JOIN brand_factors b
    ON b.market_id = f.market_id AND b.product_id = f.product_id
   AND f.sale_date >= b.start_date AND f.sale_date <= coalesce(b.end_date, DATE '9999-12-31')
)
SELECT market_id, product_id, count(*) AS records,
  sum(CASE WHEN fs IS NULL THEN nrx ELSE nrx * nrx_count END) AS nrx,
  sum(CASE WHEN fs IS NULL THEN trx ELSE trx * trx_count END) AS trx,
  sum(CASE WHEN fs IS NULL THEN nrx_units ELSE nrx_units * nrx_unit END) AS nrx_eq_units,
  sum(CASE WHEN fs IS NULL THEN trx_units ELSE trx_units * trx_unit END) AS trx_eq_units
FROM j GROUP BY market_id, product_id"""

FACTOR_OVERLAP_CHECK_SQL = """
WITH f AS (SELECT row_number() OVER () AS rid, market_id, product_id, start_date,
                  coalesce(end_date, DATE '9999-12-31') AS end_date FROM brand_factors),
pairs AS (
  SELECT a.rid, a.market_id, a.product_id, greatest(a.start_date, b.start_date) AS first_day
  FROM f a JOIN f b ON a.market_id = b.market_id AND a.product_id = b.product_id AND a.rid <> b.rid
   AND a.start_date <= b.end_date AND b.start_date <= a.end_date
)
SELECT market_id, product_id, count(DISTINCT rid) AS overlapping_rows, min(first_day) AS earliest_overlap
FROM pairs GROUP BY market_id, product_id"""

BUCKETS_FOR_SOURCE_SQL = """
SELECT bucket_id, bucket_code, start_date, end_date FROM time_buckets
WHERE app = 'CUST_PERF' AND source = 'SPSD' AND side = 'CURR'"""

CANONICAL_BUCKET_IDS_SQL = """
SELECT bucket_id, min(bucket_id) OVER (PARTITION BY app, source, bucket_code) AS canonical_id FROM time_buckets"""

BUCKET_ORDER_CHECK_SQL = """
SELECT app, source, bucket_code,
  min(bucket_id) FILTER (WHERE side = 'CURR') AS curr_id,
  min(bucket_id) FILTER (WHERE side = 'PREV') AS prev_id,
  coalesce(min(bucket_id) FILTER (WHERE side = 'CURR') IS NOT NULL AND
    (min(bucket_id) FILTER (WHERE side = 'PREV') IS NULL OR
     min(bucket_id) FILTER (WHERE side = 'CURR') < min(bucket_id) FILTER (WHERE side = 'PREV')), false) AS ok
FROM time_buckets GROUP BY app, source, bucket_code"""

BUCKET_MARKET_FILTER_SQL = f"""WITH {_RX_BUCKETED},
mapping AS (SELECT value AS bucket_code, market_id FROM rule_config WHERE kind = 'BUCKET_MARKET' AND enabled)
SELECT bucket_id, market_id, count(*) AS records, sum(trx) AS trx
FROM bucketed x
WHERE NOT EXISTS (SELECT 1 FROM mapping m WHERE m.bucket_code = x.bucket_code)
   OR EXISTS (SELECT 1 FROM mapping m WHERE m.bucket_code = x.bucket_code AND m.market_id = x.market_id)
GROUP BY bucket_id, market_id"""

CURRENT_BUCKET_FILTER_SQL = """
SELECT bucket_id, count(*) AS row_count, sum(cur_units) AS cur_units, sum(prev_units) AS prev_units
FROM specialty_weekly
WHERE bucket_id IN (SELECT bucket_id FROM time_buckets WHERE side = 'CURR')
GROUP BY bucket_id"""

PERIOD_PIVOT_SQL = f"""WITH {_RX_BUCKETED}
SELECT customer_id, territory_id, market_id, brand_id, bucket_code,
  coalesce(sum(nrx) FILTER (WHERE side = 'CURR'), 0) AS cur_nrx,
  coalesce(sum(nrx) FILTER (WHERE side = 'PREV'), 0) AS prev_nrx,
  coalesce(sum(trx) FILTER (WHERE side = 'CURR'), 0) AS cur_trx,
  coalesce(sum(trx) FILTER (WHERE side = 'PREV'), 0) AS prev_trx
FROM bucketed GROUP BY customer_id, territory_id, market_id, brand_id, bucket_code"""

SALE_WEEK_KEYS_SQL = """
SELECT sale_date, strftime(sale_date, '%Y%m%d') AS date_text,
       CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_int,
       count(*) AS records
FROM rx_weekly GROUP BY sale_date"""

FACTOR_COVERAGE_GAPS_SQL = """
SELECT f.market_id, f.product_id, count(*) AS records, sum(f.trx) AS trx, min(f.sale_date) AS first_sale,
       max(f.sale_date) AS last_sale,
       EXISTS (SELECT 1 FROM brand_factors b WHERE b.market_id = f.market_id AND b.product_id = f.product_id)
         AS has_factors
FROM rx_weekly f
WHERE NOT EXISTS (SELECT 1 FROM brand_factors b WHERE b.market_id = f.market_id AND b.product_id = f.product_id
                  AND f.sale_date >= b.start_date AND f.sale_date <= coalesce(b.end_date, DATE '9999-12-31'))
GROUP BY f.market_id, f.product_id"""

BUCKET_GROWTH_SQL = f"""WITH {_RX_BUCKETED},
p AS (
  SELECT market_id, brand_id, bucket_code,
    coalesce(sum(trx) FILTER (WHERE side = 'CURR'), 0) AS cur_trx,
    coalesce(sum(trx) FILTER (WHERE side = 'PREV'), 0) AS prev_trx
  FROM bucketed GROUP BY market_id, brand_id, bucket_code
)
SELECT market_id, brand_id, bucket_code, cur_trx, prev_trx,
       CASE WHEN prev_trx <> 0 THEN round_even((cur_trx - prev_trx) / prev_trx * 100 * 10, 0) / 10 END AS growth_pct
FROM p"""

FACTOR_OVERLAP_IMPACT_SQL = """
WITH f AS (
  SELECT *, row_number() OVER () AS factor, coalesce(trx_count, 1) AS scale, coalesce(end_date, DATE '9999-12-31') AS last_date FROM brand_factors
),
days AS (
  SELECT market_id, product_id, sale_date, count(*) AS factors, sum(scale) AS total,
    arg_max(scale, (start_date, last_date, nrx_count, nrx_unit, trx_count, trx_unit, nbrx_count)) AS used
  FROM (SELECT DISTINCT market_id, product_id, sale_date FROM rx_weekly) d JOIN f USING (market_id, product_id)
  WHERE sale_date BETWEEN start_date AND last_date GROUP BY ALL HAVING count(*) > 1
)
SELECT market_id, product_id, sale_date, factors, count(*) AS records, sum(trx * used) AS trx_used, sum(trx * total) AS trx_all
FROM rx_weekly JOIN days USING (market_id, product_id, sale_date) GROUP BY ALL"""
