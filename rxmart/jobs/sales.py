"""Reports that explain published sales: volume deciles, restated history and what the rules remove."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.context import DEFAULT_RUN, RunContext
from rxmart.jobs.dimensions import KEY, tracked_columns
from rxmart.jobs.streams import PRESCRIBER_HISTORY_STREAM_SQL
from rxmart.operators import blocking as b
from rxmart.operators import eligibility as e
from rxmart.operators import periods as p
from rxmart.operators import rollups as ro
from rxmart.operators import rules as r
from rxmart.operators.analytics import volume_deciles
from rxmart.operators.forecast import weekly_forecast
from rxmart.operators.quality import current_records
from rxmart.plans import territory_sales as ts
from rxmart.sources.sinks import materialize
from rxmart.sources.tables import Tables
from rxmart.streaming.dimensions import history_from_changes

RULE_COLUMNS = ["territory_id", "market_id", "team_id", "channel_id", "product_id", "product_level"]


def prescriber_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Each market's prescribers in ten groups of equal volume over the current 52 weeks."""
    t = Tables(spark, root)
    year = p.select_buckets(t.time_buckets, "TERR_SALES", "RX", "CURR").where(F.col("bucket_code") == "R52W")
    people = t.prescribers.where(F.col("customer_class") == "HCP").select("customer_id")
    records = p.assign_buckets(t.rx_weekly, year, bucket_cols=["bucket_code"]).drop("bucket_code")
    volumes = current_records(records.join(people, "customer_id", "left_semi"), ["market_id"]).groupBy("market_id", "customer_id").agg(
        F.coalesce(F.sum("trx"), F.lit(0.0)).alias("volume"))
    return volume_deciles(volumes, "market_id", "customer_id")


def states_then_and_now(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Records and volume per market, the prescriber's state at the sale and the state today.

    ``versions`` has a row per customer_id and validity period. A sale before the first period takes its
    state; customers without versions have none. Sales are summed per customer and week before the join.
    """
    sums = facts.groupBy("customer_id", "market_id", "sale_date").agg(
        F.count(F.lit(1)).alias("records"), F.sum("trx").alias("trx"))
    periods = versions.select(F.col("customer_id").alias("_id"), F.col("state").alias("_state"),
                              F.unix_micros("start_ts").alias("_start"), F.unix_micros("end_ts").alias("_end"))
    ends = versions.groupBy("customer_id").agg(
        F.min(F.struct("start_ts", "change_id", "state")).alias("_first"), F.max_by("state", "is_active").alias("state_now"))
    at = F.unix_date("sale_date").cast("long") * 86_400_000_000
    held = (F.col("customer_id") == F.col("_id")) & (F.col("_start") <= at) & (at < F.col("_end"))
    joined = sums.join(periods, held, "left").join(ends, "customer_id", "left")
    then = F.when(F.col("_id").isNotNull(), F.col("_state")).otherwise(F.col("_first.state"))
    return joined.groupBy("market_id", then.alias("state_then"), "state_now").agg(
        F.sum("records").alias("records"), F.coalesce(F.sum("trx"), F.lit(0.0)).alias("trx"))


def sales_as_was_as_is(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Sales by the prescriber's state at the time of sale and by today's."""
    t = Tables(spark, root)
    versions = history_from_changes(t.prescribers, t.prescriber_updates, KEY, tracked_columns(t), "updated_at", "change_id", run.open_end)
    return states_then_and_now(t.rx_weekly, versions)


def sales_reconciliation(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Delivered volume per bucket and market by the first rule of the territory sales job that removes it.

    The rules before blocking look at few columns, so they run on records summed by these. Only blocking
    needs single records; it runs on those that the earlier rules leave, as in the job itself.
    """
    inp = ts.TerritoryInputs.from_tables(Tables(spark, root))
    buckets = p.select_buckets(inp.buckets, "TERR_SALES", "RX", "CURR")

    def summed(records: DataFrame, *more: str) -> DataFrame:
        return p.assign_buckets(records, buckets, bucket_cols=["bucket_code"]).groupBy("bucket_code", *RULE_COLUMNS, *more).agg(
            F.count(F.lit(1)).alias("records"), F.sum("trx").alias("trx"))

    def numbered(rows: DataFrame, name: str) -> DataFrame:
        return materialize(rows.withColumn("_id", F.monotonically_increasing_id()), spark, name)

    def removed(before: DataFrame, after: DataFrame, outcome: str) -> DataFrame:
        gone = before.join(after.select("_id"), "_id", "left_anti")
        return gone.select("bucket_code", "market_id", F.lit(outcome).alias("outcome"), "records", "trx")

    delivered = numbered(summed(inp.rx), "delivered")
    universe = e.restrict_to_universe(delivered, r.universe(inp.cfg))
    channel = e.exclude_team_channels(universe, r.channel_exclusions(inp.cfg))
    grain = e.route_product_grain(channel, r.marked_markets(inp.cfg, "PRODUCT_GRAIN_MARKET"), inp.families)
    flagged = ts.flag_rx(ts.filter_feed(inp.rx, inp, run, False), inp, run).withColumn("_kept", b.kept_condition())
    left = numbered(summed(flagged, "_kept"), "eligible")
    bucket = p.bucket_market_filter(left, r.bucket_markets(inp.cfg))
    family = bucket.join(ro.map_brand_family(bucket, inp.families).select("_id"), "_id", "left_semi")
    rest = family.select("bucket_code", "market_id", F.when(F.col("_kept"), "published").otherwise("blocked").alias("outcome"), "records", "trx")
    parts = [removed(delivered, universe, "universe"), removed(universe, channel, "channel"), removed(channel, grain, "product_grain"),
             removed(left, bucket, "bucket_market"), removed(bucket, family, "no_family")]
    for part in parts:
        rest = rest.unionByName(part)
    return rest.groupBy("bucket_code", "market_id", "outcome").agg(
        F.sum("records").alias("records"), F.coalesce(F.sum("trx"), F.lit(0.0)).alias("trx"))


def new_writer_retention(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Of the prescribers who started to write a brand in a month, how many write it in each month since."""
    t = Tables(spark, root)
    people = e.opted_in(t.prescribers.where(F.col("customer_class") == "HCP")).select("customer_id")
    month = lambda c: F.trunc(c, "month")
    writers = t.nbrx_weekly.where("nbrx > 0").join(people, "customer_id", "left_semi").groupBy("customer_id", "brand_id").agg(
        month(F.min("sale_date")).alias("cohort_month"))
    last = month(F.lit(run.report_week))
    since = lambda late, early: F.months_between(late, early).cast("int")
    sizes = writers.where(F.col("cohort_month") <= last).groupBy("brand_id", "cohort_month").agg(F.count(F.lit(1)).alias("writers"))
    cells = sizes.withColumn("months_since", F.explode(F.sequence(F.lit(0), since(last, F.col("cohort_month")))))
    written = current_records(t.rx_weekly, ["brand_id"]).groupBy("customer_id", "brand_id", month("sale_date").alias("month")).agg(
        F.sum("trx").alias("trx")).where("trx > 0")
    active = writers.join(written, ["customer_id", "brand_id"]).withColumn("months_since", since(F.col("month"), F.col("cohort_month"))) \
        .groupBy("brand_id", "cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active"))
    found = cells.join(active, ["brand_id", "cohort_month", "months_since"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return found.select("brand_id", "cohort_month", "months_since", "writers", "active", (F.col("active") / F.col("writers")).alias("retention"))


def territory_trx_forecast(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Weekly volume of each brand and market per territory for the quarter after the reporting week."""
    series = ["territory_id", "market_id", "brand_id"]
    totals = current_records(Tables(spark, root).rx_weekly, ["market_id", "brand_id"]).groupBy(*series, "sale_date").agg(F.sum("trx").alias("trx"))
    return weekly_forecast(totals, series, run.report_week, weeks=104, ahead=13)


NEW_WRITER_RETENTION_SQL = """
WITH writers AS (
  SELECT customer_id, brand_id, date_trunc('month', min(sale_date))::DATE AS cohort_month FROM nbrx_weekly
  WHERE nbrx > 0 AND customer_id IN (SELECT customer_id FROM prescribers WHERE customer_class = 'HCP' AND NOT opted_out) GROUP BY ALL
),
current AS (
  SELECT * FROM (SELECT DISTINCT * FROM rx_weekly) QUALIFY load_date = max(load_date) OVER (
    PARTITION BY customer_id, territory_id, product_id, plan_id, channel_id, source_id, sale_date)
),
written AS (
  SELECT customer_id, brand_id, date_trunc('month', sale_date)::DATE AS written_month FROM current GROUP BY ALL HAVING sum(trx) > 0
),
sizes AS (SELECT brand_id, cohort_month, count(*) AS writers FROM writers WHERE cohort_month <= DATE '2026-12-01' GROUP BY ALL),
cells AS (SELECT *, unnest(range(0, datediff('month', cohort_month, DATE '2026-12-01') + 1)) AS months_since FROM sizes)
SELECT c.brand_id, c.cohort_month, CAST(c.months_since AS INTEGER) AS months_since, c.writers, count(m.customer_id) AS active, count(m.customer_id) / c.writers AS retention
FROM cells c LEFT JOIN (SELECT * FROM writers JOIN written USING (customer_id, brand_id)) m
  ON m.brand_id = c.brand_id AND m.cohort_month = c.cohort_month AND datediff('month', c.cohort_month, m.written_month) = c.months_since
GROUP BY c.brand_id, c.cohort_month, c.months_since, c.writers"""

PRESCRIBER_DECILES_SQL = """
WITH current AS (
  SELECT * FROM (SELECT DISTINCT * FROM rx_weekly) QUALIFY load_date = max(load_date) OVER (
    PARTITION BY customer_id, territory_id, product_id, plan_id, channel_id, source_id, sale_date)
),
volumes AS (
  SELECT c.market_id, c.customer_id, coalesce(sum(c.trx), 0) AS volume
  FROM current c JOIN time_buckets b ON c.sale_date BETWEEN b.start_date AND b.end_date
   AND b.app = 'TERR_SALES' AND b.source = 'RX' AND b.bucket_code = 'R52W' AND b.side = 'CURR'
  WHERE c.customer_id IN (SELECT customer_id FROM prescribers WHERE customer_class = 'HCP')
  GROUP BY c.market_id, c.customer_id
)
SELECT market_id, customer_id, volume, CASE WHEN volume <= 0 THEN 0 ELSE CAST(10 - floor(10 * coalesce(sum(volume) FILTER (WHERE volume > 0) OVER (
    PARTITION BY market_id ORDER BY volume DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
  / sum(volume) FILTER (WHERE volume > 0) OVER (PARTITION BY market_id)) AS INTEGER) END AS decile
FROM volumes"""

SALES_AS_WAS_AS_IS_SQL = f"""
WITH v AS ({PRESCRIBER_HISTORY_STREAM_SQL}),
first_state AS (SELECT customer_id, state FROM v QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_ts, change_id NULLS FIRST) = 1)
SELECT f.market_id, CASE WHEN v.customer_id IS NULL THEN o.state ELSE v.state END AS state_then, n.state AS state_now,
  count(*) AS records, coalesce(sum(f.trx), 0) AS trx
FROM rx_weekly f
LEFT JOIN v ON v.customer_id = f.customer_id AND v.start_ts <= CAST(f.sale_date AS TIMESTAMPTZ) AND CAST(f.sale_date AS TIMESTAMPTZ) < v.end_ts
LEFT JOIN first_state o ON o.customer_id = f.customer_id
LEFT JOIN (SELECT customer_id, state FROM v WHERE is_active) n ON n.customer_id = f.customer_id
GROUP BY ALL"""
