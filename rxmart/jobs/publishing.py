"""Publishing jobs: partition replacement, single-write replacement and feed ingestion."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.jobs.rollups import reporting_grain
from rxmart.operators.eligibility import market_shard
from rxmart.operators.quality import current_records
from rxmart.operators.rollups import summary_map
from rxmart.session import scratch_path
from rxmart.sources.ingest import ingest_rx
from rxmart.sources.sinks import add_partitions, overwrite_partitions, replace_table, truncate_table
from rxmart.sources.tables import Tables, register_table, scan_cycle

CYCLE_PARTITIONS = ["data_date", "cycle_id"]


def publish_cycles(spark: SparkSession, specialty: DataFrame, target: str, cycles: list[str]) -> DataFrame:
    """Write each cycle in turn, replacing only the partitions present in that write; read the target back."""
    for cycle in cycles:
        overwrite_partitions(scan_cycle(specialty, cycle), target, CYCLE_PARTITIONS)
    return spark.read.schema(specialty.schema).parquet(target)


def performance_cycle_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish two cycles, re-publish the second; other cycles stay untouched."""
    specialty = Tables(spark, root).specialty_weekly
    target = scratch_path(spark, "performance_fact")
    back = publish_cycles(spark, specialty, target, ["C2026W51", "C2026W52", "C2026W52"])
    return back.groupBy(*CYCLE_PARTITIONS).agg(F.count(F.lit(1)).alias("row_count"),
                                               F.sum("cur_units").alias("cur_units"))


def detail_and_summary(facts: DataFrame, closure: DataFrame) -> DataFrame:
    """Weekly records as ``level`` DETAIL, and as SUMMARY the largest territory value per summary territory and record key."""
    keys = ["customer_id", "market_id", "brand_id", "product_id", "plan_id", "channel_id", "source_id", "sale_date"]
    measures = [f.name for f in facts.schema if f.dataType.typeName() == "double"]
    territories = facts.groupBy(*keys, "territory_id").agg(*[F.sum(m).alias(m) for m in measures], F.max("load_date").alias("load_date"))
    summary = territories.join(summary_map(closure), "territory_id").groupBy(
        *keys, F.col("summary_team_id").alias("team_id"), F.col("summary_territory_id").alias("territory_id")).agg(
        *[F.max(c).alias(c) for c in [*measures, "load_date"]])
    return facts.withColumn("level", F.lit("DETAIL")).unionByName(summary.withColumn("level", F.lit("SUMMARY")), allowMissingColumns=True)


def territory_fact_publish(spark: SparkSession, root: str, cutoff: str = "2026-01-01") -> DataFrame:
    """Replace a published table's rows with this run's detail and summary rows in one write; its detail rows per week."""
    t = Tables(spark, root)
    table = f"territory_fact_{uuid.uuid4().hex[:10]}"
    current = F.col("sale_date") >= F.lit(cutoff).cast("date")
    detail_and_summary(t.rx_weekly.where(~current), t.geo_closure).write.saveAsTable(table)
    replace_table(spark, detail_and_summary(t.rx_weekly.where(current), t.geo_closure), table)
    return spark.table(table).where("level = 'DETAIL'").groupBy("sale_date").agg(F.count(F.lit(1)).alias("row_count"), F.sum("trx").alias("trx"))


def rx_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected record counts per load date after screening the weekly feed."""
    feed = Tables(spark, root).rx_weekly
    accepted_path, rejected_path = ingest_rx(spark, feed, scratch_path(spark, "rx_ingest"))
    accepted = spark.read.schema(feed.schema).parquet(accepted_path).groupBy("load_date").agg(F.count(F.lit(1)).alias("accepted"))
    rejected = spark.read.schema(feed.schema).parquet(rejected_path).groupBy("load_date").agg(F.count(F.lit(1)).alias("rejected"))
    out = accepted.join(rejected, "load_date", "full")
    return out.select(F.col("load_date").cast("date").alias("load_date"),
                      F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
                      F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"))


def publish_shard(spark: SparkSession, source: str, target: str, market: str) -> None:
    """Roll up one market of the ``source`` table to the reporting grain and add it to the ``target`` table.

    ``target`` is partitioned by market_id. A shard that runs again replaces its own rows and no others.
    """
    rows = reporting_grain(market_shard(spark.table(source), [market]))
    add_partitions(spark, rows, target, stands_for=[(market,)])


def publish_markets(spark: SparkSession, source: str, target: str) -> list[str]:
    """A complete run, market by market. The target is emptied first, so markets that are no longer delivered disappear."""
    truncate_table(spark, target)
    markets = sorted(r.market_id for r in spark.table(source).select("market_id").distinct().collect())
    for market in markets:
        publish_shard(spark, source, target, market)
    return markets


def market_shard_append(spark: SparkSession, root: str) -> DataFrame:
    """Publish the weekly facts market by market into one table, then the first market again; totals per market."""
    run = uuid.uuid4().hex[:10]
    source = register_table(spark, Tables(spark, root).path("rx_weekly"), f"rx_weekly_{run}")
    target = f"weekly_facts_{run}"
    spark.createDataFrame([], reporting_grain(spark.table(source)).schema).write.partitionBy("market_id").saveAsTable(target)
    for market in publish_markets(spark, source, target)[:1]:
        publish_shard(spark, source, target, market)
    return spark.table(target).groupBy("market_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("records").alias("records"), F.sum("trx").alias("trx"))


def weekly_totals(facts: DataFrame) -> DataFrame:
    """Current records per sale week, market and brand."""
    return current_records(facts, ["market_id", "brand_id"]).groupBy("sale_date", "market_id", "brand_id").agg(
        F.sum("records").alias("records"), F.sum("nrx").alias("nrx"), F.sum("trx").alias("trx"))


def refresh_weeks(facts: DataFrame, load: DataFrame, target: str) -> None:
    """Recompute the published totals of the sale weeks that ``load`` touches; other weeks' files stay as they are."""
    weeks = load.select("sale_date").distinct()
    totals = weekly_totals(facts.join(weeks, "sale_date", "left_semi"))
    overwrite_partitions(totals.withColumn("refreshed", F.lit(True)), target, ["sale_date"])


def weekly_totals_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Weekly totals published before the latest load, then refreshed for the weeks that this load touches."""
    rx = Tables(spark, root).rx_weekly
    latest = F.col("load_date") == F.lit(rx.agg(F.max("load_date")).first()[0]).cast("date")
    target = scratch_path(spark, "weekly_totals")
    published = weekly_totals(rx.where(~latest)).withColumn("refreshed", F.lit(False))
    overwrite_partitions(published, target, ["sale_date"])
    refresh_weeks(rx, rx.where(latest), target)
    return spark.read.schema(published.schema).parquet(target).select(*published.columns)


MARKET_SHARD_APPEND_SQL = """
SELECT market_id, count(*) AS row_count, CAST(sum(records) AS BIGINT) AS records, sum(trx) AS trx
FROM (SELECT market_id, count(*) AS records, sum(trx) AS trx FROM rx_weekly
      GROUP BY customer_id, territory_id, market_id, brand_id, product_id, plan_id, channel_id, sale_date)
GROUP BY market_id"""

WEEKLY_TOTALS_REFRESH_SQL = """
WITH d AS (SELECT DISTINCT * FROM rx_weekly),
current AS (
  SELECT * FROM d QUALIFY load_date = max(load_date) OVER (
    PARTITION BY customer_id, territory_id, product_id, plan_id, channel_id, source_id, sale_date)
)
SELECT sale_date, market_id, brand_id, count(*) AS records, sum(nrx) AS nrx, sum(trx) AS trx,
  sale_date IN (SELECT sale_date FROM d WHERE load_date = (SELECT max(load_date) FROM d)) AS refreshed
FROM current GROUP BY sale_date, market_id, brand_id"""

PERFORMANCE_CYCLE_PUBLISH_SQL = """
SELECT data_date, cycle_id, count(*) AS row_count, sum(cur_units) AS cur_units
FROM specialty_weekly GROUP BY data_date, cycle_id"""

TERRITORY_FACT_PUBLISH_SQL = """
SELECT sale_date, count(*) AS row_count, sum(trx) AS trx
FROM rx_weekly WHERE sale_date >= DATE '2026-01-01' GROUP BY sale_date"""

RX_FEED_INGEST_SQL = """
WITH s AS (
  SELECT load_date,
    customer_id IS NULL OR trx IS NULL OR sale_date > load_date
    OR coalesce(trim(territory_id) = '', false) OR coalesce(trim(product_id) = '', false)
    OR coalesce(trim(market_id) = '', false) AS rejected
  FROM rx_weekly
)
SELECT load_date, count(*) FILTER (WHERE NOT rejected) AS accepted, count(*) FILTER (WHERE rejected) AS rejected
FROM s GROUP BY load_date"""
