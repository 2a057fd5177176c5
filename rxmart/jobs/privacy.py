"""Privacy: stored sales in which customers who opted out can no longer be identified."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.jobs.dimensions import prescriber_scd1_merge
from rxmart.session import scratch_path
from rxmart.sources.sinks import materialize, write_parquet
from rxmart.sources.tables import Tables

# Tables that name customers, each with the measure that must stay complete.
SALES_TABLES = {"rx_weekly": "trx", "nbrx_weekly": "nbrx", "rx_monthly": "trx", "specialty_weekly": "cur_units", "purchases": "units"}
IDENTITY = ["customer_id", "customer_name", "parent_id"]


def opt_outs(customers: DataFrame) -> DataFrame:
    return customers.where("opted_out = true and customer_id is not null").select("customer_id").distinct()


def with_hits(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``_own`` and ``_parent``: whether a row's customer, or its parent account, is among ``ids``."""
    for column, hit in (("customer_id", "_own"), ("parent_id", "_parent")):
        if column in rows.columns:
            known = ids.select(F.col("customer_id").alias(column), F.lit(True).alias(hit))
            rows = rows.join(known, column, "left").withColumn(hit, F.coalesce(hit, F.lit(False)))
        else:
            rows = rows.withColumn(hit, F.lit(False))
    return rows


def masked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows without what identifies the customers ``ids``; columns, types and all other values stay.

    A row of such a customer loses its id, name and parent; in other rows a parent that is such a customer is removed.
    """
    gone = {c: F.col("_own") | F.col("_parent") if c == "parent_id" else F.col("_own") for c in IDENTITY}
    return with_hits(rows, ids).select(*[F.when(~gone[c], F.col(c)).alias(c) if c in gone else F.col(c) for c in rows.columns])


def opt_out_masking(spark: SparkSession, root: str) -> DataFrame:
    """Masked copies of all sales tables, read back: rows, masked rows, customers left and volume per territory."""
    t = Tables(spark, root)
    ids = materialize(opt_outs(prescriber_scd1_merge(spark, root)), spark, "opt_outs")

    def summary(name: str, measure: str) -> DataFrame:
        copy = spark.read.parquet(write_parquet(masked(t[name], ids), scratch_path(spark, f"{name}_masked")))
        changed = with_hits(t[name], ids).groupBy("territory_id").agg(F.count_if(F.col("_own") | F.col("_parent")).alias("masked_rows"))
        totals = copy.groupBy("territory_id").agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("customer_id").alias("customers"), F.sum(measure).alias("volume"))
        return totals.alias("a").join(changed.alias("b"), F.col("a.territory_id").eqNullSafe(F.col("b.territory_id"))).select(
            F.lit(name).alias("table_name"), "a.territory_id", "row_count", "masked_rows", "customers", "volume")

    return reduce(DataFrame.unionByName, [summary(*entry) for entry in SALES_TABLES.items()])


def _summary_sql(name: str, measure: str) -> str:
    own = "customer_id IN (SELECT customer_id FROM gone)"
    hit = f"({own} OR parent_id IN (SELECT customer_id FROM gone))" if name == "specialty_weekly" else own
    return (f"SELECT '{name}' AS table_name, territory_id, count(*) AS row_count, count(*) FILTER (WHERE {hit}) AS masked_rows, "
            f"count(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM gone)) AS customers, sum({measure}) AS volume FROM {name} GROUP BY territory_id")


OPT_OUT_MASKING_SQL = f"""
WITH latest AS (
  SELECT customer_id, opted_out FROM prescriber_updates QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) = 1
),
gone AS (
  SELECT customer_id FROM latest WHERE opted_out
  UNION SELECT customer_id FROM prescribers WHERE opted_out AND customer_id NOT IN (SELECT customer_id FROM latest)
)
{" UNION ALL ".join(_summary_sql(*entry) for entry in SALES_TABLES.items())}"""
