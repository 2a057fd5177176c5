"""Streaming reports: feed totals as records arrive, and the customer dimension from change streams."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.context import DEFAULT_RUN, RunContext
from rxmart.jobs.dimensions import CHANGE_ORDER, KEY, shared_columns, tracked_columns
from rxmart.operators.eligibility import opted_in
from rxmart.session import scratch_path
from rxmart.sources.tables import Tables, register_table
from rxmart.streaming import dimensions as sd
from rxmart.streaming import feeds


def rx_stream_weekly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Weekly market and brand totals of distinct records, maintained from the streamed feed."""
    t = Tables(spark, root)
    out = feeds.weekly_totals_stream(spark, t.path("rx_weekly"), scratch_path(spark, "rx_totals"),
                                     scratch_path(spark, "rx_totals_ckpt"))
    return out.select("market_id", "brand_id", "sale_date", "records", "trx")


def rx_stream_late_cutoff(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Streamed weekly totals that leave out records loaded too long after their sale week."""
    t = Tables(spark, root)
    out = feeds.late_cutoff_stream(spark, t.path("rx_weekly"), scratch_path(spark, "rx_late"),
                                   scratch_path(spark, "rx_late_ckpt"), run.allowed_lateness_days)
    return out.select("market_id", "sale_date", "records", "trx", "dropped")


def prescriber_change_stream(spark: SparkSession, root: str) -> DataFrame:
    """The prescriber dimension upserted from streamed change records."""
    t = Tables(spark, root)
    base = t.prescribers.select(*shared_columns(t))
    return sd.change_stream_upsert(spark, base, t.path("prescriber_updates"), scratch_path(spark, "prescriber_dim"),
                                   scratch_path(spark, "prescriber_dim_ckpt"), KEY, CHANGE_ORDER)


def prescriber_history_stream(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """The full versioned prescriber history built from the streamed change records."""
    t = Tables(spark, root)
    log = sd.append_change_log(spark, t.path("prescriber_updates"), scratch_path(spark, "prescriber_changes"),
                               scratch_path(spark, "prescriber_changes_ckpt"))
    hist = sd.history_from_changes(t.prescribers, log, KEY, tracked_columns(t), "updated_at", "change_id",
                                   run.open_end)
    return hist


def new_writer_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Opted-in prescribers with their first new-to-brand sale of each brand, from the streamed feed."""
    t = Tables(spark, root)
    people = opted_in(t.prescribers.where(F.col("customer_class") == "HCP"))
    feed = register_table(spark, t.path("nbrx_weekly"), f"nbrx_weekly_{uuid.uuid4().hex[:10]}")
    out = feeds.first_sales_stream(spark, feed, people, scratch_path(spark, "first_sales"), scratch_path(spark, "first_sales_ckpt"))
    return out.select("customer_id", "brand_id", "first_sale_date", "territory_id", "first_nbrx")


NEW_WRITER_ALERTS_SQL = """
WITH counted AS (
  SELECT DISTINCT n.* FROM nbrx_weekly n
  WHERE nbrx > 0 AND customer_id IN (SELECT customer_id FROM prescribers WHERE customer_class = 'HCP' AND NOT opted_out)
),
per_territory AS (
  SELECT customer_id, brand_id, sale_date, territory_id, sum(nbrx) AS first_nbrx FROM counted GROUP BY ALL
)
SELECT customer_id, brand_id, sale_date AS first_sale_date, territory_id, first_nbrx FROM per_territory
QUALIFY row_number() OVER (PARTITION BY customer_id, brand_id ORDER BY sale_date, territory_id) = 1"""

RX_STREAM_WEEKLY_TOTALS_SQL = """
SELECT market_id, brand_id, sale_date, count(*) AS records, sum(trx) AS trx
FROM (SELECT DISTINCT * FROM rx_weekly) GROUP BY market_id, brand_id, sale_date"""

RX_STREAM_LATE_CUTOFF_SQL = """
WITH d AS (SELECT DISTINCT * FROM rx_weekly)
SELECT market_id, sale_date, count(*) FILTER (WHERE load_date - sale_date <= 28) AS records,
       sum(trx) FILTER (WHERE load_date - sale_date <= 28) AS trx,
       count(*) FILTER (WHERE load_date - sale_date > 28) AS dropped
FROM d GROUP BY market_id, sale_date
HAVING count(*) FILTER (WHERE load_date - sale_date <= 28) > 0"""

_COLS = "customer_id, customer_name, customer_class, specialty_code, specialty_name, parent_id, status, city, state, opted_out"
_TRACKED = [c for c in _COLS.split(", ") if c != "customer_id"]

PRESCRIBER_CHANGE_STREAM_SQL = f"""
WITH delta AS (
  SELECT * FROM prescriber_updates
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT {_COLS}, updated_at FROM delta
UNION ALL
SELECT {_COLS}, updated_at FROM prescribers p WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.customer_id = p.customer_id)"""

PRESCRIBER_HISTORY_STREAM_SQL = f"""
WITH ev AS (
  SELECT {_COLS}, updated_at, CAST(NULL AS BIGINT) AS change_id FROM prescribers
  UNION ALL
  SELECT {", ".join(f"u.{c}" for c in _COLS.split(", "))}, u.updated_at, u.change_id
  FROM prescriber_updates u LEFT JOIN prescribers p ON p.customer_id = u.customer_id
  WHERE p.customer_id IS NULL OR u.updated_at > p.updated_at
),
seq AS (
  SELECT *, row_number() OVER w AS pos,
    {", ".join(f"lag({c}) OVER w AS p_{c}" for c in _TRACKED)}
  FROM ev WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at, change_id NULLS FIRST)
),
eff AS (
  SELECT * FROM seq WHERE pos = 1 OR NOT ({" AND ".join(f"{c} IS NOT DISTINCT FROM p_{c}" for c in _TRACKED)})
)
SELECT {_COLS}, updated_at AS start_ts,
  coalesce(lead(updated_at) OVER w, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS end_ts,
  lead(updated_at) OVER w IS NULL AS is_active, change_id
FROM eff WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at, change_id NULLS FIRST)"""
