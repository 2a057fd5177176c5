"""Feed ingestion: schema check, record screening, accepted store and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from rxmart.sources.sinks import write_parquet
from rxmart.sources.tables import require_columns

# Columns the weekly prescription feed must carry, with their types.
RX_REQUIRED = {
    "customer_id": LongType(), "territory_id": StringType(), "product_id": StringType(),
    "brand_id": StringType(), "market_id": StringType(), "sale_date": DateType(),
    "load_date": DateType(), "trx": DoubleType(),
}


def _blank(c: str) -> Column:
    return F.coalesce(F.trim(F.col(c)) == "", F.lit(False))


def rx_reject_reason() -> Column:
    """The first failing screen of a record, in a fixed order; NULL when the record is accepted."""
    return (F.when(F.col("customer_id").isNull(), F.lit("missing_customer"))
            .when(F.col("trx").isNull(), F.lit("missing_trx"))
            .when(F.col("sale_date") > F.col("load_date"), F.lit("future_sale"))
            .when(_blank("territory_id") | _blank("product_id") | _blank("market_id"), F.lit("blank_key")))


def ingest_rx(spark: SparkSession, feed: DataFrame, out: str) -> tuple[str, str]:
    """Check the schema, then store accepted records by load date and rejected ones in a quarantine.

    The schema check reads no rows. Accepted records are stored unchanged in
    ``{out}/accepted``, rejected ones with their reject_reason in
    ``{out}/rejected``, both partitioned by load date. Read them with a schema:
    a clean feed leaves the quarantine without files.
    """
    require_columns(feed, RX_REQUIRED, "rx feed")
    screened = feed.withColumn("reject_reason", rx_reject_reason())
    outputs = {"accepted": screened.where("reject_reason IS NULL").drop("reject_reason"),
               "rejected": screened.where("reject_reason IS NOT NULL")}
    for name, rows in outputs.items():
        write_parquet(rows.hint("rebalance", "load_date"), f"{out}/{name}", ["load_date"])
    return f"{out}/accepted", f"{out}/rejected"
