"""Feed quality: current state of a re-delivered feed, restatements, late loads, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmart.functions import decimal_text
from rxmart.operators.enrich import geo_rows
from rxmart.operators.windows import spread_by

RECORD_KEY = ["customer_id", "territory_id", "product_id", "plan_id", "channel_id", "source_id", "sale_date"]


def distinct_records_by_key(facts: DataFrame, key: list[str] = RECORD_KEY) -> DataFrame:
    """Drop identical re-sent records.

    The rows are dealt by ``key`` once, into parts of bounded size. The de-duplication and what follows per key
    then need no further shuffle, and a task keeps one row for any number of identical copies.
    """
    return spread_by(facts, key).dropDuplicates()


def current_view(facts: DataFrame, key: list[str] = RECORD_KEY) -> DataFrame:
    """Per record key, the distinct records of its latest load, added up."""
    per_load = distinct_records_by_key(facts, key).groupBy(*key, "load_date").agg(
        F.count(F.lit(1)).alias("records"), F.sum("nrx").alias("nrx"), F.sum("trx").alias("trx"))
    latest = per_load.groupBy(*key).agg(
        F.max_by(F.struct("load_date", "records", "nrx", "trx"), F.col("load_date")).alias("_latest"))
    return latest.select(*key, "_latest.*")


def current_records(facts: DataFrame, also: list[str], key: list[str] = RECORD_KEY) -> DataFrame:
    """The distinct records of each key's latest load, added up per key and the columns of ``also``.

    Unlike ``current_view``, records of one key and load that differ in ``also`` (say their market)
    stay apart. The window sees the few loads of a key, already summed.
    """
    per_load = distinct_records_by_key(facts, key).groupBy(*key, *also, "load_date").agg(
        F.count(F.lit(1)).alias("records"), F.sum("nrx").alias("nrx"), F.sum("trx").alias("trx"))
    latest = F.max("load_date").over(Window.partitionBy(*key))
    return per_load.withColumn("_latest", latest).where(F.col("load_date") == F.col("_latest")).drop("_latest")


def restatements(facts: DataFrame, key: list[str] = RECORD_KEY, group: list[str] = ("sale_date", "brand_id")
                 ) -> DataFrame:
    """First-delivered versus latest volume per key, summed per sale week and brand."""
    per_key_cols = list(dict.fromkeys([*key, *group]))
    per_load = distinct_records_by_key(facts, key).groupBy(*per_key_cols, "load_date") \
        .agg(F.coalesce(F.sum("trx"), F.lit(0.0)).alias("trx"))
    per_key = per_load.groupBy(*per_key_cols).agg(
        F.min_by("trx", "load_date").alias("first_trx"), F.max_by("trx", "load_date").alias("latest_trx"),
        F.count(F.lit(1)).alias("loads"))
    return per_key.groupBy(*group).agg(
        F.count(F.lit(1)).alias("keys"), F.count_if(F.col("loads") > 1).alias("restated_keys"),
        F.sum("first_trx").alias("first_trx"), F.sum("latest_trx").alias("latest_trx"))


def late_arrivals(facts: DataFrame, late_after_days: int) -> DataFrame:
    lag = F.datediff("load_date", "sale_date")
    return facts.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(lag > late_after_days).alias("late_records"),
        F.max(lag).cast("int").alias("max_lag"), F.min("sale_date").alias("oldest_sale"))


def orphan_references(facts: DataFrame, closure: DataFrame, families: DataFrame, customers: DataFrame
                      ) -> DataFrame:
    """Failing id checks (territory, brand, customer) per market with the smallest failing value.

    The three lookups are marker joins against distinct key sets; the
    customer set grows with the data, so it is broadcast only under the
    size bound and shuffle-joined beyond it.
    """
    terr = geo_rows(closure).select("territory_id").distinct().withColumn("_t", F.lit(True))
    brand = families.select("market_id", "brand_id").distinct().withColumn("_b", F.lit(True))
    cust = customers.select("customer_id").distinct().withColumn("_c", F.lit(True))
    j = facts.select("territory_id", "market_id", "brand_id", "customer_id") \
        .join(terr, "territory_id", "left").join(brand, ["market_id", "brand_id"], "left") \
        .join(cust, "customer_id", "left")
    def failure(missing: str, name: str, text, num):
        return F.when(F.col(missing).isNull(), F.struct(F.lit(name).alias("check_name"), text.cast("string").alias("text"),
                                                        num.cast("bigint").alias("num")))

    fails = F.array_compact(F.array(
        failure("_t", "territory", F.col("territory_id"), F.lit(None)),
        failure("_b", "brand", F.col("brand_id"), F.lit(None)),
        failure("_c", "customer", F.lit(None), F.col("customer_id"))))
    exploded = j.select("market_id", F.inline(fails))
    return exploded.groupBy("check_name", "market_id").agg(
        F.count(F.lit(1)).alias("failed"),
        F.coalesce(decimal_text(F.min("num")), F.min("text")).alias("example"))
