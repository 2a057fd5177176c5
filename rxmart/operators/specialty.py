"""Specialty (pre-bucketed) customer performance facts: parent credit, channels, geography."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.functions import level_number
from rxmart.operators.enrich import geo_rows

CUSTOMER_KEYS = ["bucket_id", "territory_id", "customer_id", "customer_class", "market_id", "brand_id"]
RANK_GROUP = ["bucket_id", "geo_id", "customer_class", "market_id", "brand_id"]
BASE_MEASURES = ["cur_units", "prev_units", "cur_infusions", "prev_infusions", "cur_new_patients",
                 "prev_new_patients"]
# Everything that is published per customer, for the current and the previous period.
TOTAL_MEASURES = [f"{side}_{m}" for m in ("units", "infusions", "mg", "new_writers", "net_referrals", "active_patients", "denied_patients", "new_patients")
                  for side in ("cur", "prev")]
CHANNEL_MEASURES = [f"{side}_{m}" for m in ("sp_units", "sd_units", "sp_infusions", "sd_infusions", "sp_mg", "sd_mg", "new_writers_sp", "new_writers_sd")
                    for side in ("cur", "prev")]
FIRST_DATES = ["first_sp_date", "first_sd_date"]


def opted_in_rows(facts: DataFrame) -> DataFrame:
    """Rows explicitly marked as opted in; true and NULL opt-outs drop."""
    return facts.where(F.col("opted_out") == F.lit(False))


def credit_parent_accounts(facts: DataFrame) -> DataFrame:
    """TOTAL rows as they are, plus pharmacy (SP) rows re-keyed to the parent account as class HCA.

    One scan: both row kinds come from the same filter, and the SP rows are
    rewritten in place instead of being unioned from a second read.
    """
    rows = opted_in_rows(facts).where(F.col("channel").isin("TOTAL", "SP"))
    sp = F.col("channel") == "SP"
    return rows.withColumn("customer_id", F.when(sp, F.col("parent_id")).otherwise(F.col("customer_id"))) \
        .withColumn("customer_class", F.when(sp, F.lit("HCA")).otherwise(F.col("customer_class")))


def combine_channels(rows: DataFrame, keys: list[str] = CUSTOMER_KEYS,
                     pairs: tuple[str, ...] = ("units", "infusions")) -> DataFrame:
    """Sum each channel and derive totals as the sum of (sp + sd) per row.

    A row whose SP or SD side is NULL adds nothing to the total, as in SQL.
    """
    aggs = []
    for m in pairs:
        sp, sd = F.col(f"cur_sp_{m}"), F.col(f"cur_sd_{m}")
        aggs += [F.sum(sp).alias(f"cur_sp_{m}"), F.sum(sd).alias(f"cur_sd_{m}"), F.sum(sp + sd).alias(f"cur_{m}")]
    aggs += [F.max(d).alias(d) for d in FIRST_DATES]
    return rows.groupBy(*keys).agg(*aggs)


def hierarchy_rollup(facts: DataFrame, closure: DataFrame, measures: list[str] = BASE_MEASURES) -> DataFrame:
    """Customer measures at every geography level of the alignment.

    Rows are first summed to the territory grain, then each territory row is
    repeated for its geography nodes (a broadcast of the small closure) and
    summed again, so the row growth applies to pre-aggregated rows only.
    """
    terr = facts.groupBy(*CUSTOMER_KEYS).agg(*[F.sum(m).alias(m) for m in measures],
                                             *[F.max(d).alias(d) for d in FIRST_DATES])
    geo = geo_rows(closure).select("territory_id", "geo_id", "level")
    joined = terr.join(geo, "territory_id", "inner")
    return joined.groupBy("bucket_id", "geo_id", "customer_class", "market_id", "brand_id", "customer_id").agg(
        F.min(level_number("level")).alias("level_no"),
        *[F.sum(m).alias(m) for m in measures], *[F.max(d).alias(d) for d in FIRST_DATES])


def base_rows(specialty: DataFrame, closure: DataFrame, measures: list[str] = BASE_MEASURES) -> DataFrame:
    """The ranking base: opted-in TOTAL rows rolled up the geography."""
    rows = opted_in_rows(specialty).where(F.col("channel") == "TOTAL")
    return hierarchy_rollup(rows, closure, measures)
