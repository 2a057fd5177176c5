"""Attaching segments, memberships, geography labels and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.functions import clean, decimal_text, level_number, parse_long
from rxmart.operators.rules import rows_of_kind

# Default members when a customer has no segment.
DEFAULT_GROUP = "UN-SEGMENTED"
DEFAULT_BEHAVIOUR = "No Tier"
DEFAULT_PRIORITY = "UN-SEGMENTED"
DEFAULT_SPECIALTY = "All Other Specialties"


def _segment(cfg: DataFrame, kind: str, by_family: bool) -> DataFrame:
    rows = rows_of_kind(cfg, kind).select(clean("value").alias("_cust_text"), "market_id",
                                          F.col("attr2").alias("family_id"), "attr1")
    keys = ["_cust_text", "market_id"] + (["family_id"] if by_family else [])
    return rows.groupBy(*keys).agg(F.min("attr1").alias("_segment"))


def enrich_segments(rows: DataFrame, cfg: DataFrame) -> DataFrame:
    """Customer group, behaviour and priority segments with default members; market specialty defaulted.

    Segment rows are keyed by the customer id as text, so each lookup is an
    equi-join on (customer, market[, family]) against a small broadcast side.
    The smallest label wins when several rows match.
    """
    keyed = rows.withColumn("_cust_text", decimal_text("customer_id"))
    group = _segment(cfg, "CUSTOMER_GROUP", False).withColumnRenamed("_segment", "customer_group")
    behaviour = _segment(cfg, "BEHAVIOUR_SEGMENT", True).withColumnRenamed("_segment", "behaviour_segment")
    priority = _segment(cfg, "PRIORITY_SEGMENT", True).withColumnRenamed("_segment", "priority_segment")
    out = (keyed.join(group, ["_cust_text", "market_id"], "left")
           .join(behaviour, ["_cust_text", "market_id", "family_id"], "left")
           .join(priority, ["_cust_text", "market_id", "family_id"], "left"))
    return out.select(
        *[c for c in rows.columns if c != "market_specialty"],
        F.coalesce(F.col("market_specialty"), F.lit(DEFAULT_SPECIALTY)).alias("market_specialty"),
        F.coalesce(F.col("customer_group"), F.lit(DEFAULT_GROUP)).alias("customer_group"),
        F.coalesce(F.col("behaviour_segment"), F.lit(DEFAULT_BEHAVIOUR)).alias("behaviour_segment"),
        F.coalesce(F.col("priority_segment"), F.lit(DEFAULT_PRIORITY)).alias("priority_segment"))


def bridge_members(cfg: DataFrame) -> DataFrame:
    """Customer ids of the bridge member list; non-integer values are ignored."""
    return rows_of_kind(cfg, "BRIDGE_MEMBER").select(parse_long("value").alias("customer_id")).where(F.col("customer_id").isNotNull()).distinct()


def membership_flag(rows: DataFrame, members: DataFrame, name: str = "is_bridge") -> DataFrame:
    marker = members.select("customer_id", F.lit(True).alias(name))
    return rows.join(marker, "customer_id", "left") \
        .withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def geo_rows(closure: DataFrame) -> DataFrame:
    """Distinct GEO rows of the alignment closure."""
    return closure.where(F.col("hierarchy_type") == "GEO").distinct()


def geo_labels(closure: DataFrame) -> DataFrame:
    """One label row per geography: smallest present name and level, and the level number."""
    return geo_rows(closure).groupBy("geo_id").agg(F.min("geo_name").alias("geo_name"), F.min("level").alias("level")).withColumn("level_no", level_number("level"))


def backfill_geo_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Fill missing geo_name, level and level_no from the alignment; present values are kept."""
    alts = {"geo_name": "_gn", "level": "_lv", "level_no": "_ln"}
    lab = labels.select("geo_id", *[F.col(c).alias(a) for c, a in alts.items()])
    joined = df.join(lab, "geo_id", "left")
    return joined.select(*[F.coalesce(F.col(c), F.col(alts[c])).alias(c) if c in alts else F.col(c)
                           for c in df.columns])
