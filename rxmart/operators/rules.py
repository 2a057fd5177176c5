"""Business rules and parameters held in the generic rule configuration table.

Configuration rows are (scope, kind, team_id, market_id, value, attr1, attr2,
source, enabled, start_date, end_date). Rules are compiled into small tables
(one row per team and market, or per key) that are joined to the facts; they
are never collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmart.functions import clean, fold

SALES_SCOPE = "TERR_SALES"

# Block rule kinds: eight on/off toggles, two listed-value rules and seven
# customer or plan match rules.
TOGGLES = {
    "no_see": "NO_SEE",
    "deceased": "DECEASED",
    "sample_only": "SAMPLE_ONLY",
    "compliance": "COMPLIANCE",
    "kol": "KOL",
    "state_law": "STATE_LAW",
    "not_evaluated": "NOT_EVALUATED",
    "account_excluded": "ACCOUNT_EXCLUDED",
}
LISTED_VALUE_KINDS = ("NO_VISIT", "STATUS")
CUSTOMER_KINDS = {"CUST_ID": "by_id", "CUST_NAME": "by_name", "SPEC_CODE": "by_spec_code", "SPEC_NAME": "by_spec_name"}
PLAN_KINDS = {"PLAN_ID": "plan_id_blocked", "PLAN_NAME": "plan_name_blocked", "PAYER_ID": "payer_id_blocked"}
BLOCK_KINDS = (*TOGGLES.values(), *LISTED_VALUE_KINDS, *CUSTOMER_KINDS, *PLAN_KINDS)
VALUE_KINDS = (*LISTED_VALUE_KINDS, *CUSTOMER_KINDS, *PLAN_KINDS)


def valid_on(day: dt.date) -> Column:
    """start_date <= day <= end_date; a NULL bound never holds."""
    d = F.lit(day)
    return (F.col("start_date") <= d) & (d <= F.col("end_date"))


def enabled() -> Column:
    return F.coalesce(F.col("enabled"), F.lit(False))


def rows_of_kind(cfg: DataFrame, kind: str, only_enabled: bool = True) -> DataFrame:
    out = cfg.where(F.col("kind") == kind)
    return out.where(enabled()) if only_enabled else out


def active_block_rows(cfg: DataFrame, day: dt.date, source: str = "rx", scope: str = SALES_SCOPE) -> DataFrame:
    """Block rules of one source valid on ``day``, value trimmed (case kept); disabled rows included."""
    return (cfg.where((F.col("scope") == scope) & F.col("kind").isin(list(BLOCK_KINDS))
                      & (fold("source") == source) & valid_on(day))
            .select("team_id", "market_id", "kind", clean("value").alias("value"), "enabled"))


def active_block_rules(cfg: DataFrame, day: dt.date) -> DataFrame:
    return active_block_rows(cfg, day).distinct()


def _has(kind: str, require_enabled: bool = True) -> Column:
    cond = F.col("kind") == kind
    if require_enabled:
        cond = cond & enabled()
    return F.count_if(cond) > 0


def _values(cond: Column) -> Column:
    return F.array_sort(F.collect_set(F.when(cond, F.col("value"))))


def rule_toggles(active: DataFrame) -> DataFrame:
    """One on/off column per toggle kind for every team and market with an active rule."""
    return active.groupBy("team_id", "market_id").agg(*[_has(k).alias(n) for n, k in TOGGLES.items()])


def compile_block_rules(active: DataFrame) -> DataFrame:
    """Exactly one row per team and market: toggles plus the listed values rules test.

    The no-visit list takes every active no-visit row whatever its toggle; the
    status list takes enabled rows only. Lists are sorted and distinct.
    """
    return active.groupBy("team_id", "market_id").agg(
        *[_has(k).alias(n) for n, k in TOGGLES.items()],
        _values(F.col("kind") == "NO_VISIT").alias("no_visit_values"),
        _values((F.col("kind") == "STATUS") & enabled()).alias("status_values"),
    )


def rule_value_lists(active: DataFrame) -> DataFrame:
    """Sorted distinct values per team, market and value-carrying kind, also as display text."""
    counted = active.where(F.col("kind").isin(list(VALUE_KINDS))
                           & ((F.col("kind") == "NO_VISIT") | enabled())
                           & F.col("value").isNotNull())
    return (counted.groupBy("team_id", "market_id", "kind")
            .agg(F.array_sort(F.collect_set("value")).alias("value_list"))
            .withColumn("values_text", F.array_join("value_list", ",")))


def config_value_lists(cfg: DataFrame, day: dt.date) -> DataFrame:
    """One value list per scope, kind, team and market from enabled rows valid on ``day``."""
    return (cfg.where(enabled() & valid_on(day))
            .groupBy("scope", "kind", "team_id", "market_id")
            .agg(F.array_sort(F.collect_set(clean("value"))).alias("value_list"),
                 F.count(F.lit(1)).alias("row_count")))


def customer_rules(active: DataFrame) -> DataFrame:
    """Enabled customer match rules: (team_id, market_id, kind, value)."""
    return (active.where(F.col("kind").isin(list(CUSTOMER_KINDS)) & enabled() & F.col("value").isNotNull())
            .select("team_id", "market_id", "kind", "value").distinct())


def plan_patterns(active: DataFrame) -> DataFrame:
    """Enabled plan and payer patterns compiled to one row per team and market."""
    rules = active.where(F.col("kind").isin(list(PLAN_KINDS)) & enabled() & F.col("value").isNotNull())
    return rules.groupBy("team_id", "market_id").agg(
        *[F.array_sort(F.collect_set(F.when(F.col("kind") == k, F.col("value")))).alias(f"{k.lower()}_patterns")
          for k in PLAN_KINDS])


def universe(cfg: DataFrame) -> DataFrame:
    """Reportable (territory_id, market_id) pairs."""
    return rows_of_kind(cfg, "UNIVERSE").select(F.col("value").alias("territory_id"), "market_id").distinct()


def channel_exclusions(cfg: DataFrame) -> DataFrame:
    return rows_of_kind(cfg, "CHANNEL_EXCLUDE").select("team_id", F.col("value").alias("channel_id")).distinct()


def channel_labels(cfg: DataFrame) -> DataFrame:
    """(team_id, channel_id) -> sorted distinct labels."""
    return (rows_of_kind(cfg, "CHANNEL_LABEL").where(F.col("attr1").isNotNull())
            .groupBy("team_id", F.col("value").alias("channel_id"))
            .agg(F.array_sort(F.collect_set("attr1")).alias("labels")))


def allowed_nbrx_sources(cfg: DataFrame) -> DataFrame:
    """(market_id, source_id) pairs whose source name is allowed for the market (names ignore case and blanks)."""
    names = rows_of_kind(cfg, "SOURCE_SYSTEM").select(F.col("value").alias("source_id"),
                                                      fold("attr1").alias("name"))
    allowed = rows_of_kind(cfg, "NBRX_SOURCE").select("market_id", fold("value").alias("name"))
    return names.join(allowed, "name").select("market_id", "source_id").distinct()


def marked_markets(cfg: DataFrame, kind: str) -> DataFrame:
    return rows_of_kind(cfg, kind).where(F.col("market_id").isNotNull()).select("market_id").distinct()


def bucket_markets(cfg: DataFrame) -> DataFrame:
    """bucket_code -> markets it is limited to."""
    return (rows_of_kind(cfg, "BUCKET_MARKET")
            .groupBy(F.col("value").alias("bucket_code"))
            .agg(F.collect_set("market_id").alias("bucket_markets")))


def brand_types(cfg: DataFrame) -> DataFrame:
    """Brand text -> ORAL or INFUSION (ORAL wins when a brand is listed as both)."""
    rows = rows_of_kind(cfg, "BRAND_TYPE", only_enabled=True).where(F.col("attr1").isin("ORAL", "INFUSION"))
    return (rows.groupBy(F.col("value").alias("brand"))
            .agg(F.when(F.count_if(F.col("attr1") == "ORAL") > 0, F.lit("ORAL"))
                 .otherwise(F.lit("INFUSION")).alias("brand_type")))
