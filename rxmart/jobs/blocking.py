"""Block rule reports: compiled rules, effective flags and what blocking removes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.context import DEFAULT_RUN, RunContext
from rxmart.operators import blocking as b
from rxmart.operators import rules as r
from rxmart.sources.tables import Tables

KEYS = ["team_id", "market_id"]


def _compiled(t: Tables, run: RunContext):
    active = r.active_block_rows(t.rule_config, run.report_week)
    return active, r.compile_block_rules(active)


def flagged_records(t: Tables, run: RunContext) -> DataFrame:
    """Weekly records with every effective block flag attached."""
    active, compiled = _compiled(t, run)
    cust = b.customer_blocks(t.prescribers, r.customer_rules(active))
    return b.with_all_blocks(t.rx_weekly, compiled, cust, r.plan_patterns(active))


def active_block_rules(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Block rules of the prescription source valid in the reporting week, text trimmed."""
    return r.active_block_rules(Tables(spark, root).rule_config, run.report_week)


def rule_toggles(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """On/off switch per toggle kind for each team and market with active rules."""
    return r.rule_toggles(r.active_block_rows(Tables(spark, root).rule_config, run.report_week))


def rule_value_lists(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Sorted values of each value-carrying rule per team, market and kind."""
    return r.rule_value_lists(r.active_block_rows(Tables(spark, root).rule_config, run.report_week))


def compiled_block_rules(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """All active block rules compiled to one row per team and market."""
    return _compiled(Tables(spark, root), run)[1]


def config_value_lists(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """One value list per scope, kind, team and market valid in the reporting week."""
    return r.config_value_lists(Tables(spark, root).rule_config, run.report_week)


def standard_block_flags(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Counts of records caught by each effective standard flag per team and market."""
    t = Tables(spark, root)
    flagged = b.standard_flags(t.rx_weekly, _compiled(t, run)[1])
    unresolved = F.exists(F.array(*[F.col(f"eff_{n}") for n in b.STANDARD_FLAGS]), lambda x: x.isNull())
    return flagged.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col(f"eff_{n}")).alias(n) for n in b.STANDARD_FLAGS],
        F.count_if(unresolved).alias("unresolved"))


def customer_block_flags(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Customers blocked per team and market by exact id, name or specialty rules."""
    t = Tables(spark, root)
    active = r.active_block_rows(t.rule_config, run.report_week)
    return b.customer_blocks(t.prescribers, r.customer_rules(active)) \
        .select(*KEYS, "customer_id", "by_id", "by_name", "by_spec_code", "by_spec_name")


def plan_block_flags(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Records per team and market whose plan or payer matches a configured pattern."""
    t = Tables(spark, root)
    active = r.active_block_rows(t.rule_config, run.report_week)
    flagged = b.plan_flags(t.rx_weekly, r.plan_patterns(active))
    names = list(r.PLAN_KINDS.values())
    return flagged.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col(n)).alias(n) for n in names],
        F.count_if(F.col(names[0]) | F.col(names[1]) | F.col(names[2])).alias("any_blocked"))


def blocked_row_removal(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Records kept after every standard, customer and plan block, per team and market."""
    flagged = flagged_records(Tables(spark, root), run)
    kept = b.kept_condition()
    return flagged.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(kept).alias("kept"),
        F.sum(F.when(kept, F.col("trx"))).alias("kept_trx"))


def blocked_volume_audit(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Records and volume each block reason removes, per team and market."""
    flagged = flagged_records(Tables(spark, root), run)
    return (flagged.select(*KEYS, "trx", F.explode(b.block_reasons()).alias("reason"))
            .groupBy(*KEYS, "reason")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("trx").alias("trx")))


def not_evaluated_override(spark: SparkSession, root: str) -> DataFrame:
    """Records per class and effective not-evaluated flag after clearing it for class OTH."""
    facts = b.not_evaluated_override(Tables(spark, root).rx_weekly)
    return facts.groupBy("customer_class", F.col("flag_not_evaluated").alias("not_evaluated")) \
        .agg(F.count(F.lit(1)).alias("records"))


# Expected-result SQL.
_ACTIVE = """
active AS (
  SELECT team_id, market_id, kind, trim(value) AS value, enabled
  FROM rule_config
  WHERE scope = 'TERR_SALES'
    AND kind IN ('NO_SEE', 'DECEASED', 'SAMPLE_ONLY', 'COMPLIANCE', 'KOL', 'STATE_LAW', 'NOT_EVALUATED',
                 'ACCOUNT_EXCLUDED', 'NO_VISIT', 'STATUS', 'CUST_ID', 'CUST_NAME', 'SPEC_CODE', 'SPEC_NAME',
                 'PLAN_ID', 'PLAN_NAME', 'PAYER_ID')
    AND lower(trim(source)) = 'rx'
    AND start_date <= DATE '2026-12-26' AND DATE '2026-12-26' <= end_date
)"""

_TOGGLE_COLS = ",\n".join(
    f"  coalesce(bool_or(kind = '{k}' AND enabled), false) AS {n}" for n, k in r.TOGGLES.items())

_COMPILED = f"""{_ACTIVE},
compiled AS (
  SELECT team_id, market_id,
{_TOGGLE_COLS},
  coalesce(list_sort(list_distinct(list(value) FILTER (WHERE kind = 'NO_VISIT' AND value IS NOT NULL))), []) AS no_visit_values,
  coalesce(list_sort(list_distinct(list(value) FILTER (WHERE kind = 'STATUS' AND enabled AND value IS NOT NULL))), []) AS status_values
  FROM active GROUP BY team_id, market_id
)"""

ACTIVE_BLOCK_RULES_SQL = f"WITH {_ACTIVE} SELECT DISTINCT team_id, market_id, kind, value, enabled FROM active"

RULE_TOGGLES_SQL = f"""WITH {_ACTIVE}
SELECT team_id, market_id,
{_TOGGLE_COLS}
FROM active GROUP BY team_id, market_id"""

COMPILED_BLOCK_RULES_SQL = f"WITH {_COMPILED} SELECT * FROM compiled"

RULE_VALUE_LISTS_SQL = f"""WITH {_ACTIVE}
SELECT team_id, market_id, kind, list_sort(list_distinct(list(value))) AS value_list,
       array_to_string(list_sort(list_distinct(list(value))), ',') AS values_text
FROM active
WHERE kind IN ('NO_VISIT', 'STATUS', 'CUST_ID', 'CUST_NAME', 'SPEC_CODE', 'SPEC_NAME', 'PLAN_ID', 'PLAN_NAME', 'PAYER_ID')
  AND (kind = 'NO_VISIT' OR enabled) AND value IS NOT NULL
GROUP BY team_id, market_id, kind"""

CONFIG_VALUE_LISTS_SQL = """
SELECT scope, kind, team_id, market_id,
       coalesce(list_sort(list_distinct(list(trim(value)) FILTER (WHERE value IS NOT NULL))), []) AS value_list,
       count(*) AS row_count
FROM rule_config
WHERE enabled AND start_date <= DATE '2026-12-26' AND DATE '2026-12-26' <= end_date
GROUP BY scope, kind, team_id, market_id"""

_EFFECTIVE = f"""{_COMPILED},
eff AS (
  SELECT f.*,
    CASE WHEN coalesce(c.no_see, false) THEN f.flag_no_see ELSE false END AS e_no_see,
    CASE WHEN coalesce(c.deceased, false) THEN f.flag_deceased ELSE false END AS e_deceased,
    CASE WHEN coalesce(c.sample_only, false) THEN f.flag_sample_only ELSE false END AS e_sample_only,
    CASE WHEN coalesce(c.compliance, false) THEN f.flag_compliance ELSE false END AS e_compliance,
    CASE WHEN coalesce(c.kol, false) THEN f.flag_kol ELSE false END AS e_kol,
    CASE WHEN coalesce(c.state_law, false) THEN f.flag_state_law ELSE false END AS e_state_law,
    CASE WHEN coalesce(c.not_evaluated, false) AND upper(f.customer_class) = 'HCP' THEN f.flag_not_evaluated ELSE false END AS e_not_evaluated,
    CASE WHEN coalesce(c.account_excluded, false) AND upper(f.customer_class) = 'OTH' THEN f.flag_account_excluded ELSE false END AS e_account_excluded,
    coalesce(list_has_any(list_transform(c.no_visit_values, lambda x: lower(x)), [lower(trim(f.no_visit_code))]), false) AS e_no_visit,
    coalesce(list_has_any(list_transform(c.status_values, lambda x: lower(x)), [lower(trim(f.customer_status))]), false) AS e_status
  FROM rx_weekly f LEFT JOIN compiled c ON f.team_id = c.team_id AND f.market_id = c.market_id
)"""

_STD = ["no_see", "deceased", "sample_only", "compliance", "kol", "state_law", "not_evaluated",
        "account_excluded", "no_visit", "status"]

STANDARD_BLOCK_FLAGS_SQL = f"""WITH {_EFFECTIVE}
SELECT team_id, market_id, count(*) AS records,
  {", ".join(f"count(*) FILTER (WHERE e_{n}) AS {n}" for n in _STD)},
  count(*) FILTER (WHERE {" OR ".join(f"e_{n} IS NULL" for n in _STD)}) AS unresolved
FROM eff GROUP BY team_id, market_id"""

_CUSTOMER = f"""{_ACTIVE},
crules AS (SELECT DISTINCT team_id, market_id, kind, value FROM active
           WHERE enabled AND kind IN ('CUST_ID', 'CUST_NAME', 'SPEC_CODE', 'SPEC_NAME')),
cblock AS (
  SELECT r.team_id, r.market_id, p.customer_id,
         bool_or(r.kind = 'CUST_ID' AND CAST(p.customer_id AS VARCHAR) = r.value) AS by_id,
         bool_or(r.kind = 'CUST_NAME' AND p.customer_name = r.value) AS by_name,
         bool_or(r.kind = 'SPEC_CODE' AND p.specialty_code = r.value) AS by_spec_code,
         bool_or(r.kind = 'SPEC_NAME' AND p.specialty_name = r.value) AS by_spec_name
  FROM prescribers p JOIN crules r
    ON (r.kind = 'CUST_ID' AND CAST(p.customer_id AS VARCHAR) = r.value)
    OR (r.kind = 'CUST_NAME' AND p.customer_name = r.value)
    OR (r.kind = 'SPEC_CODE' AND p.specialty_code = r.value)
    OR (r.kind = 'SPEC_NAME' AND p.specialty_name = r.value)
  GROUP BY r.team_id, r.market_id, p.customer_id
)"""

CUSTOMER_BLOCK_FLAGS_SQL = f"WITH {_CUSTOMER} SELECT * FROM cblock"

_PLAN = f"""{_ACTIVE},
prules AS (SELECT DISTINCT team_id, market_id, kind, value FROM active
           WHERE enabled AND value IS NOT NULL AND kind IN ('PLAN_ID', 'PLAN_NAME', 'PAYER_ID')),
fr AS (SELECT row_number() OVER () AS rid, * FROM rx_weekly),
pm AS (
  SELECT f.rid,
    bool_or(r.kind = 'PLAN_ID' AND CAST(f.plan_id AS VARCHAR) LIKE '%' || r.value || '%') AS p_id,
    bool_or(r.kind = 'PLAN_NAME' AND f.plan_name LIKE '%' || r.value || '%') AS p_name,
    bool_or(r.kind = 'PAYER_ID' AND CAST(f.payer_id AS VARCHAR) LIKE '%' || r.value || '%') AS p_payer
  FROM fr f JOIN prules r ON f.team_id = r.team_id AND f.market_id = r.market_id
  GROUP BY f.rid
)"""

PLAN_BLOCK_FLAGS_SQL = f"""WITH {_PLAN}
SELECT f.team_id, f.market_id, count(*) AS records,
  count(*) FILTER (WHERE coalesce(p_id, false)) AS plan_id_blocked,
  count(*) FILTER (WHERE coalesce(p_name, false)) AS plan_name_blocked,
  count(*) FILTER (WHERE coalesce(p_payer, false)) AS payer_id_blocked,
  count(*) FILTER (WHERE coalesce(p_id OR p_name OR p_payer, false)) AS any_blocked
FROM fr f LEFT JOIN pm USING (rid) GROUP BY f.team_id, f.market_id"""

_BLOCKED = f"""{_PLAN},
{_CUSTOMER.split(_ACTIVE + ",", 1)[1]},
{_COMPILED.split(_ACTIVE + ",", 1)[1]},
{_EFFECTIVE.split(_COMPILED + ",", 1)[1].replace("FROM rx_weekly f", "FROM fr f")},
flagged AS (
  SELECT e.*, coalesce(pm.p_id OR pm.p_name OR pm.p_payer, false) AS plan_blocked,
         cb.customer_id IS NOT NULL AS customer_blocked
  FROM eff e LEFT JOIN pm USING (rid)
  LEFT JOIN cblock cb ON cb.team_id = e.team_id AND cb.market_id = e.market_id AND cb.customer_id = e.customer_id
)"""

_KEPT = " AND ".join(f"coalesce(NOT e_{n}, false)" for n in _STD) + " AND NOT customer_blocked AND NOT plan_blocked"

BLOCKED_ROW_REMOVAL_SQL = f"""WITH {_BLOCKED}
SELECT team_id, market_id, count(*) AS records, count(*) FILTER (WHERE {_KEPT}) AS kept,
       sum(trx) FILTER (WHERE {_KEPT}) AS kept_trx
FROM flagged GROUP BY team_id, market_id"""

_REASONS = "\n  UNION ALL\n  ".join(
    [f"SELECT team_id, market_id, '{n}' AS reason, trx FROM flagged WHERE e_{n}" for n in _STD]
    + ["SELECT team_id, market_id, 'unresolved', trx FROM flagged WHERE "
       + " OR ".join(f"e_{n} IS NULL" for n in _STD),
       "SELECT team_id, market_id, 'customer', trx FROM flagged WHERE customer_blocked",
       "SELECT team_id, market_id, 'plan', trx FROM flagged WHERE plan_blocked"])

BLOCKED_VOLUME_AUDIT_SQL = f"""WITH {_BLOCKED},
reasons AS (
  {_REASONS}
)
SELECT team_id, market_id, reason, count(*) AS records, sum(trx) AS trx FROM reasons
GROUP BY team_id, market_id, reason"""

NOT_EVALUATED_OVERRIDE_SQL = """
SELECT customer_class, CASE WHEN customer_class = 'OTH' THEN false ELSE flag_not_evaluated END AS not_evaluated,
       count(*) AS records
FROM rx_weekly GROUP BY ALL"""
