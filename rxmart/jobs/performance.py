"""Customer performance reports over the specialty fact: roll-ups, ranks and lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.context import DEFAULT_RUN, RunContext
from rxmart.functions import level_number, null_safe_keys
from rxmart.operators import ranking as rk
from rxmart.operators import specialty as sp
from rxmart.operators.enrich import geo_labels
from rxmart.operators.rules import rows_of_kind
from rxmart.plans.customer_performance import Performance
from rxmart.sources.tables import Tables, scan_cycle

CUSTOMER_KEYS = sp.CUSTOMER_KEYS
LIST_KEYS = rk.LIST_KEYS


def specialty_parent_credit(spark: SparkSession, root: str) -> DataFrame:
    """Totals per customer key after crediting pharmacy sales to parent accounts."""
    rows = sp.credit_parent_accounts(Tables(spark, root).specialty_weekly)
    return rows.groupBy(*CUSTOMER_KEYS).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(m).alias(m) for m in ("cur_units", "prev_units", "cur_infusions", "prev_infusions")])


def specialty_channel_combination(spark: SparkSession, root: str) -> DataFrame:
    """Pharmacy and distributor channels combined per customer key."""
    rows = sp.credit_parent_accounts(Tables(spark, root).specialty_weekly)
    out = sp.combine_channels(rows)
    return out.select(*CUSTOMER_KEYS, "cur_sp_units", "cur_sd_units", "cur_units", "cur_sp_infusions",
                      "cur_sd_infusions", "cur_infusions", "first_sp_date", "first_sd_date")


def geo_level_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Level number of each geography level code."""
    return Tables(spark, root).geo_closure.select("geo_id", "level").distinct() \
        .withColumn("level_no", level_number("level"))


def geo_label_backfill(spark: SparkSession, root: str) -> DataFrame:
    """One label row per geography node, filled from every row of the node."""
    return geo_labels(Tables(spark, root).geo_closure).select("geo_id", "geo_name", "level", "level_no")


def geo_hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Customer measures rolled up every level of the sales geography."""
    b = Performance(spark, root).base()
    return b.select("bucket_id", "geo_id", "level_no", "customer_class", "market_id", "brand_id", "customer_id",
                    *sp.BASE_MEASURES, *sp.FIRST_DATES)


def overall_customer_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Every customer ranked by current and previous value of its brand's metric."""
    ranks = rk.overall_ranks(Performance(spark, root).metric_rows())
    return ranks.select(*LIST_KEYS, "cur_metric", "prev_metric", "cur_rank", "prev_rank")


def top_customers(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """The highest current-period customers per group."""
    ranks = rk.overall_ranks(Performance(spark, root, run).metric_rows())
    return ranks.where(F.col("cur_rank") <= run.list_size) \
        .select(*LIST_KEYS, "cur_metric", "prev_metric", "cur_rank", "prev_rank")


def trending_up_customers(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Customers whose metric grew most per group."""
    out = rk.trending(Performance(spark, root, run).metric_rows(), run.list_size, up=True)
    return out.select(*rk.RANK_GROUP, "customer_id", "change", "list_rank")


def trending_down_customers(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Customers whose metric fell most per group."""
    out = rk.trending(Performance(spark, root, run).metric_rows(), run.list_size, up=False)
    return out.select(*rk.RANK_GROUP, "customer_id", "change", "list_rank")


def lapsed_starters(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Customers without new patient starts now who had the most before."""
    out = rk.lapsed_starters(Performance(spark, root, run).base(), run.list_size)
    return out.select(*rk.RANK_GROUP, "customer_id", "prev_new_patients", "list_rank")


def first_time_writers(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Top customers whose first SP or SD script fell inside the current bucket."""
    perf = Performance(spark, root, run)
    return rk.first_time_writers(perf.metric_rows(), perf.t.time_buckets, run.list_size)


def recent_account_purchases(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """The latest purchase rows per infusion brand and geography node."""
    out = Performance(spark, root, run).recent()
    return out.select("brand", "geo_id", "list_rank", "purchase_id", "customer_id", "purchase_date")


def purchase_bucket_scaffold(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Recent purchases repeated over the buckets and markets of their brand and node, with measures or 0."""
    perf = Performance(spark, root, run)
    recent = perf.recent().select("brand", "geo_id", "list_rank", "customer_id", "purchase_date")
    brand_ids = perf.t.specialty_weekly.select("brand", "brand_id").distinct()
    hca = perf.base().where(F.col("customer_class") == "HCA")
    slots = hca.select("bucket_id", "market_id", "brand_id", "geo_id").distinct()
    scaffold = recent.join(brand_ids, "brand").join(slots, ["geo_id", "brand_id"])
    measures = hca.select("bucket_id", "geo_id", "market_id", "brand_id", "customer_id",
                          F.col("cur_units").alias("_u"), F.col("cur_infusions").alias("_i"))
    out = scaffold.join(measures, ["bucket_id", "geo_id", "market_id", "brand_id", "customer_id"], "left")
    return out.select("brand", "geo_id", "list_rank", "bucket_id", "market_id", "brand_id", "customer_id",
                      "purchase_date", F.coalesce(F.col("_u"), F.lit(0.0)).alias("cur_units"),
                      F.coalesce(F.col("_i"), F.lit(0.0)).alias("cur_infusions"))


def stacked_customer_lists(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """All labelled lists stacked, each row with the overall ranks."""
    perf = Performance(spark, root, run)
    return perf.stacked(perf.stored_base())


def geo_totals_attach(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Stacked list rows with the current cycle's geography totals."""
    perf = Performance(spark, root, run)
    stacked = perf.stacked(perf.stored_base())
    out = stacked.join(perf.geo_totals(), ["bucket_id", "geo_id", "market_id", "brand_id"], "inner")
    return out.select("list_label", *LIST_KEYS, "data_date", "geo_cur_units", "geo_cur_infusions")


def oral_infusion_brand_split(spark: SparkSession, root: str) -> DataFrame:
    """Each specialty brand text classified as oral or infusion."""
    t = Tables(spark, root)
    types = rows_of_kind(t.rule_config, "BRAND_TYPE").where(F.col("attr1").isin("ORAL", "INFUSION")) \
        .groupBy(F.col("value").alias("brand")).agg(
            F.when(F.count_if(F.col("attr1") == "ORAL") > 0, F.lit("ORAL")).otherwise(F.lit("INFUSION"))
            .alias("brand_type"))
    pairs = t.specialty_weekly.groupBy("brand_id", "brand").agg(F.count(F.lit(1)).alias("row_count"))
    return pairs.join(types, "brand", "left").select("brand_id", "brand", "brand_type", "row_count")


def cycle_scan(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """One batch cycle of the specialty fact per data date and bucket."""
    rows = scan_cycle(Tables(spark, root).specialty_weekly, run.cycle_id)
    return rows.groupBy("data_date", "bucket_id").agg(F.count(F.lit(1)).alias("row_count"),
                                                      F.sum("cur_units").alias("cur_units"))


def opt_out_compliance_check(spark: SparkSession, root: str) -> DataFrame:
    """Opted-in specialty rows of customers who opted out in the customer dimension."""
    t = Tables(spark, root)
    out_ids = t.prescribers.where(F.col("opted_out") == F.lit(True)).select("customer_id")
    sums = t.specialty_weekly.where(F.col("opted_out") == F.lit(False)).groupBy("customer_id", "brand_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("cur_units").alias("cur_units"))
    return sums.join(out_ids, "customer_id", "left_semi").groupBy("customer_id").agg(
        F.sum("row_count").alias("row_count"), F.count("brand_id").alias("brands"), F.sum("cur_units").alias("cur_units"))


def stage_audit_counts(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Row counts per stage and per list of the customer performance job, as a table.

    They come from what the job stores anyway; of the input, only the files' own row counts are read.
    """
    perf = Performance(spark, root, run)
    base = perf.stored_base()
    count = F.count(F.lit(1))
    read = perf.stored_channels().agg(F.sum("total_rows").alias("opted_in_total"), F.sum("sp_rows").alias("opted_in_sp"), count.alias("combined"))
    stages = [perf.t.specialty_weekly.agg(count.alias("input")), read, base.agg(count.alias("hierarchy")),
              perf.stacked(base).agg(*[F.count_if(F.col("list_label") == label).alias(f"list:{label}") for label in rk.STACKED_LISTS])]
    long = [s.unpivot([], s.columns, "stage", "row_count").withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("long")) for s in stages]
    return reduce(DataFrame.unionByName, long)


def customer_list_changes(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN, previous: str = "C2026W51") -> DataFrame:
    """Who entered, left or moved on the top customer lists between two cycles, with ranks and metrics in both."""
    t = Tables(spark, root)

    def ranked(cycle: str, side: str) -> DataFrame:
        rows = scan_cycle(t.specialty_weekly, cycle)
        ranks = rk.overall_ranks(rk.with_metric(sp.base_rows(rows, t.geo_closure), rk.brand_type_of_ids(rows, t.rule_config)))
        return ranks.select(*LIST_KEYS, F.col("cur_rank").alias(f"{side}_rank"), F.col("cur_metric").alias(f"{side}_metric")).alias(side)

    both = ranked(previous, "old").join(ranked(run.cycle_id, "new"), null_safe_keys("old", "new", LIST_KEYS), "full")
    was, is_now = (F.coalesce(F.col(f"{side}_rank") <= run.list_size, F.lit(False)) for side in ("old", "new"))
    movement = F.when(was & is_now, "stayed").when(is_now, "entered").otherwise("left")
    return both.where(was | is_now).select(*[F.coalesce(f"old.{k}", f"new.{k}").alias(k) for k in LIST_KEYS], movement.alias("movement"),
                                           "old_rank", "new_rank", "old_metric", "new_metric")


# Expected-result SQL. Shared steps: distinct GEO rows, the roll-up base, brand types, metric rows, ranks, lists.
_GROUP = "bucket_id, geo_id, customer_class, market_id, brand_id"
_LEVEL = ("CASE g.level WHEN 'TERR' THEN 1 WHEN 'DIST' THEN 2 WHEN 'REG' THEN 3 WHEN 'AREA' THEN 4 "
          "WHEN 'NAT' THEN 5 END")

_BASE = f"""
geo AS (SELECT DISTINCT * FROM geo_closure WHERE hierarchy_type = 'GEO'),
base AS (
  SELECT s.bucket_id, g.geo_id, s.customer_class, s.market_id, s.brand_id, s.customer_id,
    CAST(min({_LEVEL}) AS INTEGER) AS level_no,
    sum(s.cur_units) AS cur_units, sum(s.prev_units) AS prev_units,
    sum(s.cur_infusions) AS cur_infusions, sum(s.prev_infusions) AS prev_infusions,
    sum(s.cur_new_patients) AS cur_new_patients, sum(s.prev_new_patients) AS prev_new_patients,
    max(s.first_sp_date) AS first_sp_date, max(s.first_sd_date) AS first_sd_date
  FROM specialty_weekly s JOIN geo g ON g.territory_id = s.territory_id
  WHERE s.channel = 'TOTAL' AND s.opted_out = false
  GROUP BY s.bucket_id, g.geo_id, s.customer_class, s.market_id, s.brand_id, s.customer_id
),
bt AS (SELECT DISTINCT value AS brand, attr1 FROM rule_config
       WHERE kind = 'BRAND_TYPE' AND enabled AND attr1 IN ('ORAL', 'INFUSION')),
types AS (
  SELECT p.brand_id, CASE WHEN bool_or(bt.attr1 = 'ORAL') THEN 'ORAL' ELSE 'INFUSION' END AS brand_type
  FROM (SELECT DISTINCT brand_id, brand FROM specialty_weekly) p JOIN bt ON bt.brand = p.brand
  GROUP BY p.brand_id
),
metric AS (
  SELECT b.*, CASE WHEN t.brand_type = 'ORAL' THEN b.cur_units ELSE b.cur_infusions END AS cur_metric,
         CASE WHEN t.brand_type = 'ORAL' THEN b.prev_units ELSE b.prev_infusions END AS prev_metric
  FROM base b JOIN types t ON t.brand_id = b.brand_id
),
ranks AS (
  SELECT *,
    row_number() OVER (PARTITION BY {_GROUP} ORDER BY cur_metric DESC NULLS LAST, customer_id ASC NULLS LAST) AS cur_rank,
    row_number() OVER (PARTITION BY {_GROUP} ORDER BY prev_metric DESC NULLS LAST, customer_id ASC NULLS LAST) AS prev_rank
  FROM metric
),
up AS (
  SELECT * FROM (
    SELECT *, cur_metric - prev_metric AS change,
      row_number() OVER (PARTITION BY {_GROUP} ORDER BY cur_metric - prev_metric DESC, customer_id ASC NULLS LAST) AS list_rank
    FROM metric WHERE cur_metric - prev_metric IS NOT NULL) WHERE list_rank <= 10
),
down AS (
  SELECT * FROM (
    SELECT *, prev_metric - cur_metric AS change,
      row_number() OVER (PARTITION BY {_GROUP} ORDER BY prev_metric - cur_metric DESC, customer_id ASC NULLS LAST) AS list_rank
    FROM metric WHERE prev_metric - cur_metric IS NOT NULL) WHERE list_rank <= 10
),
lapsed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {_GROUP} ORDER BY prev_new_patients DESC, customer_id ASC NULLS LAST) AS list_rank
    FROM base WHERE cur_new_patients = 0 AND prev_new_patients IS NOT NULL) WHERE list_rank <= 10
),
ftw AS (
  SELECT {_GROUP}, customer_id, cur_metric FROM (
    SELECT m.*, row_number() OVER (PARTITION BY m.bucket_id, geo_id, customer_class, market_id, brand_id
                                   ORDER BY cur_metric DESC, customer_id ASC NULLS LAST) AS rn
    FROM metric m JOIN time_buckets t ON t.bucket_id = m.bucket_id
    WHERE m.first_sp_date BETWEEN t.start_date AND t.end_date AND m.cur_metric IS NOT NULL) WHERE rn <= 10
  UNION
  SELECT {_GROUP}, customer_id, cur_metric FROM (
    SELECT m.*, row_number() OVER (PARTITION BY m.bucket_id, geo_id, customer_class, market_id, brand_id
                                   ORDER BY cur_metric DESC, customer_id ASC NULLS LAST) AS rn
    FROM metric m JOIN time_buckets t ON t.bucket_id = m.bucket_id
    WHERE m.first_sd_date BETWEEN t.start_date AND t.end_date AND m.cur_metric IS NOT NULL) WHERE rn <= 10
),
lists AS (
  SELECT 'ALL' AS list_label, {_GROUP}, customer_id FROM ranks
  UNION SELECT 'TOP', {_GROUP}, customer_id FROM ranks WHERE cur_rank <= 10
  UNION SELECT 'TRENDING UP', {_GROUP}, customer_id FROM up
  UNION SELECT 'TRENDING DOWN', {_GROUP}, customer_id FROM down
  UNION SELECT 'No New Patient starts', {_GROUP}, customer_id FROM lapsed
  UNION SELECT 'Prescribers with first script', {_GROUP}, customer_id FROM ftw
),
stacked AS (
  SELECT l.*, r.cur_rank, r.prev_rank FROM lists l LEFT JOIN ranks r
    ON l.bucket_id IS NOT DISTINCT FROM r.bucket_id AND l.geo_id IS NOT DISTINCT FROM r.geo_id
   AND l.customer_class IS NOT DISTINCT FROM r.customer_class AND l.market_id IS NOT DISTINCT FROM r.market_id
   AND l.brand_id IS NOT DISTINCT FROM r.brand_id AND l.customer_id IS NOT DISTINCT FROM r.customer_id
),
recent AS (
  SELECT * FROM (
    SELECT p.brand, g.geo_id, p.purchase_id, p.customer_id, p.purchase_date,
      row_number() OVER (PARTITION BY p.brand, g.geo_id ORDER BY p.purchase_date DESC NULLS LAST, p.purchase_id ASC) AS list_rank
    FROM purchases p JOIN geo g ON g.territory_id = p.territory_id
    WHERE p.brand IN (SELECT value FROM rule_config WHERE kind = 'BRAND_TYPE' AND enabled AND attr1 = 'INFUSION')
      AND EXISTS (SELECT 1 FROM prescribers c WHERE c.customer_id = p.customer_id AND c.opted_out = false)
  ) WHERE list_rank <= 10
)"""

_CREDIT = """
credited AS (
  SELECT bucket_id, territory_id,
    CASE WHEN channel = 'SP' THEN parent_id ELSE customer_id END AS customer_id,
    CASE WHEN channel = 'SP' THEN 'HCA' ELSE customer_class END AS customer_class,
    market_id, brand_id, cur_units, prev_units, cur_infusions, prev_infusions,
    cur_sp_units, cur_sd_units, cur_sp_infusions, cur_sd_infusions, first_sp_date, first_sd_date
  FROM specialty_weekly WHERE opted_out = false AND channel IN ('TOTAL', 'SP')
)"""

_CKEYS = "bucket_id, territory_id, customer_id, customer_class, market_id, brand_id"

SPECIALTY_PARENT_CREDIT_SQL = f"""WITH {_CREDIT}
SELECT {_CKEYS}, count(*) AS row_count, sum(cur_units) AS cur_units, sum(prev_units) AS prev_units,
       sum(cur_infusions) AS cur_infusions, sum(prev_infusions) AS prev_infusions
FROM credited GROUP BY {_CKEYS}"""

_COMBINED = f"""
combined AS (
  SELECT {_CKEYS},
    sum(cur_sp_units) AS cur_sp_units, sum(cur_sd_units) AS cur_sd_units, sum(cur_sp_units + cur_sd_units) AS cur_units,
    sum(cur_sp_infusions) AS cur_sp_infusions, sum(cur_sd_infusions) AS cur_sd_infusions,
    sum(cur_sp_infusions + cur_sd_infusions) AS cur_infusions,
    max(first_sp_date) AS first_sp_date, max(first_sd_date) AS first_sd_date
  FROM credited GROUP BY {_CKEYS}
)"""

SPECIALTY_CHANNEL_COMBINATION_SQL = f"WITH {_CREDIT}, {_COMBINED} SELECT * FROM combined"

GEO_LEVEL_NUMBERS_SQL = f"""
SELECT geo_id, level, CAST({_LEVEL} AS INTEGER) AS level_no
FROM (SELECT DISTINCT geo_id, level FROM geo_closure) g"""

GEO_LABEL_BACKFILL_SQL = f"""
SELECT geo_id, min(geo_name) AS geo_name, min(level) AS level,
       CAST(CASE min(level) WHEN 'TERR' THEN 1 WHEN 'DIST' THEN 2 WHEN 'REG' THEN 3 WHEN 'AREA' THEN 4
            WHEN 'NAT' THEN 5 END AS INTEGER) AS level_no
FROM geo_closure WHERE hierarchy_type = 'GEO' GROUP BY geo_id"""

GEO_HIERARCHY_ROLLUP_SQL = f"""WITH {_BASE}
SELECT bucket_id, geo_id, level_no, customer_class, market_id, brand_id, customer_id, cur_units, prev_units,
       cur_infusions, prev_infusions, cur_new_patients, prev_new_patients, first_sp_date, first_sd_date FROM base"""

OVERALL_CUSTOMER_RANKS_SQL = f"""WITH {_BASE}
SELECT {_GROUP}, customer_id, cur_metric, prev_metric, cur_rank, prev_rank FROM ranks"""

TOP_CUSTOMERS_SQL = f"""WITH {_BASE}
SELECT {_GROUP}, customer_id, cur_metric, prev_metric, cur_rank, prev_rank FROM ranks WHERE cur_rank <= 10"""

TRENDING_UP_CUSTOMERS_SQL = f"WITH {_BASE} SELECT {_GROUP}, customer_id, change, list_rank FROM up"

TRENDING_DOWN_CUSTOMERS_SQL = f"WITH {_BASE} SELECT {_GROUP}, customer_id, change, list_rank FROM down"

LAPSED_STARTERS_SQL = f"WITH {_BASE} SELECT {_GROUP}, customer_id, prev_new_patients, list_rank FROM lapsed"

FIRST_TIME_WRITERS_SQL = f"WITH {_BASE} SELECT * FROM ftw"

RECENT_ACCOUNT_PURCHASES_SQL = f"""WITH {_BASE}
SELECT brand, geo_id, list_rank, purchase_id, customer_id, purchase_date FROM recent"""

PURCHASE_BUCKET_SCAFFOLD_SQL = f"""WITH {_BASE}
SELECT r.brand, r.geo_id, r.list_rank, s.bucket_id, s.market_id, s.brand_id, r.customer_id, r.purchase_date,
       coalesce(h.cur_units, 0) AS cur_units, coalesce(h.cur_infusions, 0) AS cur_infusions
FROM recent r
JOIN (SELECT DISTINCT brand, brand_id FROM specialty_weekly) m ON m.brand = r.brand
JOIN (SELECT DISTINCT bucket_id, market_id, brand_id, geo_id FROM base WHERE customer_class = 'HCA') s
  ON s.geo_id = r.geo_id AND s.brand_id = m.brand_id
LEFT JOIN base h ON h.customer_class = 'HCA' AND h.bucket_id = s.bucket_id AND h.geo_id = s.geo_id
  AND h.market_id = s.market_id AND h.brand_id = s.brand_id AND h.customer_id = r.customer_id"""

STACKED_CUSTOMER_LISTS_SQL = f"WITH {_BASE} SELECT * FROM stacked"

GEO_TOTALS_ATTACH_SQL = f"""WITH {_BASE},
totals AS (
  SELECT s.bucket_id, g.geo_id, s.market_id, s.brand_id, s.data_date,
         sum(s.cur_units) AS geo_cur_units, sum(s.cur_infusions) AS geo_cur_infusions
  FROM specialty_weekly s JOIN geo g ON g.territory_id = s.territory_id
  WHERE s.cycle_id = 'C2026W52' AND s.channel = 'TOTAL'
  GROUP BY s.bucket_id, g.geo_id, s.market_id, s.brand_id, s.data_date
)
SELECT st.list_label, st.bucket_id, st.geo_id, st.customer_class, st.market_id, st.brand_id, st.customer_id,
       t.data_date, t.geo_cur_units, t.geo_cur_infusions
FROM stacked st JOIN totals t ON t.bucket_id = st.bucket_id AND t.geo_id = st.geo_id
  AND t.market_id = st.market_id AND t.brand_id = st.brand_id"""

ORAL_INFUSION_BRAND_SPLIT_SQL = """
WITH bt AS (SELECT value AS brand, CASE WHEN bool_or(attr1 = 'ORAL') THEN 'ORAL' ELSE 'INFUSION' END AS brand_type
            FROM rule_config WHERE kind = 'BRAND_TYPE' AND enabled AND attr1 IN ('ORAL', 'INFUSION') GROUP BY value)
SELECT s.brand_id, s.brand, bt.brand_type, count(*) AS row_count
FROM specialty_weekly s LEFT JOIN bt ON bt.brand = s.brand GROUP BY s.brand_id, s.brand, bt.brand_type"""

CYCLE_SCAN_SQL = """
SELECT data_date, bucket_id, count(*) AS row_count, sum(cur_units) AS cur_units
FROM specialty_weekly WHERE cycle_id = 'C2026W52' GROUP BY data_date, bucket_id"""

OPT_OUT_COMPLIANCE_CHECK_SQL = """
SELECT customer_id, count(*) AS row_count, count(DISTINCT brand_id) AS brands, sum(cur_units) AS cur_units
FROM specialty_weekly s
WHERE opted_out = false AND customer_id IN (SELECT customer_id FROM prescribers WHERE opted_out = true)
GROUP BY customer_id"""

STAGE_AUDIT_COUNTS_SQL = f"""WITH {_BASE}, {_CREDIT}, {_COMBINED},
labels AS (SELECT * FROM (VALUES ('ALL'), ('TOP'), ('TRENDING UP'), ('TRENDING DOWN'), ('No New Patient starts'),
                                 ('Prescribers with first script')) v(list_label))
SELECT 'input' AS stage, count(*) AS row_count FROM specialty_weekly
UNION ALL SELECT 'opted_in_total', count(*) FROM specialty_weekly WHERE channel = 'TOTAL' AND opted_out = false
UNION ALL SELECT 'opted_in_sp', count(*) FROM specialty_weekly WHERE channel = 'SP' AND opted_out = false
UNION ALL SELECT 'combined', count(*) FROM combined
UNION ALL SELECT 'hierarchy', count(*) FROM base
UNION ALL SELECT 'list:' || l.list_label, count(s.list_label) FROM labels l LEFT JOIN stacked s USING (list_label)
  GROUP BY l.list_label"""


def _ranks_of_cycle(cycle: str) -> str:
    return f"(WITH specialty_weekly AS (SELECT * FROM main.specialty_weekly WHERE cycle_id = '{cycle}'), {_BASE} SELECT * FROM ranks)"


CUSTOMER_LIST_CHANGES_SQL = f"""
SELECT {", ".join(f"coalesce(o.{k}, n.{k}) AS {k}" for k in LIST_KEYS)},
  CASE WHEN o.cur_rank <= 10 AND n.cur_rank <= 10 THEN 'stayed' WHEN n.cur_rank <= 10 THEN 'entered' ELSE 'left' END AS movement,
  o.cur_rank AS old_rank, n.cur_rank AS new_rank, o.cur_metric AS old_metric, n.cur_metric AS new_metric
FROM {_ranks_of_cycle("C2026W51")} o FULL JOIN {_ranks_of_cycle("C2026W52")} n ON {" AND ".join(f"o.{k} IS NOT DISTINCT FROM n.{k}" for k in LIST_KEYS)}
WHERE o.cur_rank <= 10 OR n.cur_rank <= 10"""
