"""Load-to-load validation reports over the comparison extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.context import DEFAULT_RUN, RunContext
from rxmart.operators import validation as v
from rxmart.session import scratch_path
from rxmart.sources.sinks import write_sections
from rxmart.sources.tables import Tables


def extract_long_form(spark: SparkSession, root: str) -> DataFrame:
    """The five comparison extracts as one long table of feed, metric, labels, new and old."""
    return v.long_form(Tables(spark, root).load_extracts) \
        .select("row_no", "feed", "metric", *v.LABELS, "new_value", "old_value")


def extract_label_fill(spark: SparkSession, root: str) -> DataFrame:
    """Labels of merged-cell extracts filled from the nearest earlier row of the same feed."""
    filled = v.fill_labels(Tables(spark, root).load_extracts)
    return filled.select("row_no", "feed", "market", "brand", "product")


def snapshot_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean new and old value per feed, metric, market, brand and product."""
    ex = Tables(spark, root).load_extracts
    return v.snapshot_means(v.long_form(v.fill_labels(ex))) \
        .select(*v.GROUP, "new_mean", "old_mean", "row_count")


def load_variance(spark: SparkSession, root: str) -> DataFrame:
    """Percent deviation of the new load from the old one, rounded half-even to one decimal."""
    return v.variance_table(Tables(spark, root).load_extracts) \
        .select(*v.GROUP, "new_mean", "old_mean", "deviation")


def variance_exceptions(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Groups that moved by the threshold or more while both loads have sales."""
    var = v.variance_table(Tables(spark, root).load_extracts)
    return v.exceptions(var, run.deviation_threshold).select(*v.GROUP, "new_mean", "old_mean", "deviation")


def zero_sales_findings(spark: SparkSession, root: str) -> DataFrame:
    """Groups where either load has zero sales, with the finding and its comment."""
    var = v.variance_table(Tables(spark, root).load_extracts)
    return v.zero_sales(var).select(*v.GROUP, "new_mean", "old_mean", "finding", "comment")


def variance_comments(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Each exception worded as a rise or drop of the brand in its market."""
    var = v.variance_table(Tables(spark, root).load_extracts)
    exc = v.exceptions(var, run.deviation_threshold)
    return v.comments(exc, run.deviation_threshold).select(*v.GROUP, "deviation", "comment")


def validation_status(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """One status row per feed, metric and check; feeds without findings show an all-clear."""
    var = v.variance_table(Tables(spark, root).load_extracts)
    return v.status(var, v.expected_checks(spark), run.deviation_threshold)


def deviation_by_dimension(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Chart data: mean deviation of exceptions by market, brand and product per feed."""
    var = v.variance_table(Tables(spark, root).load_extracts)
    return v.deviation_by_dimension(var, threshold=run.deviation_threshold)


def load_validation_report(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN,
                           out: str | None = None) -> DataFrame:
    """The full report, stored by feed, metric and section, and read back.

    Empty sections are written as empty folders with the report's schema.
    """
    var = v.variance_table(Tables(spark, root).load_extracts)
    rep = v.report(var, run.deviation_threshold)
    out = out or scratch_path(spark, "load_validation_report")
    keys = ["feed", "metric", "section"]
    write_sections(spark, rep, out, keys, v.report_sections())
    back = spark.read.parquet(out)
    return back.select(*keys, "market", "brand", "product", "new_value", "old_value", "deviation", "comment")


# Expected-result SQL. Shared steps: fill labels, go long, average, round.
_FILLED = """
filled AS (
  SELECT row_no, feed,
         last_value(market IGNORE NULLS) OVER w AS market,
         last_value(brand IGNORE NULLS) OVER w AS brand,
         last_value(product IGNORE NULLS) OVER w AS product,
         units_new, units_old, dollars_new, dollars_old, nrx_new, nrx_old, trx_new, trx_old
  FROM load_extracts
  WINDOW w AS (PARTITION BY feed ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""


def _long(source: str) -> str:
    outlet = "('outlet_weekly', 'outlet_monthly')"
    rx = "('rx_weekly', 'dynamics_weekly', 'dynamics_monthly')"
    parts = []
    for feeds, metric in ((outlet, "units"), (outlet, "dollars"), (rx, "nrx"), (rx, "trx")):
        parts.append(f"SELECT row_no, feed, '{metric}' AS metric, market, brand, product, "
                     f"CAST({metric}_new AS DOUBLE) AS new_value, CAST({metric}_old AS DOUBLE) AS old_value "
                     f"FROM {source} WHERE feed IN {feeds}")
    return "\nUNION ALL\n".join(parts)


_MEANS = f"""
WITH {_FILLED},
long AS ({_long('filled')}),
means AS (
  SELECT feed, metric, market, brand, product,
         avg(new_value) AS new_mean, avg(old_value) AS old_mean, count(*) AS row_count
  FROM long
  WHERE market IS NOT NULL AND brand IS NOT NULL AND product IS NOT NULL
  GROUP BY feed, metric, market, brand, product
  HAVING avg(new_value) IS NOT NULL OR avg(old_value) IS NOT NULL
),
var AS (
  SELECT *, CASE WHEN old_mean <> 0 THEN round_even(((new_mean - old_mean) / old_mean) * 100 * 10, 0) / 10 END
            AS deviation
  FROM means
)"""

EXTRACT_LONG_FORM_SQL = _long("load_extracts")

EXTRACT_LABEL_FILL_SQL = f"WITH {_FILLED} SELECT row_no, feed, market, brand, product FROM filled"

SNAPSHOT_MEANS_SQL = _MEANS + """
SELECT feed, metric, market, brand, product, new_mean, old_mean, row_count FROM means"""

LOAD_VARIANCE_SQL = _MEANS + """
SELECT feed, metric, market, brand, product, new_mean, old_mean, deviation FROM var"""

VARIANCE_EXCEPTIONS_SQL = _MEANS + """
SELECT feed, metric, market, brand, product, new_mean, old_mean, deviation FROM var
WHERE abs(deviation) >= 5 AND new_mean <> 0 AND old_mean <> 0"""

ZERO_SALES_FINDINGS_SQL = _MEANS + """
SELECT feed, metric, market, brand, product, new_mean, old_mean,
       CASE WHEN new_mean = 0 AND old_mean = 0 THEN 'both_zero'
            WHEN new_mean = 0 THEN 'dropped' ELSE 'flowing' END AS finding,
       CASE WHEN new_mean = 0 AND old_mean = 0 THEN 'no comments'
            WHEN new_mean = 0 THEN product || ' sales dropped to zero under ' || market
            ELSE product || ' is flowing under ' || market END AS comment
FROM var WHERE new_mean = 0 OR old_mean = 0"""

_COMMENT = """CASE WHEN deviation > 5 THEN brand || ' sales is increased by ' || CAST(CAST(deviation AS DECIMAL(38,1)) AS VARCHAR) || '% in ' || market
            WHEN deviation < -5 THEN brand || ' sales is dropped by ' || CAST(CAST(deviation AS DECIMAL(38,1)) AS VARCHAR) || '% in ' || market END"""

VARIANCE_COMMENTS_SQL = _MEANS + f"""
SELECT feed, metric, market, brand, product, deviation, {_COMMENT} AS comment
FROM var WHERE abs(deviation) >= 5 AND new_mean <> 0 AND old_mean <> 0"""

VALIDATION_STATUS_SQL = _MEANS + """,
expected AS (
  SELECT * FROM (VALUES ('outlet_weekly'), ('outlet_monthly')) f(feed), (VALUES ('units'), ('dollars')) m(metric)
  UNION ALL
  SELECT * FROM (VALUES ('rx_weekly'), ('dynamics_weekly'), ('dynamics_monthly')) f(feed), (VALUES ('nrx'), ('trx')) m(metric)
),
checks AS (SELECT * FROM expected, (VALUES ('deviation'), ('zero_sales')) c(check_name)),
found AS (
  SELECT feed, metric, 'deviation' AS check_name, count(*) AS n FROM var
  WHERE abs(deviation) >= 5 AND new_mean <> 0 AND old_mean <> 0 GROUP BY ALL
  UNION ALL
  SELECT feed, metric, 'zero_sales', count(*) FROM var WHERE new_mean = 0 OR old_mean = 0 GROUP BY ALL
)
SELECT c.feed, c.metric, c.check_name, CAST(coalesce(n, 0) AS BIGINT) AS findings, coalesce(n, 0) = 0 AS all_clear
FROM checks c LEFT JOIN found USING (feed, metric, check_name)"""

DEVIATION_BY_DIMENSION_SQL = _MEANS + """,
exc AS (
  SELECT * FROM var WHERE abs(deviation) >= 5 AND new_mean <> 0 AND old_mean <> 0
    AND ((feed IN ('outlet_weekly', 'outlet_monthly') AND metric = 'units')
         OR (feed IN ('rx_weekly', 'dynamics_weekly', 'dynamics_monthly') AND metric = 'nrx'))
)
SELECT feed, metric, 'market' AS dimension, market AS label, avg(deviation) AS mean_deviation, count(*) AS group_count FROM exc GROUP BY ALL
UNION ALL SELECT feed, metric, 'brand', brand, avg(deviation), count(*) FROM exc GROUP BY ALL
UNION ALL SELECT feed, metric, 'product', product, avg(deviation), count(*) FROM exc GROUP BY ALL"""

LOAD_VALIDATION_REPORT_SQL = _MEANS + f"""
SELECT feed, metric, 'all' AS section, market, brand, product, new_mean AS new_value, old_mean AS old_value,
       deviation, CAST(NULL AS VARCHAR) AS comment FROM var
UNION ALL
SELECT feed, metric, 'deviation', market, brand, product, new_mean, old_mean, deviation, {_COMMENT}
FROM var WHERE abs(deviation) >= 5 AND new_mean <> 0 AND old_mean <> 0
UNION ALL
SELECT feed, metric, 'zero_sales', market, brand, product, new_mean, old_mean, deviation,
       CASE WHEN new_mean = 0 AND old_mean = 0 THEN 'no comments'
            WHEN new_mean = 0 THEN product || ' sales dropped to zero under ' || market
            ELSE product || ' is flowing under ' || market END
FROM var WHERE new_mean = 0 OR old_mean = 0"""
