"""Load-to-load validation: compare the latest load of each feed with the previous one.

One extract table holds every feed with both loads side by side. It is turned
into a long table (feed, metric, labels, new, old) so that all feeds and
metrics run through one aggregation instead of one pass per feed and metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.functions import one_decimal_text, percent_change, round_half_even
from rxmart.operators.windows import forward_fill

# Compared metrics of each feed; the first one feeds the deviation charts.
FEED_METRICS = {
    "outlet_weekly": ("units", "dollars"),
    "outlet_monthly": ("units", "dollars"),
    "rx_weekly": ("nrx", "trx"),
    "dynamics_weekly": ("nrx", "trx"),
    "dynamics_monthly": ("nrx", "trx"),
}
LABELS = ["market", "brand", "product"]
GROUP = ["feed", "metric", *LABELS]
CHECKS = ("deviation", "zero_sales")
SECTIONS = ("all", "deviation", "zero_sales")


def long_form(extracts: DataFrame, feed_metrics: dict = FEED_METRICS) -> DataFrame:
    """One row per extract row and metric of its feed; rows of unknown feeds give nothing."""
    by_metrics: dict[tuple, list[str]] = {}
    for feed, metrics in feed_metrics.items():
        by_metrics.setdefault(tuple(metrics), []).append(feed)
    pairs = None
    for metrics, feeds in by_metrics.items():
        arr = F.array(*[F.struct(F.lit(m).alias("metric"),
                                 F.col(f"{m}_new").cast("double").alias("new_value"),
                                 F.col(f"{m}_old").cast("double").alias("old_value")) for m in metrics])
        cond = F.col("feed").isin(feeds)
        pairs = F.when(cond, arr) if pairs is None else pairs.when(cond, arr)
    return extracts.select("row_no", "feed", *LABELS, F.inline(pairs))


def fill_labels(extracts: DataFrame, cols: list[str] = LABELS) -> DataFrame:
    """Merged spreadsheet cells: a NULL label takes the closest earlier value of its feed."""
    return forward_fill(extracts, ["feed"], "row_no", cols)


def snapshot_means(long: DataFrame) -> DataFrame:
    """Mean new and old value per group, as the spreadsheet pivot did; NULL labels are ignored."""
    return (long.where(F.col("market").isNotNull() & F.col("brand").isNotNull() & F.col("product").isNotNull())
            .groupBy(*GROUP)
            .agg(F.avg("new_value").alias("new_mean"), F.avg("old_value").alias("old_mean"),
                 F.count(F.lit(1)).alias("row_count"))
            .where(F.col("new_mean").isNotNull() | F.col("old_mean").isNotNull()))


def with_deviation(means: DataFrame, digits: int = 1) -> DataFrame:
    return means.withColumn("deviation", round_half_even(percent_change("new_mean", "old_mean"), digits))


def is_exception(threshold: float = 5.0):
    """|deviation| >= threshold after rounding while both loads have non-zero sales."""
    return (F.abs(F.col("deviation")) >= threshold) & (F.col("new_mean") != 0) & (F.col("old_mean") != 0)


def is_zero_sales():
    return F.coalesce((F.col("new_mean") == 0) | (F.col("old_mean") == 0), F.lit(False))


def zero_finding():
    new0 = F.coalesce(F.col("new_mean") == 0, F.lit(False))
    old0 = F.coalesce(F.col("old_mean") == 0, F.lit(False))
    return F.when(new0 & old0, "both_zero").when(new0, "dropped").when(old0, "flowing")


def zero_comment(finding: str = "finding"):
    f = F.col(finding)
    return (F.when(f == "both_zero", F.lit("no comments"))
            .when(f == "dropped", F.concat(F.col("product"), F.lit(" sales dropped to zero under "), F.col("market")))
            .when(f == "flowing", F.concat(F.col("product"), F.lit(" is flowing under "), F.col("market"))))


def variance_comment(threshold: float = 5.0):
    d = one_decimal_text("deviation")
    return (F.when(F.col("deviation") > threshold,
                   F.concat(F.col("brand"), F.lit(" sales is increased by "), d, F.lit("% in "), F.col("market")))
            .when(F.col("deviation") < -threshold,
                  F.concat(F.col("brand"), F.lit(" sales is dropped by "), d, F.lit("% in "), F.col("market"))))


def variance_table(extracts: DataFrame, feed_metrics: dict = FEED_METRICS) -> DataFrame:
    """Filled labels -> long form -> means -> rounded deviation, one row per compared group."""
    return with_deviation(snapshot_means(long_form(fill_labels(extracts), feed_metrics)))


def exceptions(variance: DataFrame, threshold: float = 5.0) -> DataFrame:
    return variance.where(is_exception(threshold))


def zero_sales(variance: DataFrame) -> DataFrame:
    return (variance.where(is_zero_sales())
            .withColumn("finding", zero_finding())
            .withColumn("comment", zero_comment()))


def comments(exc: DataFrame, threshold: float = 5.0) -> DataFrame:
    return exc.withColumn("comment", variance_comment(threshold))


def expected_checks(spark, feed_metrics: dict = FEED_METRICS) -> DataFrame:
    """Every (feed, metric, check) that must report, from the feed configuration."""
    rows = [(f, m, c) for f, ms in feed_metrics.items() for m in ms for c in CHECKS]
    return spark.createDataFrame(rows, "feed string, metric string, check_name string")


def status(variance: DataFrame, expected: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Finding counts per feed, metric and check; feeds without findings show an all-clear."""
    counts = (variance.groupBy("feed", "metric")
              .agg(F.count_if(is_exception(threshold)).alias("deviation"),
                   F.count_if(is_zero_sales()).alias("zero_sales"))
              .unpivot(["feed", "metric"], list(CHECKS), "check_name", "findings"))
    return (expected.join(counts, ["feed", "metric", "check_name"], "left")
            .select("feed", "metric", "check_name",
                    F.coalesce(F.col("findings"), F.lit(0)).cast("bigint").alias("findings"))
            .withColumn("all_clear", F.col("findings") == 0))


def deviation_by_dimension(variance: DataFrame, feed_metrics: dict = FEED_METRICS,
                           threshold: float = 5.0) -> DataFrame:
    """Mean rounded deviation of the exception groups by market, by brand and by product."""
    first = None
    for feed, metrics in feed_metrics.items():
        cond = (F.col("feed") == feed) & (F.col("metric") == metrics[0])
        first = cond if first is None else first | cond
    dims = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("label")) for d in LABELS])
    return (exceptions(variance, threshold).where(first)
            .select("feed", "metric", "deviation", F.inline(dims))
            .groupBy("feed", "metric", "dimension", "label")
            .agg(F.avg("deviation").alias("mean_deviation"), F.count(F.lit(1)).alias("group_count")))


def report(variance: DataFrame, threshold: float = 5.0) -> DataFrame:
    """All groups, deviations and zero-sales findings, one row per section and group."""
    sections = F.array_compact(F.array(
        F.lit("all"),
        F.when(is_exception(threshold), F.lit("deviation")),
        F.when(is_zero_sales(), F.lit("zero_sales"))))
    rows = variance.withColumn("finding", zero_finding()).select("*", F.explode(sections).alias("section"))
    comment = (F.when(F.col("section") == "deviation", variance_comment(threshold))
               .when(F.col("section") == "zero_sales", zero_comment()))
    return rows.select("feed", "metric", "section", *LABELS,
                       F.col("new_mean").alias("new_value"), F.col("old_mean").alias("old_value"),
                       "deviation", comment.alias("comment"))


def report_sections(feed_metrics: dict = FEED_METRICS) -> list[tuple[str, str, str]]:
    return [(f, m, s) for f, ms in feed_metrics.items() for m in ms for s in SECTIONS]
