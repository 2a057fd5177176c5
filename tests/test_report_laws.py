"""Stated properties of individual reports, checked on the irregular tables."""

from pyspark.sql import functions as F

from rxmart.jobs import blocking, eligibility, periods, validation
from rxmart.operators import rules as r
from rxmart.operators import validation as v
from rxmart.sources.tables import Tables


def test_not_evaluated_override_law(spark, odd_root):
    out = blocking.not_evaluated_override(spark, odd_root)
    assert out.agg(F.sum("records")).first()[0] == Tables(spark, odd_root).rx_weekly.count()
    bad = out.where((F.col("customer_class") == "OTH") & (F.col("not_evaluated").isNull() | F.col("not_evaluated")))
    assert bad.count() == 0


def test_universe_never_adds_records_and_exclusions_vanish(spark, odd_root):
    t = Tables(spark, odd_root)
    kept = eligibility.universe_restriction(spark, odd_root).agg(F.sum("records")).first()[0]
    assert kept <= t.rx_weekly.count()
    excluded = r.channel_exclusions(t.rule_config)
    left = eligibility.team_channel_exclusion(spark, odd_root)
    assert left.join(excluded, ["team_id", "channel_id"], "left_semi").count() == 0


def test_canonical_ids_are_lowest_of_their_code(spark, odd_root):
    out = periods.canonical_bucket_ids(spark, odd_root)
    assert out.where(F.col("canonical_id") > F.col("bucket_id")).count() == 0


def test_repeated_rows_do_not_change_means(spark, odd_root):
    ex = Tables(spark, odd_root).load_extracts
    once = validation.snapshot_means(spark, odd_root)
    doubled = ex.unionByName(ex.withColumn("row_no", F.col("row_no") + F.lit(10**9)))
    twice = v.snapshot_means(v.long_form(v.fill_labels(doubled)))
    a = {(x.feed, x.metric, x.market, x.brand, x.product): (x.new_mean, x.old_mean) for x in once.collect()}
    b = {(x.feed, x.metric, x.market, x.brand, x.product): (x.new_mean, x.old_mean) for x in twice.collect()}
    assert a.keys() <= b.keys()
    for k, (n, o) in a.items():
        for p, q in ((n, b[k][0]), (o, b[k][1])):
            assert (p is None and q is None) or abs(p - q) <= 1e-9 * max(1.0, abs(p))
