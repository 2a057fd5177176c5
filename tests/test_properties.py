"""Totals are preserved, shards add up, and results do not depend on partitioning."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxmart.context import RunContext
from rxmart.functions import percent_change, round_half_even
from rxmart.jobs import eligibility, performance, periods, rollups
from rxmart.sources.tables import Tables


def close(a, b):
    return (a is None and b is None) or math.isclose(a or 0.0, b or 0.0, rel_tol=1e-9, abs_tol=1e-6)


def test_all_channel_view_preserves_totals(spark, odd_root):
    views = rollups.channel_views(spark, odd_root).where(F.col("channel_view") == "ALL")
    rx = Tables(spark, odd_root).rx_weekly
    got = {(r.team_id, r.brand_id): (r.records, r.trx) for r in views.collect()}
    want = {(r.team_id, r.brand_id): (r.records, r.trx) for r in
            rx.groupBy("team_id", "brand_id").agg(F.count(F.lit(1)).alias("records"), F.sum("trx").alias("trx")).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and close(got[k][1], want[k][1]) for k in got)


def test_national_level_equals_territory_level(spark, small_root):
    base = performance.geo_hierarchy_rollup(spark, small_root)

    def totals(level):
        return {(r.bucket_id, r.market_id, r.brand_id): r.u for r in
                base.where(F.col("level_no") == level).groupBy("bucket_id", "market_id", "brand_id")
                .agg(F.sum("cur_units").alias("u")).collect()}
    nat, terr = totals(5), totals(1)
    assert nat.keys() == terr.keys() and all(close(nat[k], terr[k]) for k in nat)


def test_full_merge_preserves_each_side(spark, odd_root):
    merged = rollups.feed_full_merge(spark, odd_root).agg(F.sum("trx"), F.sum("nbrx")).first()
    t = Tables(spark, odd_root)
    assert close(merged[0], t.rx_weekly.agg(F.sum("trx")).first()[0])
    assert close(merged[1], t.nbrx_weekly.agg(F.sum("nbrx")).first()[0])


def test_market_shards_add_up(spark, odd_root):
    markets = sorted(r.market_id for r in Tables(spark, odd_root).rx_weekly.select("market_id").distinct().collect())
    parts = [markets[: len(markets) // 2], markets[len(markets) // 2:]]
    stacked = []
    for part in parts:
        stacked += eligibility.market_shard(spark, odd_root, RunContext(markets=tuple(part))).collect()
    whole = eligibility.market_shard(spark, odd_root, RunContext(markets=tuple(markets))).collect()
    def key(r):
        return (r.market_id, r.sale_date)
    assert sorted(map(key, stacked)) == sorted(map(key, whole))
    assert len(set(map(key, stacked))) == len(stacked)


def test_results_do_not_depend_on_partition_count(spark, odd_root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, periods.period_pivot(spark, odd_root).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, periods.period_pivot(spark, odd_root).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:5] == y[:5] and all(close(p, q) for p, q in zip(x[5:], y[5:]))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.floats(-1e6, 1e6, allow_nan=False), st.floats(-1e6, 1e6, allow_nan=False)),
                min_size=50, max_size=200))
def test_half_even_rounding_matches_python(spark, pairs):
    pairs = pairs + [(85.0, 80.0), (104.96, 100.0), (105.0, 100.0), (1.0, 0.0)]
    df = spark.createDataFrame(pairs, "new double, old double")
    got = [r.d for r in df.select(round_half_even(percent_change("new", "old")).alias("d")).collect()]
    for (new, old), d in zip(pairs, got):
        want = None if old == 0 else round(((new - old) / old) * 100 * 10) / 10
        assert d == want


def test_approx_distinct_is_exact_when_small_and_close_when_large(spark):
    from rxmart.operators.analytics import approx_distinct
    big = spark.range(0, 30000).select(F.lit("big").alias("k"), (F.col("id") % 20000).alias("v"))
    small = spark.range(0, 300).select(F.concat(F.lit("s"), (F.col("id") % 3).cast("string")).alias("k"),
                                       (F.col("id") % 97).alias("v"))
    got = {r.k: r.n_distinct for r in approx_distinct(big.unionByName(small), ["k"], "v").collect()}
    assert got["s0"] == got["s1"] == got["s2"] == 97
    assert abs(got["big"] - 20000) <= 0.05 * 20000
