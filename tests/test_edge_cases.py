"""Hand-made cases for the semantic decisions, each on a few rows built here (all made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rxmart.operators import periods as p
from rxmart.operators import scd
from rxmart.operators import specialty as sp
from rxmart.operators import validation as v

D = dt.date

EXTRACT_SCHEMA = ("row_no bigint, feed string, region_code string, market string, brand string, product string, "
                  "units_new double, units_old double, dollars_new double, dollars_old double, nrx_new double, "
                  "nrx_old double, trx_new double, trx_old double")


def extract_rows(spark, pairs):
    def num(x):
        return None if x is None else float(x)
    rows = [(i, "outlet_weekly", None, "M", "B", prod, num(new), num(old), None, None, None, None, None, None)
            for i, (prod, new, old) in enumerate(pairs)]
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)


def test_deviation_rounding_and_findings(spark):
    ex = extract_rows(spark, [("a", 100, 100), ("a", 140, None), ("b", 80, 100), ("c", 105, 100),
                              ("d", 104.96, 100), ("e", 104, 100), ("f", 85, 80), ("g", 0, 50), ("h", 50, 0),
                              ("i", 0, 0), ("j", 0, None)])
    var = v.variance_table(ex).where(F.col("metric") == "units")
    dev = {r.product: r.deviation for r in var.collect()}
    assert dev["a"] == 20.0 and dev["b"] == -20.0 and dev["c"] == 5.0 and dev["d"] == 5.0
    assert dev["e"] == 4.0 and dev["f"] == 6.2 and dev["g"] == -100.0
    assert dev["h"] is None and dev["i"] is None and dev["j"] is None
    exc = {r.product: r.comment for r in v.comments(v.exceptions(var)).collect()}
    assert set(exc) == {"a", "b", "c", "d", "f"}
    assert exc["c"] is None and exc["d"] is None
    assert exc["b"] == "B sales is dropped by -20.0% in M"
    assert exc["f"] == "B sales is increased by 6.2% in M"
    zero = {r.product: r.finding for r in v.zero_sales(var).collect()}
    assert zero == {"g": "dropped", "h": "flowing", "i": "both_zero", "j": "dropped"}


def test_null_label_rows_and_empty_groups_are_ignored(spark):
    rows = [(0, "outlet_weekly", None, None, "B", "p", 1.0, 2.0, None, None, None, None, None, None),
            (1, "outlet_weekly", None, "M", "B", "q", None, None, None, None, None, None, None, None)]
    ex = spark.createDataFrame(rows, EXTRACT_SCHEMA)
    assert v.variance_table(ex).count() == 0


def test_forward_fill_in_blocks_equals_one_window(spark):
    import random
    rnd = random.Random(7)
    rows = [(i, rnd.choice(["f1", "f2"]), rnd.choice([None, None, "x", "y", ""])) for i in range(300)]
    df = spark.createDataFrame(rows, "row_no bigint, feed string, market string")
    from rxmart.operators.windows import forward_fill
    got = {r.row_no: r.market for r in forward_fill(df, ["feed"], "row_no", ["market"], block_size=7).collect()}
    last = {}
    for i, feed, m in sorted(rows):
        if m is not None:
            last[feed] = m
        assert got[i] == last.get(feed)


def test_bucket_ranges_include_both_ends(spark):
    buckets = spark.createDataFrame([(1, "A", "CURR", D(2026, 1, 1), D(2026, 1, 28)),
                                     (2, "B", "CURR", D(2026, 1, 22), D(2026, 1, 28))],
                                    "bucket_id int, bucket_code string, side string, start_date date, end_date date")
    facts = spark.createDataFrame([(D(2026, 1, 1),), (D(2026, 1, 28),), (D(2026, 1, 29),)], "sale_date date")
    counts = {r.sale_date: r["count"] for r in p.assign_buckets(facts, buckets).groupBy("sale_date").count().collect()}
    assert counts == {D(2026, 1, 1): 1, D(2026, 1, 28): 2}


def test_factor_applies_inclusive_and_defaults_to_one(spark):
    factors = spark.createDataFrame([("M", "P", D(2026, 1, 1), D(2026, 1, 15), 2.0, 1.0, 2.0, 1.0, 1.0)],
                                    "market_id string, product_id string, start_date date, end_date date, "
                                    "nrx_count double, nrx_unit double, trx_count double, trx_unit double, "
                                    "nbrx_count double")
    facts = spark.createDataFrame([("M", "P", D(2026, 1, 15), 10.0, 1.0, 10.0, 1.0),
                                   ("M", "P", D(2026, 1, 16), 10.0, 1.0, 10.0, 1.0),
                                   ("M", "Q", D(2026, 1, 16), 10.0, 1.0, 10.0, 1.0)],
                                  "market_id string, product_id string, sale_date date, nrx double, "
                                  "nrx_units double, trx double, trx_units double")
    for apply in (p.apply_factors, p.apply_latest_factor):
        got = {(r.product_id, r.sale_date): r.trx for r in apply(facts, factors).collect()}
        assert got == {("P", D(2026, 1, 15)): 20.0, ("P", D(2026, 1, 16)): 10.0, ("Q", D(2026, 1, 16)): 10.0}


def test_overlap_sweep_matches_pairs(spark):
    import random
    rnd = random.Random(3)
    rows = []
    for k in range(60):
        start = D(2026, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
        end = None if rnd.random() < 0.1 else start + dt.timedelta(days=rnd.randint(0, 20))
        rows.append((f"M{k % 4}", "P", start, end))
    df = spark.createDataFrame(rows, "market_id string, product_id string, start_date date, end_date date")
    got = {(r.market_id, r.product_id): (r.overlapping_rows, r.earliest_overlap)
           for r in p.factor_overlaps(df).collect()}
    far = D(9999, 12, 31)
    want = {}
    for key in {(m, pr) for m, pr, _, _ in rows}:
        rs = [(s, e or far) for m, pr, s, e in rows if (m, pr) == key]
        hit, first = set(), None
        for i, (s1, e1) in enumerate(rs):
            for j, (s2, e2) in enumerate(rs):
                if i != j and s1 <= e2 and s2 <= e1:
                    hit.add(i)
                    day = max(s1, s2)
                    first = day if first is None or day < first else first
        if hit:
            want[key] = (len(hit), first)
    assert got == want


def test_channel_totals_skip_rows_with_a_null_side(spark):
    rows = [(1, "T", 7, "HCP", "M", "B", 1.0, 2.0, 0.0, 0.0, None, None),
            (1, "T", 7, "HCP", "M", "B", 5.0, None, 0.0, 0.0, None, None)]
    df = spark.createDataFrame(rows, "bucket_id int, territory_id string, customer_id bigint, customer_class string, "
                                     "market_id string, brand_id string, cur_sp_units double, cur_sd_units double, "
                                     "cur_sp_infusions double, cur_sd_infusions double, first_sp_date date, "
                                     "first_sd_date date")
    r = sp.combine_channels(df).first()
    assert (r.cur_sp_units, r.cur_sd_units, r.cur_units) == (6.0, 2.0, 3.0)


def _metric_rows(spark, values):
    rows = [(1, "G", "HCP", "M", "B", cid, cur, prev) for cid, cur, prev in values]
    return spark.createDataFrame(rows, "bucket_id int, geo_id string, customer_class string, market_id string, "
                                       "brand_id string, customer_id bigint, cur_metric double, prev_metric double")


DIM = "customer_id bigint, name string, updated_at timestamp"


def test_scd1_replaces_whole_rows_and_is_idempotent(spark):
    ts = dt.datetime(2026, 1, 1)
    base = spark.createDataFrame([(1, "A", ts), (2, "B", ts)], DIM)
    delta = spark.createDataFrame([(2, None, ts), (3, "C", ts)], DIM)
    cols = ["customer_id", "name", "updated_at"]
    once = scd.scd1_merge(base, delta, "customer_id", cols)
    twice = scd.scd1_merge(once, delta, "customer_id", cols)
    want = {(1, "A"), (2, None), (3, "C")}
    assert {(r.customer_id, r.name) for r in once.collect()} == want
    assert {(r.customer_id, r.name) for r in twice.collect()} == want


def test_scd2_merge_keeps_history_and_one_active_row(spark):
    t0, t1, t2 = (dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc),
                  dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc))
    end = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)
    base = spark.createDataFrame([(1, "A", t0), (2, "B", t0)], DIM)
    hist = scd.as_history(base, ["customer_id", "name"], "updated_at", end)
    d1 = spark.createDataFrame([(2, None), (3, "C")], "customer_id bigint, name string")
    h1 = scd.scd2_merge(hist, d1, "customer_id", ["name"], t1, end)
    d2 = spark.createDataFrame([(2, "D"), (1, "A")], "customer_id bigint, name string")
    h2 = scd.scd2_merge(h1, d2, "customer_id", ["name"], t2, end)
    rows = h2.collect()
    assert len(rows) == 5
    active = [r for r in rows if r.is_active]
    assert sorted((r.customer_id, r.name) for r in active) == [(1, "A"), (2, "D"), (3, "C")]
    again = scd.scd2_merge(h2, d2, "customer_id", ["name"], t2, end)
    assert sorted(map(repr, map(tuple, again.collect()))) == sorted(map(repr, map(tuple, rows)))


def test_distributed_row_number_equals_window_with_a_hot_group(spark):
    import random
    from pyspark.sql import Window
    from rxmart.operators.windows import distributed_row_number
    rnd = random.Random(5)
    rows = [("hot" if i % 3 == 0 else f"g{rnd.randint(0, 40)}", i, rnd.choice([None, 1.0, 2.0, 3.5])) for i in range(900)]
    df = spark.createDataFrame(rows, "grp string, cid bigint, metric double")
    order = [F.col("metric").desc_nulls_last(), F.col("cid").asc_nulls_last()]
    got = distributed_row_number(df, ["grp"], order, "rn", partitions=7)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_sums_in_slices_equal_a_running_window(spark):
    from pyspark.sql import Window
    from rxmart.operators.windows import sums_before
    df = spark.createDataFrame([(None if i % 5 == 0 else i % 2, i, None if i % 7 == 0 else i % 11 - 5) for i in range(700)], "grp int, id int, v int")
    earlier = Window.partitionBy("grp").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    got = sums_before(df, ["grp"], [F.col("id").asc()], {"total": F.col("v"), "n": F.lit(1)}, partitions=6)
    want = df.withColumns({"total": F.coalesce(F.sum("v").over(earlier), F.lit(0)), "n": F.row_number().over(Window.partitionBy("grp").orderBy("id")) - 1})
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_distinct_records_tell_nulls_apart(spark):
    from rxmart.streaming.feeds import distinct_records
    rows = [("a", None, 1.0), (None, "a", 1.0), ("a", None, 1.0), (None, None, None), (None, None, None), ("a", "a", None), ("", None, 1.0), ("a", None, 0.0), ("a", None, -0.0)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    assert distinct_records(df).count() == df.distinct().count() == 6
