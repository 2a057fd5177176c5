"""Laws of the jobs on the irregular tables: restarts, re-runs, switches and plans."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from rxmart.jobs import blocking as jb
from rxmart.jobs import publishing, streams
from rxmart.operators import rules as r
from rxmart.sources.ingest import ingest_rx
from rxmart.sources.tables import MissingColumns, Tables
from rxmart.streaming import feeds


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_cycle_republish_keeps_other_cycles(spark, odd_root):
    specialty = Tables(spark, odd_root).specialty_weekly
    target = os.path.join(fresh("cycles-"), "fact")
    publishing.publish_cycles(spark, specialty, target, ["C2026W51", "C2026W52"])
    before = spark.read.parquet(target).where(F.col("cycle_id") == "C2026W51").count()
    back = publishing.publish_cycles(spark, specialty, target, ["C2026W52"])
    assert back.where(F.col("cycle_id") == "C2026W51").count() == before
    assert back.count() == specialty.count()


def test_blocked_records_never_exceed_removed(spark, odd_root):
    removal = {(x.team_id, x.market_id): x.records - x.kept for x in jb.blocked_row_removal(spark, odd_root).collect()}
    for x in jb.blocked_volume_audit(spark, odd_root).collect():
        assert x.records <= removal[(x.team_id, x.market_id)]


def test_ingest_checks_schema_before_reading_rows(spark, odd_root):
    feed = Tables(spark, odd_root).rx_weekly.withColumn("trx", F.col("trx").cast("string"))
    with pytest.raises(MissingColumns):
        ingest_rx(spark, feed, os.path.join(fresh("ingest-"), "out"))


def test_stream_totals_survive_restart_and_redelivery(spark, odd_root):
    src = os.path.join(fresh("stream-src-"), "feed")
    rx = Tables(spark, odd_root).rx_weekly
    parts = rx.randomSplit([0.5, 0.5], seed=11)
    parts[0].repartition(3).write.parquet(src)
    out, ckpt = os.path.join(fresh("stream-out-"), "t"), os.path.join(fresh("stream-ckpt-"), "c")
    feeds.weekly_totals_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    parts[1].repartition(2).write.mode("append").parquet(src)
    parts[0].limit(50).write.mode("append").parquet(src)
    got = feeds.weekly_totals_stream(spark, src, out, ckpt, max_files_per_trigger=2)
    want = rx.dropDuplicates().groupBy("market_id", "brand_id", "sale_date") \
        .agg(F.count(F.lit(1)).alias("records"), F.sum("trx").alias("trx"))
    cols = ["market_id", "brand_id", "sale_date", "records"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_change_stream_equals_overwrite_merge(spark, odd_root):
    from rxmart.jobs import dimensions
    a = streams.prescriber_change_stream(spark, odd_root)
    b2 = dimensions.prescriber_scd1_merge(spark, odd_root)
    assert a.exceptAll(b2).count() == 0 and b2.exceptAll(a).count() == 0


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_writes_empty_sections(spark, small_root):
    from rxmart.jobs import validation
    out = os.path.join(fresh("report-"), "r")
    validation.load_validation_report(spark, small_root, out=out)
    sections = {(x.feed, x.metric, x.section) for x in spark.read.parquet(out).select("feed", "metric", "section")
                .distinct().collect()}
    listed = {(f, m, s) for f in os.listdir(out) if f.startswith("feed=")
              for m in os.listdir(os.path.join(out, f)) for s in os.listdir(os.path.join(out, f, m))}
    assert len(listed) == 30
    assert sections <= {(f[5:], m[7:], s[8:]) for f, m, s in listed}


def test_late_cutoff_counts_follow_record_dates(spark, odd_root):
    got = streams.rx_stream_late_cutoff(spark, odd_root)
    assert got.where(F.col("records") <= 0).count() == 0
    assert dt.date(2026, 12, 26) >= got.agg(F.max("sale_date")).first()[0]


def test_table_replace_and_append_keep_schema(spark, small_root):
    import uuid
    from rxmart.sources.sinks import append_table, create_external_table, replace_table
    rx = Tables(spark, small_root).rx_weekly.select("market_id", "sale_date", "trx")
    name = f"t_{uuid.uuid4().hex[:8]}"
    create_external_table(spark, rx.limit(5), name, os.path.join(fresh("tbl-"), name))
    replace_table(spark, rx.select("trx", "sale_date", "market_id").limit(3), name)
    assert spark.table(name).count() == 3 and spark.table(name).columns == ["market_id", "sale_date", "trx"]
    append_table(spark, rx.select("sale_date", "trx", "market_id").limit(2), name)
    assert spark.table(name).count() == 5


def test_change_stream_over_many_batches_and_a_restart(spark, odd_root):
    from rxmart.jobs.dimensions import CHANGE_ORDER, KEY, latest_changes, shared_columns
    from rxmart.operators import scd
    from rxmart.streaming.dimensions import change_stream_upsert
    t = Tables(spark, odd_root)
    cols = shared_columns(t)
    base = t.prescribers.select(*cols)
    src = os.path.join(fresh("changes-"), "c")
    parts = t.prescriber_updates.orderBy(F.col("updated_at").desc()).randomSplit([0.3, 0.3, 0.4], seed=2)
    for part in parts[:2]:
        part.repartition(2).write.mode("append").parquet(src)
    target, ckpt = os.path.join(fresh("dim-"), "d"), os.path.join(fresh("dim-ckpt-"), "c")
    change_stream_upsert(spark, base, src, target, ckpt, KEY, CHANGE_ORDER, max_files_per_trigger=1)
    parts[2].repartition(3).write.mode("append").parquet(src)
    got = change_stream_upsert(spark, base, src, target, ckpt, KEY, CHANGE_ORDER, max_files_per_trigger=2)
    want = scd.scd1_merge(base, latest_changes(t).select(*cols), KEY, cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stage_materialize_and_truncate(spark, small_root):
    import uuid
    from rxmart.sources.sinks import create_external_table, materialize, truncate_table
    rx = Tables(spark, small_root).rx_weekly.select("market_id", "trx")
    stored = materialize(rx, spark, "stage")
    assert stored.count() == rx.count() and stored.columns == rx.columns
    name = f"t_{uuid.uuid4().hex[:8]}"
    create_external_table(spark, rx.limit(4), name, os.path.join(fresh("trunc-"), name))
    truncate_table(spark, name)
    assert spark.table(name).count() == 0 and spark.table(name).columns == ["market_id", "trx"]


def test_late_cutoff_emits_closed_weeks_once(spark, odd_root):
    from rxmart.streaming.feeds import final_weeks, late_cutoff_stream
    rx = Tables(spark, odd_root).rx_weekly
    src = os.path.join(fresh("late-src-"), "feed")
    loads = sorted(r.load_date for r in rx.select("load_date").distinct().collect())
    cuts = [loads[len(loads) * i // 4] for i in range(1, 4)] + [loads[-1]]
    out, ckpt = os.path.join(fresh("late-out-"), "o"), os.path.join(fresh("late-ckpt-"), "c")
    lower = None
    for i, upper in enumerate(cuts):
        part = rx.where(F.col("load_date") <= upper)
        if lower is not None:
            part = part.where(F.col("load_date") > lower)
        part.coalesce(1).write.mode("append").parquet(src)
        lower = upper
        if i == 1:
            late_cutoff_stream(spark, src, out, ckpt, 28, max_files_per_trigger=1)
    totals = late_cutoff_stream(spark, src, out, ckpt, 28, max_files_per_trigger=1)
    finals = final_weeks(spark, out)
    assert finals is not None and finals.count() > 0
    # Loads arrived in order, so every week emitted as final equals its complete total.
    joined = finals.alias("f").join(totals.alias("t"), ["market_id", "sale_date"])
    assert joined.count() == finals.count()
    assert joined.where(F.col("f.records") != F.col("t.records")).count() == 0
    assert finals.groupBy("market_id", "sale_date").count().where(F.col("count") > 1).count() == 0
