"""Publishing and ingestion with failures, clean feeds and empty extracts; patterns and totals on made-up rows."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from rxmart.functions.exprs import contains_pattern
from rxmart.jobs.publishing import detail_and_summary, rx_feed_ingest
from rxmart.session import scratch_path
from rxmart.sources.sinks import add_partitions, create_external_table, overwrite_partitions, replace_table, truncate_table, write_sections


def test_failed_replacement_keeps_the_old_rows(spark):
    name = f"kept_{uuid.uuid4().hex[:8]}"
    create_external_table(spark, spark.range(100), name, scratch_path(spark, name))
    broken = spark.range(50).withColumn("id", F.when(F.col("id") == 49, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(Exception):
        replace_table(spark, broken, name)
    assert spark.table(name).count() == 100
    replace_table(spark, spark.range(7), name)
    assert spark.table(name).count() == 7


def test_a_large_partition_is_written_by_several_tasks(spark):
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(200_000, numPartitions=4).withColumns({"cycle": F.lit("C1"), "noise": F.rand(1)})
        path = overwrite_partitions(rows, scratch_path(spark, "cycle"), ["cycle"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert spark.read.parquet(path).select(F.input_file_name()).distinct().count() > 1


def test_clean_feed_is_ingested(spark, small_root, tmp_path):
    feed = spark.read.parquet(os.path.join(small_root, "rx_weekly.parquet"))
    clean = feed.where("customer_id IS NOT NULL AND trx IS NOT NULL AND sale_date <= load_date AND trim(territory_id) <> '' "
                       "AND trim(product_id) <> '' AND trim(market_id) <> ''")
    clean.write.parquet(str(tmp_path / "rx_weekly.parquet"))
    found = rx_feed_ingest(spark, str(tmp_path)).agg(F.sum("accepted"), F.sum("rejected")).first()
    assert tuple(found) == (clean.count(), 0)


def test_report_without_any_rows_has_all_sections(spark):
    empty = spark.createDataFrame([], "section string, value double")
    path = write_sections(spark, empty, scratch_path(spark, "sections"), ["section"], [("a",), ("b",)])
    assert spark.read.schema(empty.schema).parquet(path).count() == 0


@pytest.mark.parametrize("field, pattern, hit", [("xaby", "ab", True), ("xa-by", "a_b", True), ("xa--by", "a%b", True), ("xab", "a_b", False),
                                                 ("p a\\b q", "a\\b", True), ("q%", "q\\", False), ("q\\z", "q\\", True)])
def test_only_percent_and_underscore_are_wildcards(spark, field, pattern, hit):
    row = spark.createDataFrame([(field, pattern)], "f string, p string")
    assert row.select(contains_pattern("f", "p")).first()[0] is hit


def test_feed_is_rejected_for_each_screen(spark, small_root, tmp_path):
    feed = spark.read.parquet(os.path.join(small_root, "rx_weekly.parquet"))
    good = feed.where("customer_id IS NOT NULL AND trx IS NOT NULL AND sale_date <= load_date AND trim(market_id) <> ''").limit(1) \
        .withColumns({"load_date": F.lit(dt.date(2026, 3, 1)), "sale_date": F.lit(dt.date(2026, 2, 1))})
    bad = [good.withColumn("trx", F.lit(None).cast("double")), good.withColumn("sale_date", F.lit(dt.date(2026, 4, 1))), good.withColumn("market_id", F.lit(" "))]
    rows = good.union(bad[0]).union(bad[1]).union(bad[2])
    rows.coalesce(1).write.parquet(str(tmp_path / "rx_weekly.parquet"))
    assert [tuple(r)[1:] for r in rx_feed_ingest(spark, str(tmp_path)).collect()] == [(1, 3)]


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_a_repeated_partition_replaces_only_itself(spark, mode):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        name = f"shards_{uuid.uuid4().hex[:8]}"
        rows = spark.createDataFrame([(1, "a b/c"), (2, "it's"), (3, None), (4, "x=%41\\")], "v int, market string")
        spark.createDataFrame([], rows.schema).write.partitionBy("market").saveAsTable(name)
        add_partitions(spark, rows, name)
        add_partitions(spark, rows.where("v = 2").withColumn("v", F.lit(20)), name, stands_for=[("it's",), ("a b/c",)])
        assert {r.v for r in spark.table(name).collect()} == {3, 4, 20}
        broken = rows.withColumn("v", F.when(F.col("v") == 4, F.raise_error(F.lit("stop")).cast("int")).otherwise(0))
        with pytest.raises(Exception):
            add_partitions(spark, broken, name)
        assert {r.v for r in spark.table(name).collect()} == {3, 4, 20}
        truncate_table(spark, name)
        assert spark.table(name).count() == 0 and spark.table(name).columns == rows.columns
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_published_summary_rows_take_the_largest_territory(spark, small_root):
    facts = spark.read.parquet(os.path.join(small_root, "rx_weekly.parquet"))
    one = facts.where("trx is not null and customer_id is not null").limit(1).checkpoint()
    rows = [one.withColumns({"territory_id": F.lit(t), "trx": F.lit(v)}) for t, v in (("T1", 3.0), ("T1", 4.0), ("T2", 5.0), ("T9", 50.0))]
    closure = spark.createDataFrame([("T1", "SUMMARY", "team", "S"), ("T2", "SUMMARY", "team", "S")], "territory_id string, hierarchy_type string, team_id string, geo_id string")
    found = detail_and_summary(rows[0].union(rows[1]).union(rows[2]).union(rows[3]), closure).collect()
    assert sorted((r.level, r.territory_id, r.trx) for r in found) == [
        ("DETAIL", "T1", 3.0), ("DETAIL", "T1", 4.0), ("DETAIL", "T2", 5.0), ("DETAIL", "T9", 50.0), ("SUMMARY", "S", 7.0)]
