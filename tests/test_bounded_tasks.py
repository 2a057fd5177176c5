"""Tasks hold a bounded number of records, however many a table has."""

import pytest
from pyspark.sql import functions as F

from rxmart.jobs import rollups
from rxmart.operators import quality, windows
from rxmart.sources.tables import Tables


def largest_task(df):
    return df.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(windows, "ROWS_PER_PART", 50, raising=False)


def test_current_records_are_spread_by_their_number(spark, small_root, small_parts):
    rx = Tables(spark, small_root).rx_weekly
    assert largest_task(quality.current_records(rx, ["market_id", "brand_id"])) < 150


def test_summary_territories_are_spread_by_their_number(spark, small_root, small_parts):
    assert largest_task(rollups.summary_territory_max(spark, small_root)) < 250
