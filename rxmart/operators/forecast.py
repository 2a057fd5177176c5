"""Forecasts by exponential smoothing with a trend, many series at a time."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = np.arange(1, 10) / 10
TIED = 1e-9  # relative difference of squared errors up to which parameters count as equally good


def smooth(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Last level and trend of each series (a row), with the parameters a and b whose one-step forecasts err least.

    Of equally good parameters the smallest a counts, then the smallest b.
    """
    a, b = (x.ravel() for x in np.meshgrid(STEPS, STEPS, indexing="ij"))
    level, trend = np.repeat(values[:, :1], len(a), axis=1), np.zeros((len(values), len(a)))
    squares = np.zeros_like(level)
    for y in values.T[1:]:
        error = y[:, None] - level - trend
        level, trend = level + trend + a * error, trend + a * b * error
        squares += error ** 2
    best = (squares <= squares.min(axis=1, keepdims=True) * (1 + TIED)).argmax(axis=1)
    row = np.arange(len(values))
    return level[row, best], trend[row, best], a[best], b[best]


def weekly_forecast(totals: DataFrame, series: list[str], last_week: dt.date, weeks: int, ahead: int) -> DataFrame:
    """(*series, sale_date, trx, a, b): the ``ahead`` weeks after ``last_week``, from weekly ``trx`` of the last ``weeks`` weeks.

    ``totals`` has one row per series and ``sale_date``; weeks without a row, or with a NULL, count as 0. A series without any
    row in these weeks has no forecast.
    """
    position = F.lit(weeks - 1) - F.date_diff(F.lit(last_week), "sale_date") / 7
    known = totals.withColumn("_week", position).where((F.col("_week") == F.floor("_week")) & F.col("_week").between(0, weeks - 1))
    value = F.struct(F.col("_week").cast("int").alias("week"), F.coalesce("trx", F.lit(0.0)).alias("trx"))
    rows = known.groupBy(*series).agg(F.collect_list(value).alias("_values"))  # at most ``weeks`` of them

    def final_state(column: pa.Array) -> pa.Array:
        values = np.zeros((len(column), weeks))
        flat = column.flatten()
        values[np.repeat(np.arange(len(column)), column.value_lengths().to_numpy()), flat.field("week").to_numpy()] = flat.field("trx").to_numpy()
        return pa.StructArray.from_arrays([pa.array(x) for x in smooth(values)], names=["level", "trend", "a", "b"])

    fitted = rows.select(*series, F.arrow_udf(final_state, "level double, trend double, a double, b double")("_values").alias("_fit"))
    steps = fitted.select(*series, "_fit.*", F.explode(F.sequence(F.lit(1), F.lit(ahead))).alias("_h"))
    return steps.select(*series, F.date_add(F.lit(last_week), F.col("_h") * 7).alias("sale_date"), (F.col("level") + F.col("_h") * F.col("trend")).alias("trx"), "a", "b")
