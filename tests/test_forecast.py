"""Forecasts against plain Python, on a few made-up series."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from rxmart.operators.forecast import weekly_forecast

LAST = dt.date(2026, 12, 26)


def expected(values):
    best = None
    for a, b in itertools.product(range(1, 10), repeat=2):
        a, b, level, trend, squares = a / 10, b / 10, values[0], 0.0, 0.0
        for y in values[1:]:
            e = y - level - trend
            level, trend, squares = level + trend + a * e, trend + a * b * e, squares + e * e
        if best is None or squares < best[0] * (1 - 1e-9):
            best = squares, level, trend, a, b
    return best[1:]


def test_equals_plain_python(spark):
    choice = random.Random(1)
    series = {"flat": [5.0] * 20, "rising": [float(i) for i in range(20)], "noise": [choice.random() for _ in range(20)], "late": [0.0] * 19 + [3.0]}
    rows = [(name, LAST - dt.timedelta(weeks=19 - i), v) for name, values in series.items() for i, v in enumerate(values) if v or name == "flat"]
    rows += [("old", LAST - dt.timedelta(weeks=20), 9.0), ("null", LAST, None), ("noise", LAST - dt.timedelta(days=3), 50.0)]
    totals = spark.createDataFrame(rows, "s string, sale_date date, trx double")
    found = weekly_forecast(totals, ["s"], LAST, weeks=20, ahead=3).collect()
    assert len(found) == 5 * 3
    for r in found:
        level, trend, a, b = expected(series.get(r.s, [0.0] * 20))
        h = (r.sale_date - LAST).days // 7
        assert (r.a, r.b) == (a, b) and r.trx == pytest.approx(level + h * trend)
