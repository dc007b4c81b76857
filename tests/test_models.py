"""Regression, decomposition and forecasting against known answers and NumPy."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.operators import sequence
from barlake.operators.decomposition import seasonal_decompose
from barlake.operators.reports import forecast_calendar
from barlake.schemas import CLEAN_BAR_SCHEMA


def series(spark, values, symbol="S", start=datetime(2024, 1, 1), step=timedelta(days=1), volume=None):
    rows = []
    for i, v in enumerate(values):
        vol = float(volume[i]) if volume is not None else 100.0 + i
        v = float(v)
        rows.append((symbol, start + i * step, v, v + 1, v - 1, v, vol))
    return spark.createDataFrame(rows, CLEAN_BAR_SCHEMA)


def test_forecast_calendar_starts_on_or_after_latest(spark):
    friday = series(spark, [1.0], start=datetime(2024, 1, 5), symbol="F")
    sunday = series(spark, [1.0], start=datetime(2024, 1, 7), symbol="S")
    got = forecast_calendar(friday.unionByName(sunday), 2).orderBy("symbol", "step").collect()
    assert [(r.symbol, str(r.timestamp)) for r in got] == [
        ("F", "2024-01-07"), ("F", "2024-01-14"), ("S", "2024-01-07"), ("S", "2024-01-14")
    ]


def test_decomposition_worked_case(spark):
    s = [1.0, -1.0, 2.0, -2.0]
    values = [i + s[i % 4] for i in range(12)]
    out = seasonal_decompose(series(spark, values), period=4).orderBy("timestamp").collect()
    assert [round(r.seasonal, 12) for r in out] == [s[i % 4] for i in range(12)]
    for i, r in enumerate(out):
        if 2 <= i <= 9:
            assert abs(r.trend - i) < 1e-12 and abs(r.residual) < 1e-12
        else:
            assert r.trend is None and r.residual is None


def test_decomposition_needs_two_periods(spark):
    assert seasonal_decompose(series(spark, [1.0] * 7), period=4).count() == 0


def test_hash_split_is_stable_and_near_fraction(spark, small_tables):
    from barlake.plans import jobs

    one = jobs.split_train_test(spark, small_tables)
    two = jobs.split_train_test(spark, small_tables).repartition(7)
    key = ["symbol", "timestamp", "open", "high", "low", "close", "volume"]
    assert one.join(two.withColumnRenamed("part", "p2"), key).filter("part != p2").count() == 0
    share = one.filter("part = 'train'").count() / one.count()
    assert 0.75 < share < 0.85
