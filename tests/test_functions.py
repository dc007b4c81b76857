"""Typing of bar text, calendar parts and flags, message expressions."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import functions as F
from barlake.functions.messages import symbol_from_file_name
from barlake.functions.parsing import parse_any_bar_time, parse_bar_time, parse_measure


def test_measures_parse_numbers_nan_and_junk(spark):
    texts = ["10.5", " 12 ", "+3", "-2.5", "1e3", "2.5E-1", ".5", "5.", "NaN", "nan", "",
             "n/a", "-", "null", "None", "Infinity", "1.5d", "0x10", "1,234.50", "16777217", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_measure("t")).collect()]
    expected = [10.5, 12.0, 3.0, -2.5, 1000.0, 0.25, 0.5, 5.0, "nan", "nan", None,
                None, None, None, None, None, None, None, None, 16777217.0, None]
    for g, e in zip(got, expected):
        if e == "nan":
            assert math.isnan(g)
        else:
            assert g == e


def test_float32_option_loses_low_digits(spark):
    df = spark.createDataFrame([("16777217",)], "t string")
    assert df.select(parse_measure("t", float32=True)).first()[0] == 16777216.0


def test_bar_times_accept_only_stored_layouts_and_real_dates(spark):
    texts = ["2024-01-05", "2024-01-05 13:30:00", " 2024-01-05 ", "2024/01/05", "05/01/2024",
             "0000-00-00", "2024-02-30", "2024-01-05T13:30:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_bar_time("t")).collect()]
    assert got[:3] == [datetime(2024, 1, 5), datetime(2024, 1, 5, 13, 30), datetime(2024, 1, 5)]
    assert got[3:] == [None] * 6


def test_any_layout_recovers_slash_dates(spark):
    df = spark.createDataFrame([("2024/01/05",), ("2024/01/05 10:00:00",), ("05/01/2024",)], "t string")
    got = [r[0] for r in df.select(parse_any_bar_time("t")).collect()]
    assert got == [datetime(2024, 1, 5), datetime(2024, 1, 5, 10), None]


def test_symbol_tokens_of_file_names(spark):
    df = spark.createDataFrame([("weekly_ABC.csv",), ("ABC_daily.csv",), ("XYZ.csv",)], "f string")
    first = [r[0] for r in df.select(symbol_from_file_name(F.col("f"), 1)).collect()]
    second = [r[0] for r in df.select(symbol_from_file_name(F.col("f"), 2)).collect()]
    assert first == ["weekly", "ABC", "XYZ"]
    assert second == ["ABC", "daily", None]
