"""Odd payloads, blanks, times of day and unusable bars survive or are refused as documented. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barlake.functions.messages import is_json_object, parse_intraday_series


def test_only_whole_json_objects_count(spark):
    texts = {'{"a": 1}': True, ' {"a": {"b": [1]}}\n': True, "{}": True, "{'a': 1}": False, '{"a": 1} xx': False, '{"a": 1}]': False, '{"a": 1}, {"b": 2}': False, "[1]": False, "x": False, '{"a":': False}
    rows = spark.createDataFrame([(t,) for t in texts], "value string").select("value", is_json_object(F.col("value")).alias("ok"))
    assert {r.value: r.ok for r in rows.collect()} == texts


def test_a_bad_entry_leaves_the_others(spark):
    value = '{"Time Series (60min)": {"2024-01-02 10:00:00": {"4. close": "1.5"}, "2024-01-02 11:00:00": "n/a"}}'
    series = spark.createDataFrame([(value,)], "value string").select(parse_intraday_series(F.col("value"))).first()[0]
    assert series["2024-01-02 10:00:00"]["4. close"] == "1.5"
    assert len(series) == 2
