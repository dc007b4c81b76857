"""Weekly bars, bar versions, gaps, compaction, backtests and recorded answers. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
from barlake.operators.history import bar_history, unfilled_requests, weekly_bars
from barlake.sources.requests import answers_as_messages, with_answers

BAR = "symbol string, timestamp timestamp, open double, high double, low double, close double, volume double"
LANDED = "symbol string, timestamp string, open string, high string, low string, close string, volume string, object_name string, published_at timestamp"
NAN = float("nan")


def test_weeks_run_from_monday_to_sunday_and_skip_what_is_no_number(spark):
    rows = [
        ("A", dt.datetime(2024, 12, 27), None, 5.0, 2.0, 3.0, 10.0),
        ("A", dt.datetime(2024, 12, 29, 23), 4.0, NAN, 1.0, NAN, None),
        ("A", dt.datetime(2024, 12, 30), 7.0, 8.0, 6.0, 7.5, 1.0),
        ("B", dt.datetime(2024, 12, 30), None, NAN, None, None, NAN),
    ]
    got = sorted(map(tuple, weekly_bars(spark.createDataFrame(rows, BAR)).collect()))
    assert got == [
        ("A", dt.date(2024, 12, 29), 4.0, 5.0, 1.0, 3.0, 10.0, 2),
        ("A", dt.date(2025, 1, 5), 7.0, 8.0, 6.0, 7.5, 1.0, 1),
        ("B", dt.date(2025, 1, 5), None, None, None, None, None, 1),
    ]


def _landed(spark, closes):
    rows = [("A", "2024-01-02", "1", "NaN", "n/a", c, "5", f"o{k}", dt.datetime(2024, 1, 3 + k)) for k, c in enumerate(closes)]
    return spark.createDataFrame(rows, LANDED)


def test_a_version_starts_when_a_measure_changes(spark):
    got = bar_history(_landed(spark, ["1", "1.0", "2", "1"])).orderBy("version").collect()
    assert [(r.version, r.close, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [(1, 1.0, 3, 5), (2, 2.0, 5, 6), (3, 1.0, 6, None)]


def test_months_without_valid_bars_are_asked_for_again(spark):
    requests = spark.createDataFrame([("A", "60min", "2024-01", 1), ("A", "60min", "2024-02", 0), ("a", "60min", "2024-01", 0)], "symbol string, interval string, month string, seq int")
    got = unfilled_requests(requests, _landed(spark, ["x"]))
    assert got.columns == requests.columns
    assert sorted(map(tuple, got.collect())) == [("A", "60min", "2024-02", 0), ("a", "60min", "2024-01", 0)]


def test_only_documents_are_published(spark):
    requests = spark.createDataFrame([("A", "1"), ("A", "1"), ("B", "1"), ("C", "1"), ("D", "1")], "symbol string, month string")
    answers = spark.createDataFrame([("A", "1", 200, '{"x": 1}'), ("B", "1", 503, None), ("C", "1", 200, "<html>"), ("Z", "1", 200, "{}")], "symbol string, month string, status int, body string")
    answered = with_answers(requests, answers, ["symbol", "month"])
    assert {r.symbol: r.outcome for r in answered.collect()} == {"A": "document", "B": "status 503", "C": "not a document", "D": "no answer"}
    assert [tuple(r) for r in answers_as_messages(answered, "t", "symbol").collect()] == [("t", "A", '{"x": 1}')]
