"""Backfill requests, the executor-side fetcher (with a stand-in service) and the command line."""

from __future__ import annotations

import os
from datetime import datetime

from barlake.plans import cli
from barlake.sources.requests import backfill_requests, documents_as_messages, fetch_documents


def test_backfill_months_newest_first(spark):
    rows = [
        ("ABC", "60min", 3, True, datetime(2024, 1, 1)),
        ("ABC", "60min", 1, True, datetime(2023, 1, 1)),
        ("OFF", "60min", 2, False, datetime(2024, 1, 1)),
        ("NIL", "60min", None, True, datetime(2024, 1, 1)),
        ("ZERO", "60min", 0, True, datetime(2024, 1, 1)),
    ]
    watchlist = spark.createDataFrame(rows, "symbol string, interval string, months_back int, active boolean, added_at timestamp")
    got = [tuple(r) for r in backfill_requests(watchlist, "2024-03-15").orderBy("seq").collect()]
    assert got == [("ABC", "60min", "2024-03", 0), ("ABC", "60min", "2024-02", 1), ("ABC", "60min", "2024-01", 2)]


def test_fetch_runs_on_executors_and_keeps_failures(spark):
    requests = spark.createDataFrame([("ABC", "2024-01"), ("BAD", "2024-02")], "symbol string, month string")

    def stand_in(url: str) -> str:
        # A stand-in for the web service, made up for the test.
        if "BAD" in url:
            raise OSError("service unavailable")
        return '{"Time Series (60min)": {}}'

    fetched = fetch_documents(
        requests, "https://example.invalid/q?symbol={key}&month={period}&apikey={apikey}", "symbol", "month",
        params={"apikey": "demo"}, fetch=stand_in,
    )
    rows = {r.key: r for r in fetched.collect()}
    assert rows["ABC"].body and rows["ABC"].error is None and "month=2024-01" in rows["ABC"].url
    assert rows["BAD"].body is None and "service unavailable" in rows["BAD"].error
    messages = documents_as_messages(fetched, "intraday-docs").collect()
    assert [(m.topic, m.key) for m in messages] == [("intraday-docs", "ABC")]


def test_command_line_exports_csv_history(scratch_dir):
    history = os.path.join(scratch_dir, "history")
    os.makedirs(history)
    with open(os.path.join(history, "weekly_ABC.csv"), "w") as f:
        f.write("timestamp,open,high,low,close,volume\n")
        for day in range(1, 29):
            f.write(f"2023-02-{day:02d},{10 + day},{11 + day},{9 + day},{10.5 + day},{1000 + day}\n")
    out = os.path.join(scratch_dir, "enriched")
    code = cli.main(["--data-path", history, "--output-path", out, "--token", "2", "--master", "local[2]"])
    assert code == 0
    parts = [p for p in os.listdir(out) if p.endswith(".csv")]
    lines = sum(len(open(os.path.join(out, p)).read().splitlines()) - 1 for p in parts)
    assert lines == 28
