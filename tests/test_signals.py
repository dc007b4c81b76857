"""Trades on RSI lines against a plain loop over made-up series."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from barlake.operators.signals import signal_trades, total_gains
from barlake.plans import jobs


def trades_by_loop(rows):
    found, opened = {}, {}
    for symbol, time, close, rsi in sorted(rows, key=lambda r: (r[0], r[1])):
        if rsi is None or rsi != rsi:
            continue
        if symbol not in opened and rsi < 30:
            opened[symbol] = (time, close)
        elif symbol in opened and rsi > 70:
            start, price = opened.pop(symbol)
            gain = None if price == 0 else pytest.approx(close / price - 1)
            found.setdefault(symbol, []).append((start, price, time, close, gain))
    for symbol, (start, price) in opened.items():
        found.setdefault(symbol, []).append((start, price, None, None, None))
    return {(symbol, k + 1): trade for symbol, trades in found.items() for k, trade in enumerate(trades)}


def test_trades_equal_those_of_a_loop(spark):
    rng = random.Random(5)
    levels = [10.0, 29.9, 30.0, 50.0, 70.0, 70.1, 95.0, None, float("nan")]
    start = datetime(2024, 1, 20)
    rows = [(s, start + timedelta(days=k), float(rng.randrange(6)), rng.choice(levels)) for s in ("A", "B", "C") for k in range(150)]
    rows += [("only high", start, 1.0, 90.0), ("open", start, 2.0, 5.0), ("open", start + timedelta(days=40), 3.0, 6.0)]
    rows += [("quiet", start + timedelta(days=k), 1.0, 20.0 if k == 0 else 50.0 if k < 99 else 80.0) for k in range(100)]
    rng.shuffle(rows)
    trades = signal_trades(spark.createDataFrame(rows, "symbol string, timestamp timestamp, close double, rsi double"))
    got = {(r.symbol, r.trade): tuple(r)[2:] for r in trades.collect()}
    assert got == trades_by_loop(rows)
    assert ("open", 1) in got and ("open", 2) not in got and ("only high", 1) not in got


def test_gains_of_closed_trades_are_compounded(spark):
    time = datetime(2024, 1, 1)
    rows = [("A", time, 0.5), ("A", time, -0.5), ("A", None, None), ("B", None, None)]
    total = total_gains(spark.createDataFrame(rows, "symbol string, closed_at timestamp, gain double"))
    assert [tuple(r) for r in total.collect()] == [("A", 2, pytest.approx(-0.25))]


def test_trades_of_served_closes(spark, small_tables):
    rows = jobs.backtested_signals(spark, small_tables).collect()
    served = {(r.symbol, r.timestamp): r.close for r in jobs.staged_winners(spark, small_tables).collect()}
    assert rows and all(served[r.symbol, r.opened_at] == r.open_price for r in rows)
    ends = {(r.symbol, r.trade): r.closed_at for r in rows}
    assert all(r.trade == 1 or ends[r.symbol, r.trade - 1] < r.opened_at for r in rows)
