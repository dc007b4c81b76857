"""Compat and standard indicators: worked cases, brute-force checks, chunking invariance."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.operators import reports, standard
from barlake.operators.sequence import number_rows
from barlake.schemas import CLEAN_BAR_SCHEMA


def bars(spark, closes, start=datetime(2023, 12, 8), step=timedelta(days=7), symbol="ABC"):
    values = [None if c is None else float(c) for c in closes]
    rows = [(symbol, start + i * step, c, c, c, c, 100.0) for i, c in enumerate(values)]
    return spark.createDataFrame(rows, CLEAN_BAR_SCHEMA)


def ordered(df, *cols):
    return [tuple(r) for r in df.orderBy("symbol", "timestamp").select(*cols).collect()]


def close_to(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_positions_are_gap_free_with_repeated_times(spark):
    rows = [("A", datetime(2024, 1, 1, 10), float(i), 1.0, 1.0, 1.0, 1.0) for i in range(5)]
    rows += [("A", datetime(2024, 1, 1, 9), 1.0, 1.0, 1.0, 1.0, 1.0), ("B", datetime(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, CLEAN_BAR_SCHEMA)
    got = number_rows(df, ["symbol"], ["timestamp", "open"], "pos").orderBy("symbol", "pos").collect()
    assert [(r.symbol, r.pos, r.open) for r in got] == [
        ("A", 0, 1.0), ("A", 1, 0.0), ("A", 2, 1.0), ("A", 3, 2.0), ("A", 4, 3.0), ("A", 5, 4.0), ("B", 0, 1.0)
    ]


def brute_standard(closes):
    """Textbook indicators by plain loops over the counted closes."""
    x = [c for c in closes if c is not None and not math.isnan(c)]
    n = len(x)
    out = []
    e12 = e26 = sig = None
    ag = al = None
    for i in range(n):
        e12 = x[0] if i == 0 else 2 / 13 * x[i] + (1 - 2 / 13) * e12
        e26 = x[0] if i == 0 else 2 / 27 * x[i] + (1 - 2 / 27) * e26
        line = e12 - e26
        sig = line if i == 0 else 0.2 * line + 0.8 * sig
        window = x[max(0, i - 9): i + 1]
        sma = sum(window) / 10 if i >= 9 else None
        sd = float(np.std(window)) if i >= 9 else None
        rsi = None
        if i >= 14:
            gains = [max(x[j] - x[j - 1], 0) for j in range(1, i + 1)]
            losses = [max(x[j - 1] - x[j], 0) for j in range(1, i + 1)]
            if i == 14:
                ag, al = sum(gains[:14]) / 14, sum(losses[:14]) / 14
            else:
                ag, al = (ag * 13 + gains[-1]) / 14, (al * 13 + losses[-1]) / 14
            rsi = None if ag == 0 and al == 0 else (100.0 if al == 0 else 100 - 100 / (1 + ag / al))
        out.append((x[i], sma, rsi, line, sig, line - sig, sd))
    return out


def test_standard_indicators_match_brute_force(spark):
    rng = np.random.default_rng(11)
    closes = list(50 + np.cumsum(rng.normal(size=120)))
    closes[30] = None
    closes[31] = float("nan")
    df = bars(spark, closes, start=datetime(2023, 6, 1), step=timedelta(days=1))
    got = standard.standard_indicators(df).filter(F.col("sma").isNotNull() | F.col("rsi").isNotNull() | F.col("macd_line").isNotNull())
    got = ordered(got, "close", "sma", "rsi", "macd_line", "macd_signal", "macd_histogram", "upper_band")
    want = brute_standard(closes)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert close_to(g[0], w[0])
        for a, b in zip(g[1:6], w[1:6]):
            assert close_to(a, b, 1e-9)
        if w[6] is not None:
            assert close_to(g[6], w[1] + 2 * w[6], 1e-9)
    skipped = standard.standard_indicators(df).filter(F.col("close").isNull() | F.isnan("close")).collect()
    assert len(skipped) == 2 and all(r.rsi is None and r.sma is None for r in skipped)


def test_wilder_rsi_extremes(spark):
    rising = bars(spark, [float(i) for i in range(1, 31)], symbol="UP")
    falling = bars(spark, [float(30 - i) for i in range(30)], symbol="DOWN")
    flat = bars(spark, [5.0] * 30, symbol="FLAT")
    got = standard.rsi(rising.unionByName(falling).unionByName(flat)).filter(F.col("rsi").isNotNull())
    values = {r.symbol: r.rsi for r in got.collect()}
    assert values == {"UP": 100.0, "DOWN": 0.0}


@pytest.mark.parametrize("closes", [[3.0] * 12, [1.0, 2.0] * 6])
def test_bands_of_constant_and_alternating_runs(spark, closes):
    df = bars(spark, closes, start=datetime(2024, 1, 1), step=timedelta(days=1))
    rows = standard.framed_statistics(df, 10).filter(F.col("sma").isNotNull()).collect()
    for r in rows:
        if len(set(closes)) == 1:
            assert r.upper_band == r.lower_band == r.middle_band and r.volatility == 0
        else:
            assert close_to(r.volatility, 0.5)


def test_rsi_compat_stays_in_range(spark, small_tables):
    from barlake.plans import jobs

    rsi = jobs.compat_indicators(spark, small_tables).select("rsi").filter(~F.isnan("rsi"))
    stats = rsi.agg(F.min("rsi"), F.max("rsi")).first()
    assert stats[0] >= 0 and stats[1] <= 100


def test_standard_recursions_write_bars_once_and_keep_them_out_of_python(spark, monkeypatch):
    rows = bars(spark, [100 + (i * 37) % 11 for i in range(3000)], step=timedelta(hours=1))
    written, write = [], standard.materialize

    def counted(df, name):
        assert name == "piece-starts" or "InPandas" not in df._jdf.queryExecution().toString()
        written.append(write(df, name))
        return written[-1]

    monkeypatch.setattr(standard, "materialize", counted)
    for indicator in (standard.rsi, standard.standard_indicators):
        result = indicator(rows)
        assert "InPandas" not in result._jdf.queryExecution().toString()
        assert sum(w.count() >= 3000 for w in written) == 1
        assert result.count() == 3000
        written.clear()


def test_correlations_sum_the_rows_once(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(1000, 1, size=(60, 3))
    rows = [("A", *(None if (i + k) % 7 == 0 else float(v) for k, v in enumerate(row))) for i, row in enumerate(values)]
    result = reports.correlation_matrix(spark.createDataFrame(rows, "symbol string, a double, b double, c double"), ["a", "b", "c"])
    # Once for the sums, once for the means beside them.
    assert result._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 2
    found = {(r.x, r.y): r.r for r in result.collect()}
    assert len(found) == 9
    for i, x in enumerate("abc"):
        for j, y in enumerate("abc"):
            both = np.array([(r[1 + i], r[1 + j]) for r in rows if r[1 + i] is not None and r[1 + j] is not None])
            assert close_to(found[x, y], float(np.corrcoef(both.T)[0, 1]))
