"""Classical additive seasonal decomposition of many series at once.

For period m and each series of numeric values x_0, x_1, ...:

1. ``trend`` is the centred mean of m values (m even: m + 1 values with the
   two ends half-weighted), NULL within floor(m/2) rows of either end;
2. the mean of ``x - trend`` per phase ``i mod m``, minus the mean of those m
   phase means, is ``seasonal``;
3. ``residual = x - trend - seasonal``.

Series with fewer than 2m values give no rows.  The centred mean is a difference of
running sums.  A series that fits one chunk is computed at once from its ordered values.  A longer
one is cut into halo chunks (look-back and look-ahead of about m/2 rows), and its phase means are a
grouped aggregate joined back, so no task holds more than a chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators.sequence import POSITION, by_length, numbered_values, over_series
from barlake.schemas import BAR_ORDER
from barlake.session import materialize

def decompose(x: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trend (NaN near the ends), seasonal and residual of a whole series of at least 2m values."""
    h, n = m // 2, len(x)
    run = np.concatenate([[0.0], np.cumsum(x)])
    sums = run[2 * h + 1 :] - run[: n - 2 * h]
    trend = np.full(n, np.nan)
    trend[h : n - h] = (sums if m % 2 else sums - (x[: n - 2 * h] + x[2 * h :]) * 0.5) / m
    inside = np.arange(h, n - h)
    means = np.bincount(inside % m, (x - trend)[inside], m) / np.bincount(inside % m, minlength=m)
    seasonal = (means - means.mean())[np.arange(n) % m]
    return trend, seasonal, x - trend - seasonal


def seasonal_decompose(
    served: DataFrame,
    period: int = 365,
    column: str = "close",
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] = BAR_ORDER,
    time_col: str = "timestamp",
    numbered: DataFrame | None = None,
) -> DataFrame:
    """(keys, timestamp, value, trend, seasonal, residual) for every value of long enough series.

    ``numbered`` holds the series' :func:`~barlake.operators.sequence.numbered_values`, if they are written already.
    """
    if period < 2:
        raise ValueError("period must be at least 2")
    keys = list(keys)
    if numbered is None:
        numbered = numbered_values(served, column, keys, order, time_col)
    short, long = by_length(numbered, keys)
    parts = ["trend", "seasonal", "residual"]
    schema = T.StructType([*(numbered.schema[c] for c in [*keys, time_col, column]), *(T.StructField(c, T.DoubleType()) for c in parts)])

    def whole(rows: pa.Table) -> pa.Table:
        kept = rows.select([*keys, time_col, column])
        if len(rows) < 2 * period:
            return pa.table({c: kept[c] for c in kept.column_names} | {c: pa.nulls(len(rows), pa.float64()) for c in parts}).slice(0, 0)
        place = rows[POSITION].to_numpy()
        x = np.empty(len(rows))
        x[place] = rows[column].to_numpy()
        found = zip(parts, decompose(x, period))
        return pa.table({c: kept[c] for c in kept.column_names} | {name: pa.array(v[place], from_pandas=True) for name, v in found})

    return short.groupBy(*keys).applyInArrow(whole, schema).unionByName(_decompose_long(long, period, column, keys, order, time_col))


def _decompose_long(numbered: DataFrame, m: int, column: str, keys: list[str], order: Sequence[str], time_col: str) -> DataFrame:
    """The same for series of many chunks."""
    h = m // 2
    sizes = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("_len")).filter(F.col("_len") >= 2 * m)
    series = numbered.join(sizes, keys)
    x = F.col(column)

    def centred(frame: DataFrame, w: WindowSpec) -> DataFrame:
        # Differences of running sums: O(1) per row instead of a frame of m rows.
        # The running sum restarts in each chunk partition; the halo holds the
        # h + 1 rows before and the h rows after every owned row.
        running = F.sum(x).over(w.rowsBetween(Window.unboundedPreceding, 0))
        frame = frame.withColumn("_run", running)
        window_sum = F.lead("_run", h).over(w) - F.coalesce(F.lag("_run", h + 1).over(w), F.lit(0.0))
        inside = (F.col(POSITION) >= h) & (F.col(POSITION) <= F.col("_len") - 1 - h)
        if m % 2:
            trend = window_sum / m
        else:
            ends = F.lag(x, h).over(w) + F.lead(x, h).over(w)
            trend = (window_sum - ends * 0.5) / m
        return frame.withColumn("trend", F.when(inside, trend)).drop("_run")

    trended = over_series(series, keys, order, centred, back=h + 1, ahead=h, pos_col=POSITION, positioned=True)
    trended = materialize(trended.withColumn("_phase", F.col(POSITION) % m), "decomposition-trend")
    phases = trended.groupBy(*keys, "_phase").agg(F.avg(x - F.col("trend")).alias("_phase_mean"))
    centre = phases.groupBy(*keys).agg(F.avg("_phase_mean").alias("_centre"))
    seasonal = phases.join(centre, keys).select(
        *keys, "_phase", (F.col("_phase_mean") - F.col("_centre")).alias("seasonal")
    )
    out = trended.join(seasonal, [*keys, "_phase"])
    return out.select(
        *keys,
        time_col,
        x.alias(column),
        "trend",
        "seasonal",
        (x - F.col("trend") - F.col("seasonal")).alias("residual"),
    )
