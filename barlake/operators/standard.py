"""Textbook technical indicators over each whole series ("standard" mode).

* simple moving average over exactly n bars, NULL until n bars exist;
* Wilder's RSI (1978): plain mean of the first n gains and losses, then
  recursive smoothing ``AG_i = (AG_(i-1) * (n - 1) + gain_i) / n``;
* Appel's MACD: exponential averages with ``alpha = 2 / (p + 1)`` seeded with
  the first value, and an exponential signal of the line;
* Bollinger bands: mean of the last n closes +- 2 population std deviations;
* rolling population standard deviation ("volatility").

Only bars whose close is a number are counted; other bars get NULL and are
left out of every other bar's computation.  Series never restart at year
boundaries.  Framed statistics run through the halo-chunk helper and the
recursions as running sums over short pieces, so no series has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barlake.functions.parsing import is_number
from barlake.operators.scan import entering, piece_rows, within_piece
from barlake.operators.sequence import CHUNK, chunk_rows_of, number_rows, over_series
from barlake.schemas import BAR_ORDER
from barlake.session import materialize

POS = "_std_pos"


def _counted(df: DataFrame, column: str, keys: Sequence[str], order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split bars into the counted ones (numbered) and the rest."""
    counted = number_rows(df.filter(is_number(column)), keys, order, POS)
    rest = df.filter(~is_number(column))
    return counted, rest


def _with_rest(counted: DataFrame, rest: DataFrame, new_cols: Sequence[str]) -> DataFrame:
    filled = rest.select(*rest.columns, *[F.lit(None).cast("double").alias(c) for c in new_cols])
    return counted.select(*rest.columns, *new_cols).unionByName(filled)


def _framed(
    counted: DataFrame,
    n: int,
    column: str,
    keys: Sequence[str],
    order: Sequence[str],
    stats: Sequence[str],
) -> DataFrame:
    c = F.col(column)

    def compute(frame: DataFrame, w: WindowSpec) -> DataFrame:
        frame_w = w.rowsBetween(-(n - 1), 0)
        full = F.col(POS) >= n - 1
        frame = frame.withColumns(
            {"_mean": F.when(full, F.avg(c).over(frame_w)), "_sigma": F.when(full, F.stddev_pop(c).over(frame_w))}
        )
        columns = {
            "sma": F.col("_mean"),
            "middle_band": F.col("_mean"),
            "upper_band": F.col("_mean") + F.col("_sigma") * 2,
            "lower_band": F.col("_mean") - F.col("_sigma") * 2,
            "volatility": F.col("_sigma"),
        }
        return frame.withColumns({s: columns[s] for s in stats}).drop("_mean", "_sigma")

    return over_series(counted, keys, order, compute, back=n - 1, pos_col=POS, positioned=True)


def framed_statistics(
    df: DataFrame,
    n: int = 10,
    column: str = "close",
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] = BAR_ORDER,
    stats: Sequence[str] = ("sma", "middle_band", "upper_band", "lower_band", "volatility"),
) -> DataFrame:
    """Statistics over each counted bar and the n - 1 counted bars before it.

    ``sma`` / ``middle_band``: mean; ``volatility``: population std deviation;
    ``upper_band`` / ``lower_band``: mean +- 2 std.  All NULL until n bars exist.
    """
    counted, rest = _counted(df, column, keys, order)
    return _with_rest(_framed(counted, n, column, keys, order, stats), rest, list(stats))


def _ema_alpha(period: int) -> float:
    return 2.0 / (period + 1)


def macd(
    df: DataFrame,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    column: str = "close",
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] = BAR_ORDER,
) -> DataFrame:
    """``macd_line``, ``macd_signal``, ``macd_histogram`` (Appel): EMAs seeded with the first value."""
    counted, rest = _counted(df, column, keys, order)
    out = _recursions(counted, column, keys, order, None, (fast, slow, signal))
    return _with_rest(out, rest, ["macd_line", "macd_signal", "macd_histogram"])


def rsi(
    df: DataFrame,
    n: int = 14,
    column: str = "close",
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] = BAR_ORDER,
) -> DataFrame:
    """Wilder's RSI: 100 with gains only, 0 with losses only, NULL when flat or before bar n."""
    counted, rest = _counted(df, column, keys, order)
    out = _recursions(counted, column, keys, order, n, None)
    return _with_rest(out, rest, ["rsi"])


def _recursions(
    counted: DataFrame,
    column: str,
    keys: Sequence[str],
    order: Sequence[str],
    rsi_n: int | None,
    macd_periods: tuple[int, int, int] | None,
    frames: Callable[[WindowSpec], dict[str, Column]] = lambda w: {},
    back: int = 1,
) -> DataFrame:
    """Wilder smoothing and the MACD averages of numbered bars, with the columns of ``frames`` from the same windows.

    All start from 0: the first step of an exponential average is the first value itself, and the first n
    steps of Wilder's averages are weighted so that they reach the plain mean at bar n.  The signal's own
    recurrence runs over a line that the rows before a piece shift; what they add to it has a closed form.
    """
    keys, c, pos = list(keys), F.col(column), F.col(POS)
    decays: dict[str, float] = {}
    if rsi_n:
        decays |= {"_gain": (rsi_n - 1) / rsi_n, "_loss": (rsi_n - 1) / rsi_n}
    if macd_periods:
        decays |= {name: 1 - _ema_alpha(period) for name, period in zip(("_fast", "_slow", "_signal"), macd_periods)}
    size = piece_rows(decays.values(), chunk_rows_of(counted))
    place = (pos % size).cast("double")

    def carry(values: Sequence, rows) -> list:
        """What the values before a piece amount to after some of its rows."""
        before = dict(zip(decays, values))
        after = {name: value * decays[name] ** rows for name, value in before.items()}
        if macd_periods:
            a, alpha = decays["_signal"], _ema_alpha(macd_periods[2])
            for name, sign in (("_fast", 1), ("_slow", -1)):
                b = decays[name]
                share = rows * a**rows if a == b else b * (b**rows - a**rows) / (b - a)
                after["_signal"] += sign * alpha * share * before[name]
        return list(after.values())

    def within(frame: DataFrame, w: WindowSpec) -> DataFrame:
        frame = frame.withColumns({"_piece": F.col(CHUNK), **frames(w)})
        if rsi_n:
            r = decays["_gain"]
            change = c - F.lag(c).over(w)
            frame = frame.withColumn("_change", change)
            weight = F.when(pos < rsi_n, r ** (pos - rsi_n)).otherwise(F.lit(1.0)) / rsi_n
            moves = {"_gain": F.col("_change"), "_loss": -F.col("_change")}
            steps = {name: F.when(move > 0, move * weight).otherwise(F.lit(0.0)) for name, move in moves.items()}
            frame = frame.withColumns({name: within_piece(step, r, place, w) for name, step in steps.items()}).drop("_change")
        if macd_periods:
            averages = {}
            for name, period in zip(("_fast", "_slow"), macd_periods):
                step = F.when(pos == 0, c).otherwise(c * _ema_alpha(period))
                averages[name] = within_piece(step, decays[name], place, w)
            frame = frame.withColumns(averages)
            step = (F.col("_fast") - F.col("_slow")) * _ema_alpha(macd_periods[2])
            frame = frame.withColumn("_signal", within_piece(step, decays["_signal"], place, w))
        return frame

    moved = over_series(counted, keys, order, within, back=back, pos_col=POS, positioned=True, chunk_rows=size)
    moved = materialize(moved, "framed-bars")
    # Written, the small table's size is known, so that joining it need not move the bars.
    starts = materialize(entering(moved.filter(pos % size == size - 1), keys, "_piece", size, list(decays), carry), "piece-starts")
    starts = starts.withColumnsRenamed({name: f"_start{name}" for name in decays})
    joined = moved.join(starts, [*keys, "_piece"], "left")
    carried = carry([F.coalesce(F.col(f"_start{name}"), F.lit(0.0)) for name in decays], place + 1)
    scanned = joined.withColumns({name: F.col(name) + add for name, add in zip(decays, carried)})
    if rsi_n:
        ag, al = F.col("_gain"), F.col("_loss")
        value = (
            F.when(pos < rsi_n, F.lit(None).cast("double"))
            .when((al == 0) & (ag == 0), F.lit(None).cast("double"))
            .when(al == 0, F.lit(100.0))
            .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + ag / al))
        )
        scanned = scanned.withColumn("rsi", value)
    if macd_periods:
        line = F.col("_fast") - F.col("_slow")
        scanned = scanned.withColumns({"macd_line": line, "macd_signal": F.col("_signal"), "macd_histogram": line - F.col("_signal")})
    return scanned.drop("_piece", *decays, *[f"_start{name}" for name in decays])


def standard_indicators(
    df: DataFrame,
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] = BAR_ORDER,
    sma_n: int = 10,
    rsi_n: int = 14,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    band_n: int = 10,
    column: str = "close",
) -> DataFrame:
    """sma, rsi, macd_line, macd_signal, macd_histogram, middle/upper/lower band of close.

    Bars are numbered once; one pass over short pieces gives the framed statistics and the recursions.
    """
    counted, rest = _counted(df, column, keys, order)
    c, full = F.col(column), lambda n: F.col(POS) >= n - 1

    def frames(w: WindowSpec) -> dict[str, Column]:
        over = lambda f, n: F.when(full(n), f(c).over(w.rowsBetween(-(n - 1), 0)))
        own = {} if sma_n == band_n else {"sma": over(F.avg, sma_n)}
        return own | {"middle_band": over(F.avg, band_n), "_sigma": over(F.stddev_pop, band_n)}

    out = _recursions(counted, column, keys, order, rsi_n, (fast, slow, signal), frames, max(sma_n - 1, band_n - 1, 1))
    out = out.withColumn("sma", F.col("middle_band")) if sma_n == band_n else out
    width = F.col("_sigma") * 2
    out = out.withColumns({"upper_band": F.col("middle_band") + width, "lower_band": F.col("middle_band") - width})
    names = ["sma", "rsi", "macd_line", "macd_signal", "macd_histogram", "middle_band", "upper_band", "lower_band"]
    return _with_rest(out, rest, names)
