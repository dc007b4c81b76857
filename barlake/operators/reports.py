"""Report tables: period means, correlations, chart views and previews.

Each report is a distributed aggregate or projection; nothing is collected.
Correlations come from grouped sums per series and pair.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.parsing import is_number
from barlake.operators.indicators import rsi_zone, technical_indicators
from barlake.operators.sequence import number_rows
from barlake.schemas import BAR_COLUMNS, BAR_ORDER, COMPAT_INDICATORS, MEASURES
from barlake.session import materialize


def monthly_performance(bars: DataFrame, column: str = "close", keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Mean of ``column`` per series, year and month: a price level, not a return."""
    ts = F.col("timestamp")
    return bars.groupBy(*keys, F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.avg(column).alias(column)
    )


def yearly_performance(bars: DataFrame, column: str = "close", keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Mean of ``column`` per series and calendar year."""
    return bars.groupBy(*keys, F.year("timestamp").alias("year")).agg(F.avg(column).alias(column))


CORRELATION_COLUMNS = [*MEASURES, *COMPAT_INDICATORS]


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` per series, as (keys, x, y, r).

    Pairs use the rows where both values are numbers.  r is NULL with fewer
    than two such rows or when either side is constant on them; the diagonal
    is exactly 1 otherwise.

    Rows are summed per series and set of columns that hold numbers, so one aggregate with partial
    sums serves every pair; only its small result is unfolded into pairs.  Values are first
    shifted by their series mean (a small table joined back) so the sums of
    squares do not cancel; constancy is decided exactly from minimum and maximum.
    """
    keys, columns = list(keys), list(columns)
    k = len(columns)
    # The input feeds the means and the shifted values: stage its narrow projection once.
    df = materialize(df.select(*keys, *columns), "correlation-input")
    means = df.groupBy(*keys).agg(*[F.avg(F.when(is_number(c), F.col(c))).alias(f"_mean_{c}") for c in columns])
    # Written, its size is known: the join then moves this table, not the rows, while it is small.
    shifted = df.join(materialize(means, "correlation-means"), keys).select(
        *keys,
        *[F.when(is_number(c), F.col(c) - F.col(f"_mean_{c}")).alias(c) for c in columns],
    )
    known = F.concat(*[F.when(F.col(c).isNull(), F.lit("0")).otherwise(F.lit("1")) for c in columns])
    sums = shifted.groupBy(*keys, known.alias("_known")).agg(
        F.count(F.lit(1)).alias("n"),
        *[f(c).alias(f"_{name}_{c}") for name, f in (("sum", F.sum), ("min", F.min), ("max", F.max)) for c in columns],
        *[F.sum(F.col(x) * F.col(y)).alias(f"_{x}_{y}") for x, y in combinations_with_replacement(columns, 2)],
    )
    products = [F.col(f"_{columns[min(i, j)]}_{columns[max(i, j)]}") for i in range(k) for j in range(k)]
    lists = {name: F.array(*[F.col(f"_{name}_{c}") for c in columns]).alias(name) for name in ("sum", "min", "max")}
    cells = sums.select(*keys, "n", *lists.values(), F.array(*products).alias("product"), F.explode(F.sequence(F.lit(0), F.lit(k * k - 1))).alias("pair"))
    x, y = F.floor(F.col("pair") / k).cast("int"), F.col("pair") % k
    both = F.col("sum")[x].isNotNull() & F.col("sum")[y].isNotNull()

    def over_both(f: Callable[[Column], Column], values: str, at: Column) -> Column:
        return f(F.when(both, F.col(values)[at]))

    pairs = cells.groupBy(*keys, "pair").agg(
        F.sum(F.when(both, F.col("n"))).alias("n"),
        over_both(F.sum, "sum", x).alias("sx"),
        over_both(F.sum, "sum", y).alias("sy"),
        over_both(F.sum, "product", x * k + x).alias("sxx"),
        over_both(F.sum, "product", y * k + y).alias("syy"),
        over_both(F.sum, "product", x * k + y).alias("sxy"),
        (over_both(F.min, "min", x) < over_both(F.max, "max", x)).alias("x_varies"),
        (over_both(F.min, "min", y) < over_both(F.max, "max", y)).alias("y_varies"),
    )
    n = F.col("n")
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    defined = (n >= 2) & F.col("x_varies") & F.col("y_varies")
    r = F.when(defined & (x == y), F.lit(1.0)).when(
        defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(cxy, F.sqrt(cxx * cyy))))
    )
    names = F.array(*map(F.lit, columns))
    return pairs.select(*keys, names[x].alias("x"), names[y].alias("y"), r.alias("r"))


# The report's chart views and the series each draws.
REPORT_VIEWS = [
    ("candlestick", ["open", "high", "low", "close", "volume"]),
    ("rsi", ["rsi"]),
    ("macd", ["macd_histogram_close"]),
    ("volume", ["volume", "close"]),
    ("bollinger", ["bollinger_bands_upper_close", "bollinger_bands_lower_close", "close"]),
    ("regression", ["close", "forecast"]),
]


def report_series(served: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """One long table of every chart view: (keys, timestamp, view, series, value)."""
    cells = [
        F.struct(F.lit(view).alias("view"), F.lit(col).alias("series"), F.col(col).cast("double").alias("value"))
        for view, cols in REPORT_VIEWS
        for col in cols
    ]
    return served.select(*keys, "timestamp", F.inline(F.array(*cells)))


def rsi_zones(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Compat RSI of each bar and its zone against the 30 / 50 / 70 lines."""
    ind = technical_indicators(bars, keys=keys)
    return ind.select(*bars.columns, "rsi", rsi_zone(F.col("rsi")).alias("zone"))


def chronological_index(
    bars: DataFrame, keys: Sequence[str] = ("symbol",), order: Sequence[str] = BAR_ORDER
) -> DataFrame:
    """``idx``: each bar's 0-based position in its series' time order."""
    return number_rows(bars, keys, order, "idx")


def preview(bars: DataFrame, n: int = 20, order: Sequence[str] = BAR_COLUMNS) -> DataFrame:
    """The first ``n`` rows in a fixed order, numbered from 1 (a top-n, not a sort)."""
    top = bars.orderBy(*order).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


def attach_predictions(bars: DataFrame, predictions: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Left join of bars to predictions on (keys, timestamp); unmatched bars keep NULL."""
    return bars.join(predictions, [*keys, "timestamp"], "left")


def forecast_calendar(bars: DataFrame, step: int = 30, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Weekly Sundays a forecast of ``step`` values covers, from each series' latest bar.

    Step 1 is the first Sunday on or after the latest bar's date.
    """
    latest = bars.groupBy(*keys).agg(F.max("timestamp").alias("_latest"))
    first = F.next_day(F.date_sub(F.to_date("_latest"), 1), "Sun")
    return latest.select(
        *keys,
        F.explode(F.sequence(F.lit(1), F.lit(step))).alias("step"),
        first.alias("_first"),
    ).select(*keys, "step", F.date_add("_first", (F.col("step") - 1) * 7).alias("timestamp"))


def history_with_forecasts(
    served: DataFrame, arima: DataFrame, sarima: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Close history and both forecasts on one time axis, labelled by ``series``."""
    history = served.filter(is_number("close")).select(
        *keys, "timestamp", F.lit("history").alias("series"), F.col("close").alias("value")
    )

    def as_rows(fc: DataFrame, label: str) -> DataFrame:
        return fc.select(
            *keys,
            F.col("timestamp").cast("timestamp").alias("timestamp"),
            F.lit(label).alias("series"),
            F.col("forecast").alias("value"),
        )

    return history.unionByName(as_rows(arima, "arima")).unionByName(as_rows(sarima, "sarima"))
