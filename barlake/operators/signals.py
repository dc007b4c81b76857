"""Trades that the report's RSI lines would have made, and what they earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OVERSOLD, OVERBOUGHT = 30.0, 70.0


def signal_trades(series: DataFrame, low: float = OVERSOLD, high: float = OVERBOUGHT) -> DataFrame:
    """(symbol, trade, opened_at, open_price, closed_at, close_price, gain): buy below ``low``, sell above ``high``.

    ``series`` has symbol, timestamp, close and rsi, one row per symbol and time.  A trade opens at the first
    oversold close and ends at the next overbought one; only then can another open.  Values on a line,
    NULL and NaN do nothing.  The last trade may be open: then its close and gain are NULL.  gain is also NULL
    for a price of 0.

    Only closes where the signal turns matter.  They are found month by month, so the rows of a long series
    spread over many tasks, and only its turns are put in one order.
    """
    side = F.when(F.isnan("rsi"), None).when(F.col("rsi") < low, "buy").when(F.col("rsi") > high, "sell")
    signals = series.select("symbol", "timestamp", "close", side.alias("side")).where("side is not null")
    for block in (["symbol", "month"], ["symbol"]):
        before = F.lag("side").over(Window.partitionBy(*block).orderBy("timestamp"))
        signals = signals.withColumn("month", F.trunc("timestamp", "month")).withColumn("before", before)
        signals = signals.where("before is null or before <> side").drop("before")
    in_time = Window.partitionBy("symbol").orderBy("timestamp")
    paired = signals.withColumn("closed_at", F.lead("timestamp").over(in_time)).withColumn("close_price", F.lead("close").over(in_time))
    return paired.where("side = 'buy'").select(
        "symbol", F.row_number().over(in_time).alias("trade"), F.col("timestamp").alias("opened_at"), F.col("close").alias("open_price"),
        "closed_at", "close_price", (F.try_divide("close_price", "close") - 1).alias("gain"),
    )


def total_gains(trades: DataFrame) -> DataFrame:
    """(symbol, trades, gain): each symbol's closed trades and what they earned when all money goes from one into the next."""
    return trades.where("closed_at is not null").groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"), (F.product(F.col("gain") + 1) - 1).alias("gain"))
