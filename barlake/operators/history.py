"""Weekly bars, the versions of each bar over time, and months still without bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.parsing import is_number, parse_bar_time
from barlake.operators.cleaning import type_bars, valid_bar
from barlake.schemas import MEASURES


def _number(column: str) -> Column:
    return F.when(is_number(column), F.col(column))


def weekly_bars(served: DataFrame) -> DataFrame:
    """One bar per symbol and week (Monday to Sunday, named by its Sunday) from bars of any finer frequency.

    Open and close are the first and last numbers of the week, volume is the sum.  Missing and NaN
    measures are skipped; a measure without any number in the week is NULL.  Needs one row per
    symbol and timestamp.
    """
    at = lambda column: F.when(is_number(column), F.col("timestamp"))
    week = F.date_add(F.trunc("timestamp", "week"), 6)
    return served.groupBy("symbol", week.alias("week")).agg(
        F.min_by("open", at("open")).alias("open"),
        F.max(_number("high")).alias("high"),
        F.min(_number("low")).alias("low"),
        F.max_by("close", at("close")).alias("close"),
        F.sum(_number("volume")).alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def bar_history(landed: DataFrame) -> DataFrame:
    """Every version of each bar with the time span in which it was the latest known.

    A landed row starts a version when any measure differs from the row published before it, so
    resent bars start none.  The last version (``valid_to`` NULL) is the bar that is served.
    """
    typed = valid_bar(type_bars(landed, keep=("published_at", "object_name")))
    arrivals = Window.partitionBy("symbol", "timestamp").orderBy("published_at", "object_name", *MEASURES)
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(m).eqNullSafe(F.lag(m).over(arrivals))
    starts = typed.withColumn("starts", (F.row_number().over(arrivals) == 1) | ~same).where("starts")
    published = F.col("published_at").cast("timestamp")
    return starts.select(
        "symbol",
        "timestamp",
        F.row_number().over(arrivals).alias("version"),
        *MEASURES,
        published.alias("valid_from"),
        F.lead(published).over(arrivals).alias("valid_to"),
    )


def unfilled_requests(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """The month requests (symbol, month, ...) for which no valid bar has landed yet."""
    bars = valid_bar(landed.select("symbol", parse_bar_time("timestamp").alias("timestamp")))
    filled = bars.select("symbol", F.date_format("timestamp", "yyyy-MM").alias("month")).distinct()
    return requests.join(filled, ["symbol", "month"], "left_anti").select(requests.columns)
