"""Typing, de-duplication, profiling and fill strategies for bars.

``clean_bars`` is the shared first step of every bar job: text is typed, rows
without symbol or valid time are dropped, and equal bars are kept once.  The
de-duplication is a hash aggregate with map-side partial aggregation, so
repeated deliveries shrink before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.parsing import is_number, parse_bar_time, parse_measure
from barlake.schemas import BAR_COLUMNS, MEASURES

FILL_STRATEGIES = ("drop", "zeroes", "mean")


def type_bars(landed: DataFrame, keep: Sequence[str] = (), float32: bool = False) -> DataFrame:
    """Landed text bars to typed bars; malformed text becomes NULL.

    Keeps ``symbol`` as is and the extra columns named in ``keep``.
    """
    raw = landed.select("symbol", "timestamp", *MEASURES, *keep)
    return raw.select(
        F.col("symbol"),
        parse_bar_time("timestamp").alias("timestamp"),
        *[parse_measure(m, float32=float32).alias(m) for m in MEASURES],
        *[F.col(c) for c in keep],
    )


def valid_bar(df: DataFrame) -> DataFrame:
    return df.filter(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())


def clean_bars(landed: DataFrame, float32: bool = False) -> DataFrame:
    """Typed, valid, distinct bars: one row per distinct (symbol, time, measures).

    Differing bars with one symbol and timestamp all stay; NaN equals NaN.
    """
    return valid_bar(type_bars(landed, float32=float32)).select(*BAR_COLUMNS).dropDuplicates()


def landed_rejects(landed: DataFrame) -> DataFrame:
    """Landed rows the cleaning step drops, with the object they came from and why."""
    ts = parse_bar_time("timestamp")
    reason = (
        F.when(F.col("symbol").isNull(), F.lit("missing symbol"))
        .when(F.col("timestamp").isNull(), F.lit("missing timestamp"))
        .when(ts.isNull(), F.lit("invalid timestamp"))
    )
    return landed.select(
        "object_name", "symbol", F.col("timestamp").alias("raw_timestamp"), reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def cleaning_counts(landed: DataFrame, clean: DataFrame) -> DataFrame:
    """(count, value) rows: rows read, rows rejected and clean bars kept."""
    read = landed.agg(F.lit("rows_read").alias("count"), F.count(F.lit(1)).alias("value"))
    rejected = landed_rejects(landed).agg(F.lit("rows_rejected").alias("count"), F.count(F.lit(1)).alias("value"))
    kept = clean.agg(F.lit("bars_kept").alias("count"), F.count(F.lit(1)).alias("value"))
    return read.unionByName(rejected).unionByName(kept)


def describe_bars(typed: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """count, mean, stddev (sample), min, max of each measure, as five rows.

    One aggregate pass; NULLs are ignored, NaN propagates into mean and
    stddev and ranks above every number for max.
    """
    stats = {
        "count": lambda c: F.count(c).cast("double"),
        "mean": lambda c: F.avg(c),
        "stddev": lambda c: F.stddev_samp(c),
        "min": lambda c: F.min(c),
        "max": lambda c: F.max(c),
    }
    aggs = [fn(F.col(c)).alias(f"{name}__{c}") for name, fn in stats.items() for c in columns]
    one = typed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("summary"), *[F.col(f"{name}__{c}").cast("double").alias(c) for c in columns])
            for name in stats
        ]
    )
    return one.select(F.inline(rows))


def bar_counts(landed: DataFrame, clean: DataFrame) -> DataFrame:
    """Per symbol (NULL included): rows loaded, clean bars kept, distinct bar times."""
    loaded = landed.groupBy("symbol").agg(F.count(F.lit(1)).alias("loaded"))
    kept = clean.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("clean"), F.count_distinct("timestamp").alias("served")
    )
    joined = loaded.join(kept, loaded["symbol"].eqNullSafe(kept["symbol"]), "left")
    return joined.select(
        loaded["symbol"],
        F.col("loaded"),
        F.coalesce(F.col("clean"), F.lit(0)).alias("clean"),
        F.coalesce(F.col("served"), F.lit(0)).alias("served"),
    )


def fill_bars(bars: DataFrame, strategy: str | None, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Apply a fill strategy to clean bars.

    ``None`` leaves the bars as they are; ``"drop"`` keeps bars whose five
    measures are all numbers; ``"zeroes"`` sets NULL or NaN measures to 0;
    ``"mean"`` sets them to the measure's mean over the same series (numbers
    only), leaving NULL when the series has none.
    """
    if strategy is None:
        return bars
    if strategy not in FILL_STRATEGIES:
        raise ValueError(f"unknown fill strategy {strategy!r}; expected one of {FILL_STRATEGIES}")
    if strategy == "drop":
        cond = F.lit(True)
        for m in MEASURES:
            cond = cond & is_number(m)
        return bars.filter(cond)
    if strategy == "zeroes":
        return bars.withColumns(
            {m: F.when(is_number(m), F.col(m)).otherwise(F.lit(0.0)) for m in MEASURES}
        )
    means = bars.groupBy(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)]).agg(
        *[F.avg(F.when(is_number(m), F.col(m))).alias(f"_mean_{m}") for m in MEASURES]
    )
    if keys:
        cond = None
        for i, k in enumerate(keys):
            term = F.col(k).eqNullSafe(F.col(f"_key_{i}"))
            cond = term if cond is None else cond & term
        joined = bars.join(means, cond, "left")
    else:
        # One series: the single row of means joins on a constant key.
        joined = bars.withColumn("_one", F.lit(1)).join(means.withColumn("_one", F.lit(1)), "_one", "left")
    filled = {m: F.when(is_number(m), F.col(m)).otherwise(F.col(f"_mean_{m}")) for m in MEASURES}
    return joined.withColumns(filled).select(*bars.columns)
