"""Refresh the report tables for the symbols a serving update touched.

Each report is recomputed from the serving rows of the touched symbols only
and upserted into its own keyed Parquet table, so a refresh costs in
proportion to what changed.  Reports: bar counts, monthly and yearly means,
the correlation matrix, the chart views, the seasonal decomposition and both
forecasts on one time axis.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import reports
from barlake.operators.decomposition import seasonal_decompose
from barlake.operators.forecasting import arima_forecast, sarima_forecast
from barlake.operators.sequence import numbered_values
from barlake.plans.enrich import with_estimates
from barlake.schemas import BAR_COLUMNS, BAR_ORDER, COMPAT_INDICATORS
from barlake.session import materialize
from barlake.sources.sinks import keyed_upsert, read_keyed_table

TIME_TYPE_CONF = "spark.sql.parquet.outputTimestampType"

# Report tables and their keys.
REPORT_KEYS = {
    "served_counts": ["symbol"],
    "monthly_performance": ["symbol", "year", "month"],
    "yearly_performance": ["symbol", "year"],
    "correlation_matrix": ["symbol", "x", "y"],
    "report_series": ["symbol", "timestamp", "view", "series"],
    "seasonal_decompose": ["symbol", "timestamp"],
    "history_with_forecasts": ["symbol", "timestamp", "series"],
}


def report_tables(served: DataFrame, period: int = 365) -> dict[str, DataFrame]:
    """Every report table computed from serving rows (any subset of whole symbols)."""
    closes = numbered_values(served, "close", ["symbol"], BAR_ORDER)
    arima = arima_forecast(served, numbered=closes)
    sarima = sarima_forecast(served, numbered=closes)
    return {
        "served_counts": served.groupBy("symbol").agg(
            F.count(F.lit(1)).alias("served"), F.max("timestamp").alias("latest")
        ),
        "monthly_performance": reports.monthly_performance(served),
        "yearly_performance": reports.yearly_performance(served),
        "correlation_matrix": reports.correlation_matrix(served),
        "report_series": reports.report_series(served),
        "seasonal_decompose": seasonal_decompose(served, period, numbered=closes),
        "history_with_forecasts": reports.history_with_forecasts(served, arima, sarima),
    }


def refresh_reports(
    spark: SparkSession, serving_location: str, reports_root: str, symbols: DataFrame, period: int = 365
) -> None:
    """Recompute every report for ``symbols`` from the serving table and upsert them.

    Rows of a touched symbol that a refresh no longer produces (for example a
    forecast that stopped fitting) are replaced by the new set of that symbol.
    """
    serving_table = read_keyed_table(spark, serving_location)
    if serving_table is None:
        return
    symbols = symbols.select("symbol").distinct()
    # Reports read no calendar columns.
    bars = serving_table.select(*BAR_COLUMNS, *COMPAT_INDICATORS, "forecast")
    touched = materialize(with_estimates(bars).join(symbols, "symbol", "left_semi"), "touched-series")
    # The chart views repeat each bar's time: 64-bit times are written faster than the default.
    time_type = spark.conf.get(TIME_TYPE_CONF)
    spark.conf.set(TIME_TYPE_CONF, "TIMESTAMP_MICROS")
    try:
        for name, table in report_tables(touched, period).items():
            # Replace each touched symbol's rows as a whole, also where none are left.
            keyed_upsert(spark, table, f"{reports_root}/{name}", ["symbol"], replaces=symbols)
    finally:
        spark.conf.set(TIME_TYPE_CONF, time_type)


def report_refresher(
    spark: SparkSession, serving_location: str, reports_root: str, period: int = 365
) -> Callable[[DataFrame, DataFrame], None]:
    """A hook for the serving stream: refresh reports for the groups just upserted."""

    def refresh(enriched: DataFrame, groups: DataFrame) -> None:
        refresh_reports(spark, serving_location, reports_root, groups.select("symbol"), period)

    return refresh


def report_inventory(spark: SparkSession, reports_root: str) -> DataFrame:
    """(report, rows) for every report table under ``reports_root``."""
    counts = []
    for name in REPORT_KEYS:
        table = read_keyed_table(spark, f"{reports_root}/{name}")
        n = table.count() if table is not None else 0
        counts.append((name, n))
    return spark.createDataFrame(counts, "report string, rows long")
