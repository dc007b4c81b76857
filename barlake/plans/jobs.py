"""Runnable jobs over a folder of tables: each takes (spark, tables_dir).

A folder of tables holds one Parquet object per table (``landed_bars``,
``flat_messages``, ``intraday_messages``, ``csv_lines``, ``watchlist``,
``bar_revisions``, ``film_messages``).  Jobs that write (CSV exports, the
serving table, archives, stream checkpoints) do so under a fresh folder of
the session's shared checkpoint folder and return what reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.calendar import add_calendar_features
from barlake.functions.parsing import is_number, parse_any_bar_time
from barlake.operators import cleaning, indicators, ingest, regression, reports, serving, standard
from barlake.operators.backtest import choose_forecast_model, forecast_backtest, forecast_errors
from barlake.operators.decomposition import seasonal_decompose
from barlake.operators.forecasting import arima_forecast, sarima_forecast
from barlake.operators.history import bar_history, unfilled_requests, weekly_bars
from barlake.operators.signals import signal_trades, total_gains
from barlake.plans import enrich
from barlake.schemas import BAR_COLUMNS, MEASURES
from barlake.session import materialize, run_dir
from barlake.sources.requests import answers_as_messages, backfill_requests, with_answers
from barlake.sources.sinks import archive_payloads, compact_landed, keyed_upsert, read_keyed_table, read_payload_archive, write_messages
from barlake.sources.tables import read_table

REVISED_COLUMNS = [*BAR_COLUMNS, "version"]


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_bars")


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_bars(landed(spark, tables_dir))


def staged_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars written once, for jobs whose operators read them in several branches."""
    return materialize(clean(spark, tables_dir), "clean-bars")


def staged_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest landed version per (symbol, timestamp), written once."""
    return materialize(serving.latest_landed_bars(landed(spark, tables_dir)), "serving-winners")


def served(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving rows (latest landed version per symbol and timestamp, enriched) without a write."""
    return enrich.enrich_bars(staged_winners(spark, tables_dir), "compat").bars


# --- cleaning and profiles -------------------------------------------------

def clean_landed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, valid, distinct bars, written with the rejected rows and the counts beside them."""
    folder = run_dir(spark, "clean-bars")
    raw = landed(spark, tables_dir)
    cleaning.clean_bars(raw).write.parquet(f"{folder}/bars")
    bars = spark.read.parquet(f"{folder}/bars")
    cleaning.landed_rejects(raw).write.parquet(f"{folder}/rejects")
    cleaning.cleaning_counts(raw, bars).write.parquet(f"{folder}/counts")
    return bars


def describe_landed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count / mean / stddev / min / max of each measure over every landed row."""
    return cleaning.describe_bars(cleaning.type_bars(landed(spark, tables_dir)))


def count_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded, clean bars kept and distinct bar times per symbol."""
    raw = landed(spark, tables_dir)
    return cleaning.bar_counts(raw, cleaning.clean_bars(raw))


def fill_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.fill_bars(clean(spark, tables_dir), "drop")


def fill_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.fill_bars(clean(spark, tables_dir), "zeroes")


def fill_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.fill_bars(clean(spark, tables_dir), "mean")


def parse_landed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row's time text parsed in the stored and export layouts."""
    return landed(spark, tables_dir).select(
        "object_name", F.col("timestamp").alias("raw"), parse_any_bar_time("timestamp").alias("parsed")
    )


def preview_clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.preview(clean(spark, tables_dir), 20)


# --- calendar and indicators -----------------------------------------------

def calendar_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_calendar_features(clean(spark, tables_dir), "compat")


def calendar_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_calendar_features(clean(spark, tables_dir), "standard")


def compat_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.technical_indicators(staged_clean(spark, tables_dir))


def compat_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.moving_average(staged_clean(spark, tables_dir), "close", 10)


def compat_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.price_change(staged_clean(spark, tables_dir))


def compat_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.volatility(staged_clean(spark, tables_dir), "close", 10)


def standard_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.framed_statistics(staged_clean(spark, tables_dir), 10, stats=("sma",))


def standard_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.framed_statistics(staged_clean(spark, tables_dir), 10, stats=("volatility",))


def standard_bollinger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.framed_statistics(
        staged_clean(spark, tables_dir), 10, stats=("middle_band", "upper_band", "lower_band")
    )


def standard_rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.rsi(staged_clean(spark, tables_dir), 14)


def standard_macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard.macd(staged_clean(spark, tables_dir), 12, 26, 9)


def rsi_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rsi_zones(staged_clean(spark, tables_dir))


def chronological_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.chronological_index(staged_clean(spark, tables_dir))


# --- reports ---------------------------------------------------------------

def monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_performance(clean(spark, tables_dir), "close")


def yearly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_performance(clean(spark, tables_dir), "close")


def indicator_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.correlation_matrix(indicators.technical_indicators(staged_clean(spark, tables_dir)))


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_series(served(spark, tables_dir))


def predictions_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars left-joined to a predictions table (here: close as the prediction)."""
    bars = clean(spark, tables_dir)
    predictions = bars.filter(is_number("close")).select("symbol", "timestamp", F.col("close").alias("forecast"))
    return reports.attach_predictions(bars, predictions)


def weekly_forecast_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.forecast_calendar(clean(spark, tables_dir), 30)


# --- models and time-series analysis ---------------------------------------

def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = clean(spark, tables_dir)
    return regression.hash_split(bars.filter(regression.usable(bars)), BAR_COLUMNS, 0.8, 42)


def close_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regression.fit_close_regression(materialize(clean(spark, tables_dir), "clean-bars")).metrics


def next_close_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    winners = staged_winners(spark, tables_dir)
    return regression.next_close_regression(winners)


def decompose_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    winners = staged_winners(spark, tables_dir)
    return seasonal_decompose(winners, 365)


def arima_close_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arima_forecast(staged_winners(spark, tables_dir))


def sarima_close_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sarima_forecast(staged_winners(spark, tables_dir))


def close_history_with_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    winners = staged_winners(spark, tables_dir)
    return reports.history_with_forecasts(winners, arima_forecast(winners), sarima_forecast(winners))


# --- enrichment jobs -------------------------------------------------------

def enrich_landed_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "enriched-csv")
    return enrich.run_enrich_export(spark, landed(spark, tables_dir), out, "compat")


def enrich_landed_export_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "enriched-standard-csv")
    export = enrich.run_enrich_export(spark, landed(spark, tables_dir), out, "standard")
    return export.withColumn("timestamp", F.to_timestamp("timestamp", enrich.EXPORT_TIME))


def enrich_csv_history_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "csv_lines")
    out = run_dir(spark, "enriched-history-csv")
    return enrich.run_enrich_export(spark, ingest.history_lines_as_landed(lines), out, "compat")


def enrich_to_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich and upsert into a new keyed table, which the catalog lists in namespace ``barlake``."""
    location = run_dir(spark, "serving")
    table = "barlake." + location.rsplit("/", 1)[-1].replace("-", "_")
    enrich.create_serving_table(spark, table, location)
    return enrich.run_enrich_serving(spark, landed(spark, tables_dir), location, table=table, model_path=f"{location}-model", profile_input=True)


def revised_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest landed bars as a keyed table with all revisions upserted into it."""
    location = run_dir(spark, "daily-bars")
    base = serving.latest_landed_bars(landed(spark, tables_dir)).withColumns({"version": F.lit(0).cast("long"), "year": F.year("timestamp")})
    keyed_upsert(spark, base.select(*REVISED_COLUMNS, "year"), location, serving.SERVING_KEYS, ["year"])
    upsert_revisions(spark, read_table(spark, tables_dir, "bar_revisions"), location)
    return read_keyed_table(spark, location).select(*REVISED_COLUMNS)


def upsert_revisions(spark: SparkSession, revisions: DataFrame, location: str) -> None:
    """Upsert versioned revisions into the keyed daily bars at ``location``; repeated ones change nothing.

    Only the years that revisions touch are read and written.
    """
    keys = serving.SERVING_KEYS
    years = [r[0] for r in revisions.select(F.year("timestamp")).distinct().collect()]
    current = read_keyed_table(spark, location).where(F.col("year").isin(years)).join(revisions.select(*keys).distinct(), keys, "left_semi")
    changed = serving.apply_revisions(current.drop("year"), revisions).withColumn("year", F.year("timestamp"))
    keyed_upsert(spark, changed.select(*REVISED_COLUMNS, "year"), location, keys, ["year"])


# --- messages --------------------------------------------------------------

def history_lines_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV history lines published as messages and landed as text bars, with the rejects of both steps beside them."""
    folder = run_dir(spark, "history-feed")
    replay = ingest.replay_csv_lines(read_table(spark, tables_dir, "csv_lines"), 1)
    replay.rejects.write.parquet(f"{folder}/rejected-lines")
    ingest.replay_as_messages(replay.messages).write.parquet(f"{folder}/messages")
    landing = ingest.land_flat_messages(spark.read.parquet(f"{folder}/messages"), dedupe=False)
    landing.rejects.write.parquet(f"{folder}/rejected-messages")
    landing.landed.write.parquet(f"{folder}/landed")
    return spark.read.parquet(f"{folder}/landed").select("symbol", "timestamp", *MEASURES)


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.message_redeliveries(
        read_table(spark, tables_dir, "flat_messages"), read_table(spark, tables_dir, "intraday_messages")
    )


def intraday_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.intraday_document_status(read_table(spark, tables_dir, "intraday_messages"))


def film_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed film records; messages that hold none are written with their reasons."""
    landing = ingest.film_records(read_table(spark, tables_dir, "film_messages"))
    landing.rejects.write.parquet(run_dir(spark, "rejected-films"))
    return landing.landed


def film_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.film_ratings(ingest.film_records(read_table(spark, tables_dir, "film_messages")).landed)


def bar_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean bars as messages; returns what stands in the topic's folder afterwards."""
    topic = run_dir(spark, "eod-bars")
    write_messages(ingest.publish_bars(clean(spark, tables_dir), "eod-bars"), topic)
    return spark.read.parquet(topic)


def payload_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = ingest.message_payloads(
        *[read_table(spark, tables_dir, t) for t in ("flat_messages", "intraday_messages", "film_messages")]
    )
    path = run_dir(spark, "payload-archive")
    archive_payloads(payloads, path)
    return read_payload_archive(spark, path)


def intraday_backfill(spark: SparkSession, tables_dir: str, anchor: str | None = None) -> DataFrame:
    return backfill_requests(read_table(spark, tables_dir, "watchlist"), anchor)


def backfill_gaps(spark: SparkSession, tables_dir: str, anchor: str = "2024-12-31") -> DataFrame:
    """Requested symbol-months that still have no bars, to be requested again."""
    return unfilled_requests(intraday_backfill(spark, tables_dir, anchor), landed(spark, tables_dir))


def fetched_intraday_documents(spark: SparkSession, tables_dir: str, anchor: str = "2024-12-31") -> DataFrame:
    """Publish the recorded answer of each month request; returns what stands in the topic's folder afterwards."""
    answers = read_table(spark, tables_dir, "intraday_responses")
    answered = with_answers(intraday_backfill(spark, tables_dir, anchor), answers, ["symbol", "interval", "month"])
    return _published(answered, "intraday-docs", "symbol")


def fetched_film_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the recorded answer of each film request; returns what stands in the topic's folder afterwards."""
    answers = read_table(spark, tables_dir, "film_responses")
    answered = with_answers(read_table(spark, tables_dir, "film_requests"), answers, ["title", "year"])
    return _published(answered, "film-docs", "title")


def _published(answered: DataFrame, topic: str, key: str) -> DataFrame:
    """Write the documents to the topic and the failed requests beside it."""
    spark = answered.sparkSession
    folder = run_dir(spark, topic)
    write_messages(answers_as_messages(answered, topic, key), f"{folder}/messages")
    answered.where("outcome <> 'document'").drop("body").write.parquet(f"{folder}/failed")
    return spark.read.parquet(f"{folder}/messages")


# --- history ---------------------------------------------------------------

def weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly bars of every served series."""
    return weekly_bars(serving.latest_landed_bars(landed(spark, tables_dir)))


def bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each bar, so that earlier results can be reproduced."""
    return bar_history(landed(spark, tables_dir))


def compacted_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the landed objects into few files by symbol; returns what reads back."""
    location = run_dir(spark, "landed-compacted")
    compact_landed(landed(spark, tables_dir), location)
    return spark.read.parquet(location).withColumn("published_at", F.col("published_at").cast("timestamp"))


def backtested_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of held-out closes; the errors per symbol and model are written beside them."""
    folder = run_dir(spark, "forecast-backtest")
    forecast_backtest(staged_winners(spark, tables_dir)).write.parquet(f"{folder}/steps")
    steps = spark.read.parquet(f"{folder}/steps")
    forecast_errors(steps).write.parquet(f"{folder}/errors")
    return steps


def forecasts_by_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's close forecast by four models, with the one that did best on held-out closes marked."""
    return choose_forecast_model(staged_winners(spark, tables_dir))


def backtested_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades on the report's RSI lines over the served closes; each symbol's total gain is written beside them."""
    folder = run_dir(spark, "signal-backtest")
    closes = staged_winners(spark, tables_dir).where(is_number("close"))
    signal_trades(standard.rsi(closes, 14)).write.parquet(f"{folder}/trades")
    trades = spark.read.parquet(f"{folder}/trades")
    total_gains(trades).write.parquet(f"{folder}/gains")
    return trades
