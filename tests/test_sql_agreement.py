"""Jobs agree with their DuckDB statements on the small test tables, and on the odd copy."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from barlake.plans import duckdb_sql as sql
from barlake.plans import jobs
from barlake.sources.requests import backfill_requests

from conftest import as_bag, same_rows

CASES = [
    ("clean", jobs.clean_landed_bars, sql.CLEAN_LANDED_BARS),
    ("describe", jobs.describe_landed_bars, sql.DESCRIBE_BARS),
    ("counts", jobs.count_bars, sql.BAR_COUNTS),
    ("calendar", jobs.calendar_compat, sql.CALENDAR_FEATURES),
    ("calendar_standard", jobs.calendar_standard, sql.CALENDAR_FEATURES_STANDARD),
    ("indicators", jobs.compat_indicators, sql.TECHNICAL_INDICATORS),
    ("moving_average", jobs.compat_moving_average, sql.MOVING_AVERAGE),
    ("price_change", jobs.compat_price_change, sql.PRICE_CHANGE),
    ("volatility", jobs.compat_volatility, sql.VOLATILITY),
    ("sma", jobs.standard_moving_average, sql.MOVING_AVERAGE_STANDARD),
    ("bollinger", jobs.standard_bollinger, sql.BOLLINGER_STANDARD),
    ("volatility_standard", jobs.standard_volatility, sql.VOLATILITY_STANDARD),
    ("zones", jobs.rsi_zones, sql.RSI_ZONES),
    ("index", jobs.chronological_index, sql.CHRONOLOGICAL_INDEX),
    ("fill_drop", jobs.fill_drop, sql.FILL_DROP_BARS),
    ("fill_zero", jobs.fill_zero, sql.FILL_ZERO_BARS),
    ("fill_mean", jobs.fill_mean, sql.FILL_MEAN_BARS),
    ("monthly", jobs.monthly_means, sql.MONTHLY_PERFORMANCE),
    ("yearly", jobs.yearly_means, sql.YEARLY_PERFORMANCE),
    ("preview", jobs.preview_clean_bars, sql.PREVIEW_BARS),
    ("predictions", jobs.predictions_joined, sql.ATTACH_PREDICTIONS),
    ("calendar_weeks", jobs.weekly_forecast_calendar, sql.FORECAST_CALENDAR),
    ("dates", jobs.parse_landed_dates, sql.PARSE_BAR_DATES),
    ("revisions", jobs.revised_daily_bars, sql.APPLY_BAR_REVISIONS),
    ("redeliveries", jobs.redelivered_messages, sql.MESSAGE_REDELIVERIES),
    ("correlations", jobs.indicator_correlations, sql.CORRELATION_MATRIX),
    ("document_status", jobs.intraday_status, sql.INTRADAY_DOCUMENT_STATUS),
    ("payload_archive", jobs.payload_archive, sql.ARCHIVE_MESSAGE_PAYLOADS),
    ("history_landed", jobs.history_lines_landed, sql.CSV_HISTORY_TO_LANDED),
    ("film_ratings", jobs.film_rating_rows, sql.FILM_RATINGS),
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


@pytest.fixture(scope="module")
def tables(data_root):
    return {name: (os.path.join(data_root, name), duck(os.path.join(data_root, name))) for name in ("sf0.001", "odd")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables, folder, name, job, statement):
    path, con = tables[folder]
    ours = job(spark, path).collect()
    theirs = con.execute(statement).fetchall()
    assert len(ours) == len(theirs)
    assert same_rows([tuple(r) for r in ours], theirs)


def test_backfill_matches_sql_at_a_fixed_anchor(spark, tables):
    path, con = tables["odd"]
    ours = as_bag(backfill_requests(jobs.read_table(spark, path, "watchlist"), "2024-03-15").collect())
    statement = sql.BACKFILL_REQUESTS.replace("current_date", "DATE '2024-03-15'")
    assert ours == as_bag(con.execute(statement).fetchall())
