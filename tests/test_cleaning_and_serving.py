"""Cleaning, fill strategies, profiles, winners, revisions and keyed upserts."""

from __future__ import annotations

import math
from datetime import datetime

from barlake.operators import cleaning, serving
from barlake.plans import jobs
from barlake.schemas import LANDED_BAR_SCHEMA

from conftest import as_bag

T0 = datetime(2024, 1, 1, 12)


def landed(spark, rows):
    """Landed text bars: (symbol, timestamp, close, object_name, published_at); other measures '1'."""
    full = [(s, t, "1", "1", "1", c, "100", o, p) for s, t, c, o, p in rows]
    return spark.createDataFrame(full, LANDED_BAR_SCHEMA)


def test_fill_strategies_worked_case(spark):
    raw = landed(spark, [
        ("ABC", "2024-01-01", "10", "o1", T0),
        ("ABC", "2024-01-01", "10", "o1", T0),  # an exact repeat
        ("ABC", "2024-01-02", "n/a", "o2", T0),
        ("ABC", "2024-01-03", "40", "o3", T0),
        (None, "2024-01-03", "40", "o4", T0),
        ("ABC", "2024-02-30", "40", "o5", T0),
    ])
    clean = cleaning.clean_bars(raw)

    def closes(df):
        return sorted((r.close for r in df.collect()), key=lambda v: (v is None, v))

    assert closes(clean) == [10.0, 40.0, None]
    assert closes(cleaning.fill_bars(clean, "drop")) == [10.0, 40.0]
    assert closes(cleaning.fill_bars(clean, "zeroes")) == [0.0, 10.0, 40.0]
    assert closes(cleaning.fill_bars(clean, "mean")) == [10.0, 25.0, 40.0]
    rejects = {r.object_name: r.reason for r in cleaning.landed_rejects(raw).collect()}
    assert rejects == {"o4": "missing symbol", "o5": "invalid timestamp"}


def test_describe_counts_nan_and_ranks_it_highest(spark):
    raw = landed(spark, [("A", "2024-01-01", "1", "o", T0), ("A", "2024-01-02", "NaN", "o", T0),
                         ("A", "2024-01-03", "3", "o", T0), ("A", "2024-01-04", "", "o", T0)])
    rows = {r.summary: r.close for r in cleaning.describe_bars(cleaning.type_bars(raw)).collect()}
    assert rows["count"] == 3.0 and math.isnan(rows["mean"]) and math.isnan(rows["max"]) and rows["min"] == 1.0


def test_bar_counts_laws(spark, small_tables):
    from barlake.plans import jobs

    counts = jobs.count_bars(spark, small_tables).collect()
    total = jobs.landed(spark, small_tables).count()
    assert sum(r.loaded for r in counts) == total
    assert all(r.loaded >= r.clean >= r.served for r in counts)
    assert [r for r in counts if r.symbol is None][0].clean == 0


def test_latest_landed_version_wins(spark):
    raw = landed(spark, [
        ("A", "2024-01-01", "10", "obj-1", T0),
        ("A", "2024-01-01", "11", "obj-2", datetime(2024, 1, 2)),
        ("A", "2024-01-01", "12", "obj-3", datetime(2024, 1, 2)),
        ("A", "2024-01-01 10:00:00", "13", "obj-4", T0),
    ])
    got = {(r.timestamp, r.close) for r in serving.latest_landed_bars(raw).collect()}
    assert got == {(datetime(2024, 1, 1), 12.0), (datetime(2024, 1, 1, 10), 13.0)}


def test_revisions_any_order_and_repeats(spark):
    base = serving.latest_landed_bars(landed(spark, [("A", "2024-01-01", "10", "o", T0), ("B", "2024-01-01", "5", "o", T0)]))
    schema = "symbol string, timestamp timestamp, open double, high double, low double, close double, volume double, version long, revised_at timestamp"
    r1 = ("A", datetime(2024, 1, 1), 1.0, 1.0, 1.0, 20.0, None, 1, T0)
    r2 = ("A", datetime(2024, 1, 1), 2.0, 2.0, 2.0, 30.0, None, 2, T0)
    new = ("C", datetime(2024, 1, 1), 3.0, 3.0, 3.0, 3.0, 3.0, 1, T0)
    in_order = serving.apply_revisions(base, spark.createDataFrame([r1, r2, new], schema))
    shuffled = serving.apply_revisions(base, spark.createDataFrame([r2, new, r1, r2, r1], schema))
    assert as_bag(in_order.collect()) == as_bag(shuffled.collect())
    got = {r.symbol: (r.close, r.volume, r.version) for r in in_order.collect()}
    assert got == {"A": (30.0, None, 2), "B": (5.0, 100.0, 0), "C": (3.0, 3.0, 1)}


def test_cleaning_counts_add_up(spark):
    raw = landed(spark, [
        ("A", "2024-01-01", "1", "o1", T0),
        ("A", "2024-01-01", "1", "o1", T0),
        (None, "2024-01-02", "1", "o2", T0),
        ("A", "2024/01/03", "1", "o3", T0),
    ])
    counts = {r["count"]: r["value"] for r in cleaning.cleaning_counts(raw, cleaning.clean_bars(raw)).collect()}
    assert counts == {"rows_read": 4, "rows_rejected": 2, "bars_kept": 1}


def test_serving_job_lists_its_table_in_the_catalog(spark, small_tables):
    rows = jobs.enrich_to_serving(spark, small_tables).count()
    (found,) = [t.name for t in spark.catalog.listTables("barlake") if t.name.startswith("serving")]
    assert spark.table(f"barlake.{found}").count() == rows > 0
