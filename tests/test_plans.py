"""Physical plans: pruning and pushdown at the scan, no Python in compat indicators, chunked windows."""

from __future__ import annotations

from barlake.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_bars_scan_is_pruned_and_filtered(spark, small_tables):
    plan = plan_text(jobs.clean(spark, small_tables))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "object_name" not in scan and "published_at" not in scan
    assert "IsNotNull(symbol)" in scan
