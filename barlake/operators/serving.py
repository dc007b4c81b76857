"""Keyed bar tables: one winner per key, versioned restatements.

Winners are chosen with ``max_by`` over a (version, tie-break) struct inside
a grouped aggregate, so partial aggregation collapses repeated deliveries on
the map side before the shuffle, and a hot symbol spreads over its many
(symbol, timestamp) keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.cleaning import type_bars, valid_bar
from barlake.schemas import BAR_COLUMNS, MEASURES

SERVING_KEYS = ["symbol", "timestamp"]


def pick_latest(
    df: DataFrame, keys: Sequence[str], rank: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One row per key: the one with the greatest ``rank`` tuple; its ``columns`` kept."""
    order = F.struct(*[F.col(c) for c in rank])
    carried = list(dict.fromkeys(c for c in [*rank, *columns] if c not in keys))
    payload = F.struct(*[F.col(c) for c in carried])
    picked = df.groupBy(*keys).agg(F.max_by(payload, order).alias("_win"))
    return picked.select(*keys, *[F.col(f"_win.{c}").alias(c) for c in columns if c not in keys])


def latest_landed_bars(landed: DataFrame) -> DataFrame:
    """Typed landed bars, one per (symbol, timestamp): latest published_at, then greatest object_name."""
    return latest_typed_bars(type_bars(landed, keep=("object_name", "published_at")))


def latest_typed_bars(typed: DataFrame) -> DataFrame:
    """Winners among typed bars that keep their ``object_name`` and ``published_at``."""
    return pick_latest(valid_bar(typed), SERVING_KEYS, ["published_at", "object_name"], [*BAR_COLUMNS])


def apply_revisions(base: DataFrame, revisions: DataFrame) -> DataFrame:
    """Merge versioned restatements: the highest version per (symbol, timestamp) wins.

    ``base`` bars count as version 0 unless they have a version.  A winning revision replaces all five
    measures, NULLs included.  Duplicate or out-of-order deliveries give the
    same result.
    """
    current = base.select(*BAR_COLUMNS, (F.col("version") if "version" in base.columns else F.lit(0)).cast("long").alias("version"))
    restated = revisions.select(
        "symbol",
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
        F.col("version").cast("long").alias("version"),
    )
    merged = current.unionByName(restated)
    return pick_latest(merged, SERVING_KEYS, ["version"], [*BAR_COLUMNS, "version"]).select(
        *BAR_COLUMNS, "version"
    )
