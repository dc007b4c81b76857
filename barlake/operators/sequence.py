"""Ordered series at any size: global row positions and halo chunks.

Window functions partitioned by a series key sort each series inside one task.
A single hot series (one symbol can hold a large share of all bars) then
becomes one task that must sort and buffer everything.  The helpers here keep
every task bounded whatever the skew:

1. ``number_rows`` gives each row its 0-based position in its series without
   ever sorting a whole series in one task.  Rows are cut into blocks by a
   monotone function of the order (by default the month of the timestamp, so a
   block's size is bounded by the time resolution of the bars, not by the data
   volume).  Rows are ranked within (series, block); block sizes are counted,
   prefix-summed per series over the small table of blocks and joined back.
   Every step is a deterministic function of the data, so recomputation after
   a lost executor gives the same positions.  Series that fit one chunk are ranked as they are.

2. ``with_halo`` cuts each series into chunks of ``chunk_rows`` positions and
   copies the last ``back`` rows of each chunk into the next chunk (and the
   first ``ahead`` rows into the previous one).  Row-framed windows over
   ``Window.partitionBy(keys, _chunk).orderBy(pos)`` then see exactly the rows
   they would see over the whole series, and each window partition holds at
   most ``chunk_rows + back + ahead`` rows.

3. ``over_series`` wraps both steps around a window computation and keeps one
   output row per input row.

Lags become self-joins on (keys, pos - k) where a halo is not convenient; the
key (series, position) is unique, so hash partitioning spreads a hot series.
Series keys must not be NULL.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.parsing import is_number
from barlake.session import materialize

CHUNK_ROWS_CONF = "barlake.series.chunkRows"
DEFAULT_CHUNK_ROWS = 1_000_000
BLOCK_UNIT_CONF = "barlake.series.blockUnit"
DEFAULT_BLOCK_UNIT = "month"

_BLOCK = "_seq_block"
_RANK = "_seq_rank"
_COUNT = "_seq_count"
_OFFSET = "_seq_offset"
CHUNK = "_seq_chunk"
OWN = "_seq_own"


def chunk_rows_of(df: DataFrame, chunk_rows: int | None = None) -> int:
    if chunk_rows is not None:
        return int(chunk_rows)
    return int(df.sparkSession.conf.get(CHUNK_ROWS_CONF, str(DEFAULT_CHUNK_ROWS)))


def default_block(df: DataFrame, order: Sequence[Column | str]) -> Column:
    """Blocks for numbering: the first order column truncated to a calendar unit.

    The unit (``barlake.series.blockUnit``, default month) bounds a block by
    the time resolution of the bars: one-second bars give at most about 2.7
    million rows per symbol and month, whatever the data volume, while sparse
    daily series still form few blocks.
    """
    first = order[0] if order else None
    unit = df.sparkSession.conf.get(BLOCK_UNIT_CONF, DEFAULT_BLOCK_UNIT)
    if isinstance(first, str) and isinstance(df.schema[first].dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.date_trunc(unit, F.col(first))
    if isinstance(first, str) and isinstance(df.schema[first].dataType, T.DateType):
        return F.col(first)
    return F.lit(0)


def by_length(df: DataFrame, keys: Sequence[str], chunk_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of series that fit one chunk, and those of longer ones.

    There are fewer long series than the table has chunks of rows, so their names travel to the rows.
    """
    df = df.dropna(subset=list(keys))
    long = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(_COUNT)).filter(F.col(_COUNT) > chunk_rows_of(df, chunk_rows)).select(*keys)
    return df.join(F.broadcast(long), list(keys), "left_anti"), df.join(F.broadcast(long), list(keys), "left_semi")


def total_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> list[Column]:
    """``order``, with exact ties broken by the columns outside keys and order."""
    named = set(keys) | {c for c in order if isinstance(c, str)}
    extra = [c for c in df.columns if c not in named]
    ties = [F.struct(*[F.col(c) for c in extra])] if extra else []
    return [*[F.col(c) if isinstance(c, str) else c for c in order], *ties]


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    pos_col: str = "pos",
    block: Column | None = None,
) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row within its series.

    ``block`` must be non-decreasing along ``order`` (default: the month of a
    leading time column).  Columns outside keys and order only break exact
    ties, so the numbering is reproducible.
    """
    keys = list(keys)
    blocked = df.withColumn(_BLOCK, block if block is not None else default_block(df, order)).dropna(subset=[_BLOCK])
    short, long = by_length(blocked, keys)
    whole = Window.partitionBy(*keys).orderBy(*total_order(df, keys, order))
    numbered = short.select(*df.columns, (F.row_number().over(whole) - 1).cast("long").alias(pos_col))
    return numbered.unionByName(_number_by_blocks(long, df.columns, keys, total_order(df, keys, order), pos_col))


def _number_by_blocks(blocked: DataFrame, columns: Sequence[str], keys: list[str], order: list[Column], pos_col: str) -> DataFrame:
    within = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    ranked = blocked.withColumn(_RANK, F.row_number().over(within) - 1)
    sizes = blocked.groupBy(*keys, _BLOCK).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys, _BLOCK, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET)
    )
    joined = ranked.join(offsets, [*keys, _BLOCK])
    return joined.select(*columns, (F.col(_OFFSET) + F.col(_RANK)).alias(pos_col))


#: Positions in the tables of :func:`numbered_values`.
POSITION = "_pos"


def numbered_values(df: DataFrame, column: str, keys: Sequence[str], order: Sequence[str], time_col: str | None = None) -> DataFrame:
    """(keys, time or first order column, column, position) of every number in ``column``, written once for all its readers."""
    values = df.filter(is_number(column)).select(*keys, *[c for c in order if c not in keys])
    kept = list(dict.fromkeys([*keys, time_col or order[0], column, POSITION]))
    return materialize(number_rows(values, keys, order, POSITION).select(*kept), "numbered-values")


def with_halo(
    df: DataFrame,
    pos_col: str,
    back: int,
    ahead: int = 0,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Assign chunks of ``chunk_rows`` positions and copy halo rows across chunk edges.

    Adds ``_seq_chunk`` and ``_seq_own`` (true for the copy in the row's own
    chunk).  A row at position p in chunk c is copied into chunk c + k when the
    chunk's first ``back`` positions need it, and into c - k for ``ahead``.
    """
    size = chunk_rows_of(df, chunk_rows)
    if size < 1:
        raise ValueError("chunk_rows must be positive")
    pos = F.col(pos_col)
    chunk = F.floor(pos / F.lit(size)).cast("long")
    shifts: list[Column] = [F.lit(0)]
    for k in range(1, math.ceil(back / size) + 1 if back > 0 else 1):
        # needed by chunk c + k when p >= (c + k) * size - back
        shifts.append(F.when(pos >= (chunk + k) * size - back, F.lit(k)))
    for k in range(1, math.ceil(ahead / size) + 1 if ahead > 0 else 1):
        # needed by chunk c - k when p < (c - k + 1) * size + ahead
        shifts.append(F.when((chunk - k >= 0) & (pos < (chunk - k + 1) * size + ahead), F.lit(-k)))
    shift = F.explode(F.filter(F.array(*shifts), lambda s: s.isNotNull()))
    return (
        df.withColumn("_seq_shift", shift)
        .withColumn(CHUNK, chunk + F.col("_seq_shift"))
        .withColumn(OWN, F.col("_seq_shift") == 0)
        .drop("_seq_shift")
    )


def chunk_window(keys: Sequence[str], pos_col: str) -> WindowSpec:
    """The window over one chunk of a series, ordered by position."""
    return Window.partitionBy(*keys, CHUNK).orderBy(pos_col)


def over_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    back: int,
    ahead: int = 0,
    pos_col: str | None = None,
    chunk_rows: int | None = None,
    positioned: bool = False,
) -> DataFrame:
    """Run row-framed window logic over each whole series with bounded tasks.

    ``compute(frame, w)`` adds columns using window ``w`` (ordered by
    position); frames must look back at most ``back`` rows and ahead at most
    ``ahead`` rows in total, stacked windows included.  With
    ``positioned=True`` the input already carries ``pos_col``.
    """
    if not positioned and not pos_col:
        # A series of one chunk needs no positions: its order is enough.
        short, long = by_length(df, keys, chunk_rows)
        cut = with_halo(number_rows(long, keys, order, "_seq_pos"), "_seq_pos", back, ahead, chunk_rows)
        whole = short.withColumns({CHUNK: F.lit(0).cast("long"), OWN: F.lit(True)})
        w = Window.partitionBy(*keys, CHUNK).orderBy(*total_order(df, keys, order))
        return compute(whole.unionByName(cut.drop("_seq_pos")), w).filter(F.col(OWN)).drop(CHUNK, OWN)
    pos = pos_col or "_seq_pos"
    numbered = df if positioned else number_rows(df, keys, order, pos)
    framed = with_halo(numbered, pos, back, ahead, chunk_rows)
    out = compute(framed, chunk_window(keys, pos)).filter(F.col(OWN)).drop(CHUNK, OWN)
    return out if pos_col else out.drop(pos)


def lag_join(
    df: DataFrame,
    keys: Sequence[str],
    pos_col: str,
    columns: dict[str, str],
    k: int = 1,
) -> DataFrame:
    """Attach values of the row ``k`` positions earlier (``k < 0``: later).

    ``columns`` maps a source column to its output name.  Rows without such a
    neighbour get NULL.  The join key (keys, position) is unique.
    """
    prev = df.select(
        *[F.col(c).alias(f"_lag_key_{i}") for i, c in enumerate(keys)],
        (F.col(pos_col) + k).alias("_lag_pos"),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    cond = df[pos_col] == prev["_lag_pos"]
    for i, c in enumerate(keys):
        cond = cond & df[c].eqNullSafe(prev[f"_lag_key_{i}"])
    return df.join(prev, cond, "left").drop(*[f"_lag_key_{i}" for i in range(len(keys))], "_lag_pos")
