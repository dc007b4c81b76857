"""Centroid clustering in integers, where rotated coordinates spare most distance computations.

Every vector is stored with its leading coordinates along the directions of largest variance and the length of
what is left.  The distance between two vectors in those coordinates, plus the squared difference of those
lengths, never exceeds their real distance.  So a vector is compared in full only with centroids whose bound
is below the best distance found, and these comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.session import materialize

#: Rotated coordinates that are stored.
LEADING = 8
#: Rounding errors of a bound, as a share of the squared lengths it comes from.
ROUNDING = 1e-9


def _rotation(vectors: DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The mean, and the directions of largest variance as columns."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            x = np.column_stack([np.ones(batch.num_rows), matrix(batch.column(0))]).astype(float)
            total = total + x.T @ x
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    cells = vectors.select(column).mapInArrow(moments, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toPandas()
    total = cells["value"].to_numpy().reshape(2 * (int(len(cells) ** 0.5),))
    mean = total[0, 1:] / total[0, 0]
    return mean, np.linalg.eigh(total[1:, 1:] / total[0, 0] - np.outer(mean, mean))[1][:, ::-1][:, :LEADING]


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def project(x: np.ndarray, mean: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading rotated coordinates, and the length of the rest."""
    centred = x - mean
    leading = centred @ directions
    return leading, np.sqrt(np.maximum((centred**2).sum(axis=1) - (leading**2).sum(axis=1), 0))


def closest(x: np.ndarray, leading: np.ndarray, rest: np.ndarray, centres: np.ndarray, mean: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centre of each row of integers x; ties go to the smaller number."""
    near, far = project(centres, mean, directions)
    bounds = ((leading[:, None] - near) ** 2).sum(axis=2) + (rest[:, None] - far) ** 2
    size = (leading**2).sum(axis=1) + rest**2
    bounds -= ROUNDING * (1 + size[:, None] + (near**2).sum(axis=1) + far**2)
    own = bounds.argmin(axis=1)
    best = ((x - centres[own]) ** 2).sum(axis=1)
    for number, centre in enumerate(centres):
        rows = np.flatnonzero((bounds[:, number] <= best) & (own != number))
        distance = ((x[rows] - centre) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (number < own[rows]))
        own[rows[better]], best[rows[better]] = number, distance[better]
    return own, best


def cluster(vectors: DataFrame, centres: list[list[int]], rounds: int, key: str = "vec_id", column: str = "x") -> tuple[DataFrame, list[list[int]]]:
    """Move the centres `rounds` times to the means (rounded down) of their vectors, then assign every vector.

    `column` holds arrays of equally many whole numbers below 2**27 in size, so that no squared distance leaves a
    long.  A centre without vectors stays.  Returns (key, cluster, distance), distances being squared, and
    the centres.  Without centres there are no rows.

    A round reads the stored vectors once and shuffles one row of sums for each centre, component and task.
    """
    schema = vectors.select(key).schema.add("cluster", T.IntegerType()).add("distance", T.LongType())
    if not centres:
        return vectors.sparkSession.createDataFrame([], schema), centres
    mean, directions = _rotation(vectors, column)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = project(matrix(batch.column(1)), mean, directions)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(leading), pa.list_(pa.float64())), pa.array(rest)], [*batch.schema.names, "leading", "rest"])

    rows = vectors.select(F.col(key).alias("key"), F.col(column).alias("x"))
    stored = materialize(rows.mapInArrow(rotate, T.StructType([*rows.schema, T.StructField("leading", T.ArrayType(T.DoubleType())), T.StructField("rest", T.DoubleType())])), "rotated")

    def assigned(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x, leading, rest = batch.columns[-3:]
        x = matrix(x)
        return x, *closest(x, matrix(leading), rest.to_numpy(), centres, mean, directions)

    for _ in range(rounds):
        now = np.array(centres, np.int64)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(now), now.shape[1] + 1), np.int64)
            for batch in batches:
                x, own, _ = assigned(batch, now)
                np.add.at(total, own, np.column_stack([np.ones(len(x), np.int64), x]))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

        cells = stored.select("x", "leading", "rest").mapInArrow(sums, "at long, value long")
        cells = cells.groupBy("at").agg(F.sum(F.col("value").cast("decimal(28,0)")).alias("value")).orderBy("at").collect()
        total = np.array([int(c["value"]) for c in cells], object).reshape(len(now), -1)
        centres = [[int(s) // int(row[0]) for s in row[1:]] if row[0] else old for row, old in zip(total, centres)]

    last = np.array(centres, np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, own, distance = assigned(batch, last)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own.astype(np.int32)), pa.array(distance)], schema.names)

    return stored.mapInArrow(assign, schema), centres
