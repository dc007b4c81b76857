"""Whitening of embeddings from exact moments.

Components become whole numbers.  Each dimension's numbers are cut into bit planes, and a plane's bits of 64
rows are packed into one word.  The sum of products of two dimensions is then a weighted sum of the number of bits
that two planes have in common, so cross-products are exact, and they are centred as whole numbers before the
eigenvectors are found.  No subtraction loses digits, however far the mean is from zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.llm.centroids import matrix

#: Rows whose bit planes are compared at once: few enough for a processor's cache.
BLOCK = 8192


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the products of every two columns, as Python integers."""
    n, size = x.shape
    least = x.min(axis=0)
    shifted = (x - least).astype(np.uint64)
    bits = max(int(shifted.max()).bit_length(), 1)
    planes = (shifted.T[:, None, :] >> np.arange(bits, dtype=np.uint64)[:, None]) & np.uint64(1)
    packed = np.packbits(planes.astype(bool), axis=2)
    words = np.zeros((size * bits, -(-n // 64) * 8), np.uint8)
    words[:, : packed.shape[2]] = packed.reshape(size * bits, -1)
    words = words.view(np.uint64)
    common = np.zeros((size * bits,) * 2, np.int64)
    for k in range(size * bits):
        common[k, k:] = np.bitwise_count(words[k:] & words[k]).sum(axis=1, dtype=np.int64)
    common = np.triu(common) + np.triu(common, 1).T
    # A sum stays below n * 4**bits, so wider numbers need Python integers.
    kind = np.int64 if n.bit_length() + 2 * bits < 63 else object
    weights = np.array([1 << k for k in range(bits)], kind)
    products = (common.reshape(size, bits, size, bits).astype(kind) * weights[:, None, None] * weights).sum(axis=(1, 3)).astype(object)
    # Undo the shift: sum (a + r)(b + s) = sum ab + r sum b + s sum a + n r s.
    least, totals = least.astype(object), shifted.astype(object if kind is object else np.int64).sum(axis=0).astype(object)
    return products + np.outer(least, totals) + np.outer(totals, least) + n * np.outer(least, least)


@dataclass
class Whitening:
    """What makes vectors uncorrelated and equally spread: count and sums of the fitted rows, and the principal components."""

    n: int
    sums: list[int]
    variances: np.ndarray  # of the components, falling
    directions: np.ndarray  # one column for each component
    explained: np.ndarray
    #: Largest difference between the covariance of whitened vectors and the identity.
    identity_error: float


def fit(vectors: DataFrame, column: str = "x", components: int = 8) -> Whitening | None:
    """Fit on all rows; `column` holds arrays of equally many whole numbers.  None without rows.

    Components without variance beyond rounding are left out.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = matrix(batch.column(0))
            for at in range(0, len(x), BLOCK):
                part = x[at : at + BLOCK]
                total = total + cross_products(np.column_stack([np.ones(len(part), np.int64), part]))
        if isinstance(total, np.ndarray):
            # Sums can be longer than a long, so they travel as text.
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array([str(v) for v in total.ravel()])], ["at", "value"])

    cells = vectors.select(column).mapInArrow(moments, "at long, value string")
    cells = cells.groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).orderBy("at").collect()
    if not cells:
        return None
    total = np.array([int(c["value"]) for c in cells], object).reshape(2 * (int(len(cells) ** 0.5),))
    n, sums = int(total[0, 0]), [int(s) for s in total[0, 1:]]
    covariance = ((n * total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])) / (n * n)).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    # The largest entry of a direction is positive, so that its sign doesn't depend on the machine.
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(directions))])
    kept = min(components, int(np.count_nonzero(variances > 1e-12 * max(variances[0], 0))))
    variances, directions = variances[:kept], directions[:, :kept]
    scaled = directions / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(kept)).max() if kept else 0.0
    return Whitening(n, sums, variances, directions, variances / np.trace(covariance) if kept else variances, float(error))


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", column: str = "x") -> DataFrame:
    """(key, deviation, whitened) of every vector; `whitened` has one number for each component.

    The deviation is the squared distance from the mean times n squared, as a whole number; null where that exceeds a long.
    """
    schema = vectors.select(key).schema.add("deviation", T.LongType()).add("whitened", T.ArrayType(T.DoubleType()))
    sums = np.array([s % (1 << 64) for s in model.sums], np.uint64)
    mean = np.array([s / model.n for s in model.sums])
    whole = np.array([s // model.n for s in model.sums], np.int64)
    part = np.array([s % model.n / model.n for s in model.sums])
    scaled = model.directions / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1))
            # Modulo 2**64 the sum is exact wherever the true one fits into a long.
            apart = x.astype(np.uint64) * np.uint64(model.n) - sums
            deviation = (apart * apart).sum(axis=1).view(np.int64)
            about = ((x - mean) ** 2).sum(axis=1) * float(model.n) ** 2
            whitened = ((x - whole) - part) @ scaled
            columns = [pa.array(deviation, mask=about > 2.0**63 * (1 - 1e-9)), pa.array(list(whitened), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.names)

    return vectors.select(key, column).mapInArrow(run, schema)
