"""Nearest vectors by inner product, scanning dimensions only as far as a candidate stays promising.

Vectors are sorted into lists by their nearest centre.  A query visits the lists where, by a sample, its
neighbours lie.  There, vectors are rotated at random, so that any part of their dimensions tells the distance up
to a known error; after each block of columns, candidates whose partial distance is too large by that
test are abandoned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.grouping import slice_of, with_group
from barlake.session import materialize

#: Vectors on which centres and the number of visited lists are fitted, and centres at most.
SAMPLE, CENTRES = 20_000, 2048
COLUMNS = 16
#: Share of candidates up to which they are compared pair by pair.
FEW = 1 / 16
#: Width of the test in standard errors, and share of a sample's neighbours that visited lists must hold.
ERROR, REACH = 3.0, 0.99
#: Vectors, and queries, of a list that one task holds at once.
BLOCK = 4096


@dataclass
class Index:
    centres: np.ndarray  # rotated
    visits: int
    rotation: np.ndarray
    longest: float  # squared length of the longest vector
    sample: np.ndarray  # rotated

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Rotated vectors with one more dimension that makes all equally long: then the largest inner product is the least distance."""
        rest = np.sqrt(np.maximum(self.longest - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def ask(self, queries: np.ndarray) -> np.ndarray:
        return np.column_stack([queries, np.zeros(len(queries))]) @ self.rotation


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    found = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)
    found -= 2 * a @ b.T
    return np.maximum(found, 0, out=found)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)


def usable(vector: str) -> Column:
    """Neither null nor zero, and all components finite numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit(vectors: DataFrame, count: int, k: int) -> Index:
    """Centres by k-means and the number of lists to visit, on `SAMPLE` vectors picked by hash."""
    longest = vectors.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()[0] or 0.0
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    raw = np.array(rows.tolist(), float).reshape(len(rows), -1)
    random = np.random.default_rng(11)
    rotation = np.linalg.qr(random.normal(size=(raw.shape[1] + 1,) * 2))[0]
    index = Index(np.zeros((1, len(rotation))), 1, rotation, longest, raw)
    index.sample = sample = index.place(raw)
    n_centres = max(1, min(CENTRES, int(count**0.5), len(sample) // 4))
    centres = sample[random.choice(len(sample), n_centres, replace=False)] if len(sample) else index.centres
    for _ in range(8 if n_centres > 1 else 0):
        own = _distances(sample, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        size = np.bincount(own, minlength=n_centres)[:, None]
        centres = np.where(size > 0, sums / np.maximum(size, 1), centres)
    index.centres = centres
    if n_centres > 1:
        asked = index.ask(raw[:: max(1, len(raw) // 500)])
        near = max(2, -(-k * len(sample) // max(count, 1)))
        best = np.concatenate([np.argpartition(_distances(asked[k : k + 50], sample), near, axis=1)[:, :near].copy() for k in range(0, len(asked), 50)])
        own = _distances(sample, centres).argmin(axis=1)
        order = _distances(asked, centres).argsort(axis=1).argsort(axis=1)
        index.visits = 1 + int(np.quantile(np.take_along_axis(order, own[best], axis=1), REACH))
    return index


def scan(queries: np.ndarray, bounds: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) positions that no test rules out; bounds: squared distances beyond which vectors don't matter.

    While many candidates stay, a block of columns is compared for all pairs by one matrix product; for the few that are left, pair by pair.
    """
    size, done = queries.shape[1], 0
    limit = lambda d: d / size * (1 + ERROR / d**0.5) ** 2 if d < size else 1 + 1e-9
    rounding = 1e-12 * ((queries**2).sum(axis=1).max(initial=0) + (vectors**2).sum(axis=1).max(initial=0))
    partial, stays = np.zeros((len(queries), len(vectors))), np.ones((len(queries), len(vectors)), bool)
    while done < size and np.count_nonzero(stays) > FEW * stays.size:
        until = min(done + COLUMNS, size)
        partial += _distances(queries[:, done:until], vectors[:, done:until])
        stays &= partial <= (bounds * limit(until) + rounding)[:, None]
        done = until
    q, v = np.nonzero(stays)
    left = partial[q, v]
    while done < size and len(q):
        until = min(done + COLUMNS, size)
        left = left + ((queries[q, done:until] - vectors[v, done:until]) ** 2).sum(axis=1)
        stays = left <= bounds[q] * limit(until) + rounding
        q, v, left, done = q[stays], v[stays], left[stays], until
    return q, v


def nearest(vectors: DataFrame, asks: Column, k: int = 20) -> DataFrame:
    """The `k` vectors with the largest inner product with each vector that `asks` picks, itself left out.

    vectors: vec_id, embedding.  Vectors that are null, zero or hold null or non-finite components take no part, nor do those
    whose length is not the most common one.  Ties go to the smaller vec_id; with fewer candidates all are returned.
    Equal vectors are searched once: only the k + 1 smallest ids of a group can be in a result.  Equal queries are
    asked once, for k + 1 vectors, of which each leaves itself out.

    Returns query_id, rank, vec_id, score.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding").where(usable("embedding"))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == common.n).dropDuplicates(["vec_id"])
    asked = rows.where(asks).withColumns({"part": slice_of(spark, "vec_id"), "best": F.col("vec_id")})
    asked = materialize(with_group(asked, ["embedding"], "part", "best").select("vec_id", "embedding", "part", F.col("best").alias("query_id")), "queries")
    queries = asked.where("vec_id = query_id").select("vec_id", "embedding")
    least = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy("vec_id"))
    few = rows.withColumn("part", slice_of(spark, "vec_id")).withColumn("n", least("embedding", "part")).where(F.col("n") <= k + 1)
    few = few.withColumn("n", least("embedding")).where(F.col("n") <= k + 1)
    distinct = materialize(few.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("vec_id", F.col("ids")[0]), "vectors")
    count = distinct.count()
    index = fit(distinct, count, k)

    def assign(batches):
        for b in batches:
            own = _distances(index.place(_matrix(b.column("embedding"))), index.centres).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(own.astype(np.int32))], [*b.schema.names, "list"])

    def visit(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                b = batch.slice(at, 256)
                queries = index.ask(_matrix(b.column("embedding")))
                lists = np.argsort(_distances(queries, index.centres), axis=1)[:, : index.visits].astype(np.int32)
                near = np.full(len(queries), np.inf)
                if len(index.sample) > 2 * k + 1:  # twice as many as asked for, since the test errs now and then
                    near = np.partition(_distances(queries, index.sample), 2 * k + 1, axis=1)[:, 2 * k + 1] + 1e-9
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(list(lists)), pa.array(near)], [*b.schema.names, "lists", "bound"])

    listed = materialize(distinct.select("vec_id", "embedding").mapInArrow(assign, "vec_id long, embedding array<float>, list int"), "lists")
    visits = queries.mapInArrow(visit, "vec_id long, embedding array<float>, lists array<int>, bound double")
    # A list's vectors and its queries are both split into blocks, and each block of the one meets each of the other.
    blocks = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))  # at most CENTRES rows
    block = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def search(asking: pa.Table, list_rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asking) and len(list_rows):
            raw, ids = _matrix(list_rows["embedding"]), list_rows["vec_id"].to_numpy()
            placed = index.place(raw)
            for at in range(0, len(asking), 256):
                part = asking.slice(at, 256)
                own = _matrix(part["embedding"])
                q, v = scan(index.ask(own), part["bound"].to_numpy(), placed)
                score = np.einsum("ij,ij->i", own[q], raw[v])
                order = np.lexsort((ids[v], -score, q))
                best = order[np.arange(len(q)) - np.searchsorted(q[order], q[order]) <= k]
                found.append((part["vec_id"].to_numpy()[q[best]], ids[v[best]], score[best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "first", "score"])

    def hits(visits: DataFrame) -> DataFrame:
        """The k + 1 best vectors of each query, as array `top` of (rank, vec_id, score)."""
        visits = materialize(visits, "visits").select("vec_id", "embedding", "bound", F.explode("lists").alias("list"))
        sizes = F.broadcast(blocks(listed, "blocks").join(blocks(visits, "parts"), "list"))
        asking = visits.join(sizes, "list").select("vec_id", "embedding", "bound", "list", block(F.col("parts")).alias("part"), every("blocks").alias("block"))
        held = listed.join(sizes, "list").select("vec_id", "embedding", "list", block(F.col("blocks")).alias("block"), every("parts").alias("part"))
        by = ("list", "block", "part")
        found = asking.groupBy(*by).cogroup(held.groupBy(*by)).applyInArrow(search, "query_id long, first long, score double")
        best = lambda key: F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
        found = found.withColumn("rank", best("first")).where(F.col("rank") <= k + 1).drop("rank")
        each = found.join(distinct.select(F.col("vec_id").alias("first"), "ids"), "first").select("query_id", "score", F.explode("ids").alias("vec_id"))
        each = each.withColumn("rank", best("vec_id")).where(F.col("rank") <= k + 1)
        return materialize(each.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("top")), "hits")

    # A query left with too few, as tests err now and then, visits all lists without a bound.
    full = hits(visits).where(F.size("top") > k)
    lists = F.sequence(F.lit(0), F.lit(len(index.centres) - 1))
    again = queries.join(full.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    top = full.unionByName(hits(again.select("vec_id", "embedding", lists.alias("lists"), F.lit(float("inf")).alias("bound"))))
    # Results return by query and part, so that many equal queries spread over many tasks.
    top = asked.select("query_id", "part").distinct().join(top, "query_id")
    others = F.slice(F.filter("top", lambda hit: hit["vec_id"] != F.col("vec_id")), 1, k)
    each = asked.drop("embedding").join(top, ["query_id", "part"]).select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("rank", "hit"))
    return each.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")
