"""Near-duplicate documents by b-bit MinHash, every link confirmed on the full sets of word runs.

A document's set is that of its runs of `size` words.  Minima of 192 hash functions make 32 band keys,
which find candidates; two low bits of each minimum are kept in a signature of six longs, from which
equal bits, corrected for chance, estimate a candidate pair's similarity before its texts are read.
A pair at similarity 0.8 shares a band with probability 0.99994.
Documents that share a band with others get a longer signature as well, which leaves few pairs to confirm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.grouping import components, slice_of, with_group
from barlake.llm.textarrays import mix, shingle_sets, shingles, text_chunks
from barlake.session import materialize, small_batches

BANDS, ROWS, BITS = 32, 6, 2
HASHES = BANDS * ROWS
#: Texts whose minima are computed at once.
TEXTS = 1000
#: Estimates stray from the true similarity by 0.034 in the mean; six times that is allowed.
SLACK = 0.2
#: Documents that share a band with others get longer signatures, whose estimates stray by 0.0105; five times that is allowed.
LONG_HASHES, LONG_SLACK = 2048, 0.055


def _functions(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of `count` hash functions."""
    random = np.random.default_rng(seed)
    return random.integers(0, 1 << 32, count, dtype=np.uint32) | np.uint32(1), random.integers(0, 1 << 32, count, dtype=np.uint32)


def _packed(low: np.ndarray) -> np.ndarray:
    """The low bits of each row's (mixed) minima, packed into 64-bit words."""
    places = np.arange(0, 64, BITS, dtype=np.uint64)
    bits = (mix(low + np.uint64(1)) & np.uint64(2**BITS - 1)).reshape(len(low), -1, len(places))
    return (bits << places).sum(axis=2, dtype=np.uint64)


def _minima(short: np.ndarray, bounds: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Each set's least value (a row) of each hash function (a column); `bounds` are those of the sets in `short`."""
    filled = np.diff(bounds) > 0
    starts = bounds[:-1][filled]
    low, hashed = np.full((len(factors), len(filled)), 0xFFFFFFFF, np.uint32), np.empty_like(short)
    for k in range(len(factors)):
        np.multiply(short, factors[k], out=hashed)
        hashed += shifts[k]
        low[k, filled] = np.minimum.reduceat(hashed, starts)
    return low.T.astype(np.uint64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, TEXTS) for at in range(0, batch.num_rows, TEXTS))


def _short(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(32)).astype(np.uint32)


def _lists(rows: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """The rows of a matrix as lists, null where `missing`."""
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(bounds, rows.ravel().view(np.int64), mask=None if missing is None else pa.array(missing))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document: n_shingles, a 128-bit sum that names its set, band keys and signature (null without words)."""
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, shifts = _functions(HASHES, 5)
        weights = np.random.default_rng(6).integers(0, 1 << 64, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
        for part in _parts(batches):
            for first, end, data, offsets in text_chunks(part.column(1)):
                runs, bounds = shingles(data, offsets, size)
                sizes = np.diff(bounds)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(h)]) for h in (runs, mix(runs ^ np.uint64(0x5851F42D4C957F2D)))]
                named = [pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums]
                low = _minima(_short(runs), bounds, factors, shifts)
                bands = mix((low.reshape(-1, BANDS, ROWS) * weights).sum(axis=2, dtype=np.uint64))
                columns = [part.column(0).slice(first, end - first), pa.array(sizes), *named, _lists(bands, sizes == 0), _lists(_packed(low), sizes == 0)]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def long_signatures(texts: DataFrame, size: int) -> DataFrame:
    """Signatures of `LONG_HASHES` minima, as `long_signature`, for documents whose sets are not empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, shifts = _functions(LONG_HASHES, 7)
        word = 64 // BITS
        for part in _parts(batches):
            for first, end, data, offsets in text_chunks(part.column(1)):
                runs, bounds = shingles(data, offsets, size)
                short = _short(runs)
                words = [_packed(_minima(short, bounds, factors[k : k + word], shifts[k : k + word])) for k in range(0, LONG_HASHES, word)]
                yield pa.RecordBatch.from_arrays([part.column(0).slice(first, end - first), _lists(np.hstack(words))], ["doc_id", "long_signature"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, long_signature array<long>")


def estimated_similarity(a: Column, b: Column, hashes: int = HASHES) -> Column:
    """Similarity of two signatures: share of equal bit groups, less those equal by chance.

    Functions over the arrays keep the expression small; written out for each word, it is too long for the JVM to compile.
    """

    def unequal(x: Column, y: Column) -> Column:
        differ = x.bitwiseXOR(y)
        return F.bit_count(differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(0x5555555555555555)))

    total = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda so_far, n: so_far + n)
    chance = 0.5**BITS
    return (1 - total / F.lit(float(hashes)) - chance) / (1 - chance)


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least `percent` hundredths of their union in common."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def sets(ids: pa.Array, texts: pa.Array) -> Iterator[np.ndarray]:
        """The set of each row's text; a text that several rows have is read once."""
        _, first, which = np.unique(ids.to_numpy(), return_index=True, return_inverse=True)
        own = [s for _, _, data, offsets in text_chunks(texts.take(pa.array(first))) for s in shingle_sets(data, offsets, size)]
        return (own[k] for k in which.tolist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, text_a, text_b = batch.columns
            linked = []
            for one, other in zip(sets(a, text_a), sets(b, text_b)):
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(run, "a long, b long")


def _computed(rows: DataFrame, name: str) -> DataFrame:
    """Rows that Python workers make from texts, written; a worker holds few texts at a time."""
    with small_batches(rows.sparkSession):
        return materialize(rows, name)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """For every document its group of near-duplicates, named by the smallest doc_id in it.

    Documents are linked if their sets have at least `percent` hundredths of their union in common;
    a group is all that links connect.  Null and blank texts have no set and are linked with nothing.
    Rows that repeat a doc_id belong to one document and get equal results.

    Documents with equal sets are one from the start.  In each band, documents are first compared
    with the smallest id, which ties large groups together by few links; after that only documents that are still in different groups are compared with each other.
    Longer signatures go first, so that of many documents just below the threshold few pairs reach the texts.

    Returns doc_id, n_shingles, component_id, kept.
    """
    spark = docs.sparkSession
    found = _computed(signatures(docs, size).withColumn("part", slice_of(spark, "doc_id")), "signatures")
    filled = found.where("n_shingles > 0").withColumn("best", F.col("doc_id"))
    sets = ["set_a", "set_b", "n_shingles"]
    same = materialize(with_group(filled.select("doc_id", "part", "best", *sets), sets, "part", "best").select("doc_id", F.col("best").alias("first")), "equal-sets")
    firsts = same.where("doc_id = first").select("doc_id").distinct()
    kept = materialize(filled.join(firsts, "doc_id").select("doc_id", "n_shingles", "bands", "signature"), "distinct-sets")
    keys = kept.select("doc_id", F.explode("bands").alias("band"))
    leaders = keys.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last").drop("last")
    crowded = materialize(keys.join(leaders, "band"), "bands")

    wanted = crowded.select("doc_id").distinct()
    texts = materialize(docs.select(F.col("doc_id").cast("long"), "text").dropDuplicates(["doc_id"]).join(wanted, "doc_id", "left_semi"), "candidates")
    marks = _computed(long_signatures(texts, size), "long-signatures")
    likely = estimated_similarity(F.col("sign_a"), F.col("sign_b"), LONG_HASHES) >= percent / 100 - LONG_SLACK
    pairs = crowded.where("leader < doc_id").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    pairs = pairs.join(marks.toDF("a", "sign_a"), "a").join(marks.toDF("b", "sign_b"), "b").where(likely).select("a", "b")
    pairs = materialize(pairs, "leader-pairs")
    links = _computed(confirmed(pairs, texts, size, percent), "links")
    groups = components(links)

    # Documents of one band that are still apart.
    tied = wanted.join(groups.toDF("doc_id", "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    members = materialize(crowded.select("band", "doc_id").join(tied, "doc_id"), "members")
    split = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    apart = materialize(members.join(split, "band").join(kept.join(marks, "doc_id"), "doc_id"), "apart")
    a, b = (apart.toDF(*(f"{c}_{side}" for c in apart.columns)) for side in "ab")
    near = estimated_similarity(F.col("signature_a"), F.col("signature_b")) >= percent / 100 - SLACK
    likely = estimated_similarity(F.col("long_signature_a"), F.col("long_signature_b"), LONG_HASHES) >= percent / 100 - LONG_SLACK
    # Sets of too unequal sizes cannot be that similar; a pair is taken in the first band that it shares.  The dearest test comes last.
    sizes = F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent
    first = F.array_intersect("bands_a", "bands_b")[0] == F.col("band_a")
    rest = a.join(b, (F.col("band_a") == F.col("band_b")) & (F.col("component_a") < F.col("component_b")) & sizes & near & first & likely)
    rest = rest.select(F.greatest("doc_id_a", "doc_id_b").alias("a"), F.least("doc_id_a", "doc_id_b").alias("b")).distinct()
    rest = rest.join(pairs, ["a", "b"], "left_anti")
    more = _computed(confirmed(rest, texts, size, percent), "links")
    groups = components(links.unionByName(more))

    own = same.join(groups.toDF("first", "component"), "first", "left").select("doc_id", F.coalesce("component", "first").alias("component")).distinct()
    named = found.select("doc_id", "n_shingles").join(own, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
