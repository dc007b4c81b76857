"""Passages of whole lines that a document shares with an earlier one, found by pairwise alignment.

From each line on, and back from each line, the shortest run of lines that comes to a block is looked up in all
documents.  Every line of a common block lies in such a run that both documents have, whatever other documents
hold its single lines.  Each document is aligned by patience diff with the first holder of each of its runs, so a run
in n documents leads to n - 1 alignments, not to one for each pair.  Alignment keeps the order of lines and needs
lines that stand once; the shared runs themselves go too, so blocks that moved or repeat one line are not left.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.grouping import slice_of, with_group
from barlake.llm.textarrays import SpanHasher, text_chunks
from barlake.session import materialize

#: Bytes that a common block has at least to be deleted.
BLOCK = 100


def shortest_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First lines and ends of the shortest runs of at least `BLOCK` bytes that begin, and that end, at each line."""
    sums = np.concatenate([[0], np.cumsum(sizes)])
    until = np.searchsorted(sums, sums[:-1] + BLOCK)
    since = np.searchsorted(sums, sums[1:] - BLOCK, "right") - 1
    onward, back = np.flatnonzero(until < len(sums)), np.flatnonzero(since >= 0)
    runs = np.stack([np.concatenate([onward, since[back]]), np.concatenate([until[onward], back + 1])])
    return tuple(np.unique(runs, axis=1))


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines, sizes, runs, begins, stops = [], [], [], [], []
        for _, _, data, offsets in text_chunks(batch.column(1)):
            breaks = np.flatnonzero(data == 10)
            starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
            starts = starts[starts < len(data)]
            ends = np.append(starts[1:], len(data))[: len(starts)]
            ends = ends - (data[ends - 1] == 10)
            hasher = SpanHasher(data)
            hashes = hasher(starts, ends).view(np.int64)
            first = np.searchsorted(starts, offsets)
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                own, size = hashes[a:b], (ends - starts)[a:b]
                begin, stop = shortest_runs(size)
                lines.append(own)
                sizes.append(size)
                runs.append(hasher(starts[a + begin], ends[a + stop - 1]).view(np.int64))
                begins.append(begin)
                stops.append(stop)
        columns = [batch.column(0), *(pa.array(c, pa.list_(pa.int64())) for c in (lines, sizes, runs, begins, stops))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lines", "sizes", "run", "begin", "stop"])


def patience(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions of equal lines, rising in both texts.

    Lines at both ends that are equal are matched; among the rest, the longest rising series of lines that are
    unique in both texts splits the texts into parts that are treated alike.
    """
    matched, parts = [], [(0, len(a), 0, len(b))]
    while parts:
        a0, a1, b0, b1 = parts.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        count_a, count_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: k for k, x in enumerate(b[b0:b1], b0) if count_b[x] == 1}
        anchors = [(k, place[x]) for k, x in enumerate(a[a0:a1], a0) if count_a[x] == 1 and x in place]
        tops: list[int] = []
        chain: list[tuple[int, int, int]] = []  # position in a, in b, and the link before it
        last: list[int] = []
        for k, j in anchors:
            at = bisect_left(tops, j)
            chain.append((k, j, last[at - 1] if at else -1))
            tops[at : at + 1], last[at : at + 1] = [j], [len(chain) - 1]
        series, at = [], last[-1] if last else -1
        while at >= 0:
            series.append(chain[at][:2])
            at = chain[at][2]
        for k, j in series:  # from the end; each part begins with its anchor
            parts.append((k, a1, j, b1))
            a1, b1 = k, j
        if series:
            parts.append((a0, a1, b0, b1))
    return sorted(matched)


def common_lines(later: list[int], sizes: list[int], earlier: list[int]) -> list[int]:
    """Positions in `later` of the lines in aligned blocks of at least `BLOCK` bytes."""
    found, block = [], []
    for i, j in [*patience(later, earlier), (-1, -1)]:
        if block and (i, j) != (block[-1][0] + 1, block[-1][1] + 1):
            if sum(sizes[k] for k, _ in block) >= BLOCK:
                found += [k for k, _ in block]
            block = []
        block.append((i, j))
    return found


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        common = []
        for later, sizes, earlier, begins, stops in zip(*(batch.column(k).to_pylist() for k in range(1, 6))):
            depth = np.zeros(len(later) + 1, int)
            np.add.at(depth, begins, 1)
            np.add.at(depth, stops, -1)
            common.append(np.union1d(np.flatnonzero(np.cumsum(depth)), common_lines(later, sizes, earlier)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(common, pa.list_(pa.int32()))], ["doc_id", "common"])


def without_repeated_blocks(docs: DataFrame) -> DataFrame:
    """Every document's text without the line blocks that stand in an earlier one (smaller doc_id).

    Lines are compared whole; blocks under `BLOCK` bytes stay.  Of documents with equal lines the later ones lose all
    lines if these come to a block.  Null texts stay null, as do their rows; rows that repeat a doc_id are one document.

    Returns doc_id, text, n_lines, n_removed.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = docs.select("doc_id", "text").mapInArrow(_lines, f"doc_id {kind}, lines array<long>, sizes array<long>, run array<long>, begin array<long>, stop array<long>")
    scanned = scanned.withColumns({"same": F.sha2(F.array_join(F.transform("lines", lambda x: F.hex(x)), ","), 256), "part": slice_of(spark, "doc_id"), "best": F.col("doc_id")})
    found = materialize(with_group(materialize(scanned, "lines"), ["same"], "part", "best"), "line-groups")
    firsts = found.where("doc_id = best")
    holders = firsts.select("doc_id", F.inline(F.arrays_zip("run", "begin", "stop")))
    shared = holders.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    pairs = holders.join(shared, "run").where("first < doc_id")
    pairs = pairs.groupBy("doc_id", "first").agg(F.collect_list("begin").alias("begins"), F.collect_list("stop").alias("stops"))
    earlier = firsts.select(F.col("doc_id").alias("first"), F.col("lines").alias("before")).dropDuplicates(["first"])
    both = pairs.join(firsts.select("doc_id", "lines", "sizes").dropDuplicates(["doc_id"]), "doc_id").join(earlier, "first")
    common = both.select("doc_id", "lines", "sizes", "before", "begins", "stops").mapInArrow(_align, f"doc_id {kind}, common array<int>").where(F.size("common") > 0)
    copies = found.where((F.col("doc_id") > F.col("best")) & (F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x) >= BLOCK))
    copies = copies.select("doc_id", F.sequence(F.lit(0), F.size("lines") - 1).alias("common"))
    gone = common.unionByName(copies).groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("common"))).alias("gone"))
    lines = F.split("text", "\n", -1)
    kept = F.array_join(F.filter(lines, lambda _, k: ~F.array_contains("gone", k)), "\n")
    return docs.select("doc_id", "text").join(gone, "doc_id", "left").select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
    )
