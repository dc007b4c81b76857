"""Remove every byte string of a given length that occurs elsewhere, by sorting sampled suffixes.

Sorting the suffixes at all positions would move a corpus hundreds of times.  Of every window of
`length` bytes, the one `SEED`-byte string in it with the least hash is its anchor; equal windows have equal
anchors, and about one position in a hundred is one.  Only suffixes at anchors are range-partitioned by
their leading bytes (as a hash) and sorted; equal neighbours are then compared over all windows that they stand for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.textarrays import SpanHasher, ragged, text_chunks
from barlake.session import materialize

SEED = 32
#: Contexts compared in one block; an anchor with more is compared window by window across tasks.
BLOCK = 20_000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of `width` values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: text, first window, number of windows, hashes of anchor and of all their bytes."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hasher = SpanHasher(data)
    at = np.arange(len(data) - SEED + 1)
    seeds = hasher(at, at + SEED)
    low = np.uint64(len(data).bit_length())  # of equal seeds the first one counts
    least = _least((seeds >> low << low) | at.astype(np.uint64), length - SEED + 1)
    anchors = (least & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchors)]
    windows = np.flatnonzero(offsets[text + 1] - np.arange(len(anchors)) >= length)
    anchors, text = anchors[windows], text[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(windows)))
    start = windows[first]
    return text[first], start - offsets[text[first]], count, seeds[anchors[first]], hasher(start, start + count - 1 + length)


def _runs(docs: DataFrame, length: int) -> DataFrame:
    names = ["doc_id", "start", "windows", "anchor", "context"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_chunks(batch.column(1)):
                text, start, count, anchor, context = anchor_runs(data, offsets, length)
                ids = batch.column(0).take(pa.array(text + first))
                yield pa.RecordBatch.from_arrays([ids, pa.array(start), pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64))], names)

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, windows int, anchor long, context long")


def _ranges(starts: np.ndarray) -> list[dict[str, int]]:
    """Rising numbers as ranges [first, end)."""
    cuts = np.flatnonzero(np.diff(starts) != 1) + 1
    return [{"first": int(p[0]), "end": int(p[-1]) + 1} for p in np.split(starts, cuts)] if len(starts) else []


RANGE = pa.struct([("first", pa.int64()), ("end", pa.int64())])


def _compare(length: int):
    def block(rows: pa.Table) -> pa.RecordBatch:
        """Windows of each context that stand elsewhere in the block, for contexts that occur once."""
        data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
        count = rows["windows"].to_numpy().astype(np.int64)
        sizes = count + length - 1
        at = ragged(count, np.cumsum(sizes) - sizes)
        _, inverse, times = np.unique(SpanHasher(data)(at, at + length), return_inverse=True, return_counts=True)
        again = times[inverse] > 1
        ends, start, single = np.cumsum(count), rows["start"].to_numpy(), rows["single"].to_numpy()
        chosen = [k for k in np.flatnonzero(single).tolist() if again[ends[k] - count[k] : ends[k]].any()]
        found = [_ranges(start[k] + np.flatnonzero(again[ends[k] - count[k] : ends[k]])) for k in chosen]
        ids = rows["doc_id"].combine_chunks().take(pa.array(chosen, pa.int64()))
        return pa.RecordBatch.from_arrays([ids, pa.array(found, pa.list_(RANGE))], ["doc_id", "found"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; blocks hold whole anchors."""
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
            if len(waiting) >= BLOCK:
                anchors = waiting["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))
                if whole:
                    yield block(waiting.slice(0, whole))
                    waiting = waiting.slice(whole)
        if waiting is not None and len(waiting):
            yield block(waiting)

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                if not ranges.is_valid or not len(ranges):
                    out.append((len(data), 0, 0, data.tobytes()))
                    continue
                flat = ranges.values
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, flat.field("first").to_numpy(), 1)
                np.add.at(change, flat.field("end").to_numpy() - 1 + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array([row[k] for row in out], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def without_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every document without the bytes covered by a `length`-byte string that also starts anywhere else.

    Texts are UTF-8 bytes, null counts as empty, and strings never reach over the end of a text.  All strings are judged on the
    input, so every copy goes, the first one too.  Rows are told apart by doc_id and a hash of their text, so doc_id may be null or
    repeated; rows that are equal in both are copies of each other.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (the remaining bytes).
    """
    docs = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = _runs(docs, length)
    often = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("anchor")
    shared = materialize(runs.join(often, "anchor"), "shared-anchors")
    contexts = shared.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "start", "windows")).alias("one"))
    contexts = materialize(contexts, "contexts")
    # Contexts that occur again are repeated as a whole.
    whole = shared.join(contexts.where("times > 1").select("anchor", "context"), ["anchor", "context"])
    whole = whole.select("doc_id", F.col("start").alias("first"), (F.col("start") + F.col("windows")).alias("end"))
    # The others may share some windows with another context of their anchor.
    kinds = contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("times").alias("least")).where("kinds > 1 and least = 1")
    parts = contexts.join(kinds, "anchor").select("one.*", "anchor", (F.col("times") == 1).alias("single"), (F.col("kinds") > BLOCK).alias("wide"))
    places = parts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor", "single", "wide")).alias("places"))
    texts = docs.join(places, "doc_id").select("doc_id", F.encode("text", "UTF-8").alias("text"), F.explode("places").alias("p")).select("doc_id", "text", "p.*")
    size = F.col("windows") + (length - 1)
    cut = materialize(texts.select("doc_id", "start", "windows", "anchor", "single", "wide", F.substring("text", F.col("start").cast("int") + 1, size).alias("bytes")), "anchor-contexts")
    sorted_suffixes = cut.where("not wide").drop("wide").repartitionByRange("anchor").sortWithinPartitions("anchor")
    some = sorted_suffixes.mapInArrow(_compare(length), f"doc_id {kind}, found array<struct<first:long,end:long>>").select("doc_id", F.inline("found"))
    single = cut.where("wide").select("doc_id", "start", "single", "bytes", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("k"))
    single = single.select("doc_id", "single", (F.col("start") + F.col("k")).alias("first"), F.sha2(F.substring("bytes", F.col("k") + 1, F.lit(length)), 256).alias("window"))
    again = single.groupBy("window").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("window")
    wide = single.where("single").join(again, "window").select("doc_id", "first", (F.col("first") + 1).alias("end"))
    ranges = whole.unionByName(some).unionByName(wide).groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("ranges"))
    left = docs.join(ranges, "doc_id", "left").mapInArrow(_cut(length), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return left.select("doc_id.doc_id", "n_bytes", "n_removed", "n_spans", "kept")
