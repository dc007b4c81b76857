"""Byte-level BPE encoding by merge replay over a corpus, and decoding.

Every distinct word of a partition is laid out in one row of symbols.  An index from symbol pair to
the places where it stands lets the merges be applied in rank order to all words at once; a merge
touches only the two neighbours of the place where it happens.  The ids are those that encoding
each word by itself gives.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.llm.textarrays import WordTable, ragged, text_chunks


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines `<base64> <rank>` of a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


class MergeReplay:
    """Encodes lists of words by the merges of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.vocabulary = {rank: token for token, rank in ranks.items()}
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs: dict[int, int] = {}  # (left id, right id) as one number, to the rank of both joined, or -1

    def rank(self, pair: int) -> int:
        found = self.pairs.get(pair)
        if found is None:
            joined = self.vocabulary[pair >> 32] + self.vocabulary[pair & 0xFFFFFFFF]
            found = self.pairs[pair] = self.ranks.get(joined, -1)
        return found

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids in a row."""
        coded = [w.encode("utf-8") for w in words]
        sizes = np.array([len(w) for w in coded], np.int64)
        ids = self.bytes[np.frombuffer(b"".join(coded), np.uint8)]
        ends = np.cumsum(sizes)
        n = len(ids)
        follows = np.ones(n, bool)  # the next symbol belongs to the same word
        follows[ends - 1] = False
        places: dict[int, list[int]] = {}  # rank of a merge to where its pair stands
        left = np.flatnonzero(follows)
        pairs = (ids[left] << 32) | ids[left + 1]
        kinds, inverse = np.unique(pairs, return_inverse=True)
        ranked = np.array([self.rank(p) for p in kinds.tolist()], np.int64)[inverse] if len(kinds) else np.zeros(0, np.int64)
        order = np.argsort(ranked, kind="stable")
        order = order[np.searchsorted(ranked[order], 0) :]
        cuts = np.flatnonzero(np.diff(ranked[order], prepend=-1))
        for at, where in zip(cuts.tolist(), np.split(left[order], cuts[1:]) if len(cuts) else []):
            places[int(ranked[order[at]])] = where.tolist()
        after = np.where(follows, np.arange(1, n + 1), -1).tolist()
        before = [-1] * n
        for i in left.tolist():
            before[i + 1] = i
        symbols = ids.tolist()  # -1 once a symbol has gone into its left neighbour
        self._merge(symbols, before, after, places)
        kept = np.array(symbols, np.int64)
        alive = kept >= 0
        counts = np.concatenate([[0], np.cumsum(alive)])
        return counts[ends] - counts[ends - sizes], kept[alive].astype(np.int32)

    def _merge(self, symbols: list[int], before: list[int], after: list[int], places: dict[int, list[int]]) -> None:
        vocabulary, ranks, pairs, rank_of = self.vocabulary, self.ranks, self.pairs, self.rank
        waiting = list(places)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            where = places.pop(rank, None)
            if where is None:
                continue
            where.sort()
            for k, i in enumerate(where):
                j = after[i]
                if j < 0 or symbols[i] < 0:
                    continue
                if pairs[(symbols[i] << 32) | symbols[j]] != rank:
                    continue  # a merge next to it changed this pair
                symbols[i], symbols[j] = rank, -1
                right = after[i] = after[j]
                earlier = False
                if right >= 0:
                    before[right] = i
                    pair = (rank << 32) | symbols[right]
                    new = pairs.get(pair)
                    if new is None:
                        new = rank_of(pair)
                    if new >= 0:
                        if new in places:
                            places[new].append(i)
                        else:
                            places[new] = [i]
                            heapq.heappush(waiting, new)
                        earlier = new < rank
                left = before[i]
                if left >= 0:
                    pair = (symbols[left] << 32) | rank
                    new = pairs.get(pair)
                    if new is None:
                        new = rank_of(pair)
                    if new >= 0:
                        if new in places:
                            places[new].append(left)
                        else:
                            places[new] = [left]
                            heapq.heappush(waiting, new)
                        earlier = earlier or new < rank
                if earlier:  # that merge comes first; the other places of this one wait
                    places.setdefault(rank, []).extend(where[k + 1 :])
                    heapq.heappush(waiting, rank)
                    break


@lru_cache(maxsize=2)
def _table(name: str) -> WordTable:
    with open(SparkFiles.get(name), "rb") as file:
        return WordTable(MergeReplay(parse_ranks(file.read())))


@lru_cache(maxsize=2)
def _vocabulary(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all tokens in a row, with each id's first byte and length."""
    with open(SparkFiles.get(name), "rb") as file:
        ranks = parse_ranks(file.read())
    firsts, lengths = (np.zeros(max(ranks.values()) + 1, np.int64) for _ in range(2))
    at = 0
    for token, rank in ranks.items():
        firsts[rank], lengths[rank] = at, len(token)
        at += len(token)
    return np.frombuffer(b"".join(ranks), np.uint8), firsts, lengths


def encode(docs: DataFrame, ranks_path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of a text column as array<int>; null and empty text give no ids.

    `ranks_path` names a .tiktoken rank file that the driver can read; Spark sends it to the
    executors.  Other columns stay; a column named `into` is replaced.  One pass, no shuffle.
    """
    name = _send(docs, ranks_path)
    docs = docs.drop(into)
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(name)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            for first, end, data, offsets in text_chunks(texts):
                ids, at = table.tokens(data, offsets)
                column = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, column], [*batch.schema.names, into])

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, ranks_path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that a column of token ids stands for; null ids give empty bytes."""
    name = _send(docs, ranks_path)
    docs = docs.drop(into)
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, firsts, lengths = _vocabulary(name)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids))
            out = []
            for row in range(len(lists)):
                values = lists[row].values
                own = values.to_numpy(zero_copy_only=False) if values is not None and len(values) else np.zeros(0, np.int64)
                out.append(data[ragged(lengths[own], firsts[own])].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, into])

    return docs.mapInArrow(run, schema)


def _send(docs: DataFrame, path: str) -> str:
    """Ship a vocabulary file to the executors once; its name there."""
    context = docs.sparkSession.sparkContext
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if name not in {f.rsplit("/", 1)[-1] for f in context.listFiles}:
        context.addFile(path)
    return name


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of its ids, and SHA-256 digests of the ids and of the text decoded from them.

    Equal digests of text and decoded bytes prove that nothing was lost.
    """
    coded = decode(encode(docs.select("doc_id", "text"), ranks_path).drop("text"), ranks_path)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
