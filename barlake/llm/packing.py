"""Pack tokenised examples into training sequences under several limits at once.

Vector bin packing: an example asks for tokens, one segment and loss-bearing tokens.  Each sequence
is filled with the waiting example whose demand points most nearly where the sequence still has
room (largest dot product of demand and room).  What room is left takes the front of another
example, whose rest stays waiting.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barlake.llm.bpe import _send
from barlake.llm.textarrays import WordTable, text_chunks


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most.  Up to `waiting` examples, of `waiting_tokens` in all, are weighed against each other."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    waiting: int = 1024
    waiting_tokens: int = 1_000_000


@dataclass
class Piece:
    example: object
    start: int
    length: int
    sequence: int
    offset: int


class VectorPacker:
    """Packs a stream of examples; holds `limits.waiting` of them and one open sequence in memory."""

    def __init__(self, limits: Limits, first_sequence: int = 0):
        self.limits, self.sequence = limits, first_sequence
        self.size = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.examples: list = []
        self.start = np.zeros(limits.waiting, np.int64)  # tokens already placed
        self.silent = np.zeros(limits.waiting, np.int64)  # leading tokens without loss
        self.end = np.zeros(limits.waiting, np.int64)
        self.need = np.zeros((limits.waiting, 3))

    def _demand(self, k: int) -> None:
        loss = self.end[k] - max(self.start[k], self.silent[k])
        self.need[k] = self.end[k] - self.start[k], 1, max(loss, 0)

    def _take(self, k: int, length: int, room: np.ndarray, out: list[tuple[object, int, int]]) -> None:
        start = int(self.start[k])
        out.append((self.examples[k], start, length))
        room -= length, 1, max(0, start + length - max(start, int(self.silent[k])))
        self.start[k] += length
        if self.start[k] < self.end[k]:
            self._demand(k)
            return
        last = len(self.examples) - 1
        self.examples[k] = self.examples[last]
        self.examples.pop()
        for column in (self.start, self.silent, self.end, self.need):
            column[k] = column[last]

    def _longest_front(self, k: int, room: np.ndarray) -> int:
        """Most tokens from the front of example k that fit."""
        silent = max(0, int(self.silent[k] - self.start[k]))
        return int(min(self.end[k] - self.start[k], room[0], silent + room[2]))

    def _fill(self) -> tuple[list[tuple[object, int, int]], np.ndarray]:
        room, out = self.size.copy(), []
        while self.examples and room[1] >= 1 and room[0] >= 1:
            need = self.need[: len(self.examples)]
            gain = need @ (room / self.size**2)
            gain[(need > room).any(axis=1)] = -1
            best = int(gain.argmax())
            if gain[best] >= 0:
                self._take(best, int(need[best, 0]), room, out)
                continue
            best = int(need[:, 0].argmax())
            length = self._longest_front(best, room)
            if length < 1:
                break
            self._take(best, length, room, out)
        return out, room

    def _close(self, parts: list[tuple[object, int, int]]) -> Iterator[Piece]:
        offset = 0
        for example, start, length in parts:
            yield Piece(example, start, length, self.sequence, offset)
            offset += length
        self.sequence += 1

    def add(self, example: object, n_tokens: int, silent: int = 0) -> Iterator[Piece]:
        """Queue an example whose first `silent` tokens bear no loss; yields what got placed."""
        k = len(self.examples)
        self.examples.append(example)
        self.start[k], self.silent[k], self.end[k] = 0, silent, n_tokens
        self._demand(k)
        while len(self.examples) >= self.limits.waiting or self.need[: len(self.examples), 0].sum() > self.limits.waiting_tokens:
            yield from self._close(self._fill()[0])

    def finish(self) -> Iterator[Piece]:
        """Place the rest.  The last sequences are cut to powers of two, which need no padding."""
        while self.examples:
            parts, room = self._fill()
            if self.examples or not room[0]:
                yield from self._close(parts)
                continue
            total, size = sum(length for _, _, length in parts), 1
            while size <= total:
                size *= 2
            while parts:
                while size > total:
                    size //= 2
                own, free = [], size
                while free:
                    example, start, length = parts.pop(0)
                    part = min(length, free)
                    own.append((example, start, part))
                    if part < length:
                        parts.insert(0, (example, start + part, length - part))
                    free -= part
                total -= size
                yield from self._close(own)


@lru_cache(maxsize=2)
def _tokenizer(name: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(name))

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = (words[k : k + 4096] for k in range(0, len(words), 4096))
        coded = [e.ids for part in parts for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        return np.array([len(c) for c in coded], np.int64), np.array([i for c in coded for i in c], np.int32)

    special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
    return WordTable(encode), special, lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)


def token_ids(name: str, texts: pa.Array) -> Iterator[np.ndarray]:
    """Token ids of each text, as the tokenizer file gives them for the whole text."""
    table, special, whole = _tokenizer(name)
    for first, end, data, offsets in text_chunks(texts):
        ids, at = table.tokens(data, offsets)
        content = data.tobytes()
        marked = any(mark in content for mark in special)
        for row in range(end - first):
            text = content[offsets[row] : offsets[row + 1]] if marked else b""
            yield whole(text.decode()) if any(mark in text for mark in special) else ids[at[row] : at[row + 1]]


def pack(
    examples: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", prompt: str | None = None,
    end_id: int = 1, limits: Limits = Limits(), keep_ids: bool = True,
) -> DataFrame:
    """Pieces of all examples with their place in a training sequence.

    An example is its `prompt` (if that column is named; its tokens bear no loss), its `text`, each
    tokenised by a byte-level BPE tokenizer file, and `end_id`.  Null texts count as empty, so every
    example has one token at least.  Returns `key`, start, length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id, offset and, if `keep_ids`, ids.

    Each partition packs its own rows in one pass without a shuffle; its last sequences have lengths that are
    powers of two.  Sequences short of `limits.tokens` otherwise occur only where another limit is reached.
    """
    name = _send(examples, tokenizer_path)
    rows = examples.select(key, text, *([prompt] if prompt else []))
    kinds = [(n, T.LongType()) for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    schema = T.StructType([T.StructField(key, rows.schema[key].dataType), *(T.StructField(n, t) for n, t in kinds)])
    if keep_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = VectorPacker(limits, TaskContext.get().partitionId() << 32)
        kind = None

        def as_batch(pieces: list[Piece]) -> pa.RecordBatch:
            cut = [p.example[1][p.start : p.start + p.length] for p in pieces]
            columns = [
                pa.array([p.example[0] for p in pieces], kind),
                *(pa.array(v, pa.int64()) for v in (
                    [p.start for p in pieces], [p.length for p in pieces], [zlib.crc32(c.tobytes()) for c in cut],
                    [len(p.example[1]) for p in pieces], [p.sequence for p in pieces], [p.offset for p in pieces])),
            ]
            return pa.RecordBatch.from_arrays(columns + [pa.array(cut, pa.list_(pa.int32()))] * keep_ids, schema.names)

        done: list[Piece] = []
        for batch in batches:
            kind = batch.column(0).type
            asked = token_ids(name, batch.column(2)) if prompt else (np.zeros(0, np.int32) for _ in range(batch.num_rows))
            for own, before, ids in zip(batch.column(0).to_pylist(), asked, token_ids(name, batch.column(1))):
                whole = np.concatenate([before, ids, [end_id]]).astype("<i4")
                done += packer.add((own, whole), len(whole), len(before))
                if len(done) >= 4096:
                    yield as_batch(done)
                    done = []
        done += packer.finish()
        if done:
            yield as_batch(done)

    return rows.mapInArrow(run, schema)
