"""Whole-batch text handling with NumPy: spans of many texts at once instead of one Python step per word.

An Arrow string column holds its texts as one UTF-8 buffer.  The helpers here cut such batches
into chunks of bounded size, hash any span of a chunk in constant time (differences of a running
polynomial sum), and split text the way byte-level BPE vocabularies expect.
"""

from __future__ import annotations

import ctypes
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C15
WORD = 1 << 64
#: Unicode White_Space.
BLANKS = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
BLANK, LETTER, NUMBER, OTHER = range(4)


@lru_cache(maxsize=1)
def _symbol_values() -> np.ndarray:
    """A fixed random 64-bit value for each code point (and so for each byte)."""
    return np.random.default_rng(20240229).integers(0, WORD, 0x110000, dtype=np.uint64)


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**i modulo 2**64 for i < n at least, kept and doubled as longer texts arrive."""
    table = _powers.get(base, np.ones(1, np.uint64))
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), WORD))])
    _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of any [start, end) spans of one symbol array (bytes or code points)."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_symbol_values()[symbols] * _power_table(BASE, n)[:n], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _power_table(pow(BASE, -1, WORD), len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * back[starts])


def release_memory() -> None:
    """Hand memory that is no longer used back to the system.

    Spark keeps Python workers for later tasks, and the C library keeps most of what a worker ever used.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # other C libraries have no such call
    if trim:
        trim(0)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of texts of about `limit` bytes; null counts as empty.

    A text longer than the limit is a chunk of its own, so texts are never cut.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end
    release_memory()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[BLANKS] = BLANK
    return table


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chunk as code points, and its offsets counted in them."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    if len(points) == len(data):
        return points, offsets
    leads = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=leads[1:])
    return points, leads[offsets]


def bpe_words(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words into which byte-level BPE splits the texts of a chunk.

    A word is a run of letters, of digits or of other marks, with one space before it; the English
    endings 's 't 're 've 'm 'll 'd stand alone; white space before a word's own space is a word.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = _classes()[points]
    edge = np.zeros(n + 1, bool)  # a text begins here, or the chunk ends
    edge[offsets] = True
    start = edge[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last blank before a word leaves its run; a plain space joins the word.
    last = np.flatnonzero((kind[:-1] == BLANK) & (kind[1:] != BLANK) & ~edge[1:n])
    start[last] = True
    joined = last[points[last] == 0x20]
    start[joined + 1] = False
    marks = np.flatnonzero(points == 0x27)
    if len(marks):
        before = np.maximum(marks - 1, 0)
        free = edge[marks] | ((kind[before] != OTHER) & (points[before] != 0x20))
        room = np.concatenate([points, np.zeros(3, np.uint32)])
        inside = np.concatenate([edge, np.ones(3, bool)])
        for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
            at = marks[free]
            fits = np.ones(len(at), bool)
            for k, letter in enumerate(ending, 1):
                fits &= (room[at + k] == ord(letter)) & ~inside[at + k]
            at = at[fits]
            start[at + 1] = False
            after = at + len(ending) + 1
            start[after[after < n]] = True
    starts = np.flatnonzero(start)
    return starts, np.append(starts[1:], n)


def ragged(lengths: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Positions firsts[i], firsts[i]+1, ... of every i, `lengths[i]` each, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(firsts - (ends - lengths), lengths)


#: Different spans of up to so many symbols have different sums; longer ones can be built that don't.
SUMMED = 256


def word_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words; sums modulo a power of two can agree for long words with a regular pattern, so these are hashed whole."""
    hashes = SpanHasher(symbols)(starts, ends)
    for k in np.flatnonzero(ends - starts > SUMMED).tolist():
        hashes[k] = xxhash.xxh3_64_intdigest(symbols[starts[k] : ends[k]].tobytes())
    return hashes


class WordTable:
    """Token ids of words seen so far, by word hash, as flat arrays; starts anew beyond `limit` bytes.

    Words repeat far more often than they are new, so only the new ones of a chunk are encoded.
    """

    def __init__(self, encode, limit: int = 16_000_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys, self.firsts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def tokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a chunk of texts in a row, and where each text's ids begin and end."""
        points, at = code_points(data, offsets)
        starts, ends = bpe_words(points, at)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        hashes = word_hashes(points, starts, ends)
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if 24 * len(self.keys) + 4 * len(self.ids) > self.limit:
            self._clear()
        place = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = self.keys[place] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            chosen = first[new]
            text = points.tobytes().decode("utf-32-le")
            words = [text[s:e] for s, e in zip(starts[chosen].tolist(), ends[chosen].tolist())]
            lengths, ids = self.encode(words)
            firsts = len(self.ids) + np.cumsum(lengths) - lengths
            where = np.searchsorted(self.keys, keys[new])
            self.keys = np.insert(self.keys, where, keys[new])
            self.firsts = np.insert(self.firsts, where, firsts)
            self.lengths = np.insert(self.lengths, where, lengths)
            self.ids = np.concatenate([self.ids, ids])
            place = np.searchsorted(self.keys, keys)
        lengths = self.lengths[place][inverse]
        ids = self.ids[ragged(lengths, self.firsts[place][inverse])]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, before[np.searchsorted(starts, at)]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_GAPS = np.zeros(256, bool)
_GAPS[[0x20, *range(0x09, 0x0E)]] = True


_LETTERS = np.zeros(256, bool)  # a-z in either case, and every byte of characters beyond ASCII
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 text with A-Z and the capitals from U+00C0 to U+00DE in lower case."""
    small = _LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    after = after[(data[after] <= 0x9E) & (data[after] != 0x97)]
    small[after] += 0x20
    return small


def blank_words(data: np.ndarray, offsets: np.ndarray, letters: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII blanks, or runs of letters: starts and ends in bytes, and each text's first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _LETTERS[data] if letters else ~_GAPS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of `size` words, A-Z in lower case, text after text, and where each text's begin (and the last ones end).

    A text of fewer words is one run; a text without words has none.
    """
    starts, ends, first = blank_words(data, offsets)
    words = SpanHasher(_LOWER[data])(starts, ends)
    factors = _power_table(0xC2B2AE3D27D4EB4F, size + 1)[1 : size + 1]
    runs = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        runs[: len(words) - k] += words[k:] * factors[k]
    runs = mix(runs)
    n_words = np.diff(first)
    for k in np.flatnonzero((n_words > 0) & (n_words < size)).tolist():
        few = words[first[k] : first[k + 1]]
        runs[first[k]] = mix((few * factors[: len(few)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(few)))[0]
    n_runs = np.where(n_words < size, np.minimum(n_words, 1), n_words - size + 1)
    hashes = runs[ragged(n_runs, first[:-1])]
    bounds = np.concatenate([[0], np.cumsum(n_runs)])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][n_runs > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The hashes of :func:`shingles`, one array for each text."""
    hashes, bounds = shingles(data, offsets, size)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield hashes[a:b].copy()
