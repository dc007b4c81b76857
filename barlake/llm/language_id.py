"""The language of a text by cross-parsing: which language's own texts does it consist of?

A text is cut into phrases, each the longest that occurs anywhere in a sample of one language.  A phrase
costs the logarithm of the sample's length to point at, so phrases times that cost is the text's
cross-entropy with the language; the language with the least wins, where rare languages have to make up for being rare.  A suffix automaton of each sample
gives the longest match one letter at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.textarrays import text_chunks

#: Documents that a language is learnt from at most, bytes taken from each, and bytes kept of all languages together.
DOCUMENTS, EXCERPT, SAMPLE_BYTES = 200, 1000, 240_000
#: Texts are parsed in pieces of so many letters, in step with each other; each piece begins a phrase.
PIECE = 512
NO_LANGUAGE = "und"
#: Symbols that every sample has: a gap between words, and any byte that no sample has.
GAP, UNKNOWN = 0, 1
#: Bytes that no word of a language has: digits, @ and /.
MARKS = np.frombuffer(b"0123456789@/", np.uint8)


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the least automaton that accepts every substring; state 0 is the empty one."""
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = link[at]
        last = new
    return steps


def read_symbols(table: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as symbols with each run of gaps as one, and their offsets; addresses and numbers are no words, but gaps."""
    symbols = table[data]
    word = np.cumsum(data <= 0x20)
    foreign = np.zeros(len(data) + 1, bool)
    foreign[word[np.isin(data, MARKS)]] = True
    symbols[foreign[word]] = GAP
    stays = np.ones(len(symbols), bool)
    stays[1:] = (symbols[1:] != GAP) | (symbols[:-1] != GAP)
    before = np.concatenate([[0], np.cumsum(stays)])
    return symbols[stays], before[offsets]


@lru_cache(maxsize=1)
def _automata(samples: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbol of each byte, all automata as one array, and where each starts; built once in a worker.

    Entry (state + symbol) is the next state, negative where that symbol begins a phrase.  States count in steps
    of the number of symbols.  Each language has one more state, before any phrase.
    """
    symbols = np.full(256, UNKNOWN, np.uint8)
    known = sorted(set(b"".join(samples)))
    symbols[known] = np.arange(2, 2 + len(known))
    symbols[[c for c in range(128) if not chr(c).isalpha()]] = GAP
    width, parts, starts, first = 2 + len(known), [], [], 0
    for sample in samples:
        data = np.frombuffer(sample, np.uint8)
        steps = suffix_automaton(read_symbols(symbols, data, np.array([0, len(data)]))[0].tolist())
        begin = first + len(steps) * width
        fresh = np.full(width, begin)  # an unknown symbol is a phrase of its own
        for symbol, target in steps[0].items():
            fresh[symbol] = first + target * width
        own = np.tile(fresh - (1 << 31), (len(steps) + 1, 1))
        rows = np.repeat(np.arange(len(steps)), [len(s) for s in steps])
        own[rows, [c for s in steps for c in s]] = [first + t * width for s in steps for t in s.values()]
        parts.append(own.astype(np.int32).ravel())
        starts.append(begin)
        first = begin + width
    return symbols, np.concatenate(parts), np.array(starts, np.int32)


@dataclass(frozen=True)
class Languages:
    """Names of the languages, a sample of text in each, and the share of documents that each has."""

    names: tuple[str, ...]
    samples: tuple[bytes, ...]
    shares: tuple[float, ...]

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns)."""
        table, automata, starts = _automata(self.samples)
        symbols, at = read_symbols(table, data, offsets)
        sizes = np.diff(at)
        pieces = -(-sizes // PIECE)
        text = np.repeat(np.arange(len(sizes)), pieces)
        begin = at[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(at[text + 1] - begin, PIECE)
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        active = np.searchsorted(-length, -np.arange(PIECE), "left")  # pieces longer than each step
        state = np.repeat(starts[:, None], len(order), axis=1)
        count = np.zeros(state.shape, np.int32)
        for step in range(int(length[0]) if len(length) else 0):
            n = active[step]
            found = automata.take(state[:, :n] + symbols[begin[:n] + step])
            count[:, :n] -= found >> 31
            state[:, :n] = found & 0x7FFFFFFF
        total = np.zeros((len(sizes), len(starts)), np.int64)
        np.add.at(total, text[order], count.T)
        return total

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """What it takes to name each language and to point at the phrases of each text in its sample."""
        phrase = np.log2([len(sample) + 2 for sample in self.samples])
        return self.phrases(data, offsets) * phrase - np.log2(self.shares)


def learn(docs: DataFrame) -> Languages:
    """Samples of the languages of docs (doc_id, text, lang): excerpts of documents picked by a hash of doc_id.

    The number of documents, their excerpts and the sum of all samples are bounded.
    """
    known = docs.where(F.col("lang").isNotNull()).withColumn("pick", F.xxhash64("doc_id"))
    picked = known.select("lang", "doc_id", "pick").withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("pick", "doc_id")))
    picked = picked.where(F.col("n") <= DOCUMENTS).select("lang", "doc_id").distinct()
    start = 1 + F.pmod(F.col("pick"), F.greatest(F.char_length("text") - EXCERPT, F.lit(1))).cast("int")
    excerpts = known.withColumn("text", F.substring("text", start, F.lit(EXCERPT))).join(F.broadcast(picked), ["lang", "doc_id"], "left_semi")
    rows = excerpts.where("text != ''").select("lang", "pick", "text").distinct().orderBy("lang", "pick", "text").collect()
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    names = sorted({r.lang for r in rows})
    share = SAMPLE_BYTES // max(len(names), 1)
    samples = (" ".join(r.text.lower() for r in rows if r.lang == name).encode()[:share] for name in names)
    return Languages(tuple(names), tuple(samples), tuple(sizes[name] / sum(sizes.values()) for name in names))


def identify(docs: DataFrame, languages: Languages, key: str = "doc_id") -> DataFrame:
    """(key, lang_pred, score) of every whole text.

    The score weighs the chosen language's likelihood against all others'.  Null texts and texts without any
    letter are `und`, score 0, as is every text where no language has been learnt.  Equally likely
    languages: the first by name.
    """
    names, known = np.array([*languages.names, NO_LANGUAGE], object), len(languages.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = [np.zeros(0, int)], [np.zeros(0)]
            for _, _, data, offsets in text_chunks(pc.utf8_lower(batch.column(1).cast(pa.large_string()))):
                if not known:
                    best, scores = [*best, np.zeros(len(offsets) - 1, int)], [*scores, np.zeros(len(offsets) - 1)]
                    continue
                bits = languages.bits(data, offsets)
                least = bits.min(axis=1)
                likely = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                # Only texts without ASCII letters need a closer look for letters.
                letters = np.concatenate([[0], np.cumsum((data >= 0x61) & (data <= 0x7A))])[offsets]
                blank = np.diff(letters) == 0
                for row in np.flatnonzero(blank):
                    blank[row] = not any(c.isalpha() for c in data[offsets[row] : offsets[row + 1]].tobytes().decode())
                best.append(np.where(blank, known, bits.argmin(axis=1)))
                scores.append(np.where(blank, 0.0, likely))
            own = pa.array(names[np.concatenate(best)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), own, pa.array(np.concatenate(scores))], [key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")


def fold(key: str) -> Column:
    """0 to 3; documents of fold 2 are never learnt from."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))), F.lit(4))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents outside fold 2 and identify all: doc_id, held_out, lang_pred, score."""
    found = identify(docs, learn(docs.where(fold("doc_id") != 2)))
    return found.select("doc_id", (fold("doc_id") == 2).alias("held_out"), "lang_pred", "score")
