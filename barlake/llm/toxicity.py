"""Toxic passages: maximum-scoring segments over word log-odds, calibrated by extreme values.

Labelled documents give each word the log-odds of standing in a toxic text, with the word's stem as
its Dirichlet prior and the overall rate as the stem's.  One linear scan of a text finds all
maximal segments of positive score.  How high the best segment of a clean text of some length comes
by chance follows an extreme-value distribution; it makes the best segment comparable between
short and long texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.textarrays import SpanHasher, blank_words, lower, shingle_sets, text_chunks
from barlake.session import staged

#: Labelled documents that a model is fitted on at most.
SAMPLE = 50_000
STEM = 5
#: Log-odds that a word must have at least: with many labels even slight leanings are beyond chance, but tell nothing.
TELLING = 1.0
PRIOR = 2.0
#: Cost of a neutral word: about this part of a telling word's score, so distant words do not join.
DRIFT = 0.1
#: Median and 95th percentile of the standard Gumbel distribution.
GUMBEL_50, GUMBEL_95 = 0.3665, 2.9702
STEM_MARK = np.uint64(0x9E3779B97F4A7C15)


def fold(key: str) -> Column:
    """0 to 4; documents of fold 0 are never learnt from."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))), F.lit(5))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, word hashes, stem hashes and each text's first word."""
    starts, ends, first = blank_words(data, offsets, letters=True)
    hasher = SpanHasher(lower(data))
    return starts, ends, hasher(starts, ends), hasher(starts, np.minimum(ends, starts + STEM)) ^ STEM_MARK, first


@dataclass
class Model:
    """Sorted hashes of words and stems with their scores, and the calibration of document scores."""

    keys: np.ndarray
    scores: np.ndarray
    #: Extreme-value distribution of a clean text's best segment, whose mode grows with log(length).
    mode: float = 0.0
    scale: float = 1.0
    growth: float = 0.0
    #: Logistic curve over evidence.
    level: float = -3.0
    slope: float = 1.0

    def word_scores(self, words: np.ndarray, stems: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(words), -DRIFT)
        place = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        known = self.keys[place] == words
        scores = np.where(known, self.scores[place], 0.0)
        rest = np.flatnonzero(~known)
        place = np.minimum(np.searchsorted(self.keys, stems[rest]), len(self.keys) - 1)
        scores[rest] = np.where(self.keys[place] == stems[rest], self.scores[place], 0.0)
        return scores - DRIFT

    def evidence(self, scores: list[float], words: int) -> float:
        """Sum over a text's segments of how far each exceeds, in units of chance, the best of a clean text of so many words."""
        due = self.mode + self.growth * math.log(max(words, 1))
        return math.log1p(sum((score - due) / self.scale for score in scores if score > due))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.level + self.slope * evidence, -50, 50)))


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments of positive score as (start, end, score), in one pass (Ruzzo and Tompa)."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum at the end
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, high = i, float(total[i]), float(total[i + 1])
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= high:
                break
            start, low = found[k][0], found[k][2]
            del found[k:]
        found.append((start, i + 1, low, high))
    return [(s, e, high - low) for s, e, low, high in found]


def _learn(docs: DataFrame) -> Model:
    """Scores of the words that tell toxic from clean documents best; docs: text, toxic."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for row, _, data, offsets in text_chunks(batch.column(0)):
                _, _, words, stems, first = _words(data, offsets)
                own = [np.unique(np.concatenate([words[a:b], stems[a:b]])) for a, b in zip(first[:-1], first[1:])]
                marks = np.repeat(toxic[row : row + len(own)], [len(x) for x in own])
                keys, inverse = np.unique(np.concatenate(own), return_inverse=True)
                sums = np.bincount(inverse, marks, len(keys)).astype(np.int64), np.bincount(inverse, minlength=len(keys))
                stem_of = dict(zip(words.tolist(), stems.tolist()))
                parents = [stem_of.get(k, 0) for k in keys.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.array(parents, np.uint64).view(np.int64)), pa.array(sums[0]), pa.array(sums[1])], ["key", "stem", "toxic", "docs"])

    of_docs = docs.agg(F.sum("toxic").alias("t"), F.count("toxic").alias("n")).first()
    if not of_docs.t or of_docs.t == of_docs.n:  # nothing to tell apart
        return Model(np.zeros(0, np.uint64), np.zeros(0))
    rate = of_docs.t / of_docs.n
    counts = docs.select("text", "toxic").mapInArrow(count, "key long, stem long, toxic long, docs long")
    counts = counts.groupBy("key").agg(F.max("stem").alias("stem"), F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")).where("docs > 1")
    stems = counts.select(F.col("key").alias("stem"), ((F.col("toxic") + PRIOR * rate) / (F.col("docs") + PRIOR)).alias("prior"))
    share = (F.col("toxic") + PRIOR * F.coalesce("prior", F.lit(rate))) / (F.col("docs") + PRIOR)
    odds = F.log(share / (1 - share)) - float(np.log(rate / (1 - rate)))
    spread = F.sqrt(1 / (F.col("docs") + PRIOR) / (share * (1 - share)))
    scored = counts.join(stems, "stem", "left").select("key", odds.alias("odds"), (odds / spread).alias("z"))
    rows = scored.where(F.abs("z") > 3).where(F.abs("odds") > TELLING).toPandas()
    keys = rows["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return Model(keys[order], rows["odds"].to_numpy(float)[order])


def _best(docs: DataFrame, model: Model, extra: list[str]) -> DataFrame:
    """Per document the number of words, its score and its passages, best first: start and end in code points, and score.

    All of it comes from one pass: a function over its result would need a second Python worker in every task.
    """
    kinds = [*docs.select(*extra).dtypes, ("n_words", "long"), ("best", "double"), ("evidence", "double"), ("score", "double"), ("passages", "array<struct<start:long,end:long,score:double>>")]
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, best, evidence, passages = [], [], [], []
            for _, _, data, offsets in text_chunks(batch.column(0)):
                starts, ends, words, stems, first = _words(data, offsets)
                scores = model.word_scores(words, stems)
                for text, a, b in zip(offsets.tolist(), first[:-1].tolist(), first[1:].tolist()):
                    found = sorted(segments(scores[a:b]), key=lambda s: -s[2]) if b > a else []
                    at = lambda byte: int(np.count_nonzero((data[text:byte] & 0xC0) != 0x80))
                    telling = [s for s in found if s[2] >= model.mode + model.growth * math.log(b - a)]
                    passages.append([{"start": at(starts[a + s]), "end": at(ends[a + e - 1]), "score": x} for s, e, x in telling])
                    n_words.append(b - a)
                    evidence.append(model.evidence([x for _, _, x in found], b - a))
                    best.append(found[0][2] if found else 0.0)
            score = model.probability(np.array(evidence, float))
            numbers = [pa.array(n_words, pa.int64()), *(pa.array(x, pa.float64()) for x in (best, evidence, score))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *numbers, pa.array(passages, pa.list_(passage))], [n for n, _ in kinds])

    return docs.select("text", *extra).mapInArrow(run, ", ".join(f"{n} {t}" for n, t in kinds))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Level and slope of the logistic curve that fits 0/1 marks best, slightly drawn to flat curves."""
    inputs = np.stack([np.ones_like(x), x])
    cost = lambda w: np.logaddexp(0, -(2 * y - 1) * (w @ inputs)).sum() + 0.05 * w @ w
    at = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(at @ inputs, -50, 50)))
        step = np.linalg.solve((inputs * (p * (1 - p))) @ inputs.T + 0.1 * np.eye(2), inputs @ (y - p) - 0.1 * at)
        while cost(at + step) > cost(at) and np.abs(step).max() > 1e-9:
            step = step / 2
        at = at + step
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least hash of a text's runs of five words: near-copies mostly share it, so that one of them is learnt from."""
    for batch in batches:
        least = [own[:1].view(np.int64) for _, _, data, offsets in text_chunks(batch.column(1)) for own in shingle_sets(data, offsets, 5)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([int(x[0]) if len(x) else None for x in least], pa.int64())], ["doc_id", "sketch"])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most `SAMPLE` labelled documents of folds 1 to 4, picked by a hash of doc_id.

    Folds 1 to 3 give the words, fold 4 the calibration.  Only text and label are looked at.
    """
    known = labels.where((fold("doc_id") != 0) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    found = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    with staged(found, "labelled-copies") as rows:
        alone = rows.select("doc_id", "text").mapInArrow(_sketch, "doc_id long, sketch long").groupBy("sketch").agg(F.min("doc_id").alias("doc_id"))
        with staged(rows.join(F.broadcast(alone.select("doc_id")), "doc_id"), "labelled") as single:  # at most `SAMPLE` ids
            model = _learn(single.where(fold("doc_id") < 4))
            return _calibrated(model, single.where(fold("doc_id") == 4))


def _calibrated(model: Model, calibration: DataFrame) -> Model:
    """The model with the extreme-value distribution of clean texts and the curve of probabilities."""
    seen = _best(calibration, model, ["toxic"]).select("toxic", "n_words", "best").toPandas()
    best, words = (seen[c][(seen["toxic"] == 0) & (seen["n_words"] > 0)].to_numpy(float) for c in ("best", "n_words"))
    if len(best) > 20:
        longer = np.log(words)
        model.growth = max(0.0, float(np.cov(longer, best)[0, 1] / max(longer.var(), 1e-9)))
        middle, high = np.quantile(best - model.growth * longer, [0.5, 0.95])
        model.scale = max(float(high - middle) / (GUMBEL_95 - GUMBEL_50), 0.25)
        model.mode = float(middle) - GUMBEL_50 * model.scale
    seen = _best(calibration, model, ["toxic"]).select("toxic", "evidence").toPandas()
    if 0 < seen["toxic"].sum() < len(seen):
        model.level, model.slope = _logistic(seen["evidence"].to_numpy(float), seen["toxic"].to_numpy(float))
    return model


def toxic_passages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text between 0 and 1 and list its toxic passages.

    Null and empty texts have no words and get the score of a text without any evidence.  Without
    labels of both kinds all texts score below 0.5.  Returns doc_id, held_out (never learnt from),
    score, predicted, passages.
    """
    found = _best(docs, fit(docs, labels), ["doc_id"])
    return found.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with all their columns, in one pass without a shuffle."""
    rows = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return _best(rows, fit(docs, labels), ["row"]).where("score < 0.5").select("row.*")
