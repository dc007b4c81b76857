"""Exact de-duplication by sorting texts by content."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.grouping import slices
from barlake.session import materialize

#: Blank, tab, line feed, vertical tab, form feed and carriage return do not count in comparisons.
IGNORED = " \t\n\x0b\x0c\r"
LEAD = 64
#: Sampled rows for each splitter.
SAMPLED = 16


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document, the one that stays of all documents with the same text.

    Texts are the same if they are equal without blanks and line breaks; null counts as empty, and
    empty texts are the same as each other.  The document with the most code points stays, then
    the one with the smallest doc_id, null first.  Repeated rows of one doc_id count as rows and get equal results.

    Sampled splitters deal the documents into ranges of their normalised texts.  Spark's external sort places
    equal texts of a range next to each other, where whole texts are compared.  Splitters also hold a hash
    of the id, so the copies of a frequent text fill several ranges.  Such a text lies at a splitter: one copy
    from each of its ranges is sorted and compared again.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    splitters = _splitters(docs)
    rows = _placed(docs).withColumn("range", _range_of("key", splitters))
    cuts = _texts(splitters)
    holds = lambda cut: F.coalesce(F.startswith(F.get(cuts, cut), F.col("place")), F.lit(False))
    at_cut = holds(F.col("range") - 1) | holds(F.col("range"))
    alike = Window.partitionBy("range", "body")
    rows = rows.select("doc_id", "own", "body", "range", at_cut.alias("at_cut")).repartition("range")
    rows = rows.withColumn("best", F.min("own").over(alike)).withColumn("rows", F.count(F.lit(1)).over(alike))
    copy = F.when(F.col("at_cut") & F.col("own").eqNullSafe(F.col("best")), F.col("body"))
    found = materialize(rows.select("doc_id", "range", "at_cut", "best", "rows", F.sha2("body", 256).alias("text_sha256"), copy.alias("copy")), "content-sort")

    copies = found.where("copy is not null").select("range", "copy", "best", "rows", "text_sha256").distinct()
    across = Window.partitionBy("copy")
    whole = copies.select("range", "text_sha256", F.min("best").over(across).alias("best"), F.sum("rows").over(across).alias("rows"))
    columns = ["doc_id", "best", "rows", "text_sha256"]
    split = found.where("at_cut").drop("best", "rows").join(whole, ["range", "text_sha256"])
    keep = F.col("best.id")
    return found.where("not at_cut").select(columns).unionByName(split.select(columns)).select(
        "doc_id", keep.alias("keep_id"), F.col("rows").alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"
    )


def _placed(docs: DataFrame) -> DataFrame:
    """The normalised texts (body) with their place in the order of texts, and that of the row (key)."""
    text = F.coalesce("text", F.lit(""))
    own = F.struct(-F.char_length(text).alias("longer"), F.col("doc_id").alias("id"))
    rows = docs.select("doc_id", own.alias("own"), F.translate(text, IGNORED, "").alias("body"))
    place = F.concat(F.substring("body", 1, LEAD), F.lit("\t"), _digits(F.xxhash64("body")))
    return rows.withColumn("place", place).withColumn("key", F.concat("place", _digits(F.xxhash64("doc_id"))))


def _digits(number: Column) -> Column:
    return F.lpad(F.hex(number), 16, "0")


def _splitters(docs: DataFrame) -> list[str]:
    """Rising keys that part the rows into about equal ranges, one fewer than shuffles have partitions."""
    parts = slices(docs.sparkSession)
    share = min(1.0, SAMPLED * parts / max(docs.count(), 1))
    ranked = _placed(docs.sample(share, seed=1)).select("key", F.row_number().over(Window.orderBy("key")).alias("at"))
    return sorted({r.key for r in ranked.where(F.col("at") % SAMPLED == 0).select("key").collect()})


def _texts(values: list[str]) -> Column:
    """Keys as an array; none holds a line feed, which normalised texts lack."""
    return F.split(F.lit("\n".join(values)), "\n") if values else F.array().cast("array<string>")


def _range_of(key: str, splitters: list[str]) -> Column:
    """The number of splitters up to the key: first among every `width`-th one, then among those that follow it."""
    width = math.isqrt(len(splitters)) + 1
    up_to = lambda values: F.size(F.filter(values, lambda s: s <= F.col(key)))
    blocks = up_to(_texts(splitters[width - 1 :: width]))
    return blocks * width + up_to(F.slice(_texts(splitters), blocks * width + 1, width))
