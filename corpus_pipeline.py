"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all documents that the stage before it kept; its
result is written as Parquet and read again as the next stage's documents.

A doc_id can be null or name several rows, so stages tell rows apart by a number of their own.  The first
stage adds it to its result, in column `ROW`; a later stage that gets documents without it writes them once with it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import content_sort, near_dedup, packing, pii, toxicity
from barlake.llm.grouping import slice_of, with_group
from barlake.session import materialize

ROW = "_pipeline_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents with toxic passages, as learnt from the labels table."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")).withColumn(ROW, F.monotonically_increasing_id())


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    rows = _numbered(docs)
    decided = content_sort.exact_duplicates(rows.select(_rank().alias("doc_id"), "text"))
    return _only(rows, decided.where("kept").select(F.col("doc_id")[ROW].alias(ROW))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    rows = _numbered(docs)
    found = near_dedup.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    ranked = rows.select(ROW, _rank().alias("best"), slice_of(spark, ROW).alias("part")).join(found, ROW)
    groups = with_group(materialize(ranked, "near-groups"), ["component_id"], "part", "best")
    return _only(rows, groups.where(F.col(ROW) == F.col("best")[ROW])).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind; n_chars follows the new text."""
    rows = _numbered(docs).withColumn("given id", F.col("doc_id")).withColumn("doc_id", F.col(ROW))
    hidden = pii.redacted(rows).withColumn("doc_id", F.col("given id")).select(docs.columns)
    return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, which is written before it is used, so that it never changes."""
    return docs if ROW in docs.columns else materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _rank() -> Column:
    """Of equally good rows the one with the least of these stays: the smallest doc_id, null last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    return rows.join(kept.select(ROW), ROW, "left_semi")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
