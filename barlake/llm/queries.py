"""The corpus operators over a folder of tables: each function takes (spark, tables_dir).

Results are per document, page or query, with digests of long outputs in their place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import bpe, centroids, content_sort, language_id, line_dedup, near_dedup, packing, pii, repeated_bytes, toxicity, vector_search, warc
from barlake.llm import whitening
from barlake.session import materialize, run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A file in the folder of tokenizers that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return content_sort.exact_duplicates(_table(spark, tables_dir, "documents"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"), keep_ids=False)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, then read every record back: its payload's length and digest, and its original."""
    folder = run_dir(spark, "archives")
    index = warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    read = warc.read_records(index, folder, payloads=False)
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    return bpe.round_trip_digests(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), size=2)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and toxic passages."""
    return toxicity.toxic_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: numbers of identifiers in fixed formats, and all spans."""
    found = pii.personal_data(_table(spark, tables_dir, "documents"))
    # Not a filter by a function of (span, k): Spark takes a second parameter for the span's place in the array.
    of_kind = lambda k: F.filter("base", lambda span: span["kind"] == k)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{name}") for k, name in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.as_text("base"), 256).alias("base_sha256"), pii.as_text("spans").alias("spans"))


def repeated_line_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of lines, how many of them repeat an earlier document's, and a digest of the text that stays."""
    left = line_dedup.without_repeated_blocks(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes in strings of 200 bytes that occur elsewhere too, and a digest of the rest."""
    left = repeated_bytes.without_repeated_strings(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from the labelled ones."""
    return language_id.predicted_languages(_table(spark, tables_dir, "documents"))


def _whole_numbers(vectors: DataFrame, shift: int, most: int) -> DataFrame:
    """vec_id and x: the components in steps of 1/1024, rounded down and shifted, for vectors of finite numbers only.

    Numbers beyond `most` count as `most`.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    step = lambda c: F.floor(F.greatest(F.least(c.cast("double") * 1024, F.lit(float(most))), F.lit(float(-most)))) + shift
    return vectors.where(finite).select("vec_id", F.transform("embedding", step).alias("x"))


def vector_clusters(spark: SparkSession, tables_dir: str, size: int = 64, clusters: int = 8, rounds: int = 10) -> DataFrame:
    """Every vector's cluster, with the cluster's spread and a digest of its centre.

    Clusters start at the vectors whose ids have the smallest hashes; vectors with another number of components take no part.
    """
    vectors = _whole_numbers(_table(spark, tables_dir, "embeddings"), 0, 2**27 - 1).where(F.size("x") == size)
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()
    assigned, centres = centroids.cluster(vectors, [r.x for r in first], rounds)
    assigned = materialize(assigned, "clusters")
    digests = spark.createDataFrame([(k, ",".join(map(str, c))) for k, c in enumerate(centres)], "cluster int, centre string")
    sizes = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(digests, "cluster")
    total = assigned.agg(F.sum("distance").alias("inertia"))  # one row
    per_cluster = sizes.join(F.broadcast(total)).select("cluster", "cluster_inertia", "inertia", F.sha2("centre", 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the eight directions of largest variance, each with variance one.

    Vectors whose number of components isn't the most common one take no part.
    """
    vectors = _whole_numbers(_table(spark, tables_dir, "embeddings"), 100_000, 2**40)
    common = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    vectors = vectors.where(F.size("x") == (common["size"] if common else 0))
    model = whitening.fit(vectors)
    kinds = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], kinds)
    explained = F.array(*map(F.lit, model.explained.tolist()))
    each = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))
