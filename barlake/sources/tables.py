"""Scans of bar and message tables.

Parquet scans pass column pruning and filters down to the file reader; CSV
scans use an explicit schema unless inference is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.schemas import TEXT_BAR_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables: ``<dir>/<name>.parquet``.

    Bar times are UTC, so the session time zone is pinned to UTC: parsed
    times, calendar parts and written times then agree on every machine.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(tables_dir, name))


def parquet_scan(spark: SparkSession, uri: str, missing_ok: bool = True) -> DataFrame | None:
    """Every top-level ``*.parquet`` object under ``uri`` (any Hadoop file system).

    Missing input gives ``None`` when ``missing_ok``; other errors raise.
    """
    try:
        return spark.read.option("pathGlobFilter", "*.parquet").parquet(uri)
    except Exception as exc:
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return None
        raise


CSV_BAR_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TEXT_BAR_COLUMNS])


def csv_scan(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """CSV bar files with a header; all text by default, inferred types on request.

    The file name of each row is kept as ``file_name`` for symbol extraction.
    """
    reader = spark.read.option("header", True)
    reader = reader.option("inferSchema", True) if infer else reader.schema(CSV_BAR_SCHEMA)
    return reader.csv(path).withColumn("file_name", F.col("_metadata.file_name"))
