"""Session settings and the shared working folder.

Jobs that write (CSV exports, the serving table, stream checkpoints) place
their files under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``).  Only when that setting is absent, as in
local runs, a fresh folder is created and registered as the checkpoint dir.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}
BATCH_BYTES = 4 << 20


def build_session(master: str | None = None, app_name: str = "barlake", **conf: str) -> SparkSession:
    """Create or get a session with the settings the operators assume (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="barlake-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    root = checkpoint_dir(spark)
    # Spark writers create the folder; nothing is made on the driver's disk.
    return f"{root.rstrip('/')}/barlake-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a stage to Parquet under the shared checkpoint folder and read it back.

    Used where one stage feeds several branches (an aggregate joined back, a
    union of parts): the branches then read the written stage instead of each
    recomputing its whole lineage, and a lost executor cannot force a long
    recomputation.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within the block, jobs pass rows to Python workers in batches of about `BATCH_BYTES`, however long their texts are."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """A stage as :func:`materialize` writes it, removed at the end of the block.

    For stages that are needed only while something is computed from them, such as a fitted model.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
