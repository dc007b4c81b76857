"""Facts about groups of equal rows, and connected groups of links, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.session import materialize


def slices(spark: SparkSession) -> int:
    """Parts into which a group is split: as many as the session's shuffles have partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_of(spark: SparkSession, key: str) -> Column:
    """The part of its group that a row belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(slices(spark))).cast("int")


def with_group(rows: DataFrame, key: list[str], part: str, best: str) -> DataFrame:
    """Add to each row its group's smallest value of column `best`, as `best`, and its number of rows, as `group_size`.

    A group is summed up part by part (column `part`), and its facts return to the rows by group and
    part, so even a group of a third of all rows spreads over many tasks.  `key` must not be null.
    """
    parts = rows.groupBy(*key, part).agg(F.min(best).alias("own"), F.count(F.lit(1)).alias("rows"))
    whole = parts.groupBy(*key).agg(F.min("own").alias("best"), F.sum("rows").alias("group_size"))
    back = parts.select(*key, part).join(whole, key)
    return rows.drop("best", "group_size").join(back, [*key, part])


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in `links` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller ones,
    are tied to the smallest node in reach.  Every round is written to the shared folder, so neither
    the plan nor the work after a lost executor grows with the rounds.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = materialize(small.where("u <> v").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    tied = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return tied.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
