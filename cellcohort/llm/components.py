"""Connected components of an edge table by alternating stars, without a node's neighbours in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node of ``edges`` (``a``, ``b``: bigint).

    Every round hangs each node's larger neighbours, then its smaller ones, on its smallest neighbour, until
    all edges point at the smallest node of their component. Rounds are written to ``folder``, which executors must share.
    """
    spark = edges.sparkSession
    current = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, n = None, 0
    while True:
        current.write.parquet(f"{folder}/{n}")
        current = spark.read.parquet(f"{folder}/{n}")  # a is larger than b
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, n = state, n + 1
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        current = (
            small.select("b", "least").union(least.select("a", "least")).toDF("a", "b").where("a != b").distinct()
        )
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct()
    )
