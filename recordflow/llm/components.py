"""Connected components by alternating large-star and small-star steps.

Each step replaces the links of a node by links to its smallest neighbour, so
the graph becomes a set of stars whose centres are the smallest node of each
component.  Minima are taken by partial aggregation and joined back, so a node
with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import run_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every linked node; ``root`` is its component's smallest node.

    ``links`` has two long columns ``a`` and ``b``.  Null ends and links from a
    node to itself are ignored; nodes without other links do not appear.  After
    each pair of steps the links are written to the shared checkpoint folder,
    which cuts the lineage and lets any executor read them again.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    links = links.where("a <> b").select("a", "b")
    before, step = None, 0
    while True:
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, step = state, step + 1
        links = _small_star(_large_star(links))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
