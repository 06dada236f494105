"""Connected components of a graph stored as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestkey.session import scratch_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction, repeats, self-links
    and nulls don't matter. ``component`` is the smallest node reachable. Alternating large-star
    and small-star steps re-hang every node on the smallest neighbour known, which halves path
    lengths, so a few steps do even for long chains. Each step is two joins on a node with that
    node's minimum, both of which adaptive execution can split for a hub, and ends in a written
    table, so a lost executor costs one step.
    """
    spark = links.sparkSession
    folder = scratch_dir(spark, "components")
    stars = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
             .distinct())
    before = None
    step = 0
    while True:
        path = f"{folder}/{step}"
        stars.write.parquet(path)
        stars = spark.read.parquet(path)
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, component))")).first()
        if now[0] == 0 or now == before:
            return stars
        before, step = now, step + 1
        stars = _small_star(_large_star(stars))


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("component", "node"))
    least = both.groupBy("node").agg(F.min("component").alias("least")) \
        .withColumn("least", F.least("node", "least"))
    return (both.join(least, "node").where("component > node")
            .select(F.col("component").alias("node"), F.col("least").alias("component"))
            .distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("node").agg(F.min("component").alias("least"))
    moved = (stars.join(least, "node").where("component <> least")
             .select(F.col("component").alias("node"), F.col("least").alias("component")))
    return moved.union(least).distinct()
