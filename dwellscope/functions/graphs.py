"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id on ``edges`` (a, b): the smallest id that edges connect it to.

    Every step points the larger neighbours of an id, then the smaller ones, to its smallest neighbour,
    until nothing changes.  Each step is checkpointed, so a lost executor costs one step at most.
    """
    def towards_least(pairs: DataFrame, keep: str) -> DataFrame:
        least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        return pairs.join(least, "u").where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))

    def state(pairs: DataFrame):
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    # Kept as u > v.
    now = (edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
           .distinct().checkpoint())
    before, after = None, state(now)
    while before != after:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = towards_least(both, "v > u").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        now = (small.select("u", F.col("m").alias("v"))
               .union(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
               .distinct().checkpoint())
        before, after = after, state(now)
    return now.select(F.col("u").alias("id"), F.col("v").alias("component"))
