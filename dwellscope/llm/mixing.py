"""Mixing sources to target weights with an exact splitting tree.

The documents of each source fall into blocks by hash.  A source's target says how many of its blocks the
mix draws, repeats counted.  A binary tree deals these quotas out: at each node a multivariate
hypergeometric draw decides how many blocks of each source go to the left half of the output shards, so
every block lands in exactly one shard and every shard gets a fair random share.  Within a source the
shards take disjoint stretches of its permuted blocks.  The last block is cut between documents where the
target is reached.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def targets(sizes: dict, weights: dict, most: float = 3.0) -> dict:
    """What each source contributes: all sizes shared out by weight, at most ``most`` times its own size.

    What a source cannot take is shared among the others by weight, until none is above its limit.
    """
    out, rest, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if rest * weights[s] / weight > most * sizes[s]} if weight else set()
        if not full:
            return out | {s: rest * weights[s] / weight if weight else 0.0 for s in open_}
        out |= {s: most * sizes[s] for s in full}
        rest, open_ = rest - sum(most * sizes[s] for s in full), open_ - full
    return out


def shard_quota(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, count) of every source's drawn blocks for one shard: the path from the tree's root to it."""
    low, high, first, count = 0, shards, np.zeros_like(quotas), quotas.copy()
    while high - low > 1:
        mid = (low + high) // 2
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            count, count.sum() * (mid - low) // (high - low))
        if shard < mid:
            high, count = mid, left
        else:
            low, first, count = mid, first + left, count - left
    return first, count


def with_draws(docs: DataFrame, size: Column, weigh: Callable[[list], dict], key: str = "doc_id",
               source: str = "source", shards: int = 16, blocks: int = 1024, most: int = 3,
               seed: int = 1) -> DataFrame:
    """Every document with ``source_size``, ``target`` and ``draws``, an array of (copy, shard).

    A document is in the mix once per element of ``draws``, at most ``most`` times.  ``weigh`` gives the
    weight of each source from the list of all sources; null is a source of its own.  What a source
    contributes is off its target by about half a document.  The same rows give the same mix, whatever
    their order.  ``blocks`` per source should be several times ``shards``.  Columns already named like
    the three new ones are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "draws")
    hashed = F.xxhash64(F.lit(seed), F.col(key))
    place = [F.col(source).alias("_source"), F.pmod(hashed, F.lit(blocks)).alias("_block")]
    sized = docs.select(*place, hashed.alias("_hash"), size.cast("long").alias("_size"))
    held = sized.groupBy("_source", "_block").agg(F.sum("_size").alias("_words")).checkpoint()
    # One row per source: what a recipe lists.
    sizes = {r[0]: r[1] for r in held.groupBy("_source").agg(F.sum("_words")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = targets(sizes, weigh(names), most)
    recipe = spark.createDataFrame([(s, i, sizes[s], float(wanted[s])) for i, s in enumerate(names)],
                                   f"_name {docs.schema[source].dataType.simpleString()}, _no int, source_size long, "
                                   "target double")
    held = held.join(F.broadcast(recipe), F.col("_source").eqNullSafe(F.col("_name"))).drop("_name")

    # Each pass over a source draws its blocks in another order, the last pass only up to the target.
    turn = Window.partitionBy("_no", "copy").orderBy(F.xxhash64(F.lit(seed), "copy", "_block"), "_block")
    passes = held.where("target > 0").withColumn("copy", F.explode(F.expr(
        f"sequence(0, least({most}, cast(ceil(target / source_size) as int)) - 1)")))
    left = F.col("target") - F.col("copy") * F.col("source_size") - F.col("_start")
    drawn = (passes.withColumn("_start", F.sum("_words").over(turn) - F.col("_words"))
             .withColumn("_left", left).where("_left > 0")
             .withColumn("_n", F.row_number().over(Window.partitionBy("_no").orderBy("copy", "_start", "_block")) - 1)
             .checkpoint())

    # Where a block is more than what is left, the hash up to which its documents are taken.
    part = drawn.where("_left < _words").select("_source", "_block", "_no", "copy", "_left")
    inner = (sized.alias("d").join(part.alias("p"), F.expr("d._source <=> p._source and d._block = p._block"))
             .select("_no", "copy", "_left", "_hash", "_size"))
    so_far = F.sum("_size").over(Window.partitionBy("_no", "copy").orderBy("_hash")) - F.col("_size") / 2
    cuts = (inner.withColumn("_mid", so_far).groupBy("_no", "copy")
            .agg(F.coalesce(F.max(F.when(F.col("_mid") <= F.col("_left"), F.col("_hash"))),
                            F.lit(-(1 << 63))).alias("_cut")))

    quotas = np.zeros(len(names), np.int64)
    for r in drawn.groupBy("_no").count().collect():
        quotas[r[0]] = r[1]

    def leaves(batches):
        for batch in batches:
            for shard in batch.id:
                first, count = shard_quota(quotas, shards, int(shard), seed)
                yield pd.DataFrame({"_no": np.repeat(np.arange(len(count)), count), "shard": int(shard),
                                    "_n": np.concatenate([np.arange(a, a + n) for a, n in zip(first, count)] or [[]])})

    dealt = spark.range(shards).mapInPandas(leaves, "_no int, shard int, _n int")
    last = F.col("_left") < F.col("_words")
    plan = (drawn.join(dealt, ["_no", "_n"]).join(cuts, ["_no", "copy"], "left")
            .select("_no", "_block", F.struct("copy", "shard", F.when(last, F.col("_cut")).alias("cut")).alias("_draw"))
            .groupBy("_no", "_block").agg(F.array_sort(F.collect_list("_draw")).alias("_draws")))
    plan = held.join(plan, ["_no", "_block"], "left").select(
        F.col("_source").alias("_from"), F.col("_block").alias("_in"), "source_size", "target", "_draws").checkpoint()
    return (docs.select("*", *place, hashed.alias("_hash"))
            .join(plan, F.col("_source").eqNullSafe(F.col("_from")) & (F.col("_block") == F.col("_in")), "left")
            .withColumn("draws", F.expr("transform(filter(coalesce(_draws, array()), x -> x.cut is null or _hash <= x.cut),"
                                        " x -> struct(x.copy, x.shard))"))
            .select(*docs.columns, "source_size", "target", "draws"))


def mixed(docs: DataFrame, size: Column, weigh: Callable[[list], dict], shards: int = 16, key: str = "doc_id",
          **options) -> DataFrame:
    """The mix itself: the documents of ``docs``, each as often as it is drawn, by shard and shuffled within.

    Takes the options of :func:`with_draws` and returns the columns of ``docs`` and ``mix_shard``.
    """
    drawn = with_draws(docs, size, weigh, key=key, shards=shards, **options)
    rows = drawn.select(*docs.columns, F.inline("draws")).withColumnRenamed("shard", "mix_shard")
    return (rows.repartition(shards, "mix_shard")
            .sortWithinPartitions("mix_shard", F.xxhash64(F.lit("shuffle"), key, "copy"))
            .select(*docs.columns, "mix_shard"))


def word_count(text: Column | str) -> Column:
    """The number of runs of characters other than ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rising_weights(sources: list) -> dict:
    """Weights 1, 2, 3, 1, 2, 3 and so on for sources in their order."""
    return {s: 1 + i % 3 for i, s in enumerate(sources)}
