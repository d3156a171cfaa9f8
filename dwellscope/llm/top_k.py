"""Exact top-k search by inner product, term at a time.

Candidates and queries are dealt into blocks, and every pair of blocks is one unit of work.  In a unit, the
candidates' weights are postings by term (dimension); each term of a query adds its weighted postings to a
dense array with one score per candidate.  The best k of each array are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def accumulate(query: np.ndarray, postings: list[tuple], size: int) -> np.ndarray:
    """The score of every candidate for one query, term by term."""
    scores = np.zeros(size, np.int64)
    for term in np.flatnonzero(query):
        rows, weights = postings[term]
        scores[rows] += query[term] * weights
    return scores


def best(scores: np.ndarray, usable: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores among ``usable``; of equal scores the first ones."""
    at = np.flatnonzero(usable)
    if len(at) > k:
        value = scores[at]
        least = np.partition(value, len(at) - k)[len(at) - k]
        above = at[value > least]
        at = np.r_[above, at[value == least][:k - len(above)]]
    return at[np.lexsort((at, -scores[at]))]


def top_k(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
          scale: int = 256, candidates_per_block: int = 16384, queries_per_block: int = 4096) -> DataFrame:
    """(query_id, rank, key, score): for each row that ``queries`` picks, the ``k`` best other rows.

    A number x of a vector counts as floor(``scale`` * x); the score is the inner product of these
    integers.  Equal scores go to the smaller key.  Vectors that are null or hold null or non-finite
    numbers take no part, and vectors of different length are not compared.
    """
    usable = F.expr("v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    rows = (vectors.select(F.col(key).alias("id"), F.transform(vector, lambda x: x.cast("double")).alias("v"),
                           queries.alias("asks"))
            .where(usable & F.col("id").isNotNull())
            .select("id", "asks", F.size("v").alias("size"), F.transform("v", lambda x: F.floor(x * scale)).alias("v")))
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-total // candidates_per_block) or 1, -(-asked // queries_per_block) or 1

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
                .select("size", "q", "c", "id", "v"))

    def search(asks: pd.DataFrame, pool: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asks) and len(pool):
            pool = pool.sort_values("id")
            ids, weights = pool.id.to_numpy(), np.stack(pool.v).T.astype(np.int64, order="C")
            # A posting of nearly every candidate is kept as a plain column.
            postings = [(slice(None), w) if 2 * np.count_nonzero(w) > len(w) else (np.flatnonzero(w), w[w != 0])
                        for w in weights]
            for own, query in zip(asks.id, asks.v):
                scores = accumulate(np.asarray(query, np.int64), postings, len(ids))
                at = best(scores, ids != own, k)
                out.append(pd.DataFrame({"query_id": own, "id": ids[at], "score": scores[at]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    keys = ["size", "q", "c"]
    found = (dealt(rows.where("asks"), "q", query_blocks, "c", blocks).groupBy(*keys)
             .cogroup(dealt(rows, "c", blocks, "q", query_blocks).groupBy(*keys))
             .applyInPandas(search, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
