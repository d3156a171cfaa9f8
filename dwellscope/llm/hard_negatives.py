"""Hard negatives: for each anchor and each of its positives, similar rows of other labels.

The score of two vectors is their inner product, and most pairs need none.  The anchors of a block are
joined by a spanning tree of short edges.  A candidate's score at an anchor differs from its score at the
anchor's parent by at most the edge's length times the candidate's norm, so bounds pass down the tree, and only
candidates whose bounds reach into what the anchor asks for are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .top_k import best

#: Anchors of one tree; their bounds for all candidates of a block are held at once.
TREE = 128


def spanning_tree(x: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(row, parent, length of the edge) for a minimum spanning tree of the rows, parents first."""
    near, parent, left = np.full(len(x), np.inf), np.full(len(x), -1), np.ones(len(x), bool)
    near[:1] = 0
    for _ in range(len(x)):
        row = int(np.argmin(np.where(left, near, np.inf)))
        left[row] = False
        yield row, int(parent[row]), float(near[row])
        distance = np.sqrt(((x - x[row]) ** 2).sum(axis=1))
        closer = left & (distance < near)
        near[closer], parent[closer] = distance[closer], row


def bounded_scores(anchors: np.ndarray, pool: np.ndarray, wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, candidates, their scores) for the candidates that ``wanted`` picks by their bounds.

    ``wanted`` takes an anchor's number and the lowest and highest score that each candidate may have.
    """
    # Sums of whole numbers are exact in floating point up to 2 ** 53.
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(pool).max(initial=0)) * pool.shape[1]
    exact = pool.astype(float) if largest < 1 << 53 else pool
    norms = np.sqrt((pool.astype(float) ** 2).sum(axis=1))
    middle, slack = np.zeros((len(anchors), len(pool))), np.full((len(anchors), len(pool)), np.inf)
    for row, parent, edge in spanning_tree(anchors.astype(float)):
        if parent >= 0:
            # The margin covers rounding.
            middle[row], slack[row] = middle[parent], slack[parent] + edge * norms * (1 + 1e-9) + 1e-3
        at = np.flatnonzero(wanted(row, middle[row] - slack[row], middle[row] + slack[row]) if parent >= 0
                            else np.ones(len(pool), bool))
        part = exact if len(at) == len(pool) else exact[at]
        scores = part @ anchors[row].astype(exact.dtype)
        middle[row, at], slack[row, at] = scores, 0
        yield row, at, scores.astype(np.int64)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   scale: int = 256, candidates_per_block: int = 16384, anchors_per_block: int = 4096) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows in ``anchors``.

    An anchor's positives are its ``positives`` best other rows of the same label.  For each of them, the
    negatives are the best rows of other labels whose score lies between ``least`` and ``most`` percent of the
    positive's.  A number x of a vector counts as floor(``scale`` * x); the score is the inner product of these
    integers, and equal scores go to the smaller key.  Rows with a null key or label, or whose vector is null or
    holds null or non-finite numbers, take no part.  Vectors of different length are not compared.
    """
    usable = F.expr("id is not null and label is not null and v is not null and "
                    "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    rows = (vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), anchors.alias("asks"),
                           F.transform(vector, lambda x: x.cast("double")).alias("v")).where(usable)
            .withColumn("v", F.transform("v", lambda x: F.floor(x * scale))))
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, ask_blocks = -(-total // candidates_per_block) or 1, -(-asked // anchors_per_block) or 1

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int):
        return (df.select(*[F.col(c).alias(c) for c in df.columns], F.size("v").alias("size"),
                          F.pmod(F.xxhash64("id"), F.lit(count)).alias(own),
                          F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other)).groupBy("size", "a", "c"))

    def searched(asks: DataFrame, pick: Callable, schema: str) -> DataFrame:
        """Rows that ``pick`` makes for every block of anchors and block of candidates."""
        def search(asks: pd.DataFrame, pool: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(asks) and len(pool):
                pool = pool.sort_values("id")
                x = np.stack(pool.v).astype(np.int64)
                # Anchors of one label are near each other.
                asks = asks.sort_values(["label", "id"])
                for k in range(0, len(asks), TREE):
                    out += pick(asks.iloc[k:k + TREE], pool.id.to_numpy(), pool.label.to_numpy(), x)
            return pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])

        return (dealt(asks, "a", ask_blocks, "c", blocks).cogroup(dealt(rows, "c", blocks, "a", ask_blocks))
                .applyInPandas(search, schema))

    def same_label(asks: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> list[tuple]:
        own, kind = asks.id.to_numpy(), asks.label.to_numpy()

        def wanted(row: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = (labels == kind[row]) & (ids != own[row])
            if same.sum() > positives:
                same &= high >= np.partition(low[same], -positives)[-positives]
            return same

        out = []
        for row, at, scores in bounded_scores(np.stack(asks.v).astype(np.int64), x, wanted):
            usable = (labels[at] == kind[row]) & (ids[at] != own[row])
            out += [(own[row], ids[at[i]], scores[i]) for i in best(scores, usable, positives)]
        return out

    def in_window(asks: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> list[tuple]:
        own, kind = asks.id.to_numpy(), asks.label.to_numpy()
        lowest, highest = asks.scores.map(min).to_numpy() * least / 100, asks.scores.map(max).to_numpy() * most / 100

        def wanted(row: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return (labels != kind[row]) & (high >= lowest[row]) & (low <= highest[row])

        out = []
        for row, at, scores in bounded_scores(np.stack(asks.v).astype(np.int64), x, wanted):
            for positive in asks.scores.iat[row]:
                usable = ((labels[at] != kind[row]) & (least * positive <= 100 * scores)
                          & (100 * scores <= most * positive))
                out += [(own[row], positive, ids[at[i]], scores[i]) for i in best(scores, usable, negatives)]
        return out

    def ranked(df: DataFrame, by: list[str], score: str, id: str, count: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), id)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    kind = vectors.schema[key].dataType.simpleString()
    asking = rows.where("asks")
    near = ranked(searched(asking, same_label, f"anchor_id {kind}, positive_id {kind}, positive_score long"),
                  ["anchor_id"], "positive_score", "positive_id", positives).drop("rank").checkpoint()
    scores = near.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores"))
    found = ranked(searched(asking.join(scores, F.col("id") == F.col("anchor_id")).drop("anchor_id"), in_window,
                            f"anchor_id {kind}, positive_score long, negative_id {kind}, negative_score long"),
                   ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return near.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
