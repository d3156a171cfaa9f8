"""Near-duplicate embeddings: binary codes by iterative quantisation, Hamming tables and exact cosines.

Iterative quantisation learns rotations under which the signs of a vector's coordinates are balanced and
lose little.  The signs form a code, and each piece of the code indexes one table.  Two codes that differ
in fewer bits than there are tables agree in at least one piece, and so do most codes that differ in a few
more.  Vectors that meet in a table are compared by cosine on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from .links import grouped, links_in_groups, shared_groups


def quantising_rotation(x: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """A rotation that brings the rows of centred ``x`` close to the corners of a cube."""
    rng = np.random.default_rng(seed)
    r = np.linalg.qr(rng.normal(size=(x.shape[1], x.shape[1])))[0]
    for _ in range(steps if len(x) >= x.shape[1] else 0):
        u, _, v = np.linalg.svd(np.where(x @ r >= 0, 1.0, -1.0).T @ x)
        r = (u @ v).T
    return r


def learn_codes(sample: list[list[float]], rotations: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per number of dimensions: the centre and the rotations, side by side."""
    out = {}
    for size in {len(v) for v in sample}:
        x = np.array([v for v in sample if len(v) == size], float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        centre = x.mean(axis=0) if len(x) >= size else np.zeros(size)
        out[size] = centre, np.hstack([quantising_rotation(x - centre, s) for s in range(rotations)])
    return out


def table_keys(x: np.ndarray, centre: np.ndarray, turned: np.ndarray, bits: int) -> np.ndarray:
    """For every row of ``x`` and table: the table's number and the row's piece of code."""
    signs = ((x / np.linalg.norm(x, axis=1, keepdims=True) - centre) @ turned >= 0).astype(np.int64)
    tables = max(signs.shape[1] // bits, 1)
    pieces = signs[:, :tables * bits].reshape(len(x), tables, -1)
    return pieces @ (1 << np.arange(pieces.shape[2])) + (np.arange(tables) << 32)


def cosine_at_least(threshold: float):
    """Says which pairs of packed vectors have at least this cosine."""
    def similar(packed: np.ndarray) -> np.ndarray:
        x = np.stack([np.frombuffer(p, np.float64) for p in packed])
        size = np.sqrt((x * x).sum(axis=1))
        return x @ x.T >= threshold * (size[:, None] * size)
    return similar


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           label: str = "label", threshold: float = 0.98, bits: int = 16, rotations: int = 4,
                           sample: int = 5000) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    Rows of one label are linked if the cosine of their vectors is at least ``threshold``.  The codes are
    learned from at most ``sample`` vectors; every vector is indexed.  ``bits`` is the length of a piece of
    code: about the binary logarithm of the rows per label keeps tables sparse.  Rows whose label is null
    and vectors that are null, empty, all zero or hold null or non-finite numbers are linked to nothing.
    ``key`` has to be unique and not null.
    """
    numbers = F.transform(vector, lambda x: x.cast("double"))
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), numbers.alias("v"))
    usable = F.expr("label is not null and exists(v, x -> x <> 0) and "
                    "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    classes = (rows.where(usable).groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
               .checkpoint())
    codes = learn_codes([r.v for r in classes.orderBy(F.xxhash64("id"), "id").limit(sample).select("v").collect()],
                        rotations)

    @pandas_udf("array<long>")
    def keys(v: pd.Series) -> pd.Series:
        out = [None] * len(v)
        sizes = v.map(len).to_numpy()
        for size in set(sizes.tolist()):
            at = np.flatnonzero(sizes == size)
            centre, turned = codes.get(size) or learn_codes([[1.0] * size], rotations)[size]
            for i, k in zip(at, table_keys(np.stack(v.iloc[at]), centre, turned, bits)):
                out[i] = k.tolist()
        return pd.Series(out, dtype=object)

    @pandas_udf("binary")
    def packed(v: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(x, np.float64).tobytes() for x in v], dtype=object)

    buckets = classes.select("id", "label", F.size("v").alias("size"), F.explode(keys("v")).alias("piece"))
    met = shared_groups(buckets.select("id", "size", F.xxhash64("label", "size", "piece").alias("bucket")))
    found = links_in_groups(classes.join(met, "id").select("id", "copies", "met", packed("v").alias("payload")),
                            cosine_at_least(threshold))
    groups = grouped(classes, found)
    first = (rows.where(usable).join(classes.select("label", "v", F.col("id").alias("first")), ["label", "v"])
             .select("id", "first"))
    return (rows.select("id").join(first, "id", "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
