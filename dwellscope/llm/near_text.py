"""Near-duplicate texts: an n-gram Jaccard join with a MinHash LSH forest.

A text becomes its set of five-word shingles.  Texts with equal sets form a class, and only one of each
class is compared.  The forest holds several tries of MinHash values; two texts are candidates if they
share a long enough prefix in any trie.  Its length is the same for all texts: the longest with which texts at
the similarity threshold meet with the target recall, by calculation.  The nodes of a trie at one depth are what grouping
by the prefix gives, so no trie has to be stored.  Candidates are verified on their whole shingle sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from .links import grouped, links_in_groups, shared_groups

FACTORS = np.random.default_rng(5).integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pd.Series, words: int = 5):
    """The sorted hashes of each text's word shingles; a shorter text is one shingle, an empty one none."""
    for k in range(0, len(texts), 200):
        split = [(t or "").lower().split() for t in texts.iloc[k:k + 200]]
        codes = {w: xxhash.xxh3_64_intdigest(w) for w in set().union(*split)}
        for found in split:
            h = np.fromiter(map(codes.__getitem__, found), np.uint64, len(found))
            n = min(words, len(h))
            rows = len(h) - n + 1 if n else 0
            total = np.zeros(rows, np.uint64)
            for i in range(n):
                total += h[i:i + rows] * FACTORS[i]
            yield np.unique(total ^ (total >> np.uint64(31)))


def prefix_depth(trees: int, threshold: float, recall: float, deepest: int = 16) -> int:
    """The longest prefix with which a pair at ``threshold`` meets in some tree with chance ``recall``."""
    depth = deepest
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def prefixes(shingles: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """One number per tree for the first ``depth`` MinHash values of a set."""
    rng = np.random.default_rng(17)
    a, b = (rng.integers(1 << 32, size=(trees * depth, 1), dtype=np.uint64).astype(np.uint32) for _ in "ab")
    least = np.full(trees * depth, 0xFFFFFFFF, np.uint32)
    short = (shingles * FACTORS[9] >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 4096):
        least = np.minimum(least, (short[k:k + 4096] * (a | np.uint32(1)) + b).min(axis=1))
    total = np.arange(trees, dtype=np.uint64) * FACTORS[8]
    for i, column in enumerate(least.reshape(trees, depth).T.astype(np.uint64)):
        total = (total ^ column) * FACTORS[10 + i]
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def jaccard_at_least(threshold: float):
    """Says which pairs of packed shingle sets have at least this Jaccard similarity."""
    def similar(packed: np.ndarray) -> np.ndarray:
        sets = [np.frombuffer(p, np.uint64) for p in packed]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Only shingles of several texts matter; they are counted a block of columns at a time.
        place = np.cumsum(count > 1) - 1
        shared = count[column] > 1
        owner, column = owner[shared], place[column[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        width = max(4_000_000 // len(sets), 256)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [start, start + width])
            block = np.zeros((len(sets), width), np.float32)
            block[owner[a:b], column[a:b] - start] = 1
            both += block @ block.T
        return both >= threshold * (sizes[:, None] + sizes - both) - 1e-6
    return similar


def near_duplicate_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                         threshold: float = 0.8, trees: int = 20, recall: float = 0.995) -> DataFrame:
    """(key, class_id, n_links, kept) for every document.

    Two documents are linked if the Jaccard similarity of their word shingles is at least ``threshold``.
    ``class_id`` is the smallest key that links lead to, the document's own included; the document
    with that key is ``kept``.  Case and white space do not matter.  Texts without words (null, empty,
    blank) are equal to each other and to no other text.  ``key`` has to be unique and not null.
    """
    depth = prefix_depth(trees, threshold, recall)

    @pandas_udf("struct<a: long, b: long, size: long, buckets: array<long>>")
    def measured(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for s in shingle_sets(texts, words):
            digest = np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64)
            rows.append((digest[0], digest[1], len(s), prefixes(s, trees, depth) if len(s) else []))
        return pd.DataFrame(rows, columns=["a", "b", "size", "buckets"])

    @pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([s.tobytes() for s in shingle_sets(texts, words)], dtype=object)

    signed = docs.select(F.col(key).alias("id"), measured(text).alias("m")).select("id", "m.*").checkpoint()
    classes = signed.groupBy("a", "b").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                           F.first("size").alias("size"), F.first("buckets").alias("buckets"))
    classes = classes.checkpoint()
    met = shared_groups(classes.select("id", "size", F.explode("buckets").alias("bucket")))
    rows = (docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(met, "id")
            .join(classes.select("id", "copies"), "id").select("id", "copies", "met", packed("text").alias("payload")))
    groups = grouped(classes, links_in_groups(rows, jaccard_at_least(threshold)))
    return (signed.select("id", "a", "b").join(classes.select("a", "b", F.col("id").alias("first")), ["a", "b"])
            .join(groups.withColumnRenamed("id", "first"), "first")
            .select(F.col("id").alias(key), F.col("component").alias("class_id"), "n_links",
                    (F.col("id") == F.col("component")).alias("kept")))
