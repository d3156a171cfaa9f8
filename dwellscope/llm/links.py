"""Links between rows that share buckets, and the groups that links form.

Similarity joins put rows into buckets so that similar rows meet.  Here the members of a bucket are
compared in blocks inside tasks.  A task returns one row per member (how many others it is linked to and
the smallest member that its links reach), never the pairs, so a bucket of near copies costs no more
rows than it has members.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.graphs import components


def _cell_links(cell: pd.DataFrame, similar: Callable) -> pd.DataFrame | None:
    """Links inside one cell: of all its rows, or between its two parts."""
    linked = similar(cell.payload.to_numpy())
    np.fill_diagonal(linked, False)
    if cell.i.iat[0] != cell.j.iat[0]:
        part = cell.part.to_numpy()
        linked &= part[:, None] != part
    # A pair that shares several groups counts in the first of them only.
    here, shared = cell.own.iat[0], defaultdict(list)
    for row, groups in enumerate(cell.groups):
        for g in groups:
            if g < here:
                shared[g].append(row)
    for rows in shared.values():
        if len(rows) > 1:
            linked[np.ix_(rows, rows)] = False
    found = np.flatnonzero(linked.any(axis=1))
    if not len(found):
        return None
    linked, ids = linked[np.ix_(found, found)], cell.id.to_numpy()[found]
    head = ids
    while True:
        lower = np.minimum(head, np.where(linked, head, np.iinfo(np.int64).max).min(axis=1))
        if (lower == head).all():
            break
        head = lower
    return pd.DataFrame({"id": ids, "n_links": linked @ cell.copies.to_numpy()[found], "head": head})


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The runs of rows with equal (own, i, j) in sorted batches, each whole."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        key = rows[["own", "i", "j"]].to_numpy()
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        for a, b in zip(np.r_[0, cuts[:-1]], cuts):
            yield rows.iloc[a:b]
        rest = rows.iloc[cuts[-1] if len(cuts) else 0:]
    if rest is not None and len(rest):
        yield rest


def shared_groups(buckets: DataFrame, rows_per_part: int = 1000, size_per_part: int = 4_000_000) -> DataFrame:
    """Per id, the groups in which it meets others: (id, met: array of (own, parts)).

    ``buckets`` has (id, bucket, size), one row per bucket of an id.  Buckets with the same members are
    one group.  A large group is dealt into parts, so that no task holds more than two parts at once.
    """
    seen = buckets.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"), F.sum("size").alias("size"))
    seen = seen.where("n > 1").select(
        "bucket", F.xxhash64("members", "n").alias("own"),
        F.ceil(F.greatest(F.col("n") / rows_per_part, F.col("size") / size_per_part)).cast("int").alias("parts"))
    return (buckets.select("id", "bucket").join(seen, "bucket").groupBy("id")
            .agg(F.collect_set(F.struct("own", "parts")).alias("met")))


def links_in_groups(rows: DataFrame, similar: Callable) -> DataFrame:
    """(id, n_links, head) per row and cell with links; ``rows`` has (id, copies, payload, met).

    ``similar`` takes the payloads of a cell and returns which pairs are linked.  ``copies`` is how many
    documents a row stands for.  ``head`` is the smallest id reachable by links within the cell.
    """
    placed = (rows.withColumn("groups", F.expr("transform(met, x -> x.own)"))
              .select("id", "copies", "payload", "groups", F.inline("met"))
              .withColumn("part", F.expr("cast(pmod(xxhash64(id, own), parts) as int)"))
              .withColumn("k", F.explode(F.expr("sequence(0, parts - 1)")))
              .select("id", "copies", "payload", "groups", "own", "part", F.least("part", "k").alias("i"),
                      F.greatest("part", "k").alias("j")))
    dealt = placed.repartition("own", "i", "j").sortWithinPartitions("own", "i", "j", "id")

    def compare(batches):
        for cell in _cells(batches):
            if len(cell) > 1 and (out := _cell_links(cell, similar)) is not None:
                yield out

    return dealt.mapInPandas(compare, "id long, n_links long, head long")


def grouped(classes: DataFrame, links: DataFrame) -> DataFrame:
    """(id, n_links, component) for every class (id, copies), given its links (id, n_links, head)."""
    links = links.checkpoint()
    total = links.groupBy("id").agg(F.sum("n_links").alias("found"))
    groups = components(links.select(F.col("id").alias("a"), F.col("head").alias("b")))
    return (classes.select("id", "copies").join(total, "id", "left").join(groups, "id", "left")
            .select("id", (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "id").alias("component")))
