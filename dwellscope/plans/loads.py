"""Loads over a folder of tables that write their own output tables.

Outputs go to fresh folders below the session's checkpoint folder (the
cluster's shared storage) unless the caller names them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir
from ..streaming import ingest
from .folder import TableFolder


def ping_ingest(spark: SparkSession, folder: str, clean_path: str | None = None,
                quarantine_path: str | None = None, load_id: int | None = None) -> DataFrame:
    """Clean readings of both collectors, with rejects quarantined and repeats dropped.

    A load into a named quarantine table needs a ``load_id`` of its own, under which its rejects are kept.
    """
    if load_id is None:
        if quarantine_path:
            raise ValueError("a load into an existing quarantine table needs a load_id")
        load_id = 0  # the only load of a fresh table
    t = TableFolder(spark, folder)
    clean = clean_path or new_work_dir(spark, "clean")
    quarantine = quarantine_path or new_work_dir(spark, "quarantine")
    return ingest.ping_ingest(t.pings(), t.ping_docs(), clean, quarantine, load_id)


def dwell_merge_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The per-device, per-area dwell table after merging every day of readings."""
    from .upsert import dwell_merge_upsert as merge
    t = TableFolder(spark, folder)
    return merge(t.pings(), t.areas(), root or new_work_dir(spark, "dwell-table"))
