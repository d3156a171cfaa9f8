"""Erasing devices that were not seen since a cut-off date from all stored tables.

Device addresses are personal data.  The run first fixes the list of devices to erase, then writes what each
table keeps to a work table and only then replaces the table from it.  Each finished step is recorded, so a run
that stopped anywhere is finished by running it again: no kept row is lost, because a table and its work
table are never incomplete at the same time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.devices import PLACEHOLDER_MAC, unified_mac
from ..functions.timefns import to_epoch_seconds
from .storage import RESULTS, Store

STEPS = T.StructType([T.StructField("step", T.StringType()), T.StructField("rows_before", T.LongType()),
                      T.StructField("rows_erased", T.LongType()), T.StructField("devices_erased", T.LongType())])


def device_of(rows: DataFrame) -> Column:
    """A row's device in one spelling; null where the address names nobody."""
    device = unified_mac(F.col("climac"))
    return F.when((device != "") & (device != PLACEHOLDER_MAC), device)


def seen_since(rows: DataFrame, cutoff: datetime) -> Column:
    """Whether a row has a time at or after ``cutoff``."""
    if "window_start" in (c.lower() for c in rows.columns):
        start = F.col("WINDOW_START").cast("double")
        return F.coalesce(~F.isnan(start) & (start >= to_epoch_seconds(cutoff)), F.lit(False))
    moment = F.expr(f"TIMESTAMP_NTZ'{cutoff:%Y-%m-%d %H:%M:%S.%f}'")
    times = [F.col(c) >= moment for c in rows.columns if c.endswith(("_first_seen", "_last_seen"))]
    return F.coalesce(F.greatest(F.lit(False), *times), F.lit(False)) if times else F.lit(False)


def erase_inactive(store: Store, cutoff: datetime, tables: tuple[str, ...] = ("pings", "ping_docs", RESULTS)) -> DataFrame:
    """Erases all rows of devices that no table has seen since ``cutoff`` (UTC); returns what was erased per table.

    A device is the same under any spelling of its address.  Rows without an address, or with the collector's
    placeholder, name nobody and stay.  Columns: table_name, rows_before, rows_erased, devices_erased.
    """
    run = f"erase_{cutoff:%Y%m%d%H%M%S}"
    log, listed = f"{run}_steps", f"{run}_devices"
    store.create(log, STEPS)
    done = {r.step: r for r in store.table(log).collect()}

    def finish(step: str, *counts: int) -> None:
        row = (step, *(counts or (0, 0, 0)))
        store.append(log, store.spark.createDataFrame([row], STEPS))
        done[step] = T.Row(*STEPS.names)(*row)

    if "listed" not in done:
        seen = None
        for name in tables:
            rows = store.table(name)
            part = rows.select(device_of(rows).alias("device"), seen_since(rows, cutoff).alias("recent"))
            seen = part if seen is None else seen.union(part)
        gone = seen.where("device is not null").groupBy("device").agg(F.max("recent").alias("recent")).where("not recent")
        store.create(listed, T.StructType([T.StructField("device", T.StringType())]))
        store.overwrite(listed, gone.select("device"))
        finish("listed")
    for name in tables:
        rows, kept, devices = store.table(name), f"{run}_{name}", store.table(listed)
        if f"kept {name}" not in done:
            marked = rows.withColumn("_device", device_of(rows))
            store.create(kept, rows.schema)
            store.overwrite(kept, marked.join(devices, F.col("_device") == F.col("device"), "left_anti").drop("_device"))
            erased = marked.join(devices, F.col("_device") == F.col("device"), "left_semi").groupBy("_device").count()
            count, people = erased.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
            finish(f"kept {name}", rows.count(), count, people)
        if f"replaced {name}" not in done:
            if done[f"kept {name}"].rows_erased:
                store.overwrite(name, store.table(kept))
            finish(f"replaced {name}")
    report = [(name, *done[f"kept {name}"][1:]) for name in tables]
    # The list and the copies are personal data too.  The steps go last, so that a stop here is made good as well.
    for work in (*(f"{run}_{name}" for name in tables), listed, log):
        store.overwrite(work, store.spark.createDataFrame([], store.table(work).schema))
    return store.spark.createDataFrame(
        report, "table_name string, rows_before long, rows_erased long, devices_erased long")
