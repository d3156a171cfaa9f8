"""Restarts and replays: streams resumed from their checkpoint, reruns of loads and merges."""

from pyspark.sql import functions as F

from dwellscope import schemas
from dwellscope.operators.dwell import dwell_report
from dwellscope.plans.folder import TableFolder
from dwellscope.plans.upsert import DwellTable, daily_area_aggregates, dwell_merge_upsert
from dwellscope.plans import reports
from dwellscope.session import new_work_dir
from dwellscope.streaming import ingest, reports as streams
from dwellscope.streaming.sinks import append_batch, read_latest
from helpers import T0, pings_df

ROUTE = [2, 3, 5, 8]


def _rows(df):
    return sorted(df.collect())


def test_stream_resumes_from_checkpoint(spark, data_dir):
    t = TableFolder(spark, f"{data_dir}/sf0.001")
    pings = t.pings()
    feed, out, ckpt = (new_work_dir(spark, k) for k in ("feed", "out", "ckpt"))
    # Rows arrive in two parts, the later part holding the later-stored rows.
    ids = sorted(r._id for r in pings.select("_id").collect())
    mid = ids[len(ids) // 2]
    pings.where(F.col("_id") < mid).write.mode("append").parquet(feed)
    stream = lambda: spark.readStream.schema(schemas.PINGS).option("maxFilesPerTrigger", 1).parquet(feed)
    streams.start_dwell(stream(), t.areas(), ROUTE, out, ckpt).awaitTermination()
    pings.where(F.col("_id") >= mid).write.mode("append").parquet(feed)
    streams.start_dwell(stream(), t.areas(), ROUTE, out, ckpt).awaitTermination()
    assert _rows(streams.read_dwell(spark, t.areas(), ROUTE, out)) == _rows(dwell_report(pings, t.areas(), ROUTE))


def test_replayed_batch_changes_nothing(spark):
    path = new_work_dir(spark, "keyed")
    a = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    b = spark.createDataFrame([("b", 5), ("c", 7)], "k string, v long")
    for batch, df in ((0, a), (1, b), (1, b)):
        append_batch(df, path, batch)
    assert sorted(tuple(r) for r in read_latest(spark, path, ["k"]).collect()) == [("a", 1), ("b", 5), ("c", 7)]


def test_replayed_occupancy_counts_once(spark):
    path = new_work_dir(spark, "occupancy")
    a = spark.createDataFrame([(1, 0, "a", 2), (1, 0, "b", 1)], "area_id long, w_us long, climac string, n long")
    for batch in (0, 1, 1):
        append_batch(a, path, batch)
    assert [(r.devices, r.readings) for r in streams.read_area_occupancy(spark, path).collect()] == [(2, 6)]


def test_ingest_rerun_neither_loses_nor_doubles(spark, data_dir):
    t = TableFolder(spark, f"{data_dir}/odd")
    clean, quarantine = new_work_dir(spark, "clean"), new_work_dir(spark, "quarantine")
    first = _rows(ingest.ping_ingest(t.pings(), t.ping_docs(), clean, quarantine, load_id=1))
    again = _rows(ingest.ping_ingest(t.pings(), t.ping_docs(), clean, quarantine, load_id=1))
    assert first == again and len(first) == len({r._id for r in first})
    rejects = ingest.tagged(t.pings(), t.ping_docs()).where(F.col("reason").isNotNull()).count()
    assert spark.read.parquet(quarantine).count() == rejects > 0
    # Another load keeps the first one's rejects.
    ingest.ping_ingest(t.pings(), t.ping_docs().limit(0), clean, quarantine, load_id=2)
    by_load = {r.load_id: r["count"] for r in spark.read.parquet(quarantine).groupBy("load_id").count().collect()}
    assert by_load[1] == rejects and by_load[2] > 0


def test_day_merge_is_idempotent_and_order_free(spark, data_dir):
    t = TableFolder(spark, f"{data_dir}/sf0.001")
    days = [r.day for r in daily_area_aggregates(t.pings(), t.areas()).select("day").distinct().collect()]
    root = new_work_dir(spark, "dwell-table")
    backwards = dwell_merge_upsert(t.pings(), t.areas(), root, sorted(days, reverse=True))
    want = reports.device_area_dwell(spark, f"{data_dir}/sf0.001").drop("category")
    assert _rows(backwards) == _rows(want)
    table = DwellTable(spark, root)
    daily = daily_area_aggregates(t.pings(), t.areas())
    assert table.merge_day(days[0], daily.where(F.col("day") == F.lit(days[0]))) is False
    assert _rows(table.report()) == _rows(want)


def test_stream_ingest_ignores_arrival_order(spark, data_dir):
    t = TableFolder(spark, f"{data_dir}/odd")
    feeds = {}
    for name, df, schema in (("pings", t.pings(), schemas.PINGS), ("docs", t.ping_docs(), schemas.PING_DOCS)):
        path = new_work_dir(spark, f"feed-{name}")
        ids = sorted(r._id for r in df.select("_id").collect())
        cuts = [ids[len(ids) // 3], ids[2 * len(ids) // 3]]
        # Newest rows first: the later-stored copies of repeats arrive before the earlier ones.
        for part in (df.where(F.col("_id") >= cuts[1]),
                     df.where((F.col("_id") >= cuts[0]) & (F.col("_id") < cuts[1])),
                     df.where(F.col("_id") < cuts[0])):
            part.write.mode("append").parquet(path)
        feeds[name] = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)
    clean, quarantine, ckpt = (new_work_dir(spark, k) for k in ("clean", "quarantine", "ckpt"))
    ingest.start_ingest(feeds["pings"], feeds["docs"], clean, quarantine, ckpt).awaitTermination()
    batch = ingest.ping_ingest(t.pings(), t.ping_docs(), new_work_dir(spark, "clean"),
                               new_work_dir(spark, "quarantine"), load_id=1)
    assert _rows(ingest.read_clean(spark, clean)) == _rows(batch)


def test_writes_that_stopped_before_their_first_file_can_be_rerun(spark):
    """A stop after a table's folder was made and before any file leaves it empty."""
    import os
    import tempfile

    from dwellscope.plans.upsert import DwellTable
    root = tempfile.mkdtemp(prefix="stopped-", dir="/tmp")
    for name in ("keyed", "clean", "merge_log"):
        os.mkdir(f"{root}/{name}")
    append_batch(spark.createDataFrame([(1, 5), (2, 6)], "k long, v long"), f"{root}/keyed", 0)
    assert sorted(tuple(r) for r in read_latest(spark, f"{root}/keyed", ["k"]).collect()) == [(1, 5), (2, 6)]
    assert ingest.read_clean(spark, f"{root}/clean").count() == 0
    assert DwellTable(spark, root).merged_days() == set()


def test_clean_readings_are_sorted_only_after_their_shuffle(spark):
    docs = spark.createDataFrame([("d1", "a", float(T0), ("5", "5"))], schemas.PING_DOCS)
    rows = [("a", 0, 5, 5), ("a", 0, 5, 5), ("a", 0, "5.0", 5), ("a", 30, 5, 5), ("a", 30, "junk")]
    clean = ingest.ping_ingest(pings_df(spark, rows), docs, new_work_dir(spark, "clean"), new_work_dir(spark, "quarantine"), load_id=1)
    assert sorted(r._id for r in clean.collect()) == [f"{i:024x}" for i in (0, 2, 3)] + ["d1"]
    plan = clean._jdf.queryExecution().executedPlan().toString()
    plan = plan[plan.find("Initial Plan"):]
    assert "Exchange" in plan and "Sort" not in plan[plan.index("Exchange"):]
