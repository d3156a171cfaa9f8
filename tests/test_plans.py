"""Physical plan shape of the main jobs."""

from dwellscope.operators.dwell import dwell_report
from dwellscope.operators.quality import ping_quality_report
from dwellscope.plans import reports
from dwellscope.plans.folder import TableFolder
from dwellscope.sources.tables import read_pings

from helpers import pings_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dwell_report_is_one_shuffle_without_python(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    df = dwell_report(read_pings(spark, f"{folder}/pings.parquet"), TableFolder(spark, folder).areas(), [2, 3, 5, 8])
    plan = _plan(df)
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan


def test_time_range_reaches_the_scan(spark, data_dir):
    df = reports.time_range(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(WINDOW_START" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = reports.overall_span(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "POSITION" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_coarse_scan_is_spread_over_cores(spark, data_dir):
    df = TableFolder(spark, f"{data_dir}/sf0.001").pings()
    assert df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_areas_of_a_reading_are_found_in_compiled_code(spark, data_dir):
    """Positions are decoded once, and the generator holds neither the edge tests nor a lambda, which Spark interprets."""
    plan = _plan(reports.geofence_join(spark, f"{data_dir}/sf0.001"))
    assert "explode(_hits" in plan and "explode(filter" not in plan
    assert plan.count("AS _hits") == 1 and plan.count("inline(array(struct(x") == 1


def test_readings_are_dealt_out_before_repeats_are_counted(spark):
    """No task gathers the distinct readings of its part of the files, and repeats are counted with NULLs equal."""
    pings = pings_df(spark, [("a", 0, 1, 2), ("a", 0, 1, 2), ("a", 0, 1, 2), (None, None, None), (None, None, None), ("b", 0, 1, 2)])
    df = ping_quality_report(pings, pings.limit(0))
    counting = [line for line in _plan(df).split("\n") if "keys=[CLIMAC" in line or "REPARTITION_BY_NUM" in line]
    assert "REPARTITION_BY_NUM" in counting[-1]
    assert {(r.source, r.n) for r in df.where("issue = 'repeat'").collect()} == {("pings", 3), ("ping_docs", 0)}
