"""Plan shape: filters reach the scan, columns are pruned, hot paths stay in the JVM."""

from __future__ import annotations

from barwise.operators import ingest
from barwise.plans import imported, market
from barwise.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slice_days_pushes_time_filter(spark, sf_dir):
    plan = _plan(market.slice_days(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan


def test_resample_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(market.resample_ticks(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "received_at" not in scan.split("ReadSchema")[1]


def test_prints_are_shuffled_once(spark, sf_dir):
    plan = _plan(market.resample_ticks(spark, sf_dir))
    assert plan.count("Exchange ") == 1


def test_answers_are_parsed_once(spark, sf_dir):
    answers = ingest.clean_advice(read_table(spark, sf_dir, "advice_log"))[0]
    assert answers._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_joint_frame_has_no_python(spark, sf_dir):
    plan = _plan(imported.joint_frame(spark, sf_dir))
    for node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_windows_are_partitioned(spark, sf_dir):
    plan = _plan(market.hourly_drawdown(spark, sf_dir))
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(exchange" in line or "[exchange" in line
