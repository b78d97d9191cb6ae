"""Physical plans: the station dimension is broadcast, the trips scanned once."""

from conftest import data_dir
from odflow.plans import gold


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_stations_and_scans_once(spark):
    df = gold._net_flow(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert plan.count("od_trips_raw.parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_history_repair_sorts_no_rows(spark):
    from odflow.plans import history, inputs
    plan = _plan(history.each_line_once(inputs.raw_trips(spark, data_dir("sf0.001"))))
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "SortMergeJoin" not in plan
