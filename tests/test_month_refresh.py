"""Updates by month, roll-backs, folder loads and forecasts against full rebuilds and their own laws."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import golden
from conftest import data_dir
from odflow.operators import enrich, flow, shortage
from odflow.plans import gold, refresh, silver


def _rows(df):
    return sorted(map(str, df.collect()))


def test_stopped_update_is_completed(spark, lake, monkeypatch):
    master = golden.master_df(spark)
    old, new = golden.raw_df(spark), golden.raw_df(spark, [("20260402", "0740", "ST-1", "ST-2", "5", "30", "6000")])
    refresh.build_months(old, master, lake, "a")
    monkeypatch.setattr(refresh, "_derive", lambda *_: None)   # as if the run stopped after the first table
    refresh.add_trips(new, master, lake, "b")
    monkeypatch.undo()
    assert refresh.add_trips(new, master, lake, "b") == ["202604"]
    every = enrich.enrich_trips(old.union(new), master)
    assert _rows(lake.read(*silver.ENRICHED_TABLE)) == _rows(every) and _rows(lake.read(*gold.NET_FLOW_TABLE)) == _rows(flow.net_flow(every))


def test_tables_follow_added_removed_and_corrected_trips(spark, lake, monkeypatch):
    trip = lambda day, count, hhmm="0740": (day, hhmm, "ST-1", "ST-2", count, "30", "6000")
    old = [trip("20260105", "1"), trip("20260210", "2"), trip("20260310", "3"), trip("20260410", "4")]
    new = [trip("20260105", "1"), trip("20260210", "5"), trip("20260310", "3"), trip("20260310", "3"), trip("20260501", "6"), trip("bad", "7")]
    master = golden.master_df(spark)
    refresh.follow_raw_trips(golden.raw_df(spark, old), master, lake)
    before = {t: dict(lake.versions(*t).get().folders) for t in refresh.TABLES}
    with monkeypatch.context() as stopped:   # as if the run ended after the first table
        stopped.setattr(flow, "net_flow", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            refresh.follow_raw_trips(golden.raw_df(spark, new), master, lake)
    found = refresh.follow_raw_trips(golden.raw_df(spark, new), master, lake)
    every = enrich.enrich_trips(golden.raw_df(spark, new), master)
    net = flow.net_flow(every)
    for table, got, want in zip(refresh.TABLES, found, (every, net, flow.rush_balance(net), flow.demand_features(net))):
        assert _rows(got) == _rows(want) and got.count() > 0
        now = dict(lake.versions(*table).get().folders)
        assert set(now) == {"202601", "202602", "202603", "202605", None}
        assert {m for m in now if now[m] == before[table].get(m)} == {"202601"}
    numbers = [lake.versions(*t).numbers() for t in refresh.TABLES]
    refresh.follow_raw_trips(golden.raw_df(spark, new[::-1]), master, lake)
    assert numbers == [lake.versions(*t).numbers() for t in refresh.TABLES]
    moved = master.withColumn("lat", F.lit("37.9"))
    assert _rows(refresh.follow_raw_trips(golden.raw_df(spark, new), moved, lake)[0]) == _rows(enrich.enrich_trips(golden.raw_df(spark, new), moved))


def test_rollback_restores_the_load_before(spark):
    found = {(r.table_name, r.version): (r.row_count, r.outflow) for r in refresh.table_rollback(spark, data_dir("sf0.001")).collect()}
    for table in ("station_net_flow", "rush_hour_rebalancing"):
        assert found[table, 1] == found[table, 3] and found[table, 1][1] < found[table, 2][1]


def test_forecast_uses_earlier_days_only(spark):
    history = gold.balanced_rush_hour_rebalancing(spark, data_dir("sf0.01")).persist()
    june, july = dt.date(2026, 6, 1), dt.date(2026, 7, 1)
    found = shortage.shortage_forecast(history, june, july).toPandas()
    past = history.filter(F.col("service_date") < F.lit(june))
    predicted = ["station_id", "service_date", "predicted_outflow", "predicted_inflow"]
    check = found[found.service_date < july].sort_values(predicted[:2])[predicted].reset_index(drop=True)
    assert check.equals(shortage.forecast_mornings(past, june).toPandas().sort_values(predicted[:2])[predicted].reset_index(drop=True))
    assert len(check) == 30 * past.filter("station_id is not null").select("station_id").distinct().count()
    means = past.groupBy("station_id").agg((F.sum("rush_outflow") / 516).alias("mean")).toPandas()
    rows = found[found.service_date < july].merge(means, on="station_id")
    error = lambda c: ((rows.rush_outflow - rows[c]) ** 2).mean() ** 0.5
    assert error("predicted_outflow") < error("mean") and (found[["predicted_outflow", "predicted_inflow"]] >= 0).all(axis=None)
    assert found[found.service_date >= july].rush_outflow.isna().all()
    assert shortage.shortage_forecast(history.limit(0), june, july).count() == 0
