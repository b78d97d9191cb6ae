"""Jobs follow their inputs: changed folders, tables stored as folders, late headers and odd values."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from odflow.operators import enrich, flow
from odflow.plans import forecast
from odflow.sources.tables import RAW_TRIP_SCHEMA, Lakehouse
from odflow.streaming import station_flow


def _copy_as_folders(spark, names):
    target = tempfile.mkdtemp(prefix="odflow-folders-")
    for name in names:
        table = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        table.repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


def test_forecast_queries_see_new_rows(spark):
    folder = _copy_as_folders(spark, ["od_trips_raw", "station_master"])
    before = forecast.mean_outflow(spark, folder).first()
    more = spark.read.parquet(f"{folder}/od_trips_raw.parquet").withColumn("trip_count", F.lit("50")).limit(400)
    more.write.mode("append").parquet(f"{folder}/od_trips_raw.parquet")
    assert forecast.mean_outflow(spark, folder).first() != before


def test_replayed_flow_batch_changes_nothing(spark):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="odflow-replay-"), named=False)
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "od_trips_raw.parquet"))
    append = station_flow._append(lake)
    first, every = station_flow.flow_updates(raw.limit(100)), station_flow.flow_updates(raw)
    append(first, 0)
    append(every, 1)
    once = sorted(map(str, station_flow.live_flow(lake).collect()))
    append(every, 1)
    assert sorted(map(str, station_flow.live_flow(lake).collect())) == once


def test_strict_typing_checks_rows_before_dropping_them(spark):
    row = {f: "1" for f in RAW_TRIP_SCHEMA.fieldNames()} | {"service_date": "x", "trip_count": "0"}
    raw = spark.createDataFrame([tuple(row.values())], RAW_TRIP_SCHEMA)
    master = spark.createDataFrame([("ST-1", "1", "1")], "station_id string, lat string, lon string")
    assert enrich.enrich_trips(raw, master).count() == 0
    with pytest.raises(Exception, match="unreadable value"):
        enrich.enrich_trips(raw, master, strict=True).collect()


def test_tables_are_readable_by_name(spark, lake):
    for root in (lake, Lakehouse(spark, tempfile.mkdtemp(prefix="odflow-second-"))):
        rows = spark.range(3 if root is lake else 5)
        root.write(rows, "gold", "named_example")
        assert spark.table("gold.named_example").count() == rows.count()


def test_hour_that_falls_to_nothing_has_a_row(spark):
    flows = spark.createDataFrame([("ST-1", "2026-06-01", 8, -5), ("ST-2", "2026-06-08", 8, 1)],
                                  "station_id string, service_date string, hour int, net_flow int").withColumn(
        "service_date", F.to_date("service_date"))
    got = {(r.station_id, str(r.week_start)): (r.net_flow, r.prev_net_flow, r.change) for r in flow.weekly_trend(flows).collect()}
    assert got == {("ST-1", "2026-06-01"): (-5, None, None), ("ST-1", "2026-06-08"): (0, -5, 5), ("ST-2", "2026-06-08"): (1, 0, 1)}
