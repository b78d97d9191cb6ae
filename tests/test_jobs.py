"""Jobs without SQL checks, against brute-force versions and their own laws."""

import os

import pandas as pd

from conftest import data_dir
from odflow.plans import forecast


def test_outflow_quantiles_rank_error(spark):
    src = data_dir("sf0.01")
    feats = forecast.features(spark, src).select("day_part", "outflow").toPandas()
    got = forecast.approx_outflow_quantiles(spark, src).collect()
    assert sorted(r.day_part for r in got) == sorted(feats.day_part.unique())
    for r in got:
        values = feats[feats.day_part == r.day_part].outflow
        n = len(values)
        assert r.row_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(values)
            assert (values < v).sum() < (q + 0.01) * n and (values <= v).sum() >= (q - 0.01) * n


def test_forecast_error_reports_match_pandas(spark, lake):
    src = data_dir("sf0.01")
    fc = forecast.demand_forecast(spark, src, lake=lake).toPandas()
    fc["abs_error"] = (fc.outflow - fc.predicted_outflow).abs()
    top = fc[fc.day_part == "morning_rush"].sort_values(
        ["abs_error", "station_id", "service_date", "hour"], ascending=[False, True, True, True],
        na_position="first").head(10)
    got = forecast.worst_errors(lake.read(*forecast.FORECAST_TABLE)).toPandas()
    assert list(got.abs_error) == list(top.abs_error)
    assert list(got.station_id) == list(top.station_id) and list(got.hour) == list(top.hour)
    per = fc.groupby("station_id").agg(row_count=("outflow", "size"), mean_outflow=("outflow", "mean"),
                                       mean_abs_error=("abs_error", "mean"))
    rep = forecast.station_errors(lake.read(*forecast.FORECAST_TABLE)).toPandas().set_index("station_id")
    pd.testing.assert_frame_equal(rep.sort_index()[per.columns], per.sort_index(), check_dtype=False)
