"""The demand model: acceptance against the mean predictor, on the sf0.01 tables."""

import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from odflow.operators import demand
from odflow.plans import forecast
from odflow.sources.tables import Lakehouse


@pytest.fixture(scope="module")
def runs(spark):
    src = data_dir("sf0.01")
    return src, forecast.all_stations_run(spark, src)


def test_split_is_stable_and_near_share(spark, runs):
    src, _ = runs
    feats = forecast.features(spark, src)
    a = demand.training_rows(feats).select(*demand.ROW_KEY, "is_test")
    b = demand.training_rows(feats.repartition(7)).select(*demand.ROW_KEY, "is_test")
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    share = a.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.02


def test_all_station_model_beats_mean(spark, runs):
    src, run = runs
    rows = demand.training_rows(forecast.features(spark, src))
    assert run.mae < demand.mean_predictor_mae(rows)
    assert run.rmse >= run.mae
    assert run.train_rows + run.test_rows == rows.count()


def test_forecast_never_negative_and_covers_rows(spark, runs):
    src, run = runs
    feats = forecast.features(spark, src)
    fc = forecast.forecast_rows(run.model, feats)
    assert fc.count() == feats.filter(F.col("station_id").isNotNull()).count()
    assert fc.filter(F.col("predicted_outflow") < 0).count() == 0


def test_rows_that_look_alike_are_scored_once(spark, runs):
    src, run = runs
    rows = demand.training_rows(forecast.features(spark, src))
    odd = rows.limit(3).withColumn("station_id", F.lit("no such station")).withColumn("hour", F.lit(None).cast("long"))
    rows = rows.union(odd)
    columns = [*demand.ROW_KEY, "outflow", "prediction"]
    each = run.model.transform(rows).select(columns).collect()
    assert sorted(map(str, demand.predict(run.model, rows).select(columns).collect())) == sorted(map(str, each))
    plan = forecast.forecast_rows(run.model, rows.drop("is_test"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_encoder_matches_station_codes(spark, runs):
    src, run = runs
    feats = forecast.features(spark, src)
    codes = {r.station_id: r.station_code for r in demand.station_codes(feats).collect()}
    labels = run.model.stages[0].labels
    assert {s: i for i, s in enumerate(labels)} == codes


def test_roundtrip_predicts_the_same(spark, runs, lake):
    src, _ = runs
    rows = forecast.model_roundtrip(spark, src, lake=lake)
    assert rows.filter(F.col("prediction_saved") != F.col("prediction_loaded")).count() == 0
    assert rows.count() == forecast.model_feature_rows(spark, src).count()


def test_outlier_removed_model_beats_mean(spark, runs):
    src, _ = runs
    run = forecast.outlier_removed_run(spark, src)
    feats = forecast.features(spark, src)
    from odflow.operators import outliers
    kept = demand.training_rows(outliers.drop_outlier_stations(feats, threshold=run.threshold))
    assert run.mae < demand.mean_predictor_mae(kept)
    assert run.train_rows + run.test_rows == run.extra["rows_kept"]


def test_single_station_model_near_mean(spark, runs):
    src, _ = runs
    run = forecast.single_station_run(spark, src)
    feats = forecast.features(spark, src)
    rows = demand.training_rows(feats.filter(F.col("station_id") == run.station_id))
    assert run.mae <= 1.1 * demand.mean_predictor_mae(rows)


def test_run_log_keeps_every_run_once(spark, lake, runs):
    src, run = runs
    first = forecast.model_run_log(spark, src, lake=lake).collect()
    assert sorted(r.run_name for r in first) == ["all_stations", "outlier_removed", "single_station"]
    other = Lakehouse(spark, tempfile.mkdtemp(prefix="odflow-runs-"))
    for where in (other, lake, other):
        assert sorted(forecast.model_run_log(spark, src, lake=where).collect()) == sorted(first)
        assert where.read(*forecast.RUNS_TABLE).count() == 3
    again = replace(run, extra={})
    assert forecast.record_runs(spark, [again], lake).count() == 1
    assert lake.read(*forecast.RUNS_TABLE).count() == 4


def test_holdout_predictions_beat_mean(spark, runs):
    src, run = runs
    rows = demand.training_rows(forecast.features(spark, src))
    scored = forecast.holdout_predictions(spark, src)
    assert scored.count() == run.test_rows
    mae = scored.agg(F.avg(F.abs(F.col("outflow") - F.col("prediction")))).first()[0]
    assert mae == pytest.approx(run.mae) and mae < demand.mean_predictor_mae(rows)


def test_both_models_are_scored_on_the_same_rows(spark, runs):
    src, run = runs
    removed = forecast.outlier_removed_run(spark, src)
    got = {r.run_name: r for r in forecast.outlier_removal_benefit(spark, src).collect()}
    assert {r.test_rows for r in got.values()} == {removed.test_rows}
    assert got["outlier_removed"].mae == pytest.approx(removed.mae) and got["outlier_removed"].rmse == pytest.approx(removed.rmse)
    kept = {r.station_id for r in forecast.outlier_station_filter(spark, src).select("station_id").distinct().collect()}
    errors = [abs(r.outflow - r.prediction) for r in forecast.holdout_predictions(spark, src).collect() if r.station_id in kept]
    assert len(errors) == removed.test_rows and got["all_stations"].mae == pytest.approx(sum(errors) / len(errors))


def test_tasks_of_a_fit_follow_the_cores(spark, monkeypatch):
    most = 2 * spark.sparkContext.defaultParallelism
    assert demand._fit_partitions(spark.range(0)) == demand._fit_partitions(spark.range(10_000)) == 1
    assert demand._fit_partitions(spark.range(10_001)) == 2
    monkeypatch.setattr(demand, "GROUPS_PER_TASK", 1)
    assert demand._fit_partitions(spark.range(100 * most)) == most


def test_rows_to_fit_on_stay_few_with_many_stations(spark, monkeypatch):
    n = F.col("id") % 200
    rows = spark.range(4000).select(F.format_string("ST-%03d", n).alias("station_id"), F.lit(1).alias("weekday"), F.lit(8).alias("hour"),
                                    F.lit("morning_rush").alias("day_part"), F.when(n < 100, 0).otherwise(10).alias("outflow"),
                                    (F.col("id") < 400).alias("is_test"))
    sizes = []
    monkeypatch.setattr(demand, "_fit_partitions", lambda groups: sizes.append(groups.count()) or 1)
    model = demand.fit_demand(rows, demand.BoostingParams(n_estimators=2, max_bins=16))
    assert len(sizes) == 1 and 2 <= sizes[0] <= 16
    assert demand.error_metrics(model.transform(rows.filter("is_test")))[0] < 0.5
