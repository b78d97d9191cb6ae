"""Forecast jobs: the feature table, the demand model, its runs and error analysis."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.operators import demand, flow, outliers, ranking, shortage
from odflow.plans import gold, inputs
from odflow.session import checkpoint_dir, small_parts
from odflow.sources.tables import Lakehouse, input_version

FORECAST_TABLE = ("gold", "demand_forecast")
MORNING_TABLE = ("gold", "morning_shortage_forecast")
RUNS_TABLE = ("gold", "model_runs")
MODELS_LAYER = "models"

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("recorded_at", T.TimestampType()),
    T.StructField("run_name", T.StringType()), T.StructField("n_estimators", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()), T.StructField("learning_rate", T.DoubleType()),
    T.StructField("row_count", T.LongType()), T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()), T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("station_id", T.StringType()),
])
RUN_LOG_COLUMNS = ("run_name", "n_estimators", "max_depth", "learning_rate", "row_count", "mae", "rmse", "threshold")

# Fitted runs of this process, by session, input folder, run and settings, so
# that the queries reading one model fit it once.
_RUNS: dict = {}
_FEATURES: dict = {}


def _key(spark: SparkSession, source: str) -> tuple:
    """Changes with the session and with the input files, so that new rows are never missed."""
    return (spark.sparkContext.applicationId, source, input_version(spark, source, (inputs.RAW_TRIPS, inputs.STATION_MASTER)))


def features(spark: SparkSession, source: str, features_df: DataFrame | None = None) -> DataFrame:
    """The model feature table of a folder, checkpointed so that fitting and
    evaluating read it without recomputing the aggregation."""
    if features_df is not None:
        return features_df
    key = _key(spark, source)
    if key not in _FEATURES:
        checkpoint_dir(spark)
        with small_parts(spark):
            _FEATURES[key] = flow.demand_features(flow.net_flow(inputs.enriched(spark, source))).checkpoint(eager=True)
    return _FEATURES[key]


def _cached(spark, source, name, params, build):
    key = (*_key(spark, source), name, params)
    if key not in _RUNS:
        _RUNS[key] = build()
    return _RUNS[key]


def all_stations_run(spark, source, params=demand.BoostingParams(), features_df=None) -> demand.FittedRun:
    def build():
        rows = demand.training_rows(features(spark, source, features_df))
        return demand.run_fit("all_stations", rows, params)
    if features_df is not None:
        return build()
    return _cached(spark, source, "all_stations", params, build)


def outlier_removed_run(spark, source, params=demand.BoostingParams(), factor=outliers.OUTLIER_FACTOR,
                        features_df=None) -> demand.FittedRun:
    def build():
        feats = features(spark, source, features_df)
        summary = outliers.outlier_summary(feats, factor).first()
        kept = outliers.drop_outlier_stations(feats, factor, summary["threshold"])
        run = demand.run_fit("outlier_removed", demand.training_rows(kept), params,
                             threshold=summary["threshold"])
        run.extra.update(stations_removed=summary["stations_removed"], rows_kept=summary["rows_kept"])
        return run
    if features_df is not None:
        return build()
    return _cached(spark, source, ("outlier_removed", factor), params, build)


def busiest_by_rows(feats: DataFrame) -> str | None:
    """The station id with the most feature rows, ties to the smallest id."""
    row = (feats.filter(F.col("station_id").isNotNull()).groupBy("station_id").count()
           .orderBy(F.col("count").desc(), F.col("station_id").asc()).first())
    return None if row is None else row["station_id"]


def single_station_run(spark, source, params=demand.BoostingParams(), features_df=None) -> demand.FittedRun:
    def build():
        feats = features(spark, source, features_df)
        s = busiest_by_rows(feats)
        rows = demand.training_rows(feats.filter(F.col("station_id") == F.lit(s)))
        return demand.run_fit("single_station", rows, params, demand.ONE_STATION_FEATURES, station_id=s)
    if features_df is not None:
        return build()
    return _cached(spark, source, "single_station", params, build)


def save_model(run: demand.FittedRun, example: DataFrame, lake: Lakehouse) -> str:
    """Saves the pipeline (encoding included) with a five-row input example."""
    path = lake.path(MODELS_LAYER, run.name)
    run.model.write().overwrite().save(f"{path}/model")
    example.limit(5).write.mode("overwrite").parquet(f"{path}/input_example")
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/model")


def record_runs(spark: SparkSession, runs: list[demand.FittedRun], lake: Lakehouse) -> DataFrame:
    """Appends the runs to the runs table, keeping earlier runs; returns their rows. A fit is logged once per table."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    ids = [r.extra.setdefault("run_id", uuid.uuid4().hex) for r in runs]
    known = {r["run_id"] for r in lake.read(*RUNS_TABLE).filter(F.col("run_id").isin(ids)).select("run_id").collect()} \
        if lake.exists(*RUNS_TABLE) else set()
    rows = [(i, now, r.name, r.params.n_estimators, r.params.max_depth, float(r.params.learning_rate),
             int(r.row_count), int(r.train_rows), int(r.test_rows), r.mae, r.rmse, r.threshold, r.station_id)
            for i, r in zip(ids, runs) if i not in known]
    table = lake.write(spark.createDataFrame(rows, RUN_SCHEMA), *RUNS_TABLE, mode="append") if rows else lake.read(*RUNS_TABLE)
    return table.filter(F.col("run_id").isin(ids))


def station_codes(spark: SparkSession, source: str) -> DataFrame:
    """Zero-based station codes in text order."""
    return demand.station_codes(features(spark, source))


def model_feature_rows(spark: SparkSession, source: str) -> DataFrame:
    """Station code, weekday, hour and day-part code with departures as target."""
    return demand.model_rows(features(spark, source))


def train_test_split(spark: SparkSession, source: str) -> DataFrame:
    """The reproducible 80/20 split of the model rows."""
    return demand.training_rows(features(spark, source)).select(*demand.ROW_KEY, "is_test")


def _metrics_row(spark, cols, *rows) -> DataFrame:
    return spark.createDataFrame(list(rows), cols)


def demand_model_fit(spark: SparkSession, source: str, lake: Lakehouse | None = None) -> DataFrame:
    """Fits the all-station model, saves and records it, and reports its test error."""
    lake = lake or Lakehouse(spark)
    run = all_stations_run(spark, source)
    save_model(run, demand.training_rows(features(spark, source)).filter(~F.col("is_test")), lake)
    record_runs(spark, [run], lake)
    return _metrics_row(spark, "run_name string, train_rows bigint, test_rows bigint, mae double, rmse double",
                        (run.name, run.train_rows, run.test_rows, run.mae, run.rmse))


def holdout_predictions(spark: SparkSession, source: str) -> DataFrame:
    """The test rows scored by the all-station model, actual beside predicted."""
    run = all_stations_run(spark, source)
    test = demand.training_rows(features(spark, source)).filter(F.col("is_test"))
    return demand.predict(run.model, test).select(*demand.ROW_KEY, "outflow", "prediction")


def single_station_model(spark: SparkSession, source: str, lake: Lakehouse | None = None) -> DataFrame:
    """Fits and tests the model on the station with the most rows alone."""
    run = single_station_run(spark, source)
    return _metrics_row(spark, "run_name string, station_id string, train_rows bigint, test_rows bigint, "
                               "mae double, rmse double",
                        (run.name, run.station_id, run.train_rows, run.test_rows, run.mae, run.rmse))


def outlier_removed_retrain(spark: SparkSession, source: str, lake: Lakehouse | None = None) -> DataFrame:
    """Drops outlier stations, refits the encoding and the model, and evaluates it."""
    lake = lake or Lakehouse(spark)
    run = outlier_removed_run(spark, source)
    feats = features(spark, source)
    kept = outliers.drop_outlier_stations(feats, threshold=run.threshold)
    save_model(run, demand.training_rows(kept).filter(~F.col("is_test")), lake)
    record_runs(spark, [run], lake)
    return _metrics_row(
        spark, "run_name string, threshold double, stations_removed bigint, rows_kept bigint, "
               "train_rows bigint, test_rows bigint, mae double, rmse double",
        (run.name, run.threshold, run.extra["stations_removed"], run.extra["rows_kept"], run.train_rows,
         run.test_rows, run.mae, run.rmse))


def outlier_removal_benefit(spark: SparkSession, source: str) -> DataFrame:
    """The errors of the models fitted with and without outlier stations, on the same rows: the test rows of the
    stations that stay. The split depends on nothing but a row's key, so neither model was fitted on any of them."""
    runs = [all_stations_run(spark, source), outlier_removed_run(spark, source)]
    kept = outliers.drop_outlier_stations(features(spark, source), threshold=runs[1].threshold)
    test = demand.training_rows(kept).filter(F.col("is_test"))
    return _metrics_row(spark, "run_name string, test_rows bigint, mae double, rmse double", *[
        (run.name, runs[1].test_rows, *demand.error_metrics(demand.predict(run.model, test))) for run in runs])


def model_run_log(spark: SparkSession, source: str, lake: Lakehouse | None = None) -> DataFrame:
    """Records the all-station, outlier-removed and single-station runs."""
    lake = lake or Lakehouse(spark)
    runs = [all_stations_run(spark, source), outlier_removed_run(spark, source), single_station_run(spark, source)]
    return record_runs(spark, runs, lake).select(*RUN_LOG_COLUMNS)


def model_roundtrip(spark: SparkSession, source: str, lake: Lakehouse | None = None) -> DataFrame:
    """Saves the all-station model, loads it from storage and scores every row with both."""
    lake = lake or Lakehouse(spark)
    run = all_stations_run(spark, source)
    rows = demand.training_rows(features(spark, source))
    path = save_model(run, rows.filter(~F.col("is_test")), lake)
    loaded = load_model(path)
    inputs_cols = [*demand.ROW_KEY, "weekday", "day_part", "outflow"]
    saved = run.model.transform(rows).select(*inputs_cols, F.col("prediction").alias("prediction_saved"))
    both = loaded.transform(saved).select(*demand.ROW_KEY, "prediction_saved",
                                          F.col("prediction").alias("prediction_loaded"))
    return both


def forecast_rows(model: PipelineModel, feats: DataFrame) -> DataFrame:
    """Every feature row with a station id, with its predicted departures."""
    rows = demand.training_rows(feats)
    return demand.predict(model, rows).select("station_id", "service_date", "weekday", "hour", "day_part", "outflow",
                                        demand.to_count("prediction").alias("predicted_outflow"))


def demand_forecast(spark: SparkSession, source: str, lake: Lakehouse | None = None) -> DataFrame:
    """Trains the model on the training rows, scores every feature row and writes
    the forecast table; records the run and saves the model."""
    lake = lake or Lakehouse(spark)
    run = all_stations_run(spark, source)
    feats = features(spark, source)
    save_model(run, demand.training_rows(feats).filter(~F.col("is_test")), lake)
    record_runs(spark, [run], lake)
    return lake.write(forecast_rows(run.model, feats), *FORECAST_TABLE)


def _forecast(spark: SparkSession, source: str) -> DataFrame:
    run = all_stations_run(spark, source)
    return forecast_rows(run.model, features(spark, source))


def worst_errors(forecast: DataFrame, day_part: str = flow.MORNING_RUSH, k: int = 10) -> DataFrame:
    """The ``k`` forecast rows of a day part with the largest absolute error."""
    rows = forecast.filter(F.col("day_part") == day_part).select(
        "station_id", "service_date", "weekday", "hour", "day_part", F.col("outflow").alias("actual_outflow"),
        "predicted_outflow", F.abs(F.col("outflow") - F.col("predicted_outflow")).alias("abs_error"))
    top = ranking.top_k(rows, ("abs_error", "station_id", "service_date", "hour"), k, descending=("abs_error",))
    return top.drop("position")


def top_forecast_errors(spark: SparkSession, source: str) -> DataFrame:
    """The ten morning-peak forecast rows with the largest absolute error."""
    return worst_errors(_forecast(spark, source))


def station_errors(forecast: DataFrame) -> DataFrame:
    """Rows, mean outflow and mean absolute error per station."""
    return forecast.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg("outflow").alias("mean_outflow"),
        F.avg(F.abs(F.col("outflow") - F.col("predicted_outflow"))).alias("mean_abs_error"))


def station_forecast_error(spark: SparkSession, source: str) -> DataFrame:
    """Mean absolute forecast error per station."""
    return station_errors(_forecast(spark, source))


def mean_outflow(spark: SparkSession, source: str) -> DataFrame:
    """Mean departures per station-hour with a departure."""
    return outliers.mean_outflow(features(spark, source))


def station_mean_outflow(spark: SparkSession, source: str) -> DataFrame:
    """Mean departures per station-hour for each station."""
    return outliers.station_means(features(spark, source))


def outlier_station_filter(spark: SparkSession, source: str) -> DataFrame:
    """Feature rows of the stations that are not outliers."""
    return outliers.drop_outlier_stations(features(spark, source))


def outlier_summary(spark: SparkSession, source: str) -> DataFrame:
    """Threshold, stations removed and rows kept by the outlier rule."""
    return outliers.outlier_summary(features(spark, source))


def station_vs_overall_mean(spark: SparkSession, source: str) -> DataFrame:
    """The busiest station's mean departures beside the overall mean."""
    feats = features(spark, source)
    return outliers.compare_to_overall(feats, outliers.busiest_station(feats))


def station_detail(spark: SparkSession, source: str) -> DataFrame:
    """Names and coordinates of the station with the highest mean departures."""
    feats = features(spark, source)
    return outliers.station_detail(feats, outliers.busiest_station(feats))


def approx_outflow_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate outflow percentiles per day part."""
    return outliers.outflow_quantiles(features(spark, source))


def morning_shortage_forecast(spark: SparkSession, source: str, check: _dt.date = _dt.date(2026, 6, 1), plan: _dt.date = _dt.date(2026, 7, 1),
                              lake: Lakehouse | None = None) -> DataFrame:
    """Forecasts next month's morning shortages per station and day, and last month's as a check, and writes them."""
    lake = lake or Lakehouse(spark)
    checkpoint_dir(spark)
    history = gold.balanced_rush_hour_rebalancing(spark, source).checkpoint()
    return lake.write(shortage.shortage_forecast(history, check, plan), *MORNING_TABLE)
