"""The departure-demand model: encodings, split, boosted trees and metrics.

Everything runs on DataFrames and ``pyspark.ml``; only the fitted model and a
few summary numbers reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.operators.ranking import rank_all
from odflow.session import checkpoint_dir

# Day-part codes used as a model feature.
DAY_PART_CODES = (("morning_rush", 0), ("evening_rush", 1), ("night", 2), ("other", 3))

ROW_KEY = ("station_id", "station_name", "lat", "lon", "service_date", "hour")
ALL_STATION_FEATURES = ("station_code", "weekday", "hour", "day_part_code")
ONE_STATION_FEATURES = ("weekday", "hour", "day_part_code")
TARGET = "outflow"
# Stand-in for a missing feature value, below every real one.
MISSING = -1


@dataclass(frozen=True)
class BoostingParams:
    """Boosted regression tree settings.

    ``learning_rate`` is the shrinkage applied to each tree's fit of the
    residuals. Spark's squared-error boosting fits each tree to the gradient
    2 × residual, so the Spark step size is half the learning rate.
    """

    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    seed: int = 42
    max_bins: int = 256

    @property
    def step_size(self) -> float:
        return self.learning_rate / 2.0


@dataclass
class FittedRun:
    """A fitted model and its test metrics."""

    name: str
    model: PipelineModel
    params: BoostingParams
    train_rows: int
    test_rows: int
    mae: float | None
    rmse: float | None
    threshold: float | None = None
    station_id: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def row_count(self) -> int:
        return self.train_rows + self.test_rows


def day_part_code(col: str = "day_part"):
    expr = None
    for name, code in DAY_PART_CODES:
        cond = F.col(col) == F.lit(name)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def station_codes(features: DataFrame) -> DataFrame:
    """Zero-based code of each distinct non-NULL station id in code-point order."""
    ids = features.select("station_id").filter(F.col("station_id").isNotNull()).distinct()
    ranked = rank_all(ids, ("station_id",), position="_pos")
    return ranked.select("station_id", (F.col("_pos") - 1).cast("int").alias("station_code"))


def model_rows(features: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Feature rows with a station id, with station and day-part codes."""
    rows = features.filter(F.col("station_id").isNotNull())
    codes = station_codes(rows) if codes is None else codes
    return rows.join(codes, "station_id").select(
        "station_id", "station_name", "lat", "lon", "service_date", "weekday", "hour", "station_code",
        day_part_code().alias("day_part_code"), F.col("outflow").cast("bigint").alias("outflow"))


def test_flag(seed: int = 42, test_share: float = 0.2, keys=ROW_KEY):
    """True for test rows: a seeded hash of the row key, so the split depends on
    nothing but the key values."""
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(buckets))
    return h < F.lit(int(round(test_share * buckets)))


def split(rows: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """``rows`` with ``is_test``."""
    return rows.withColumn("is_test", test_flag(seed, test_share))


def training_rows(features: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Feature rows with a station id, as the pipeline reads them, with the split."""
    rows = features.filter(F.col("station_id").isNotNull()).select(
        *ROW_KEY, "weekday", "day_part", F.col(TARGET).cast("bigint").alias(TARGET))
    return split(rows, seed, test_share)


def _feature_stages(features: tuple[str, ...], station: str | None):
    prep = ["*"]
    if station:
        prep.append(f"{station} + 0 AS station_code")
    prep.append(
        "CASE day_part " + " ".join(f"WHEN '{n}' THEN {c}" for n, c in DAY_PART_CODES) + " END AS day_part_code")
    fill = ", ".join(f"coalesce(CAST({f} AS DOUBLE), {MISSING}.0) AS _f_{f}" for f in features)
    stages = [SQLTransformer(statement=f"SELECT {', '.join(prep)} FROM __THIS__"),
              SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__"),
              VectorAssembler(inputCols=[f"_f_{f}" for f in features], outputCol="features")]
    return stages


GROUPS_PER_TASK = 10_000   # the trees make many short passes over few rows
TASKS_PER_CORE = 2         # every task of every pass reports to the driver, so their number follows the cores, not the rows


def _fit_partitions(groups: DataFrame) -> int:
    """In how many parts the trees read their training rows."""
    most = TASKS_PER_CORE * groups.sparkSession.sparkContext.defaultParallelism
    return min(max(1, -(-groups.count() // GROUPS_PER_TASK)), most)


def _station_ranges(indexed: DataFrame, max_bins: int) -> Bucketizer:
    """Numbers ranges of station indexes with about as many rows each.

    A tree tells no more than ``max_bins`` values of a feature apart. Stations of one range are alike to it, so the
    rows to fit on stay few, however many stations there are.
    """
    ends = indexed.approxQuantile("station_index", [i / max_bins for i in range(1, max_bins)], 0.1 / max_bins)
    return Bucketizer(splits=[-float("inf"), *sorted(set(ends)), float("inf")], inputCol="station_index", outputCol="station_range")


def fit_demand(rows: DataFrame, params: BoostingParams = BoostingParams(),
               features: tuple[str, ...] = ALL_STATION_FEATURES) -> PipelineModel:
    """Fits encoder and boosted trees.

    ``rows`` carries station_id, weekday, hour, day_part, outflow and is_test.
    The station encoder is fitted on all rows, the trees on training rows
    only; the returned pipeline scores raw feature rows (station id, weekday,
    hour, day part) and keeps its encoding with it.
    """
    checkpoint_dir(rows.sparkSession)
    training = rows.filter(~F.col("is_test"))
    stages, alike, station = [], ["weekday", "hour", "day_part"], None
    if "station_code" in features:
        # The codes depend on the distinct ids only; counting them over all rows would bring every task's ids to one.
        indexer = StringIndexer(inputCol="station_id", outputCol="station_index", stringOrderType="alphabetAsc",
                                handleInvalid="keep").fit(rows.select("station_id").distinct())
        stages, alike, station = [indexer], ["station_id", *alike], "station_index"
        training = indexer.transform(training)
        if len(indexer.labels) > params.max_bins:
            ranges = _station_ranges(training, params.max_bins)
            stages, alike[0], station = [indexer, ranges], "station_range", "station_range"
            training = ranges.transform(training)
    # Days of one station (or range of stations), weekday and hour look alike to the trees. Squared error needs only their
    # mean and number, so the rounds run over one weighted row for each, however long the history is. Every ten
    # rounds the running predictions are checkpointed, so a lost executor never replays them all.
    code = [F.first(station).alias(station)] if station and station not in alike else []
    groups = training.groupBy(*alike).agg(
        F.avg(F.col(TARGET).cast("double")).alias("label"), F.count(F.lit(1)).cast("double").alias("weight"), *code)
    groups = groups.checkpoint()
    prep = _feature_stages(features, station)
    train = PipelineModel(prep).transform(groups).select("features", "label", "weight").repartition(_fit_partitions(groups)).cache()
    gbt = GBTRegressor(featuresCol="features", labelCol="label", weightCol="weight", predictionCol="prediction",
                       maxIter=params.n_estimators, maxDepth=params.max_depth, stepSize=params.step_size,
                       seed=params.seed, maxBins=params.max_bins, checkpointInterval=10,
                       cacheNodeIds=False)
    model = gbt.fit(train)
    train.unpersist()
    return PipelineModel(stages + prep + [model])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's ``prediction``.

    The trees see a station (or range of stations), weekday, hour and day part only. Each combination that occurs is
    scored once and looked up for all its rows, so the trees' work does not grow with the history.
    """
    encoders = [s for s in model.stages if isinstance(s, (StringIndexerModel, Bucketizer))]
    alike = [*[s.getOutputCol() for s in encoders[-1:]], "weekday", "hour", "day_part"]
    coded = PipelineModel(encoders).transform(rows)
    trees = PipelineModel([s for s in model.stages if s not in encoders])
    scores = trees.transform(coded.select(*alike).distinct()).select(*[F.col(c).alias(f"_like_{c}") for c in alike], "prediction")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_like_{c}")) for c in alike])
    return coded.join(F.broadcast(scores), same, "left").select(*rows.columns, "prediction")


def error_metrics(scored: DataFrame, actual: str = TARGET, predicted: str = "prediction") -> tuple:
    """Mean absolute error and root mean squared error, in one pass."""
    e = F.col(actual).cast("double") - F.col(predicted)
    r = scored.agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse")).first()
    return r["mae"], r["rmse"]


def mean_predictor_mae(split_rows: DataFrame, actual: str = TARGET) -> float | None:
    """MAE on the test rows of predicting the training rows' mean."""
    m = split_rows.filter(~F.col("is_test")).agg(F.avg(actual)).first()[0]
    if m is None:
        return None
    return split_rows.filter(F.col("is_test")).agg(F.avg(F.abs(F.col(actual) - F.lit(m)))).first()[0]


def to_count(prediction: str = "prediction"):
    """A prediction as a departure count: clipped at 0, rounded half to even.
    A missing prediction stays NULL."""
    p = F.col(prediction)
    return F.when(p.isNotNull(), F.bround(F.greatest(p, F.lit(0.0)), 0).cast("bigint"))


def run_fit(name: str, split_rows: DataFrame, params: BoostingParams = BoostingParams(),
            features: tuple[str, ...] = ALL_STATION_FEATURES, **extra) -> FittedRun:
    """Fits on the training rows and evaluates on the test rows."""
    model = fit_demand(split_rows, params, features)
    counts = split_rows.groupBy("is_test").count().collect()
    by = {r["is_test"]: r["count"] for r in counts}
    test = predict(model, split_rows.filter(F.col("is_test")))
    mae, rmse = error_metrics(test)
    return FittedRun(name=name, model=model, params=params, train_rows=by.get(False, 0),
                     test_rows=by.get(True, 0), mae=mae, rmse=rmse, **extra)
