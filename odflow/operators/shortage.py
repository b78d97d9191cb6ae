"""Forecasts of the morning peak for days still to come."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions import parsing as P

TRAINING_MONTHS = 3      # months before the forecast one that the model learns from
RECENT_DAYS = 28
SIDES = ("outflow", "inflow")
LAGS = ("level", "recent", "weekday_level", "weekday_recent", "expected")


def month_start(day: dt.date, back: int = 0) -> dt.date:
    """The first day of the month ``back`` months before that of ``day``."""
    months = day.year * 12 + day.month - 1 - back
    return dt.date(months // 12, months % 12 + 1, 1)


def station_days(history: DataFrame, months: list[dt.date]) -> DataFrame:
    """Every day of the months for every station seen before that month, with what was known on its first day.

    Columns: station_id, service_date, weekday, ``cutoff`` (the month's first day), and for either side the ``LAGS``:
    the station's mean per day, that of the last four weeks, both for the same weekday (the latter over
    eight weeks), and its mean times what the whole network has on that weekday. Days without a row count as 0.
    """
    cutoffs = F.explode(F.array(*[F.lit(m) for m in months])).alias("cutoff")
    known = history.filter(F.col("station_id").isNotNull() & F.col("service_date").isNotNull()).select(
        "*", cutoffs).filter(F.col("service_date") < F.col("cutoff"))
    age = F.datediff("cutoff", "service_date")
    sums = [F.sum(F.when(age <= days, F.col(f"rush_{side}")).otherwise(0)).alias(f"{side}_{days}")
            for side in SIDES for days in (RECENT_DAYS, 2 * RECENT_DAYS)]
    per_weekday = known.groupBy("cutoff", "station_id", P.weekday_of("service_date").alias("weekday")).agg(
        F.max(age).alias("age"), *[F.sum(f"rush_{side}").alias(side) for side in SIDES], *sums)
    stations = per_weekday.groupBy("cutoff", "station_id").agg(
        F.greatest(F.max("age"), F.lit(7)).alias("days"), *[F.sum(side).alias(f"{side}_all") for side in SIDES],
        *[F.sum(f"{side}_{RECENT_DAYS}").alias(f"{side}_last") for side in SIDES])
    network = per_weekday.groupBy("cutoff", "weekday").agg(*[F.sum(side).alias(side) for side in SIDES])
    share = network.select("cutoff", "weekday", *[
        (7 * F.col(side) / F.greatest(F.sum(side).over(Window.partitionBy("cutoff")), F.lit(1))).alias(f"{side}_share") for side in SIDES])
    calendar = stations.withColumn("service_date", F.explode(F.sequence("cutoff", F.last_day("cutoff")))).withColumn(
        "weekday", P.weekday_of("service_date"))
    rows = calendar.join(per_weekday.drop("age"), ["cutoff", "station_id", "weekday"], "left").join(F.broadcast(share), ["cutoff", "weekday"], "left")

    def lags(side: str) -> list[Column]:
        days, of = F.col("days"), lambda c: F.coalesce(F.col(f"{side}{c}"), F.lit(0)).cast("double")
        values = (of("_all") / days, of("_last") / F.least(days, F.lit(RECENT_DAYS)), 7 * of("") / days,
                  7 * of(f"_{2 * RECENT_DAYS}") / F.least(days, F.lit(2 * RECENT_DAYS)), of("_share") * of("_all") / days)
        return [v.alias(f"{side}_{name}") for v, name in zip(values, LAGS)]
    return rows.select("station_id", "service_date", "weekday", "cutoff", *lags("outflow"), *lags("inflow"))


def _predicted(learned: DataFrame, side: str) -> Column:
    """The prediction of one side as an expression over its lags, fitted on days whose outcome is known."""
    names = [f"{side}_{name}" for name in LAGS]
    rows = VectorAssembler(inputCols=names, outputCol="lags").transform(learned).select("lags", F.col(f"rush_{side}").cast("double").alias("label"))
    if rows.isEmpty():
        return F.col(names[0])
    model = LinearRegression(featuresCol="lags", labelCol="label", regParam=0.01).fit(rows)
    value = sum((F.col(n) * float(c) for n, c in zip(names, model.coefficients)), F.lit(float(model.intercept)))
    return F.greatest(value, F.lit(0.0))


def forecast_mornings(history: DataFrame, month: dt.date) -> DataFrame:
    """Predicted morning departures and arrivals of every station and day of a month, from earlier days alone.

    ``history`` has rush_outflow and rush_inflow per station_id and service_date. The model learns on the
    ``TRAINING_MONTHS`` before, each seen from its own first day, how far to trust which mean; it is the
    same situation as the forecast's. Repeated history rows add up; rows without a station or date are
    ignored. Without an earlier month to learn from, each station's mean is the forecast.
    """
    past = history.filter(F.col("service_date") < F.lit(month))
    rows = station_days(past, [month_start(month, back) for back in range(TRAINING_MONTHS + 1)]).persist()
    actual = past.groupBy("station_id", "service_date").agg(*[F.sum(f"rush_{side}").alias(f"rush_{side}") for side in SIDES])
    learned = rows.filter(F.col("cutoff") < F.lit(month)).join(actual, ["station_id", "service_date"], "left").fillna(0).persist()
    predicted = [_predicted(learned, side).alias(f"predicted_{side}") for side in SIDES]
    learned.unpersist()
    return rows.filter(F.col("cutoff") == F.lit(month)).select("station_id", "service_date", "weekday", *predicted)


def shortage_forecast(history: DataFrame, check: dt.date, plan: dt.date) -> DataFrame:
    """Forecasts of a past month beside what happened, as a check, and of the month to plan, with each day's
    stations in order of predicted shortage."""
    actual = history.groupBy("station_id", "service_date").agg(*[F.sum(f"rush_{side}").cast("bigint").alias(f"rush_{side}") for side in SIDES])
    known = F.col("service_date") < F.lit(plan)
    rows = forecast_mornings(history, check).union(forecast_mornings(history, plan)).join(actual, ["station_id", "service_date"], "left")
    net = F.col("predicted_inflow") - F.col("predicted_outflow")
    rows = rows.select("station_id", "service_date", "weekday", *[F.when(known, F.coalesce(f"rush_{side}", F.lit(0))).cast("bigint").alias(
        f"rush_{side}") for side in SIDES], "predicted_outflow", "predicted_inflow", net.alias("predicted_net_flow"))
    place = F.row_number().over(Window.partitionBy("service_date").orderBy("predicted_net_flow", "station_id"))
    return rows.withColumn("priority", place)
