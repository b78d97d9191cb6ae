"""Mean departures per station and the outlier-station rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


OUTLIER_FACTOR = 3.0


def mean_outflow(features: DataFrame) -> DataFrame:
    """Row count and mean outflow over all feature rows, rounded half up to 0.1."""
    return features.agg(F.count(F.lit(1)).alias("row_count"),
                        F.round(F.avg("outflow"), 1).alias("mean_outflow"))


def overall_mean(features: DataFrame) -> float | None:
    """The unrounded mean outflow over all rows (one number to the driver)."""
    return features.agg(F.avg("outflow")).first()[0]


def station_means(features: DataFrame) -> DataFrame:
    """Row count and unrounded mean outflow per station id; NULL ids form one group."""
    return features.groupBy("station_id").agg(F.count(F.lit(1)).alias("row_count"),
                                              F.avg("outflow").alias("mean_outflow"))


def threshold_of(features: DataFrame, factor: float = OUTLIER_FACTOR) -> float | None:
    m = overall_mean(features)
    return None if m is None else factor * m


def kept_stations(features: DataFrame, threshold: float | None) -> DataFrame:
    """Non-NULL station ids whose mean outflow is at most the threshold."""
    means = station_means(features).filter(F.col("station_id").isNotNull())
    if threshold is None:
        return means.select("station_id").limit(0)
    return means.filter(F.col("mean_outflow") <= F.lit(threshold)).select("station_id")


def drop_outlier_stations(features: DataFrame, factor: float = OUTLIER_FACTOR,
                          threshold: float | None = None) -> DataFrame:
    """Feature rows of the stations at or below ``factor`` times the overall mean.

    The threshold is one number; the kept station ids are a dimension-sized set
    joined back with a semi-join. Rows with a NULL station id are dropped.
    """
    t = threshold_of(features, factor) if threshold is None else threshold
    keys = kept_stations(features, t)
    return features.join(keys, "station_id", "left_semi")


def outlier_summary(features: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Overall mean, threshold, stations, stations removed and rows kept."""
    m = overall_mean(features)
    t = None if m is None else factor * m
    means = station_means(features).filter(F.col("station_id").isNotNull()).select(
        "station_id", F.col("mean_outflow").alias("_station_mean"))
    rows = features.select("station_id").join(means, "station_id", "left")
    above = F.col("_station_mean") > F.lit(t)
    return rows.agg(
        F.count_distinct("station_id").alias("stations"),
        F.count_distinct(F.when(above, F.col("station_id"))).alias("stations_removed"),
        F.sum(F.when(F.col("station_id").isNotNull() & ~above, 1).otherwise(0)).cast("bigint").alias("rows_kept"),
    ).select(F.lit(m).cast("double").alias("overall_mean"), F.lit(t).cast("double").alias("threshold"),
             "stations", "stations_removed", "rows_kept")


def busiest_station(features: DataFrame) -> str | None:
    """The non-NULL station id with the highest mean outflow, ties to the smallest id."""
    row = (station_means(features).filter(F.col("station_id").isNotNull())
           .orderBy(F.col("mean_outflow").desc(), F.col("station_id").asc()).select("station_id").first())
    return None if row is None else row[0]


def compare_to_overall(features: DataFrame, station: str | None) -> DataFrame:
    """Two labelled rows: the overall mean outflow and one station's, each to 0.1."""
    overall = features.agg(F.round(F.avg("outflow"), 1).alias("mean_outflow")).select(
        F.lit("overall").alias("label"), "mean_outflow")
    one = (features.filter(F.col("station_id") == F.lit(station))
           .agg(F.round(F.avg("outflow"), 1).alias("mean_outflow"))
           .select(F.lit(station).cast("string").alias("label"), "mean_outflow"))
    return overall.unionByName(one) if station is not None else overall


def station_detail(features: DataFrame, station: str | None) -> DataFrame:
    """Distinct names and coordinates under which one station occurs."""
    return (features.filter(F.col("station_id") == F.lit(station))
            .select("station_id", "station_name", "lat", "lon").distinct())


def outflow_quantiles(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of outflow per day part.

    ``percentile_approx`` keeps a mergeable summary per group, with a rank
    error of at most 1 / ``accuracy`` of the group, and returns values that
    occur in the data.
    """
    q = F.percentile_approx("outflow", [0.5, 0.9, 0.99], accuracy)
    return features.groupBy("day_part").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q")).select(
        "day_part", "row_count", F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99"))
