"""Stations as the master list, the workbook and the trips know them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.functions import parsing as P

SOURCES = ("master", "workbook", "trips")


def coordinate_pair(lat: str, lon: str) -> Column:
    """Latitude and longitude as one value; NULL unless both are finite numbers and not both 0."""
    a, b = P.decimal(lat), P.decimal(lon)
    finite = (F.abs(a) < float("inf")) & (F.abs(b) < float("inf"))   # NaN sorts above infinity
    return F.when(finite & ((a != 0) | (b != 0)), F.struct(a.alias("lat"), b.alias("lon")))


def _filled(c: str) -> Column:
    return F.when(F.trim(c) != "", F.col(c))


def station_dimension(master: DataFrame, workbook: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per station id found in any source.

    Each column takes the first source that has a value: names from master, workbook, then trips; the
    position from master, then workbook; district and docks from the workbook. Of several values in one
    source the smallest counts. Ids are compared without surrounding spaces; blank ids are left out.
    """
    end = lambda leg: F.struct(F.col(f"{leg}_id").alias("station_id"), F.col(f"{leg}_name").alias("station_name"))
    legs = trips.select(F.explode(F.array(end("origin"), end("dest"))).alias("end")).select("end.*").distinct()
    at = coordinate_pair("lat", "lon").alias("at")
    name = _filled("station_name").alias("name")
    rows = (master.select("station_id", F.lit(0).alias("source"), name, at)
            .unionByName(workbook.select("station_id", F.lit(1).alias("source"), name, at, _filled("district").alias("district"),
                                         P.integer("dock_count").alias("dock_count")), allowMissingColumns=True)
            .unionByName(legs.select("station_id", F.lit(2).alias("source"), name), allowMissingColumns=True))
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("source", c)))[c]
    found = F.array_compact(F.array(*[F.when(F.max(F.col("source") == i), F.lit(s)) for i, s in enumerate(SOURCES)]))
    return (rows.withColumn("station_id", F.trim("station_id")).where("station_id <> ''").groupBy("station_id")
            .agg(first("name").alias("station_name"), first("at").alias("at"), F.min("district").alias("district"),
                 F.min("dock_count").alias("dock_count"), found.alias("listed_in"))
            .select("station_id", "station_name", "at.lat", "at.lon", "district", "dock_count", "listed_in"))


def mismatch_causes(master: DataFrame, workbook: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Why a station is listed in only one of master and workbook.

    ``dropped``: the other source refreshed it once, so it was listed there. ``not_refreshed``: the station
    appeared after the other source's last refresh. ``missing``: neither explains it.
    """
    ids = master.select("station_id", F.lit("master").alias("source")).union(workbook.select("station_id", F.lit("workbook")))
    single = (ids.where("station_id IS NOT NULL").groupBy("station_id")
              .agg(F.min("source").alias("listed_in"), F.max("source").alias("last")).where("listed_in = last")
              .select("station_id", "listed_in", F.when(F.col("listed_in") == "master", "workbook").otherwise("master").alias("other")))
    dated = refreshes.select("station_id", "source", P.compact_date("refreshed_on").alias("day"))
    per_station = dated.groupBy("station_id", "source").agg(F.min("day").alias("first_refresh"))
    own = per_station.withColumnRenamed("source", "listed_in")
    elsewhere = per_station.select("station_id", F.col("source").alias("other"), F.lit(True).alias("was_listed"))
    latest = dated.groupBy(F.col("source").alias("other")).agg(F.max("day").alias("other_refresh"))
    cause = (F.when(F.col("was_listed"), "dropped").when(F.col("first_refresh") > F.col("other_refresh"), "not_refreshed")
             .otherwise("missing"))
    return (single.join(own, ["station_id", "listed_in"], "left").join(elsewhere, ["station_id", "other"], "left")
            .join(latest, "other", "left").select("station_id", "listed_in", "first_refresh", "other_refresh", cause.alias("cause")))
