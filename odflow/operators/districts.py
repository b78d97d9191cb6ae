"""Station balances by district."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.operators.transfers import EARTH_RADIUS_M


def metres_apart(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in whole metres between two places in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))).cast("bigint")


def with_nearest_district(stations: DataFrame) -> DataFrame:
    """``stations`` where those with a position but no district take the district of the nearest that has both,
    at equal distance of the smallest station id.

    Stations with a district come from the workbook, some thousands at most, and are read like a constant.
    """
    placed = stations.where("lat IS NOT NULL AND lon IS NOT NULL AND district IS NOT NULL").agg(
        F.collect_list(F.struct("lat", "lon", "station_id", "district")))
    nearest = F.array_min(F.transform("placed", lambda s: F.struct(
        metres_apart(F.col("lat"), F.col("lon"), s["lat"], s["lon"]).alias("metres"), s["station_id"].alias("station_id"), s["district"].alias("district"))))
    has_place = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    district = F.when(F.col("district").isNull() & has_place, nearest["district"]).otherwise(F.col("district"))
    return stations.withColumn("placed", placed.scalar()).withColumn("district", district).drop("placed")


def district_balance(balance: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per district, with its number of stations and of those that run short.

    ``balance`` holds one row per station and date, ``stations`` one per station id. Stations without a district or
    position, and flows without a station id, count under district NULL, so net flow still adds up to 0.
    """
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("rush_outflow", "rush_inflow", "rush_net_flow")]
    per_station = balance.groupBy(F.trim("station_id").alias("station_id")).agg(*sums)
    named = F.col("station_id") != ""
    return per_station.join(with_nearest_district(stations).select("station_id", "district"), "station_id", "left").groupBy("district").agg(
        F.count_if(named).alias("stations"), F.count_if(named & (F.col("rush_net_flow") < 0)).alias("short_stations"), *sums)
