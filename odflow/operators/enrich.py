"""Typing, validation and enrichment of raw trip rows (the silver layer)."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions import parsing as P

# Typed raw columns: (name, parser) in output order.
_PARSERS = {
    "service_date": P.compact_date,
    "hhmm": P.integer,
    "trip_count": P.integer,
    "total_minutes": P.decimal,
    "total_meters": P.decimal,
}

TYPED_COLUMNS = ("source_file", "service_date", "hhmm", "hour", "agg_basis", "origin_id", "origin_name",
                 "dest_id", "dest_name", "trip_count", "total_minutes", "total_meters")

ENRICHED_COLUMNS = ("service_date", "hhmm", "hour", "agg_basis", "origin_id", "origin_name", "origin_lat",
                    "origin_lon", "dest_id", "dest_name", "dest_lat", "dest_lon", "trip_count", "total_minutes",
                    "total_meters", "weekday", "day_part", "distance_km", "speed_kmh")

RAW_COLUMNS = ("source_file", "service_date", "hhmm", "agg_basis", "origin_id", "origin_name", "dest_id",
               "dest_name", "trip_count", "total_minutes", "total_meters")


def type_trips(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Every raw row with typed date, slot, count, minutes and metres; none dropped.

    Lenient by default: text that does not parse is NULL. With ``strict`` the
    job fails on the first non-empty value that does not parse.
    """
    typed = {}
    for name, parse in _PARSERS.items():
        c = parse(name)
        typed[name] = P.strict_check(name, c, name) if strict else c
    cols = []
    for name in TYPED_COLUMNS:
        if name == "hour":
            cols.append(P.hour_of(typed["hhmm"]).alias("hour"))
        elif name in typed:
            cols.append(typed[name].alias(name))
        elif name in raw.columns:
            cols.append(F.col(name))
    return raw.select(*cols)


def is_valid(trip_count: str = "trip_count", total_meters: str = "total_meters"):
    """The validity rule: a positive count and a distance of at least 0 (NaN passes)."""
    return (F.col(trip_count) > 0) & (F.col(total_meters) >= 0)


def valid_trips(typed: DataFrame) -> DataFrame:
    """Typed rows that pass the validity rule; a NULL count or distance drops the row."""
    return typed.filter(is_valid())


def invalid_reason(typed_count, typed_meters):
    """Why a row fails the validity rule, or NULL when it passes."""
    return (F.when(typed_count.isNull() | (typed_count <= 0), F.lit("trip_count"))
            .when(typed_meters.isNull() | (typed_meters < 0), F.lit("total_meters")))


def invalid_trips(raw: DataFrame) -> DataFrame:
    """Raw rows that the validity rule drops, unchanged, with the reason."""
    reason = invalid_reason(P.integer("trip_count"), P.decimal("total_meters"))
    return (raw.select(*[F.col(c) for c in RAW_COLUMNS], reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def station_coordinates(master: DataFrame) -> DataFrame:
    """Station ids with numeric coordinates; text that is not a number is NULL."""
    return master.select("station_id", P.decimal("lat").alias("lat"), P.decimal("lon").alias("lon"))


def attach_endpoints(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Adds origin and destination coordinates from one station dimension.

    Ids are matched exactly; an unknown id keeps its row with NULL coordinates
    and an id listed k times gives k rows. Spark broadcasts the dimension while
    it is below its size threshold, and shuffles beyond it.
    """
    dim = stations.select("station_id", "lat", "lon")
    origin = dim.select(F.col("station_id").alias("_origin_key"), F.col("lat").alias("origin_lat"),
                        F.col("lon").alias("origin_lon"))
    dest = dim.select(F.col("station_id").alias("_dest_key"), F.col("lat").alias("dest_lat"),
                      F.col("lon").alias("dest_lon"))
    return (trips.join(origin, trips["origin_id"] == origin["_origin_key"], "left").drop("_origin_key")
            .join(dest, F.col("dest_id") == dest["_dest_key"], "left").drop("_dest_key"))


def enrich_trips(raw: DataFrame, master: DataFrame, strict: bool = False, agg_basis: str | None = None) -> DataFrame:
    """The enriched trip table: typed, valid rows with coordinates, weekday, day part,
    distance and speed.

    ``agg_basis`` keeps only rows of one aggregation basis (compared exactly),
    for data where two bases describe the same trips twice; by default every
    row is kept.
    """
    if agg_basis is not None:
        raw = raw.filter(F.col("agg_basis") == F.lit(agg_basis))
    if strict:
        # One condition, so that no row is dropped before its values are checked.
        unread = [(F.trim(c) != "") & parse(c).isNull() for c, parse in _PARSERS.items()]
        passes = F.coalesce((P.integer("trip_count") > 0) & (P.decimal("total_meters") >= 0), F.lit(False))
        failed = F.raise_error(F.concat(F.lit("unreadable value in "), F.to_json(F.struct(*_PARSERS)))).cast("boolean")
        raw = raw.filter(F.when(F.coalesce(reduce(or_, unread), F.lit(False)), failed).otherwise(passes))
    trips = valid_trips(type_trips(raw))
    joined = attach_endpoints(trips, station_coordinates(master))
    return joined.select(
        "service_date", "hhmm", "hour", "agg_basis", "origin_id", "origin_name", "origin_lat", "origin_lon",
        "dest_id", "dest_name", "dest_lat", "dest_lon", "trip_count", "total_minutes", "total_meters",
        P.weekday_of("service_date").alias("weekday"),
        P.day_part("hour").alias("day_part"),
        P.distance_km("total_meters").alias("distance_km"),
        P.speed_kmh("total_meters", "total_minutes").alias("speed_kmh"),
    )
