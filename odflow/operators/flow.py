"""Departures, arrivals and net flow per station (the gold layer).

Each OD row is a weighted edge. Departures are its weight summed at the
origin, arrivals at the destination. Both sides come from one scan:
every row is expanded into a departure leg and an arrival leg and the legs
are aggregated once, with map-side partial sums, so a station holding a large
share of the trips costs one partial row per task rather than a hot
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions import parsing as P

DEPARTURE, ARRIVAL = 0, 1

OUTFLOW_KEYS = ("station_id", "station_name", "lat", "lon", "service_date", "weekday", "day_part", "hour")
NET_FLOW_COLUMNS = OUTFLOW_KEYS + ("outflow", "inflow", "net_flow")
RUSH_KEYS = ("station_id", "station_name", "lat", "lon", "service_date", "weekday")
MORNING_RUSH = "morning_rush"


def _legs(trips: DataFrame, by_date: bool = True) -> DataFrame:
    """One departure and one arrival leg per trip row, typed alike."""
    date_fields = ("service_date", "weekday", "day_part") if by_date else ()

    def leg(kind, prefix, with_identity):
        fields = [F.lit(kind).alias("kind"), F.col(f"{prefix}_id").alias("station_id")]
        for name, src in (("station_name", f"{prefix}_name"), ("lat", f"{prefix}_lat"), ("lon", f"{prefix}_lon")):
            fields.append((F.col(src) if with_identity else F.lit(None).cast(trips.schema[src].dataType)).alias(name))
        for name in date_fields:
            if name == "service_date" or with_identity:
                fields.append(F.col(name).alias(name))
            else:
                fields.append(F.lit(None).cast(trips.schema[name].dataType).alias(name))
        fields += [F.col("hour").alias("hour"), F.col("trip_count").alias("trips")]
        return F.struct(*fields)

    legs = F.explode(F.array(leg(DEPARTURE, "origin", True), leg(ARRIVAL, "dest", False))).alias("leg")
    return trips.select(legs).select("leg.*")


def _departures_with_inflow(trips: DataFrame, by_date: bool) -> DataFrame:
    """Departure groups, each with the arrivals of its station, (date) and hour.

    The legs are summed once; a window over (station, date, hour) then hands
    each departure group its station's arrivals, so the trip rows are scanned
    once and the summed rows are shuffled once more. Arrivals only match
    groups whose keys are all non-NULL.
    """
    keys = ["station_id", "station_name", "lat", "lon"]
    if by_date:
        keys += ["service_date", "weekday", "day_part"]
    keys.append("hour")
    match_keys = ["station_id"] + (["service_date"] if by_date else []) + ["hour"]
    legs = _legs(trips, by_date)
    if by_date:   # an hour of one station is small; over all dates, sums before the shuffle spare far more
        legs = legs.repartition(*match_keys)
    sums = legs.groupBy("kind", *keys).agg(F.sum("trips").alias("trips"))
    arrivals = F.sum(F.when(F.col("kind") == ARRIVAL, F.col("trips"))).over(Window.partitionBy(*match_keys))
    matched = F.lit(True)
    for k in match_keys:
        matched = matched & F.col(k).isNotNull()
    with_inflow = sums.select("*", F.when(matched, arrivals).alias("inflow"))
    out = with_inflow.filter(F.col("kind") == DEPARTURE)
    return out.select(*keys, F.col("trips").cast("bigint").alias("outflow"),
                      F.coalesce(F.col("inflow"), F.lit(0)).cast("bigint").alias("inflow"),
                      P.net("inflow", "trips").cast("bigint").alias("net_flow"))


def station_outflow(enriched: DataFrame) -> DataFrame:
    """Departures per origin id, name, coordinates, date, weekday, day part and hour."""
    return (enriched.groupBy(*[F.col(s).alias(d) for s, d in (
        ("origin_id", "station_id"), ("origin_name", "station_name"), ("origin_lat", "lat"),
        ("origin_lon", "lon"), ("service_date", "service_date"), ("weekday", "weekday"),
        ("day_part", "day_part"), ("hour", "hour"))])
            .agg(F.sum("trip_count").alias("outflow")))


def station_inflow(enriched: DataFrame) -> DataFrame:
    """Arrivals per destination id, date and hour, booked in the row's own hour."""
    return (enriched.groupBy(F.col("dest_id").alias("station_id"), "service_date", "hour")
            .agg(F.sum("trip_count").alias("inflow")))


def net_flow(enriched: DataFrame) -> DataFrame:
    """Arrivals minus departures per departing station, date and hour.

    One row per departure group; an hour with arrivals but no departures has no
    row. A station written under two names or coordinate pairs in one hour
    gives two rows, each with the station's full inflow. NULL keys never match
    an arrival.
    """
    return _departures_with_inflow(enriched, by_date=True)


def hourly_profile(enriched: DataFrame) -> DataFrame:
    """Net flow per departing station and hour of day over all dates."""
    return _departures_with_inflow(enriched, by_date=False)


def balanced_net_flow(valid: DataFrame) -> DataFrame:
    """Net flow per station, date and hour over departures and arrivals alike.

    Arrival-only hours get a row with outflow 0, so net flow sums to 0. Takes
    valid typed trips before any station join, so each trip row counts once.
    """
    legs = F.explode(F.array(
        F.struct(F.col("origin_id").alias("station_id"), F.col("trip_count").alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dest_id").alias("station_id"), F.lit(0).alias("o"), F.col("trip_count").alias("i")),
    )).alias("leg")
    sums = (valid.select("service_date", "hour", legs).select("leg.station_id", "service_date", "hour", "leg.o", "leg.i")
            .groupBy("station_id", "service_date", "hour")
            .agg(F.sum("o").cast("bigint").alias("outflow"), F.sum("i").cast("bigint").alias("inflow")))
    return sums.select("station_id", "service_date", P.weekday_of("service_date").alias("weekday"),
                       P.day_part("hour").alias("day_part"), "hour", "outflow", "inflow",
                       (F.col("inflow") - F.col("outflow")).alias("net_flow"))


def _sum3(df: DataFrame, keys, prefix: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("outflow").cast("bigint").alias(f"{prefix}_outflow"),
                                 F.sum("inflow").cast("bigint").alias(f"{prefix}_inflow"),
                                 F.sum("net_flow").cast("bigint").alias(f"{prefix}_net_flow"))


def rush_balance(flow: DataFrame, day_part: str = MORNING_RUSH) -> DataFrame:
    """Peak-period outflow, inflow and net flow per station and date."""
    return _sum3(flow.filter(F.col("day_part") == day_part), RUSH_KEYS, "rush")


def balanced_rush_balance(balanced: DataFrame, day_part: str = MORNING_RUSH) -> DataFrame:
    """Peak-period balance per station and date from the balanced net flow."""
    return _sum3(balanced.filter(F.col("day_part") == day_part), ("station_id", "service_date", "weekday"), "rush")


def rush_totals(profile: DataFrame, lo: int = 7, hi: int = 9) -> DataFrame:
    """Totals over the hours ``lo`` to ``hi`` of the hourly profile, per station."""
    return _sum3(profile.filter(F.col("hour").between(lo, hi)), ("station_id", "station_name", "lat", "lon"), "rush")


def day_part_balance(flow: DataFrame) -> DataFrame:
    """Outflow, inflow and net flow per station, date and day part."""
    return _sum3(flow, RUSH_KEYS + ("day_part",), "part")


def demand_features(flow: DataFrame) -> DataFrame:
    """The model feature table: net flow regrouped on its own grain, so rows stay."""
    keys = ("station_id", "station_name", "lat", "lon", "service_date", "weekday", "hour", "day_part")
    return flow.groupBy(*keys).agg(F.sum("outflow").cast("bigint").alias("outflow"),
                                   F.sum("inflow").cast("bigint").alias("inflow"),
                                   F.sum("net_flow").cast("bigint").alias("net_flow"))


def capacity_alerts(rush: DataFrame, info: DataFrame) -> DataFrame:
    """Morning-peak station-days whose shortage exceeds the station's dock count.

    Such a station empties more than once in the peak, so one restocking run
    cannot cover it. Names and dock counts come from the workbook; stations without a readable dock count are left out.
    """
    docks = (info.select("station_id", "station_name", P.integer("dock_count").alias("dock_count"))
             .filter(F.col("dock_count").isNotNull())
             .groupBy("station_id").agg(F.min("dock_count").alias("dock_count"), F.min("station_name").alias("station_name")))
    joined = rush.join(docks, "station_id")
    shortage = -F.col("rush_net_flow")
    return joined.filter(shortage > F.col("dock_count")).select(
        "station_id", "station_name", "service_date", "weekday", "rush_net_flow", "dock_count",
        (shortage - F.col("dock_count")).cast("bigint").alias("shortage_over_docks"))


def weekly_trend(balanced: DataFrame) -> DataFrame:
    """Net flow per station, week (starting Monday) and hour of day, beside the
    same hour of the calendar week before.

    An hour with flow in only one of two following weeks counts as 0 in the
    other, so an hour that falls to nothing is seen. Where the data hold no week
    before, as for the first, the previous flow and the change are NULL.
    Undated rows and NULL station ids are left out.
    """
    weekly = (balanced.filter(F.col("station_id").isNotNull() & F.col("service_date").isNotNull())
              .groupBy("station_id", F.to_date(F.date_trunc("week", "service_date")).alias("week_start"), "hour")
              .agg(F.sum("net_flow").cast("bigint").alias("net_flow")))
    prev = weekly.select("station_id", F.date_add("week_start", 7).alias("week_start"), "hour",
                         F.col("net_flow").alias("prev_net_flow"))
    weeks = weekly.select("week_start").distinct()
    follows = weeks.join(weeks.select(F.date_add("week_start", 7).alias("week_start"), F.lit(True).alias("follows")), "week_start", "left")
    joined = weekly.join(prev, ["station_id", "week_start", "hour"], "full").join(follows, "week_start")
    before = F.when(F.col("follows"), F.coalesce("prev_net_flow", F.lit(0).cast("bigint")))
    now = F.coalesce("net_flow", F.lit(0).cast("bigint"))
    return joined.select("station_id", "week_start", "hour", now.alias("net_flow"), before.alias("prev_net_flow"),
                         (now - before).alias("change"))


def od_pair_flows(valid: DataFrame) -> DataFrame:
    """Trips and rows per origin-destination pair and day part, the weighted
    edges of the station graph. A hot pair costs one partial row per task."""
    return (valid.groupBy("origin_id", "dest_id", P.day_part("hour").alias("day_part"))
            .agg(F.sum("trip_count").cast("bigint").alias("trips"), F.count(F.lit(1)).alias("rows")))
