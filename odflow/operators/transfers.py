"""Moving bikes between stations: from those with spare bikes to those that run short."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.operators.stations import coordinate_pair

EARTH_RADIUS_M = 6_371_000
TRANSFER_SCHEMA = "service_date date, from_station_id string, to_station_id string, bikes bigint, metres bigint"


def metres_between(lat, lon, lats, lons) -> np.ndarray:
    """Great-circle distance in whole metres from one point to many, all in degrees."""
    a, b, c, d = (np.radians(v) for v in (lat, lon, lats, lons))
    h = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return np.floor(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1))) + 0.5).astype(np.int64)


def _plan_day(day: pd.DataFrame) -> pd.DataFrame:
    """One day's transfers: the largest shortage first, each served from the nearest stations with bikes left."""
    day = day.sort_values("station_id")
    spare = day[day["balance"] > 0]
    short = day[day["balance"] < 0].sort_values("balance", kind="stable")
    left = spare["balance"].to_numpy(copy=True)
    givers = spare["station_id"].to_numpy()
    moves = []
    for row in short.itertuples():
        metres = metres_between(row.lat, row.lon, spare["lat"].to_numpy(), spare["lon"].to_numpy())
        open_ = np.flatnonzero(left > 0)
        nearest = open_[np.argsort(metres[open_], kind="stable")]
        before = np.cumsum(left[nearest]) - left[nearest]
        taken = np.clip(-row.balance - before, 0, left[nearest])
        left[nearest] -= taken
        moves += [(row.service_date, givers[i], row.station_id, n, metres[i]) for i, n in zip(nearest, taken) if n > 0]
    return pd.DataFrame(moves, columns=["service_date", "from_station_id", "to_station_id", "bikes", "metres"])


def plan_transfers(balance: DataFrame, master: DataFrame) -> DataFrame:
    """How many bikes to carry between which stations on each date.

    ``balance`` holds ``station_id``, ``service_date`` and ``rush_net_flow``: negative where bikes are
    missing, positive where they are spare. Stations without a usable position take no part. Each date is
    planned on its own, so a task holds one row per station at a time.
    """
    places = master.select("station_id", coordinate_pair("lat", "lon").alias("at")).groupBy("station_id").agg(F.min("at").alias("at"))
    placed = (balance.where("service_date IS NOT NULL AND rush_net_flow <> 0")
              .groupBy("service_date", "station_id").agg(F.sum("rush_net_flow").cast("bigint").alias("balance"))
              .join(places.where("at IS NOT NULL"), "station_id")
              .select("service_date", "station_id", "balance", "at.lat", "at.lon"))
    return placed.groupBy("service_date").applyInPandas(_plan_day, TRANSFER_SCHEMA)
