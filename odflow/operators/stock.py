"""How many bikes and free docks a station needs at the start of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def opening_stock(trips: DataFrame) -> DataFrame:
    """The opening stock that would have carried each station through each day without restocking.

    Takes valid typed trips. In its slot a trip row takes bikes from its origin and brings as many to its destination.
    ``bikes_needed`` is how far the day's running balance falls below 0, ``docks_needed`` how far it rises above,
    ``lowest_at`` the first slot of the lowest balance, NULL if no bike was needed. Rows without a date or slot and
    sides without a station id are left out. Rows move once, to the day of their station; slots and balances are summed there.
    """
    side = lambda leg, bikes: F.struct(F.trim(f"{leg}_id").alias("station_id"), bikes.cast("bigint").alias("bikes"))
    sides = F.explode(F.array(side("origin", -F.col("trip_count")), side("dest", F.col("trip_count")))).alias("side")
    slots = (trips.where("service_date IS NOT NULL AND hhmm IS NOT NULL").select("service_date", "hhmm", sides)
             .select("side.station_id", "service_date", "hhmm", "side.bikes").where("station_id <> ''")
             .repartition("station_id", "service_date")
             .groupBy("station_id", "service_date", "hhmm").agg(F.sum("bikes").alias("bikes")))
    so_far = Window.partitionBy("station_id", "service_date").orderBy("hhmm")
    days = slots.withColumn("balance", F.sum("bikes").over(so_far)).groupBy("station_id", "service_date").agg(
        F.min(F.struct("balance", "hhmm")).alias("lowest"), F.max("balance").alias("highest"))
    none = F.lit(0).cast("bigint")
    return days.select("station_id", "service_date", F.greatest(-F.col("lowest.balance"), none).alias("bikes_needed"),
                       F.greatest("highest", none).alias("docks_needed"),
                       F.when(F.col("lowest.balance") < 0, F.col("lowest.hhmm")).alias("lowest_at"))
