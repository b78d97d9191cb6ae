"""Jobs about the stations themselves: one clean dimension, gaps between the lists, restocking, stock and districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odflow.operators import districts, enrich, stations, stock, transfers
from odflow.plans import gold, inputs
from odflow.plans.history import each_line_once
from odflow.sources.tables import Lakehouse, read_input
from odflow.sources.workbook import sheet_stations

DIMENSION_TABLE = ("silver", "station_dimension")
TRANSFER_TABLE = ("gold", "restocking_transfers")
STOCK_TABLE = ("gold", "opening_stock_needs")
STATION_REFRESH = "station_refresh"


def _dimension(spark: SparkSession, source: str) -> DataFrame:
    return stations.station_dimension(inputs.station_master(spark, source), sheet_stations(inputs.station_sheet(spark, source)),
                                      inputs.raw_trips(spark, source))


def station_dimension(spark: SparkSession, source: str, lake: Lakehouse | None = None) -> DataFrame:
    """Builds and writes one clean row per station, so that joins neither multiply trips nor miss stations."""
    lake = lake or Lakehouse(spark)
    return lake.write(_dimension(spark, source), *DIMENSION_TABLE)


def station_mismatch_causes(spark: SparkSession, source: str) -> DataFrame:
    """Why a station is in only one of master and workbook."""
    return stations.mismatch_causes(inputs.station_master(spark, source), sheet_stations(inputs.station_sheet(spark, source)),
                                    read_input(spark, source, STATION_REFRESH))


def restocking_transfers(spark: SparkSession, source: str, lake: Lakehouse | None = None) -> DataFrame:
    """Plans and writes each morning's bike transfers between stations, the worst shortage first."""
    lake = lake or Lakehouse(spark)
    return lake.write(transfers.plan_transfers(gold.balanced_rush_hour_rebalancing(spark, source),
                                               inputs.station_master(spark, source)), *TRANSFER_TABLE)


def opening_stock_needs(spark: SparkSession, source: str, lake: Lakehouse | None = None) -> DataFrame:
    """Writes how many bikes and free docks each station needed in the morning to get through the day without restocking.

    Lines that several export files repeat count once.
    """
    lake = lake or Lakehouse(spark)
    trips = enrich.valid_trips(enrich.type_trips(each_line_once(inputs.raw_trips(spark, source))))
    return lake.write(stock.opening_stock(trips), *STOCK_TABLE)


def district_shortages(spark: SparkSession, source: str) -> DataFrame:
    """The morning balance of each district, so that restocking crews are placed where stations run empty."""
    return districts.district_balance(gold.balanced_rush_hour_rebalancing(spark, source), _dimension(spark, source))
