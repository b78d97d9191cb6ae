"""Gold jobs: net flow, peak-period balance and the restocking priority list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odflow.operators import flow, ranking
from odflow.plans import inputs
from odflow.sources.tables import Lakehouse
from odflow.sources.workbook import sheet_stations

NET_FLOW_TABLE = ("gold", "station_net_flow")
RUSH_TABLE = ("gold", "rush_hour_rebalancing")
FEATURES_TABLE = ("gold", "ml_features")

FEATURE_ORDER = ("station_id", "service_date", "hour")
SHORTAGE_ORDER = ("rush_net_flow", "station_id", "service_date", "station_name", "lat", "lon")
WORST_SLOT_ORDER = ("net_flow", "station_id", "service_date", "hour", "station_name", "lat", "lon")


def _net_flow(spark: SparkSession, source: str) -> DataFrame:
    return flow.net_flow(inputs.enriched(spark, source))


def _morning_flow(spark: SparkSession, source: str) -> DataFrame:
    """Net flow of the morning peak. Departures and arrivals meet within an hour, so
    the trips of other day parts are left out before anything is summed."""
    trips = inputs.enriched(spark, source)
    return flow.net_flow(trips.filter(trips["day_part"] == flow.MORNING_RUSH))


def station_outflow(spark: SparkSession, source: str) -> DataFrame:
    """Departures per station, date and hour."""
    return flow.station_outflow(inputs.enriched(spark, source))


def station_inflow(spark: SparkSession, source: str) -> DataFrame:
    """Arrivals per station, date and hour."""
    return flow.station_inflow(inputs.enriched(spark, source))


def station_net_flow(spark: SparkSession, source: str, lake: Lakehouse | None = None) -> DataFrame:
    """Builds and writes the net-flow table, replacing its contents."""
    lake = lake or Lakehouse(spark)
    return lake.write(_net_flow(spark, source), *NET_FLOW_TABLE)


def balanced_net_flow(spark: SparkSession, source: str) -> DataFrame:
    """Net flow counting arrival-only hours too, so flows balance."""
    return flow.balanced_net_flow(inputs.valid_typed(spark, source))


def hourly_net_flow_profile(spark: SparkSession, source: str) -> DataFrame:
    """Net flow per departing station and hour of day over all dates."""
    return flow.hourly_profile(inputs.enriched(spark, source))


def rush_hour_totals(spark: SparkSession, source: str) -> DataFrame:
    """Morning-peak totals per station over the whole period."""
    return flow.rush_totals(flow.hourly_profile(inputs.enriched(spark, source)))


def rush_hour_rebalancing(spark: SparkSession, source: str, lake: Lakehouse | None = None) -> DataFrame:
    """Builds and writes the morning-peak rebalancing table, replacing its contents."""
    lake = lake or Lakehouse(spark)
    return lake.write(flow.rush_balance(_morning_flow(spark, source)), *RUSH_TABLE)


def balanced_rush_hour_rebalancing(spark: SparkSession, source: str) -> DataFrame:
    """Morning-peak balance per station and date from the balanced net flow."""
    return flow.balanced_rush_balance(flow.balanced_net_flow(inputs.valid_typed(spark, source)))


def day_part_balance(spark: SparkSession, source: str) -> DataFrame:
    """Flows per station, date and day part."""
    return flow.day_part_balance(_net_flow(spark, source))


def shortage_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Every morning-peak station-day with its place, worst shortage first."""
    return ranking.rank_all(flow.rush_balance(_morning_flow(spark, source)), SHORTAGE_ORDER)


def priority(rush: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` station-days with the worst morning shortage."""
    return ranking.top_k(rush, SHORTAGE_ORDER, k)


def rebalancing_priority(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The ten station-days to restock first."""
    return priority(flow.rush_balance(_morning_flow(spark, source)), k)


def worst_net_flow_slots(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """The five station-hours with the lowest net flow."""
    return ranking.top_k(_net_flow(spark, source), WORST_SLOT_ORDER, k)


def demand_features(spark: SparkSession, source: str, lake: Lakehouse | None = None) -> DataFrame:
    """Builds and writes the model feature table, replacing its contents."""
    lake = lake or Lakehouse(spark)
    return lake.write(flow.demand_features(_net_flow(spark, source)), *FEATURES_TABLE, sort_within=FEATURE_ORDER)


def station_capacity_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Morning-peak station-days whose shortage exceeds the station's docks."""
    rush = flow.balanced_rush_balance(flow.balanced_net_flow(inputs.valid_typed(spark, source)))
    return flow.capacity_alerts(rush, sheet_stations(inputs.station_sheet(spark, source)))


def weekly_flow_trend(spark: SparkSession, source: str) -> DataFrame:
    """Week-over-week change of each station's net flow per hour of day."""
    return flow.weekly_trend(flow.balanced_net_flow(inputs.valid_typed(spark, source)))


def od_pair_flows(spark: SparkSession, source: str) -> DataFrame:
    """Trips per origin-destination pair and day part."""
    return flow.od_pair_flows(inputs.valid_typed(spark, source))
