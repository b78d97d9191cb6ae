"""The whole monthly job: collect, ingest, enrich, aggregate, forecast and expire."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.plans import forecast, gold, ingest, inputs, months, refresh, silver
from odflow.sources.tables import Lakehouse

TABLES = (months.MONTH_TABLE, ingest.RAW_TABLE, ingest.MASTER_TABLE, ingest.INFO_TABLE, silver.ENRICHED_TABLE,
          gold.NET_FLOW_TABLE, gold.RUSH_TABLE, gold.FEATURES_TABLE, forecast.FORECAST_TABLE)


def run_month(spark: SparkSession, source: str, lake: Lakehouse, as_of=months.AS_OF) -> DataFrame:
    """Runs every monthly step in order, each reading what the previous wrote,
    and returns the row count of every table at the end of the run.

    Each step replaces the tables it writes in one step each (the month table only its
    month), so a rerun after a stop gives the same tables. The enriched, net-flow, rebalancing and feature tables
    are computed again only for the months whose raw trips have changed since the last run.
    """
    raw = inputs.raw_trips(spark, source)
    lines = inputs.landed_lines(spark, source)
    listing = inputs.landing_files(spark, source)
    month = months.store_previous_month(raw, lake, as_of)
    od_raw, stations, info = ingest.store_bronze(raw, lines, inputs.station_master(spark, source),
                                                 inputs.station_sheet(spark, source), lake)
    enriched, net, rush, feats = refresh.follow_raw_trips(od_raw, stations, lake)
    run = forecast.all_stations_run(spark, source, features_df=feats)
    forecast.save_model(run, forecast.demand.training_rows(feats).filter("NOT is_test"), lake)
    forecast.record_runs(spark, [run], lake)
    scored = lake.write(forecast.forecast_rows(run.model, feats), *forecast.FORECAST_TABLE)
    _, left = months.expire_months(spark, listing, od_raw, lake, as_of)
    tables = [("od_raw_month", month), ("od_raw", left), ("station_master", stations), ("station_info", info),
              ("od_enriched", enriched), ("station_net_flow", net), ("rush_hour_rebalancing", rush),
              ("ml_features", feats), ("demand_forecast", scored)]
    counts = [(name, df.count()) for name, df in tables]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def monthly_run(spark: SparkSession, source: str, as_of=months.AS_OF, lake: Lakehouse | None = None) -> DataFrame:
    """The monthly job over one input folder, in its own warehouse folder."""
    lake = lake or Lakehouse(spark, f"{Lakehouse(spark).root}/monthly")
    return run_month(spark, source, lake, as_of)


def named_tables(spark: SparkSession, tables=TABLES) -> DataFrame:
    """What SQL finds under each layer and table name: its row count and sorted column names."""
    def described(layer: str, name: str) -> DataFrame:
        table = spark.table(f"{layer}.{name}")
        return table.agg(F.count("*").alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count",
            F.array(*[F.lit(c) for c in sorted(table.columns)]).alias("column_names"))
    return reduce(DataFrame.union, [described(*t) for t in tables])


def layer_catalog(spark: SparkSession, source: str, as_of=months.AS_OF, lake: Lakehouse | None = None) -> DataFrame:
    """Runs the monthly job and lists its tables as SQL finds them, by layer and name."""
    monthly_run(spark, source, as_of, lake)
    return named_tables(spark)
