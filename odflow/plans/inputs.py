"""The input tables of one data folder, and the silver table built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odflow.operators import enrich
from odflow.sources.tables import read_input

RAW_TRIPS = "od_trips_raw"
LANDED_LINES = "landed_lines"
STATION_MASTER = "station_master"
STATION_SHEET = "station_sheet"
LANDING_FILES = "landing_files"
INPUT_TABLES = (RAW_TRIPS, LANDED_LINES, STATION_MASTER, STATION_SHEET, LANDING_FILES)


def raw_trips(spark: SparkSession, source: str) -> DataFrame:
    return read_input(spark, source, RAW_TRIPS)


def landed_lines(spark: SparkSession, source: str) -> DataFrame:
    return read_input(spark, source, LANDED_LINES)


def station_master(spark: SparkSession, source: str) -> DataFrame:
    return read_input(spark, source, STATION_MASTER)


def station_sheet(spark: SparkSession, source: str) -> DataFrame:
    return read_input(spark, source, STATION_SHEET)


def landing_files(spark: SparkSession, source: str) -> DataFrame:
    return read_input(spark, source, LANDING_FILES)


def enriched(spark: SparkSession, source: str, strict: bool = False) -> DataFrame:
    """The enriched trip rows of the folder's raw trips and station master."""
    return enrich.enrich_trips(raw_trips(spark, source), station_master(spark, source), strict=strict)


def valid_typed(spark: SparkSession, source: str) -> DataFrame:
    """Typed raw trips that pass the validity rule, before any station join."""
    return enrich.valid_trips(enrich.type_trips(raw_trips(spark, source)))
