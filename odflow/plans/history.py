"""Repair of the raw trip history, where overlapping export files load the same lines repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.functions import months as M
from odflow.operators.enrich import is_valid, type_trips
from odflow.operators.ranking import rank_all
from odflow.plans import inputs
from odflow.session import checkpoint_dir
from odflow.sources.tables import RAW_FIELDS, Lakehouse

REPAIRED_TABLE = ("bronze", "od_raw_repaired")


def each_line_once(raw: DataFrame) -> DataFrame:
    """Rows that agree in everything but their file become one, with the smallest file name.

    The few file names are numbered in their order first: the smallest number of each group is found by hashing, the
    smallest text only by sorting all rows.
    """
    checkpoint_dir(raw.sparkSession)
    names = raw.select("source_file").where(F.col("source_file").isNotNull()).distinct()
    files = F.broadcast(rank_all(names, ("source_file",), position="_file").select("source_file", "_file"))
    once = raw.join(files, "source_file", "left").groupBy(*RAW_FIELDS).agg(F.min("_file").alias("_file"))
    return once.join(files, "_file", "left").select("source_file", *RAW_FIELDS)


def _per_month(raw: DataFrame, when: str) -> DataFrame:
    trips = F.sum(F.when(is_valid(), F.col("trip_count")).otherwise(0))
    return type_trips(raw).groupBy(M.month_of("service_date").alias("ym")).agg(
        F.count("*").alias(f"rows_{when}"), trips.alias(f"trips_{when}"))


def trip_history_repair(spark: SparkSession, source: str, lake: Lakehouse | None = None) -> DataFrame:
    """Writes the trip history with every export line once and reports rows and trips per month, before and after."""
    lake = lake or Lakehouse(spark)
    raw = inputs.raw_trips(spark, source)
    before = _per_month(raw, "before")
    after = _per_month(lake.write(each_line_once(raw), *REPAIRED_TABLE), "after").withColumnRenamed("ym", "_ym")
    return before.join(after, F.col("ym").eqNullSafe(F.col("_ym"))).select(
        "ym", "rows_before", "rows_after", "trips_before", "trips_after")
