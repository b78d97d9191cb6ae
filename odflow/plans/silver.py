"""Silver jobs: typing, quarantine of invalid rows and the enriched trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odflow.operators import enrich
from odflow.plans import inputs
from odflow.sources.tables import Lakehouse

ENRICHED_TABLE = ("silver", "od_enriched")
INVALID_TABLE = ("silver", "od_invalid")


def typed_trips(spark: SparkSession, source: str, strict: bool = False) -> DataFrame:
    """Every raw trip row typed, none dropped, so parse failures can be counted."""
    return enrich.type_trips(inputs.raw_trips(spark, source), strict=strict)


def trip_enrichment(spark: SparkSession, source: str, strict: bool = False,
                    lake: Lakehouse | None = None) -> DataFrame:
    """Builds and writes the enriched trip table, replacing its contents."""
    lake = lake or Lakehouse(spark)
    return lake.write(inputs.enriched(spark, source, strict=strict), *ENRICHED_TABLE)


def invalid_trip_quarantine(spark: SparkSession, source: str, lake: Lakehouse | None = None) -> DataFrame:
    """Writes the raw rows that the validity rule drops, with the reason."""
    lake = lake or Lakehouse(spark)
    return lake.write(enrich.invalid_trips(inputs.raw_trips(spark, source)), *INVALID_TABLE)
