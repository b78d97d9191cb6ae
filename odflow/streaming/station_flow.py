"""Streaming per-station hourly departures and arrivals.

Raw trip rows stream in, in any order and batch sizes; late rows for any past
date still count, so the aggregation keeps no watermark. The state store
holds one sum pair per (station, date, hour) key. In update mode each
micro-batch emits the new totals of the keys it changed, which are absolute
values. They are appended with the batch's number, and the latest batch of a key
counts, so a stop at any point loses nothing and a replayed batch changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.functions import parsing as P
from odflow.operators import enrich
from odflow.session import checkpoint_dir
from odflow.sources.tables import RAW_TRIP_SCHEMA, Lakehouse, table_files

RESULT_TABLE = ("gold", "station_flow_live")
KEY = ("station_id", "service_date", "hour")
COLUMNS = ("station_id", "service_date", "weekday", "day_part", "hour", "outflow", "inflow", "net_flow")


def flow_updates(raw_stream: DataFrame) -> DataFrame:
    """Running departures and arrivals per station, date and hour of a raw stream."""
    valid = enrich.valid_trips(enrich.type_trips(raw_stream))
    legs = F.explode(F.array(
        F.struct(F.col("origin_id").alias("station_id"), F.col("trip_count").alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dest_id").alias("station_id"), F.lit(0).alias("o"), F.col("trip_count").alias("i")),
    )).alias("leg")
    return (valid.select("service_date", "hour", legs).select("leg.station_id", "service_date", "hour", "leg.o", "leg.i")
            .groupBy(*KEY).agg(F.sum("o").cast("bigint").alias("outflow"), F.sum("i").cast("bigint").alias("inflow")))


def _finish(df: DataFrame) -> DataFrame:
    return df.select("station_id", "service_date", P.weekday_of("service_date").alias("weekday"),
                     P.day_part("hour").alias("day_part"), "hour", "outflow", "inflow",
                     (F.col("inflow") - F.col("outflow")).alias("net_flow"))


def _append(lake: Lakehouse):
    def append(batch: DataFrame, batch_id: int) -> None:
        lake.write(_finish(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")), *RESULT_TABLE, mode="append")
    return append


def start_station_flow(spark: SparkSession, raw_dir: str, lake: Lakehouse, checkpoint: str,
                       file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Starts the streaming aggregation over raw trip files in ``raw_dir``."""
    reader = spark.readStream.schema(RAW_TRIP_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (flow_updates(reader.parquet(raw_dir)).writeStream.outputMode("update")
              .foreachBatch(_append(lake)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def live_flow(lake: Lakehouse) -> DataFrame:
    """The totals as they stand: of each key, those of its latest batch."""
    latest = F.max(F.struct("batch_id", *[c for c in COLUMNS if c not in KEY])).alias("t")
    return lake.read(*RESULT_TABLE).groupBy(*KEY).agg(latest).select(*[c if c in KEY else f"t.{c}" for c in COLUMNS])


def streaming_station_flow(spark: SparkSession, source: str, lake: Lakehouse | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Streams the raw trips of ``source`` through the live aggregation until all
    available files are processed, and returns the result table.

    Without a given table root and checkpoint, each call is a new deployment
    with its own result table and progress."""
    run = uuid.uuid4().hex
    lake = lake or Lakehouse(spark, f"{Lakehouse(spark).root}/stream-runs/{run}", named=False)
    checkpoint = checkpoint or f"{checkpoint_dir(spark).rstrip('/')}/odflow-station-flow-{run}"
    q = start_station_flow(spark, table_files(source, "od_trips_raw"), lake, checkpoint)
    q.awaitTermination()
    return live_flow(lake)
