"""Intermediate tables in the shared folder that the cluster names."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.session import checkpoint_dir
from odflow.sources.tables import delete_own_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, removed when the session's JVM ends."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/odflow-{name}-{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back, so later steps neither repeat its work nor depend on executors."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Stored tables that are removed as soon as later results no longer need them."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, []

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        self.folders.append(new_folder(self.spark, name))
        df.write.parquet(self.folders[-1])
        return self.spark.read.schema(df.schema).parquet(self.folders[-1])

    def clear(self, but_last: int = 0) -> None:
        """Remove the tables stored so far, except the last ``but_last`` ones."""
        old, self.folders = self.folders[:len(self.folders) - but_last], self.folders[len(self.folders) - but_last:]
        for folder in old:
            delete_own_folder(self.spark, folder)


def maybe_in(column: Column, keys: DataFrame) -> Column:
    """Whether ``column`` may be among the 64-bit integers in the first column of ``keys``: never wrong when it says no.

    A bitmap of about 16 bits per key, 16 MB at most, is made once and read like a constant. It spares rows a
    shuffle before the exact join that must follow; with very many keys it spares fewer.
    """
    size = min(max(1 << 12, 1 << (keys.count() // 4).bit_length()), 1 << 21)
    slot = F.pmod(F.col(keys.columns[0]), F.lit(64 * size))
    words = keys.groupBy((slot / 64).cast("int").alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))).alias("bits"))
    every = keys.sparkSession.range(size).select(F.col("id").cast("int").alias("at"))
    row = every.join(words, "at", "left").agg(F.transform(F.array_sort(F.collect_list(
        F.struct("at", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))), lambda s: s["bits"]).alias("map"))
    own = F.pmod(column, F.lit(64 * size))
    return F.getbit(F.get(row.scalar(), (own / 64).cast("int")), F.pmod(own, F.lit(64)).cast("int")) == 1


def row_key(*columns: str) -> Column:
    """A 64-bit key made from a row's content: repeated rows share it, and null ids still have one."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))])
