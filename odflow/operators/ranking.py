"""Orderings, positions and top-k lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.session import checkpoint_dir

# Width of the per-partition row index inside monotonically_increasing_id().
_INDEX_BITS = 33


def _order(cols, descending=()):
    out = []
    for c in cols:
        out.append(F.col(c).desc_nulls_last() if c in descending else F.col(c).asc_nulls_first())
    return out


def top_k(df: DataFrame, order_by, k: int, position: str = "position", descending=()) -> DataFrame:
    """The first ``k`` rows in the given order, numbered from 1.

    Runs as a distributed partial top-k (each task keeps its own best ``k``), so
    only ``k`` rows per task ever reach the final step.
    """
    order = _order(order_by, descending)
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(position), *df.columns)


def rank_all(df: DataFrame, order_by, position: str = "position", descending=()) -> DataFrame:
    """Every row with its 1-based place in the given total order.

    A single window over the whole table would pull every row into one task.
    Instead the rows are range-partitioned and sorted, materialised with a
    reliable checkpoint so the partition layout is fixed, and each row's
    position is its partition's offset plus its index inside the partition.
    Only one count per partition reaches the driver.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*_order(order_by, descending)).checkpoint(eager=True)
    spark = df.sparkSession
    indexed = ordered.select("*", F.spark_partition_id().alias("_pid"),
                             F.monotonically_increasing_id().alias("_mid"))
    counts = sorted((r["_pid"], r["count"]) for r in indexed.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    if not offsets:
        offsets = [(0, 0)]
    off = spark.createDataFrame(offsets, "_pid int, _offset long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _INDEX_BITS)
    placed = indexed.join(F.broadcast(off), "_pid")
    return placed.select((F.col("_offset") + local + F.lit(1)).cast("int").alias(position), *df.columns)
