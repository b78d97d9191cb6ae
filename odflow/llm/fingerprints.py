"""Near-copies by 64-bit text fingerprints (SimHash) that differ in few bits."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.llm.components import components
from odflow.llm.stage import Scratch, stored
from odflow.sources.tables import read_input

REFERENCES = np.random.default_rng(20240914).integers(0, 2**64, 16, dtype=np.uint64).view(np.int64).tolist()
BLOCKS = 6             # parts of a fingerprint; those that two near ones have in common are the join keys
SPREAD = 8             # tasks that may share the rows of one fingerprint
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, width: int = 3) -> int:
    """The bits that are set in over half the hashes of a text's runs of ``width`` words; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(len(words) - width + 1, 1)
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:n - 1])]
    ends = ends[width - 1:] or ends[-1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        part = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[at:at + _HASHES_AT_ONCE], ends[at:at + _HASHES_AT_ONCE])]
        ones += np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(len(part), 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """The id and ``fingerprint`` of every row's whole text. Null texts count as empty."""
    def run(batches):
        for b in batches:
            found = [fingerprint(text or b"", width) for text in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(found, pa.int64())], names=["id", "fingerprint"])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    out = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])
    return rows.mapInArrow(run, out).withColumnRenamed("id", id_col)


def _keys(bits: int) -> Column:
    """Every choice of blocks that must agree, one key each: ``bits`` differing bits spoil so many blocks at most."""
    edges = [round(64 * k / BLOCKS) for k in range(BLOCKS + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block, BLOCKS - bits)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.array(*[F.col("x").bitwiseAND(F.lit(signed(m)).cast("long")) for m in masks])


def _near(a: str, b: str, bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= bits


def _apart(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The rows whose key occurs in more than one group, with their ``group``."""
    if groups is None:
        rows = rows.withColumn("group", F.col("x"))
    else:
        rows = rows.join(groups.withColumnRenamed("node", "x"), "x", "left").withColumn("group", F.coalesce("component", "x")).drop("component")
    mixed = rows.groupBy("place", "key").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi")
    return rows.join(mixed.select("place", "key"), ["place", "key"], "left_semi")


def near_fingerprints(found: DataFrame, bits: int = 3) -> DataFrame:
    """Groups of the distinct ``fingerprint`` values that are linked by ``bits`` or fewer differing bits:
    columns ``node`` and ``component`` (the smallest), for those with a link to another one.

    Method: near fingerprints agree in some blocks, which are the join keys. Each is first compared
    with the least of its key, which joins most crowded keys in linear time. What is still in different
    groups is compared by a table of distances to fixed references, computed once per fingerprint: where
    two distances to one reference differ by more than ``bits``, the two fingerprints are further apart than that.
    Survivors are verified bit by bit. No link between groups is missed.
    """
    scratch = Scratch(found.sparkSession)
    distinct = found.select(F.col("fingerprint").alias("x")).distinct()
    keyed = distinct.select("x", F.posexplode(_keys(bits)).alias("place", "key"))
    shared = scratch.stored(_apart(keyed, None).drop("group"), "keys")
    leaders = shared.groupBy("place", "key").agg(F.min("x").alias("y"))
    links = scratch.stored(shared.join(leaders, ["place", "key"]).where("x != y").where(_near("x", "y", bits)).select("x", "y").distinct(), "links")
    groups = components(links, "x", "y")
    table = F.array(*[F.bit_count(F.col("x").bitwiseXOR(F.lit(r))).cast("byte") for r in REFERENCES])
    apart = scratch.stored(_apart(shared, groups).withColumn("table", table), "apart")
    other = apart.select("place", "key", F.col("x").alias("y"), F.col("group").alias("other"), F.col("table").alias("far"))
    discarded = reduce(or_, [F.abs(F.col("table")[k] - F.col("far")[k]) > bits for k in range(len(REFERENCES))])
    pairs = apart.join(other, ["place", "key"]).where("x < y and group != other").where(~discarded).where(_near("x", "y", bits))
    more = scratch.stored(pairs.select("x", "y").distinct(), "links")
    groups = stored(components(links.union(more), "x", "y"), "groups")
    scratch.clear()
    return groups


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, bits: int = 3) -> DataFrame:
    """The near-copy group of each row: the id column, ``fingerprint`` and ``component_id``, the group's smallest id.

    Two rows are linked when their fingerprints differ in at most ``bits`` bits; groups are connected
    components. Null and blank texts have fingerprint 0 and are linked like any other. Repeated rows share a
    group, a group without any id has a null ``component_id``, other columns are ignored, and an empty table gives an
    empty result.
    """
    rows = stored(fingerprints(docs, id_col, text_col, width).withColumnRenamed(id_col, "id"), "fingerprints")
    least = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    grouped = least.join(near_fingerprints(rows, bits).withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group"))
    names = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    # Copies share a fingerprint: their rows are spread over several tasks, each with its own line of the table of names.
    named = grouped.join(names, "group").select("fingerprint", "component_id", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    part = F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")
    return rows.withColumn("part", part).join(named, ["fingerprint", "part"]).select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, as 16 hexadecimal digits, and its group of near-copies."""
    found = fingerprint_groups(read_input(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
