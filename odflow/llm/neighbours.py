"""Approximate nearest neighbours by cosine, with cross-polytope hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odflow.llm.stage import stored
from odflow.sources.tables import read_input

TABLES = 6             # independent rotations
PROBES = 24            # nearest signed axes that a query looks at in each table
BLOCK = 4096           # vectors, or queries, that meet in one task


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    step = 1
    while step < x.shape[1]:
        x = x.reshape(len(x), -1, 2, step)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2).reshape(len(x), -1)
        step *= 2
    return x


def axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each vector, after the table's pseudo-random rotation."""
    size = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    x = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    for s in signs:
        x = _hadamard(x * s)
    both = np.hstack([x, -x])
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _hashed(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    def run(batches):
        for b in batches:
            for _, same in b.groupby(b["vector"].map(len)):
                x = np.stack(same["vector"]).astype(np.float64)
                for t in range(tables):
                    found = axes(x, t, probes)
                    n = found.shape[1]
                    yield pd.DataFrame({"id": np.repeat(same["id"].to_numpy(), n), "vector": [v for v in same["vector"] for _ in range(n)],
                                        "size": x.shape[1], "tab": t, "axis": found.ravel()})
    return rows.mapInPandas(run, "id long, vector array<double>, size int, tab int, axis int")


def _nearest_in_block(k: int):
    """The ``k`` nearest vectors of each query among those of one block, scored on the original vectors."""
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors = vectors.sort_values("id")
        q, v = np.stack(queries["vector"]), np.stack(vectors["vector"])
        qi, vi = queries["id"].to_numpy(), vectors["id"].to_numpy()
        norm = lambda x: np.sqrt((x * x).sum(axis=1))
        nq, nv = norm(q), norm(v)
        rough = np.round((q / nq[:, None]) @ (v / nv[:, None]).T, 12)
        rough[qi[:, None] == vi[None, :]] = -np.inf
        best = np.argsort(-rough, axis=1, kind="stable")[:, :k]
        at = np.repeat(np.arange(len(q)), best.shape[1])
        best = best.ravel()
        score = (q[at] * v[best]).sum(axis=1) / (nq[at] * nv[best])
        out = pd.DataFrame({"query_id": qi[at], "vec_id": vi[best], "score": score})
        return out[out["query_id"] != out["vec_id"]]
    return run


def _search(vectors: DataFrame, queries: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    bucket = ["size", "tab", "axis"]
    v, q = _hashed(vectors, tables, 1), _hashed(queries, tables, probes)
    blocks = lambda rows, name: rows.groupBy(bucket).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    counts = stored(blocks(v, "nv").join(blocks(q, "nq"), bucket), "buckets")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    v = v.join(F.broadcast(counts), bucket).withColumn("bv", own("nv")).withColumn("bq", every("nq"))
    q = q.join(F.broadcast(counts), bucket).withColumn("bq", own("nq")).withColumn("bv", every("nv"))
    block = [*bucket, "bv", "bq"]
    pick = lambda rows: rows.select("id", "vector", *block).groupBy(block)
    return pick(q).cogroup(pick(v)).applyInPandas(_nearest_in_block(k), "query_id long, vec_id long, score double").distinct()


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest vectors found for each query, other than itself: query_id, rank, vec_id, score.

    Score is the cosine in double precision; ties go to the smaller id. Null and zero vectors, and those
    with null or non-finite components, take no part; vectors of different lengths never meet; rows
    without an id are left out; repeated rows count once.

    Method: each vector is rotated by signs and fast Hadamard transforms and filed under its nearest
    signed axis, in several tables; a query looks at its ``probes`` nearest axes. A bucket is split into
    blocks of vectors and queries, so no task holds a whole one; per block only the ``k`` best remain. Of
    equal vectors only the ``k + 1`` smallest ids can be an answer, so only they are filed. Queries that
    find fewer than ``k`` are searched again over all axes.
    """
    value = F.col("vector")
    usable = lambda rows: rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0)).dropDuplicates(["id"])
    place = F.row_number().over(Window.partitionBy(F.xxhash64("vector")).orderBy("id"))
    v = stored(usable(vectors).withColumn("place", place).where(F.col("place") <= k + 1).drop("place"), "vectors")
    q = stored(usable(queries), "queries")
    found = stored(_search(v, q, k, tables, probes), "found")
    enough = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
    rest = stored(q.join(enough, "id", "left_anti"), "rest")
    if not rest.isEmpty():
        found = found.union(_search(v, rest, k, 1, 1 << 30)).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all embeddings."""
    vectors = read_input(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
