"""Clusters of vectors around centroids, with distance bounds that spare most comparisons."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.llm.stage import Scratch
from odflow.sources.tables import read_input

LARGEST = 1 << 26      # integer components up to here have squared distances that fit a 64-bit integer
_FLOAT_EXACT = 1 << 22  # up to here, also those computed in double precision are exact


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer vectors, one row per vector and one column per centroid."""
    most = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    if most > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST} after scaling")
    kind = np.float64 if most <= _FLOAT_EXACT else np.int64
    x, c = x.astype(kind), centroids.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Per cluster: how much nearer, at most, another centroid can have come to any vector of the cluster.

    The vectors of a cluster lie in the sphere of its ``radius`` around its old centroid. When another centroid
    moves from a to b, a point x gains |x - a| - |x - b|, at most |b - a| times the cosine of the angle at which x is seen
    from the middle of ab, measured from the direction of the move. In the plane of a, b and the sphere's centre, that
    angle is at least the centre's own less half the angle under which the sphere is seen. A centroid that
    moves sideways or away thus loosens the bound by little or nothing, where the full drift would count otherwise.
    """
    if len(old) < 2:
        return np.zeros(len(old))
    move = (new - old).astype(np.float64)
    drift = np.sqrt((move * move).sum(axis=1))
    away = old[:, None, :] - (old + new)[None, :, :] / 2.0
    far = np.sqrt((away * away).sum(axis=2))
    scale = np.where(far * drift > 0, far * drift, 1.0)
    angle = np.arccos(np.clip((away * move[None, :, :]).sum(axis=2) / scale, -1, 1))
    seen = np.arcsin(np.clip(radius[:, None] / np.where(far > 0, far, 1.0), 0, 1))
    gain = drift * np.clip(np.cos(np.maximum(angle - seen, 0)), 0, 1)
    gain = np.where(far <= radius[:, None], drift, gain)
    np.fill_diagonal(gain, 0)
    return gain.max(axis=1) * (1 + 1e-9) + 1e-6


def _assigned(vectors: DataFrame, centroids: np.ndarray, loose: np.ndarray | None) -> DataFrame:
    """Each vector with its nearest centroid, the exact squared distance, and a lower bound on the distance to all
    others. With ``loose``, only vectors whose earlier bound no longer settles the matter meet all centroids."""
    size = centroids.shape[1]
    out = T.StructType([vectors.schema["id"], vectors.schema["v"], T.StructField("cluster", T.IntegerType()),
                        T.StructField("distance", T.LongType()), T.StructField("others", T.DoubleType())])

    def run(batches):
        for b in batches:
            x = b.column("v").flatten().to_numpy(zero_copy_only=False).reshape(len(b), size).astype(np.int64)
            if loose is None:
                cluster, distance, others = np.zeros(len(b), np.int32), np.zeros(len(b), np.int64), np.zeros(len(b))
                scan = np.arange(len(b))
            else:
                cluster = b.column("cluster").to_numpy().copy()
                gap = x - centroids[cluster]
                distance = (gap * gap).sum(axis=1)
                others = b.column("others").to_numpy() - loose[cluster]
                scan = np.flatnonzero(np.sqrt(distance) * (1 + 1e-9) >= others)
            for at in range(0, len(scan), 4096):
                rows = scan[at:at + 4096]
                every = squared_distances(x[rows], centroids)
                place = np.arange(len(rows))
                cluster[rows] = best = every.argmin(axis=1)
                distance[rows] = every[place, best]
                every[place, best] = np.iinfo(np.int64).max
                others[rows] = np.sqrt(every.min(axis=1).astype(np.float64)) * (1 - 1e-12)
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("v"), pa.array(cluster, pa.int32()), pa.array(distance),
                                              pa.array(others)], names=out.fieldNames())
    return vectors.mapInArrow(run, out)


def _summed(assigned: DataFrame, size: int) -> list:
    """Number, largest and total distance and componentwise sums of every cluster: one row per centroid."""
    sums = [F.sum(F.col("v")[k].cast("long")).alias(f"s{k}") for k in range(size)]
    return assigned.groupBy("cluster").agg(F.count("*"), F.max("distance"), F.sum("distance"), *sums).collect()


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, size: int, scale: int = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The nearest of ``k`` centroids for every vector: the id column, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all) and ``centroid``.

    Vectors take part if they have ``size`` finite components, which are turned into the integers floor(scale * x),
    so that all sums are exact and results do not depend on the order of rows. The first centroids are
    the ``k`` vectors whose seeded id has the smallest hash. In each round every vector goes to its nearest
    centroid (ties: the smaller number), and each centroid moves to the floor of its vectors' mean; one without
    vectors stays. With fewer than ``k`` vectors, each is a first centroid.

    Method: each vector keeps a lower bound on its distance to all centroids but its own. When these move, planar
    geometry tells how much nearer they can have come to the cluster's sphere; only vectors that this
    leaves undecided are compared with every centroid again. Centroids and their sums, ``k`` rows, are all that
    leaves the tasks.

    Other vectors (null, of another length, with null or non-finite components) are left out; repeated rows count
    as often as they occur; without any vector the result is empty. Components beyond 2**26 after scaling fail.
    """
    spark, value = vectors.sparkSession, F.col(vector_col)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where((F.size(value) == size) & F.forall(value, finite)).select(
        F.col(id_col).alias("id"), F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("v"))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = usable.orderBy(hashed, "v").limit(k).select("v").collect()
    if not first:
        return usable.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in (
            "distance", "cluster_inertia", "inertia")], F.col("v").alias("centroid"))
    centroids = np.array([r["v"] for r in first], dtype=np.int64)
    scratch = Scratch(spark)
    state = scratch.stored(_assigned(usable, centroids, None), "assigned")
    for _ in range(rounds):
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for cluster, n, furthest, _, *sums in _summed(state, size):
            moved[cluster], radius[cluster] = [s // n for s in sums], np.sqrt(furthest) * (1 + 1e-9)
        if (moved == centroids).all():
            break
        loose, centroids = loosening(centroids, moved, radius), moved
        state = scratch.stored(_assigned(state, centroids, loose), "assigned")
        scratch.clear(but_last=1)
    totals = state.groupBy("cluster").agg(F.sum("distance")).collect()
    about = spark.createDataFrame([(c, n, sum(t for _, t in totals), centroids[c].tolist()) for c, n in totals],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return state.select(F.col("id").alias(id_col), "cluster", "distance").join(F.broadcast(about), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of all embeddings after five rounds, with the digest of each vector's centroid."""
    found = cluster_vectors(read_input(spark, folder, "embeddings"), k=40, rounds=5, size=64)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
