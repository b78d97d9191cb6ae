"""Centroid clustering against plain rounds over all pairs, on vectors made up for the test."""

import hashlib

import numpy as np

from odflow.llm import clusters


def _slow(vectors, k, rounds):
    """The same result from comparing every vector with every centroid in every round."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    ids, x = list(vectors), np.array([vectors[i] for i in vectors], dtype=object)
    c = np.array([vectors[i] for i in order], dtype=object)
    assign = lambda: np.array([[int(((v - m) ** 2).sum()) for m in c] for v in x])
    for _ in range(rounds):
        best = assign().argmin(axis=1)
        c = np.array([[int(s) // int((best == j).sum()) for s in x[best == j].sum(axis=0)] if (best == j).any() else c[j] for j in range(len(c))], dtype=object)
    every = assign()
    return {i: (int(d.argmin()), int(d.min()), list(map(int, c[d.argmin()]))) for i, d in zip(ids, every)}


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(8)
    x = (rng.normal(size=(12, 6))[rng.integers(0, 12, 400)] + rng.normal(scale=0.4, size=(400, 6))).astype(np.float32)
    x[5] = x[6] = x[7]
    odd = [(900, None), (901, [1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [None] * 6), (905, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    table = table.repartition(3).selectExpr("*", "1 as cluster", "'x' as v")
    for k, rounds in ((9, 5), (1, 2), (9, 0)):
        want = _slow({i: [int(np.floor(256 * float(c))) for c in v] for i, v in enumerate(x)}, k, rounds)
        got = clusters.cluster_vectors(table, k, rounds, 6).collect()
        assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in got} == want
        assert {r.inertia for r in got} == {sum(d for _, d, _ in want.values())}
        assert all(r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster) for r in got)
    assert clusters.cluster_vectors(table.where("vec_id >= 900"), 9, 5, 6).count() == 0
    assert clusters.cluster_vectors(table.where("vec_id < 3"), 9, 5, 6).count() == 3


def test_loosened_bounds_hold():
    rng = np.random.default_rng(9)
    for scale in (0.1, 1, 10):
        old = rng.normal(size=(7, 5)) * 10
        new = old + rng.normal(size=old.shape) * scale
        radius = rng.uniform(0, 12, 7)
        loose = clusters.loosening(old, new, radius)
        drift = np.sqrt(((new - old) ** 2).sum(axis=1))
        for i in range(7):
            step = rng.normal(size=(3000, 5))
            x = old[i] + step / np.linalg.norm(step, axis=1, keepdims=True) * radius[i] * rng.uniform(0, 1, (3000, 1))
            gain = np.linalg.norm(x[:, None] - old, axis=2) - np.linalg.norm(x[:, None] - new, axis=2)
            assert np.delete(gain, i, axis=1).max() <= loose[i] <= np.delete(drift, i).max() * 1.001 + 1e-5
