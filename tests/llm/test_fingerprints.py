"""Fingerprint groups against a plain Python version, on texts made up for the test."""

import re

import numpy as np
import xxhash

from odflow.llm import fingerprints


def _slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def _components(values, bits=3):
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= bits and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    long = [" ".join(f"W{i}" for i in rng.integers(0, 5000, 600)) for _ in range(6)]
    texts = [None, "", " \t\n", "one", "One", "two words", "ÄÖ ünd x\x0by", "a b c", "A b\nC", " ".join(["x"] * 70_000)]
    texts += long + [t.rsplit(" ", k)[0] for t in long for k in (1, 2, 5, 20)]
    rows = [(i + 1, t, "x") for i, t in enumerate(texts)] + [(1, None, "x"), (None, "a b c", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in fingerprints.fingerprint_groups(docs).collect()}
    want = {i: _slow_fingerprint(t) for i, t, _ in rows}
    group = _components(set(want.values()))
    least = {}
    for i in sorted(k for k in want if k):
        least.setdefault(group[want[i]], i)
    assert got == {i: (f, least[group[f]]) for i, f in want.items()}
    assert fingerprints.fingerprint_groups(docs).count() == len(rows)
    assert fingerprints.fingerprint_groups(docs.limit(0)).count() == 0


def test_no_link_is_lost_in_crowded_keys(spark):
    rng = np.random.default_rng(4)
    seeds = rng.integers(0, 2**64, 4, dtype=np.uint64).tolist()
    values = {s ^ sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for s in seeds for k in range(9) for _ in range(25)}
    table = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    found = {r.node % 2**64: r.component % 2**64 for r in fingerprints.near_fingerprints(table).collect()}
    group = _components(values)
    assert len({(group[v], found.get(v, v)) for v in values}) == len(set(group.values())) == len({found.get(v, v) for v in values})
