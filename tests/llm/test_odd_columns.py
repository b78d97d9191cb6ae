"""Operators that return whole rows leave every input column as it is, whatever its name."""

import numpy as np
import pytest

from odflow.llm import archives, contamination, mixing, near_copies

NAMES = ["weight", "target", "draw", "rounds", "swap", "source_key", "size", "_row", "_place", "place", "_key", "key", "_repeated", "repeated", "doc", "col"]


@pytest.mark.parametrize("operator", [mixing.mix, near_copies.keep_one_per_group,
                                      lambda docs: contamination.drop_contaminated(docs, docs.sparkSession.createDataFrame([(1, "a b")], "item_id long, text string"))])
def test_columns_stay(spark, operator):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(f"w{k}" for k in rng.integers(0, 900, 50)), f"s{i % 2}", *[f"{n}{i}" for n in NAMES]) for i in range(8)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])
    got = operator(docs)
    assert got.columns == docs.columns
    assert set(map(tuple, got.collect())) <= set(rows) and got.count() > 0


def test_long_texts_that_share_a_passage_are_told_apart(spark):
    rng = np.random.default_rng(2)
    make = lambda n: " ".join(f"w{k}" for k in rng.integers(0, 90_000, n))
    passage, base = make(300), make(5000)
    texts = [make(4000) + " " + passage for _ in range(6)] + [base, base + " tail", base + " " + make(400), base + " " + make(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    assert groups == {i: {7: 6, 8: 6}.get(i, i) for i in range(10)}


def test_archives_round_trip(spark, tmp_path):
    # Made-up ARC archives of both versions, with repeated payloads, a headerless record and an empty one.
    def arc(version, blocks):
        about = f"{version} 0 Origin\n".encode()
        extra = {1: "", 2: " 200 - - 0 f.arc"}[version]
        parts = [b"filedesc://f.arc 0.0.0.0 20200101000000 text/plain %d\n" % len(about) + about]
        parts += [f"http://a.example/{i} 192.0.2.1 20200102030405 text/html{extra} {len(b)}\n".encode() + b for i, b in blocks]
        return b"\n".join(parts)
    page = lambda body: b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + body
    files = [arc(1, [(1, page(b"same\r\n\r\n")), (2, page(b"own \xff"))]), arc(2, [(3, page(b"same\r\n\r\n")), (4, b"bare"), (5, page(b""))]), None, b""]
    table = spark.createDataFrame([(f,) for f in files], "content binary")
    records = archives.arc_records(table)
    archives.write_warc(records, str(tmp_path / "warc"), "url")
    got = {r.url[-1]: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {k: (r.record_type, bytes(r.payload)) for k, r in got.items()} == {
        "1": ("revisit", b""), "2": ("response", b"own \xff"), "3": ("response", b"same\r\n\r\n"), "4": ("response", b"bare"), "5": ("response", b"")}
    assert got["1"].refers_to_id == got["3"].record_id and got["1"].payload_digest == got["3"].payload_digest
    archives.write_warc(archives.arc_records(table.limit(0)), str(tmp_path / "none"), "url")
    assert archives.read_warc(spark, str(tmp_path / "none")).count() == 0
