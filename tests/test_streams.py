"""Streams over files arriving in several batches, with a stop and a restart."""

import os
import tempfile

import pyarrow.parquet as pq

import compare

from conftest import data_dir
from odflow.operators import enrich, flow
from odflow.sources.tables import Lakehouse
from odflow.streaming import station_flow


def _split(table_path, out_dir, key, parts):
    t = pq.read_table(table_path).to_pandas()
    groups = sorted(t[key].unique()) if key else None
    os.makedirs(out_dir, exist_ok=True)
    if groups is not None:
        for i, g in enumerate(reversed(groups)):
            t[t[key] == g].to_parquet(os.path.join(out_dir, f"part-{i:03d}.parquet"), index=False)
        return len(groups)
    n = len(t)
    for i in range(parts):
        t.iloc[i * n // parts:(i + 1) * n // parts].to_parquet(os.path.join(out_dir, f"part-{i:03d}.parquet"),
                                                             index=False)
    return parts


def test_station_flow_stream_equals_batch(spark):
    scratch = tempfile.mkdtemp(prefix="odflow-stream-")
    raw_dir = os.path.join(scratch, "raw")
    path = os.path.join(data_dir("odd"), "od_trips_raw.parquet")
    _split(path, raw_dir, None, 4)
    lake = Lakehouse(spark, os.path.join(scratch, "lake"))
    ck = os.path.join(scratch, "ck")
    first = os.listdir(raw_dir)
    q = station_flow.start_station_flow(spark, raw_dir, lake, ck, max_files_per_trigger=2)
    q.awaitTermination()
    q = station_flow.start_station_flow(spark, raw_dir, lake, ck, max_files_per_trigger=1)
    q.awaitTermination()
    assert len(first) == 4
    raw = spark.read.parquet(path)
    want = compare.rows_of_spark(flow.balanced_net_flow(enrich.valid_trips(enrich.type_trips(raw))))
    got = compare.rows_of_spark(station_flow.live_flow(lake))
    assert got == want
    assert sum(r[-1] for r in got) == 0
