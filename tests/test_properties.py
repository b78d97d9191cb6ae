"""Properties of the flow jobs on random small trip sets and on the real tables."""

import datetime as dt
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from golden import RAW_COLUMNS, master_df
from odflow.operators import enrich, flow, ranking
from odflow.plans import gold, inputs, silver

IDS = st.sampled_from(["ST-1", "ST-2", "ST-10", "ST-9", " ST-1", None])
NAMES = st.sampled_from(["A", "A ", "B", None])
TRIP = st.tuples(st.sampled_from(["20260302", "20260301", "x"]), st.sampled_from(["0740", "0805", "2300", "1200"]),
                 IDS, NAMES, IDS, st.sampled_from(["0", "1", "3", "x"]), st.sampled_from(["100", "-1", "NaN", None]))


def python_net_flow(trips, coords):
    """Net flow computed row by row, NULL keys never matching an arrival."""
    out, inn = defaultdict(int), defaultdict(int)
    for d, hhmm, o, name, dst, n, m in trips:
        if not n.isdigit() or int(n) <= 0 or m is None or (m != "NaN" and float(m) < 0):
            continue
        day = dt.date(2026, 3, int(d[-1])) if d != "x" else None
        hour = int(hhmm) // 100
        for lat in coords.get(o, [None]):
            for _ in coords.get(dst, [None]):
                out[(o, name, lat, day, hour)] += int(n)
                inn[(dst, day, hour)] += int(n)
    rows = set()
    for (o, name, lat, day, hour), v in out.items():
        i = inn.get((o, day, hour), 0) if o is not None and day is not None else 0
        rows.add((o, name, lat, day, hour, v, i, i - v))
    return rows


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TRIP, min_size=1, max_size=12))
def test_net_flow_matches_python(spark, trips):
    rows = [("od_202603.csv", d, hhmm, "start", o, name, dst, "x", n, "10", m) for d, hhmm, o, name, dst, n, m in trips]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    master = [("ST-1", "a", "37.41", "1"), ("ST-2", "b", "37.42", "1"), ("ST-2", "b", "37.43", "1"),
              ("ST-10", "c", "x", "1")]
    coords = {"ST-1": [37.41], "ST-2": [37.42, 37.43], "ST-10": [None]}
    got = {(r.station_id, r.station_name, r.lat, r.service_date, r.hour, r.outflow, r.inflow, r.net_flow)
           for r in flow.net_flow(enrich.enrich_trips(raw, master_df(spark, master))).collect()}
    assert got == python_net_flow(trips, coords)


def test_flow_laws_on_real_tables(spark):
    src = data_dir("sf0.01")
    e = inputs.enriched(spark, src)
    total = e.agg(F.sum("trip_count")).first()[0]
    assert gold.station_outflow(spark, src).agg(F.sum("outflow")).first()[0] == total
    assert gold.station_inflow(spark, src).agg(F.sum("inflow")).first()[0] == total
    assert gold.balanced_net_flow(spark, src).agg(F.sum("net_flow")).first()[0] == 0


def test_strict_typing_fails_on_bad_text(spark):
    raw = spark.createDataFrame([("f", "20260302", "0740", "start", "ST-1", "A", "ST-2", "B", "x", "1", "1")],
                                ", ".join(f"{c} string" for c in RAW_COLUMNS))
    assert enrich.type_trips(raw).first().trip_count is None
    with pytest.raises(Exception):
        enrich.type_trips(raw, strict=True).collect()
    with pytest.raises(Exception):
        enrich.enrich_trips(raw, master_df(spark), strict=True).collect()
    with pytest.raises(Exception):
        silver.typed_trips(spark, data_dir("odd"), strict=True).collect()


def test_full_ranking_has_no_single_partition_window(spark):
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("v"), "id").repartition(9)
    ranked = ranking.rank_all(df, ("v", "id"))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan and "Window" not in plan
    positions = sorted(r.position for r in ranked.collect())
    assert positions == list(range(1, 1001))
