import datetime as dt

from pyspark.sql import functions as F

from golden import master_df, raw_df
from odflow.operators import enrich, flow, outliers, ranking

D2 = dt.date(2026, 3, 2)
D1 = dt.date(2026, 3, 1)


def _enriched(spark, trips=None, master=None):
    raw = raw_df(spark) if trips is None else raw_df(spark, trips)
    return enrich.enrich_trips(raw, master_df(spark) if master is None else master_df(spark, master))


def test_enrichment_golden(spark):
    rows = _enriched(spark).orderBy("service_date", "hhmm").collect()
    assert len(rows) == 7
    by = {(r.service_date, r.hhmm): r for r in rows}
    r = by[(D2, 740)]
    assert (r.hour, r.weekday, r.day_part, r.distance_km, r.speed_kmh) == (7, 1, "morning_rush", 6.0, 12.0)
    assert (r.origin_lat, r.dest_lat) == (37.41, 37.42)
    assert by[(D2, 755)].speed_kmh is None and by[(D2, 755)].distance_km == 0.15
    assert by[(D2, 1000)].origin_lat is None and by[(D2, 1000)].day_part == "other"
    assert by[(D1, 2300)].weekday == 0 and by[(D1, 2300)].day_part == "night"
    assert by[(D2, 2055)].speed_kmh == 8.57


def test_net_flow_golden(spark):
    got = {(r.station_id, r.service_date, r.hour): (r.outflow, r.inflow, r.net_flow)
           for r in flow.net_flow(_enriched(spark)).collect()}
    assert got == {("ST-1", D2, 7): (5, 2, -3), ("ST-1", D2, 9): (3, 0, -3), ("ST-10", D1, 23): (1, 1, 0),
                   ("ST-2", D2, 7): (2, 5, 3), ("ST-2", D2, 8): (4, 0, -4), ("ST-2", D2, 20): (2, 0, -2),
                   ("ST-9", D2, 10): (1, 0, -1)}


def test_balanced_net_flow_golden(spark):
    valid = enrich.valid_trips(enrich.type_trips(raw_df(spark)))
    rows = flow.balanced_net_flow(valid).collect()
    assert len(rows) == 11 and sum(r.net_flow for r in rows) == 0
    rush = {r.station_id: (r.rush_outflow, r.rush_inflow, r.rush_net_flow)
            for r in flow.balanced_rush_balance(flow.balanced_net_flow(valid)).collect()}
    assert rush["ST-1"] == (8, 6, -2) and rush["ST-10"] == (0, 3, 3)


def test_rush_and_priority_golden(spark):
    rush = flow.rush_balance(flow.net_flow(_enriched(spark)))
    got = {r.station_id: (r.rush_outflow, r.rush_inflow, r.rush_net_flow) for r in rush.collect()}
    assert got == {"ST-1": (8, 2, -6), "ST-2": (6, 5, -1)}
    top = ranking.top_k(rush, ("rush_net_flow", "station_id", "service_date", "station_name", "lat", "lon"), 10)
    assert [(r.position, r.station_id) for r in top.collect()] == [(1, "ST-1"), (2, "ST-2")]


def test_two_names_in_one_hour_repeat_inflow(spark):
    raw = raw_df(spark, [("20260302", "0740", "ST-1", "ST-2", "5", "30", "6000"),
                         ("20260302", "0745", "ST-2", "ST-1", "3", "30", "6000")])
    renamed = raw.union(raw_df(spark, [("20260302", "0750", "ST-1", "ST-2", "1", "30", "6000")])
                        .withColumn("origin_name", F.lit("Station 1 ")))
    net = flow.net_flow(enrich.enrich_trips(renamed, master_df(spark)))
    st1 = sorted((r.station_name, r.outflow, r.inflow) for r in net.filter("station_id = 'ST-1'").collect())
    assert st1 == [("Station 1", 5, 3), ("Station 1 ", 1, 3)]


def test_duplicate_master_id_doubles_rows(spark):
    master = [("ST-1", "a", "1", "2"), ("ST-1", "a", "1.5", "2"), ("ST-2", "b", "1", "1")]
    rows = _enriched(spark, [("20260302", "0740", "ST-1", "ST-2", "5", "30", "6000")], master).collect()
    assert sorted(r.origin_lat for r in rows) == [1.0, 1.5]


def test_outflow_total_law(spark):
    e = _enriched(spark)
    total = e.agg(F.sum("trip_count")).first()[0]
    assert flow.station_outflow(e).agg(F.sum("outflow")).first()[0] == total
    assert flow.station_inflow(e).agg(F.sum("inflow")).first()[0] == total


def test_codes_and_means_golden(spark):
    from odflow.operators.demand import station_codes
    feats = flow.demand_features(flow.net_flow(_enriched(spark)))
    codes = {r.station_id: r.station_code for r in station_codes(feats).collect()}
    assert codes == {"ST-1": 0, "ST-10": 1, "ST-2": 2, "ST-9": 3}
    assert outliers.overall_mean(feats) == 18 / 7
    s = outliers.outlier_summary(feats).first()
    assert s.stations == 4 and s.stations_removed == 0 and s.rows_kept == 7


def test_outlier_threshold_edge(spark):
    rows = [("A", 1), ("B", 1), ("C", 1), ("D", 9)]
    feats = spark.createDataFrame(rows, "station_id string, outflow long")
    assert outliers.threshold_of(feats) == 9.0
    assert outliers.drop_outlier_stations(feats).count() == 4


def test_rank_all_matches_window(spark):
    from pyspark.sql import Window
    rows = [(i % 7 - 3, f"S{i % 5}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "v int, s string, i int").repartition(13)
    order = ("v", "s", "i")
    got = sorted((r.position, r.i) for r in ranking.rank_all(df, order).collect())
    want = sorted((r.p, r.i) for r in df.select(F.row_number().over(Window.orderBy(*order)).alias("p"), "i").collect())
    assert got == want


def test_agg_basis_filter(spark):
    raw = raw_df(spark).withColumn("agg_basis", F.when(F.col("hhmm") == "0740", "end").otherwise("start"))
    all_rows = enrich.enrich_trips(raw, master_df(spark)).count()
    start = enrich.enrich_trips(raw, master_df(spark), agg_basis="start").count()
    assert (all_rows, start) == (7, 6)


def test_trips_are_shuffled_once_for_the_features(spark):
    features = flow.demand_features(flow.net_flow(_enriched(spark).checkpoint()))
    assert features._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
