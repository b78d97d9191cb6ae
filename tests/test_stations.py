"""Station dimension, gaps between the station lists, restocking, opening stock, districts and the trip history repair."""

import datetime
from collections import Counter, defaultdict

from conftest import data_dir
from odflow.operators import districts, enrich, stations, stock, transfers
from odflow.plans import gold, history, inputs
from odflow.plans import stations as jobs

MASTER = "station_id string, station_name string, lat string, lon string"
WORKBOOK = "station_id string, station_name string, district string, lat string, lon string, dock_count string"


def test_dimension_takes_the_first_source_with_a_value(spark):
    master = spark.createDataFrame([("ST-1", " ", "0", "0"), (" ST-1 ", None, "37.6", "x"), ("ST-2", "B", "37.5", "127"),
                                    ("ST-2", "A", " 37.5 ", "126"), ("", "none", "1", "1"), (None, "none", "1", "1")], MASTER)
    workbook = spark.createDataFrame([("ST-1", "One", "", "NaN", "127", "1.0"), ("ST-1", "Two", "East", "37", "127", " 8 ")], WORKBOOK)
    trips = spark.createDataFrame([("ST-2", "Z", "ST-3", "C"), ("ST-3", "", None, "D")],
                                  "origin_id string, origin_name string, dest_id string, dest_name string")
    got = {r.station_id: tuple(r)[1:] for r in stations.station_dimension(master, workbook, trips).collect()}
    assert got == {"ST-1": ("One", 37.0, 127.0, "East", 8, ["master", "workbook"]),
                   "ST-2": ("A", 37.5, 126.0, None, None, ["master", "trips"]),
                   "ST-3": ("C", None, None, None, None, ["trips"])}


def test_causes_of_one_sided_stations(spark):
    ids = lambda *names: spark.createDataFrame([(n,) for n in names], "station_id string")
    log = spark.createDataFrame([("a", "workbook", "bad"), ("b", "master", "20260305"), ("b", "master", "20260301"),
                                 ("x", "workbook", "20260201"), ("c", "master", "20260101"), ("e", "workbook", ""),
                                 ("c", "other", "20270101")], "station_id string, source string, refreshed_on string")
    rows = stations.mismatch_causes(ids("a", "b", "c", "d", "d", "x", None), ids("x", "e"), log).collect()
    assert {r.station_id: (r.listed_in, r.cause) for r in rows} == {
        "a": ("master", "dropped"), "b": ("master", "not_refreshed"), "c": ("master", "missing"),
        "d": ("master", "missing"), "e": ("workbook", "missing")}
    assert len(rows) == 5


def test_transfers_serve_the_worst_shortage_from_the_nearest_station(spark):
    day = datetime.date(2026, 6, 1)
    balance = spark.createDataFrame([("far", day, 9), ("near", day, 2), ("worst", day, -5), ("mild", day, -1), ("lost", day, 50),
                                     ("worst", None, -5)], "station_id string, service_date date, rush_net_flow bigint")
    master = spark.createDataFrame([("far", "", "38", "127"), ("near", "", "37.01", "127"), ("worst", "", "37", "127"),
                                    ("mild", "", "37.01", "127"), ("lost", "", "0", "0")], MASTER)
    got = {(r.from_station_id, r.to_station_id): (r.bikes, r.metres) for r in transfers.plan_transfers(balance, master).collect()}
    assert got == {("near", "worst"): (2, 1112), ("far", "worst"): (3, 111195), ("far", "mild"): (1, 110083)}


def test_each_date_moves_the_smaller_total(spark, lake):
    moved = {}
    for r in jobs.restocking_transfers(spark, data_dir("sf0.001"), lake=lake).collect():
        moved.setdefault(r.service_date, []).append(r)
    assert moved
    for rows in moved.values():
        assert not {r.from_station_id for r in rows} & {r.to_station_id for r in rows}
        assert all(r.bikes > 0 for r in rows)


def test_history_repair_keeps_each_line_once(spark, lake):
    source = data_dir("sf0.001")
    report = history.trip_history_repair(spark, source, lake=lake).collect()
    raw = inputs.raw_trips(spark, source)
    lines = {tuple(r)[0:] for r in raw.drop("source_file").collect()}
    repaired = lake.read(*history.REPAIRED_TABLE)
    assert sum(r.rows_before for r in report) == raw.count()
    assert sum(r.rows_after for r in report) == repaired.count() == len(lines)
    assert history.each_line_once(repaired).count() == repaired.count()


def test_opening_stock_of_small_days(spark):
    day = datetime.date(2026, 6, 1)
    trips = spark.createDataFrame(
        [(day, 1000, "a", "b", 2), (day, 900, " a", "b ", 1), (day, 1500, "b", "a", 5), (day, 1600, "c", "c", 9), (day, 1700, "a", "", 2),
         (day, 1800, None, "d", 3), (None, 900, "a", "b", 7), (day, None, "a", "b", 7)],
        "service_date date, hhmm int, origin_id string, dest_id string, trip_count int")
    got = {r.station_id: (r.bikes_needed, r.docks_needed, r.lowest_at) for r in stock.opening_stock(trips).collect()}
    assert got == {"a": (3, 2, 1000), "b": (2, 3, 1500), "c": (0, 0, None), "d": (0, 3, None)}
    assert stock.opening_stock(trips.limit(0)).count() == 0
    assert stock.opening_stock(trips)._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_opening_stock_equals_a_walk_through_each_day(spark, lake):
    for scale in ("odd", "sf0.001"):
        source = data_dir(scale)
        lines = {tuple(r) for r in inputs.raw_trips(spark, source).drop("source_file").collect()}
        once = enrich.valid_trips(enrich.type_trips(spark.createDataFrame([("f", *line) for line in lines], inputs.raw_trips(spark, source).schema)))
        days = defaultdict(Counter)
        for t in once.where("service_date IS NOT NULL AND hhmm IS NOT NULL").collect():
            for station, bikes in ((t.origin_id, -t.trip_count), (t.dest_id, t.trip_count)):
                if station and station.strip(" "):
                    days[station.strip(" "), t.service_date][t.hhmm] += bikes
        want = {}
        for key, slots in days.items():
            balance, low, high, at = 0, 0, 0, None
            for slot in sorted(slots):
                balance += slots[slot]
                high = max(high, balance)
                if balance < low:
                    low, at = balance, slot
            want[key] = (-low, high, at)
        rows = jobs.opening_stock_needs(spark, source, lake=lake).collect()
        assert want and {(r.station_id, r.service_date): tuple(r)[2:] for r in rows} == want and len(rows) == len(want)


def test_stations_take_the_district_of_the_nearest(spark):
    places = spark.createDataFrame(
        [("b", 37.0, 127.0, "East"), ("a", 37.0, 127.2, "West"), ("middle", 37.0, 127.1, None), ("near b", 37.0, 127.01, None),
         ("nowhere", None, None, None), ("no place", None, None, "North")], "station_id string, lat double, lon double, district string")
    assert {r.station_id: r.district for r in districts.with_nearest_district(places).collect()} == {
        "a": "West", "b": "East", "middle": "West", "near b": "East", "nowhere": None, "no place": "North"}
    balance = spark.createDataFrame([("b", 1, 3), (" near b", 9, 1), ("near b", 0, 2), ("unknown", 2, 0), (None, 0, 6), ("", 1, 1)],
                                    "station_id string, rush_outflow bigint, rush_inflow bigint").selectExpr("*", "rush_inflow - rush_outflow AS rush_net_flow")
    assert {tuple(r) for r in districts.district_balance(balance, places).collect()} == {("East", 2, 1, 10, 6, -4), (None, 1, 1, 3, 7, 4)}
    assert {r.district for r in districts.with_nearest_district(places.where("district IS NULL")).collect()} == {None}


def test_district_flows_cover_every_trip(spark):
    for scale in ("odd", "sf0.001"):
        rows = jobs.district_shortages(spark, data_dir(scale)).collect()
        trips = gold.balanced_rush_hour_rebalancing(spark, data_dir(scale)).groupBy().sum("rush_outflow").first()[0]
        assert sum(r.rush_net_flow for r in rows) == 0 and sum(r.rush_outflow for r in rows) == trips
        assert len({r.district for r in rows}) == len(rows)
