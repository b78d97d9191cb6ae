import datetime as dt

import pytest
from pyspark.sql import functions as F
from odflow.functions import parsing as P


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_day_part_edges(spark):
    hhmm = ["0555", "0600", "0700", "0955", "1000", "1755", "1800", "2055", "2100", "2300", "2400", None]
    want = ["night", "other", "morning_rush", "morning_rush", "other", "other", "evening_rush",
            "evening_rush", "other", "night", "night", "other"]
    df = one_col(spark, hhmm).select(P.day_part(P.hour_of(P.integer("v"))).alias("p"))
    assert [r.p for r in df.collect()] == want


def test_hour_is_whole(spark):
    df = one_col(spark, ["0740", "740", " 0740 ", "2400", "5"]).select(P.hour_of(P.integer("v")).alias("h"))
    assert [r.h for r in df.collect()] == [7, 7, 7, 24, 0]


def test_integer_text(spark):
    vals = ["5", " 5 ", "+3", "-2", "1.0", "x", "", None, "99999999999"]
    df = one_col(spark, vals).select(P.integer("v").alias("n"))
    assert [r.n for r in df.collect()] == [5, 5, 3, -2, None, None, None, None, None]


def test_decimal_text(spark):
    vals = ["6000", "1.2E4", "NaN", "-1", " 12.5 ", ".5", "x", "", None, "1e"]
    got = [r.n for r in one_col(spark, vals).select(P.decimal("v").alias("n")).collect()]
    assert got[0] == 6000.0 and got[1] == 12000.0 and got[2] != got[2]
    assert got[3:6] == [-1.0, 12.5, 0.5] and got[6:] == [None, None, None, None]


def test_compact_date(spark):
    vals = ["20260302", " 20260302 ", "20260231", "2026-03-02", "2026030", "", None]
    got = [r.d for r in one_col(spark, vals).select(P.compact_date("v").alias("d")).collect()]
    assert got == [dt.date(2026, 3, 2), dt.date(2026, 3, 2), None, None, None, None, None]


def test_compact_date_reads_as_the_pattern_does(spark):
    days = [f"{y}{m:02}{d:02}" for y in ("0001", "1900", "2000", "2026", "9999") for m in range(14) for d in range(33)]
    odd = ["20260302\n", "20260302\r", "\t20260302", "202603021", "+2026030", "2026 302"]
    df = one_col(spark, days + odd).select("v", P.compact_date("v").alias("d"), F.try_to_date("v", "yyyyMMdd").alias("want"))
    rows = df.collect()
    assert [r.d for r in rows[:len(days)]] == [r.want for r in rows[:len(days)]]
    assert [r.d for r in rows[len(days):]] == [None] * len(odd)


def test_weekday_starts_sunday(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 1),), (dt.date(2026, 3, 2),), (dt.date(2026, 3, 7),)], "d date")
    assert [r.w for r in df.select(P.weekday_of("d").alias("w")).collect()] == [0, 1, 6]


def test_distance_and_speed_round_half_up(spark):
    rows = [(145.0, 0.0), (6000.0, 30.0), (1000.0, 7.0), (0.0, 20.0), (2500.0, 10.0)]
    df = spark.createDataFrame(rows, "m double, t double").select(
        P.distance_km("m").alias("km"), P.speed_kmh("m", "t").alias("kmh"))
    got = [(r.km, r.kmh) for r in df.collect()]
    assert got == [(0.15, None), (6.0, 12.0), (1.0, 8.57), (0.0, 0.0), (2.5, 15.0)]


def test_strict_check_raises(spark):
    df = one_col(spark, ["x"]).select(P.strict_check("v", P.integer("v"), "trip_count").alias("n"))
    with pytest.raises(Exception):
        df.collect()
    ok = one_col(spark, ["", None, "4"]).select(P.strict_check("v", P.integer("v"), "trip_count").alias("n"))
    assert [r.n for r in ok.collect()] == [None, None, 4]


def test_sheet_station_number(spark):
    vals = ["102", " 102 ", "102.0", "", None, "※ note", "10 2"]
    got = [r.n for r in one_col(spark, vals).select(P.sheet_station_number("v").alias("n")).collect()]
    assert got == ["102", "102", "102", None, None, None, None]


def test_prediction_to_count(spark):
    from odflow.operators.demand import to_count
    df = spark.createDataFrame([(-0.7,), (0.5,), (1.5,), (2.5,), (None,)], "prediction double")
    assert [r.c for r in df.select(to_count().alias("c")).collect()] == [0, 0, 2, 2, None]


def test_error_metrics(spark):
    from odflow.operators.demand import error_metrics
    df = spark.createDataFrame([(1, 1.0), (2, 4.0), (3, 2.0)], "outflow long, prediction double")
    mae, rmse = error_metrics(df)
    assert mae == pytest.approx(1.0) and rmse == pytest.approx((5 / 3) ** 0.5)
