"""A small hand-computed trip set shared by the tests."""

RAW_COLUMNS = ("source_file", "service_date", "hhmm", "agg_basis", "origin_id", "origin_name", "dest_id",
               "dest_name", "trip_count", "total_minutes", "total_meters")

# date, hhmm, origin, dest, count, minutes, meters; 1 March 2026 is a Sunday.
TRIPS = [
    ("20260302", "0740", "ST-1", "ST-2", "5", "30", "6000"),
    ("20260302", "0755", "ST-2", "ST-1", "2", "0", "145"),
    ("20260302", "0955", "ST-1", "ST-10", "3", "20", "0"),
    ("20260302", "0805", "ST-2", "ST-1", "4", "10", "2500"),
    ("20260302", "1000", "ST-9", "ST-1", "1", "12", "1000"),
    ("20260301", "2300", "ST-10", "ST-10", "1", "45", "9000"),
    ("20260302", "2055", "ST-2", "ST-9", "2", "7", "1000"),
    ("20260302", "1800", "ST-1", "ST-2", "0", "5", "100"),
    ("20260302", "1805", "ST-1", "ST-2", "1", "5", "-1"),
    ("20260302", "1810", "ST-1", "ST-2", "1", "5", None),
]

MASTER = [("ST-1", "1. One", "37.41", "126.81"), ("ST-2", "2. Two", "37.42", "126.82"),
          ("ST-10", "10. Ten", "37.50", "126.90")]


def raw_rows(trips=TRIPS, source_file="od_202603.csv"):
    out = []
    for d, hhmm, o, dst, n, mins, m in trips:
        out.append((source_file, d, hhmm, "start", o, f"Station {o[3:]}", dst, f"Station {dst[3:]}", n, mins, m))
    return out


def raw_df(spark, trips=TRIPS, source_file="od_202603.csv"):
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(raw_rows(trips, source_file), schema)


def master_df(spark, rows=MASTER):
    return spark.createDataFrame(rows, "station_id string, station_name string, lat string, lon string")
