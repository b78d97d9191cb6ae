"""DuckDB SQL stating what the silver jobs return, over the input tables by name.

Doubles are rounded through their shortest decimal text, which is how the
jobs round; DuckDB's own double rounding differs on ties such as 0.145.
"""

_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"
_DEC = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') "
        "THEN TRY_CAST(trim({c}) AS DOUBLE) END")
_DATE = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]{{8}}') "
         "THEN CAST(try_strptime(trim({c}), '%Y%m%d') AS DATE) END")


def _round2(x: str) -> str:
    return (f"CASE WHEN isnan({x}) OR isinf({x}) THEN {x} "
            f"ELSE CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END")


TYPED_CTE = f"""typed AS (
  SELECT source_file,
    {_DATE.format(c='service_date')} AS service_date,
    {_INT.format(c='hhmm')} AS hhmm,
    agg_basis, origin_id, origin_name, dest_id, dest_name,
    {_INT.format(c='trip_count')} AS trip_count,
    {_DEC.format(c='total_minutes')} AS total_minutes,
    {_DEC.format(c='total_meters')} AS total_meters
  FROM od_trips_raw),
typed_hour AS (
  SELECT *, CAST(floor(hhmm / 100.0) AS BIGINT) AS hour FROM typed),
valid AS (
  SELECT * FROM typed_hour WHERE trip_count > 0 AND total_meters >= 0)"""

DAY_PART = """CASE WHEN {h} BETWEEN 7 AND 9 THEN 'morning_rush'
       WHEN {h} BETWEEN 18 AND 20 THEN 'evening_rush'
       WHEN {h} BETWEEN 0 AND 5 OR {h} BETWEEN 23 AND 24 THEN 'night'
       ELSE 'other' END"""

ENRICHED_CTE = TYPED_CTE + f""",
stations AS (
  SELECT station_id, {_DEC.format(c='lat')} AS lat, {_DEC.format(c='lon')} AS lon FROM station_master),
enriched AS (
  SELECT v.service_date, v.hhmm, v.hour, v.agg_basis, v.origin_id, v.origin_name,
    o.lat AS origin_lat, o.lon AS origin_lon, v.dest_id, v.dest_name, d.lat AS dest_lat, d.lon AS dest_lon,
    v.trip_count, v.total_minutes, v.total_meters,
    CAST(dayofweek(v.service_date) AS INTEGER) AS weekday,
    {DAY_PART.format(h='v.hour')} AS day_part,
    {_round2('v.total_meters / 1000.0')} AS distance_km,
    CASE WHEN v.total_minutes > 0 THEN {_round2('v.total_meters / 1000.0 / (v.total_minutes / 60.0)')} END
      AS speed_kmh
  FROM valid v
  LEFT JOIN stations o ON v.origin_id = o.station_id
  LEFT JOIN stations d ON v.dest_id = d.station_id)"""

TYPED_TRIPS_SQL = f"""WITH {TYPED_CTE}
SELECT source_file, service_date, hhmm, hour, agg_basis, origin_id, origin_name, dest_id, dest_name,
  trip_count, total_minutes, total_meters
FROM typed_hour"""

INVALID_TRIPS_SQL = f"""WITH checked AS (
  SELECT *, {_INT.format(c='trip_count')} AS _count, {_DEC.format(c='total_meters')} AS _meters
  FROM od_trips_raw)
SELECT source_file, service_date, hhmm, agg_basis, origin_id, origin_name, dest_id, dest_name,
  trip_count, total_minutes, total_meters,
  CASE WHEN _count IS NULL OR _count <= 0 THEN 'trip_count' ELSE 'total_meters' END AS reason
FROM checked
WHERE NOT coalesce(_count > 0 AND _meters >= 0, false)"""

ENRICHED_TRIPS_SQL = f"""WITH {ENRICHED_CTE}
SELECT * FROM enriched"""
