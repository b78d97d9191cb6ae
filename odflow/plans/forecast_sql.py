"""DuckDB SQL stating what the exact feature-table jobs return, over the input tables by name."""

from odflow.plans.silver_sql import ENRICHED_TRIPS_SQL

# Trips that leave a station in an hour, and those that reach it in the same hour.
_F = f"""WITH trips AS ({ENRICHED_TRIPS_SQL}),
leaving AS (SELECT origin_id AS station_id, origin_name AS station_name, origin_lat AS lat, origin_lon AS lon,
    service_date, weekday, hour, day_part, CAST(sum(trip_count) AS BIGINT) AS outflow FROM trips GROUP BY ALL),
features AS (SELECT *, inflow - outflow AS net_flow FROM (SELECT l.*, CAST(coalesce((SELECT sum(t.trip_count) FROM trips t
    WHERE t.dest_id = l.station_id AND t.service_date = l.service_date AND t.hour = l.hour), 0) AS BIGINT) AS inflow
  FROM leaving l))"""

STATION_CODES_SQL = f"""{_F}
SELECT station_id, CAST(row_number() OVER (ORDER BY station_id) - 1 AS INTEGER) AS station_code
FROM (SELECT DISTINCT station_id FROM features WHERE station_id IS NOT NULL)"""

MODEL_FEATURE_ROWS_SQL = f"""{_F},
codes AS (SELECT station_id, CAST(row_number() OVER (ORDER BY station_id) - 1 AS INTEGER) AS station_code
  FROM (SELECT DISTINCT station_id FROM features WHERE station_id IS NOT NULL))
SELECT f.station_id, f.station_name, f.lat, f.lon, f.service_date, f.weekday, f.hour, c.station_code,
  CAST(CASE f.day_part WHEN 'morning_rush' THEN 0 WHEN 'evening_rush' THEN 1 WHEN 'night' THEN 2
    WHEN 'other' THEN 3 END AS INTEGER) AS day_part_code, f.outflow
FROM features f JOIN codes c USING (station_id)"""

MEAN_OUTFLOW_SQL = f"""{_F}
SELECT count(*) AS row_count,
  CAST(round(CAST(CAST(avg(outflow) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS mean_outflow
FROM features"""

STATION_MEAN_OUTFLOW_SQL = f"""{_F}
SELECT station_id, count(*) AS row_count, avg(outflow) AS mean_outflow FROM features GROUP BY station_id"""

_MEANS = f"""{_F},
overall AS (SELECT avg(outflow) AS m FROM features),
means AS (SELECT station_id, avg(outflow) AS sm FROM features WHERE station_id IS NOT NULL GROUP BY station_id)"""

OUTLIER_FILTER_SQL = f"""{_MEANS}
SELECT f.* FROM features f JOIN means s USING (station_id) WHERE s.sm <= 3 * (SELECT m FROM overall)"""

OUTLIER_SUMMARY_SQL = f"""{_MEANS}
SELECT (SELECT m FROM overall) AS overall_mean, 3 * (SELECT m FROM overall) AS threshold,
  (SELECT count(*) FROM means) AS stations,
  (SELECT count(*) FROM means WHERE sm > 3 * (SELECT m FROM overall)) AS stations_removed,
  (SELECT count(*) FROM features f JOIN means s USING (station_id) WHERE s.sm <= 3 * (SELECT m FROM overall))
    AS rows_kept"""

_BUSIEST = f"""{_MEANS},
busiest AS (SELECT station_id FROM means ORDER BY sm DESC, station_id LIMIT 1)"""

STATION_VS_OVERALL_SQL = f"""{_BUSIEST}
SELECT 'overall' AS label,
  CAST(round(CAST(CAST((SELECT m FROM overall) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS mean_outflow
UNION ALL
SELECT b.station_id, CAST(round(CAST(CAST(s.sm AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE)
FROM busiest b JOIN means s USING (station_id)"""

STATION_DETAIL_SQL = f"""{_BUSIEST}
SELECT DISTINCT f.station_id, f.station_name, f.lat, f.lon FROM features f JOIN busiest b USING (station_id)"""
