"""DuckDB SQL stating what the audit jobs return, over the input tables by name."""

from odflow.plans.silver_sql import _DATE, _DEC, _INT

WORKBOOK_CTE = """info AS (
  SELECT 'ST-' || n AS station_id, n AS station_no, col_1 AS station_name, col_2 AS district,
    col_4 AS lat, col_5 AS lon, col_8 AS dock_count
  FROM (SELECT *, regexp_replace(trim(col_0), '\\.0$', '') AS n FROM station_sheet WHERE row_no >= 5)
  WHERE regexp_full_match(n, '[0-9]+'))"""

STATION_LOOKUP_SQL = f"""WITH {WORKBOOK_CTE}
SELECT m.station_id, m.lat, m.lon, i.station_id AS info_station_id, i.station_name AS info_name, i.dock_count
FROM station_master m LEFT JOIN info i ON m.station_id = i.station_id"""

JOIN_MATCH_RATE_SQL = f"""WITH lookup AS ({STATION_LOOKUP_SQL})
SELECT count(*) AS total, count(info_station_id) AS matched, count(*) - count(info_station_id) AS unmatched
FROM lookup"""

ORPHANS_IN_INFO_SQL = f"""WITH {WORKBOOK_CTE}
SELECT station_id, station_name, district FROM info
WHERE station_id NOT IN (SELECT station_id FROM station_master WHERE station_id IS NOT NULL)"""

ORPHANS_IN_MASTER_SQL = f"""WITH {WORKBOOK_CTE}
SELECT station_id FROM station_master
WHERE station_id NOT IN (SELECT station_id FROM info WHERE station_id IS NOT NULL)"""

KEY_COVERAGE_SQL = f"""WITH {WORKBOOK_CTE},
ids AS (SELECT DISTINCT origin_id AS id FROM od_trips_raw WHERE origin_id IS NOT NULL)
SELECT count(*) AS od_stations,
  count(*) FILTER (WHERE id IN (SELECT station_id FROM station_master)) AS master_matched,
  count(*) FILTER (WHERE id IN (SELECT station_id FROM info)) AS info_matched
FROM ids"""

DUPLICATE_STATION_IDS_SQL = """SELECT station_id, count(*) AS copies,
  count(DISTINCT struct_pack(lat := lat, lon := lon)) AS coordinate_pairs
FROM station_master GROUP BY station_id HAVING count(*) >= 2"""

NAME_CONFLICTS_SQL = """WITH names AS (
  SELECT origin_id AS station_id, list_sort(list(DISTINCT origin_name)) AS names
  FROM od_trips_raw WHERE origin_id IS NOT NULL AND origin_name IS NOT NULL GROUP BY origin_id),
rows AS (SELECT origin_id AS station_id, count(*) AS row_count FROM od_trips_raw
  WHERE origin_id IS NOT NULL GROUP BY origin_id)
SELECT n.station_id, n.names, r.row_count FROM names n JOIN rows r USING (station_id)
WHERE len(n.names) >= 2"""

UNKNOWN_STATIONS_SQL = """WITH legs AS (
  SELECT origin_id AS station_id, 1 AS o, 0 AS d FROM od_trips_raw
  UNION ALL SELECT dest_id, 0, 1 FROM od_trips_raw)
SELECT station_id, CAST(sum(o) AS BIGINT) AS origin_rows, CAST(sum(d) AS BIGINT) AS dest_rows
FROM legs WHERE station_id IS NOT NULL
  AND station_id NOT IN (SELECT station_id FROM station_master WHERE station_id IS NOT NULL)
GROUP BY station_id"""

FILE_MONTH_MISMATCH_SQL = f"""WITH t AS (
  SELECT source_file, regexp_extract(source_file, '^od_([0-9]{{6}})\\.csv$', 1) AS file_month,
    {_DATE.format(c='service_date')} AS d
  FROM od_trips_raw WHERE regexp_full_match(source_file, 'od_[0-9]{{6}}\\.csv'))
SELECT source_file AS file_name, file_month, count(*) AS row_count,
  CAST(count(*) FILTER (WHERE d IS NOT NULL AND strftime(d, '%Y%m') <> file_month) AS BIGINT) AS other_month_rows,
  CAST(count(*) FILTER (WHERE d IS NULL) AS BIGINT) AS bad_date_rows
FROM t GROUP BY ALL"""

RAW_DUPLICATES_SQL = """SELECT service_date, hhmm, agg_basis, origin_id, origin_name, dest_id, dest_name,
  trip_count, total_minutes, total_meters, count(*) AS copies, count(DISTINCT source_file) AS files
FROM od_trips_raw GROUP BY ALL HAVING count(*) >= 2"""

AGG_BASIS_PROFILE_SQL = f"""WITH t AS (
  SELECT agg_basis, source_file, {_INT.format(c='trip_count')} AS c, {_DEC.format(c='total_meters')} AS m
  FROM od_trips_raw)
SELECT agg_basis, count(*) AS row_count,
  CAST(count(*) FILTER (WHERE c > 0 AND m >= 0) AS BIGINT) AS valid_rows,
  CAST(coalesce(sum(c) FILTER (WHERE c > 0 AND m >= 0), 0) AS BIGINT) AS trips,
  count(DISTINCT source_file) AS files
FROM t GROUP BY agg_basis"""

LAYER_ROW_COUNTS_SQL = """SELECT 'od_trips_raw' AS table_name, count(*) AS row_count FROM od_trips_raw
UNION ALL SELECT 'landed_lines', count(*) FROM landed_lines
UNION ALL SELECT 'station_master', count(*) FROM station_master
UNION ALL SELECT 'station_sheet', count(*) FROM station_sheet
UNION ALL SELECT 'landing_files', count(*) FROM landing_files"""
