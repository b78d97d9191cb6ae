"""DuckDB SQL stating what the ingest and month jobs return, over the input tables by name."""

from odflow.plans.audits_sql import WORKBOOK_CTE
from odflow.plans.silver_sql import _DATE

WORKBOOK_STATIONS_SQL = f"WITH {WORKBOOK_CTE}\nSELECT * FROM info"

LANDING_INVENTORY_SQL = """SELECT DISTINCT path, file_name, size_bytes, modified_at,
  CASE WHEN regexp_full_match(file_name, 'od_[0-9]{6}\\.csv')
    THEN regexp_extract(file_name, '^od_([0-9]{6})\\.csv$', 1) END AS ym
FROM landing_files"""

UNLOADED_FILES_SQL = f"""WITH inv AS ({LANDING_INVENTORY_SQL})
SELECT path, file_name, ym, size_bytes, modified_at FROM inv
WHERE ym IS NOT NULL AND file_name NOT IN (SELECT source_file FROM od_trips_raw)"""

# as_of 2026-07-15: the previous month is 202606.
PREVIOUS_MONTH_SQL = f"""SELECT *, '202606' AS ym FROM od_trips_raw
WHERE strftime({_DATE.format(c='service_date')}, '%Y%m') = '202606'"""

# as_of 2026-07-15: 180 days before 2026-07-01 is in January 2026, so the cutoff is 202601.
MONTH_RETENTION_SQL = """WITH inv AS (SELECT DISTINCT path, file_name FROM landing_files),
tok AS (SELECT path, file_name, replace(replace(file_name, 'od_', ''), '.csv', '') AS token FROM inv),
counts AS (SELECT source_file, count(*) AS n FROM od_trips_raw GROUP BY source_file)
SELECT t.path, t.file_name, t.token, CAST(coalesce(c.n, 0) AS BIGINT) AS rows_removed
FROM tok t LEFT JOIN counts c ON c.source_file = t.file_name
WHERE t.token <> '' AND regexp_full_match(t.token, '[0-9]+') AND t.token < '202601'"""
