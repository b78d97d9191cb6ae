"""The station workbook.

A workbook's first sheet is handled as one row per sheet row with its cells by
position (``row_no``, ``col_0`` .. ``col_9``); :func:`sheet_stations` turns it
into station rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions import parsing as P

HEADER_ROWS = 5
# Positions of the cells that are kept: number, name, district, lat, lon, docks.
STATION_CELLS = {"station_no": 0, "station_name": 1, "district": 2, "lat": 4, "lon": 5, "dock_count": 8}


def sheet_stations(sheet: DataFrame, skip_rows: int = HEADER_ROWS) -> DataFrame:
    """Station rows of a sheet: header rows skipped, cells picked by position and
    the join key built from the cleaned station number.

    A number written as 102, ' 102 ' or 102.0 gives ST-102; rows whose number
    is blank, missing or not a number (spacers, notes) are dropped.
    """
    number = P.sheet_station_number(F.col("col_0"))
    rows = sheet.filter(F.col("row_no") >= skip_rows).select(
        number.alias("station_no"), *[F.col(f"col_{i}").alias(n) for n, i in STATION_CELLS.items() if i != 0])
    rows = rows.filter(F.col("station_no").isNotNull())
    return rows.select(P.station_key(F.col("station_no")).alias("station_id"), "station_no", "station_name",
                       "district", "lat", "lon", "dock_count")
