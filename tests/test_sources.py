"""File readers: export CSV files and station workbooks."""

import os
import tempfile


from conftest import data_dir
from odflow.sources.tables import RAW_FIELDS, RAW_TRIP_COLUMNS, read_raw_csv

# Made-up export rows for the test, one with a quoted comma and quotes.
ROWS = [
    ("20260601", "0740", "start", "ST-1", "1. 가나역", "ST-2", "2. 다라, 공원", "3", "10", "1200"),
    ("20260601", "0745", "start", "ST-2", '2. "마"', "ST-1", "1. 가나역", "1", "5.5", "NaN"),
]


def _csv_line(fields):
    out = []
    for f in fields:
        out.append('"' + f.replace('"', '""') + '"' if ("," in f or '"' in f) else f)
    return ",".join(out)


def test_read_raw_csv_both_charsets_and_orders(spark):
    d = tempfile.mkdtemp(prefix="odflow-csv-")
    header = [k for _, k in RAW_TRIP_COLUMNS]
    legacy = os.path.join(d, "legacy")
    os.makedirs(legacy)
    with open(os.path.join(legacy, "od_202606.csv"), "wb") as f:
        f.write(("\n".join([_csv_line(header)] + [_csv_line(r) for r in ROWS]) + "\n").encode("euc-kr"))
    merged = os.path.join(d, "merged")
    os.makedirs(merged)
    order = [3, 4, 5, 6, 0, 1, 2, 7, 8, 9]
    lines = [_csv_line([header[i] for i in order])] + [_csv_line([r[i] for i in order]) for r in ROWS]
    with open(os.path.join(merged, "od_merged_q2.csv"), "wb") as f:
        f.write(("\ufeff" + "\r\n".join(lines) + "\r\n").encode("utf-8"))
    a = read_raw_csv(spark, legacy, "EUC-KR").collect()
    b = read_raw_csv(spark, merged).collect()
    assert [tuple(r[c] for c in RAW_FIELDS) for r in a] == ROWS
    assert [tuple(r[c] for c in RAW_FIELDS) for r in b] == ROWS
    assert {r.source_file for r in a} == {"od_202606.csv"}


def test_header_names_may_have_blanks(spark):
    d = tempfile.mkdtemp(prefix="odflow-blanks-")
    with open(os.path.join(d, "od_202606.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join([",".join(f" {k} " for _, k in RAW_TRIP_COLUMNS)] + [_csv_line(r) for r in ROWS]) + "\n")
    assert [tuple(r[c] for c in RAW_FIELDS) for r in read_raw_csv(spark, d).collect()] == ROWS


def _column_letter(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(ord("A") + r) + s
    return s
