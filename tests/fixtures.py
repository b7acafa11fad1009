"""Small made-up input tables covering the odd cases, written as Parquet."""

from __future__ import annotations

import datetime
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

T = datetime.datetime

RECEIPT_SCHEMA = pa.schema(
    [
        ("id", pa.int64()),
        ("date_time", pa.string()),
        ("franchise_id", pa.string()),
        ("franchise_name", pa.string()),
        ("restaurant_franchise_id", pa.string()),
        ("country", pa.string()),
        ("city", pa.string()),
        ("lat", pa.float64()),
        ("lng", pa.float64()),
        ("receipt_id", pa.string()),
        ("total_cost", pa.float64()),
        ("discount", pa.float64()),
        ("items_count", pa.int32()),
        ("arrived_at", pa.timestamp("us")),
    ]
)
WEATHER_SCHEMA = pa.schema(
    [("wthr_date", pa.int32()), ("lat", pa.float64()), ("lng", pa.float64()), ("avg_tmpr_c", pa.float64())]
)
LINES_SCHEMA = pa.schema([("line_id", pa.int64()), ("received_at", pa.timestamp("us")), ("value", pa.string())])


def _receipt(i, when, rest, lat, lng, rid, cost, disc, items, arrived, fr="FR-1"):
    return (i, when, fr, f"Name {fr}", rest, "Land", "Town", lat, lng, rid, cost, disc, items, arrived)


# Made-up receipts: three restaurants in two cells, late and repeated records,
# a revised receipt, NULL keys and odd business times.
RECEIPTS = [
    _receipt(1, "2022-06-01 10:00:00", "RES-1", 10.0012, 20.0049, "REC-1", 10.0, 0.1, 2, T(2022, 6, 1, 10, 5)),
    _receipt(2, "2022-06-01 11:00:00", "RES-1", 10.0012, 20.0049, "REC-2", 20.0, 0.0, 12, T(2022, 6, 1, 11, 5)),
    _receipt(2, "2022-06-01 11:00:00", "RES-1", 10.0012, 20.0049, "REC-2", 20.0, 0.0, 12, T(2022, 6, 1, 11, 5)),
    _receipt(3, "2022-06-01 12:00:00", None, 10.0012, 20.0049, "REC-3", 5.0, None, 1, T(2022, 6, 1, 12, 5)),
    _receipt(4, "2022-06-01 13:00:00", "RES-2", 30.005, 40.0, "REC-4", 7.5, 1.5, 4, T(2022, 6, 2, 9, 0)),
    _receipt(5, "2022-06-02 09:00:00", "RES-2", 30.005, 40.0, None, 3.0, 0.0, 0, T(2022, 6, 2, 9, 30)),
    _receipt(6, "2022-06-02 10:00:00", "RES-1", 10.0012, 20.0049, "REC-6", 9.0, 0.2, 3, T(2022, 6, 2, 10, 1)),
    _receipt(7, "2022-06-01 14:00:00", "RES-1", 10.0012, 20.0049, "REC-7", 4.0, 0.0, 1, T(2022, 6, 3, 8, 0)),
    _receipt(8, "2022-05-31 25:00:00", "RES-3", 30.005, 40.0, "REC-8", 11.0, 0.0, 5, T(2022, 6, 3, 9, 0)),
    _receipt(9, "2022-06-02T10:00:00", "RES-3", 30.005, 40.0, "REC-9", 1.0, 0.0, 1, T(2022, 6, 3, 9, 30)),
    _receipt(10, "2021-12-31 23:59:59", "RES-3", 30.005, 40.0, "REC-10", 1.0, 0.0, 1, T(2022, 6, 3, 10, 0)),
    _receipt(11, "2022-06-02 12:00:00", "RES-3", None, 40.0, "REC-11", 1.0, 0.0, 1, T(2022, 6, 4, 10, 0)),
    _receipt(12, "2022-06-03 12:00:00", "RES-1", 10.0012, 20.0049, "REC-12", 6.0, 0.0, 2, T(2022, 6, 4, 10, 30)),
    _receipt(13, "2022-06-01 15:00:00", "RES-1", 10.0012, 20.0049, "REC-1", 12.0, 0.1, 2, T(2022, 6, 4, 11, 0)),
    _receipt(14, None, "RES-1", 10.0012, 20.0049, "REC-14", 6.0, 0.0, 2, T(2022, 6, 4, 12, 0)),
    _receipt(15, "2022-06-02 13:00:00", "RES-4", 50.0, 60.0, "rec-15 ", 8.0, 0.0, 61, T(2022, 6, 4, 13, 0)),
]

# Made-up weather: two readings in one cell-day, NULL, NaN, 0.0 and 25.0.
WEATHER = [
    (20220601, 10.0, 20.0, 21.5),
    (20220601, 10.004, 20.001, 23.5),
    (20220602, 10.0, 20.0, 25.0),
    (20220603, 10.0, 20.0, 0.0),
    (20220601, 30.01, 40.0, float("nan")),
    (20220602, 30.01, 40.0, 26.0),
    (20220602, 30.01, 40.0, 26.0),
    (20220603, 30.01, 40.0, None),
    (20221340, 30.01, 40.0, 20.0),
    (None, 30.01, 40.0, 20.0),
]

# Made-up text lines: one second spans several lines, a repeated line, odd separators.
LINES = [
    (1, T(2022, 6, 15, 8, 0, 0, 100000), "dro Dro dro,"),
    (2, T(2022, 6, 15, 8, 0, 0, 900000), "dro  pe"),
    (2, T(2022, 6, 15, 8, 0, 0, 900000), "dro  pe"),
    (4, T(2022, 6, 15, 8, 0, 1, 0), ""),
    (3, T(2022, 6, 15, 8, 0, 1, 500000), "   "),
    (5, T(2022, 6, 15, 8, 0, 2, 0), "pe\tdro pe "),
    # Composed and decomposed forms of the same accented word.
    (6, T(2022, 6, 15, 8, 0, 2, 300000), " caf\u00e9 cafe\u0301"),
]


def _table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)


def write_tables(folder: str, receipts=RECEIPTS, weather=WEATHER, lines=LINES) -> str:
    """Write the three tables as single Parquet files into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(_table(receipts, RECEIPT_SCHEMA), os.path.join(folder, "receipts.parquet"))
    pq.write_table(_table(weather, WEATHER_SCHEMA), os.path.join(folder, "weather.parquet"))
    pq.write_table(_table(lines, LINES_SCHEMA), os.path.join(folder, "text_lines.parquet"))
    return folder


def write_split(folder: str, rows, schema, key) -> list[str]:
    """Write ``rows`` into one file per distinct ``key(row)``, in key order,
    with increasing modification times, so a file stream reads them in order."""
    os.makedirs(folder, exist_ok=True)
    groups: dict = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    paths = []
    for n, k in enumerate(sorted(groups)):
        path = os.path.join(folder, f"part-{n:04d}.parquet")
        pq.write_table(_table(groups[k], schema), path)
        stamp = time.time() - 1000 + n * 10
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths
