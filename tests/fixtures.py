"""Small hand-built feeds with one planted case per row (all values made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from plantpulse.sources.feeds import DELIVERIES_RAW_SCHEMA, ORDERS_RAW_SCHEMA
from plantpulse.sources.versioned import VersionedTable

_T0 = datetime(2024, 1, 10, 0, 0, 0)

# offset, order_id, supplier_id, order_date, expected_delivery_date, quantity, status
ORDER_ROWS = [
    (1, "A", "S1", "2024-01-01 08:00:00", "2024-01-05", 10, "Open"),  # superseded by offset 6
    (2, "B", None, "2024-01-01 09:00:00", "2024-01-05", 5, " created "),  # missing supplier kept
    (3, "C", "S1", "2024-01-01 10:00:00", "2024-01-05", 7, "Open"),  # valid but superseded
    (4, "C", "S1", "2024-01-01 10:00:00", "2024-01-05", -7, "Open"),  # invalid last copy removes C
    (5, "D", "S2", "2024-01-01 11:00:00", "2024-01-05", 3, "IN_PROGRESS"),  # undelivered, unknown status
    (6, "A", "S2", "2024-01-01 08:00:00", "2024-01-05", 20, "In Progress"),  # last copy wins
    (7, "E", "S2", "bad", "2024-01-05", 1, "Open"),  # unparseable date
    (8, "F", "S2", "2024-01-03 08:00:00", "2024-01-06", 4, None),  # follows a skipped day
    (9, "G", "S2", "2024-01-03 09:00:00", "2024-01-06", None, "Open"),  # dropped, no DQ failure
    (10, None, "S2", "2024-01-03 10:00:00", "2024-01-06", 2, "Open"),  # missing key
    (11, None, "S2", "2024-01-03 11:00:00", "2024-01-06", 0, "Open"),  # duplicate missing key; zero
]

# offset, delivery_id, order_id, delivery_date, delivered_quantity, delivery_status
DELIVERY_ROWS = [
    (1, "d1", "A", "2024-01-04 23:00:00", 5, "Late"),  # -1 hour floors to -1 day
    (2, "d2", "A", "2024-01-07 07:00:00", 5, "On Time"),  # join fan-out
    (3, "d3", "B", "2024-01-09 10:00:00", 5, "Complete"),  # superseded
    (4, "d3", "B", "2024-01-05 20:00:00", 5, "ONTIME"),  # same day is on time
    (5, "d4", "C", "2024-01-05 10:00:00", 7, "Delivered"),  # lost, yet not an orphan
    (6, "d5", "F", "2024-01-06 10:00:00", -4, "Delivered"),  # leaves F undelivered
    (7, "d6", "Z", "2024-01-06 10:00:00", 1, "completed"),  # orphan
    (8, "d7", None, "2024-01-06 10:00:00", 1, "Delivered"),  # matches the missing order key
]


def orders_df(spark: SparkSession, rows=ORDER_ROWS) -> DataFrame:
    data = [
        (oid, "PLT01", sup, "MAT00001", od, ed, q, st, od if od != "bad" else None, off, _T0 + timedelta(seconds=off))
        for off, oid, sup, od, ed, q, st in rows
    ]
    return spark.createDataFrame(data, ORDERS_RAW_SCHEMA)


def deliveries_df(spark: SparkSession, rows=DELIVERY_ROWS) -> DataFrame:
    data = [
        (did, oid, dd, q, st, dd, off, _T0 + timedelta(seconds=off)) for off, did, oid, dd, q, st in rows
    ]
    return spark.createDataFrame(data, DELIVERIES_RAW_SCHEMA)


def spoil_other_buckets(table: VersionedTable, keys: DataFrame) -> None:
    """Make all files of a state table unreadable but those that may hold ``keys``, to show that no others are read."""
    needed = {f"bucket={r[0]}" for r in keys.select(table._bucket()).collect()}
    files = [f for f in Path(table.path).glob("v=*/bucket=*/*.parquet") if f.parent.name not in needed]
    assert files
    for file in files:
        file.write_text("not a table")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
