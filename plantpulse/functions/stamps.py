"""Run stamps: one wall-clock time, to the second, on every row of a report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def run_time_text(now: datetime | None = None) -> str:
    """The run time as ``yyyy-MM-dd HH:mm:ss`` text, taken once on the driver."""
    return (now or datetime.now()).strftime(RUN_TIME_FORMAT)


def run_stamp(run_time: str | None = None) -> Column:
    """A constant column holding the run time.

    With ``run_time`` given, that text is used (so several reports of one run
    share it). Otherwise the query's own current time is used, which Spark
    evaluates once per query, so every row carries the same value.
    """
    if run_time is not None:
        return F.lit(run_time)
    return F.date_format(F.localtimestamp(), "yyyy-MM-dd HH:mm:ss")
