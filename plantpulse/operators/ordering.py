"""Ordering of small reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def sort_report(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Sort a report that is small by design (one row per day, plant-day or check).

    The rows are gathered into one partition and sorted there. A global
    ``orderBy`` would first sample the data to pick range boundaries, an
    extra job that buys nothing for a few thousand rows. The gathering is
    its own exchange, so the aggregation that produced the report keeps its
    parallelism. Not for feed-sized tables.
    """
    return df.repartition(1).sortWithinPartitions(*cols)
