"""Keyed merge: the last-arrived row per key over all merged batches.

Merging a batch means appending its rows; which row counts is decided when
the table is read. A row replaces an earlier one only when its arrival
position is strictly higher; an equal or lower position changes nothing, so
replays and re-processed batches are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.sources.versioned import VERSION


def latest_copies(history: DataFrame, key: str, order_by: str = "feed_offset") -> DataFrame:
    """Per non-null ``key``, the row with the highest ``order_by``; on a tie, the one merged first.

    ``history`` has the merge number of each row in ``v``, which the result
    drops. One shuffle on the key; the partial row-number limit keeps at most
    one row per key per map task.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_by).desc(), F.col(VERSION))
    ranked = history.where(F.col(key).isNotNull()).withColumn("__rn", F.row_number().over(w))
    return ranked.where(F.col("__rn") == 1).drop("__rn", VERSION)
