"""Ordered deduplication: one row per key, chosen by arrival order.

Feeds carry resends (a new offset, changed values) and replays (the same
message again). "Last" means the highest arrival position, never the newest
source update time, so the caller names an explicit, total order column.
Null keys form one group, as in SQL grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _keep_one(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    # row_number() = 1 over a key window plans as a partial WindowGroupLimit
    # before the shuffle, so each map task ships at most one row per key:
    # a hot key (or the null key) does not pile its rows onto one reducer.
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: str = "feed_offset") -> DataFrame:
    """The whole row with the highest ``order_by`` per key (ties: any one)."""
    return _keep_one(df, keys, F.col(order_by).desc())


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str = "feed_offset") -> DataFrame:
    """The whole row with the lowest ``order_by`` per key (ties: any one)."""
    return _keep_one(df, keys, F.col(order_by).asc())


def mark_duplicates(
    df: DataFrame,
    key: str,
    order_by: str = "feed_offset",
    flag: str = "is_duplicate",
) -> DataFrame:
    """Flag every row after the first arrival of its key.

    Exactly one row per key value (one of those at the lowest ``order_by``)
    gets ``False``; all others, including replays of that first message, get
    ``True``. The first position per key comes from a partially aggregated
    ``min`` joined back on the key (adaptive execution splits a skewed join
    partition), so a key holding a large share of the rows is never sorted
    inside one task. Replays sharing a position are numbered within their
    (key, position) group, which stays small however hot the key is.
    """
    first = df.groupBy(key).agg(F.min(order_by).alias("__first"))
    replay = Window.partitionBy(key, order_by).orderBy(F.lit(1))
    ranked = df.withColumn("__rn", F.row_number().over(replay))
    joined = ranked.alias("r").join(first.alias("f"), F.col(f"r.{key}").eqNullSafe(F.col(f"f.{key}")), "left")
    is_dup = (F.col(f"r.{order_by}") != F.col("f.__first")) | (F.col("r.__rn") > 1)
    return joined.select("r.*", is_dup.alias(flag)).drop("__rn")
