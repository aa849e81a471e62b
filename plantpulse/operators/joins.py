"""Joins: suffixed left join and null-safe orphan detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with the most right-side rows that are joined without a shuffle.
HOT_KEYS = 10_000


def left_join_suffixed(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str] = ("_left", "_right"),
    left_unique: bool = False,
    hot_keys: int = HOT_KEYS,
) -> DataFrame:
    """Left outer equi-join on one key column.

    The key appears once, first; other column names present on both sides
    get the suffixes. A left row with several matches fans out, one without
    any keeps null right columns, and right rows without a left match
    vanish.

    When ``left`` holds each key at most once, the ``hot_keys`` keys with the
    most right rows are joined in place against a broadcast of their left
    rows, so no task receives all rows of a hot key. The broadcast holds at
    most that many rows at every data size, and any other key has less than
    one in ``hot_keys`` of the right rows.
    """
    clash = (set(left.columns) & set(right.columns)) - {on}
    left = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    right = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    if not left_unique:
        return left.join(right, on, "left")

    counts = right.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("__n"))
    hot = F.broadcast(counts.orderBy(F.desc("__n"), on).limit(hot_keys).select(on))
    others = left.join(hot, on, "left_anti").join(right.join(hot, on, "left_anti"), on, "left")
    hot_rows = right.join(F.broadcast(left.join(hot, on, "left_semi")), on)
    return others.unionByName(hot_rows)


def key_presence(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Per key value (null as one value): ``child_rows`` and ``in_parent`` (0/1).

    Computed by grouping the union of both key columns, not by a join:
    grouping treats null keys as equal (the null-safe rule), and partial
    aggregation combines a hot key on the map side, so no task receives all
    rows of one key.
    """
    parent_key = parent_key or child_key
    c = child.select(F.col(child_key).alias("__k"), F.lit(1).alias("__c"), F.lit(0).alias("__p"))
    p = parent.select(F.col(parent_key).alias("__k"), F.lit(0).alias("__c"), F.lit(1).alias("__p"))
    return c.unionByName(p).groupBy("__k").agg(
        F.sum("__c").cast("bigint").alias("child_rows"), F.max("__p").alias("in_parent")
    )


def orphan_rows(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key equals no parent key by exact value.

    Null matches null: a child with a null key is an orphan only if no parent
    row has a null key. The orphan keys come from ``key_presence``; the child
    rows are then kept by a null-safe semi-join with those keys (adaptive
    execution splits a skewed child partition).
    """
    orphan_keys = key_presence(child, parent, child_key, parent_key).where(
        (F.col("in_parent") == 0) & (F.col("child_rows") > 0)
    )
    return child.join(orphan_keys, F.col(child_key).eqNullSafe(F.col("__k")), "left_semi")
