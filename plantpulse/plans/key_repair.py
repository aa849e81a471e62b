"""Ids that match nothing as typed, and the known id that each stands for.

Feeds are typed by people: an id in lower case or with a space at its end finds
no partner, and its rows are lost to every report. Such an id is repaired if
exactly one known id is equal to it apart from case and outer white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.text import normalize_text


def unmatched_ids(feed: DataFrame, known: DataFrame, column: str) -> DataFrame:
    """``link, received_id, matched_id, candidates, rows`` for every id of ``feed`` that ``known`` lacks.

    Both tables are reduced to their ids first, so no id is hot in the joins.
    """
    received = feed.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("received_id")).agg(F.count(F.lit(1)).alias("rows"))
    ids = known.select(F.col(column).alias("received_id")).where(F.col("received_id").isNotNull()).distinct()
    lost = received.join(ids, "received_id", "left_anti").withColumn("typed", normalize_text("received_id"))
    alike = ids.groupBy(normalize_text("received_id").alias("typed")).agg(F.count(F.lit(1)).alias("candidates"), F.min("received_id").alias("known_id"))
    return lost.join(alike, "typed", "left").select(
        F.lit(column).alias("link"),
        "received_id",
        F.when(F.col("candidates") == 1, F.col("known_id")).alias("matched_id"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        "rows",
    )


def repaired(feed: DataFrame, repairs: DataFrame, column: str) -> DataFrame:
    """``feed`` with every id in ``column`` that has a repair replaced."""
    fixes = repairs.where((F.col("link") == column) & F.col("matched_id").isNotNull()).select(F.col("received_id").alias(column), "matched_id")
    fixed = feed.join(fixes, column, "left").withColumn(column, F.coalesce("matched_id", column))
    return fixed.select(*feed.columns)
