"""How many suppliers and materials were ordered lately, without counting ids again.

Each day keeps a sketch of the ids on its orders. Sketches of several days can be
merged, so any period is counted from a few kilobytes a day, however many orders
those days had, and a new day costs only its own orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.time import day_of
from plantpulse.operators.ordering import sort_report

#: Sketches have 2^13 registers: a standard error of about 1%, and next to none below a thousand ids.
SKETCH_BITS = 13
SKETCHED = {"active_suppliers": "supplier_id", "active_materials": "material_id"}


def daily_id_sketches(orders_clean: DataFrame) -> DataFrame:
    """``date``, ``total_orders`` and a sketch of the ids of each kind, for every day with orders."""
    sketches = [F.hll_sketch_agg(column, SKETCH_BITS).alias(name) for name, column in SKETCHED.items()]
    return orders_clean.groupBy(day_of("order_date").alias("date")).agg(F.count(F.lit(1)).alias("total_orders"), *sketches)


def active_in_period(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Orders and estimated distinct ids of the ``days`` calendar days up to each day of ``sketches``."""
    ends = F.posexplode(F.sequence("date", F.date_add("date", days - 1))).alias("ago", "end")
    periods = sketches.select("*", ends).groupBy(F.col("end").alias("date"))
    merged = periods.agg(
        F.min("ago").alias("ago"),
        F.sum("total_orders").alias("total_orders"),
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).cast("double").alias(name) for name in SKETCHED],
    )
    return sort_report(merged.where(F.col("ago") == 0).drop("ago"), "date")
