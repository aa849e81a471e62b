"""Defect-detection audit: do the data-quality checks count what was planted?

Given a defect-free order/delivery feed pair (no repeated order ids, every
supplier present, positive quantities, every delivery matching an order),
plant resent copies, blanked suppliers and negative quantities in the orders
(in that order) and orphan deliveries in the deliveries, run the four report
checks on the result and compare each count with the number planted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import defects
from plantpulse.plans import defect_presets as dp
from plantpulse.plans import monitoring as mon


def defect_detection_audit(orders_feed: DataFrame, deliveries_feed: DataFrame) -> DataFrame:
    """One row per report check: planted, failed_count and caught (planted == failed_count)."""
    spark: SparkSession = orders_feed.sparkSession
    o = dp.distinct_messages(orders_feed)
    o, copies = defects.inject_duplicates(o, dp.OFFSET, 0.03, 42)
    # Blanking only counts where the supplier was present before.
    before = o
    o, _ = defects.inject_nulls(o, dp.OFFSET, "supplier_id", 0.02, 43)
    blanked = (
        o.alias("a")
        .join(before.alias("b"), dp.OFFSET)
        .where(F.col("a.supplier_id").isNull() & F.col("b.supplier_id").isNotNull())
    )
    before = o
    o, _ = defects.inject_negatives(o, dp.OFFSET, "quantity", 0.01, 44)
    negated = (
        o.alias("a")
        .join(before.alias("b"), dp.OFFSET)
        .where((F.col("a.quantity") <= 0) & (F.col("b.quantity") > 0))
    )
    d, orphans = dp.inject_orphan_deliveries(deliveries_feed, orders_feed)
    planted = spark.createDataFrame(
        [
            (mon.DUPLICATE_ORDER_ID, copies),
            (mon.MISSING_SUPPLIER_ID, blanked.count()),
            (mon.INVALID_ORDER_QUANTITY, negated.count()),
            (mon.ORPHAN_DELIVERY, orphans),
        ],
        "check_name string, planted bigint",
    )
    checks = mon.dq_report(o, d).select("check_name", "failed_count")
    return planted.join(checks, "check_name").select(
        "check_name", "planted", "failed_count", (F.col("planted") == F.col("failed_count")).alias("caught")
    )
