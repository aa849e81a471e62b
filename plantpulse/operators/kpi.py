"""Delivery KPIs over the prepared order/delivery table.

Every KPI is defined on the prepared table, which has one row per (clean
order, matching clean delivery) and one row for an undelivered order:

* ``total_orders``: distinct orders in the group;
* ``total_deliveries``: distinct non-null deliveries;
* ``on_time_delivery_rate``: mean of ``on_time_flag`` over all rows, so an
  undelivered order counts as 0 and an order with k deliveries counts k
  times; rounded to 4 places;
* ``avg_delivery_delay_days``: mean delay over rows with a delivery, rounded
  to 2 places; null when there is none.

The aggregation runs in two levels. The first reduces the prepared rows to
one row per order with additive partial sums; it is partially aggregated on
the map side, so even an order holding a large share of the deliveries ships
one partial row per task. The second groups those by the report keys with
ordinary partial and final aggregation. No distinct aggregate (and no
``Expand``) is needed: an order id occurs in one group only, and a delivery
id occurs in at most one prepared row because deliveries are deduplicated
and orders are unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.numeric import round_half_even

KPI_COLUMNS = ["total_orders", "total_deliveries", "on_time_delivery_rate", "avg_delivery_delay_days"]
KPI_SUMS = ["_orders", "_deliveries", "_rows", "_on_time", "_delay_sum", "_delay_n"]


def delivery_kpi_sums(prepared: DataFrame, by: Sequence[str]) -> DataFrame:
    """Additive KPI sums per group of order attributes ``by``.

    Columns ``_orders``, ``_deliveries``, ``_rows``, ``_on_time``,
    ``_delay_sum`` and ``_delay_n``: summing them over finer groups gives
    those of a coarser group, because an order belongs to one group.
    Rows may stand for several deliveries with one delay, as the column
    ``deliveries`` then tells.
    """
    many = F.col("deliveries" if "deliveries" in prepared.columns else "has_delivery")
    delay = F.col("delivery_delay_days")
    per_order = prepared.groupBy("order_id", *by).agg(
        F.sum(many).alias("_deliveries"),
        F.sum(F.greatest(many, F.lit(1))).alias("_rows"),
        F.sum(F.col("on_time_flag") * many).alias("_on_time"),
        F.sum(delay * many).alias("_delay_sum"),
        F.sum(F.when(delay.isNotNull(), many).otherwise(0)).alias("_delay_n"),
    )
    return per_order.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_orders"),
        *[F.sum(c).alias(c) for c in KPI_SUMS[1:]],
    )


def kpis_from_sums(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    """Finish KPI columns per ``by`` from additive sums (summing finer groups first)."""
    return sums.groupBy(*by).agg(
        F.sum("_orders").cast("bigint").alias("total_orders"),
        F.sum("_deliveries").cast("bigint").alias("total_deliveries"),
        round_half_even(F.try_divide(F.sum("_on_time"), F.sum("_rows")), 4).alias("on_time_delivery_rate"),
        round_half_even(F.try_divide(F.sum("_delay_sum"), F.sum("_delay_n")), 2).alias(
            "avg_delivery_delay_days"
        ),
    )


def delivery_kpis(prepared: DataFrame, by: Sequence[str]) -> DataFrame:
    """KPI columns per group of order attributes ``by`` (e.g. order day, plant).

    ``by`` must hold attributes of the order (constant across its rows).
    Finishing runs on data already grouped by ``by``, so it adds no shuffle.
    """
    return kpis_from_sums(delivery_kpi_sums(prepared, by), by)
