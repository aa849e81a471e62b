"""Daily KPIs that stop changing once their day is closed.

A day closes ``allowance_days`` after its end. Its KPIs are the daily KPIs of
exactly the rows that had landed by then: a row that lands later changes
nothing on that day, not even as a newer copy of a row that was in time. An
order that a late copy moves to another day stays counted on the closed day
and counts on its new day as well, if that one is still open.

The rule looks at landing times only, so the result does not depend on how
the feeds were cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.time import day_of, parse_timestamp_exact
from plantpulse.operators.dedupe import keep_last
from plantpulse.plans import layers


def closing_time(day: str, allowance_days: int) -> Column:
    """The first moment at which a row is too late for ``day``."""
    return F.date_add(F.col(day), 1 + allowance_days).cast("timestamp_ntz")


def _in_force(feed: DataFrame, days: DataFrame, key: str, allowance_days: int) -> DataFrame:
    """For each (``key``, ``day``) of ``days``, the last copy that landed before the day closed."""
    landed = feed.join(days, key).where(F.col("ingested_at") < closing_time("day", allowance_days))
    return keep_last(landed, [key, "day"])


def kpi_at_closing(
    orders_raw: DataFrame, deliveries_raw: DataFrame, allowance_days: int, closing_after: str | None = None
) -> DataFrame:
    """Daily KPIs from the rows that landed before each day's closing time.

    ``closing_after`` (a landing time as text) leaves out the days that had
    closed by then.
    """
    order_days = (
        orders_raw.where(F.col("order_id").isNotNull())
        .select("order_id", day_of(parse_timestamp_exact("order_date")).alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    if closing_after is not None:
        still_open = closing_time("day", allowance_days) > F.lit(closing_after).cast("timestamp_ntz")
        order_days = order_days.where(still_open)
    orders = _in_force(orders_raw, order_days, "order_id", allowance_days).where(
        day_of(parse_timestamp_exact("order_date")) == F.col("day")
    )
    delivery_days = (
        deliveries_raw.where(F.col("delivery_id").isNotNull())
        .join(order_days, "order_id")
        .select("delivery_id", "day")
        .distinct()
    )
    deliveries = _in_force(deliveries_raw, delivery_days, "delivery_id", allowance_days)

    # An id can count on several days, with another copy on each: the day becomes part of the id.
    def on_day(key: str) -> Column:
        return F.concat_ws(" ", F.col("day").cast("string"), F.col(key))

    orders = layers.clean_last_orders(orders.withColumn("order_id", on_day("order_id")))
    deliveries = layers.clean_last_deliveries(
        deliveries.where(F.col("order_id").isNotNull()).withColumns(
            {"order_id": on_day("order_id"), "delivery_id": on_day("delivery_id")}
        )
    )
    return layers.daily_kpi(layers.order_delivery_days(orders, deliveries))
