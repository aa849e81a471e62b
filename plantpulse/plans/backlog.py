"""Orders that wait for a delivery, and units still owed, at the end of every day.

Orders are never compared with days. Each order says on which days the numbers
change and by how much; the changes are added up by plant and day, and a running
total over these few rows gives the state on every day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.time import day_of
from plantpulse.operators.ordering import sort_report

_COUNTS = ["waiting_orders", "overdue_orders", "open_units"]


def _change(day: Column, waiting: int = 0, overdue: int = 0, units: Column | None = None) -> Column:
    values = [F.lit(waiting), F.lit(overdue), F.lit(0) if units is None else units]
    return F.struct(day.alias("date"), *[v.cast("long").alias(c) for v, c in zip(values, _COUNTS)])


def daily_order_backlog(delivery_days: DataFrame) -> DataFrame:
    """``plant_id, date`` with waiting orders, overdue ones and open units, for every plant and day with orders.

    Takes the rows of ``layers.order_delivery_days``. An order waits until its
    first delivery and is overdue from the day after the promised one. Units
    delivered beyond an order's quantity do not count for other orders.
    """
    arrived = F.greatest(day_of("last_delivery_date"), "order_day")
    rows = delivery_days.withColumn("arrived", F.when(F.col("deliveries") > 0, arrived))
    so_far = Window.partitionBy("order_id").orderBy("arrived")  # one row for each day with a delivery
    before = F.coalesce(F.sum("delivered_quantity").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumns({"number": F.row_number().over(so_far), "before": before})

    owed_before = F.greatest(F.col("quantity") - F.col("before"), F.lit(0))
    owed_after = F.greatest(F.col("quantity") - F.col("before") - F.col("delivered_quantity"), F.lit(0))
    late = F.greatest("order_day", F.date_add(day_of("expected_delivery_date"), 1))
    was_late = F.col("arrived").isNull() | (late < F.col("arrived"))
    start = F.array(
        _change(F.col("order_day"), waiting=1, units=F.col("quantity")),
        _change(F.col("arrived"), waiting=-1),
        _change(F.when(was_late, late), overdue=1),
        _change(F.when(was_late, F.col("arrived")), overdue=-1),
    )
    delivery = F.array(_change(F.col("arrived"), units=owed_after - owed_before))
    changes = rows.select("plant_id", F.inline(F.when(F.col("number") == 1, F.concat(start, delivery)).otherwise(delivery)))

    days = delivery_days.agg(F.collect_set("order_day").alias("days")).scalar()  # one value for each calendar day
    report = delivery_days.select("plant_id").distinct().select("plant_id", F.explode(days).alias("date"), *[F.lit(0).cast("long").alias(c) for c in _COUNTS])
    all_rows = changes.where(F.col("date").isNotNull()).withColumn("shown", F.lit(False)).unionByName(report.withColumn("shown", F.lit(True)))
    by_day = all_rows.groupBy("plant_id", "date").agg(*[F.sum(c).alias(c) for c in _COUNTS], F.max("shown").alias("shown"))
    until = Window.partitionBy("plant_id").orderBy("date")
    totals = by_day.select("plant_id", "date", "shown", *[F.sum(c).over(until).alias(c) for c in _COUNTS])
    return sort_report(totals.where("shown").drop("shown"), "plant_id", "date")
