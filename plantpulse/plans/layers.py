"""Source, clean, prepared and daily-KPI layers of the order/delivery report.

raw feeds -> source (typed, nothing dropped) -> clean (last-arrived copy per
key, valid rows only, standard labels) -> prepared (orders left-joined to
their deliveries, with delay and flags) -> daily KPI.

Ordering rule of the clean layer: deduplication comes before validation. If
the last-arrived copy of a key is invalid, the key disappears even when an
earlier copy was valid. Deliveries are cleaned before the join, so an order
whose only delivery is invalid counts as undelivered.

Shuffle plan: orders shuffle once, on ``order_id``, for the dedupe, and the
join reuses that partitioning. Deliveries shuffle on ``delivery_id`` for their
dedupe and again on ``order_id`` for the join, except for hot order ids, which
are joined in place (see ``prepared_orders``). Reports that need no single
deliveries count them by order and day before the join (see
``order_delivery_days``), so a hot order id brings one row a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.functions.text import standardize_delivery_status, standardize_order_status
from plantpulse.functions.time import day_of, delay_days, parse_date_exact, parse_timestamp_exact
from plantpulse.operators.dedupe import keep_last
from plantpulse.operators.filters import keep_positive, require_fields
from plantpulse.operators.joins import left_join_suffixed
from plantpulse.operators.kpi import delivery_kpis
from plantpulse.operators.ordering import sort_report

CLEAN_ORDER_COLUMNS = [
    "order_id",
    "plant_id",
    "supplier_id",
    "material_id",
    "order_date",
    "expected_delivery_date",
    "quantity",
    "status",
    "updated_at",
]
CLEAN_DELIVERY_COLUMNS = [
    "delivery_id",
    "order_id",
    "delivery_date",
    "delivered_quantity",
    "delivery_status",
    "updated_at",
]
PREPARED_COLUMNS = [
    "order_id",
    "plant_id",
    "supplier_id",
    "material_id",
    "order_date",
    "expected_delivery_date",
    "quantity",
    "status",
    "updated_at_order",
    "delivery_id",
    "delivery_date",
    "delivered_quantity",
    "delivery_status",
    "updated_at_delivery",
    "delivery_delay_days",
    "on_time_flag",
    "has_delivery",
    "order_day",
]
KPI_COLUMNS = [
    "date",
    "total_orders",
    "total_deliveries",
    "on_time_delivery_rate",
    "avg_delivery_delay_days",
]

ORDER_REQUIRED = ["order_id", "order_date", "expected_delivery_date", "quantity"]
DELIVERY_REQUIRED = ["delivery_id", "order_id", "delivery_date", "delivered_quantity"]


def source_orders(orders_raw: DataFrame) -> DataFrame:
    """Every raw order row, with its three time columns parsed (strict layouts)."""
    return orders_raw.withColumns(
        {
            "order_date": parse_timestamp_exact("order_date"),
            "expected_delivery_date": parse_date_exact("expected_delivery_date"),
            "updated_at": parse_timestamp_exact("updated_at"),
        }
    )


def source_deliveries(deliveries_raw: DataFrame) -> DataFrame:
    """Every raw delivery row, with its two time columns parsed (strict layout)."""
    return deliveries_raw.withColumns(
        {
            "delivery_date": parse_timestamp_exact("delivery_date"),
            "updated_at": parse_timestamp_exact("updated_at"),
        }
    )


def valid_orders(orders_raw: DataFrame) -> DataFrame:
    """The typed rows that hold every required value and a positive quantity."""
    return require_fields(keep_positive(source_orders(orders_raw), "quantity"), ORDER_REQUIRED)


def valid_deliveries(deliveries_raw: DataFrame) -> DataFrame:
    """The typed rows that hold every required value and a positive quantity."""
    return require_fields(keep_positive(source_deliveries(deliveries_raw), "delivered_quantity"), DELIVERY_REQUIRED)


def clean_last_orders(latest: DataFrame) -> DataFrame:
    """Of the last-arrived raw copies, one for each order id, the valid ones with a standard status."""
    return valid_orders(latest).withColumn("status", standardize_order_status("status")).select(*CLEAN_ORDER_COLUMNS)


def clean_last_deliveries(latest: DataFrame) -> DataFrame:
    """Of the last-arrived raw copies, one for each delivery id, the valid ones with a standard status."""
    return valid_deliveries(latest).withColumn("delivery_status", standardize_delivery_status("delivery_status")).select(
        *CLEAN_DELIVERY_COLUMNS
    )


def clean_orders(orders_raw: DataFrame) -> DataFrame:
    """Last-arrived copy per order id, kept only if valid, status standardized.

    Takes raw order rows. The copy is chosen on ``order_id`` and
    ``feed_offset`` alone, so the time columns are parsed only afterwards,
    on the surviving copy of each order (parsing is row-wise, so the result
    is that of parsing first), and by the tasks after the shuffle. Rows with
    a null ``order_id`` would fail validation whatever their arrival order,
    so they are dropped before the dedupe; this changes no result and keeps
    the null group from forming one hot partition.
    """
    return clean_last_orders(keep_last(orders_raw.where(F.col("order_id").isNotNull()), ["order_id"]))


def clean_deliveries(deliveries_raw: DataFrame) -> DataFrame:
    """Last-arrived copy per delivery id, kept only if valid, status standardized.

    Takes raw delivery rows; as for orders, times are parsed after the copy
    is chosen. ``order_id`` stays exactly as received; nothing checks that
    the order exists.
    """
    return clean_last_deliveries(keep_last(deliveries_raw.where(F.col("delivery_id").isNotNull()), ["delivery_id"]))


def prepared_orders(orders_clean: DataFrame, deliveries_clean: DataFrame, skewed: bool = True) -> DataFrame:
    """Clean orders left-joined to clean deliveries on exact ``order_id`` text.

    Adds ``delivery_delay_days`` (floored days from the promised day to the
    delivery; null without one), ``on_time_flag`` (1 when the delay is at most
    0, else 0, also 0 without a delivery), ``has_delivery`` and ``order_day``.
    Deliveries are credited to their order's day. The order ids with the most
    deliveries are joined without a shuffle (see ``left_join_suffixed``), unless
    the caller knows that no order has very many and says so with ``skewed``.
    """
    joined = left_join_suffixed(orders_clean, deliveries_clean, "order_id", ("_order", "_delivery"), left_unique=skewed)
    delay = delay_days("delivery_date", "expected_delivery_date")
    return joined.withColumns(
        {
            "delivery_delay_days": delay,
            "on_time_flag": F.when(delay <= 0, F.lit(1)).otherwise(F.lit(0)),
            "has_delivery": F.col("delivery_id").isNotNull().cast("int"),
            "order_day": day_of("order_date"),
        }
    ).select(*PREPARED_COLUMNS)


def order_delivery_days(orders_clean: DataFrame, deliveries_clean: DataFrame) -> DataFrame:
    """Clean orders left-joined to their deliveries summed by delivery day.

    One row per order and day with a delivery, or one row with 0 ``deliveries``.
    A promised day starts at midnight, so all deliveries of a day have the same
    delay, and KPIs come out as from the prepared table.
    """
    day = day_of("delivery_date").cast("timestamp_ntz")
    days = deliveries_clean.groupBy("order_id", day.alias("delivery_day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("delivered_quantity").alias("delivered_quantity"),
        F.max("delivery_date").alias("last_delivery_date"),
    )
    delay = delay_days("delivery_day", "expected_delivery_date")
    return orders_clean.join(days, "order_id", "left").select(
        "order_id",
        "plant_id",
        "supplier_id",
        "material_id",
        "quantity",
        "expected_delivery_date",
        day_of("order_date").alias("order_day"),
        F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
        F.coalesce("delivered_quantity", F.lit(0)).alias("delivered_quantity"),
        "last_delivery_date",
        delay.alias("delivery_delay_days"),
        F.when(delay <= 0, F.lit(1)).otherwise(F.lit(0)).alias("on_time_flag"),
    )


def daily_kpi(prepared: DataFrame) -> DataFrame:
    """One KPI row per order day present, sorted by date."""
    return (
        delivery_kpis(prepared.where(F.col("order_day").isNotNull()), ["order_day"])
        .withColumnRenamed("order_day", "date")
        .select(*KPI_COLUMNS)
        .transform(lambda df: sort_report(df, "date"))
    )


def prepared_from_raw(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Raw feeds -> prepared table."""
    return prepared_orders(clean_orders(orders_raw), clean_deliveries(deliveries_raw))


PREPARED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("plant_id", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("material_id", T.StringType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("expected_delivery_date", T.TimestampNTZType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at_order", T.TimestampNTZType()),
        T.StructField("delivery_id", T.StringType()),
        T.StructField("delivery_date", T.TimestampNTZType()),
        T.StructField("delivered_quantity", T.LongType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("updated_at_delivery", T.TimestampNTZType()),
        T.StructField("delivery_delay_days", T.LongType()),
        T.StructField("on_time_flag", T.IntegerType()),
        T.StructField("has_delivery", T.IntegerType()),
        T.StructField("order_day", T.DateType()),
    ]
)

KPI_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_deliveries", T.LongType()),
        T.StructField("on_time_delivery_rate", T.DoubleType()),
        T.StructField("avg_delivery_delay_days", T.DoubleType()),
    ]
)
