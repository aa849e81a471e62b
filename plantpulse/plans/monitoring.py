"""Data-quality checks on the raw feeds, and volume-drop alerts on the KPI table.

Checks read the raw feeds as received (no parsing, dedupe or filtering) and
count rows, replays included. A failing check is reported, never raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.operators import alerts as alert_ops
from plantpulse.operators import quality as q
from plantpulse.operators.joins import orphan_rows
from plantpulse.sources.feeds import DELIVERIES_RAW, ORDERS_RAW
from plantpulse.operators.ordering import sort_report

DUPLICATE_ORDER_ID = "duplicate_order_id_check"
MISSING_SUPPLIER_ID = "missing_supplier_id_check"
INVALID_ORDER_QUANTITY = "invalid_order_quantity_check"
ORPHAN_DELIVERY = "orphan_delivery_check"

DUPLICATE_DELIVERY_ID = "duplicate_delivery_id_check"
MISSING_ORDER_ID = "missing_order_id_check"
INVALID_DELIVERED_QUANTITY = "invalid_delivered_quantity_check"

UNKNOWN_PLANT_ID = "unknown_plant_id_check"
UNKNOWN_SUPPLIER_ID = "unknown_supplier_id_check"
UNKNOWN_MATERIAL_ID = "unknown_material_id_check"


def order_rules() -> list[q.RowRule]:
    """Row rules of the order feed: missing supplier, non-positive quantity."""
    return [
        q.null_rule(MISSING_SUPPLIER_ID, "supplier_id"),
        q.not_positive_rule(INVALID_ORDER_QUANTITY, "quantity"),
    ]


def order_checks(orders_raw: DataFrame) -> DataFrame:
    """Duplicate order ids, missing suppliers and non-positive quantities, in one pass."""
    return q.table_checks(
        orders_raw, ORDERS_RAW, unique_key="order_id", unique_name=DUPLICATE_ORDER_ID, rules=order_rules()
    )


def order_row_checks(orders_raw: DataFrame) -> DataFrame:
    """Missing suppliers and non-positive quantities alone, counted row by row without grouping."""
    return q.table_checks(orders_raw, ORDERS_RAW, rules=order_rules())


def orphan_delivery_check(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Delivery rows whose order id equals no raw order id (null equals null)."""
    return q.reference_check(deliveries_raw, orders_raw, "order_id", "order_id", ORPHAN_DELIVERY, DELIVERIES_RAW)


def dq_report(orders_raw: DataFrame, deliveries_raw: DataFrame, run_time: str | None = None) -> DataFrame:
    """The four raw-feed checks as a stamped report, in fixed order.

    All four come out of one aggregation: the order rows and the delivery
    rows are grouped together by order id (null as one value), counting per
    id the order rows, the order rows failing each rule and the delivery
    rows. Surplus order rows, rule failures and the delivery rows of ids
    without any order row then add up in a one-row total. One shuffle of
    map-side combined rows, whatever the skew of the ids.
    """
    o = orders_raw.select(
        "order_id",
        F.lit(1).alias("_o"),
        F.col("supplier_id").isNull().cast("int").alias("_ms"),
        (F.col("quantity") <= 0).cast("int").alias("_iq"),
        F.lit(0).alias("_d"),
    )
    d = deliveries_raw.select(
        "order_id", F.lit(0).alias("_o"), F.lit(0).alias("_ms"), F.lit(0).alias("_iq"), F.lit(1).alias("_d")
    )
    per_id = o.unionByName(d).groupBy("order_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("_o", "_ms", "_iq", "_d")]
    )
    totals = per_id.agg(
        F.sum(F.when(F.col("_o") > 0, F.col("_o") - 1)).alias("_dup"),
        F.sum("_ms").alias("_ms"),
        F.sum("_iq").alias("_iq"),
        F.sum(F.when(F.col("_o") == 0, F.col("_d"))).alias("_orph"),
    )
    checks = [
        (DUPLICATE_ORDER_ID, ORDERS_RAW, "_dup"),
        (MISSING_SUPPLIER_ID, ORDERS_RAW, "_ms"),
        (INVALID_ORDER_QUANTITY, ORDERS_RAW, "_iq"),
        (ORPHAN_DELIVERY, DELIVERIES_RAW, "_orph"),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("_order"),
                F.lit(n).alias("check_name"),
                F.lit(t).alias("table_name"),
                F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("failed_count"),
            )
            for i, (n, t, c) in enumerate(checks)
        ]
    )
    return q.report([totals.select(F.inline(rows))], run_time)


def single_check(checks: DataFrame, name: str) -> DataFrame:
    """One check of a check set, with status and without run time."""
    return q.with_status(checks.where(F.col("check_name") == name)).select(*q.CHECK_COLUMNS)


def delivery_dq_checks(deliveries_raw: DataFrame, run_time: str | None = None) -> DataFrame:
    """Delivery-feed checks the order checks leave out: duplicate ids, missing order ids,
    non-positive delivered quantities."""
    checks = q.table_checks(
        deliveries_raw,
        DELIVERIES_RAW,
        unique_key="delivery_id",
        unique_name=DUPLICATE_DELIVERY_ID,
        rules=[
            q.null_rule(MISSING_ORDER_ID, "order_id"),
            q.not_positive_rule(INVALID_DELIVERED_QUANTITY, "delivered_quantity"),
        ],
    )
    return q.report([checks], run_time)


def dimension_reference_check(
    orders_raw: DataFrame,
    plants: DataFrame,
    suppliers: DataFrame,
    materials: DataFrame,
    run_time: str | None = None,
) -> DataFrame:
    """Order rows whose plant, supplier or material id is absent from its reference table.

    Ids are compared by exact text; null ids are not counted. One
    aggregation, no join: the order feed's three id columns are unpivoted
    into (check, id) pairs, unioned with the reference ids, and grouped by
    (check, id), counting order rows and noting whether a reference row is
    present. Partial aggregation combines a hot supplier on the map side.
    """
    checks = [
        (UNKNOWN_PLANT_ID, "plant_id", plants),
        (UNKNOWN_SUPPLIER_ID, "supplier_id", suppliers),
        (UNKNOWN_MATERIAL_ID, "material_id", materials),
    ]
    pairs = orders_raw.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("check"), F.col(c).alias("id")) for n, c, _ in checks])
        )
    ).where(F.col("id").isNotNull())
    used = pairs.select("check", "id", F.lit(1).alias("_c"), F.lit(0).alias("_p"))
    known = None
    for n, c, table in checks:
        part = table.select(F.lit(n).alias("check"), F.col(c).alias("id"), F.lit(0).alias("_c"), F.lit(1).alias("_p"))
        known = part if known is None else known.unionByName(part)
    per_id = used.unionByName(known).groupBy("check", "id").agg(F.sum("_c").alias("n"), F.max("_p").alias("p"))
    unknown = per_id.where(F.col("p") == 0)
    one_row = unknown.agg(
        *[F.sum(F.when(F.col("check") == n, F.col("n"))).alias(f"_r{i}") for i, (n, _, _) in enumerate(checks)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("_order"),
                F.lit(n).alias("check_name"),
                F.lit(ORDERS_RAW).alias("table_name"),
                F.coalesce(F.col(f"_r{i}"), F.lit(0)).cast("bigint").alias("failed_count"),
            )
            for i, (n, _, _) in enumerate(checks)
        ]
    )
    return q.report([one_row.select(F.inline(rows))], run_time)


def orphan_delivery_rows(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """The raw delivery rows the orphan check counts, as received."""
    return orphan_rows(deliveries_raw, orders_raw, "order_id")


def order_volume_change(kpi: DataFrame) -> DataFrame:
    """Change of daily clean order count against the previous KPI row."""
    return sort_report(alert_ops.with_change(kpi, "date", "total_orders"), "date")


def volume_drop_alerts(kpi: DataFrame, threshold: float = -0.4, run_time: str | None = None) -> DataFrame:
    """Alert log of days whose order count fell more than ``-threshold`` below the previous row."""
    changes = alert_ops.with_change(kpi, "date", "total_orders")
    return sort_report(alert_ops.drop_alerts(changes, threshold, run_time), "date")


def calendar_day_volume_alerts(kpi: DataFrame, threshold: float = -0.4, run_time: str | None = None) -> DataFrame:
    """Volume-drop alerts against the previous calendar day; a day without orders counts 0."""
    daily = alert_ops.fill_calendar(kpi, "date", "total_orders")
    changes = alert_ops.with_change(daily, "date", "total_orders")
    return sort_report(alert_ops.drop_alerts(changes, threshold, run_time), "date")


def volume_drop_alerts_by_plant(
    kpi_by_plant: DataFrame, threshold: float = -0.4, run_time: str | None = None
) -> DataFrame:
    """Volume-drop alerts on each plant's own daily series (null plant included)."""
    changes = alert_ops.with_change(kpi_by_plant, "date", "total_orders", by=["plant_id"])
    alerts = alert_ops.drop_alerts(changes, threshold, run_time, by=["plant_id"])
    return alerts.select("plant_id", *alert_ops.ALERT_COLUMNS)
