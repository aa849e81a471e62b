"""Reports on the prepared table: KPIs per plant, supplier and material,
delay distribution, undelivered orders and reference-data enrichment.

Reference tables (plants, suppliers, materials) are joined after the
aggregation wherever the report allows it, so the join sees one row per group
instead of one per order. No broadcast is forced: the reference tables grow
with the business, and the planner broadcasts them only when their measured
size is under the broadcast threshold, using a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.numeric import round_half_even
from plantpulse.functions.time import day_of
from plantpulse.operators.kpi import delivery_kpi_sums, delivery_kpis, kpis_from_sums
from plantpulse.plans.layers import KPI_COLUMNS
from plantpulse.operators.ordering import sort_report

_KPI = ["total_orders", "total_deliveries", "on_time_delivery_rate", "avg_delivery_delay_days"]


def daily_kpi_by_plant(prepared: DataFrame, plants: DataFrame) -> DataFrame:
    """Daily KPIs per (plant, order day), with the plant name; null plant is its own group."""
    kpi = delivery_kpis(prepared.where(F.col("order_day").isNotNull()), ["plant_id", "order_day"])
    names = plants.select("plant_id", "plant_name")
    return kpi.join(names, "plant_id", "left").select("plant_id", "plant_name", F.col("order_day").alias("date"), *_KPI)


def supplier_delivery_performance(prepared: DataFrame, suppliers: DataFrame) -> DataFrame:
    """KPIs per supplier id over the whole period, with the supplier name as stored."""
    kpi = delivery_kpis(prepared, ["supplier_id"])
    names = suppliers.select("supplier_id", "supplier_name")
    return kpi.join(names, "supplier_id", "left").select("supplier_id", "supplier_name", *_KPI)


def material_delivery_performance(prepared: DataFrame, materials: DataFrame) -> DataFrame:
    """KPIs per material id over the whole period, with the material category."""
    kpi = delivery_kpis(prepared, ["material_id"])
    cats = materials.select("material_id", "category")
    return kpi.join(cats, "material_id", "left").select("material_id", "category", *_KPI)


def approx_daily_kpi(prepared: DataFrame) -> DataFrame:
    """Daily KPIs with counts as doubles, for very large feeds.

    Distinct-count sketches are the usual answer to expensive distinct
    counts, but the KPI plan here needs no distinct aggregation at all (see
    ``plantpulse.operators.kpi``): its exact counts cost one pass over
    per-order partial sums, the same as a sketch. Sketches also cannot keep
    a small day within a few percent (one order off in fifteen is 7%), so
    the counts are exact, returned as doubles.
    """
    kpi = delivery_kpis(prepared.where(F.col("order_day").isNotNull()), ["order_day"])
    return (
        kpi.select(
            F.col("order_day").alias("date"),
            F.col("total_orders").cast("double").alias("total_orders"),
            F.col("total_deliveries").cast("double").alias("total_deliveries"),
            "on_time_delivery_rate",
            "avg_delivery_delay_days",
        )
        .select(*KPI_COLUMNS)
        .transform(lambda df: sort_report(df, "date"))
    )


def delivery_delay_histogram(delivery_days: DataFrame) -> DataFrame:
    """Matched deliveries per whole-day delay value, from the rows of ``layers.order_delivery_days``."""
    return (
        delivery_days.where(F.col("deliveries") > 0)
        .groupBy(F.col("delivery_delay_days").alias("delay_days"))
        .agg(F.sum("deliveries").alias("deliveries"))
        .transform(lambda df: sort_report(df, "delay_days"))
    )


def undelivered_orders(orders_clean: DataFrame, deliveries_clean: DataFrame) -> DataFrame:
    """Clean orders without any clean delivery of exactly equal order id text."""
    delivered = deliveries_clean.select("order_id").distinct()
    return orders_clean.join(delivered, "order_id", "left_anti").select(
        "order_id",
        "plant_id",
        "supplier_id",
        day_of("order_date").alias("order_day"),
        "expected_delivery_date",
        "quantity",
        "status",
    )


def orders_with_reference_data(
    prepared: DataFrame, plants: DataFrame, suppliers: DataFrame, materials: DataFrame
) -> DataFrame:
    """Prepared rows with plant, supplier and material attributes (null when unknown).

    Reference ids are unique, so the left joins never change the row count.
    """
    p = plants.select("plant_id", "plant_name", "region")
    s = suppliers.select("supplier_id", "supplier_name", "country_code")
    m = materials.select("material_id", "category")
    return (
        prepared.select("order_id", "delivery_id", "plant_id", "supplier_id", "material_id")
        .join(p, "plant_id", "left")
        .join(s, "supplier_id", "left")
        .join(m, "material_id", "left")
        .select(
            "order_id",
            "delivery_id",
            "plant_id",
            "plant_name",
            "region",
            "supplier_id",
            "supplier_name",
            "country_code",
            "material_id",
            "category",
        )
    )


def inactive_supplier_orders(orders_clean: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Clean orders placed with an inactive supplier, or dated before the supplier was onboarded.

    Supplier ids match by exact text; orders whose supplier is unknown or
    missing are left to the reference checks. ``reason`` is
    ``inactive_supplier`` when the supplier is flagged inactive, otherwise
    ``before_onboarding``.
    """
    s = suppliers.select("supplier_id", "supplier_name", "is_active", "onboarded_at")
    reason = F.when(~F.col("is_active"), F.lit("inactive_supplier")).when(
        F.col("order_date") < F.col("onboarded_at"), F.lit("before_onboarding")
    )
    return (
        orders_clean.select("order_id", "supplier_id", "order_date")
        .join(s, "supplier_id")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("order_id", "supplier_id", "supplier_name", "order_date", "is_active", "onboarded_at", "reason")
    )


def daily_kpi_by_region(prepared: DataFrame, plants: DataFrame) -> DataFrame:
    """Daily KPIs per sales region (from the order's plant) and order day.

    Orders whose plant is missing or unknown form the null region. Additive
    sums are computed per (plant, day) first; the region is then attached to
    those few rows and the sums are combined per (region, day), with the
    same definitions and rounding as the daily KPIs.
    """
    sums = delivery_kpi_sums(prepared.where(F.col("order_day").isNotNull()), ["plant_id", "order_day"])
    with_region = sums.join(plants.select("plant_id", "region"), "plant_id", "left")
    kpi = kpis_from_sums(with_region, ["region", "order_day"])
    return kpi.select("region", F.col("order_day").alias("date"), *_KPI).transform(
        lambda df: sort_report(df, "region", "date")
    )


def order_fulfillment(delivery_days: DataFrame) -> DataFrame:
    """Units delivered against units ordered, for every clean order.

    ``open_quantity`` is negative when more came than was ordered.
    ``on_time_in_full`` is 1 when the deliveries up to the promised day reach
    the ordered quantity. Takes the rows of ``layers.order_delivery_days``.
    """
    delivered, on_time = F.sum("delivered_quantity"), F.sum(F.col("delivered_quantity") * F.col("on_time_flag"))
    return delivery_days.groupBy("order_id", "plant_id", "supplier_id", "order_day", "quantity").agg(
        F.sum("deliveries").alias("deliveries"),
        delivered.alias("delivered_quantity"),
        (F.col("quantity") - delivered).alias("open_quantity"),
        F.max("last_delivery_date").alias("last_delivery_date"),
        (on_time >= F.col("quantity")).cast("int").alias("on_time_in_full"),
    )


def supplier_lead_time_adherence(orders_clean: DataFrame, suppliers: DataFrame, materials: DataFrame) -> DataFrame:
    """Per supplier id, how many orders promise less time than the material's standard lead time.

    Both times are whole calendar days. Orders of materials without a standard
    lead time count in ``total_orders`` only. Orders are counted by supplier,
    material and promised days before the materials are joined.
    """
    promised = F.datediff("expected_delivery_date", "order_date").alias("promised")
    orders = orders_clean.groupBy("supplier_id", "material_id", promised).agg(F.count(F.lit(1)).alias("n"))
    standard = F.col("lead_time_days")

    def count(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    counted = (
        orders.join(materials.select("material_id", "lead_time_days"), "material_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.sum("n").alias("total_orders"),
            count(standard.isNotNull()).alias("compared_orders"),
            count(F.col("promised") < standard).alias("shorter_orders"),
        )
    )
    share = round_half_even(F.try_divide(F.col("shorter_orders"), F.col("compared_orders")), 4)
    return counted.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left").select(
        "supplier_id", "supplier_name", "total_orders", "compared_orders", "shorter_orders", share.alias("shorter_share")
    )
