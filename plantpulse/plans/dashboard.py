"""KPIs at every level that a dashboard shows, from one pass over the orders.

KPI sums of whole orders add up, so each level follows from the sums of a finer
one: orders give every scope by day, and these few rows give months and the
whole period. Rates and means are taken last, from the sums of their own level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.operators.kpi import KPI_COLUMNS, KPI_SUMS, delivery_kpi_sums, kpis_from_sums

#: Scopes beside all orders, with the column that names their members.
SCOPES = {"plant": "plant_id", "supplier": "supplier_id", "material": "material_id"}
DASHBOARD_KEY = ["scope", "member_id", "grain", "period_start"]


def dashboard_kpi(delivery_days: DataFrame) -> DataFrame:
    """KPIs of all orders and of each plant, supplier and material, by day, by month and in all.

    Takes the rows of ``layers.order_delivery_days``. A missing id is a member of
    its own. ``member_id`` is null for all orders, ``period_start`` for the whole period.
    """
    ids = list(SCOPES.values())
    orders = delivery_kpi_sums(delivery_days, [*ids, "order_day"])
    sums = [F.sum(c).alias(c) for c in KPI_SUMS]
    by_day = orders.groupingSets([("order_day",), *[(c, "order_day") for c in ids]], *ids, "order_day").agg(
        *[F.grouping(c).alias(f"no_{c}") for c in ids], *sums
    )
    scope, member = F.lit("all"), F.lit(None).cast("string")
    for name, column in SCOPES.items():
        scope = F.when(F.col(f"no_{column}") == 0, name).otherwise(scope)
        member = F.when(F.col(f"no_{column}") == 0, F.col(column)).otherwise(member)
    by_day = by_day.select(scope.alias("scope"), member.alias("member_id"), "order_day", F.trunc("order_day", "month").alias("month"), *KPI_SUMS)
    keys = ["scope", "member_id"]
    levels = by_day.groupingSets([(*keys, "order_day"), (*keys, "month"), keys], *keys, "order_day", "month").agg(
        F.grouping("order_day").alias("no_day"), F.grouping("month").alias("no_month"), *sums
    )
    grain = F.when(F.col("no_day") == 0, "day").when(F.col("no_month") == 0, "month").otherwise("all")
    named = levels.withColumns({"grain": grain, "period_start": F.coalesce("order_day", "month")})
    return kpis_from_sums(named, DASHBOARD_KEY).select(*DASHBOARD_KEY, *KPI_COLUMNS)
