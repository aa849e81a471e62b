"""How published daily KPIs changed afterwards.

KPIs are published on the first of every month, from all messages landed before.
Instead of computing every publication anew, each copy of an order meets the
deliveries that counted at the same time. What they add to a day is put in when
both count for the first time and taken back when one of them is replaced, and
running totals of these changes give every day's KPIs in every publication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.time import day_of, delay_days
from plantpulse.operators.dedupe import keep_last
from plantpulse.operators.kpi import KPI_COLUMNS, KPI_SUMS, kpis_from_sums
from plantpulse.operators.ordering import sort_report
from plantpulse.plans import layers


def _versions(feed: DataFrame, key: str) -> DataFrame:
    """The copy of every id that each publication took up, with the one that replaced it (``until``)."""
    landed = feed.where(F.col(key).isNotNull()).withColumn("published_on", F.add_months(F.trunc("ingested_at", "month"), 1))
    following = Window.partitionBy(key).orderBy("published_on")  # at most one row for each month
    return keep_last(landed, [key, "published_on"]).withColumn("until", F.lead("published_on").over(following))


def _changes(rows: DataFrame, keys: list[str], **sums: Column) -> DataFrame:
    """``sums`` put in at ``published_on`` and taken back at ``until``, in total for each of ``keys`` and publication."""

    def change(at: str, sign: int) -> Column:
        return F.struct(F.col(at).alias("at"), *[(value.cast("bigint") * sign).alias(name) for name, value in sums.items()])

    both = rows.select(*keys, F.inline(F.array(change("published_on", 1), change("until", -1)))).where(F.col("at").isNotNull())
    return both.groupBy(*keys, "at").agg(*[F.sum(name).alias(name) for name in sums])


def kpi_revision_history(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """``date, revision, published_on`` and the KPIs, for every publication that changed a day's figures.

    A day that loses all its orders has a revision with no orders and no deliveries.
    """
    orders = _versions(orders_raw, "order_id")
    deliveries = layers.valid_deliveries(_versions(deliveries_raw, "delivery_id"))
    day = day_of("delivery_date").cast("timestamp_ntz").alias("delivery_day")
    days = deliveries.groupBy("order_id", day, "published_on", "until").agg(F.count(F.lit(1)).alias("deliveries"))

    valid = layers.valid_orders(orders).select("order_id", "published_on", "until", "expected_delivery_date", day_of("order_date").alias("date"))
    one = F.lit(1)
    # An order without deliveries counts as one row.
    placed = _changes(valid, ["date"], _orders=one, _rows=one)

    o, d = valid.alias("o"), days.alias("d")
    together = o.join(d, "order_id").select(
        "order_id",
        "date",
        F.col("o.published_on").alias("copy"),
        F.greatest("o.published_on", "d.published_on").alias("published_on"),
        F.least("o.until", "d.until").alias("until"),
        "deliveries",
        delay_days("delivery_day", "expected_delivery_date").alias("delay"),
    )
    together = together.where(F.col("until").isNull() | (F.col("published_on") < F.col("until")))
    many, delay = F.col("deliveries"), F.col("delay")
    delivered = _changes(
        together,
        ["order_id", "copy", "date"],
        _deliveries=many,
        _on_time=F.when(delay <= 0, many).otherwise(0),
        _delay_sum=F.coalesce(delay * many, F.lit(0)),
        _delay_n=F.when(delay.isNotNull(), many).otherwise(0),
    )
    so_far = F.sum("_deliveries").over(Window.partitionBy("order_id", "copy").orderBy("at"))
    before = so_far - F.col("_deliveries")
    bare = (so_far == 0).cast("bigint") - (before == 0).cast("bigint")
    delivered = delivered.withColumn("_rows", F.col("_deliveries") + bare)

    by_day = placed.unionByName(delivered.drop("order_id", "copy"), allowMissingColumns=True).withColumnRenamed("at", "published_on")
    by_day = by_day.groupBy("date", "published_on").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in KPI_SUMS])
    until_now = Window.partitionBy("date").orderBy("published_on")
    totals = by_day.select("date", "published_on", *[F.sum(c).over(until_now).alias(c) for c in KPI_SUMS])
    figures = F.struct(*KPI_COLUMNS)
    published = kpis_from_sums(totals, ["date", "published_on"]).withColumn("before", F.lag(figures).over(until_now))
    revised = published.where(~figures.eqNullSafe(F.col("before"))).withColumn("revision", F.row_number().over(until_now).cast("bigint"))
    return sort_report(revised.select("date", "revision", "published_on", *KPI_COLUMNS), "date", "revision")
