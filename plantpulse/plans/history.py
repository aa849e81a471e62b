"""What became of the feed messages: versions of every order, and an account of all raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.text import standardize_order_status
from plantpulse.plans import layers
from plantpulse.plans.diagnostics import delivery_rejects, order_rejects
from plantpulse.sources.feeds import DELIVERIES_RAW, ORDERS_RAW

#: Order values whose change starts a new version.
VERSIONED = ["plant_id", "supplier_id", "material_id", "order_date", "expected_delivery_date", "quantity", "status"]
#: Feed positions that one task looks through for one order, as a power of two.
BLOCK_BITS = 20


def order_change_history(orders_raw: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Every version of every order, with the landing times between which it held.

    A version starts with the first message of an order and with each message
    whose values differ from those of the message before; replays therefore
    start none. Messages are compared within blocks of feed positions, and
    blocks by their first and last messages, so that an order with very many
    messages is spread over tasks.
    """
    keyed = layers.source_orders(orders_raw.where(F.col("order_id").isNotNull()))
    rows = keyed.withColumn("status", standardize_order_status("status")).select(
        "order_id",
        F.shiftright("feed_offset", block_bits).alias("block"),
        "feed_offset",
        "ingested_at",
        F.struct(*VERSIONED).alias("now"),
    )
    inside = Window.partitionBy("order_id", "block").orderBy("feed_offset")
    rows = rows.select("*", F.lag("now").over(inside).alias("last"), F.row_number().over(inside).alias("nth"))
    heads_and_changes = rows.where((F.col("nth") == 1) | ~F.col("now").eqNullSafe(F.col("last")))

    # One row for each block: a later change, if any, is also its latest value.
    blocks = heads_and_changes.groupBy("order_id", "block").agg(
        F.min_by("now", "feed_offset").alias("head"),
        F.max_by("now", "feed_offset").alias("tail"),
        F.min("ingested_at").alias("head_from"),
        F.min(F.when(F.col("nth") > 1, F.col("ingested_at"))).alias("change_from"),
        F.count_if(F.col("nth") > 1).alias("changes"),
    )
    up, down = (Window.partitionBy("order_id").orderBy(o) for o in (F.asc("block"), F.desc("block")))
    earlier, later = (w.rowsBetween(Window.unboundedPreceding, -1) for w in (up, down))
    blocks = blocks.withColumn("head_starts", ~F.col("head").eqNullSafe(F.lag("tail").over(up)))
    first_from = F.when(F.col("head_starts"), F.col("head_from")).otherwise(F.col("change_from"))
    versions = F.col("changes") + F.col("head_starts").cast("long")
    blocks = blocks.select(
        "order_id",
        "block",
        "head_starts",
        F.coalesce(F.sum(versions).over(earlier), F.lit(0)).alias("before"),
        F.last(first_from, ignorenulls=True).over(later).alias("next_from"),
    )
    started = heads_and_changes.join(blocks, ["order_id", "block"]).where((F.col("nth") > 1) | F.col("head_starts"))
    valid_to = F.coalesce(F.lead("ingested_at").over(inside), F.col("next_from"))
    last_in_block = F.lead("feed_offset").over(inside).isNull()
    return started.select(
        "order_id",
        (F.col("before") + F.row_number().over(inside)).alias("version"),
        *[F.col(f"now.{c}") for c in VERSIONED],
        F.col("ingested_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        (last_in_block & F.col("next_from").isNull()).alias("is_current"),
    )


def _outcomes(counts: DataFrame, table: str) -> DataFrame:
    """One row of counts as rows of table, outcome and count."""
    long = counts.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts.columns])
    return long.unpivot([], long.columns, "outcome", "rows").select(F.lit(table).alias("table_name"), "outcome", "rows")


def _repeats(raw: DataFrame, key: str) -> DataFrame:
    """Rows that repeat a message, and messages that a later one of their key replaces."""
    messages = raw.groupBy(key, "feed_offset").agg(F.count(F.lit(1)).alias("copies"))
    keys = messages.groupBy(key).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("messages"))
    return keys.agg(
        F.sum(F.col("copies") - F.col("messages")).alias("replay"),
        F.sum(F.when(F.col(key).isNotNull(), F.col("messages") - 1)).alias("superseded"),
    )


def feed_reconciliation_report(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """How many raw rows of both feeds reached the prepared table, and where the others were lost.

    Every raw row counts under one outcome, so the counts of a feed sum to its
    rows. Valid deliveries are set against order ids by grouping, not by a join,
    which keeps an order with very many deliveries out of a single task.
    """
    orders, deliveries = layers.clean_orders(orders_raw), layers.clean_deliveries(deliveries_raw)

    def ids(rows: DataFrame, delivered: int, known: int, valid: int) -> DataFrame:
        return rows.select("order_id", F.lit(delivered).alias("n"), F.lit(known).alias("known"), F.lit(valid).alias("valid"))

    per_order = (
        ids(deliveries, 1, 0, 0)
        .unionByName(ids(orders_raw, 0, 1, 0))
        .unionByName(ids(orders, 0, 1, 1))
        .groupBy("order_id")
        .agg(F.sum("n").alias("n"), F.max("known").alias("known"), F.max("valid").alias("valid"))
    )
    matched = per_order.agg(
        F.sum(F.when(F.col("known") == 0, F.col("n"))).alias("order_missing"),
        F.sum(F.when((F.col("known") == 1) & (F.col("valid") == 0), F.col("n"))).alias("order_invalid"),
        F.sum(F.when(F.col("valid") == 1, F.col("n"))).alias("prepared"),
    )
    rejected = F.count(F.lit(1)).alias("rejected")
    parts = [
        _outcomes(_repeats(orders_raw, "order_id"), ORDERS_RAW),
        _outcomes(order_rejects(orders_raw).agg(rejected), ORDERS_RAW),
        _outcomes(orders.agg(F.count(F.lit(1)).alias("prepared")), ORDERS_RAW),
        _outcomes(_repeats(deliveries_raw, "delivery_id"), DELIVERIES_RAW),
        _outcomes(delivery_rejects(deliveries_raw).agg(rejected), DELIVERIES_RAW),
        _outcomes(matched, DELIVERIES_RAW),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
