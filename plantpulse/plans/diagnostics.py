"""Diagnostics of the raw feeds: labels, parse failures, repeats, rejects, lag.

These explain the numbers of the clean layer and the checks: which labels
fall outside the vocabularies, which time values fail to parse, which ids
repeat and how, which messages the clean layer quarantines and why, and how
late rows land.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from plantpulse.functions.text import UNKNOWN, standardize_delivery_status, standardize_order_status
from plantpulse.functions.time import elapsed_days_floor, parse_date_exact, parse_timestamp_exact
from plantpulse.operators.dedupe import keep_first, keep_last, mark_duplicates
from plantpulse.sources.feeds import (
    DELIVERIES_RAW,
    DELIVERIES_RAW_SCHEMA,
    ORDERS_RAW,
    ORDERS_RAW_SCHEMA,
)

ORDER_RAW_COLUMNS = ORDERS_RAW_SCHEMA.fieldNames()
DELIVERY_RAW_COLUMNS = DELIVERIES_RAW_SCHEMA.fieldNames()


# -- ordered dedupe of the raw feeds -----------------------------------------


def dedupe_orders_keep_last(orders_raw: DataFrame) -> DataFrame:
    """One raw row per order id (null ids as one group): the last-arrived copy, unchanged."""
    return keep_last(orders_raw, ["order_id"]).select(*ORDER_RAW_COLUMNS)


def dedupe_orders_keep_first(orders_raw: DataFrame) -> DataFrame:
    """One raw row per order id (null ids as one group): the first-arrived copy, unchanged."""
    return keep_first(orders_raw, ["order_id"]).select(*ORDER_RAW_COLUMNS)


def dedupe_deliveries_keep_last(deliveries_raw: DataFrame) -> DataFrame:
    """One raw row per delivery id (null ids as one group): the last-arrived copy, unchanged."""
    return keep_last(deliveries_raw, ["delivery_id"]).select(*DELIVERY_RAW_COLUMNS)


def mark_duplicate_orders(orders_raw: DataFrame) -> DataFrame:
    """Every raw order row with ``is_duplicate``: true after the first arrival of its id."""
    return mark_duplicates(orders_raw.select("order_id", "feed_offset"), "order_id").select(
        "order_id", "feed_offset", "is_duplicate"
    )


# -- label standardization ----------------------------------------------------


def _label_counts(df: DataFrame, col: str) -> DataFrame:
    # Count per distinct raw label first (map-side combined), then standardize
    # only the handful of distinct labels.
    return df.groupBy(F.col(col).alias("raw_status")).agg(F.count(F.lit(1)).alias("row_count"))


def standardize_order_status_map(orders_raw: DataFrame) -> DataFrame:
    """Each distinct raw order status label, its standard value and its row count."""
    return _label_counts(orders_raw, "status").select(
        "raw_status", standardize_order_status("raw_status").alias("standard_status"), "row_count"
    )


def standardize_delivery_status_map(deliveries_raw: DataFrame) -> DataFrame:
    """Each distinct raw delivery status label, its standard value and its row count."""
    return _label_counts(deliveries_raw, "delivery_status").select(
        "raw_status", standardize_delivery_status("raw_status").alias("standard_status"), "row_count"
    )


def unknown_status_values(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Raw labels of either feed that standardize to UNKNOWN, with row counts."""
    o = standardize_order_status_map(orders_raw).select(
        F.lit(ORDERS_RAW).alias("table_name"), "raw_status", "standard_status", "row_count"
    )
    d = standardize_delivery_status_map(deliveries_raw).select(
        F.lit(DELIVERIES_RAW).alias("table_name"), "raw_status", "standard_status", "row_count"
    )
    return (
        o.unionByName(d)
        .where(F.col("standard_status") == UNKNOWN)
        .select("table_name", "raw_status", F.col("row_count").alias("rows"))
    )


# -- time parsing -------------------------------------------------------------


def _parse_counts(df: DataFrame, table: str, columns: list[tuple[str, Column]]) -> DataFrame:
    aggs = []
    for i, (name, parsed) in enumerate(columns):
        raw = F.col(name)
        aggs.append(F.count_if(raw.isNull()).alias(f"_n{i}"))
        aggs.append(F.count_if(raw.isNotNull() & parsed.isNull()).alias(f"_b{i}"))
    one_row = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.col(f"_n{i}").cast("bigint").alias("null_values"),
                F.col(f"_b{i}").cast("bigint").alias("bad_values"),
            )
            for i, (name, _) in enumerate(columns)
        ]
    )
    return one_row.select(F.inline(rows))


def timestamp_parse_failures(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Per feed time column: missing values, and present values that do not parse."""
    o = _parse_counts(
        orders_raw,
        ORDERS_RAW,
        [
            ("order_date", parse_timestamp_exact("order_date")),
            ("expected_delivery_date", parse_date_exact("expected_delivery_date")),
            ("updated_at", parse_timestamp_exact("updated_at")),
        ],
    )
    d = _parse_counts(
        deliveries_raw,
        DELIVERIES_RAW,
        [
            ("delivery_date", parse_timestamp_exact("delivery_date")),
            ("updated_at", parse_timestamp_exact("updated_at")),
        ],
    )
    return o.unionByName(d)


def ingest_lag_histogram(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Rows per (feed, whole days from source update time to landing); unparseable -> null days."""

    def lag(df: DataFrame, table: str) -> DataFrame:
        days = elapsed_days_floor(parse_timestamp_exact("updated_at"), F.col("ingested_at"))
        return df.select(F.lit(table).alias("table_name"), days.alias("lag_days"))

    both = lag(orders_raw, ORDERS_RAW).unionByName(lag(deliveries_raw, DELIVERIES_RAW))
    return both.groupBy("table_name", "lag_days").agg(F.count(F.lit(1)).alias("rows"))


# -- repeats ------------------------------------------------------------------


def duplicate_order_keys(orders_raw: DataFrame) -> DataFrame:
    """Order ids held by more than one raw row, with copy, replay and version counts.

    Three hash aggregations, each map-side combined: per message (order id,
    version, offset), per version (order id and every column but
    ``feed_offset`` and ``ingested_at``), then per order id. Rows sharing an
    offset are replays of one message, so an offset belongs to one version
    and distinct offsets add up across versions. No distinct aggregate and
    no sort-based aggregation is needed; null values group together.
    """
    version_cols = [c for c in ORDER_RAW_COLUMNS if c not in ("feed_offset", "ingested_at")]
    per_message = orders_raw.groupBy(*version_cols, "feed_offset").agg(F.count(F.lit(1)).alias("_n"))
    per_version = per_message.groupBy(*version_cols).agg(
        F.sum("_n").alias("_n"),
        F.count(F.lit(1)).alias("_offsets"),
        F.min("feed_offset").alias("_lo"),
        F.max("feed_offset").alias("_hi"),
    )
    return (
        per_version.groupBy("order_id")
        .agg(
            F.sum("_n").cast("bigint").alias("copies"),
            F.sum("_offsets").cast("bigint").alias("distinct_offsets"),
            F.count(F.lit(1)).alias("versions"),
            F.min("_lo").alias("first_offset"),
            F.max("_hi").alias("last_offset"),
        )
        .where(F.col("copies") > 1)
    )


# -- quarantine ---------------------------------------------------------------


def _candidates(raw: DataFrame, key: str) -> DataFrame:
    """Messages the clean layer judges: per non-null key the last-arrived copy,
    plus every distinct message (one per offset) with a null key."""
    latest = keep_last(raw.where(F.col(key).isNotNull()), [key])
    null_keyed = keep_last(raw.where(F.col(key).isNull()), ["feed_offset"])
    return latest.unionByName(null_keyed)


def order_rejects(orders_raw: DataFrame) -> DataFrame:
    """Order messages the clean layer drops, each with the first failing rule."""
    reason = (
        F.when(F.col("order_id").isNull(), "missing_order_id")
        .when(F.col("quantity").isNull(), "missing_quantity")
        .when(F.col("quantity") <= 0, "non_positive_quantity")
        .when(parse_timestamp_exact("order_date").isNull(), "bad_order_date")
        .when(parse_date_exact("expected_delivery_date").isNull(), "bad_expected_delivery_date")
    )
    return (
        _candidates(orders_raw, "order_id")
        .withColumn("reject_reason", reason)
        .where(F.col("reject_reason").isNotNull())
        .select(*ORDER_RAW_COLUMNS, "reject_reason")
    )


def delivery_rejects(deliveries_raw: DataFrame) -> DataFrame:
    """Delivery messages the clean layer drops, each with the first failing rule."""
    reason = (
        F.when(F.col("delivery_id").isNull(), "missing_delivery_id")
        .when(F.col("order_id").isNull(), "missing_order_id")
        .when(F.col("delivered_quantity").isNull(), "missing_delivered_quantity")
        .when(F.col("delivered_quantity") <= 0, "non_positive_quantity")
        .when(parse_timestamp_exact("delivery_date").isNull(), "bad_delivery_date")
    )
    return (
        _candidates(deliveries_raw, "delivery_id")
        .withColumn("reject_reason", reason)
        .where(F.col("reject_reason").isNotNull())
        .select(*DELIVERY_RAW_COLUMNS, "reject_reason")
    )


# -- feed health over time -------------------------------------------------------


def landed_row_flags(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Every raw row of both feeds as its landing time, its feed and the row-level rules it fails.

    A row fails ``missing_id`` without its key, ``invalid_quantity`` with a
    quantity at most 0, ``bad_time`` when its main time (order or delivery
    time) is missing or does not parse, and ``unknown_status`` when its
    label standardizes to UNKNOWN.
    """

    def flags(df: DataFrame, table: str, key: str, qty: str, time_col: str, status: Column) -> DataFrame:
        return df.select(
            "ingested_at",
            F.lit(table).alias("table_name"),
            F.col(key).isNull().alias("missing_id"),
            (F.col(qty) <= 0).alias("invalid_quantity"),
            parse_timestamp_exact(time_col).isNull().alias("bad_time"),
            (status == UNKNOWN).alias("unknown_status"),
        )

    o = flags(orders_raw, ORDERS_RAW, "order_id", "quantity", "order_date", standardize_order_status("status"))
    d = flags(
        deliveries_raw,
        DELIVERIES_RAW,
        "delivery_id",
        "delivered_quantity",
        "delivery_date",
        standardize_delivery_status("delivery_status"),
    )
    return o.unionByName(d)


def health_counts(flagged: GroupedData) -> DataFrame:
    """Rows landed, and rows failing each rule, per group of ``landed_row_flags``."""
    rules = ("missing_id", "invalid_quantity", "bad_time", "unknown_status")
    return flagged.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(r)).alias(f"{r}_rows") for r in rules])


def feed_health_daily(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Per landing day and feed: rows landed and rows failing each row-level rule.

    Replays count, as they landed. One aggregation over both feeds, map-side
    combined.
    """
    landed = landed_row_flags(orders_raw, deliveries_raw)
    return health_counts(landed.groupBy(F.to_date("ingested_at").alias("landing_date"), "table_name"))
