"""Defect injection presets for the order and delivery feeds.

Each preset works on the distinct messages of a feed (one row per
``feed_offset``; replays kept once) and plants one kind of defect the
data-quality checks must catch: resent copies, blanked suppliers, negative
quantities, messy status labels, orphan deliveries, or a scrambled arrival
order. Fractions and seeds are parameters with fixed defaults, so a run is
repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.operators import defects, sampling

# Messy order status spellings planted by the status-noise defect; all four
# standardize to a known status.
ORDER_STATUS_VARIANTS = ["created ", " open", "confirmed", "In Progress"]

# Messy delivery status spellings planted by the status-noise defect; all four
# standardize to DELIVERED or ON_TIME.
DELIVERY_STATUS_VARIANTS = ["delivered", " delivered ", "completed", "ONTIME"]

# Status labels of planted orphan deliveries.
ORPHAN_STATUSES = ["Delivered", "Complete"]

OFFSET = "feed_offset"


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per ``feed_offset``: replays share an offset and are identical."""
    return feed.dropDuplicates([OFFSET])


def seeded_sample_orders(orders_raw: DataFrame, frac: float = 0.03, seed: int = 42) -> DataFrame:
    return sampling.seeded_sample(distinct_messages(orders_raw), OFFSET, frac, seed)


def inject_duplicate_orders(orders_raw: DataFrame, frac: float = 0.03, seed: int = 42) -> DataFrame:
    return defects.inject_duplicates(distinct_messages(orders_raw), OFFSET, frac, seed)[0]


def inject_missing_suppliers(orders_raw: DataFrame, frac: float = 0.02, seed: int = 43) -> DataFrame:
    return defects.inject_nulls(distinct_messages(orders_raw), OFFSET, "supplier_id", frac, seed)[0]


def inject_negative_quantities(orders_raw: DataFrame, frac: float = 0.01, seed: int = 44) -> DataFrame:
    return defects.inject_negatives(distinct_messages(orders_raw), OFFSET, "quantity", frac, seed)[0]


def inject_status_noise(orders_raw: DataFrame, frac: float = 0.03, seed: int = 45) -> DataFrame:
    return defects.inject_label_noise(
        distinct_messages(orders_raw), OFFSET, "status", ORDER_STATUS_VARIANTS, frac, seed
    )[0]


def seeded_shuffle_orders(orders_raw: DataFrame, seed: int = 46) -> DataFrame:
    """Order messages with ``feed_offset`` reassigned by a seeded permutation of the offsets."""
    return sampling.seeded_permutation(distinct_messages(orders_raw), OFFSET, seed)


def inject_duplicate_deliveries(deliveries_raw: DataFrame, frac: float = 0.025, seed: int = 52) -> DataFrame:
    return defects.inject_duplicates(distinct_messages(deliveries_raw), OFFSET, frac, seed)[0]


def inject_negative_delivered_quantities(
    deliveries_raw: DataFrame, frac: float = 0.01, seed: int = 53
) -> DataFrame:
    return defects.inject_negatives(distinct_messages(deliveries_raw), OFFSET, "delivered_quantity", frac, seed)[0]


def inject_delivery_status_noise(deliveries_raw: DataFrame, frac: float = 0.03, seed: int = 54) -> DataFrame:
    return defects.inject_label_noise(
        distinct_messages(deliveries_raw), OFFSET, "delivery_status", DELIVERY_STATUS_VARIANTS, frac, seed
    )[0]


def inject_orphan_deliveries(
    deliveries_raw: DataFrame,
    orders_raw: DataFrame,
    frac: float = 0.01,
    minimum: int = 5,
    seed: int = 55,
) -> tuple[DataFrame, int]:
    """Append ``max(minimum, floor(frac * n))`` deliveries that reference no existing order.

    The new rows are generated in parallel from a range, one per index ``i``.
    Their order ids (``ORDX`` + zero-padded ``i``) and delivery ids
    (``DELX`` + zero-padded ``i``) are longer than every id of the feeds, so
    they equal none of them; their offsets follow the largest input offset.
    Quantity (20 to 180), status and the two 2024 times come from seeded
    hashes of ``i``. Returns the feed with the new rows and their number.
    """
    spark = deliveries_raw.sparkSession
    msgs = distinct_messages(deliveries_raw)
    stats = msgs.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(OFFSET).alias("hi"),
        F.coalesce(F.max(F.length("delivery_id")), F.lit(0)).alias("dlen"),
        F.max("ingested_at").alias("landed"),
    ).collect()[0]
    olen = orders_raw.agg(F.coalesce(F.max(F.length("order_id")), F.lit(0)).alias("l")).collect()[0]["l"]
    count = max(minimum, int(stats["n"] * frac))
    width_o = max(int(olen), len(str(count)))
    width_d = max(int(stats["dlen"]), len(str(count)))
    hi = int(stats["hi"]) if stats["hi"] is not None else -1

    def h(salt: str):
        return F.xxhash64(F.lit(seed).cast("bigint"), F.lit(salt), F.col("id"))

    year_start = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    seconds_in_2024 = 366 * 86_400

    def time_text(salt: str):
        secs = F.pmod(h(salt), F.lit(seconds_in_2024))
        ts = year_start + F.make_dt_interval(secs=secs.cast("decimal(18,6)"))
        return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")

    # The latest landing time, passed as text so no time zone is involved.
    landed_text = stats["landed"].strftime("%Y-%m-%d %H:%M:%S.%f") if stats["landed"] is not None else None
    landed = F.lit(landed_text).cast("timestamp_ntz")
    orphans = spark.range(count).select(
        F.concat(F.lit("DELX"), F.lpad(F.col("id").cast("string"), width_d, "0")).alias("delivery_id"),
        F.concat(F.lit("ORDX"), F.lpad(F.col("id").cast("string"), width_o, "0")).alias("order_id"),
        time_text("delivery_date").alias("delivery_date"),
        (F.lit(20) + F.pmod(h("quantity"), F.lit(161))).cast("bigint").alias("delivered_quantity"),
        F.element_at(
            F.array(*[F.lit(s) for s in ORPHAN_STATUSES]),
            (F.pmod(h("status"), F.lit(len(ORPHAN_STATUSES))) + 1).cast("int"),
        ).alias("delivery_status"),
        time_text("updated_at").alias("updated_at"),
        (F.lit(hi + 1).cast("bigint") + F.col("id")).alias(OFFSET),
        landed.cast("timestamp_ntz").alias("ingested_at"),
    )
    return msgs.unionByName(orphans), count
