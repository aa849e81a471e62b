"""Streaming queries: order state, prepared table and KPIs, DQ counts and orphans.

* ``start_order_state``: the last-arrived row per order id, merged per
  micro-batch into a current-state table.
* ``start_report``: both feeds as one stream; each micro-batch is applied by
  the incremental step (``plantpulse.plans.incremental``), which rebuilds the
  prepared rows of the affected orders (updating or withdrawing earlier
  output) and adjusts the affected KPI days.
* ``start_dq_counts``: running per-order-id counts and the deliveries whose
  order id was not known on arrival; one of them stops being an orphan once
  its order id is read.
* ``start_closing_report``: daily KPIs that stay fixed once a day has closed
  (``plantpulse.plans.closing``).
* ``start_feed_health``: rows landed and rows failing each rule per landing
  day, written once when the day closes.

Feed health is counted in Spark's own state store behind a watermark. In all
other queries, every micro-batch appends to its tables and names its stream in
the commit record; a query whose checkpoint was lost or replaced stops with an
error instead of taking new batches for old ones.

Each ``start_*`` returns the running ``StreamingQuery``; the ``*_result``
functions read the committed output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plantpulse.operators import quality as q
from plantpulse.operators.ordering import sort_report
from plantpulse.plans import current_state, incremental
from plantpulse.plans import diagnostics as diag
from plantpulse.plans import monitoring as mon
from plantpulse.plans.closing import closing_time, kpi_at_closing
from plantpulse.plans.jobs import ALERT_SCHEMA
from plantpulse.plans.layers import KPI_COLUMNS, KPI_SCHEMA
from plantpulse.sources.feeds import DELIVERIES_RAW, DELIVERIES_RAW_SCHEMA, ORDERS_RAW, ORDERS_RAW_SCHEMA
from plantpulse.sources.versioned import VERSION, VersionedTable, full_level, next_version, with_merged
from plantpulse.streaming.sources import split_tagged, tagged_union


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _stream_of(batch: DataFrame) -> str:
    """The id that Spark keeps for the running query in its checkpoint folder."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


# -- order state ----------------------------------------------------------------


def order_state_table(spark: SparkSession, root: str) -> VersionedTable:
    return current_state.state_table(spark, f"{root.rstrip('/')}/order_state", ORDERS_RAW_SCHEMA, "order_id")


def start_order_state(orders: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the highest-offset row per non-null order id, continuously."""
    table = order_state_table(orders.sparkSession, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        current_state.merge_batch(table, batch, "order_id", batch_id, _stream_of(batch))

    return _start(orders, apply, checkpoint, available_now)


def order_state_result(spark: SparkSession, root: str) -> DataFrame:
    return current_state.current_rows(order_state_table(spark, root), "order_id")


# -- prepared table, KPIs and alerts -------------------------------------------------


def alert_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root.rstrip('/')}/alert_log", ALERT_SCHEMA)


def start_report(
    orders: DataFrame,
    deliveries: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    threshold: float = -0.4,
    buckets: int | None = None,
) -> StreamingQuery:
    """Keep the prepared table, the daily KPIs and the alert log current from both feed streams.

    The alert log is rewritten from the new KPI table in every micro-batch,
    before that batch commits: an alert whose day stops breaching after late
    rows arrive is withdrawn, and a new breach is added.
    """
    spark = orders.sparkSession
    state = incremental.ReportState.at(spark, root, buckets)
    alerts = alert_table(spark, root)

    def write_alerts(kpi: DataFrame, version: int) -> None:
        alerts.write(mon.volume_drop_alerts(kpi, threshold), version)

    def apply(batch: DataFrame, batch_id: int) -> None:
        stream = _stream_of(batch)
        if next_version(state.runs.latest(), stream, batch_id) is not None:
            o, d = split_tagged(batch)
            incremental.apply_step(state, o, d, {"stream": stream, "batch": batch_id}, before_commit=write_alerts)

    return _start(tagged_union(orders, deliveries), apply, checkpoint, available_now)


def prepared_result(spark: SparkSession, root: str) -> DataFrame:
    return incremental.ReportState.at(spark, root).current_prepared()


def kpi_result(spark: SparkSession, root: str) -> DataFrame:
    return incremental.ReportState.at(spark, root).current_kpi()


def alerts_result(spark: SparkSession, root: str) -> DataFrame:
    """The alert log as of the last committed micro-batch."""
    state = incremental.ReportState.at(spark, root)
    version, meta = state.committed()
    table = alert_table(spark, root)
    if version is None:
        return spark.createDataFrame([], table.schema)
    return sort_report(table.read(meta["step"]), "date")


# -- data-quality counts and orphans ------------------------------------------------

_KEY_COUNTS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("missing_supplier", T.LongType()),
        T.StructField("invalid_quantity", T.LongType()),
    ]
)


def _dq_tables(spark: SparkSession, root: str) -> tuple[VersionedTable, VersionedTable, VersionedTable]:
    r = root.rstrip("/")
    return (
        VersionedTable(spark, f"{r}/order_key_counts", _KEY_COUNTS, "order_id", current_state.BUCKETS),
        VersionedTable(spark, f"{r}/pending_orphans", DELIVERIES_RAW_SCHEMA),
        VersionedTable(spark, f"{r}/dq_runs", T.StructType([T.StructField("version", T.LongType())])),
    )


def start_dq_counts(
    orders: DataFrame, deliveries: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running DQ counts over everything read so far, with pending orphan deliveries.

    Per order id (null as one id) the rows, missing-supplier rows and
    non-positive-quantity rows are summed; duplicates are rows minus ids.
    A micro-batch appends its own counts, and those of its deliveries whose
    order id (null-safe) is not among the ids read so far. The ids are laid out
    by value and merged level by level, so a batch looks only where its own can be.
    """
    spark = orders.sparkSession
    keys, pending, runs = _dq_tables(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        stream = _stream_of(batch)
        committed = runs.latest()
        version = next_version(committed, stream, batch_id)
        if version is None:
            return
        live = [*(committed[1]["live"] if committed else []), [version, 0]]
        o, d = split_tagged(batch)
        counts = o.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("supplier_id").isNull()).alias("missing_supplier"),
            F.count_if(F.col("quantity") <= 0).alias("invalid_quantity"),
        )
        keys.write(counts, version)
        pending.write(_without_order(d, keys.rows([v for v, _ in live], near=d)), version)
        meta = {"stream": stream, "batch": batch_id, "live": live}
        runs.commit(version, meta)
        while count := full_level(meta["live"]):
            version, merged = version + 1, [v for v, _ in meta["live"][-count:]]
            keys.write(_summed(keys.rows(merged)), version)
            pending.write(pending.rows(merged), version)
            meta = {**meta, "live": with_merged(meta["live"], count, version)}
            runs.commit(version, meta)

    return _start(tagged_union(orders, deliveries), apply, checkpoint, available_now)


def _summed(keys: DataFrame) -> DataFrame:
    return keys.groupBy("order_id").agg(*[F.sum(c).alias(c) for c in ("rows", "missing_supplier", "invalid_quantity")])


def _live_versions(runs: VersionedTable) -> list[int]:
    committed = runs.latest()
    return [v for v, _ in committed[1]["live"]] if committed else []


def _without_order(deliveries: DataFrame, keys: DataFrame) -> DataFrame:
    """Deliveries whose order id (null-safe) is not among ``keys``."""
    known = keys.select(F.col("order_id").alias("__k"))
    return deliveries.join(known, F.col("order_id").eqNullSafe(F.col("__k")), "left_anti")


def _committed_version(runs: VersionedTable) -> int | None:
    committed = runs.latest()
    return None if committed is None else committed[0]


def orphan_result(spark: SparkSession, root: str) -> DataFrame:
    keys, pending, runs = _dq_tables(spark, root)
    live = _live_versions(runs)
    return _without_order(pending.rows(live), keys.rows(live)).drop(VERSION)


def dq_counts_result(spark: SparkSession, root: str, run_time: str | None = None) -> DataFrame:
    """The four report checks from the running counts, stamped with ``run_time`` (default: now)."""
    keys, pending, runs = _dq_tables(spark, root)
    key_counts = _summed(keys.rows(_live_versions(runs)))
    totals = key_counts.agg(
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("_u"),
        F.coalesce(F.sum("missing_supplier"), F.lit(0)).alias("_r0"),
        F.coalesce(F.sum("invalid_quantity"), F.lit(0)).alias("_r1"),
    )
    names = [(mon.DUPLICATE_ORDER_ID, "_u"), (mon.MISSING_SUPPLIER_ID, "_r0"), (mon.INVALID_ORDER_QUANTITY, "_r1")]
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("_order"),
                F.lit(n).alias("check_name"),
                F.lit(ORDERS_RAW).alias("table_name"),
                F.col(c).cast("bigint").alias("failed_count"),
            )
            for i, (n, c) in enumerate(names)
        ]
    )
    order_part = totals.select(F.inline(rows))
    orphan_part = orphan_result(spark, root).agg(F.count(F.lit(1)).cast("bigint").alias("failed_count")).select(
        F.lit(0).alias("_order"),
        F.lit(mon.ORPHAN_DELIVERY).alias("check_name"),
        F.lit(DELIVERIES_RAW).alias("table_name"),
        "failed_count",
    )
    return q.report([order_part, orphan_part], run_time)


# -- daily KPIs that close ------------------------------------------------------------

_CLOSING_SCHEMA = T.StructType([*KPI_SCHEMA.fields, T.StructField("is_closed", T.BooleanType())])


def _closing_tables(spark: SparkSession, root: str) -> tuple[VersionedTable, VersionedTable, VersionedTable]:
    r = root.rstrip("/")
    return (
        VersionedTable(spark, f"{r}/orders", ORDERS_RAW_SCHEMA),
        VersionedTable(spark, f"{r}/deliveries", DELIVERIES_RAW_SCHEMA),
        VersionedTable(spark, f"{r}/daily_kpi", _CLOSING_SCHEMA),
    )


def _last_landing(feed: DataFrame, before: str | None) -> str | None:
    """The latest landing time of ``feed`` or ``before``, as text that sorts by time."""
    seen = feed.agg(F.date_format(F.max("ingested_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()[0][0]
    return max(filter(None, [before, seen]), default=None)


def start_closing_report(
    orders: DataFrame,
    deliveries: DataFrame,
    root: str,
    checkpoint: str,
    allowance_days: int = 7,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily KPIs that no longer change once both feeds have passed a day's closing time.

    Each micro-batch recomputes the days that were open before it and writes
    them with ``is_closed``. A closed day is final and never computed again.
    """
    spark = orders.sparkSession
    kept_orders, kept_deliveries, kpi = _closing_tables(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        stream, committed = _stream_of(batch), kpi.latest()
        version = next_version(committed, stream, batch_id)
        if version is None:
            return
        before = committed[1] if committed else {"allowance_days": allowance_days}
        if before["allowance_days"] != allowance_days:
            raise ValueError(f"days were closed after {before['allowance_days']} days so far, not {allowance_days}")
        o, d = split_tagged(batch)
        landed = [
            _last_landing(kept_orders.write(o, version), before.get("orders_landed")),
            _last_landing(kept_deliveries.write(d, version), before.get("deliveries_landed")),
        ]
        clock = min(landed) if all(landed) else None
        days = kpi_at_closing(
            kept_orders.history(version).drop(VERSION),
            kept_deliveries.history(version).drop(VERSION),
            allowance_days,
            before.get("clock"),
        )
        closed = closing_time("date", allowance_days) <= F.lit(clock).cast("timestamp_ntz")
        kpi.write(days.withColumn("is_closed", F.coalesce(closed, F.lit(False))), version)
        kpi.commit(
            version,
            {
                "stream": stream,
                "batch": batch_id,
                "allowance_days": allowance_days,
                "orders_landed": landed[0],
                "deliveries_landed": landed[1],
                "clock": clock,
            },
        )

    return _start(tagged_union(orders, deliveries), apply, checkpoint, available_now)


def closing_kpi_result(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """All closed days and the open ones as of ``version`` (default: the last committed)."""
    kpi = _closing_tables(spark, root)[2]
    version = _committed_version(kpi) if version is None else version
    shown = F.col("is_closed") | (F.col(VERSION) == F.lit(version))
    return sort_report(kpi.history(version).where(shown).select(*KPI_COLUMNS, "is_closed"), "date")


# -- feed health ----------------------------------------------------------------------

_HEALTH_SCHEMA = (
    "landing_date date, table_name string, rows bigint, missing_id_rows bigint, "
    "invalid_quantity_rows bigint, bad_time_rows bigint, unknown_status_rows bigint"
)


def start_feed_health(
    orders: DataFrame,
    deliveries: DataFrame,
    root: str,
    checkpoint: str,
    allowance: str = "1 day",
    available_now: bool = True,
) -> StreamingQuery:
    """Rows landed and rows failing each rule, per landing day and feed, for closed days.

    A day closes once both feeds have passed its end by ``allowance``. Its
    counts are then written once and leave the state, so the state holds open
    days only, and a row that turns up later changes nothing. Days are those of
    the landing times as written, which takes a session in UTC.
    """

    def timed(feed: DataFrame) -> DataFrame:
        # A watermark for each feed: the slower one decides when a day closes.
        return feed.withColumn("ingested_at", F.col("ingested_at").cast("timestamp")).withWatermark("ingested_at", allowance)

    landed = diag.landed_row_flags(timed(orders), timed(deliveries))
    counts = diag.health_counts(landed.groupBy(F.window("ingested_at", "1 day").alias("day"), "table_name"))
    closed = counts.withColumn("landing_date", F.to_date("day.start")).drop("day")
    writer = closed.writeStream.outputMode("append").format("parquet").option("path", f"{root.rstrip('/')}/feed_health")
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def feed_health_result(spark: SparkSession, root: str) -> DataFrame:
    """The counts of all closed days."""
    return spark.read.schema(_HEALTH_SCHEMA).parquet(f"{root.rstrip('/')}/feed_health")
