"""Incremental maintenance of the prepared table and the daily KPIs.

Instead of recomputing everything, each step takes only the feed rows that
arrived since the last committed step and:

1. appends those with an order id or a delivery id to the kept feeds;
2. finds the affected orders: order ids of new order rows, plus the old and
   new order ids of every delivery id that received a row (a resend can move
   a delivery to another order), and notes them as changed in this step;
3. rebuilds the prepared rows of exactly those orders (clean, validate, join)
   and appends them; the rows of an order's latest change are its current
   ones, and there are none if the order was withdrawn;
4. appends, per affected day, by how much the additive KPI sums changed. A
   day's KPIs follow from the total of its changes, however old the day is.

A step therefore writes its own rows and the affected ones only, while all
others stay where they are. It reads little too: large tables are laid out by id,
deliveries by their own with an index of those of each order, so a step reads only
the buckets of the ids it deals with. Steps are merged level by level as
they add up. The result after any sequence of steps equals a
full recomputation over all rows seen. Every step ends with one commit record
holding its watermark; a step that stops before that record is redone whole,
so no row is lost or applied twice. The same step serves the scheduled
incremental job (rows selected by landing time) and the streaming queries (rows
of one micro-batch). Steps on one state folder must not run concurrently.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.operators.kpi import KPI_SUMS, delivery_kpi_sums, kpis_from_sums
from plantpulse.operators.merge import latest_copies
from plantpulse.operators.ordering import sort_report
from plantpulse.plans import layers
from plantpulse.session import ensure_checkpoint_dir
from plantpulse.sources.feeds import DELIVERIES_RAW_SCHEMA, ORDERS_RAW_SCHEMA
from plantpulse.sources.versioned import VERSION, VersionedTable, full_level, with_merged

#: Deliveries of one order that a single task can join without holding up the others.
HOT_ORDER = 100_000

#: Order rows of the first step for each bucket of a new state. Every task writes a file into each
#: bucket, which takes longer than reading small tables whole.
BUCKET_ROWS = 2_000_000

_RUN_SCHEMA = T.StructType([T.StructField("version", T.LongType())])
_CHANGED_SCHEMA = T.StructType([T.StructField("order_id", T.StringType())])
_LINK_SCHEMA = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("delivery_id", T.StringType())])
_SUMS_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), *[T.StructField(c, T.LongType()) for c in KPI_SUMS]]
)


@dataclass
class ReportState:
    """The tables an incremental report keeps under one folder."""

    orders: VersionedTable
    deliveries: VersionedTable
    links: VersionedTable
    changed: VersionedTable
    prepared: VersionedTable
    kpi_changes: VersionedTable
    runs: VersionedTable

    @staticmethod
    def at(spark: SparkSession, root: str, buckets: int | None = None) -> "ReportState":
        """The state under ``root``; a state that has steps already keeps its own number of buckets.

        Without ``buckets``, a new state gets as many as the size of its first step asks for.
        """
        r = root.rstrip("/")
        runs = VersionedTable(spark, f"{r}/runs", _RUN_SCHEMA)
        n = (runs.latest() or (None, {}))[1].get("buckets", buckets) or 0
        return ReportState(
            VersionedTable(spark, f"{r}/orders", ORDERS_RAW_SCHEMA, "order_id", n),
            VersionedTable(spark, f"{r}/deliveries", DELIVERIES_RAW_SCHEMA, "delivery_id", n),
            VersionedTable(spark, f"{r}/deliveries_of_orders", _LINK_SCHEMA, "order_id", n),
            VersionedTable(spark, f"{r}/changed_orders", _CHANGED_SCHEMA, "order_id", n),
            VersionedTable(spark, f"{r}/prepared", layers.PREPARED_SCHEMA, "order_id", n),
            VersionedTable(spark, f"{r}/kpi_changes", _SUMS_SCHEMA),
            runs,
        )

    def committed(self) -> tuple[int | None, dict]:
        """(last committed version, its metadata); (None, {}) before the first step."""
        latest = self.runs.latest()
        return (None, {}) if latest is None else latest

    def lay_out(self, order_rows: int) -> None:
        """Choose the number of buckets of a new state."""
        for table in (self.orders, self.deliveries, self.links, self.changed, self.prepared):
            table.buckets = max(1, -(-order_rows // BUCKET_ROWS))

    def live(self) -> list[int]:
        """The versions that hold the state as of the last commit."""
        return [v for v, _ in self.committed()[1].get("live", [])]

    def current_orders(self) -> DataFrame:
        return latest_copies(self.orders.rows(self.live()), "order_id")

    def current_deliveries(self) -> DataFrame:
        return latest_copies(self.deliveries.rows(self.live()), "delivery_id")

    def current_prepared(self) -> DataFrame:
        live = self.live()
        return _current(self.prepared.rows(live), self.changed.rows(live))

    def current_kpi(self) -> DataFrame:
        return _kpi(self.kpi_changes.rows(self.live()))


def _current(prepared: DataFrame, changed: DataFrame) -> DataFrame:
    """The prepared rows written at the latest change of their order."""
    last = changed.groupBy("order_id").agg(F.max(VERSION).alias(VERSION))
    return prepared.join(last, ["order_id", VERSION], "left_semi").select(*layers.PREPARED_COLUMNS)


def _kpi(changes: DataFrame) -> DataFrame:
    """KPI rows of all days that still have an order."""
    return sort_report(kpis_from_sums(changes, ["date"]).where(F.col("total_orders") > 0), "date")


def _sums(prepared: DataFrame, sign: int) -> DataFrame:
    sums = delivery_kpi_sums(prepared, ["order_day"]).withColumnRenamed("order_day", "date")
    return sums.select("date", *[(F.col(c) * sign).alias(c) for c in KPI_SUMS])


def apply_step(
    state: ReportState,
    orders_batch: DataFrame,
    deliveries_batch: DataFrame,
    meta: dict,
    before_commit: Callable[[DataFrame, int], None] | None = None,
    hot_order: int = HOT_ORDER,
) -> None:
    """Apply one batch of raw feed rows and commit it with ``meta`` and its version as ``step``.

    ``before_commit``, if given, receives the new KPI table and the new
    version after everything is written and before the commit, to write
    outputs derived from it (for example an alert log) under that version.
    Only if an affected order has more than ``hot_order`` deliveries does the join
    spread the orders with the most deliveries over all tasks.
    """
    prev, before = state.committed()
    version = 0 if prev is None else prev + 1
    live = [*before.get("live", []), [version, 0]]
    now = [v for v, _ in live]
    ensure_checkpoint_dir(state.orders.spark)
    if not state.orders.buckets:
        state.lay_out(orders_batch.count())

    # Kept as they came: readers choose among the copies of an id anyway, in this batch or another.
    new_o = state.orders.write(orders_batch.where(F.col("order_id").isNotNull()), version)
    new_d = state.deliveries.write(deliveries_batch.where(F.col("delivery_id").isNotNull()), version)
    state.links.write(new_d.where(F.col("order_id").isNotNull()), version)

    # The orders that the batch's deliveries name now, and those they named before.
    earlier = state.deliveries.rows(now[:-1], near=new_d).join(new_d.select("delivery_id"), "delivery_id", "left_semi")
    named = new_o.select("order_id").unionByName(new_d.select("order_id")).unionByName(earlier.select("order_id"))
    affected = state.changed.write(named.where(F.col("order_id").isNotNull()).distinct(), version)
    near = state.orders.buckets_of(affected)

    def of_affected(table: VersionedTable, versions: list[int]) -> DataFrame:
        return table.rows(versions, near=near).join(affected, "order_id", "left_semi")

    # A delivery's last copy may name another order than an earlier one did: choose it before the join with the orders.
    links = of_affected(state.links, now).select("order_id", "delivery_id").checkpoint()
    deliveries = state.deliveries.rows(now, near=links).join(links, "delivery_id", "left_semi")
    clean_o = layers.clean_last_orders(latest_copies(of_affected(state.orders, now), "order_id"))
    clean_d = layers.clean_last_deliveries(latest_copies(deliveries, "delivery_id"))
    skewed = not links.groupBy("order_id").count().where(F.col("count") > hot_order).isEmpty()
    if skewed:  # Isolating hot orders reads both sides several times; the checkpoints keep it from repeating the search.
        clean_o, clean_d = clean_o.checkpoint(), clean_d.checkpoint()
    fresh = state.prepared.write(layers.prepared_orders(clean_o, clean_d, skewed), version)

    replaced = _current(state.prepared.rows(now[:-1], near=near), of_affected(state.changed, now[:-1]))
    changes = _sums(fresh, 1).unionByName(_sums(replaced, -1))
    state.kpi_changes.write(changes.groupBy("date").agg(*[F.sum(c).alias(c) for c in KPI_SUMS]), version)
    if before_commit is not None:
        before_commit(_kpi(state.kpi_changes.rows(now)), version)
    state.runs.commit(version, {**meta, "live": live, "step": version, "buckets": state.orders.buckets})
    while count := full_level(state.committed()[1]["live"]):
        _merge_steps(state, count)


def _merge_steps(state: ReportState, count: int) -> None:
    """Write what the newest ``count`` live versions say together as one version.

    Orders without prepared rows stay noted as changed: they may have rows in an older version.
    """
    last, meta = state.committed()
    version, merged = last + 1, [v for v, _ in meta["live"][-count:]]
    changed = state.changed.rows(merged)
    state.prepared.write(_current(state.prepared.rows(merged), changed), version)
    state.changed.write(changed.select("order_id").distinct(), version)
    state.orders.write(latest_copies(state.orders.rows(merged), "order_id"), version)
    deliveries = state.deliveries.write(latest_copies(state.deliveries.rows(merged), "delivery_id"), version)
    state.links.write(deliveries.where(F.col("order_id").isNotNull()), version)
    sums = state.kpi_changes.rows(merged).groupBy("date").agg(*[F.sum(c).alias(c) for c in KPI_SUMS])
    state.kpi_changes.write(sums, version)
    state.runs.commit(version, {**meta, "live": with_merged(meta["live"], count, version)})


def compact(state: ReportState) -> None:
    """Write the current rows of all tables as one version, so that readers need no older one."""
    if live := state.live():
        _merge_steps(state, len(live))


def run_incremental(
    spark: SparkSession,
    orders_raw: DataFrame,
    deliveries_raw: DataFrame,
    root: str,
    cut: str,
    buckets: int | None = None,
) -> DataFrame:
    """One scheduled run: rows landed after the last committed cut and up to ``cut``.

    ``cut`` is a landing time as ``yyyy-MM-dd HH:mm:ss[.ffffff]``. A cut not
    after the committed one changes nothing. Returns the current KPI table.
    """
    state = ReportState.at(spark, root, buckets)
    prev, meta = state.committed()
    prev_cut = meta.get("cut")
    if prev_cut is not None and cut <= prev_cut:
        return state.current_kpi()
    upper = F.col("ingested_at") <= F.lit(cut).cast("timestamp_ntz")
    window = upper if prev_cut is None else (F.col("ingested_at") > F.lit(prev_cut).cast("timestamp_ntz")) & upper
    apply_step(state, orders_raw.where(window), deliveries_raw.where(window), {"cut": cut})
    return state.current_kpi()


def landing_cuts(orders_raw: DataFrame, deliveries_raw: DataFrame, runs: int) -> list[str]:
    """``runs`` evenly spaced landing-time cuts, the last at the latest landing time."""
    bounds = (
        orders_raw.select("ingested_at")
        .unionByName(deliveries_raw.select("ingested_at"))
        .agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi"))
        .collect()[0]
    )
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return []
    step = (hi - lo) / runs
    cuts = [lo + step * (i + 1) for i in range(runs - 1)] + [hi]
    return [c.strftime("%Y-%m-%d %H:%M:%S.%f") for c in cuts]
