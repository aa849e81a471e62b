"""Incremental runs end equal to a full recomputation, and survive a stop."""

from __future__ import annotations

from pyspark.sql import functions as F

from plantpulse.plans import incremental, layers
from plantpulse.sources import feeds, versioned
from tests.compare import same_rows
from tests.fixtures import spoil_other_buckets


def _same(a, b):
    return same_rows(a, b)


def test_runs_in_any_split_equal_full(spark, odd, scratch_dir):
    o, d = feeds.read_orders_raw(spark, odd), feeds.read_deliveries_raw(spark, odd)
    full_prepared = layers.prepared_from_raw(o, d)
    full_kpi = layers.daily_kpi(full_prepared)
    cuts = incremental.landing_cuts(o, d, 3)
    root = f"{scratch_dir}/inc"
    for cut in cuts:
        kpi = incremental.run_incremental(spark, o, d, root, cut)
    state = incremental.ReportState.at(spark, root)
    assert _same(kpi, full_kpi)
    assert _same(state.current_prepared(), full_prepared)
    # Repeating the last cut changes nothing.
    again = incremental.run_incremental(spark, o, d, root, cuts[-1])
    assert _same(again, full_kpi)
    incremental.compact(state)
    assert _same(state.current_kpi(), full_kpi)
    assert _same(state.current_prepared(), full_prepared)


def test_restart_after_stop_before_commit(spark, small, scratch_dir):
    o, d = feeds.read_orders_raw(spark, small), feeds.read_deliveries_raw(spark, small)
    cuts = incremental.landing_cuts(o, d, 2)
    root = f"{scratch_dir}/inc"
    incremental.run_incremental(spark, o, d, root, cuts[0])
    state = incremental.ReportState.at(spark, root)
    # A run that stopped after writing part of its next version: junk rows, no commit.
    state.orders.write(o.limit(3), 1)
    state.prepared.write(state.current_prepared().limit(1), 1)
    kpi = incremental.run_incremental(spark, o, d, root, cuts[1])
    assert _same(kpi, layers.daily_kpi(layers.prepared_from_raw(o, d)))


def test_a_small_late_batch_writes_only_what_it_affects(spark, small, scratch_dir):
    o, d = feeds.read_orders_raw(spark, small), feeds.read_deliveries_raw(spark, small)
    state = incremental.ReportState.at(spark, f"{scratch_dir}/inc")
    incremental.apply_step(state, o, d, {})
    before = state.current_prepared()
    order = before.where("delivery_id IS NOT NULL").orderBy("order_id").first()
    # A correction that makes the order invalid, made up for the test.
    late = o.where(F.col("order_id") == order["order_id"]).limit(1).withColumns(
        {"feed_offset": F.lit(10**9).cast("bigint"), "quantity": F.lit(-1).cast("bigint")}
    )
    incremental.apply_step(state, late, d.limit(0), {})
    assert state.orders.read(1).count() == 1
    assert state.deliveries.read(1).count() == 0
    assert state.prepared.read(1).count() == 0
    assert [r["date"] for r in state.kpi_changes.read(1).collect()] == [order["order_day"]]
    full = layers.prepared_from_raw(o.unionByName(late), d)
    assert _same(state.current_prepared(), full)
    assert _same(state.current_kpi(), layers.daily_kpi(full))


def test_a_small_batch_reads_only_the_buckets_it_affects(spark, small, scratch_dir):
    o, d = feeds.read_orders_raw(spark, small), feeds.read_deliveries_raw(spark, small)
    state = incremental.ReportState.at(spark, f"{scratch_dir}/inc", buckets=64)
    incremental.apply_step(state, o, d, {})
    order = state.current_prepared().where("delivery_id IS NOT NULL").orderBy("order_id").first()["order_id"]
    kpi_before = state.current_kpi().collect()
    # A second delivery of one order, made up for the test.
    late = d.where(F.col("order_id") == order).limit(1).withColumns(
        {"delivery_id": F.lit("DEL-late"), "feed_offset": F.lit(10**9).cast("bigint"), "delivered_quantity": F.lit(1).cast("bigint"), "delivery_date": F.lit("2024-12-01 00:00:00")}
    )
    full = layers.daily_kpi(layers.prepared_from_raw(o, d.unionByName(late))).collect()
    orders = spark.createDataFrame([(order,)], "order_id string")
    deliveries = d.where(F.col("order_id") == order).select("delivery_id").unionByName(late.select("delivery_id"))
    for table in (state.orders, state.links, state.changed, state.prepared):
        spoil_other_buckets(table, orders)
    spoil_other_buckets(state.deliveries, deliveries)
    incremental.apply_step(incremental.ReportState.at(spark, f"{scratch_dir}/inc"), o.limit(0), late, {})
    assert state.current_kpi().collect() == full != kpi_before


def test_steps_are_merged_as_they_add_up(spark, small, scratch_dir, monkeypatch):
    monkeypatch.setattr(versioned, "LEVEL_SIZE", 2)
    o, d = feeds.read_orders_raw(spark, small), feeds.read_deliveries_raw(spark, small)
    root = f"{scratch_dir}/inc"
    for cut in incremental.landing_cuts(o, d, 5):
        incremental.run_incremental(spark, o, d, root, cut)
    state = incremental.ReportState.at(spark, root)
    assert [level for _, level in state.committed()[1]["live"]] == [2, 0]
    assert _same(state.current_prepared(), layers.prepared_from_raw(o, d))
    assert _same(state.current_kpi(), layers.daily_kpi(layers.prepared_from_raw(o, d)))


def test_orders_are_isolated_only_when_one_is_hot(spark, odd, scratch_dir, monkeypatch):
    o, d = feeds.read_orders_raw(spark, odd), feeds.read_deliveries_raw(spark, odd)
    joins, join = [], layers.prepared_orders
    monkeypatch.setattr(layers, "prepared_orders", lambda a, b, skewed=True: joins.append(skewed) or join(a, b, skewed))
    full = join(layers.clean_orders(o), layers.clean_deliveries(d))
    for name, hot_order in (("calm", incremental.HOT_ORDER), ("hot", 1)):
        state = incremental.ReportState.at(spark, f"{scratch_dir}/{name}")
        incremental.apply_step(state, o, d, {}, hot_order=hot_order)
        assert _same(state.current_prepared(), full)
    assert joins == [False, True]


def test_a_new_state_has_as_many_buckets_as_its_first_step_asks_for(spark, small, scratch_dir, monkeypatch):
    o, d = feeds.read_orders_raw(spark, small), feeds.read_deliveries_raw(spark, small)
    kpi = layers.daily_kpi(layers.prepared_from_raw(o, d))
    for name, rows, want in (("few", o.count(), 1), ("many", o.count() - 1, 2)):
        monkeypatch.setattr(incremental, "BUCKET_ROWS", rows)
        incremental.apply_step(incremental.ReportState.at(spark, f"{scratch_dir}/{name}"), o, d, {})
        state = incremental.ReportState.at(spark, f"{scratch_dir}/{name}")
        assert state.orders.buckets == want
        folders = {f.rsplit("/", 2)[1] for f in state.orders.read(0).inputFiles()}
        assert folders == ({"v=0"} if want == 1 else {"bucket=0", "bucket=1"})
        assert _same(state.current_kpi(), kpi)
