"""Streaming queries end equal to their batch counterparts, across a restart."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from plantpulse.plans import diagnostics as diag
from plantpulse.plans import layers
from plantpulse.plans import monitoring as mon
from plantpulse.plans.closing import kpi_at_closing
from plantpulse.plans.current_state import offset_batches
from plantpulse.sources import feeds
from tests.compare import same_rows
from plantpulse.streaming import queries as sq
from plantpulse.streaming.sources import delivery_stream, order_stream


def _land(feed, target, ranges):
    for i, (lo, hi) in ranges:
        feed.where(F.col("feed_offset").between(lo, hi)).write.parquet(f"{target}/b{i:05d}")


def _same(a, b):
    return same_rows(a, b)


def test_report_and_dq_streams_with_restart(spark, odd, scratch_dir):
    o, d = feeds.read_orders_raw(spark, odd), feeds.read_deliveries_raw(spark, odd)
    o_ranges = list(enumerate(offset_batches(o, 4)))
    d_ranges = list(enumerate(offset_batches(d, 4)))
    land = f"{scratch_dir}/landing"
    # First half of the files arrives, the queries run and stop.
    _land(o, f"{land}/orders", o_ranges[:2])
    _land(d, f"{land}/deliveries", d_ranges[:2])

    def run():
        os_, ds = order_stream(spark, f"{land}/orders/*", 1), delivery_stream(spark, f"{land}/deliveries/*", 1)
        sq.start_report(os_, ds, f"{scratch_dir}/report", f"{scratch_dir}/ck_report").awaitTermination()
        os_, ds = order_stream(spark, f"{land}/orders/*", 1), delivery_stream(spark, f"{land}/deliveries/*", 1)
        sq.start_dq_counts(os_, ds, f"{scratch_dir}/dq", f"{scratch_dir}/ck_dq").awaitTermination()
        sq.start_order_state(
            order_stream(spark, f"{land}/orders/*", 1), f"{scratch_dir}/state", f"{scratch_dir}/ck_state"
        ).awaitTermination()

    run()
    # The rest arrives; the queries restart from their checkpoints.
    _land(o, f"{land}/orders", o_ranges[2:])
    _land(d, f"{land}/deliveries", d_ranges[2:])
    run()

    prepared = layers.prepared_from_raw(o, d)
    assert _same(sq.prepared_result(spark, f"{scratch_dir}/report"), prepared)
    assert _same(sq.kpi_result(spark, f"{scratch_dir}/report"), layers.daily_kpi(prepared))
    want_alerts = mon.volume_drop_alerts(layers.daily_kpi(prepared), run_time="t").drop("alert_time")
    assert _same(sq.alerts_result(spark, f"{scratch_dir}/report").drop("alert_time"), want_alerts)
    assert _same(sq.orphan_result(spark, f"{scratch_dir}/dq"), mon.orphan_delivery_rows(o, d))
    got = sq.dq_counts_result(spark, f"{scratch_dir}/dq", "t").drop("check_time")
    assert _same(got, mon.dq_report(o, d, "t").drop("check_time"))
    from plantpulse.plans.diagnostics import dedupe_orders_keep_last

    want_state = dedupe_orders_keep_last(o.where("order_id IS NOT NULL"))
    assert _same(sq.order_state_result(spark, f"{scratch_dir}/state"), want_state)


def _closing_run(spark, orders, deliveries, folder, batches):
    """Land the feeds in so many pieces and run the closing report over them."""
    _land(orders, f"{folder}/orders", list(enumerate(offset_batches(orders, batches))))
    _land(deliveries, f"{folder}/deliveries", list(enumerate(offset_batches(deliveries, batches))))
    sq.start_closing_report(
        order_stream(spark, f"{folder}/orders/*", 1),
        delivery_stream(spark, f"{folder}/deliveries/*", 1),
        f"{folder}/out",
        f"{folder}/checkpoint",
        allowance_days=2,
    ).awaitTermination()
    return f"{folder}/out"


def test_closed_days_never_change(spark, small, scratch_dir):
    o, d = feeds.read_orders_raw(spark, small), feeds.read_deliveries_raw(spark, small)
    out = _closing_run(spark, o, d, f"{scratch_dir}/four", 4)
    versions = [{r["date"]: r for r in sq.closing_kpi_result(spark, out, v).collect()} for v in range(4)]
    for earlier, later in zip(versions, versions[1:]):
        closed = {day: r for day, r in earlier.items() if r["is_closed"]}
        assert closed and all(later[day] == r for day, r in closed.items())
    # The cut into micro-batches does not matter.
    other = _closing_run(spark, o, d, f"{scratch_dir}/two", 2)
    assert _same(sq.closing_kpi_result(spark, other), sq.closing_kpi_result(spark, out))
    # A closed day shows what a full report would have shown at its closing time.
    days = sorted(day for day, r in versions[-1].items() if r["is_closed"])
    for day in days[:: len(days) // 3]:
        landed = F.col("ingested_at") < F.lit(str(day + timedelta(days=3))).cast("timestamp_ntz")
        report = layers.daily_kpi(layers.prepared_from_raw(o.where(landed), d.where(landed)))
        assert report.where(F.col("date") == day).first() == versions[-1][day][:5]


def test_closing_kpis_join_each_feed_once(spark, small, capsys):
    kpi_at_closing(feeds.read_orders_raw(spark, small), feeds.read_deliveries_raw(spark, small), 2).explain()
    # Orders by day, deliveries by order day and by id, and the orders with their deliveries.
    assert len(re.findall(r"(SortMerge|BroadcastHash|ShuffledHash)Join", capsys.readouterr().out)) == 4


def test_a_lost_checkpoint_is_an_error(spark, small, scratch_dir):
    o = feeds.read_orders_raw(spark, small)
    _land(o, f"{scratch_dir}/orders", list(enumerate(offset_batches(o, 1))))

    def run(checkpoint):
        stream = order_stream(spark, f"{scratch_dir}/orders/*")
        sq.start_order_state(stream, f"{scratch_dir}/out", f"{scratch_dir}/{checkpoint}").awaitTermination()

    run("first")
    run("first")
    with pytest.raises(StreamingQueryException, match="restore that stream's checkpoint"):
        run("second")


def test_feed_health_of_closed_days_stays_and_leaves_the_state(spark, small, scratch_dir):
    o, d = feeds.read_orders_raw(spark, small), feeds.read_deliveries_raw(spark, small)

    def run():
        query = sq.start_feed_health(
            order_stream(spark, f"{scratch_dir}/orders/*", 1),
            delivery_stream(spark, f"{scratch_dir}/deliveries/*", 1),
            f"{scratch_dir}/out",
            f"{scratch_dir}/checkpoint",
        )
        query.awaitTermination()
        return {tuple(r) for r in sq.feed_health_result(spark, f"{scratch_dir}/out").collect()}, query.lastProgress

    o_ranges, d_ranges = (list(enumerate(offset_batches(f, 4))) for f in (o, d))
    _land(o, f"{scratch_dir}/orders", o_ranges[:2])
    _land(d, f"{scratch_dir}/deliveries", d_ranges[:2])
    first, _ = run()
    _land(o, f"{scratch_dir}/orders", o_ranges[2:])
    _land(d, f"{scratch_dir}/deliveries", d_ranges[2:])
    closed, progress = run()
    want = {tuple(r) for r in diag.feed_health_daily(o, d).collect()}
    still_open = want - closed
    assert first and first < closed < want
    assert min(r[0] for r in still_open) > max(r[0] for r in closed)
    assert progress["stateOperators"][0]["numRowsTotal"] == len(still_open)
    # Rows of a closed day that turn up again, as a late file would bring them.
    o.where(F.to_date("ingested_at") == min(r[0] for r in closed)).write.parquet(f"{scratch_dir}/orders/late")
    assert run()[0] == closed
