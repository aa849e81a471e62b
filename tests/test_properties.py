"""Invariants that hold on any feed."""

from __future__ import annotations

from plantpulse.plans import diagnostics as diag
from plantpulse.plans import layers
from plantpulse.plans import monitoring as mon
from plantpulse.sources import feeds
from tests.compare import same_rows


def test_dedupe_is_idempotent(spark, odd):
    o = feeds.read_orders_raw(spark, odd)
    once = diag.dedupe_orders_keep_last(o)
    assert same_rows(diag.dedupe_orders_keep_last(once), once)
    first = diag.dedupe_orders_keep_first(o)
    assert same_rows(first.select("order_id"), once.select("order_id"))


def test_duplicate_check_equals_rows_removed_by_dedupe(spark, odd):
    o = feeds.read_orders_raw(spark, odd)
    dup = {r.check_name: r.failed_count for r in mon.order_checks(o).collect()}[mon.DUPLICATE_ORDER_ID]
    assert dup == o.count() - diag.dedupe_orders_keep_last(o).count()
    assert dup == diag.mark_duplicate_orders(o).where("is_duplicate").count()
    keys = diag.duplicate_order_keys(o).selectExpr("sum(copies - 1) AS s").collect()[0]["s"]
    assert dup == keys


def test_results_do_not_depend_on_partitioning(spark, odd):
    o, d = feeds.read_orders_raw(spark, odd), feeds.read_deliveries_raw(spark, odd)
    base = layers.daily_kpi(layers.prepared_from_raw(o, d))
    spread = layers.daily_kpi(layers.prepared_from_raw(o.repartition(13), d.repartition(5, "order_id")))
    assert [tuple(r) for r in base.collect()] == [tuple(r) for r in spread.collect()]
    a = mon.dq_report(o, d, "t").collect()
    b = mon.dq_report(o.repartition(7), d.repartition(3), "t").collect()
    assert a == b


def test_rejects_explain_missing_clean_ids(spark, odd):
    o = feeds.read_orders_raw(spark, odd)
    raw_ids = o.where("order_id IS NOT NULL").select("order_id").distinct()
    clean_ids = layers.clean_orders(o).select("order_id")
    rejected = diag.order_rejects(o).where("order_id IS NOT NULL").select("order_id")
    assert same_rows(raw_ids.join(clean_ids, "order_id", "left_anti"), rejected)
    d = feeds.read_deliveries_raw(spark, odd)
    raw_d = d.where("delivery_id IS NOT NULL").select("delivery_id").distinct()
    clean_d = layers.clean_deliveries(d).select("delivery_id")
    rejected_d = diag.delivery_rejects(d).where("delivery_id IS NOT NULL").select("delivery_id")
    assert same_rows(raw_d.join(clean_d, "delivery_id", "left_anti"), rejected_d)
