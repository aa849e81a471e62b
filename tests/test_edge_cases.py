"""The hand-worked edge feed: clean layer, prepared table, KPIs, checks and alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from plantpulse.plans import layers
from plantpulse.plans import monitoring as mon
from tests.fixtures import deliveries_df, orders_df


def _prepared(spark):
    return layers.prepared_from_raw(orders_df(spark), deliveries_df(spark))


def test_prepared_rows(spark):
    rows = _prepared(spark).select(
        "order_id", "status", "delivery_id", "delivery_status", "delivery_delay_days", "on_time_flag", "has_delivery"
    )
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("A", "IN_PROGRESS", "d1", "LATE", -1, 1, 1),
        ("A", "IN_PROGRESS", "d2", "ON_TIME", 2, 0, 1),
        ("B", "CREATED", "d3", "ON_TIME", 0, 1, 1),
        ("D", "UNKNOWN", None, None, None, 0, 0),
        ("F", "UNKNOWN", None, None, None, 0, 0),
    ]


def test_daily_kpi(spark):
    got = [tuple(r) for r in layers.daily_kpi(_prepared(spark)).collect()]
    assert got == [(date(2024, 1, 1), 3, 3, 0.5, 0.33), (date(2024, 1, 3), 1, 0, 0.0, None)]


def test_dq_report(spark):
    rep = mon.dq_report(orders_df(spark), deliveries_df(spark), run_time="2024-02-01 00:00:00")
    got = [tuple(r) for r in rep.collect()]
    assert got == [
        ("duplicate_order_id_check", "factory_orders_raw", 3, "FAIL", "2024-02-01 00:00:00"),
        ("missing_supplier_id_check", "factory_orders_raw", 1, "FAIL", "2024-02-01 00:00:00"),
        ("invalid_order_quantity_check", "factory_orders_raw", 2, "FAIL", "2024-02-01 00:00:00"),
        ("orphan_delivery_check", "factory_deliveries_raw", 1, "FAIL", "2024-02-01 00:00:00"),
    ]


def test_dq_report_on_empty_feeds_passes(spark):
    rep = mon.dq_report(orders_df(spark, []), deliveries_df(spark, []), run_time="2024-02-01 00:00:00")
    assert [(r.check_name, r.failed_count, r.status) for r in rep.collect()] == [
        ("duplicate_order_id_check", 0, "PASS"),
        ("missing_supplier_id_check", 0, "PASS"),
        ("invalid_order_quantity_check", 0, "PASS"),
        ("orphan_delivery_check", 0, "PASS"),
    ]


def test_alert(spark):
    alerts = mon.volume_drop_alerts(layers.daily_kpi(_prepared(spark)), run_time="t")
    got = [tuple(r) for r in alerts.collect()]
    assert got == [
        (
            "t",
            "ORDER_VOLUME_DROP",
            date(2024, 1, 3),
            1,
            3.0,
            -0.6667,
            "Daily total_orders dropped by more than 40% compared with the previous day.",
        )
    ]


def test_no_alert_gives_empty_log_with_columns(spark):
    kpi = spark.createDataFrame([(date(2024, 1, 1), 5)], "date date, total_orders bigint")
    alerts = mon.volume_drop_alerts(kpi)
    assert alerts.count() == 0
    assert alerts.columns == [
        "alert_time", "alert_type", "date", "current_value", "previous_value", "pct_change", "message"
    ]


def test_calendar_day_alerts_fill_missing_days(spark):
    kpi = spark.createDataFrame(
        [(date(2024, 1, 1), 10), (date(2024, 1, 3), 10)], "date date, total_orders bigint"
    )
    got = [(r.date, r.current_value, r.pct_change) for r in mon.calendar_day_volume_alerts(kpi).collect()]
    assert got == [(date(2024, 1, 2), 0, -1.0)]


def test_rejects_explain_the_clean_layer(spark):
    from plantpulse.plans import diagnostics as diag

    rejects = diag.order_rejects(orders_df(spark))
    got = sorted((r.feed_offset, r.order_id, r.reject_reason) for r in rejects.collect())
    assert got == [
        (4, "C", "non_positive_quantity"),
        (7, "E", "bad_order_date"),
        (9, "G", "missing_quantity"),
        (10, None, "missing_order_id"),
        (11, None, "missing_order_id"),
    ]


def test_mark_duplicates_counts_surplus(spark):
    from plantpulse.plans import diagnostics as diag

    marked = diag.mark_duplicate_orders(orders_df(spark))
    assert marked.count() == 11
    assert marked.where(F.col("is_duplicate")).count() == 3
