"""Every report against an independent DuckDB statement of the same result.

Run on the smallest scale and on the odd-rows copy (nulls, repeated rows,
repeated keys). Run-stamp columns are left out of the comparison.
"""

from __future__ import annotations

import pytest

from plantpulse import catalog
from plantpulse.plans import oracle_sql as o
from tests.compare import assert_same, duck

CASES = [
    ("source_orders", catalog.source_orders, o.SOURCE_ORDERS_SQL, None),
    ("source_deliveries", catalog.source_deliveries, o.SOURCE_DELIVERIES_SQL, None),
    ("clean_orders", catalog.clean_orders, o.CLEAN_ORDERS_SQL, None),
    ("clean_deliveries", catalog.clean_deliveries, o.CLEAN_DELIVERIES_SQL, None),
    ("prepared_orders", catalog.prepared_orders, o.PREPARED_ORDERS_SQL, None),
    ("daily_kpi", catalog.daily_kpi, o.DAILY_KPI_SQL, None),
    ("check_duplicate_order_ids", catalog.check_duplicate_order_ids, o.CHECK_DUPLICATE_ORDER_IDS_SQL, None),
    ("check_missing_supplier", catalog.check_missing_supplier, o.CHECK_MISSING_SUPPLIER_SQL, None),
    ("check_invalid_order_quantity", catalog.check_invalid_order_quantity, o.CHECK_INVALID_ORDER_QUANTITY_SQL, None),
    ("check_orphan_deliveries", catalog.check_orphan_deliveries, o.CHECK_ORPHAN_DELIVERIES_SQL, None),
    ("orphan_delivery_rows", catalog.orphan_delivery_rows, o.ORPHAN_DELIVERY_ROWS_SQL, None),
    ("dq_report", catalog.dq_report, o.DQ_REPORT_UNSTAMPED_SQL, ["check_name", "table_name", "failed_count", "status"]),
    (
        "delivery_dq_checks",
        catalog.delivery_dq_checks,
        o.DELIVERY_DQ_CHECKS_UNSTAMPED_SQL,
        ["check_name", "table_name", "failed_count", "status"],
    ),
    (
        "dimension_reference_check",
        catalog.dimension_reference_check,
        o.DIMENSION_REFERENCE_CHECK_UNSTAMPED_SQL,
        ["check_name", "table_name", "failed_count", "status"],
    ),
    ("order_volume_change", catalog.order_volume_change, o.ORDER_VOLUME_CHANGE_SQL, None),
    (
        "volume_drop_alerts",
        catalog.volume_drop_alerts,
        o.VOLUME_DROP_ALERTS_UNSTAMPED_SQL,
        ["alert_type", "date", "current_value", "previous_value", "pct_change", "message"],
    ),
    (
        "calendar_day_volume_alerts",
        catalog.calendar_day_volume_alerts,
        o.CALENDAR_DAY_VOLUME_ALERTS_UNSTAMPED_SQL,
        ["alert_type", "date", "current_value", "previous_value", "pct_change", "message"],
    ),
    ("daily_kpi_by_plant", catalog.daily_kpi_by_plant, o.DAILY_KPI_BY_PLANT_SQL, None),
    (
        "volume_drop_alerts_by_plant",
        catalog.volume_drop_alerts_by_plant,
        o.VOLUME_DROP_ALERTS_BY_PLANT_UNSTAMPED_SQL,
        ["plant_id", "alert_type", "date", "current_value", "previous_value", "pct_change", "message"],
    ),
    ("supplier_delivery_performance", catalog.supplier_delivery_performance, o.SUPPLIER_DELIVERY_PERFORMANCE_SQL, None),
    ("material_delivery_performance", catalog.material_delivery_performance, o.MATERIAL_DELIVERY_PERFORMANCE_SQL, None),
    ("delivery_delay_histogram", catalog.delivery_delay_histogram, o.DELIVERY_DELAY_HISTOGRAM_SQL, None),
    ("undelivered_orders", catalog.undelivered_orders, o.UNDELIVERED_ORDERS_SQL, None),
    ("orders_with_reference_data", catalog.orders_with_reference_data, o.ORDERS_WITH_REFERENCE_DATA_SQL, None),
    ("dedupe_orders_keep_last", catalog.dedupe_orders_keep_last, o.DEDUPE_ORDERS_KEEP_LAST_SQL, None),
    ("dedupe_orders_keep_first", catalog.dedupe_orders_keep_first, o.DEDUPE_ORDERS_KEEP_FIRST_SQL, None),
    ("dedupe_deliveries_keep_last", catalog.dedupe_deliveries_keep_last, o.DEDUPE_DELIVERIES_KEEP_LAST_SQL, None),
    ("mark_duplicate_orders", catalog.mark_duplicate_orders, o.MARK_DUPLICATE_ORDERS_SQL, None),
    ("standardize_order_status", catalog.standardize_order_status, o.STANDARDIZE_ORDER_STATUS_SQL, None),
    ("standardize_delivery_status", catalog.standardize_delivery_status, o.STANDARDIZE_DELIVERY_STATUS_SQL, None),
    ("unknown_status_values", catalog.unknown_status_values, o.UNKNOWN_STATUS_VALUES_SQL, None),
    ("timestamp_parse_failures", catalog.timestamp_parse_failures, o.TIMESTAMP_PARSE_FAILURES_SQL, None),
    ("ingest_lag_histogram", catalog.ingest_lag_histogram, o.INGEST_LAG_HISTOGRAM_SQL, None),
    ("duplicate_order_keys", catalog.duplicate_order_keys, o.DUPLICATE_ORDER_KEYS_SQL, None),
    ("order_rejects", catalog.order_rejects, o.ORDER_REJECTS_SQL, None),
    ("delivery_rejects", catalog.delivery_rejects, o.DELIVERY_REJECTS_SQL, None),
    ("approx_daily_kpi", catalog.approx_daily_kpi, o.APPROX_DAILY_KPI_SQL, None),
    ("feed_health_daily", catalog.feed_health_daily, o.FEED_HEALTH_DAILY_SQL, None),
    ("inactive_supplier_orders", catalog.inactive_supplier_orders, o.INACTIVE_SUPPLIER_ORDERS_SQL, None),
    ("daily_kpi_by_region", catalog.daily_kpi_by_region, o.DAILY_KPI_BY_REGION_SQL, None),
    ("order_fulfillment", catalog.order_fulfillment, o.ORDER_FULFILLMENT_SQL, None),
    ("supplier_lead_time_adherence", catalog.supplier_lead_time_adherence, o.SUPPLIER_LEAD_TIME_ADHERENCE_SQL, None),
    ("order_change_history", catalog.order_change_history, o.ORDER_CHANGE_HISTORY_SQL, None),
    ("dashboard_kpi_job", catalog.dashboard_kpi_job, o.DASHBOARD_KPI_SQL, None),
    ("active_suppliers_30_days", catalog.active_suppliers_30_days, o.ACTIVE_SUPPLIERS_30_DAYS_SQL, None),
    ("daily_order_backlog", catalog.daily_order_backlog, o.DAILY_ORDER_BACKLOG_SQL, None),
    ("key_repair_job", catalog.key_repair_job, o.UNMATCHED_IDS_SQL, None),
    ("feed_reconciliation_report", catalog.feed_reconciliation_report, o.FEED_RECONCILIATION_REPORT_SQL, None),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, folder_name, name, fn, sql, cols):
    folder = f"{root}/{folder_name}"
    assert_same(fn(spark, folder), duck(folder), sql, cols)
