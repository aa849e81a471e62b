"""Named reports over a folder of feed tables.

Each function takes a session and a folder holding the tables as
``<folder>/<table>.parquet`` and returns a DataFrame. Reports are lazy; jobs,
merges, reject tables, samples and injections run Spark jobs when called and
return what they wrote or chose. These are the entry points a scheduler or notebook
calls; the logic lives in ``plantpulse.plans`` and ``plantpulse.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.functions.stamps import run_time_text
from plantpulse.plans import backlog, current_state, incremental
from plantpulse.plans import defect_presets as dp
from plantpulse.plans import diagnostics as diag
from plantpulse.plans import history
from plantpulse.plans import jobs
from plantpulse.plans import layers
from plantpulse.plans import monitoring as mon
from plantpulse.plans import reports, revisions, supply_base
from plantpulse.session import new_work_dir
from plantpulse.sources import feeds


def _feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return feeds.read_orders_raw(spark, folder), feeds.read_deliveries_raw(spark, folder)


def _prepared(spark: SparkSession, folder: str) -> DataFrame:
    return layers.prepared_from_raw(*_feeds(spark, folder))


def _delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    return layers.order_delivery_days(clean_orders(spark, folder), clean_deliveries(spark, folder))


# -- layers -------------------------------------------------------------------


def source_orders(spark: SparkSession, folder: str) -> DataFrame:
    return layers.source_orders(feeds.read_orders_raw(spark, folder))


def source_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return layers.source_deliveries(feeds.read_deliveries_raw(spark, folder))


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return layers.clean_orders(feeds.read_orders_raw(spark, folder))


def clean_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return layers.clean_deliveries(feeds.read_deliveries_raw(spark, folder))


def prepared_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _prepared(spark, folder)


def daily_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return layers.daily_kpi(_delivery_days(spark, folder))


# -- monitoring -----------------------------------------------------------------


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    return mon.dq_report(*_feeds(spark, folder))


def check_duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return mon.single_check(mon.order_checks(feeds.read_orders_raw(spark, folder)), mon.DUPLICATE_ORDER_ID)


def check_missing_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return mon.single_check(mon.order_row_checks(feeds.read_orders_raw(spark, folder)), mon.MISSING_SUPPLIER_ID)


def check_invalid_order_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return mon.single_check(
        mon.order_row_checks(feeds.read_orders_raw(spark, folder)), mon.INVALID_ORDER_QUANTITY
    )


def check_orphan_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return mon.single_check(mon.orphan_delivery_check(*_feeds(spark, folder)), mon.ORPHAN_DELIVERY)


def orphan_delivery_rows(spark: SparkSession, folder: str) -> DataFrame:
    return mon.orphan_delivery_rows(*_feeds(spark, folder))


def delivery_dq_checks(spark: SparkSession, folder: str) -> DataFrame:
    return mon.delivery_dq_checks(feeds.read_deliveries_raw(spark, folder))


def dimension_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    return mon.dimension_reference_check(
        feeds.read_orders_raw(spark, folder),
        feeds.read_plants(spark, folder),
        feeds.read_suppliers(spark, folder),
        feeds.read_materials(spark, folder),
    )


def order_volume_change(spark: SparkSession, folder: str) -> DataFrame:
    return mon.order_volume_change(daily_kpi(spark, folder))


def volume_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return mon.volume_drop_alerts(daily_kpi(spark, folder))


def calendar_day_volume_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return mon.calendar_day_volume_alerts(daily_kpi(spark, folder))


def daily_kpi_by_plant(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_kpi_by_plant(_delivery_days(spark, folder), feeds.read_plants(spark, folder))


def volume_drop_alerts_by_plant(spark: SparkSession, folder: str) -> DataFrame:
    return mon.volume_drop_alerts_by_plant(daily_kpi_by_plant(spark, folder))


# -- reports --------------------------------------------------------------------


def supplier_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.supplier_delivery_performance(_delivery_days(spark, folder), feeds.read_suppliers(spark, folder))


def material_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.material_delivery_performance(_delivery_days(spark, folder), feeds.read_materials(spark, folder))


def approx_daily_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_daily_kpi(_delivery_days(spark, folder))


def delivery_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_delay_histogram(_delivery_days(spark, folder))


def undelivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.undelivered_orders(clean_orders(spark, folder), clean_deliveries(spark, folder))


def orders_with_reference_data(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_with_reference_data(
        _prepared(spark, folder),
        feeds.read_plants(spark, folder),
        feeds.read_suppliers(spark, folder),
        feeds.read_materials(spark, folder),
    )


# -- diagnostics ----------------------------------------------------------------


def dedupe_orders_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    return diag.dedupe_orders_keep_last(feeds.read_orders_raw(spark, folder))


def dedupe_orders_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return diag.dedupe_orders_keep_first(feeds.read_orders_raw(spark, folder))


def dedupe_deliveries_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    return diag.dedupe_deliveries_keep_last(feeds.read_deliveries_raw(spark, folder))


def mark_duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    return diag.mark_duplicate_orders(feeds.read_orders_raw(spark, folder))


def standardize_order_status(spark: SparkSession, folder: str) -> DataFrame:
    return diag.standardize_order_status_map(feeds.read_orders_raw(spark, folder))


def standardize_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    return diag.standardize_delivery_status_map(feeds.read_deliveries_raw(spark, folder))


def unknown_status_values(spark: SparkSession, folder: str) -> DataFrame:
    return diag.unknown_status_values(*_feeds(spark, folder))


def timestamp_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return diag.timestamp_parse_failures(*_feeds(spark, folder))


def ingest_lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return diag.ingest_lag_histogram(*_feeds(spark, folder))


def duplicate_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    return diag.duplicate_order_keys(feeds.read_orders_raw(spark, folder))


def order_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Order messages the clean layer drops, written to a quarantine table; the table."""
    rejects = diag.order_rejects(feeds.read_orders_raw(spark, folder))
    out = new_work_dir(spark, "order_rejects") + "/quarantine"
    return jobs.quarantine(spark, rejects, out, jobs.ORDER_REJECTS_SCHEMA)


def delivery_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery messages the clean layer drops, written to a quarantine table; the table."""
    rejects = diag.delivery_rejects(feeds.read_deliveries_raw(spark, folder))
    out = new_work_dir(spark, "delivery_rejects") + "/quarantine"
    return jobs.quarantine(spark, rejects, out, jobs.DELIVERY_REJECTS_SCHEMA)


# -- sampling and defect injection ----------------------------------------------


def seeded_sample_orders(spark: SparkSession, folder: str) -> DataFrame:
    return dp.seeded_sample_orders(feeds.read_orders_raw(spark, folder))


def seeded_shuffle_orders(spark: SparkSession, folder: str) -> DataFrame:
    return dp.seeded_shuffle_orders(feeds.read_orders_raw(spark, folder))


def inject_duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    return dp.inject_duplicate_orders(feeds.read_orders_raw(spark, folder))


def inject_missing_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return dp.inject_missing_suppliers(feeds.read_orders_raw(spark, folder))


def inject_negative_quantities(spark: SparkSession, folder: str) -> DataFrame:
    return dp.inject_negative_quantities(feeds.read_orders_raw(spark, folder))


def inject_status_noise(spark: SparkSession, folder: str) -> DataFrame:
    return dp.inject_status_noise(feeds.read_orders_raw(spark, folder))


def inject_duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return dp.inject_duplicate_deliveries(feeds.read_deliveries_raw(spark, folder))


def inject_negative_delivered_quantities(spark: SparkSession, folder: str) -> DataFrame:
    return dp.inject_negative_delivered_quantities(feeds.read_deliveries_raw(spark, folder))


def inject_delivery_status_noise(spark: SparkSession, folder: str) -> DataFrame:
    return dp.inject_delivery_status_noise(feeds.read_deliveries_raw(spark, folder))


def inject_orphan_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return dp.inject_orphan_deliveries(*reversed(_feeds(spark, folder)))[0]


# -- jobs and exports -------------------------------------------------------------


def _feed_paths(folder: str) -> tuple[str, str]:
    return feeds.table_path(folder, feeds.ORDERS_RAW), feeds.table_path(folder, feeds.DELIVERIES_RAW)


def factory_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the report job into a fresh folder under the shared folder; the KPI table it wrote."""
    out = jobs.Outputs.under(new_work_dir(spark, "factory_report_job"))
    return jobs.report_job(spark, *_feed_paths(folder), out.prepared, out.kpi)


def factory_monitoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the report job, then the monitoring job on the KPI table it wrote; the DQ report."""
    out = jobs.Outputs.under(new_work_dir(spark, "factory_monitoring_job"))
    orders_path, deliveries_path = _feed_paths(folder)
    jobs.report_job(spark, orders_path, deliveries_path, out.prepared, out.kpi)
    return jobs.monitoring_job(spark, orders_path, deliveries_path, out.kpi, out.dq_report, out.alert_log)


def daily_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report job then monitoring job, all four outputs written; the alert log."""
    out = jobs.Outputs.under(new_work_dir(spark, "daily_run_job"))
    return jobs.daily_run(spark, *_feed_paths(folder), out)


def export_reports_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write KPI, DQ report and alert log as CSV; the KPI CSV read back."""
    dq = mon.dq_report(*_feeds(spark, folder), run_time=(run_time := run_time_text()))
    kpi_dir, _, _ = jobs.export_reports_csv(daily_kpi(spark, folder), dq, new_work_dir(spark, "export_reports_csv"), run_time)
    return jobs.read_kpi_csv(spark, kpi_dir)


# -- incremental and keyed state ------------------------------------------------------


def incremental_report_job(spark: SparkSession, folder: str, runs: int = 4) -> DataFrame:
    """Scheduled incremental runs over the feeds' landing-time range; the final KPI table."""
    orders_raw, deliveries_raw = _feeds(spark, folder)
    root = new_work_dir(spark, "incremental_report_job")
    kpi = None
    for cut in incremental.landing_cuts(orders_raw, deliveries_raw, runs):
        kpi = incremental.run_incremental(spark, orders_raw, deliveries_raw, root, cut)
    return kpi if kpi is not None else incremental.ReportState.at(spark, root).current_kpi()


def orders_current_state_merge(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """The order feed merged batch by batch into a current-state table; the final table."""
    path = new_work_dir(spark, "orders_current_state")
    return current_state.merge_feed(
        spark, feeds.read_orders_raw(spark, folder), feeds.ORDERS_RAW_SCHEMA, "order_id", path, batches
    )


def deliveries_current_state_merge(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """The delivery feed merged batch by batch into a current-state table; the final table."""
    path = new_work_dir(spark, "deliveries_current_state")
    return current_state.merge_feed(
        spark, feeds.read_deliveries_raw(spark, folder), feeds.DELIVERIES_RAW_SCHEMA, "delivery_id", path, batches
    )


# -- further reports ----------------------------------------------------------------


def feed_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level feed health per landing day and feed."""
    return diag.feed_health_daily(*_feeds(spark, folder))


def inactive_supplier_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders with inactive or not-yet-onboarded suppliers."""
    return reports.inactive_supplier_orders(
        layers.clean_orders(feeds.read_orders_raw(spark, folder)), feeds.read_suppliers(spark, folder)
    )


def daily_kpi_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs per sales region of the ordering plant."""
    return reports.daily_kpi_by_region(_delivery_days(spark, folder), feeds.read_plants(spark, folder))


def order_fulfillment(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered, open and timely quantities of every clean order."""
    return reports.order_fulfillment(_delivery_days(spark, folder))


def supplier_lead_time_adherence(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each supplier's orders that promise less than the standard lead time."""
    return reports.supplier_lead_time_adherence(
        clean_orders(spark, folder), feeds.read_suppliers(spark, folder), feeds.read_materials(spark, folder)
    )


def order_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every order and when it held."""
    return history.order_change_history(feeds.read_orders_raw(spark, folder))


def feed_reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of both feeds by what became of them."""
    return history.feed_reconciliation_report(*_feeds(spark, folder))


def dashboard_kpi_job(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs by plant, supplier and material, each by day, by month and in all; the written table."""
    return jobs.dashboard_job(spark, *_feed_paths(folder), new_work_dir(spark, "dashboard_kpi_job") + "/kpi")


def active_suppliers_30_days(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers and materials ordered in the 30 days up to each day."""
    return supply_base.active_in_period(supply_base.daily_id_sketches(clean_orders(spark, folder)))


def daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting and overdue orders and open units per plant at the end of each day."""
    return backlog.daily_order_backlog(_delivery_days(spark, folder))


def key_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that match nothing as typed, after writing both feeds with the clear cases repaired."""
    reference = {"plant_id": feeds.read_plants, "supplier_id": feeds.read_suppliers, "material_id": feeds.read_materials}
    out = new_work_dir(spark, "key_repair_job")
    known = {column: read(spark, folder) for column, read in reference.items()}
    return jobs.key_repair_job(*_feeds(spark, folder), known, f"{out}/orders", f"{out}/deliveries")


def kpi_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a day's published KPIs by late or corrected messages."""
    return revisions.kpi_revision_history(*_feeds(spark, folder))
