"""Batch jobs write their outputs whole and return what they wrote."""

from __future__ import annotations

from plantpulse.plans import jobs, layers
from plantpulse.plans import monitoring as mon
from plantpulse.sources import feeds
from tests.compare import same_rows


def _paths(folder):
    return feeds.table_path(folder, feeds.ORDERS_RAW), feeds.table_path(folder, feeds.DELIVERIES_RAW)


def test_daily_run_writes_four_outputs_and_reruns_cleanly(spark, small, scratch_dir):
    out = jobs.Outputs.under(scratch_dir)
    alerts = jobs.daily_run(spark, *_paths(small), out, run_time="2024-03-01 00:00:00")
    o, d = feeds.read_orders_raw(spark, small), feeds.read_deliveries_raw(spark, small)
    prepared = layers.prepared_from_raw(o, d)
    assert same_rows(spark.read.parquet(out.prepared), prepared)
    kpi = layers.daily_kpi(prepared)
    assert same_rows(spark.read.parquet(out.kpi), kpi)
    assert same_rows(alerts, mon.volume_drop_alerts(kpi, run_time="2024-03-01 00:00:00"))
    dq = spark.read.parquet(out.dq_report)
    assert {r.check_time for r in dq.collect()} == {"2024-03-01 00:00:00"}
    # A rerun overwrites everything with the same content.
    jobs.daily_run(spark, *_paths(small), out, run_time="2024-03-01 00:00:00")
    assert spark.read.parquet(out.prepared).count() == prepared.count()
    assert spark.read.parquet(out.kpi).count() == kpi.count()


def test_export_reports_csv_reads_back(spark, small, scratch_dir):
    o, d = feeds.read_orders_raw(spark, small), feeds.read_deliveries_raw(spark, small)
    kpi = layers.daily_kpi(layers.prepared_from_raw(o, d))
    dq = mon.dq_report(o, d, "2024-03-01 00:00:00")
    kpi_dir, dq_dir, alert_dir = jobs.export_reports_csv(kpi, dq, scratch_dir, "2024-03-01 00:00:00", threshold=-2.0)
    back = jobs.read_kpi_csv(spark, kpi_dir)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in kpi.collect()]
    assert [tuple(r) for r in jobs.read_dq_csv(spark, dq_dir).collect()] == [tuple(r) for r in dq.collect()]
    assert jobs.read_alerts_csv(spark, alert_dir).count() == 0
    import glob

    parts = glob.glob(f"{alert_dir}/part-*.csv")
    assert len(parts) == 1 and open(parts[0]).read().startswith("alert_time,alert_type,date,")


def test_daily_run_on_csv_feeds(spark, small, scratch_dir):
    from plantpulse.sources.csv import write_csv

    o, d = feeds.read_orders_raw(spark, small), feeds.read_deliveries_raw(spark, small)
    write_csv(o.repartition(2), f"{scratch_dir}/in/orders")
    write_csv(d.repartition(2), f"{scratch_dir}/in/deliveries")
    out = jobs.Outputs.under(f"{scratch_dir}/out")
    alerts = jobs.daily_run(
        spark, f"{scratch_dir}/in/orders", f"{scratch_dir}/in/deliveries", out, run_time="t", fmt="csv"
    )
    from plantpulse.sources.csv import NA_TOKENS
    from pyspark.sql import functions as F

    def tokens_to_null(df):
        return df.select(
            *[F.when(~F.col(c).isin(NA_TOKENS), F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
        )

    kpi = layers.daily_kpi(layers.prepared_from_raw(tokens_to_null(o), tokens_to_null(d)))
    assert [tuple(r) for r in jobs.read_kpi_csv(spark, out.kpi).collect()] == [tuple(r) for r in kpi.collect()]
    assert same_rows(alerts, mon.volume_drop_alerts(kpi, run_time="t"))
    dq = jobs.read_dq_csv(spark, out.dq_report).collect()
    assert [r.check_name for r in dq][0] == "duplicate_order_id_check" and len(dq) == 4
