"""Batch jobs: the report job, the monitoring job and the daily run.

The report job reads both raw feeds, builds the prepared table and writes
it, then computes the daily KPIs from the written table (which shares the
work without holding anything in memory and cuts the lineage), writes them
and returns them. The monitoring job reads the raw feeds and the KPI table
the report job wrote, writes the data-quality report and the alert log, and
returns the report. Failing checks are reported, never raised.

Outputs are overwritten as a whole: a rerun after a failure or stop leaves
exactly what one clean run leaves. Paths are arguments. Feeds and outputs are
Parquet by default; ``fmt="csv"`` reads headed CSV feeds (declared schema,
missing-value tokens) and writes headed CSV outputs, the small reports as one
sorted file each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.functions.stamps import run_time_text
from plantpulse.operators.alerts import ALERT_COLUMNS
from plantpulse.operators.ordering import sort_report
from plantpulse.plans import layers
from plantpulse.plans import monitoring as mon
from plantpulse.plans.dashboard import dashboard_kpi
from plantpulse.plans.key_repair import repaired, unmatched_ids
from plantpulse.plans.layers import KPI_SCHEMA
from plantpulse.session import stored
from plantpulse.sources.csv import read_csv, read_feed_csv, write_csv, write_report_csv
from plantpulse.sources.feeds import DELIVERIES_RAW_SCHEMA, ORDERS_RAW_SCHEMA

DQ_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("failed_count", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("check_time", T.StringType()),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("alert_time", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("current_value", T.LongType()),
        T.StructField("previous_value", T.DoubleType()),
        T.StructField("pct_change", T.DoubleType()),
        T.StructField("message", T.StringType()),
    ]
)


DASHBOARD_SCHEMA = T.StructType(
    [
        T.StructField("scope", T.StringType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("grain", T.StringType()),
        T.StructField("period_start", T.DateType()),
        *KPI_SCHEMA.fields[1:],
    ]
)


@dataclass(frozen=True)
class Outputs:
    """Locations of the four outputs of a daily run."""

    prepared: str
    kpi: str
    dq_report: str
    alert_log: str

    @staticmethod
    def under(folder: str) -> "Outputs":
        f = folder.rstrip("/")
        return Outputs(f"{f}/prepared", f"{f}/daily_kpi", f"{f}/dq_report", f"{f}/alert_log")


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def _write(df: DataFrame, path: str, fmt: str, sort_by: list | None = None) -> None:
    """Overwrite ``path``; in CSV, small reports (``sort_by`` given) become one sorted file."""
    if fmt == "csv":
        if sort_by is not None:
            write_report_csv(df, path, sort_by)
        else:
            write_csv(df, path, "yyyy-MM-dd HH:mm:ss")
    else:
        df.write.mode("overwrite").parquet(path)


def read_feeds(
    spark: SparkSession, orders_path: str, deliveries_path: str, fmt: str = "parquet"
) -> tuple[DataFrame, DataFrame]:
    """Both raw feeds, with their declared schemas."""
    if fmt == "csv":
        return read_feed_csv(spark, orders_path, ORDERS_RAW_SCHEMA), read_feed_csv(spark, deliveries_path, DELIVERIES_RAW_SCHEMA)
    return (
        _read(spark, orders_path, ORDERS_RAW_SCHEMA, fmt),
        _read(spark, deliveries_path, DELIVERIES_RAW_SCHEMA, fmt),
    )


def csv_intake_job(
    spark: SparkSession, orders_path: str | Sequence[str], deliveries_path: str | Sequence[str], orders_out: str, deliveries_out: str
) -> tuple[DataFrame, DataFrame]:
    """CSV exports of both feeds in; typed feed tables written and returned.

    Values go by each file's own header, so exports of different systems can be
    loaded together. A file that lacks a column stops the job before it writes.
    """
    feeds = [(read_csv(spark, orders_path, ORDERS_RAW_SCHEMA), orders_out), (read_csv(spark, deliveries_path, DELIVERIES_RAW_SCHEMA), deliveries_out)]
    for rows, out in feeds:
        _write(rows, out, "parquet")
    return _read(spark, orders_out, ORDERS_RAW_SCHEMA, "parquet"), _read(spark, deliveries_out, DELIVERIES_RAW_SCHEMA, "parquet")


def report_job(
    spark: SparkSession,
    orders_path: str,
    deliveries_path: str,
    prepared_out: str,
    kpi_out: str,
    fmt: str = "parquet",
    out_fmt: str | None = None,
) -> DataFrame:
    """Raw feeds in; prepared table and daily KPI table written; the KPI table returned.

    Outputs have the feeds' format unless ``out_fmt`` names another.
    """
    orders_raw, deliveries_raw = read_feeds(spark, orders_path, deliveries_path, fmt)
    prepared = layers.prepared_from_raw(orders_raw, deliveries_raw)
    out_fmt = out_fmt or fmt
    _write(prepared, prepared_out, out_fmt)
    written = _read(spark, prepared_out, layers.PREPARED_SCHEMA, out_fmt)
    _write(layers.daily_kpi(written), kpi_out, out_fmt, ["date"])
    return sort_report(_read(spark, kpi_out, KPI_SCHEMA, out_fmt), "date")


def dashboard_job(spark: SparkSession, orders_path: str, deliveries_path: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Raw feeds in; the KPI table of all dashboard levels written and returned."""
    orders_raw, deliveries_raw = read_feeds(spark, orders_path, deliveries_path, fmt)
    days = layers.order_delivery_days(layers.clean_orders(orders_raw), layers.clean_deliveries(deliveries_raw))
    _write(dashboard_kpi(days), out, fmt)
    return _read(spark, out, DASHBOARD_SCHEMA, fmt)


def key_repair_job(
    orders_raw: DataFrame, deliveries_raw: DataFrame, reference: dict[str, DataFrame], orders_out: str, deliveries_out: str
) -> DataFrame:
    """Write both feeds with mistyped ids repaired; return the list of ids that match nothing.

    ``reference`` holds the table of known ids for each id column of the orders.
    """
    links = [(deliveries_raw, orders_raw, "order_id"), *[(orders_raw, table, column) for column, table in reference.items()]]
    ids = reduce(DataFrame.unionByName, [unmatched_ids(*link) for link in links])
    ids = stored(ids, "unmatched_ids")
    orders = reduce(lambda feed, column: repaired(feed, ids, column), reference, orders_raw)
    _write(orders, orders_out, "parquet")
    _write(repaired(deliveries_raw, ids, "order_id"), deliveries_out, "parquet")
    return ids


def monitoring_job(
    spark: SparkSession,
    orders_path: str,
    deliveries_path: str,
    kpi_path: str,
    dq_out: str,
    alerts_out: str,
    run_time: str | None = None,
    threshold: float = -0.4,
    fmt: str = "parquet",
) -> DataFrame:
    """Raw feeds and the written KPI table in; DQ report and alert log written; report returned.

    Both outputs carry the same run time. An alert log without breaches is
    written empty, with its seven columns (in CSV, its header).
    """
    run_time = run_time or run_time_text()
    orders_raw, deliveries_raw = read_feeds(spark, orders_path, deliveries_path, fmt)
    kpi = _read(spark, kpi_path, KPI_SCHEMA, fmt)
    _write(mon.dq_report(orders_raw, deliveries_raw, run_time), dq_out, fmt, [_check_order(), F.col("check_name")])
    _write(mon.volume_drop_alerts(kpi, threshold, run_time).select(*ALERT_COLUMNS), alerts_out, fmt, ["date"])
    return sort_report(_read(spark, dq_out, DQ_SCHEMA, fmt), _check_order())


def _check_order():
    """Position of a check in the report's fixed order (0 for other checks)."""
    names = [mon.DUPLICATE_ORDER_ID, mon.MISSING_SUPPLIER_ID, mon.INVALID_ORDER_QUANTITY, mon.ORPHAN_DELIVERY]
    return F.array_position(F.array(*[F.lit(n) for n in names]), F.col("check_name"))


def daily_run(
    spark: SparkSession,
    orders_path: str,
    deliveries_path: str,
    outputs: Outputs,
    run_time: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The report job, then the monitoring job on the KPI table it wrote; the alert log returned.

    The monitoring step starts only after the KPI table is completely
    written (the report job's write has returned). Rerunning from the start
    after a stop rewrites all four outputs whole.
    """
    report_job(spark, orders_path, deliveries_path, outputs.prepared, outputs.kpi, fmt)
    monitoring_job(
        spark, orders_path, deliveries_path, outputs.kpi, outputs.dq_report, outputs.alert_log, run_time, fmt=fmt
    )
    return sort_report(_read(spark, outputs.alert_log, ALERT_SCHEMA, fmt), "date")


def export_reports_csv(
    kpi: DataFrame, dq: DataFrame, out_dir: str, run_time: str | None = None, threshold: float = -0.4
) -> tuple[str, str, str]:
    """Write the KPI table, DQ report and alert log as headed CSV files under ``out_dir``.

    Each is one file: KPI and alerts sorted by date, the report in check
    order. The alerts come from the KPI file just written, so the KPI steps run
    once. Returns the three output folders.
    """
    base = out_dir.rstrip("/")
    kpi_dir, dq_dir, alert_dir = f"{base}/daily_kpi", f"{base}/dq_report", f"{base}/alert_log"
    write_report_csv(kpi, kpi_dir, ["date"])
    write_report_csv(dq, dq_dir, [_check_order(), F.col("check_name")])
    alerts = mon.volume_drop_alerts(read_kpi_csv(kpi.sparkSession, kpi_dir), threshold, run_time)
    write_report_csv(alerts.select(*ALERT_COLUMNS), alert_dir, ["date"])
    return kpi_dir, dq_dir, alert_dir


def read_kpi_csv(spark: SparkSession, path: str) -> DataFrame:
    return sort_report(read_csv(spark, path, KPI_SCHEMA), "date")


def read_dq_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, DQ_SCHEMA)


def read_alerts_csv(spark: SparkSession, path: str) -> DataFrame:
    return sort_report(read_csv(spark, path, ALERT_SCHEMA), "date")


ORDER_REJECTS_SCHEMA = T.StructType(ORDERS_RAW_SCHEMA.fields + [T.StructField("reject_reason", T.StringType())])
DELIVERY_REJECTS_SCHEMA = T.StructType(
    DELIVERIES_RAW_SCHEMA.fields + [T.StructField("reject_reason", T.StringType())]
)


def quarantine(
    spark: SparkSession, rejects: DataFrame, out: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Write rejected messages with their reason to a quarantine table (overwriting); return it.

    The quarantine keeps the messages as received, so they can be fixed at
    the source and resent; it is partitioned by nothing and read back with
    its declared schema.
    """
    _write(rejects, out, fmt)
    return _read(spark, out, schema, fmt)
