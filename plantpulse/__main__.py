"""Command-line entry point for the batch jobs.

    python -m plantpulse report      --orders P --deliveries P --out DIR [--format csv]
    python -m plantpulse monitor     --orders P --deliveries P --kpi P --out DIR [--format csv]
    python -m plantpulse daily       --orders P --deliveries P --out DIR [--format csv]
    python -m plantpulse incremental --orders P --deliveries P --state DIR --cut "yyyy-MM-dd HH:mm:ss"

Under ``spark-submit`` the launcher's master and settings apply; ``--master``
sets one for a standalone run. Outputs go under ``--out`` as ``prepared``,
``daily_kpi``, ``dq_report`` and ``alert_log``.
"""

from __future__ import annotations

import argparse
import sys

from plantpulse.plans import incremental, jobs
from plantpulse.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m plantpulse", description="Order/delivery feed reports on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("report", "monitor", "daily", "incremental"):
        c = sub.add_parser(name)
        c.add_argument("--orders", required=True, help="order feed location")
        c.add_argument("--deliveries", required=True, help="delivery feed location")
        c.add_argument("--master", default=None, help="Spark master for a standalone run")
        c.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="feed and output format")
        if name == "incremental":
            c.add_argument("--state", required=True, help="folder holding the incremental state")
            c.add_argument("--cut", required=True, help="landing-time cut, yyyy-MM-dd HH:mm:ss[.ffffff]")
        else:
            c.add_argument("--out", required=True, help="output folder")
        if name == "monitor":
            c.add_argument("--kpi", required=True, help="KPI table written by the report job")
        c.add_argument("--run-time", default=None, help="run stamp for the reports (default: now)")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, "plantpulse-" + args.command, shuffle_partitions=None)
    fmt = args.format
    if args.command == "incremental":
        orders, deliveries = jobs.read_feeds(spark, args.orders, args.deliveries, fmt)
        result = incremental.run_incremental(spark, orders, deliveries, args.state, args.cut)
    else:
        out = jobs.Outputs.under(args.out)
        if args.command == "report":
            result = jobs.report_job(spark, args.orders, args.deliveries, out.prepared, out.kpi, fmt)
        elif args.command == "monitor":
            result = jobs.monitoring_job(
                spark, args.orders, args.deliveries, args.kpi, out.dq_report, out.alert_log, args.run_time, fmt=fmt
            )
        else:
            result = jobs.daily_run(spark, args.orders, args.deliveries, out, args.run_time, fmt)
    result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
