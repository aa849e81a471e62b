"""The command-line entry point runs the daily job end to end in its own process."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq


def test_daily_command(small, scratch_dir):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = f"{scratch_dir}/out"
    cmd = [
        sys.executable, "-m", "plantpulse", "daily",
        "--orders", f"{small}/factory_orders_raw.parquet",
        "--deliveries", f"{small}/factory_deliveries_raw.parquet",
        "--out", out, "--master", "local[2]", "--run-time", "2024-03-01 00:00:00",
    ]
    env = dict(os.environ, PYTHONPATH=repo, PYSPARK_SUBMIT_ARGS="--conf spark.ui.enabled=false pyspark-shell")
    done = subprocess.run(cmd, cwd=scratch_dir, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    for name in ("prepared", "daily_kpi", "dq_report", "alert_log"):
        assert os.path.isdir(f"{out}/{name}")
    dq = pq.read_table(f"{out}/dq_report").to_pylist()
    assert {r["check_time"] for r in dq} == {"2024-03-01 00:00:00"} and len(dq) == 4
