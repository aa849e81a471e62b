"""Session settings and the shared work folder.

Jobs that write intermediate or output tables need a folder every executor
can reach. On a cluster that is the folder the cluster names in
``spark.checkpoint.dir``; it is read from the session, never invented. Only a
local-mode session without that setting (a test or a laptop run) gets a fresh
scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on. Timestamps are zone-less, but a fixed UTC
# session zone keeps any zoned conversion reproducible; AQE re-plans joins and
# coalesces shuffle partitions from runtime statistics and splits skewed join
# partitions. A split join partition is no longer clustered on its key, so
# when the next step needs that clustering (the per-order KPI aggregate after
# the order/delivery join) AQE would skip the split; forcing it adds a
# map-side combined shuffle only when a skewed partition is actually found.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = "local[*]",
    app_name: str = "plantpulse",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    ``master=None`` leaves the master to the launcher (``spark-submit``) and
    ``shuffle_partitions=None`` leaves the session's own setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new scratch folder, which
    is also registered as its checkpoint folder. A cluster session without it
    is an error: a machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    scratch = tempfile.mkdtemp(prefix="plantpulse-")
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of ``name``."""
    base = shared_dir(spark)
    path = f"{base}/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        local = path[len("file:"):] if path.startswith("file:") else path
        os.makedirs(local, exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, so that the work behind it runs once."""
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the shared folder if needed."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
