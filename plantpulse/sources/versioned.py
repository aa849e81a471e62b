"""Versioned state tables with commit markers.

A state table lives in a folder: each version's rows in ``v=<n>/`` and, once
those rows are completely written, a small commit record in
``_commits/<n>/`` carrying the version's metadata (for example the
watermark of the run that wrote it). A writer that stops before its commit
record leaves a half-written version folder that nobody reads; redoing the
work writes the same version again, overwriting it. Nothing is deleted.

A version can hold the whole table (``read``) or only the rows that a step
changed (``history``, ``rows``), so that a small step writes little however
large the table has become. Tables with a ``key`` keep its values in so many
``buckets`` if there are several, and a step that looks up some keys reads only theirs. As versions
add up, they are merged level by level: eight of one level make one of the next,
so that every row is written again a few times at most and readers never need
more than some versions of each level.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "v"  # the column that tells which version a row of ``history`` was written in

_BUCKET = "bucket"

#: Versions of one level that are merged into one of the next.
LEVEL_SIZE = 8

_COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("meta", T.StringType())])


class VersionedTable:
    """One logical table stored as committed, immutable versions."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str | None = None, buckets: int = 1):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.buckets = buckets

    def latest(self) -> tuple[int, dict] | None:
        """(version, metadata) of the highest committed version, or None.

        Only the newest commit record is brought to the driver.
        """
        try:
            records = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.path}/_commits/*")
            rows = records.where(F.col("version").isNotNull()).orderBy(F.desc("version")).limit(1).collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if not rows:
            return None
        return int(rows[0]["version"]), json.loads(rows[0]["meta"] or "{}")

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of ``version`` (default: the latest committed); empty if none."""
        if version is None:
            latest = self.latest()
            if latest is None:
                return self.spark.createDataFrame([], self.schema)
            version = latest[0]
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={version}").select(*self.schema.fieldNames())

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, near: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``near``, a table that has the key column too."""
        if self.buckets <= 1:
            return [0]
        return [r[0] for r in near.select(self._bucket()).distinct().collect()]  # at most one row for each bucket

    def rows(self, versions: Sequence[int], near: DataFrame | list[int] | None = None) -> DataFrame:
        """Rows of the given versions, with their version in ``v``.

        With ``near``, a table that has the key column too, only the buckets that
        hold its keys are read; they hold other keys as well. Several tables laid
        out by one key can share the answer of ``buckets_of`` instead.
        """
        schema = T.StructType([*self.schema.fields, T.StructField(VERSION, T.LongType())])
        if not versions:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        found = reader.parquet(*[f"{self.path}/v={v}" for v in versions])
        if near is not None and self.key is not None and _BUCKET in found.columns:
            found = found.where(F.col(_BUCKET).isin(near if isinstance(near, list) else self.buckets_of(near)))
        return found.select(*schema.fieldNames())

    def history(self, version: int | None, since: int = 0) -> DataFrame:
        """Rows of all versions from ``since`` to ``version``, with their version in ``v``; none for None."""
        schema = T.StructType([*self.schema.fields, T.StructField(VERSION, T.LongType())])
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path).where(F.col(VERSION).between(since, version))

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as the rows of ``version`` (overwriting a half-written attempt).

        Returns the written rows read back, so later steps do not recompute
        ``df``'s lineage. Every task writes its own file into each bucket, so
        rows are not shuffled for it. The version is not visible until ``commit``.
        """
        df, path = df.select(*self.schema.fieldNames()), f"{self.path}/v={version}"
        if self.key is None or self.buckets <= 1:
            df.write.mode("overwrite").parquet(path)
        else:
            df.withColumn(_BUCKET, self._bucket()).write.mode("overwrite").partitionBy(_BUCKET).parquet(path)
        return self.read(version)

    def commit(self, version: int, meta: dict | None = None) -> None:
        """Make ``version`` the latest visible version."""
        record = self.spark.createDataFrame([(version, json.dumps(meta or {}))], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("overwrite").json(f"{self.path}/_commits/{version}")


def full_level(live: list[list[int]]) -> int:
    """How many of the newest of ``live``, pairs of version and level, are due to be merged."""
    levels = [level for _, level in live[-LEVEL_SIZE:]]
    return LEVEL_SIZE if levels == levels[-1:] * LEVEL_SIZE else 0


def with_merged(live: list[list[int]], count: int, version: int) -> list[list[int]]:
    """``live`` after the newest ``count`` versions were merged into ``version``."""
    return [*live[:-count], [version, live[-1][1] + 1]]


def next_version(committed: tuple[int, dict] | None, stream: str | None, batch_id: int) -> int | None:
    """The version for a numbered batch of ``stream``, or None if that batch is committed already.

    Batch numbers only mean something within one stream. If another stream
    wrote the table (its checkpoint folder was lost or replaced, so numbers
    start again at 0), its batches would be taken for old ones; that is an
    error, not a skip.
    """
    if committed is None:
        return 0
    version, meta = committed
    if meta.get("stream") != stream:
        raise ValueError(
            f"the table was written by stream {meta.get('stream')}, not {stream}: "
            "restore that stream's checkpoint, or start with an empty output folder"
        )
    return None if batch_id <= meta["batch"] else version + 1
