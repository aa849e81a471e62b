"""Current-state tables of the raw feeds: the last-arrived copy of every id.

Feed rows are merged batch by batch into a table keyed by order id (or
delivery id). Values are stored as received. A merge appends the batch's
last copy per id as a new version of the table (see
``plantpulse.sources.versioned``) and leaves everything else alone, so its
cost follows the batch and not the table. Readers take the copy with the
highest ``feed_offset``: replays and re-processed batches change nothing.
Rows with a null id are not stored. Versions are merged level by level as they add
up, and ``compact`` folds them all into one. The tables are laid out by id, so
looking up a few ids reads only the files that can hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.operators.dedupe import keep_last
from plantpulse.operators.merge import latest_copies
from plantpulse.sources.versioned import VersionedTable, full_level, next_version, with_merged


#: Parts into which a table is laid out by id. Raise it for large feeds, so that each holds a few GB.
BUCKETS = 8


def state_table(spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = BUCKETS) -> VersionedTable:
    """The state table at ``path``; ``buckets`` must stay as they were at its first merge."""
    return VersionedTable(spark, path, schema, key, buckets)


def _live(table: VersionedTable) -> list[list[int]]:
    committed = table.latest()
    return committed[1]["live"] if committed else []


def current_rows(table: VersionedTable, key: str, ids: DataFrame | None = None) -> DataFrame:
    """The last-arrived copy of every id merged so far, or of those in ``ids`` only."""
    rows = table.rows([v for v, _ in _live(table)], near=ids)
    if ids is not None:
        rows = rows.join(ids.select(key).distinct(), key, "left_semi")
    return latest_copies(rows, key)


def merge_batch(table: VersionedTable, batch: DataFrame, key: str, batch_id: int, stream: str | None = None) -> None:
    """Merge one numbered batch of ``stream``; a batch that was merged before is skipped."""
    committed = table.latest()
    version = next_version(committed, stream, batch_id)
    if version is None:
        return
    live = [*(committed[1]["live"] if committed else []), [version, 0]]
    table.write(keep_last(batch.where(F.col(key).isNotNull()), [key]), version)
    table.commit(version, {"stream": stream, "batch": batch_id, "live": live})
    while count := full_level(_live(table)):
        _merge_versions(table, key, count)


def _merge_versions(table: VersionedTable, key: str, count: int) -> None:
    """Write the current rows of the newest ``count`` versions as one."""
    last, meta = table.latest()
    table.write(latest_copies(table.rows([v for v, _ in meta["live"][-count:]]), key), last + 1)
    table.commit(last + 1, {**meta, "live": with_merged(meta["live"], count, last + 1)})


def compact(table: VersionedTable, key: str) -> None:
    """Write the current rows as one version, so that readers need no older one."""
    if live := _live(table):
        _merge_versions(table, key, len(live))


def offset_batches(feed: DataFrame, batches: int) -> list[tuple[int, int]]:
    """``batches`` contiguous, ascending ``feed_offset`` ranges covering the feed."""
    b = feed.agg(F.min("feed_offset").alias("lo"), F.max("feed_offset").alias("hi")).collect()[0]
    if b["lo"] is None:
        return []
    lo, hi = int(b["lo"]), int(b["hi"])
    size = max(1, -(-(hi - lo + 1) // batches))
    return [(start, min(hi, start + size - 1)) for start in range(lo, hi + 1, size)]


def merge_feed(
    spark: SparkSession, feed: DataFrame, schema: T.StructType, key: str, path: str, batches: int = 4
) -> DataFrame:
    """Merge a whole feed into the state table at ``path`` in ascending offset batches."""
    table = state_table(spark, path, schema, key)
    for i, (lo, hi) in enumerate(offset_batches(feed, batches)):
        merge_batch(table, feed.where(F.col("feed_offset").between(lo, hi)), key, i)
    return current_rows(table, key)
