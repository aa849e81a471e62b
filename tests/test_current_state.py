"""Batch-wise keyed merges end at the last-arrived copy per id; re-merging changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.operators.merge import latest_copies
from plantpulse.plans import current_state
from plantpulse.plans import diagnostics as diag
from plantpulse.sources import feeds
from tests.compare import same_rows
from tests.fixtures import spoil_other_buckets


def test_merge_in_batches_equals_last_arrived(spark, odd, scratch_dir):
    o = feeds.read_orders_raw(spark, odd)
    got = current_state.merge_feed(spark, o, feeds.ORDERS_RAW_SCHEMA, "order_id", f"{scratch_dir}/state", 5)
    want = diag.dedupe_orders_keep_last(o.where("order_id IS NOT NULL"))
    assert same_rows(got, want)


def test_replayed_and_stale_batches_change_nothing(spark, small, scratch_dir):
    d = feeds.read_deliveries_raw(spark, small)
    table = current_state.state_table(spark, f"{scratch_dir}/state", feeds.DELIVERIES_RAW_SCHEMA, "delivery_id")
    current_state.merge_batch(table, d, "delivery_id", 0)
    before = current_state.current_rows(table, "delivery_id")
    # The same batch again under a new batch id, and an older copy of every row.
    current_state.merge_batch(table, d, "delivery_id", 1)
    assert same_rows(before, current_state.current_rows(table, "delivery_id"))
    stale = d.withColumn("feed_offset", F.col("feed_offset") - 1_000_000).withColumn("order_id", F.lit("X"))
    current_state.merge_batch(table, stale, "delivery_id", 2)
    assert same_rows(before, current_state.current_rows(table, "delivery_id"))
    # A batch id already committed is skipped.
    current_state.merge_batch(table, stale, "delivery_id", 1)
    assert table.latest()[0] == 2
    current_state.compact(table, "delivery_id")
    assert same_rows(before, current_state.current_rows(table, "delivery_id"))
    assert same_rows(before, table.read())


def test_a_merge_writes_only_its_own_rows(spark, small, scratch_dir):
    o = feeds.read_orders_raw(spark, small)
    table = current_state.state_table(spark, f"{scratch_dir}/state", feeds.ORDERS_RAW_SCHEMA, "order_id")
    current_state.merge_batch(table, o, "order_id", 0)
    current_state.merge_batch(table, o.where("order_id IS NOT NULL").limit(1), "order_id", 1)
    assert table.read(1).count() == 1


def test_batches_of_another_stream_are_an_error(spark, small, scratch_dir):
    o = feeds.read_orders_raw(spark, small)
    table = current_state.state_table(spark, f"{scratch_dir}/state", feeds.ORDERS_RAW_SCHEMA, "order_id")
    current_state.merge_batch(table, o, "order_id", 0, stream="first")
    with pytest.raises(ValueError, match="written by stream first"):
        current_state.merge_batch(table, o, "order_id", 0, stream="second")


def test_the_row_merged_first_wins_on_equal_offset(spark):
    schema = "k string, feed_offset bigint, row string, v bigint"
    rows = [("a", 5, "stored", 0), ("a", 5, "incoming", 1), ("b", 1, "new", 1), (None, 9, "no key", 1)]
    got = sorted(tuple(r) for r in latest_copies(spark.createDataFrame(rows, schema), "k").collect())
    assert got == [("a", 5, "stored"), ("b", 1, "new")]


def test_many_merges_leave_few_versions(spark, small, scratch_dir):
    o = feeds.read_orders_raw(spark, small)
    got = current_state.merge_feed(spark, o, feeds.ORDERS_RAW_SCHEMA, "order_id", f"{scratch_dir}/state", 19)
    table = current_state.state_table(spark, f"{scratch_dir}/state", feeds.ORDERS_RAW_SCHEMA, "order_id")
    assert [level for _, level in table.latest()[1]["live"]] == [1, 1, 0, 0, 0]
    assert same_rows(got, diag.dedupe_orders_keep_last(o.where("order_id IS NOT NULL")))


def test_a_lookup_reads_only_the_files_of_its_ids(spark, small, scratch_dir):
    o = feeds.read_orders_raw(spark, small)
    current_state.merge_feed(spark, o, feeds.ORDERS_RAW_SCHEMA, "order_id", f"{scratch_dir}/state", 2)
    table = current_state.state_table(spark, f"{scratch_dir}/state", feeds.ORDERS_RAW_SCHEMA, "order_id")
    wanted = spark.createDataFrame([(o.where("order_id IS NOT NULL").first()["order_id"],)], "order_id string")
    spoil_other_buckets(table, wanted)
    want = diag.dedupe_orders_keep_last(o.join(wanted, "order_id"))
    assert same_rows(current_state.current_rows(table, "order_id", wanted), want)


def test_rows_are_written_by_the_tasks_that_hold_them(spark, scratch_dir):
    table = current_state.state_table(spark, f"{scratch_dir}/t", T.StructType([T.StructField("id", T.StringType())]), "id", buckets=2)
    written = table.write(spark.range(0, 3000, 1, 3).select(F.col("id").cast("string")), 0)
    assert written.count() == 3000
    assert len(written.inputFiles()) == 3 * 2
