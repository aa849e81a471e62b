"""Seeded sampling, permutation and defect injection properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plantpulse.operators import defects, sampling
from plantpulse.plans import defect_presets as dp
from plantpulse.plans import monitoring as mon
from plantpulse.sources import feeds


@pytest.fixture(scope="module")
def orders(spark, odd):
    return feeds.read_orders_raw(spark, odd)


def _rows(df):
    return sorted((tuple((v is None, "" if v is None else str(v)) for v in r) for r in df.collect()))


def _offsets(df):
    return sorted(r[0] for r in df.select("feed_offset").collect())


def test_exact_size_and_partition_independence(spark, orders):
    msgs = dp.distinct_messages(orders)
    n = msgs.count()
    a = sampling.seeded_sample(msgs, "feed_offset", 0.03, 42)
    b = sampling.seeded_sample(msgs.repartition(7), "feed_offset", 0.03, 42)
    assert a.count() == round(0.03 * n)
    assert _offsets(a) == _offsets(b)
    assert len(set(_offsets(a))) == a.count()


def test_seeds_give_different_choices(spark, orders):
    msgs = dp.distinct_messages(orders)
    a = set(_offsets(sampling.seeded_sample(msgs, "feed_offset", 0.05, 1)))
    b = set(_offsets(sampling.seeded_sample(msgs, "feed_offset", 0.05, 2)))
    assert len(a & b) < len(a) / 2


def test_sample_matches_brute_force(spark):
    df = spark.range(1000).withColumnRenamed("id", "feed_offset")
    got = _offsets(sampling.seeded_sample(df, "feed_offset", 0.1, 7))
    ranked = df.select("feed_offset", sampling.row_hash(7, "feed_offset").alias("h")).collect()
    want = sorted(r.feed_offset for r in sorted(ranked, key=lambda r: (r.h, r.feed_offset))[:100])
    assert got == want


@pytest.mark.parametrize("frac", [0.0, 0.001, 1.0])
def test_edge_fractions(spark, frac):
    df = spark.range(50).withColumnRenamed("id", "feed_offset")
    assert sampling.seeded_sample(df, "feed_offset", frac, 3).count() == round(frac * 50)


def test_permutation_is_a_permutation(spark, orders):
    msgs = dp.distinct_messages(orders)
    out = dp.seeded_shuffle_orders(orders)
    assert _offsets(out) == _offsets(msgs)
    assert out.count() == msgs.count()
    moved = out.join(msgs.select("feed_offset", F.col("order_id").alias("o2")), "feed_offset").where(
        ~F.col("order_id").eqNullSafe(F.col("o2"))
    )
    assert moved.count() > 0.9 * msgs.count()
    again = dp.seeded_shuffle_orders(orders.repartition(3))
    assert _rows(out) == _rows(again)


def test_permutation_moves_ids_anywhere(spark):
    df = spark.range(3000).withColumnRenamed("id", "feed_offset").withColumn("v", F.col("feed_offset") * 2)
    out = sampling.seeded_permutation(df, "feed_offset", 5)
    assert _offsets(out) == list(range(3000))
    rows = out.collect()
    assert sorted(r.v for r in rows) == [2 * i for i in range(3000)]
    assert sum(abs(r.v // 2 - r.feed_offset) > 1000 for r in rows) > 1000


def _checks(o, d):
    return {r.check_name: r.failed_count for r in mon.dq_report(o, d).collect()}


def test_injections_raise_checks_by_planted_rows(spark, small):
    o_raw, d_raw = feeds.read_orders_raw(spark, small), feeds.read_deliveries_raw(spark, small)
    o = dp.distinct_messages(o_raw)
    d = dp.distinct_messages(d_raw)
    base = _checks(o, d)
    dup, k = defects.inject_duplicates(o, "feed_offset", 0.03, 42)
    assert _checks(dup, d)[mon.DUPLICATE_ORDER_ID] - base[mon.DUPLICATE_ORDER_ID] == k
    assert dup.select("feed_offset").distinct().count() == dup.count()
    nulls, _ = defects.inject_nulls(o, "feed_offset", "supplier_id", 0.02, 43)
    newly = nulls.alias("a").join(o.alias("b"), "feed_offset").where(
        F.col("a.supplier_id").isNull() & F.col("b.supplier_id").isNotNull()
    ).count()
    assert _checks(nulls, d)[mon.MISSING_SUPPLIER_ID] - base[mon.MISSING_SUPPLIER_ID] == newly
    orph, m = dp.inject_orphan_deliveries(d, o)
    assert m == max(5, int(0.01 * d.count()))
    assert _checks(o, orph)[mon.ORPHAN_DELIVERY] - base[mon.ORPHAN_DELIVERY] == m
    new_rows = orph.join(d, "feed_offset", "left_anti")
    assert new_rows.where(F.col("delivered_quantity").between(20, 180)).count() == m
    assert new_rows.where(F.col("order_id").startswith("ORDX")).count() == m


def test_status_noise_variants_standardize(spark, orders):
    from plantpulse.functions import standardize_order_status

    out = dp.inject_status_noise(orders)
    changed = out.join(dp.distinct_messages(orders).select("feed_offset", F.col("status").alias("s0")), "feed_offset")
    picked = changed.where(F.col("status").isin(dp.ORDER_STATUS_VARIANTS))
    assert picked.where(standardize_order_status("status") == "UNKNOWN").count() == 0
    assert picked.select("status").distinct().count() == 4


@pytest.fixture(scope="module")
def made_up_deliveries(spark):
    """400 deliveries invented for the test; every fourth quantity is null, zero, positive or negative."""
    quantity = F.element_at(F.array(F.lit(None).cast("bigint"), F.lit(0), F.lit(7), F.lit(-7)), (F.col("id") % 4 + 1).cast("int"))
    return spark.range(400).select(
        F.concat(F.lit("d"), "id").alias("delivery_id"),
        F.col("id").alias("feed_offset"),
        quantity.alias("delivered_quantity"),
        F.lit("Late").alias("delivery_status"),
    )


def _by_offset(df):
    return {r.feed_offset: r for r in df.collect()}


def test_duplicate_deliveries_are_exact_copies_under_new_offsets(made_up_deliveries):
    before = _by_offset(made_up_deliveries)
    after = _by_offset(dp.inject_duplicate_deliveries(made_up_deliveries))
    copies = [r for offset, r in after.items() if offset not in before]
    assert len(after) == 410 and len(copies) == 10
    assert {offset: after[offset] for offset in before} == before
    originals = {r.delivery_id: r for r in before.values()}
    assert all(r.feed_offset > 399 for r in copies)
    assert all(r.delivered_quantity == originals[r.delivery_id].delivered_quantity for r in copies)
    assert len({r.delivery_id for r in copies}) == 10


def test_negative_deliveries_keep_null_and_zero(made_up_deliveries):
    before = _by_offset(made_up_deliveries)
    after = _by_offset(dp.inject_negative_delivered_quantities(made_up_deliveries, frac=1.0))
    for offset, row in before.items():
        old = row.delivered_quantity
        assert after[offset].delivered_quantity == (None if old is None else -abs(old))
    some = _by_offset(dp.inject_negative_delivered_quantities(made_up_deliveries))
    assert len(some) == 400 and sum(some[k] != before[k] for k in before) <= 4


def test_delivery_status_noise_touches_its_share_of_labels_only(made_up_deliveries):
    before = _by_offset(made_up_deliveries)
    after = _by_offset(dp.inject_delivery_status_noise(made_up_deliveries))
    changed = [offset for offset in before if after[offset] != before[offset]]
    assert len(changed) == 12
    assert all(after[k].delivery_status in dp.DELIVERY_STATUS_VARIANTS for k in changed)
    assert all(after[k].delivered_quantity == before[k].delivered_quantity for k in changed)
