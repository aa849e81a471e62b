"""Physical plan shape: no Python evaluation, no Cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from plantpulse import catalog


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "fn",
    [
        catalog.daily_kpi,
        catalog.dq_report,
        catalog.prepared_orders,
        catalog.daily_kpi_by_plant,
        catalog.supplier_delivery_performance,
        catalog.orders_with_reference_data,
        catalog.dimension_reference_check,
        catalog.duplicate_order_keys,
        catalog.mark_duplicate_orders,
        catalog.order_rejects,
        catalog.volume_drop_alerts,
    ],
)
def test_plan_is_jvm_only_and_pairwise_free(spark, small, fn):
    plan = _plan(fn(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_kpi_scan_reads_only_needed_columns(spark, small):
    plan = _plan(catalog.daily_kpi(spark, small))
    order_scans = [l for l in plan.splitlines() if l.startswith("ReadSchema") and "order_date" in l]
    assert order_scans and all("material_id" not in l and "status" not in l for l in order_scans)


def test_dedupe_combines_before_shuffle(spark, small):
    plan = _plan(catalog.clean_orders(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_kpi_has_no_distinct_expand(spark, small):
    assert "Expand" not in _plan(catalog.daily_kpi(spark, small))


@pytest.mark.parametrize("fn", [catalog.dq_report, catalog.dimension_reference_check, catalog.check_orphan_deliveries])
def test_checks_aggregate_instead_of_joining(spark, small, fn):
    plan = _plan(fn(spark, small))
    assert "Join" not in plan


def test_dq_report_scans_each_feed_once(spark, small):
    plan = _plan(catalog.dq_report(spark, small))
    scans = [l for l in plan.splitlines() if l.startswith("Location")]
    assert len(scans) == 2


def test_prepared_join_has_a_hot_key_branch(spark, small):
    plan = _plan(catalog.prepared_orders(spark, small))
    assert "LeftSemi" in plan and "LeftAnti" in plan


@pytest.mark.parametrize(
    "fn",
    [
        catalog.clean_orders,
        catalog.clean_deliveries,
        catalog.prepared_orders,
        catalog.mark_duplicate_orders,
        catalog.dedupe_orders_keep_last,
        catalog.orphan_delivery_rows,
        catalog.undelivered_orders,
        catalog.orders_with_reference_data,
    ],
)
def test_row_level_queries_never_gather_into_one_partition(spark, small, fn):
    assert "SinglePartition" not in _plan(fn(spark, small))


@pytest.mark.parametrize("fn", [catalog.daily_kpi_by_plant, catalog.check_missing_supplier, catalog.check_invalid_order_quantity])
def test_no_growing_result_or_key_is_shuffled_needlessly(spark, small, fn):
    plan = _plan(fn(spark, small))
    if fn is catalog.daily_kpi_by_plant:
        assert "SinglePartition" not in plan and "REPARTITION" not in plan
    else:
        assert "hashpartitioning(order_id" not in plan
