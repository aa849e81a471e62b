"""Hot keys: one order id with a third of the rows, plus many null ids.

Results must stay exact; a brute-force count over the same made-up rows
states what they are.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from plantpulse.plans import diagnostics as diag
from plantpulse.plans import monitoring as mon
from plantpulse.sources.feeds import DELIVERIES_RAW_SCHEMA, ORDERS_RAW_SCHEMA

N = 3000


def _order_id(i):
    if i % 3 == 0:
        return "ORDHOT"
    if i % 10 == 1:
        return None
    return f"ORD{i % 700:05d}"


@pytest.fixture(scope="module")
def feeds(spark):
    orders = [
        (_order_id(i), "P", None if i % 17 == 0 else "S", "M", "2024-01-01 10:00:00", "2024-01-05",
         (i % 11) - 1, "Open", "2024-01-01 10:00:00", i // 2, datetime(2024, 1, 2))
        for i in range(N)
    ]
    deliveries = [
        (f"DEL{i % 500}", None if i % 9 == 0 else ("ORDHOT" if i % 2 else f"ORD{i:05d}"), "2024-01-04 10:00:00",
         5, "Delivered", "2024-01-04 10:00:00", i, datetime(2024, 1, 5))
        for i in range(N)
    ]
    return orders, deliveries, spark.createDataFrame(orders, ORDERS_RAW_SCHEMA), spark.createDataFrame(
        deliveries, DELIVERIES_RAW_SCHEMA
    )


def test_checks_exact_under_skew(feeds):
    orders, deliveries, o, d = feeds
    ids = Counter(r[0] for r in orders)
    order_ids = set(ids)
    want = {
        mon.DUPLICATE_ORDER_ID: len(orders) - len(ids),
        mon.MISSING_SUPPLIER_ID: sum(r[2] is None for r in orders),
        mon.INVALID_ORDER_QUANTITY: sum(r[6] is not None and r[6] <= 0 for r in orders),
        mon.ORPHAN_DELIVERY: sum(r[1] not in order_ids for r in deliveries),
    }
    got = {r.check_name: r.failed_count for r in mon.dq_report(o, d).collect()}
    assert got == want
    assert mon.orphan_delivery_rows(o, d).count() == want[mon.ORPHAN_DELIVERY]


def test_dedupe_and_marking_exact_under_skew(feeds):
    orders, _, o, _ = feeds
    last = {}
    for r in orders:
        if r[0] not in last or r[9] > last[r[0]][9]:
            last[r[0]] = r
    got = {r.order_id: r.feed_offset for r in diag.dedupe_orders_keep_last(o).collect()}
    assert got == {k: v[9] for k, v in last.items()}
    marked = diag.mark_duplicate_orders(o)
    assert marked.count() == len(orders)
    assert marked.where("is_duplicate").count() == len(orders) - len(set(r[0] for r in orders))
    keys = {r.order_id: (r.copies, r.distinct_offsets) for r in diag.duplicate_order_keys(o).collect()}
    hot = [r for r in orders if r[0] == "ORDHOT"]
    assert keys["ORDHOT"] == (len(hot), len({r[9] for r in hot}))


def test_hot_key_isolation_in_left_join(spark, feeds):
    from plantpulse.operators.joins import left_join_suffixed

    orders, deliveries, _, _ = feeds
    # Made-up unique left side; the right side sends half its rows to ORDHOT.
    left = spark.createDataFrame([(k, f"v{k}") for k in ["ORDHOT", "ORD00001", "ORD99999", None]], "order_id string, v string")
    right = spark.createDataFrame([(r[1], r[0]) for r in deliveries], "order_id string, delivery_id string")
    plain = left_join_suffixed(left, right, "order_id")
    isolated = left_join_suffixed(left, right, "order_id", left_unique=True, hot_keys=1)
    want = []
    for k, v in [("ORDHOT", "vORDHOT"), ("ORD00001", "vORD00001"), ("ORD99999", "vORD99999"), (None, "vNone")]:
        hits = [r[0] for r in deliveries if k is not None and r[1] == k]
        want += [(k, v, h) for h in hits] or [(k, v, None)]
    key = lambda t: tuple((x is None, x or "") for x in t)
    assert sorted(map(tuple, plain.collect()), key=key) == sorted(want, key=key)
    assert sorted(map(tuple, isolated.collect()), key=key) == sorted(want, key=key)


def test_kpis_from_delivery_days_equal_those_from_single_deliveries(feeds):
    from plantpulse.plans import layers

    _, _, o, d = feeds
    orders, deliveries = layers.clean_orders(o), layers.clean_deliveries(d)
    by_row = layers.daily_kpi(layers.prepared_orders(orders, deliveries)).collect()
    assert by_row == layers.daily_kpi(layers.order_delivery_days(orders, deliveries)).collect()
    assert by_row[0].total_deliveries > 1


def test_order_versions_do_not_depend_on_the_blocks(feeds):
    from plantpulse.plans.history import order_change_history

    _, _, o, _ = feeds
    whole, split = (sorted(map(str, order_change_history(o, bits).collect())) for bits in (30, 3))
    assert whole == split and len(whole) > 700
