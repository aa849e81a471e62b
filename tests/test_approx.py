"""The KPI table with counts as doubles holds the same values as the daily KPI table."""

from __future__ import annotations

from plantpulse import catalog


def test_approx_daily_kpi_within_tolerance(spark, root):
    folder = f"{root}/sf0.01"
    exact = {r.date: r for r in catalog.daily_kpi(spark, folder).collect()}
    approx = {r.date: r for r in catalog.approx_daily_kpi(spark, folder).collect()}
    assert set(exact) == set(approx)
    for day, e in exact.items():
        a = approx[day]
        for col in ("total_orders", "total_deliveries"):
            assert abs(a[col] - e[col]) <= 0.05 * e[col], (day, col, a[col], e[col])
        assert a.on_time_delivery_rate == e.on_time_delivery_rate
        assert a.avg_delivery_delay_days == e.avg_delivery_delay_days
