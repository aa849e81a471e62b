"""Known KPI -> alert pairs.

Each pair of consecutive days is its own two-day series, with its expected
change and whether it alerts; the closest miss (-38.46%) must stay quiet.
"""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from plantpulse.plans import monitoring as mon


@pytest.mark.parametrize(
    "day,previous,current,change,alerts",
    [
        (date(2024, 1, 4), 52, 32, -0.3846, False),
        (date(2024, 1, 18), 51, 28, -0.451, True),
        (date(2024, 2, 5), 44, 10, -0.7727, True),
        (date(2024, 2, 7), 56, 33, -0.4107, True),
        (date(2024, 2, 24), 38, 18, -0.5263, True),
    ],
)
def test_golden_pairs(spark, day, previous, current, change, alerts):
    kpi = spark.createDataFrame(
        [(day - timedelta(days=1), previous), (day, current)], "date date, total_orders bigint"
    )
    rows = mon.volume_drop_alerts(kpi, run_time="t").collect()
    if alerts:
        assert [(r.date, r.current_value, r.previous_value, r.pct_change) for r in rows] == [
            (day, current, float(previous), change)
        ]
    else:
        assert rows == []


@pytest.mark.parametrize("values", [[5, 3], [0, 5], [7]])
def test_no_alert_cases(spark, values):
    kpi = spark.createDataFrame(
        [(date(2024, 1, 1) + timedelta(days=i), v) for i, v in enumerate(values)], "date date, total_orders bigint"
    )
    assert mon.volume_drop_alerts(kpi).count() == 0


def test_threshold_in_message():
    from plantpulse.operators.alerts import drop_message

    assert drop_message(-0.4) == "Daily total_orders dropped by more than 40% compared with the previous day."
    assert "25%" in drop_message(-0.25)
