"""Change against the previous point of a series, and drop alerts on it.

The previous point is the previous row of the series in date order, not the
previous calendar day: a day missing from the series is skipped, never
treated as zero (``fill_calendar`` makes the calendar-day variant). A series
is the whole table, or one group of the ``by`` keys; each group's window runs
in its own partition. The tables these run on hold one row per day (per
group), so a whole series always fits one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.numeric import round_half_even
from plantpulse.functions.stamps import run_stamp

ALERT_COLUMNS = [
    "alert_time",
    "alert_type",
    "date",
    "current_value",
    "previous_value",
    "pct_change",
    "message",
]

VOLUME_DROP = "ORDER_VOLUME_DROP"


def with_change(
    df: DataFrame,
    date_col: str = "date",
    value_col: str = "total_orders",
    by: Sequence[str] = (),
) -> DataFrame:
    """Rows of ``df`` with ``current_value``, ``previous_value`` and ``pct_change``.

    ``previous_value`` is the value of the preceding row (null on the first);
    ``pct_change`` = (current - previous) / previous, unrounded, and null on
    the first row or when the previous value is 0.
    """
    w = Window.partitionBy(*by).orderBy(F.col(date_col).asc_nulls_last())
    prev = F.lag(F.col(value_col)).over(w).cast("double")
    cur = F.col(value_col)
    return df.select(
        *by,
        F.col(date_col).alias("date"),
        cur.cast("bigint").alias("current_value"),
        prev.alias("previous_value"),
        F.try_divide(cur.cast("double") - prev, prev).alias("pct_change"),
    )


def drop_message(threshold: float, value_col: str = "total_orders") -> str:
    """Alert text for a threshold: -0.4 gives '... by more than 40% ...'."""
    pct = f"{abs(threshold) * 100:g}"
    return f"Daily {value_col} dropped by more than {pct}% compared with the previous day."


def drop_alerts(
    changes: DataFrame,
    threshold: float = -0.4,
    run_time: str | None = None,
    by: Sequence[str] = (),
    value_col: str = "total_orders",
) -> DataFrame:
    """Alert rows where the unrounded change is strictly below ``threshold``.

    Exactly the threshold does not alert, nor does a null change. The change
    is rounded to 4 places (half to even) after the test. An empty result
    keeps the seven alert columns.
    """
    hits = changes.where(F.col("pct_change") < F.lit(threshold))
    return hits.select(
        *by,
        run_stamp(run_time).alias("alert_time"),
        F.lit(VOLUME_DROP).alias("alert_type"),
        F.col("date"),
        F.col("current_value"),
        F.col("previous_value"),
        round_half_even("pct_change", 4).alias("pct_change"),
        F.lit(drop_message(threshold, value_col)).alias("message"),
    )


def fill_calendar(df: DataFrame, date_col: str = "date", value_col: str = "total_orders") -> DataFrame:
    """Extend a daily series to every calendar day from its first to its last date.

    Missing days get value 0. Only the day range is computed globally; the
    calendar is generated with ``sequence`` and left-joined to the series.
    """
    bounds = df.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    days = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias(date_col))
    values = df.select(date_col, value_col)
    return days.join(values, date_col, "left").select(
        date_col, F.coalesce(F.col(value_col), F.lit(0)).cast("bigint").alias(value_col)
    )
