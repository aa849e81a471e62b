"""Rounding that matches decimal reports produced by NumPy-style rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column | str, places: int) -> Column:
    """Scale by 10**places, round half to even on the double, scale back.

    This is the scale-round-unscale rule of NumPy's ``round``: 4/32 -> 0.12,
    15/24 -> 0.62, 23/40 -> 0.57. ``F.round`` (half up) and ``F.bround``
    (decimal half even) differ from it on some doubles. Adding 0.0 turns -0.0
    into 0.0.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**places)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
