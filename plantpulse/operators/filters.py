"""Row filters of the clean layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is above 0; zero, negative and null go."""
    return df.where(F.col(col) > 0)


def require_fields(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    return df.na.drop(how="any", subset=list(cols))
