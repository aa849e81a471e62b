"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.session import new_work_dir


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The work behind it then runs once, and a lost executor costs only a read.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text"):
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit("")).alias(column)
