"""Data-quality checks: counts of failing rows, reported as PASS/FAIL rows.

A check produces ``(check_name, table_name, failed_count)``; a report adds
``status`` (PASS only when the count is 0) and one run time. Checks read the
feeds as received and gate nothing: a failure is reported, never raised.

All counts are rows, not keys. Several checks on one table are fused into a
single aggregation (one scan), first per key and then globally, so a key with
many rows is combined on the map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.stamps import run_stamp
from plantpulse.operators.joins import key_presence
from plantpulse.operators.ordering import sort_report

CHECK_COLUMNS = ["check_name", "table_name", "failed_count", "status"]
REPORT_COLUMNS = CHECK_COLUMNS + ["check_time"]


@dataclass(frozen=True)
class RowRule:
    """A per-row predicate counted over a table: failing rows are those where it is true.

    A null predicate counts as not failing.
    """

    name: str
    predicate: Column


def null_rule(name: str, col: str) -> RowRule:
    """Rows whose ``col`` is null."""
    return RowRule(name, F.col(col).isNull())


def not_positive_rule(name: str, col: str) -> RowRule:
    """Rows whose ``col`` is at most 0; a null value does not count."""
    return RowRule(name, F.col(col) <= 0)


def keyed_counts(df: DataFrame, key: str, rules: Sequence[RowRule] = ()) -> DataFrame:
    """Per key value (null as one value): rows and failing rows of each rule.

    Map-side combined, so a key holding many rows ships one partial row per
    task.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(r.predicate).alias(f"_r{i}") for i, r in enumerate(rules)],
    )


def table_checks(
    df: DataFrame,
    table_name: str,
    unique_key: str | None = None,
    unique_name: str | None = None,
    rules: Sequence[RowRule] = (),
) -> DataFrame:
    """Run a uniqueness check and row rules on one table in one aggregation.

    The uniqueness check counts surplus rows per key value: rows minus
    distinct values, null counting as one value, so three copies add 2. Rows
    are returned in the order: uniqueness check, then ``rules`` in order.
    """
    names: list[str] = []
    if unique_key is not None:
        keyed = keyed_counts(df, unique_key, rules)
        totals = [F.sum(F.col("_n") - 1).alias("_u")]
        totals += [F.sum(f"_r{i}").alias(f"_r{i}") for i in range(len(rules))]
        one_row = keyed.agg(*totals)
        names.append(unique_name or f"duplicate_{unique_key}_check")
        value_cols = ["_u"]
    else:
        one_row = df.agg(*[F.count_if(r.predicate).alias(f"_r{i}") for i, r in enumerate(rules)])
        value_cols = []
    value_cols += [f"_r{i}" for i in range(len(rules))]
    names += [r.name for r in rules]
    # One row with one count per check -> one row per check, in order.
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("_order"),
                F.lit(n).alias("check_name"),
                F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("failed_count"),
            )
            for i, (n, c) in enumerate(zip(names, value_cols))
        ]
    )
    return (
        one_row.select(F.inline(rows))
        .withColumn("table_name", F.lit(table_name))
        .select("_order", "check_name", "table_name", "failed_count")
    )


def reference_check(
    child: DataFrame,
    parent: DataFrame,
    child_key: str,
    parent_key: str,
    check_name: str,
    table_name: str,
) -> DataFrame:
    """Count child rows whose key equals no parent key (null equals null).

    One aggregation over both key columns (see ``key_presence``); no join.
    """
    presence = key_presence(child, parent, child_key, parent_key)
    return presence.agg(
        F.coalesce(F.sum(F.when(F.col("in_parent") == 0, F.col("child_rows"))), F.lit(0))
        .cast("bigint")
        .alias("failed_count")
    ).select(
        F.lit(0).alias("_order"),
        F.lit(check_name).alias("check_name"),
        F.lit(table_name).alias("table_name"),
        "failed_count",
    )


def with_status(checks: DataFrame) -> DataFrame:
    """Add ``status``: PASS when the count is 0, else FAIL."""
    return checks.withColumn(
        "status", F.when(F.col("failed_count") == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
    )


def report(parts: Sequence[DataFrame], run_time: str | None = None, stamped: bool = True) -> DataFrame:
    """Union check parts (in the given order) into a report with status and run time."""
    ordered = None
    for rank, part in enumerate(parts):
        part = part.withColumn("_order", F.lit(rank * 1000) + F.col("_order"))
        ordered = part if ordered is None else ordered.unionByName(part)
    assert ordered is not None, "a report needs at least one check"
    out = with_status(ordered)
    cols = list(CHECK_COLUMNS)
    if stamped:
        out = out.withColumn("check_time", run_stamp(run_time))
        cols.append("check_time")
    # The report is a handful of rows: sorting it is free and fixes check order.
    return sort_report(out, "_order").select(*cols)
