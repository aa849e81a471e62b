"""Repeatable defect injection: corrupt a clean table on purpose.

Each injector works on any DataFrame with a unique row id (a feed's
``feed_offset``) and chooses its rows with an exact seeded sample, so a
data-quality rule can be tested against a known number of planted defects:
each function returns the corrupted table and the number of rows it touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.operators.sampling import row_hash, with_choice


def inject_duplicates(df: DataFrame, id_col: str, frac: float, seed: int) -> tuple[DataFrame, int]:
    """Append one exact copy of each sampled row, with a new, unused id above all ids.

    The copy of the row with id ``i`` gets ``max_id + 1 + (i - min_id)``,
    unique because input ids are unique.
    """
    marked, t = with_choice(df, id_col, frac, seed)
    if t.k == 0:
        return df, 0
    lo, hi = int(t.min_id), int(t.max_id)
    copies = marked.where(F.col("_chosen")).drop("_chosen").withColumn(
        id_col, F.lit(hi + 1 - lo).cast("bigint") + F.col(id_col)
    )
    return df.unionByName(copies), t.k


def inject_nulls(df: DataFrame, id_col: str, col: str, frac: float, seed: int) -> tuple[DataFrame, int]:
    """Set ``col`` to null on a sampled share of the rows."""
    marked, t = with_choice(df, id_col, frac, seed)
    out = marked.withColumn(col, F.when(~F.col("_chosen"), F.col(col))).drop("_chosen")
    return out.select(*df.columns), t.k


def inject_negatives(df: DataFrame, id_col: str, col: str, frac: float, seed: int) -> tuple[DataFrame, int]:
    """Force ``col`` to minus its absolute value on a sampled share (null and 0 stay)."""
    marked, t = with_choice(df, id_col, frac, seed)
    out = marked.withColumn(
        col, F.when(F.col("_chosen"), -F.abs(F.col(col))).otherwise(F.col(col))
    ).drop("_chosen")
    return out.select(*df.columns), t.k


def inject_label_noise(
    df: DataFrame, id_col: str, col: str, variants: Sequence[str], frac: float, seed: int
) -> tuple[DataFrame, int]:
    """Replace ``col`` on a sampled share with a variant picked by a separate seeded hash.

    The pick depends on the seed and the row id only, not on the old value.
    """
    marked, t = with_choice(df, id_col, frac, seed)
    pick = F.pmod(row_hash(seed, id_col, "variant"), F.lit(len(variants))) + 1
    choice = F.element_at(F.array(*[F.lit(v) for v in variants]), pick.cast("int"))
    out = marked.withColumn(col, F.when(F.col("_chosen"), choice).otherwise(F.col(col))).drop("_chosen")
    return out.select(*df.columns), t.k
