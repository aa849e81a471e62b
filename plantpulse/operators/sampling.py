"""Repeatable, partition-independent sampling and permutation.

Rows are identified by a unique id column (a feed's ``feed_offset``). Each
row gets a 64-bit hash of ``(seed, id)``; the choice depends only on the
seed and the ids, never on how the data is split into partitions, and
different seeds give unrelated choices.

Exact-size sampling takes the ``k = round(frac * n)`` rows with the smallest
``(hash, id)``. The k-th smallest value is found without sorting the table:
a histogram over the top 16 hash bits (at most 65,536 counts) locates the
bucket holding it, a second histogram over the next 16 bits narrows that to
about n / 2**32 rows, and only those few are ordered. Each step is a
map-side combined aggregation whose result size is bounded by 65,536 rows,
whatever the data size; the sample itself is then a plain filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.session import ensure_checkpoint_dir


def row_hash(seed: int, id_col: str, salt: str = "") -> Column:
    """64-bit hash of (seed, salt, id); signed, uniformly spread."""
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), F.lit(salt), F.col(id_col))


def _locate(hist: list[tuple[int, int]], k: int) -> tuple[int, int]:
    """Bucket holding the k-th smallest value (1-based) and the rank within it."""
    seen = 0
    for bucket, count in sorted(hist):
        if seen + count >= k:
            return bucket, k - seen
        seen += count
    raise ValueError("k exceeds the number of rows")


@dataclass(frozen=True)
class Threshold:
    """The k-th smallest (hash, id) pair; rows at or below it are chosen."""

    n: int
    k: int
    hash_value: int | None
    id_value: int | None
    min_id: int | None = None
    max_id: int | None = None

    def chosen(self, hash_col: Column, id_col: Column) -> Column:
        if self.k == 0 or self.hash_value is None:
            return F.lit(False)
        h, i = F.lit(self.hash_value).cast("bigint"), F.lit(self.id_value).cast("bigint")
        return (hash_col < h) | ((hash_col == h) & (id_col <= i))


def exact_threshold(df: DataFrame, id_col: str, frac: float, seed: int, salt: str = "") -> Threshold:
    """Compute the selection threshold for an exact ``round(frac * n)``-row sample.

    The (hash, id) pairs are computed once and checkpointed to the shared
    checkpoint folder (16 bytes a row), so the up to three small
    aggregations that follow (bounded results) do not recompute ``df``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keyed = df.select(row_hash(seed, id_col, salt).alias("_h"), F.col(id_col).alias("_id")).checkpoint()
    b1 = F.shiftright("_h", 48)
    rows1 = keyed.groupBy(b1.alias("b")).agg(
        F.count(F.lit(1)).alias("c"), F.min("_id").alias("lo"), F.max("_id").alias("hi")
    ).collect()
    hist1 = [(r["b"], r["c"]) for r in rows1]
    n = sum(c for _, c in hist1)
    lo = min((r["lo"] for r in rows1), default=None)
    hi = max((r["hi"] for r in rows1), default=None)
    k = round(frac * n)
    if k == 0:
        return Threshold(n, 0, None, None, lo, hi)
    top, r1 = _locate(hist1, k)
    inner = keyed.where(b1 == top)
    b2 = F.shiftright("_h", 32).bitwiseAND(F.lit(0xFFFF))
    hist2 = [(r[0], r[1]) for r in inner.groupBy(b2.alias("b")).count().collect()]
    mid, r2 = _locate(hist2, r1)
    boundary = inner.where(b2 == mid).orderBy("_h", "_id").limit(r2)
    last = boundary.agg(F.max(F.struct("_h", "_id")).alias("m")).collect()[0]["m"]
    return Threshold(n, k, int(last["_h"]), int(last["_id"]), lo, hi)


def with_choice(
    df: DataFrame, id_col: str, frac: float, seed: int, flag: str = "_chosen", salt: str = ""
) -> tuple[DataFrame, Threshold]:
    """``df`` with a boolean column marking an exact seeded sample of its rows."""
    t = exact_threshold(df, id_col, frac, seed, salt)
    return df.withColumn(flag, t.chosen(row_hash(seed, id_col, salt), F.col(id_col))), t


def seeded_sample(df: DataFrame, id_col: str, frac: float, seed: int) -> DataFrame:
    """Exactly ``round(frac * n)`` distinct rows, chosen by seed, without replacement."""
    marked, _ = with_choice(df, id_col, frac, seed)
    return marked.where(F.col("_chosen")).drop("_chosen")


def _with_rank(df: DataFrame, id_col: str, seed: int, salt: str) -> DataFrame:
    """``df`` with ``_rank``: each row's place (from 1) in the order of its seeded hash.

    Hashes fall into 65,536 ranges, whatever the number of rows. A row's place
    is its number within its range plus the rows of all lower ranges, so no
    sort ever spans the table.
    """
    staged = df.withColumn("_h", row_hash(seed, id_col, salt)).withColumn("_range", F.shiftright("_h", 48))
    lower = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # at most 65,536 rows
    before = staged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = before.select("_range", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_h", id_col))
    ranked = staged.withColumn("_place", place).join(F.broadcast(before), "_range")
    return ranked.withColumn("_rank", F.col("_before") + F.col("_place")).drop("_h", "_range", "_place", "_before")


def seeded_permutation(df: DataFrame, id_col: str, seed: int) -> DataFrame:
    """Reassign ``id_col`` so the output ids are the input ids in a seed-determined order.

    Rows and ids are each ranked by a hash of their own, and a row takes the id
    of its rank. Any row can so take any id, at every size.
    """
    rows = _with_rank(df, id_col, seed, "order").drop(id_col)
    ids = _with_rank(df.select(id_col), id_col, seed, "ids")
    return rows.join(ids, "_rank").select(*df.columns)
