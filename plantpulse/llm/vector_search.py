"""Exact top-k search by inner product, one component at a time.

Candidates are stored in blocks as postings: for each component, the rows where
it is not zero and its values there. A query adds, for each component that it
has, the weighted postings to a dense array of scores, so every candidate gets
its full score. Each block keeps its best k, and the best of those are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.llm.tables import settle

#: Rows in a block of candidates, and in one of queries.
CANDIDATES, QUERIES = 8192, 1024
#: The largest component and score.
MOST = 2**63 - 1


class Postings:
    """A block of integer vectors by component; columns that are mostly filled are kept whole."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.rows = len(vectors)
        self.columns = []
        for column in vectors.T:
            at = np.flatnonzero(column)
            values = np.ascontiguousarray(column)
            self.columns.append((slice(None), values) if 4 * len(at) > self.rows else (at, values[at]))

    def scores(self, query: np.ndarray) -> np.ndarray:
        total = np.zeros(self.rows, self.columns[0][1].dtype if self.columns else np.int64)
        for k in np.flatnonzero(query):
            at, values = self.columns[k]
            total[at] += query[k] * values
        return total


def _as_matrix(vectors: list[bytes]) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros. The type holds every score."""
    rows = [np.frombuffer(v, "<i8") for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _fitting(a: np.ndarray, b: np.ndarray) -> type:
    """The type that holds every score; Python's own numbers if no other does."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return np.int32 if most < 2**31 else np.int64 if most < 2**62 else object


def nearest(vectors: DataFrame, is_query: Column, k: int, scale: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best rows for every query row.

    Components become ``floor(scale * x)``; the score is their inner product.
    All rows but the query's own are candidates, those with the same ``vec_id``
    too. Equal scores go to the smaller ``vec_id``. Rows with a null id, or whose
    ``embedding`` is null or holds null or non-finite components, take no part.
    Numbers that no long can hold become the nearest that one can: components
    before scores are taken, and scores before they are compared.
    """
    x = F.col("embedding")
    sound = F.col("vec_id").isNotNull() & x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < math.inf))

    def whole(v: Column) -> Column:
        scaled = scale * v.cast("double")
        return F.when(scaled >= 2.0**63, F.lit(MOST)).when(scaled <= -(2.0**63), F.lit(-MOST)).otherwise(F.floor(scaled))

    rows = vectors.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, whole).alias("x"), is_query.alias("is_query"))

    def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v, "<i8").tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary()), batch.column(2)], names=["vec_id", "x", "is_query"])

    packed = rows.mapInArrow(to_bytes, "vec_id long, x binary, is_query boolean")
    packed = settle(packed.withColumn("row", F.monotonically_increasing_id()), "vectors")
    total = packed.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()

    def deal(size: int, each: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(max(1, -(-size // each))))

    entry = F.struct("vec_id", "row", "x")
    candidates = packed.groupBy(deal(total["all"], CANDIDATES).alias("block")).agg(F.collect_list(entry).alias("candidates"))
    queries = packed.where("is_query").groupBy(deal(total["queries"], QUERIES).alias("part")).agg(F.collect_list(entry).alias("queries"))

    def every(size: int, each: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, -(-size // each)) - 1).cast("long")))

    # Every block meets every part in a place of its own, so tasks grow with both.
    candidates = candidates.withColumn("part", every(total["queries"], QUERIES))
    queries = queries.withColumn("block", every(total["all"], CANDIDATES))
    pairs = candidates.join(queries, ["block", "part"]).select("candidates", "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                found, asked = (batch.column(i)[pair].values for i in (0, 1))
                ids, own = (found.field(i).to_numpy() for i in (0, 1))
                order = np.argsort(ids, kind="stable")  # so that an earlier place is a smaller id
                ids, own = ids[order], own[order]
                block, wanted = _as_matrix(found.field(2).to_pylist())[order], _as_matrix(asked.field(2).to_pylist())
                width = max(block.shape[1], wanted.shape[1])
                block, wanted = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (block, wanted))
                kind = _fitting(block, wanted)
                postings, wanted = Postings(block.astype(kind)), wanted.astype(kind)
                out: list[tuple] = []
                for query, query_id, row in zip(wanted, asked.field(0).to_pylist(), asked.field(1).to_pylist()):
                    scores = np.clip(postings.scores(query), -MOST, MOST).astype(np.int64)
                    scores[own == row] = np.iinfo(np.int64).min
                    best = np.arange(len(scores))
                    if len(scores) > k:
                        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
                        best = np.concatenate([np.flatnonzero(scores > edge), np.flatnonzero(scores == edge)[:k]])
                    best = best[np.lexsort((best, -scores[best]))][:k]
                    best = best[own[best] != row]
                    out += zip([row] * len(best), [query_id] * len(best), ids[best].tolist(), scores[best].tolist())
                columns = list(zip(*out)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row", "query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
