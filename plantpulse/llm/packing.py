"""Documents packed into token sequences of one length.

Lengths are whole numbers up to the capacity, so the packing is planned on the
number of pieces of each length, a table that never outgrows the capacity.
Pieces longer than a third of a sequence fit at most two to a sequence: each,
from the longest down, is matched with the longest partner that fits. Shorter
pieces then go, longest first, where the least room is left over. Spark numbers
the pieces of each length, and the number tells a piece its place in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantpulse.llm.tables import settle, whole_text
from plantpulse.llm.words import encoder_for, in_slices

#: Bits of a lookup key that hold a piece's number among those of its length.
NUMBER_BITS = 44


def token_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int = 0) -> DataFrame:
    """The token ids of every document and an end id, in pieces of at most ``capacity``.

    Only documents longer than that are cut; what is left over comes first.
    Returns ``doc_id, piece, start, length, ids`` with ids as little-endian
    unsigned 32-bit integers. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for batch in in_slices(batches):
            rows, numbers, starts, pieces = [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    numbers.append(k)
                    starts.append(a)
                    pieces.append(ids[4 * a : 4 * b])
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0).take(pa.array(rows, pa.int64())),
                    "piece": pa.array(numbers, pa.int32()),
                    "start": pa.array(starts, pa.int64()),
                    "length": pa.array([len(p) // 4 for p in pieces], pa.int64()),
                    "ids": pa.array(pieces, pa.binary()),
                }
            )

    schema = StructType([docs.schema["doc_id"]]).add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    return docs.select("doc_id", whole_text()).mapInArrow(cut, schema)


class BinPlan:
    """Places for ``counts[length]`` pieces of each length in as few sequences as best fit finds.

    ``runs`` has rows ``(length, first number, first sequence, offset)``: pieces
    of that length, from that number to the next run's, go one each into
    consecutive sequences, all at that offset.
    """

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int]] = []
        self.placed = dict.fromkeys(counts, 0)
        self.open: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, how many)
        self.rooms: list[int] = []
        left = {n: k for n, k in counts.items() if k}
        self._match([n for n in sorted(left) if 3 * n > capacity], left)
        for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
            self._fit(length, left[length])

    def _put(self, length: int, first: int, many: int, offset: int) -> None:
        self.runs.append((length, self.placed[length], first, offset))
        self.placed[length] += many

    def _leave(self, room: int, first: int, many: int) -> None:
        if many and room:
            if room not in self.open:
                self.open[room] = []
                insort(self.rooms, room)
            self.open[room].append((first, many))

    def _match(self, large: list[int], left: dict[int, int]) -> None:
        while large:
            length = large[-1]
            k = bisect_left(large, self.capacity - length + 1) - 1
            partner = large[k] if k >= 0 else None
            if partner == length and left[length] == 1:
                partner = large[k - 1] if k > 0 else None
            many = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            self._put(length, self.sequences, many, 0)
            left[length] -= many
            if partner is not None:
                self._put(partner, self.sequences, many, length)
                left[partner] -= many
            self._leave(self.capacity - length - (partner or 0), self.sequences, many)
            self.sequences += many
            large[:] = [n for n in large if left[n]] if partner is not None else large[:-1]

    def _fit(self, length: int, many: int) -> None:
        while many:
            k = bisect_left(self.rooms, length)
            if k == len(self.rooms):
                each = self.capacity // length
                new = -(-many // each)
                self._leave(self.capacity, self.sequences, new)
                self.sequences += new
                continue
            room = self.rooms[k]
            first, bins = self.open[room].pop()
            if not self.open[room]:
                del self.open[room], self.rooms[k]
            each = min(room // length, many)
            used = min(bins, many // each)
            for i in range(each):
                self._put(length, first, used, self.capacity - room + i * length)
            self._leave(room - each * length, first, used)
            self._leave(room, first + used, bins - used)
            many -= each * used


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """All rows of ``pieces`` with their ``sequence_id`` and ``offset``.

    ``length`` tells a row's size. A row whose length is null, below 1 or over
    ``capacity`` gets null for both. Columns with the two new names are replaced.
    """
    fits = F.col("length").between(1, capacity)
    carried = F.struct(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")])
    rows = pieces.select(carried.alias("row"), F.when(fits, F.col("length")).cast("long").alias("size"))

    # Only the sizes go to Python, since the rows may hold long lists of ids.
    @F.arrow_udf("struct<task: int, nth: long>")
    def number(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task, before = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            sizes = batch.fill_null(0).to_numpy(zero_copy_only=False)
            order = np.argsort(sizes, kind="stable")
            found, first, many = np.unique(sizes[order], return_index=True, return_counts=True)
            nth = np.empty(len(sizes), np.int64)
            nth[order] = np.arange(len(sizes)) - np.repeat(first - before[found], many)
            before[found] += many
            yield pa.StructArray.from_arrays([pa.array(np.full(len(sizes), task, np.int32)), pa.array(nth)], names=["task", "nth"])

    numbered = rows.withColumn("number", number.asNondeterministic()("size"))
    numbers = settle(numbered, "packing").select("row", "size", "number.task", "number.nth")
    counts = numbers.where("size is not null").groupBy("size", "task").agg(F.count("*").alias("many"))
    plan = BinPlan({r["size"]: r["many"] for r in counts.groupBy("size").agg(F.sum("many").alias("many")).collect()}, capacity)
    runs = np.array(sorted(plan.runs) or [(0, 0, 0, 0)], np.int64)
    shared = pieces.sparkSession.sparkContext.broadcast(runs)
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("size", "task", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("before"))
    ranked = numbers.join(before, ["size", "task"], "left").select("row", "size", (F.col("before") + F.col("nth")).alias("rank"))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, first, sequence, offset = shared.value.T
        none = sizes.is_null().to_numpy(zero_copy_only=False)
        size, rank = (a.fill_null(0).to_numpy(zero_copy_only=False) for a in (sizes, ranks))
        at = np.maximum(np.searchsorted((lengths << NUMBER_BITS) + first, (size << NUMBER_BITS) + rank, "right") - 1, 0)
        places = [pa.array(sequence[at] + rank - first[at], mask=none), pa.array(offset[at], mask=none)]
        return pa.StructArray.from_arrays(places, names=["sequence_id", "offset"])

    return ranked.withColumn("place", place("size", "rank")).select("row.*", "place.sequence_id", "place.offset")
