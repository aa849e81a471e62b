"""Near-copies by SimHash fingerprints that differ in a few bits.

Fingerprints are cut into one more segment than bits may differ, in a ring.
Some segment must then start a chain in which the differences of the first,
the first two, the first three segments and so on stay within their share of
the allowance. So its first segment is equal and the next differs in one bit at
most, which leaves one half of that equal: rows meet only on such keys, and
pairs are compared in full only if the whole chain holds.

Rows with one fingerprint are compared once. Of the links found in one place
only those that connect something new are passed on, so a large group of
near-copies never turns into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.components import component_roots
from plantpulse.llm.tables import settle

#: Fingerprints that are compared with one another in one place; larger buckets are split into blocks of this size.
BLOCK = 4096
#: Rows that a task compares together.
ROWS_AT_ONCE = 100_000


def fingerprint(text: str, words: int) -> int:
    """The 64-bit SimHash of the ``words``-word shingles of a text, in ASCII lower case; 0 without words.

    Each bit is 1 if it is set in more than half of the shingles' XXH64 hashes.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hash_of, counts, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64), 0
    spans = list(zip(starts, ends[min(words, len(found)) - 1 :].tolist()))
    for k in range(0, len(spans), 1 << 16):
        part = np.array([hash_of(line[a:b], 42) for a, b in spans[k : k + (1 << 16)]], "<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(part)
    return int.from_bytes(np.packbits(2 * counts > total, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` with a column ``fingerprint`` (long, the 64 bits). A null text counts as empty."""

    # Only the text goes to Python, and only the fingerprint comes back, whatever else the rows hold.
    @F.arrow_udf("long")
    def of_text(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py() or "", words) for t in texts], np.uint64).view(np.int64))

    return docs.drop("fingerprint").select("*", of_text.asNondeterministic()("text").alias("fingerprint"))


def segments(bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the ``bits + 1`` segments of a fingerprint."""
    edges = [64 * i // (bits + 1) for i in range(bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def chain_masks(start: int, bits: int) -> list[tuple[np.uint64, int]]:
    """Masks of the 1, 2, ... segments from ``start`` on around the ring, with the differences each may hold."""
    ring, mask, out = segments(bits), 0, []
    for n in range(1, bits + 2):
        first, width = ring[(start + n - 1) % (bits + 1)]
        mask |= ((1 << width) - 1) << first
        out.append((np.uint64(mask), n * bits // (bits + 1)))
    return out


def bucket_keys(bits: int):
    """The keys on which fingerprints within ``bits`` bits can meet: a segment and half of the next one."""
    ring, keys = segments(bits), []
    value = F.col("fingerprint")
    for i, (first, width) in enumerate(ring):
        after, length = ring[(i + 1) % len(ring)]
        for half, (a, n) in enumerate([(after, length // 2), (after + length // 2, length - length // 2)]):
            part = [F.shiftrightunsigned(value, x).bitwiseAND(F.lit((1 << w) - 1)) for x, w in ((first, width), (a, n))]
            keys.append(F.struct(F.lit(2 * i + half).alias("kind"), (F.shiftleft(part[0], 32) + part[1]).alias("key")))
    return F.array(*keys)


def new_links(group: np.ndarray, prints: np.ndarray, kinds: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Index pairs of rows of one group whose fingerprints link, without those that close a circle.

    ``group`` is sorted. Every pair of rows in a group is looked at, as arrays
    of all rows and their n-th followers.
    """
    root = np.arange(len(group))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    masks = [chain_masks(i, bits) for i in range(bits + 1)]
    rows = np.arange(len(group))
    n = 0
    while len(rows):
        n += 1
        rows = rows[rows + n < len(group)]
        rows = rows[group[rows] == group[rows + n]]
        apart = rows[root[rows] != root[rows + n]]
        differ = prints[apart] ^ prints[apart + n]
        start = kinds[apart] // 2
        linked = np.zeros(len(apart), bool)
        for i in np.unique(start):
            at = np.flatnonzero(start == i)
            for mask, most in masks[i]:
                at = at[np.bitwise_count(differ[at] & mask) <= most]
            linked[at] = True
        joined = False
        for i in apart[linked].tolist():
            a, b = find(i), find(i + n)
            if a != b:
                root[max(a, b)] = min(a, b)
                joined = True
                yield i, i + n
        while joined:  # all rows point at their roots again, so that the next comparison skips what is linked
            flat = root[root]
            joined = not np.array_equal(flat, root)
            root[:] = flat


def fingerprint_classes(prints: DataFrame, bits: int) -> DataFrame:
    """``(fingerprint, class, root)``: fingerprints linked by steps of at most ``bits`` bits share their class.

    A class is named after one of its fingerprints. Its root is the smallest
    ``doc_id`` that it reaches, null if none of its documents has an id.
    """
    nodes = settle(prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("lowest")), "fingerprints")
    rows = nodes.select("fingerprint", F.inline(bucket_keys(bits)))
    large = rows.groupBy("kind", "key").count().where(F.col("count") > BLOCK).select("kind", "key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    rows = rows.join(large, ["kind", "key"], "left").withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))))
    others = F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)
    cells = F.transform(others, lambda x: F.least("own", x) * F.coalesce("blocks", F.lit(1)) + F.greatest("own", x))
    rows = rows.select("kind", "key", F.explode(cells).alias("cell"), "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([c.cast(pa.int64()).to_numpy() for c in batch.columns], axis=1))
            if sum(map(len, held)) >= ROWS_AT_ONCE:
                table = np.concatenate(held)
                last = int(np.argmax((table[:, :3] == table[-1, :3]).all(axis=1)))
                held = [table[last:]]  # the last group may go on
                yield linked(table[:last])
        if held:
            yield linked(np.concatenate(held))

    def linked(table: np.ndarray) -> pa.RecordBatch:
        new = (table[1:, :3] != table[:-1, :3]).any(axis=1)
        pairs = list(new_links(np.concatenate([[0], np.cumsum(new)])[: len(table)], table[:, 3].view(np.uint64), table[:, 0], bits)) if len(table) else []
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(table[a, 3]), pa.array(table[b, 3])], names=["a", "b"])

    dealt = rows.repartition("kind", "key", "cell").sortWithinPartitions("kind", "key", "cell")
    roots = component_roots(dealt.mapInArrow(link, "a long, b long"))
    named = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = settle(named.select("fingerprint", F.coalesce("root", "fingerprint").alias("class"), "lowest"), "classes")
    return named.drop("lowest").join(named.groupBy("class").agg(F.min("lowest").alias("root")), "class").select("fingerprint", "class", "root")


def near_duplicates(docs: DataFrame, words: int, bits: int) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest document id that a document reaches over
    such links, null if none of them has an id.
    """
    prints = settle(with_fingerprints(docs.select("doc_id", "text"), words).drop("text"), "simhash")
    joined = prints.join(fingerprint_classes(prints, bits), "fingerprint", "left")
    return joined.select("doc_id", "fingerprint", F.col("root").alias("component_id"))


def one_of_each(docs: DataFrame, words: int, bits: int) -> DataFrame:
    """``docs`` with one row of every group of near-copies: one with the group's smallest document id."""
    rows = with_fingerprints(docs.select(F.struct("*").alias("row"), "doc_id", "text"), words).drop("text")
    rows = settle(rows.withColumn("place", F.monotonically_increasing_id()), "simhash")
    prints = rows.select("place", "doc_id", "fingerprint")
    named = prints.join(fingerprint_classes(prints, bits), "fingerprint")
    first = named.where(F.col("doc_id").eqNullSafe(F.col("root")))
    return rows.join(first.groupBy("class").agg(F.min("place").alias("place")), "place", "left_semi").select("row.*")
