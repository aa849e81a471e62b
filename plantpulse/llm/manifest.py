"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Rows are leaves of one tree for each group; the roots of these trees are the
leaves of the last one. Builders take aligned ranges of leaves and append every
node to a log as soon as it is complete, which is postorder. The place of a node
in the log then follows from the sizes of the subtrees before it, so proofs find
their siblings without a search. The root nodes of the ranges are the leaves of
the next pass, until one range is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from plantpulse.llm.tables import settle

#: Nodes that are hashed together.
RUN = 3
#: Levels, and so leaves, that one builder covers.
LEVELS = 7
LEAVES = RUN**LEVELS

_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest_of(*columns: str) -> Column:
    """SHA-256 over columns as text, each with its length in bytes before it, or ``-`` if it is null."""
    texts = [F.col(c).cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def _hash(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def height_of(leaves: int) -> int:
    """Levels above the leaves of a tree with so many of them, or of a builder's full range."""
    height = 0
    while RUN**height < min(leaves, LEAVES):
        height += 1
    return height


def postorder_log(leaves: list[str], height: int) -> list[str]:
    """All nodes over consecutive leaves, each appended once it is complete; the last runs may be short."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(height + 1)]

    def append(node: str, level: int) -> None:
        while True:
            log.append(node)
            runs[level].append(node)
            if level == height or len(runs[level]) < RUN:
                return
            node, runs[level] = _hash(runs[level]), []
            level += 1

    for leaf in leaves:
        append(leaf, 0)
    for level in range(height):
        if runs[level]:
            node, runs[level] = _hash(runs[level]), []
            append(node, level + 1)
    return log


def place_in_log(level: int, number: int, leaves: int, height: int) -> int:
    """Where the log holds a node: after its own subtree and all nodes that were complete before it."""
    first, end = number * RUN**level, min((number + 1) * RUN**level, leaves)
    own_and_lower = sum(-(-end // RUN**k) for k in range(level + 1))
    return own_and_lower + sum(first // RUN**k for k in range(level + 1, height + 1)) - 1


def siblings(log: list[str], leaves: int, height: int) -> list[list[tuple[str, str]]]:
    """For each leaf and level, the joined nodes left and right of its own in their run."""
    sides = []
    for level in range(height):
        count = -(-leaves // RUN**level)
        nodes = [log[place_in_log(level, k, leaves, height)] for k in range(count)]
        sides.append([("".join(nodes[k - k % RUN : k]), "".join(nodes[k + 1 : k - k % RUN + RUN])) for k in range(count)])
    return [[sides[level][leaf // RUN**level] for level in range(height)] for leaf in range(leaves)]


def _numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with their ``number`` in their tree and its ``total``, without sorting a tree in one place."""
    dealt = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    dealt = settle(dealt.withColumn("place", F.monotonically_increasing_id()), "ordered").withColumn("part", F.shiftright("place", 33))
    parts = dealt.groupBy(tree, "part").agg(F.min("place").alias("from"), F.count("*").alias("rows"))  # one row for each task and tree
    earlier = Window.partitionBy(tree).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(tree, "part", "from", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(Window.partitionBy(tree)).alias("total"))
    return dealt.join(parts, [tree, "part"]).withColumn("number", F.col("place") - F.col("from") + F.col("before")).drop("place", "part", "from", "before")


def _log_segments(nodes: DataFrame) -> DataFrame:
    """``tree, segment, total, members, log`` for every aligned range of ``nodes``, a table ``tree, number, total, digest, row``."""
    members = F.collect_list(F.struct("number", "digest", "row")).alias("members")
    ranges = nodes.groupBy("tree", "total", F.floor(F.col("number") / LEAVES).alias("segment")).agg(members)
    ranges = ranges.withColumn("members", F.array_sort("members", lambda a, b: (a["number"] - b["number"]).cast("int")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = [postorder_log(leaves, height_of(total)) for leaves, total in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(logs, pa.list_(pa.string()))], names=[*batch.schema.names[1:], "log"])

    rows = ranges.select(F.col("members.digest").alias("leaves"), "total", "tree", "segment", "members")
    schema = rows.drop("leaves").schema.add("log", ArrayType(StringType()))
    return settle(rows.mapInArrow(build, schema), "manifest_log")


def _log(nodes: DataFrame) -> list[DataFrame]:
    """The log of all trees, in passes from the leaves up."""
    passes = []
    while True:
        passes.append(_log_segments(nodes))
        larger = passes[-1].where(F.col("total") > LEAVES)
        if larger.isEmpty():
            return passes
        nodes = larger.select("tree", F.col("segment").alias("number"), F.ceil(F.col("total") / LEAVES).alias("total"), F.element_at("log", -1).alias("digest"), F.lit(None).cast("int").alias("row"))


def _roots(passes: list[DataFrame]) -> DataFrame:
    """``tree, digest`` of the root of every tree."""
    tables = [p.where(F.col("total") <= LEAVES).select("tree", F.element_at("log", -1).alias("digest")) for p in passes]
    found = tables[0]
    for table in tables[1:]:
        found = found.unionByName(table)
    return found


def _paths(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, number, row, digest, path`` of every leaf, given the path above each tree's root."""
    nodes = None
    for segments in reversed(passes):
        placed = segments.where(F.col("total") <= LEAVES).join(above, "tree")
        if nodes is not None:
            upper = nodes.select("tree", F.col("number").alias("segment"), "path")
            placed = placed.unionByName(segments.where(F.col("total") > LEAVES).join(upper, ["tree", "segment"]))

        def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    tree, total, log, path = (batch.column(i)[k].as_py() for i in range(4))
                    members = batch.column(4)[k].values
                    rest = [(step["left"], step["right"]) for step in path]
                    own = siblings(log, len(members), height_of(total))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([tree] * len(members), pa.string()), *members.flatten(), pa.array([p + rest for p in own], _PATH)], names=["tree", "number", "digest", "row", "path"]
                    )

        kind = segments.schema["members"].dataType.elementType["row"].dataType.simpleString()
        schema = f"tree string, number long, digest string, row {kind}, path array<struct<left: string, right: string>>"
        nodes = placed.select("tree", "total", "log", "path", "members").mapInArrow(extract, schema)
    return nodes


@dataclass
class Manifest:
    """The root hash and the logs of the trees of a dataset."""

    root: str | None
    groups: list[DataFrame]
    leaves: list[DataFrame]

    def proofs(self) -> DataFrame:
        """The rows of the dataset with ``subroot``, the root of their group, and ``path``.

        ``path`` holds, for every level up to the root of the dataset, the hashes
        to the left and to the right in the row's run, joined.
        """
        none = F.array().cast("array<struct<left: string, right: string>>").alias("path")
        top = self.groups[0].select("tree").distinct().select("tree", none)
        groups = _paths(self.groups, top).select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), "path")
        groups = settle(groups, "manifest_groups")
        proofs = _paths(self.leaves, groups.select("tree", "path"))
        return proofs.join(groups.select("tree", "subroot"), "tree").select("row.*", "subroot", "path")


def write_manifest(rows: DataFrame, group: str, order: str, leaf: str) -> Manifest:
    """Build the trees over ``rows``, a table with a column ``leaf`` of hex digests.

    The leaves of a group ascend by ``order``, nulls first, and those with the same
    value by digest. Groups ascend by name, bytewise, null first. Without rows there
    is no root. Keep ``rows`` narrow: all columns are stored along with the log.
    """
    # A prefix keeps the null group apart from all names, and before them.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = settle(rows.select(F.struct("*").alias("row"), name.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest")), "leaves")
    trees = _log(_numbered(leaves, "tree", "order", "digest").drop("order"))
    roots = _roots(trees).select(F.lit("").alias("tree"), "digest", F.col("tree").alias("row"))
    groups = _log(_numbered(roots, "tree", "row"))
    root = _roots(groups).first()
    return Manifest(root and root["digest"], groups, trees)


def path_digest(path: str) -> Column:
    """SHA-256 over all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: str, path: str) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, F.col(leaf), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
