"""Equal texts by compressed radix tries.

Texts count as equal when they differ only in how long their white space is.
Every task first gathers its own rows in a trie, so a text with many copies
leaves it once. These texts are dealt by length and content hash. There they
are inserted, byte for byte, in tries whose end nodes hold the smallest id and
the number of copies. Spark sorts what a task gets by the first bytes, spilling
what does not fit in memory, so that a task holds one subtree at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.tables import settle, whole_text

#: Bytes that a task gathers before it passes its texts on.
GATHERED = 32 << 20
#: Bytes of different texts for each task that inserts them.
DEALT = 64 << 20
#: First bytes that the texts of a subtree share.
SUBTREE = 4


def one_space(text: bytes) -> bytes:
    """The text with every run of ASCII white space as one space."""
    words = text.split()
    if not words:
        return text and b" "
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


class Node:
    """The bytes that lead here from the node above, the nodes below by their first byte, and what ends here."""

    __slots__ = ("label", "below", "first", "copies", "digest")

    def __init__(self, label: bytes = b"") -> None:
        self.label, self.below = label, {}
        self.first, self.copies = None, 0

    def count(self, row: tuple, copies: int) -> None:
        self.first = row if self.first is None else min(self.first, row)
        self.copies += copies


class Trie:
    """A radix trie of byte strings; ``size`` is roughly the memory that it takes."""

    def __init__(self) -> None:
        self.root, self.size = Node(), 0

    def end_of(self, text: bytes) -> Node:
        """The node where ``text`` ends, inserted if it is new."""
        node, at = self.root, 0
        while at < len(text):
            found = node.below.get(text[at])
            if found is None:
                found = node.below[text[at]] = Node(text[at:])
                self.size += len(text) - at + 300
                return found
            if not text.startswith(found.label, at):
                found = node.below[text[at]] = self._parted(found, text, at)
            node, at = found, at + len(found.label)
        return node

    def _parted(self, node: Node, text: bytes, at: int) -> Node:
        """A new node above ``node`` for the bytes that it has in common with ``text``."""
        same, apart = 0, len(node.label)
        while apart - same > 1:
            middle = (same + apart) // 2
            same, apart = (middle, apart) if text.startswith(node.label[:middle], at) else (same, middle)
        above = Node(node.label[:same])
        node.label = node.label[same:]
        above.below[node.label[0]] = node
        self.size += 300
        return above

    def texts(self) -> Iterator[tuple[bytes, Node]]:
        open_nodes = [(b"", self.root)]
        while open_nodes:
            before, node = open_nodes.pop()
            text = before + node.label
            if node.first is not None:
                yield text, node
            open_nodes += [(text, n) for n in node.below.values()]


def _row(doc_id: int | None, place: int) -> tuple:
    return (doc_id is None, doc_id or 0, place)  # rows without an id come last


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with the place of the first row that has its text; that one brings the text."""

    def passed_on() -> pa.RecordBatch:
        texts = {node.first[2]: (text, node.copies) for text, node in trie.texts()}
        held = [texts.get(place, (None, None)) for _, place, _ in rows]
        columns = ([r[0] for r in rows], [r[1] for r in rows], [r[2].first[2] for r in rows], [h[0] for h in held], [h[1] for h in held])
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "place", "first", "text", "copies"])

    trie, rows = Trie(), []
    for batch in batches:
        for doc_id, place, text in zip(*(c.to_pylist() for c in batch.columns)):
            node = trie.end_of(one_space(text))
            node.count(_row(doc_id, place), 1)
            rows.append((doc_id, place, node))
            if trie.size + 200 * len(rows) > GATHERED:
                yield passed_on()
                trie, rows = Trie(), []
    yield passed_on()


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every text that a task brought, the row that stays, the number of copies, and the text's SHA-256."""

    def owners() -> pa.RecordBatch:
        for text, node in trie.texts():
            node.digest = hashlib.sha256(text).hexdigest()
        columns = (
            [place for place, _ in rows],
            [None if n.first[0] else n.first[1] for _, n in rows],
            [n.first[2] for _, n in rows],
            [n.copies for _, n in rows],
            [n.digest for _, n in rows],
        )
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["first", "keep_id", "keep_place", "group_size", "text_sha256"])

    trie, rows, subtree = Trie(), [], None
    for batch in batches:
        for doc_id, place, text, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if text[:SUBTREE] != subtree and trie.size > DEALT // 64:  # small subtrees go together
                yield owners()
                trie, rows = Trie(), []
            subtree = text[:SUBTREE]
            node = trie.end_of(text)
            node.count(_row(doc_id, place), copies)
            rows.append((place, node))
    yield owners()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row of ``docs``.

    Of rows with equal texts the one with the smallest ``doc_id`` is ``kept``, and
    the others name it in ``keep_id``. Rows without an id come after all others, and
    of rows with one id the first read stays, so exactly one row of each group is
    kept. A null text counts as empty. The hash is that of the text with single spaces.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("place"), whole_text().cast("binary").alias("text"))
    found = rows.mapInArrow(_gathered, "doc_id long, place long, first long, text binary, copies long")
    found = settle(found.withColumns({"length": F.octet_length("text"), "hash": F.xxhash64("text")}), "texts")
    texts = found.where(F.col("text").isNotNull())
    tasks = 1 + (texts.agg(F.sum("length")).first()[0] or 0) // DEALT
    dealt = texts.repartition(tasks, "length", "hash").sortWithinPartitions(F.substring("text", 1, SUBTREE))
    owners = dealt.select("doc_id", "place", "text", "copies").mapInArrow(
        _owned, "first long, keep_id long, keep_place long, group_size long, text_sha256 string"
    )
    return found.select("doc_id", "place", "first").join(owners, "first").select(
        "doc_id", "keep_id", "group_size", (F.col("place") == F.col("keep_place")).alias("kept"), "text_sha256"
    )
