"""Byte-pair encoding and decoding of whole texts with a word automaton.

The frequent words of the corpus are encoded once and compiled into a minimal
acyclic transducer: equal word endings share their states, and the numbers on
the arcs of a word add up to its place in a table of token ids. Executors
memory-map the file. Words that are not in it are merged exactly, one by one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from plantpulse.llm.tables import whole_text
from plantpulse.llm.words import OddSpacing, encoder_for, frequent_words, in_slices, read_tokenizer

#: Words that the automaton holds at most.
LEXICON_WORDS = 30_000
#: Characters of text that are looked up together.
SLICE_CHARS = 1_500_000


def compile_lexicon(words: dict[str, bytes]) -> np.ndarray:
    """The automaton of ``words`` and their token ids as one array of unsigned 32-bit integers.

    A space ends every word, so words must not hold one. A state is known by
    its arcs: one with the same arcs as an earlier one is not stored again.
    """
    coded = sorted((w.encode() + b" ", ids) for w, ids in words.items())
    known: dict[tuple, int] = {(): 0}
    reach = [1]  # words that end below each state
    path: list[list[tuple[int, int]]] = [[]]  # arcs of the states along the last word
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            arcs = tuple(path.pop())
            state = known.setdefault(arcs, len(known))
            if state == len(reach):
                reach.append(sum(reach[to] for _, to in arcs))
            path[-1].append((last[len(path) - 1], state))

    for word, _ in coded:
        close(next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), 0))
        path.extend([] for _ in range(len(word) - len(path) + 1))
        last = word
    close(0)
    root = len(known)
    arcs = []
    for state, out in [*((s, a) for a, s in known.items()), (root, tuple(path[0]))]:
        before = 0
        for byte, to in out:
            arcs.append((state << 8 | byte, to, before))
            before += reach[to]
    keys, targets, numbers = np.array(sorted(arcs) or [(0, 0, 0)], np.uint32).T
    ends = np.cumsum([0, *(len(ids) // 4 for _, ids in coded)])
    ids = np.frombuffer(b"".join(ids for _, ids in coded), "<u4")
    return np.concatenate([[root, len(keys), len(ends)], keys, targets, numbers, ends, ids]).astype("<u4")


class Lexicon:
    """Looks words up in a compiled automaton, many at a time."""

    def __init__(self, data: np.ndarray) -> None:
        self.root, arcs, words = (int(x) for x in data[:3])
        self.keys, self.targets, self.numbers, self.ends, self.ids = np.split(data[3:], np.cumsum([arcs, arcs, arcs, words]))

    def find(self, words: list[str]) -> list[bytes | None]:
        """Token ids of each word, or None for words that are not in the lexicon."""
        if not words:
            return []
        text = np.frombuffer(" ".join(words).encode() + b" ", np.uint8)
        at = np.concatenate([[0], np.flatnonzero(text == 32)[:-1] + 1])
        number, found = np.zeros(len(at), np.int64), np.zeros(len(at), bool)
        going, state = np.arange(len(at)), np.full(len(at), self.root, np.uint32)
        while len(going):  # one character of every word that still follows arcs
            byte = text[at[going]]
            key = state << np.uint32(8) | byte
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[arc] == key
            going, arc, byte = going[hit], arc[hit], byte[hit]
            number[going] += self.numbers[arc]
            at[going] += 1
            found[going[byte == 32]] = True
            going, state = going[byte != 32], self.targets[arc[byte != 32]]
        first, end = self.ends[number], self.ends[np.minimum(number + 1, len(self.ends) - 1)]
        ids = self.ids
        return [ids[a:b].tobytes() if ok else None for ok, a, b in zip(found.tolist(), first.tolist(), end.tolist())]


@lru_cache(maxsize=2)
def mapped_lexicon(name: str) -> Lexicon:
    return Lexicon(np.memmap(SparkFiles.get(name), "<u4", "r"))


def build_lexicon(docs: DataFrame, definition: str) -> str:
    """Compile the frequent words of ``docs`` and hand the file to all executors; returns its name."""
    encoder = encoder_for(definition)
    data = compile_lexicon({w: encoder.encode_spaced(w) for w in frequent_words(docs, LEXICON_WORDS)})
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    data.tofile(path)
    docs.sparkSession.sparkContext.addFile(path)
    return name


def encode_texts(texts: list[str], lexicon: Lexicon, encoder) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit integers."""
    split = [text.split(" ") for text in texts]
    words = list(set().union(*(w[1:] for w in split)) - {""})
    table = dict(zip(words, lexicon.find(words)))
    for word, ids in table.items():
        if ids is None:
            try:
                table[word] = encoder.spaced[word]
            except OddSpacing:
                pass
    out = []
    for text, (first, *rest) in zip(texts, split):
        try:
            if first and first[-1].isspace():
                raise KeyError(first)
            out.append(b"".join([encoder.encode_chunk(first), *map(table.__getitem__, rest)]))
        except (KeyError, TypeError):  # white space that a split at single spaces would cut wrongly
            out.append(encoder.encode(text))
    return out


def slices(texts: list[str]) -> Iterator[list[str]]:
    """Texts in order, in lists of about ``SLICE_CHARS`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_documents(docs: DataFrame, definition: str | None = None) -> DataFrame:
    """``doc_id, ids``: every whole text as token ids, in unsigned 32-bit integers.

    The ids are those of the tokenizers library without added special tokens.
    A null text counts as empty and has no ids.
    """
    definition = definition or read_tokenizer()
    name, shared = build_lexicon(docs, definition), docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, encoder = mapped_lexicon(name), encoder_for(shared.value)
        for batch in in_slices(batches):
            ids = [x for part in slices(batch.column(1).to_pylist()) for x in encode_texts(part, lexicon, encoder)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", whole_text()).mapInArrow(encode, StructType([docs.schema["doc_id"]]).add("ids", "binary"))


@lru_cache(maxsize=2)
def token_bytes(definition: str) -> dict[int, bytes]:
    """The bytes that each token id stands for."""
    encoder = encoder_for(definition)
    byte = {letter: b for b, letter in encoder.letters.items()}
    return {i: bytes(byte[x] for x in token) if all(x in byte for x in token) else token.encode() for token, i in encoder.tokenizer.get_vocab(with_added_tokens=True).items()}


def decode_documents(encoded: DataFrame, definition: str | None = None) -> DataFrame:
    """``encoded`` with its ``ids`` decoded to a column ``text``; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition or read_tokenizer())
    rows = encoded.drop("text")
    at = rows.columns.index("ids")
    schema = StructType([*rows.schema]).add("text", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(shared.value)
        for batch in in_slices(batches):
            texts = [
                None if ids is None else b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
                for ids in batch.column(at).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(decode, schema)
