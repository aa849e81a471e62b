"""Token ids of whole texts, put together from the ids of their words.

A byte-level BPE tokenizer always starts a new piece at a single space between
two visible characters. The ids of a text are therefore the ids of its
space-separated words one after the other, and a word met before needs no
second merge.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words that a worker's cache holds, about 200 bytes each.
CACHED_WORDS = 400_000

_GAP = re.compile(r"(?<=\S) (?=\S)")
#: Letters that every release of the pattern library takes as one piece, and ASCII marks behind them, which are the next.
#: An apostrophe can start a piece with letters in it, so words with one are left to the library.
_LETTERS_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")


def read_tokenizer(path: str | None = None) -> str:
    """The definition in a tokenizer file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, are the characters from U+0100 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in shown else next(rest)) for b in range(256)}


class OddSpacing(ValueError):
    """A word that is empty or has white space at an end, so the text has to be cut with care."""


class _Cache(dict):
    """Text to ids, found by ``encode`` the first time; it starts anew when full."""

    def __init__(self, encode) -> None:
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[text] = ids
        return ids


class WordEncoder:
    """Encodes texts as the tokenizers library does without added special tokens.

    Ids come as little-endian unsigned 32-bit integers in one ``bytes``.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("a byte-level tokenizer without normalizer or prefix space is needed")
        if any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens must not take in white space")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.spaced, self.marks = _Cache(self.encode_spaced), _Cache(self.merge)

    def encode_chunk(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def merge(self, piece: str) -> bytes:
        """The ids of one piece, written in the letters of the vocabulary."""
        ids = [t.id for t in self.model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_spaced(self, word: str) -> bytes:
        """The ids of the word behind a single space."""
        parts = _LETTERS_MARKS.fullmatch(word)
        if parts:
            letters, marks = parts.groups()
            if marks:
                return self.spaced[letters] + self.marks[marks]
            shown = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.letters)
            return self.merge(self.letters[32] + shown)
        if not word or word[0].isspace() or word[-1].isspace():
            raise OddSpacing(word)
        return self.encode_chunk(" " + word)

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            if first and first[-1].isspace():
                raise OddSpacing(first)
            return b"".join([self.encode_chunk(first), *map(self.spaced.__getitem__, rest)])
        except OddSpacing:
            first, *rest = _GAP.split(text)
            return b"".join([self.encode_chunk(first), *(self.encode_chunk(" " + x) for x in rest)])


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in slices of a few rows, to hold fewer texts and results at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


@lru_cache(maxsize=2)
def encoder_for(definition: str) -> WordEncoder:
    """The encoder of this Python worker, with the words it has met in earlier tasks."""
    return WordEncoder(definition)


#: Distinct words that a task counts at once; beyond it the rarest are let go.
COUNTED_WORDS = 400_000


def frequent_words(docs: DataFrame, limit: int, share: float = 1e-5) -> list[str]:
    """The ``limit`` most frequent words of all texts, each behind a single space.

    Every task counts the words of its own texts and passes on those that make
    up at least ``share`` of them, so few words are shuffled. Any word with
    that share of the whole corpus has it in some task. Counts are lower
    bounds; they choose words and never touch a result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        total = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = text.split(" ")[1:]
                total += len(words)
                seen.update(words)
                floor = 1
                while len(seen) > COUNTED_WORDS:
                    seen = Counter({w: n for w, n in seen.items() if n > floor})
                    floor *= 2
        often = [(w, n) for w, n in seen.items() if n >= max(2, share * total) and w and not (w[0].isspace() or w[-1].isspace())]
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in often], pa.string()), "n": pa.array([n for _, n in often], pa.int64())})

    counted = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "word string, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit)
    return [r.word for r in top.collect()]
