"""Token counts of whole texts by a two-tier lookup.

The token counts of the corpus's frequent words go to every worker in a compact
table. Other words are encoded where they stand, behind the worker's own cache.
No word is shuffled; tasks only pass on short lists of their frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantpulse.llm.tables import whole_text
from plantpulse.llm.words import OddSpacing, WordEncoder, encoder_for, frequent_words, read_tokenizer

#: Words in the table that is sent to every worker, about 10 bytes each.
TABLE_WORDS = 50_000


class WordLengths(dict):
    """Frequent words and their token counts; any other word is looked up in the encoder's cache."""

    def __init__(self, words: str, lengths: bytes, encoder: WordEncoder) -> None:
        super().__init__(zip(words.split(" "), lengths))
        self.pop("", None)
        self.encoder = encoder

    def __missing__(self, word: str) -> int:
        return len(self.encoder.spaced[word]) // 4

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        first, *rest = text.split(" ")
        try:
            if first and first[-1].isspace():
                raise OddSpacing(first)
            return len(self.encoder.encode_chunk(first)) // 4 + sum(map(self.__getitem__, rest))
        except OddSpacing:
            return len(self.encoder.encode(text)) // 4


def pack_lengths(words: list[str], encoder: WordEncoder) -> tuple[str, bytes]:
    """Words joined by spaces, and one byte for the token count of each; longer ones are left out."""
    counted = [(w, len(encoder.encode_spaced(w)) // 4) for w in words]
    counted = [(w, n) for w, n in counted if n < 256]
    return " ".join(w for w, _ in counted), bytes(n for _, n in counted)


def count_tokens(docs: DataFrame, definition: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every text; a null text counts as empty.

    Counts are those of the tokenizers library without added special tokens.
    """
    definition = definition or read_tokenizer()
    table = pack_lengths(frequent_words(docs, TABLE_WORDS), encoder_for(definition))
    shared = docs.sparkSession.sparkContext.broadcast((definition, *table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, words, lengths = shared.value
        known = WordLengths(words, lengths, encoder_for(definition))
        for batch in batches:
            counts = [known.count(text) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())], names=schema.names)

    schema = StructType([docs.schema["doc_id"]]).add("n_bytes", "long").add("n_tokens", "long")
    rows = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), whole_text())
    return rows.mapInArrow(count, schema)
