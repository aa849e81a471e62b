"""Token ids in compressed files that can be read document by document.

A file is a row of independent zstandard frames, one for each document in
ascending ``doc_id`` order. A skippable frame with the document ids follows,
then the seek table of the zstandard seekable format: compressed size, size and
checksum of every frame. Any zstandard tool unpacks such a file, and a reader
that wants some documents seeks to their frames and unpacks only those.

Ids take two bytes each if the vocabulary allows it, else four. Files go to any
file system that pyarrow opens by its address. The writer returns a manifest of
the files that belong to the result; what a lost or repeated task has left
behind is not in it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.llm.tables import settle, whole_text
from plantpulse.llm.words import encoder_for

# Numbers that the zstandard frame and seekable formats fix.
SKIPPABLE_IDS, SKIPPABLE_SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: Stands for a null document id.
NO_ID = -(2**63)


def checksum(raw: bytes) -> int:
    return xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to an open binary stream; ``close`` adds the tables behind them."""

    def __init__(self, stream, width: int) -> None:
        self.stream, self.width = stream, width
        self.packer = zstandard.ZstdCompressor(level=3, write_content_size=True)
        self.doc_ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []

    def append(self, doc_id: int | None, ids: np.ndarray) -> None:
        raw = ids.astype(f"<u{self.width}").tobytes()
        frame = self.packer.compress(raw)
        self.stream.write(frame)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.entries.append((len(frame), len(raw), checksum(raw)))

    def close(self) -> None:
        index = struct.pack("<I", self.width) + np.array(self.doc_ids, "<i8").tobytes()
        self.stream.write(struct.pack("<II", SKIPPABLE_IDS, len(index)) + index)
        table = np.array([*self.entries, (len(index) + 8, 0, checksum(b""))], ENTRY).tobytes()
        foot = struct.pack("<IBI", len(self.entries) + 1, HAS_CHECKSUMS, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(table) + len(foot)) + table + foot)


def read_frames(source, wanted: Iterable[int | None] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(doc_id, ids)`` of the documents in an open file, or of the ``wanted`` ones only."""
    size = source.size()
    frames, _, mark = struct.unpack("<IBI", source.read_at(9, size - 9))
    if mark != SEEKABLE:
        raise ValueError("no seek table at the end of the file")
    table = np.frombuffer(source.read_at(ENTRY.itemsize * frames, size - 9 - ENTRY.itemsize * frames), ENTRY)
    ends = np.cumsum(table["packed"], dtype=np.int64)
    index = source.read_at(int(table["packed"][-1]) - 8, int(ends[-1] - table["packed"][-1]) + 8)
    width, doc_ids = struct.unpack_from("<I", index)[0], np.frombuffer(index, "<i8", offset=4)
    chosen = range(len(doc_ids))
    if wanted is not None:
        chosen = np.flatnonzero(np.isin(doc_ids, [NO_ID if x is None else x for x in wanted])).tolist()
    unpacker = zstandard.ZstdDecompressor()
    for k in chosen:
        packed = int(table["packed"][k])
        raw = unpacker.decompress(source.read_at(packed, int(ends[k]) - packed))
        if checksum(raw) != table["checksum"][k]:
            raise ValueError(f"frame {k} is damaged")
        yield (None if doc_ids[k] == NO_ID else int(doc_ids[k])), np.frombuffer(raw, f"<u{width}").astype("<u4")


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int = 0) -> DataFrame:
    """Encode every document, add an end id and write the files under ``folder``.

    Returns the manifest ``part, path, documents, start``: one row for each
    file, with the number of ids in the files before it. Documents with the
    same id stand together. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(shared.value), np.array([end_id], "<u4")
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else 4
        part, writer, stream, total = TaskContext.get().partitionId(), None, None, 0
        system, base = fs.FileSystem.from_uri(folder)
        name = f"part-{part:06}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if writer is None:
                    system.create_dir(base, recursive=True)
                    stream = system.open_output_stream(f"{base}/{name}", compression=None, buffer_size=1 << 20)
                    writer = FrameWriter(stream, width)
                ids = np.concatenate([np.frombuffer(encoder.encode(text), "<u4"), end])
                writer.append(doc_id, ids)
                total += len(ids)
        if writer is not None:
            writer.close()
            stream.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"], "documents": pa.array([len(writer.doc_ids)], pa.int64()), "tokens": pa.array([total], pa.int64())}
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text())
    order = ["doc_id", F.xxhash64("text")]  # the hash spreads rows that share an id
    files = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    manifest = settle(files.mapInArrow(write, "part int, path string, documents long, tokens long"), "token_files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return manifest.select("part", "path", "documents", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files of a manifest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, place = fs.FileSystem.from_uri(path)
                rows: list[tuple] = []
                size = 0
                with system.open_input_file(place) as source:
                    for doc_id, ids in read_frames(source):
                        rows.append((doc_id, start, len(ids), ids.tobytes()))
                        start += len(ids)
                        size += len(ids)
                        if size > 4_000_000:
                            yield as_batch(rows)
                            rows, size = [], 0
                yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=["doc_id", "start", "n_tokens", "ids"])

    files = manifest.select("path", "start")
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
