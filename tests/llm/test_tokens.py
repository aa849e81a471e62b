"""Encoding, counting, packing and token files against the tokenizers library."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantpulse.llm import bpe_codec, packing, token_counts, token_files
from plantpulse.llm.words import encoder_for, frequent_words, read_tokenizer

DEFINITION = read_tokenizer()
PARTS = ["a", "the", "Über", " ", "  ", "\n", "\t", "\xa0", "'s", "12", "!", "<|endoftext|>", "漢字", "😀", " don't", " y ", "\r\n", "###", "×", "(a)", "\x1c"]
TEXTS = [None, "", " ", "one two  three", "the same text", "the same text", "long word " + "x" * 5000, "many words " * 3000]
SCHEMA = "doc_id long, text string, ids string, piece string"  # two columns clash with those of the results


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_str(DEFINITION)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    texts = TEXTS + ["".join(draw.choices(PARTS, k=draw.randint(1, 60))) for _ in range(200)]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "no id", "x", "y"), (7, "same id", "x", "y")], SCHEMA)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_words_give_the_ids_of_the_whole_text(library):
    encoder, draw = encoder_for(DEFINITION), random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library(text)


def test_frequent_words_of_the_corpus(spark):
    docs = spark.createDataFrame([("x often often rare",), ("x often",), (None,)], "text string")
    assert frequent_words(docs, 1) == ["often"]


def test_lexicon_finds_its_words_only():
    encoder = encoder_for(DEFINITION)
    words = {w: encoder.encode_spaced(w) for w in ["other", "mother", "moth", "the", "über"]}
    assert bpe_codec.Lexicon(bpe_codec.compile_lexicon(words)).find([*words, "mo", "others", "zz"]) == [*words.values(), None, None, None]
    assert bpe_codec.Lexicon(bpe_codec.compile_lexicon({})).find(["the"]) == [None]


def test_round_trip(docs, library):
    encoded = bpe_codec.encode_documents(docs, DEFINITION)
    decoded = bpe_codec.decode_documents(encoded, DEFINITION)
    want = [(r.doc_id, np.array(library(r.text), "<u4").tobytes(), r.text or "") for r in docs.collect()]
    assert sorted(((r.doc_id, bytes(r.ids), r.text) for r in decoded.collect()), key=repr) == sorted(want, key=repr)


def test_counts(docs, library):
    want = [(r.doc_id, len((r.text or "").encode()), len(library(r.text))) for r in docs.collect()]
    assert rows(token_counts.count_tokens(docs, DEFINITION), "doc_id", "n_bytes", "n_tokens") == sorted(want, key=repr)


def test_packing_places_every_token_once(docs, library):
    pieces = packing.pack(packing.token_pieces(docs, DEFINITION, 100), 100).collect()
    filled: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    total = sum(len(library(r.text)) + 1 for r in docs.collect())
    assert max(filled.values()) <= 100 and sum(filled.values()) == total
    assert len(filled) <= 1.02 * total / 100 + 1
    whole = b"".join(bytes(r.ids) for r in sorted((r for r in pieces if r.doc_id == 6), key=lambda r: r.piece))
    assert np.frombuffer(whole, "<u4").tolist() == [*library(TEXTS[6]), 0]
    assert all(r.length == 100 for r in pieces if r.piece > 0)


def test_packing_odd_lengths(spark):
    found = packing.pack(spark.createDataFrame([(None, 1), (0, 2), (11, 3), (10, 4), (4, 5), (6, 6)], "length long, offset int"), 10).collect()
    assert {r.length: r.sequence_id is None for r in found} == {None: True, 0: True, 11: True, 10: False, 4: False, 6: False}
    assert len({r.sequence_id for r in found}) == 3
    assert packing.pack(spark.createDataFrame([], "length long"), 10).count() == 0


def test_large_pieces_are_matched():
    plan = packing.BinPlan({60: 3, 40: 3, 35: 2, 5: 10}, 100)
    assert plan.sequences == 5 and sum(plan.placed.values()) == 18


def test_files_give_back_every_document(spark, docs, library, scratch_dir):
    manifest = token_files.write_token_files(docs.repartition(3), f"file://{scratch_dir}/tokens", DEFINITION)
    found = token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("crc")).collect()
    want = [(r.doc_id, len(library(r.text)) + 1, zlib.crc32(np.array([*library(r.text), 0], "<u4").tobytes())) for r in docs.collect()]
    assert sorted(((r.doc_id, r.n_tokens, r.crc) for r in found), key=repr) == sorted(want, key=repr)
    at = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    ids = [r.doc_id for r in sorted(found, key=lambda r: r.start)]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    with fs.LocalFileSystem().open_input_file(manifest.orderBy("part").first().path.removeprefix("file://")) as source:
        assert [(i, x.tolist()) for i, x in token_files.read_frames(source, [4])] == [(4, [*library(TEXTS[4]), 0])]


def test_empty_table(spark, scratch_dir):
    none = spark.createDataFrame([], SCHEMA)
    assert bpe_codec.encode_documents(none, DEFINITION).count() == 0
    assert token_counts.count_tokens(none, DEFINITION).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(none, f"file://{scratch_dir}/none", DEFINITION)).count() == 0
