"""What is reported for the tables of a folder, against plain loops over the same rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from plantpulse.llm import queries
from plantpulse.llm.words import read_tokenizer
from tests.llm.test_documents import simhash


@pytest.fixture(scope="module")
def texts(odd):
    rows = duckdb.sql(f"SELECT doc_id, text FROM read_parquet('{odd}/documents.parquet') ORDER BY doc_id").fetchall()
    return {doc_id: text or "" for doc_id, text in rows}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def ids(texts, library):
    return {doc_id: library.encode(text, add_special_tokens=False).ids for doc_id, text in texts.items()}


def little_endian(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def found(report, *columns):
    """The report's rows by document; each document must have one."""
    rows = report.select("doc_id", *columns).collect()
    by_id = {r[0]: tuple(r)[1:] for r in rows}
    assert len(by_id) == len(rows)
    return by_id


def test_packed_sequences(spark, odd, ids):
    pieces = sorted(queries.packed_sequences(spark, odd).collect(), key=lambda r: (r.doc_id, r.piece))
    filled: Counter = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048
    total = sum(len(x) + 1 for x in ids.values())
    assert sum(filled.values()) == total and len(filled) <= 1.01 * total / 2048 + 1
    ends: Counter = Counter()
    for r in pieces:
        whole = [*ids[r.doc_id], 0]
        assert r.start == ends[r.doc_id] and (r.length == 2048 or r.piece == 0)
        assert r.ids_crc32 == zlib.crc32(little_endian(whole[r.start : r.start + r.length]))
        ends[r.doc_id] += r.length
    assert ends == {doc_id: len(x) + 1 for doc_id, x in ids.items()}


def test_token_reports(spark, odd, texts, ids, library):
    decoded = {i: sha(library.decode(x, skip_special_tokens=False).encode()) for i, x in ids.items()}
    want = {i: (len(x), sha(little_endian(x)), decoded[i]) for i, x in ids.items()}
    assert found(queries.bpe_round_trip(spark, odd), "n_tokens", "ids_sha256", "decoded_sha256") == want
    want = {i: (len(texts[i].encode()), len(x), len(x) > 1024) for i, x in ids.items()}
    assert found(queries.document_token_counts(spark, odd), "n_bytes", "n_tokens", "over_limit") == want
    want, start = {}, 0
    for i, x in ids.items():
        want[i] = (start, len(x) + 1, zlib.crc32(little_endian([*x, 0])))
        start += len(x) + 1
    assert found(queries.stored_tokens(spark, odd), "start", "n_tokens", "ids_crc32") == want


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark, odd, texts):
    def digits(match):
        return re.sub("[^0-9]", "", match)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    want = {}
    for doc_id, text in texts.items():
        spans = {k: [m.span() for m in re.finditer(pattern, text) if valid(m[0])] for k, (pattern, valid) in kinds.items()}
        listed = ",".join(f"{k}:{a}:{b}" for k, places in spans.items() for a, b in places)
        want[doc_id] = (*map(len, spans.values()), sha(listed.encode()))
    assert sum(sum(r[:4]) for r in want.values()) > 0
    assert found(queries.personal_data(spark, odd), "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == want


def test_near_copies(spark, odd, texts):
    prints = {i: simhash(text, 4) for i, text in texts.items()}
    values = np.array(list(prints.values()), np.uint64)
    linked = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    smallest, before = np.array(list(prints)), None
    while not np.array_equal(smallest, before):
        before, smallest = smallest, np.where(linked, smallest[None, :], np.iinfo(np.int64).max).min(axis=1)
    want = {i: (f"{p:016x}", int(c)) for (i, p), c in zip(prints.items(), smallest)}
    assert found(queries.near_copies(spark, odd), "fingerprint", "component_id") == want


def test_document_quality(spark, odd, texts):
    want = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        repeated = len({i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want[doc_id] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    report = queries.document_quality(spark, odd)
    assert found(report, *columns) == want
    assert report.where("base_failed AND kept").count() == 0


def test_nearest_vectors(spark, odd):
    rows = duckdb.sql(f"SELECT vec_id, embedding FROM read_parquet('{odd}/embeddings.parquet')").fetchall()
    whole = [(i, v) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()]
    vectors = {i: np.floor(64 * np.array(v, np.float64)).astype(np.int64) for i, v in whole}
    want = set()
    for q in (i for i in vectors if i % 20 == 0):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best[:20], 1)}
    got = queries.nearest_vectors(spark, odd).select("query_id", "rank", "vec_id", "score").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_pipeline_keeps_one_clean_copy_of_every_good_text(spark, scratch_dir, library):
    # All texts are made up, the address included.
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(3, 8))) for _ in range(3000)]
    good = {i: " ".join(draw.choices(words, k=150)) for i in range(60)}
    good[5] += " write to ann.b@example.org soon"
    copies = {100 + i: good[i].upper() if i == 1 else good[i] for i in range(3)}
    junk = {200 + i: " ".join(w + " ## $$" for w in draw.choices(words, k=60)) for i in range(4)}
    short = {300: "too short", 301: "", 302: None}
    docs = [(i, t, "en", None, len(t or "")) for i, t in {**good, **copies, **junk, **short}.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    ids: dict[int, list[int]] = {}
    for r in sorted(corpus_pipeline.run(spark, scratch_dir).collect(), key=lambda r: (r.doc_id, r.piece)):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(bytes(r.ids), "<u4").tolist())
    assert all(x[-1] == 0 for x in ids.values())
    kept = {i: library.decode(x[:-1], skip_special_tokens=False) for i, x in ids.items()}
    good[5] = good[5].replace("ann.b@example.org", "[EMAIL]")
    assert len(kept) == len(good)
    assert {t.lower() for t in kept.values()} == {t.lower() for t in good.values()}
    assert not set(kept) & {*junk, *short}


def test_pipeline_on_an_empty_table(spark, scratch_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
