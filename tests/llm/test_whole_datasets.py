"""Equal texts, manifests and whitening against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from datetime import date

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantpulse.llm import exact_duplicates, manifest, queries, whitening


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def one_space(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


# -- equal texts ------------------------------------------------------------------

TEXTS = [None, "", " ", "\n\t", "a", "a ", " a", "a b", "a\x0b\fb", "a\xa0b", "ab", "abc", "x" * 200_000, "x" * 200_000 + "y", "é", "\x1ca"]


def test_white_space_as_one_space():
    for text in TEXTS:
        assert exact_duplicates.one_space((text or "").encode()) == one_space(text).encode()


def test_trie_holds_every_string_once():
    draw = random.Random(5)
    texts = [bytes(draw.choices(b"ab", k=draw.randrange(12))) for _ in range(2000)]
    trie = exact_duplicates.Trie()
    for place, text in enumerate(texts):
        trie.end_of(text).count((False, 0, place), 1)
    found = {text: (node.first[2], node.copies) for text, node in trie.texts()}
    assert found == {t: (texts.index(t), texts.count(t)) for t in texts}


def test_rows_gathered_in_many_parts(monkeypatch):
    monkeypatch.setattr(exact_duplicates, "GATHERED", 10_000)
    texts = [b"text %d" % (i % 7) for i in range(100)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array(range(100)), pa.array(texts)], names=["doc_id", "place", "text"])
    rows = pa.Table.from_batches(exact_duplicates._gathered(iter([batch]))).to_pylist()
    assert [r["place"] for r in rows] == list(range(100))
    assert sum(r["copies"] or 0 for r in rows) == 100
    assert 7 < sum(r["text"] is not None for r in rows) < 100
    assert all(texts[r["first"]] == texts[r["place"]] for r in rows)


def test_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 3)] + [(None, "only without an id", "x")] * 2 + [(None, "a", "x"), (1, "twice", "x"), (1, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string").repartition(5)
    found = exact_duplicates.exact_duplicates(docs).collect()
    groups: dict[str, list] = {}
    for doc_id, text, _ in rows:
        groups.setdefault(one_space(text), []).append(doc_id)
    want = sorted((str(i), str(min([x for x in ids if x is not None], default=None)), len(ids), sha(t)) for t, ids in groups.items() for i in ids)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == want
    assert sorted(r.text_sha256 for r in found if r.kept) == sorted(map(sha, groups))
    assert all(r.doc_id == r.keep_id for r in found if r.kept)
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def documents(folder: str) -> list[tuple]:
    return duckdb.sql(f"SELECT doc_id, source, lang, n_chars, text FROM '{folder}/documents.parquet' ORDER BY doc_id").fetchall()


def test_documents_with_equal_texts(spark, odd):
    groups: dict[str, list[int]] = {}
    for row in documents(odd):
        groups.setdefault(one_space(row[4]), []).append(row[0])
    want = {i: (ids[0], len(ids), i == ids[0], sha(text)) for text, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r[1:]) for r in queries.equal_texts(spark, odd).collect()} == want


# -- manifests --------------------------------------------------------------------


def levels_over(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha(*below[i : i + 3]) for i in range(0, len(below), 3)])
    return levels


def sides(levels: list[list[str]], leaf: int) -> list[tuple[str, str]]:
    out = []
    for nodes in levels[:-1]:
        run = leaf - leaf % 3
        out.append(("".join(nodes[run:leaf]), "".join(nodes[leaf + 1 : run + 3])))
        leaf //= 3
    return out


def proofs(rows: list[tuple]) -> tuple[str, dict]:
    """Root, and (subroot, path) by key, of rows (group, key, digest)."""
    groups: dict = {}
    for group, key, digest in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1])):
        groups.setdefault(group, []).append((key, digest))
    trees = {g: levels_over([d for _, d in found]) for g, found in groups.items()}
    top = levels_over([t[-1][0] for t in trees.values()])
    return top[-1][0], {k: (trees[g][-1][0], sides(trees[g], i) + sides(top, n)) for n, g in enumerate(groups) for i, (k, _) in enumerate(groups[g])}


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 8, 9, 10, 26, 27, 28, 80])
def test_places_in_the_log(leaves):
    names = [str(i) for i in range(leaves)]
    tree, height = levels_over(names), manifest.height_of(leaves)
    log = manifest.postorder_log(names, height)
    assert len(tree) == height + 1 and len(log) == sum(map(len, tree))
    for level, nodes in enumerate(tree):
        assert [log[manifest.place_in_log(level, k, leaves, height)] for k in range(len(nodes))] == nodes
    assert manifest.siblings(log, leaves, height) == [sides(tree, i) for i in range(leaves)]


def test_trees_of_several_ranges(spark):
    rows = [("hot" if i % 3 else ["", None, "é", "lone"][min(i // 3, 3) if i < 12 else i % 2], i, sha(str(i))) for i in range(7000)]
    table = spark.createDataFrame(rows, "source string, key long, leaf string").withColumn("path", F.lit(date(2024, 1, 1)))
    written = manifest.write_manifest(table.drop("path"), "source", "key", "leaf")
    root, want = proofs(rows)
    assert written.root == root
    found = written.proofs().withColumn("end", manifest.folded("leaf", "path")).collect()
    assert {r.key: (r.subroot, [tuple(s) for s in r.path]) for r in found} == want
    assert len(found) == len(rows) and {r.end for r in found} == {root}


def test_small_manifests(spark):
    one = manifest.write_manifest(spark.createDataFrame([(None, 1, "ab")], "source string, key long, leaf string"), "source", "key", "leaf")
    assert one.root == "ab" and [(r.subroot, r.path) for r in one.proofs().collect()] == [("ab", [])]
    same = spark.createDataFrame([("s", None, "ab"), ("s", None, "ab"), ("s", 1, "cd")], "source string, key long, leaf string")
    assert manifest.write_manifest(same, "source", "key", "leaf").root == sha("ab", "ab", "cd")
    none = manifest.write_manifest(same.limit(0), "source", "key", "leaf")
    assert none.root is None and none.proofs().count() == 0


def test_document_proofs(spark, odd):
    def leaf(row: tuple) -> str:
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    docs = documents(odd)
    root, paths = proofs([(r[1], r[0], leaf(r)) for r in docs])
    want = {}
    for row in docs:
        subroot, path = paths[row[0]]
        node = leaf((*row[:4], row[4] and row[4].replace("\n", ""))) if zlib.crc32(str(row[0]).encode()) % 2 == 0 else leaf(row)
        for left, right in path:
            node = sha(left, node, right)
        want[row[0]] = (leaf(row), subroot, root, sha(*(a + b for a, b in path)), node, node == root)
    assert {r[0]: tuple(r[1:]) for r in queries.document_proofs(spark, odd).collect()} == want
    assert {w[-1] for w in want.values()} == {True, False}


# -- whitening --------------------------------------------------------------------


def check_whitening(rows: list, x: dict[int, np.ndarray], most: int) -> None:
    different = np.unique(np.array(list(x.values())), axis=0)
    n, apart = len(different), different - different.mean(axis=0)
    variances, directions = np.linalg.eigh(apart.T @ apart / n)
    order = np.argsort(-variances)[:most]
    order = order[variances[order] > 1e-9]
    want = {i: np.abs((v - different.mean(axis=0)) @ directions[:, order] / np.sqrt(variances[order])) for i, v in x.items()}
    assert len(rows) == len(x) * len(order)
    for r in rows:
        assert r.n == n and r.identity_error < 1e-9
        assert int(r.deviation) == int(((n * x[r.vec_id].astype(object) - different.astype(object).sum(axis=0)) ** 2).sum())
        assert abs(r.explained - variances[order[r.component - 1]] / variances.sum()) < 1e-9
        assert abs(abs(r.whitened) - want[r.vec_id][r.component - 1]) < 1e-6


def test_vectors_of_a_folder(spark, odd):
    found = duckdb.sql(f"SELECT vec_id, embedding FROM '{odd}/embeddings.parquet'").fetchall()
    sound = {i: e for i, e in found if e is not None and all(v is not None and np.isfinite(v) for v in e)}
    x = {i: np.floor(64 * np.array(e, float)).astype(np.int64) + 1_000_000 for i, e in sound.items()}
    check_whitening(queries.whitened_vectors(spark, odd).collect(), x, 16)


def test_odd_vectors(spark):
    # The third dimension follows from the others, the fourth never changes, and short vectors end in zeros.
    draw = np.random.default_rng(1).integers(-50, 50, (300, 2)).tolist()
    rows = [(i, [float(a), float(b), float(a + b), 7.0]) for i, (a, b) in enumerate(draw)] + [(500, [1.0, 2.0, 3.0, 7.0])] * 3 + [(501, [7.0, -7.0])]
    bad = [(900, None), (901, [1.0, None, 2.0, 7.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4), (904, [1e30] * 4)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").withColumn("x", F.lit("clash"))
    found = whitening.whiten(table, components=16, scale=1, offset=10**9).distinct().collect()
    x = {i: np.array((v + [0.0] * 4)[:4]).astype(np.int64) + 10**9 for i, v in rows}
    check_whitening(found, x, 16)


def test_vectors_without_variance(spark):
    equal = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for table in (equal, equal.limit(0), spark.createDataFrame([(1, [])], equal.schema)):
        assert whitening.whiten(table, components=2, scale=64).count() == 0
