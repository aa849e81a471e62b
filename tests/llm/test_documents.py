"""Near-copies, personal data and quality against plain rules on small rows."""

from __future__ import annotations

import random
import re

import duckdb
import numpy as np
import xxhash
from pyspark.sql import functions as F

from plantpulse.llm import components, disclosure, near_duplicates, quality_rules


def simhash(text: str, size: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ["", " \n", "One", "É ÀB cd", "a b c d e f", "same words " * 50, "x\x1cy z\x85 w v u"]:
        assert near_duplicates.fingerprint(text, 4) == simhash(text, 4)


def test_linked_fingerprints_share_a_class(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)  # most buckets of the dense group are split
    draw = random.Random(3)
    centre = draw.getrandbits(64)
    prints = [draw.getrandbits(64) for _ in range(50)]
    prints += [p ^ sum(1 << b for b in draw.sample(range(64), draw.randint(3, 6))) for p in prints]
    prints += [centre ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(150)]
    root = list(range(len(prints)))
    for _ in prints:
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
        root = [root[r] for r in root]
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    classes = near_duplicates.fingerprint_classes(spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long"), 4)
    found = {r.fingerprint: r.root for r in classes.collect()}
    assert [found[p] for p in signed] == root


def test_document_ids_of_any_size(spark):
    # Ids as a 64-bit hash makes them; the first two texts are one group.
    ids = [2**63 - 1, 2**62 + 5, -(2**63), 2**62 + 7]
    texts = ["a b c d e f", "a b c d e f", "other words that stand here", "something else again, and more"]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string"), 4, 4)
    assert {r.doc_id: r.component_id for r in found.collect()} == {**{i: i for i in ids}, 2**63 - 1: 2**62 + 5}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(3, text, 1), (2, text + " end", 1), (2, text + " end", 1), (None, text, 1), (9, "other words here now", 1), (5, None, 1), (4, "", 1), (None, "without an id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root int")
    assert (near_duplicates.fingerprint(text, 4) ^ near_duplicates.fingerprint(text + " end", 4)).bit_count() <= 4
    kept = near_duplicates.one_of_each(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == [2, 4, 9, None]
    assert near_duplicates.near_duplicates(docs.limit(0), 4, 4).count() == 0


def test_chain_of_links_is_one_component(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101)]
    found = {r.node: r.root for r in components.component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}


# Made-up addresses and numbers for the tests.
PERSONAL = [
    "write a.b+c@mail.example.com, or x@y.z@q.rs; not a@b",
    "ip 1.2.3.4 and 256.1.1.1 or 01.002.3.255.7.7.7.7",
    "card 4111 1111 1111 1111 not 4111 1111 1111 1112, 4111-1111-1111-1111-",
    "call +1 (555) 010-9999. or +12 345 or +49.30.1234567",
    "é漢字 a@b.cd 😀 z@b.cd",
    "",
    None,
    "a" * 50_000 + " " + "1." * 20_000 + " a@" + "b." * 20_000,
]


def test_forms_of_personal_data(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(PERSONAL)], "doc_id long, text string, terms string")
    found = {r.doc_id: r for r in disclosure.find_personal_data(docs).collect()}
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for i, text in enumerate(PERSONAL[:-1]):
        for kind, pattern in plain.items():
            want = [(m.start(), m.end(), m[0]) for m in re.finditer(pattern, text or "") if kind == "email" or 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
            assert [(s.start, s.end, s.value) for s in found[i].spans if s.kind == kind] == want
    assert [s.value for s in found[1].spans] == ["1.2.3.4", "01.002.3.255", "7.7.7.7"]
    assert [s.value for s in found[2].spans] == ["4111 1111 1111 1111", "4111-1111-1111-1111"]
    assert found[4].clean_text == "é漢字 [EMAIL] 😀 [EMAIL]" and found[6].clean_text == ""


def test_many_addresses_in_one_text(spark):
    # Made-up addresses.
    text = " ".join(f"{'é' * (i % 3)} a{i}@b.org" for i in range(100_000))
    spans = spark.createDataFrame([(text,)], "text string").select(F.explode(disclosure.base_spans(F.col("text"))).alias("s")).select("s.*")
    assert [(r.start, r.end) for r in spans.where("kind = 'email'").collect()] == [m.span() for m in re.finditer(r"\S+@b.org", text)]


def test_terms_that_reveal_an_entity(spark):
    draw = random.Random(2)

    def filler() -> str:
        return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(12))

    rows = [(i, f"{filler()} Quillon wrote jq@mail.example.com about the {filler()}") for i in range(12)]
    rows += [(100 + i, f"{filler()} about the wrote {filler()}") for i in range(60)] + [(200, "later Quillon left"), (None, "Quillon again")]
    found = {r.doc_id: r for r in disclosure.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {s.value for s in found[0].spans if s.kind == "term"} == {"Quillon"}
    assert found[200].clean_text == "later [TERM] left" and found[None].clean_text == "[TERM] again"
    assert not found[100].spans and found[100].clean_text == found[100].text


def test_copies_and_constant_neighbours_hide_no_name(spark):
    """The names and addresses are made up for the test."""
    draw = random.Random(3)

    def filler(n: int = 20) -> str:
        return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))

    passage = f"{filler()} Brown br@mail.example.com {filler()}"
    texts = [f"{filler()} Brown br@mail.example.com {filler()}" for _ in range(9)] + [passage] * 100
    texts += [f"Torres: to@mail.example.com {filler()}" for _ in range(9)]
    texts += [f"{filler(40)}\n\nOdalys Wren\n{'- ' * 60}\now@mail.example.com" for _ in range(9)]
    copied = f"{filler()} Marlow ma@mail.example.com {filler()}".split()
    for i in range(40):  # each copy has one word of its own
        texts.append(" ".join(filler(1) if k == i and "Marlow" not in w and "@" not in w else w for k, w in enumerate(copied)))
    texts += [filler() for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {s.value for r in disclosure.find_personal_data(docs).collect() for s in r.spans if s.kind == "term"}
    assert found == {"Brown", "Torres", "Odalys", "Wren"}


def test_quality_features():
    assert quality_rules.measure("a b c a b c\n\n a\n a\n#|")[:5] == (9, 10, 2, 1, 7)
    assert quality_rules.measure("")[:5] == (0, 0, 0, 0, 0)
    assert quality_rules.repeated_words(list("ababab")) == 6


def test_only_texts_are_sent_to_python(spark):
    # Arrow has no form for an interval of months, so rows that hold one cannot be sent.
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"), F.expr("make_interval(1)").alias("age"))
    assert [tuple(r) for r in quality_rules.with_votes(docs).select("n_words", "word_chars").collect()] == [(2, 8)] * 3
    prints = near_duplicates.with_fingerprints(docs, 4).where("age is not null").select("fingerprint").distinct()
    assert prints.count() == 1


def test_verdicts_agree_with_labels(spark, root):
    """The estimate sees no labels; all labelled texts are held out."""
    folder = f"{root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged = {r.doc_id: r for r in quality_rules.judge_quality(docs, keep_text=False).collect()}
    labels = duckdb.sql(f"select doc_id, quality from '{folder}/labels.parquet'").fetchall()
    seen = [(judged[i].kept, q == 1) for i, q in labels if not judged[i].base_failed]
    assert np.mean([a == b for a, b in seen]) > 0.97


def test_rare_defects_that_one_rule_sees_are_held_out():
    for percent in (1, 5, 15):
        for shares in ((80, 20), (99, 1), (30, 20, 15, 10, 10, 5, 5, 5)):
            counts = {"+" * 8: 100 * (100 - percent)} | {"+" * i + "-" + "+" * (7 - i): percent * n for i, n in enumerate(shares)}
            chance = quality_rules.good_chance(counts)
            assert chance.pop("+" * 8) > 0.5 > max(chance.values())


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "word", 5)], "doc_id long, text string, n_words int")
    assert [r.kept for r in quality_rules.judge_quality(docs).collect()] == [False] * 3
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0
