"""Personal data in texts, and the terms that give it away.

Addresses and numbers are found by their form. They are the protected entities.
Other terms can reveal an entity too: a name that always stands beside one
e-mail address tells it as well as the address does. For every term near an
entity the corpus says how much of the entity's information the term carries,
as their pointwise mutual information over the information of the entity
itself. From one share on a term is generalised to a placeholder, and a term
that never occurs without the entity is removed.

Repeated text is no evidence: a term counts only if it accompanies the entity in
several surroundings, and all copies of a passage together weigh as much as one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.bloom import BloomFilter
from plantpulse.llm.tables import settle, whole_text

#: Between paragraphs. The terms of its paragraph are those near an entity.
BLANK_LINE = r"\n[^\S\n]*+\n"
#: Hashes that describe a surrounding. Copies share most of them, whatever single words other surroundings have in common.
HASHES = 5
#: Surroundings in which a term must accompany an entity to count as evidence.
SURROUNDINGS = 3
#: Share of an entity's information from which a term is generalised.
GENERALISE = 0.9
#: Share from which a term is removed: it tells the entity for certain.
REMOVE = 0.999

TERM = r"\p{L}[\p{L}\p{M}\p{N}_'’-]++"


@dataclass(frozen=True)
class Kind:
    """A form of personal data: its pattern, what a match must also satisfy, and its placeholder."""

    name: str
    pattern: str
    valid: object
    hint: str

    def placeholder(self, match: Column) -> Column:
        return F.lit(f"[{self.name.upper()}]")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))


#: Matches of a text that are placed together.
GROUP = 256

#: Possessive quantifiers and the look-behinds keep the search linear in long runs; they change no match.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"), "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn, ""),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), "+"),
)


def find_spans(text: Column, pattern: Column, name: str, valid=lambda m: F.lit(True)) -> Column:
    """Matches of a pattern as ``(kind, start, end, value)``, in code points, from the text between them.

    Matches are placed in groups and the groups one after another, so that no
    array grows match by match, however many a text holds.
    """
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["between"])
        end = start + F.coalesce(F.length(step["match"]), F.lit(0))
        span = F.struct(F.lit(name).alias("kind"), start.alias("start"), end.alias("end"), step["match"].alias("value"))
        keep = step["match"].isNotNull() & valid(step["match"])
        return F.struct(end.alias("at"), F.when(keep, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def place(done: Column, group: Column) -> Column:
        def move(s: Column) -> Column:
            return F.struct(s["kind"].alias("kind"), (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["value"].alias("value"))

        return F.struct((done["at"] + group["at"]).alias("at"), F.array_append(done["groups"], F.transform(group["spans"], move)).alias("groups"))

    def groups(all_steps: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_steps), F.lit(1)), F.lit(GROUP))
        return F.transform(firsts, lambda i: F.aggregate(F.slice(all_steps, i, F.lit(GROUP)), F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add))

    # The array around the steps gives them a name, so that the text is searched once.
    placed = F.transform(F.array(steps), groups)[0]
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<kind:string,start:int,end:int,value:string>>>").alias("groups"))
    return F.flatten(F.aggregate(placed, start, place)["groups"])


def _replace(text: Column, pattern: Column, valid, placeholder) -> Column:
    """The text with what ``placeholder`` gives for each valid match."""
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    return F.array_join(F.zip_with(between, matches, lambda b, m: F.concat(b, F.when(m.isNotNull() & valid(m), placeholder(m)).otherwise(F.coalesce(m, F.lit(""))))), "")


def _may_hold(text: Column, kind: Kind) -> Column:
    return (F.contains(text, F.lit(kind.hint)) if kind.hint else F.lit(True)) & text.rlike(kind.pattern)


def base_spans(text: Column) -> Column:
    """Spans of all kinds, kind by kind, each in text order."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return F.concat(*[F.when(_may_hold(text, k), find_spans(text, F.lit(k.pattern), k.name, k.valid)).otherwise(none) for k in KINDS])


def _least_hash(terms: Column, seed: int) -> Column:
    return F.coalesce(F.array_min(F.transform(terms, lambda t: F.xxhash64(t, F.lit(seed)))), F.lit(0))


def _passages(docs: DataFrame) -> DataFrame:
    """``(id, entities, terms, hashes)`` of the paragraphs with entities; the terms are sorted."""
    parts = F.split("text", BLANK_LINE, -1)
    # A signature is the same under every letter, so the paragraph before it belongs to its surroundings.
    parts = F.zip_with(parts, F.concat(F.array(F.lit("")), parts), lambda part, before: F.struct(part.alias("text"), before.alias("before")))
    held = F.greatest(*[_may_hold(F.col("text"), k) for k in KINDS])
    found = docs.where(held).select(F.explode(parts).alias("part")).select("part.*").where(held)
    rest = F.col("text")
    for k in KINDS:
        found = found.withColumn("rest", F.when(_may_hold(rest, k), _replace(rest, F.lit(k.pattern), k.valid, lambda m: F.lit(" "))).otherwise(rest))
        rest = F.col("rest")
    entities = F.array_distinct(F.transform(base_spans(F.col("text")), lambda span: F.lower(span["value"])))
    found = found.select(entities.alias("entities"), F.array_sort(F.regexp_extract_all("rest", F.lit(TERM), F.lit(0))).alias("terms"), "before")
    around = F.concat("terms", F.regexp_extract_all("before", F.lit(TERM), F.lit(0)))
    hashes = F.array(*[_least_hash(around, i) for i in range(HASHES)])
    return found.where(F.size("entities") > 0).select(F.monotonically_increasing_id().alias("id"), "entities", "terms", hashes.alias("hashes"))


def revealing_terms(docs: DataFrame) -> DataFrame:
    """``(term, share)``: terms that carry at least ``GENERALISE`` of an entity's information."""
    passages = settle(_passages(docs), "passages")
    hashes = passages.select("id", F.explode("entities").alias("entity"), "hashes").select("id", "entity", F.posexplode("hashes").alias("place", "hash"))
    alike = hashes.groupBy("entity", "place", "hash").agg(F.count("*").alias("alike"))
    cases = hashes.join(alike, ["entity", "place", "hash"]).groupBy("id", "entity").agg(F.sort_array(F.collect_list("alike")).alias("alike"))
    cases = settle(cases.select("id", "entity", (1 / F.get("alike", F.lit(HASHES // 2))).alias("weight")), "entity_cases")
    first = F.transform("terms", lambda t, i: F.struct(t.alias("term"), (~t.eqNullSafe(F.get("terms", i - 1))).alias("first")))
    pairs = passages.select("id", F.explode(first).alias("t")).join(cases, "id").groupBy("entity", F.col("t.term").alias("term"))
    pairs = pairs.agg(F.sum(F.when(F.col("t.first"), F.col("weight"))).alias("together"), F.count("*").alias("near"))
    # Weights are fractions, whose sum can fall just short.
    pairs = settle(pairs.where(F.col("together") > SURROUNDINGS - 0.01), "term_pairs")
    entities = cases.groupBy("entity").agg(F.sum("weight").alias("cases"))
    terms = BloomFilter(pairs.select(F.col("term").alias("entry")))
    words = docs.select(F.explode(terms.possible(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))).alias("term"))
    total = docs.count()
    known = pairs.join(entities, "entity").join(words.groupBy("term").agg(F.count("*").alias("uses")), "term")
    alone = F.log(F.least(F.col("cases") / F.lit(total + 1.0), F.lit(0.999)))
    elsewhere = F.greatest(F.col("uses") - F.col("near"), F.lit(0))
    share = 1 - F.log(F.col("together") / (F.col("together") + elsewhere)) / alone
    return known.groupBy("term").agg(F.max(share).alias("share")).where(F.col("share") >= GENERALISE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans`` (kind, start, end, value) and ``clean_text``.

    Offsets count code points, ends are exclusive. Spans come by kind (email,
    ip, card, phone, then term) and start. A null text counts as empty. Columns
    with the new names are replaced.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("spans", "clean_text")])
    rows = docs.select(carried.alias("row"), "doc_id", whole_text())
    texts = rows.select("doc_id", "text")
    terms = settle(revealing_terms(texts), "revealing_terms")
    filter_ = BloomFilter(terms.select(F.col("term").alias("entry")))
    uses = texts.select("doc_id", F.explode(F.array_distinct(filter_.possible(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))))).alias("term"))
    uses = uses.join(terms, "term").groupBy(F.col("doc_id").alias("with_terms"))
    uses = settle(uses.agg(F.collect_list(F.struct("term", "share")).alias("terms")), "term_uses")
    marked = rows.join(uses, F.col("doc_id").eqNullSafe(F.col("with_terms")), "left")
    listed = F.transform("terms", lambda t: F.concat(F.lit(r"\Q"), t["term"], F.lit(r"\E")))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}\p{N}_'’-])(?:"), F.array_join(listed, "|"), F.lit(r")(?![\p{L}\p{M}\p{N}_'’-])"))
    has_terms = F.col("terms").isNotNull()
    spans = F.when(has_terms, F.concat(base_spans(F.col("text")), find_spans(F.col("text"), pattern, "term"))).otherwise(base_spans(F.col("text")))
    certain = F.transform(F.filter("terms", lambda t: t["share"] >= REMOVE), lambda t: t["term"])
    clean = F.col("text")
    for k in KINDS:
        clean = F.when(_may_hold(clean, k), _replace(clean, F.lit(k.pattern), k.valid, k.placeholder)).otherwise(clean)
        marked = marked.withColumn("clean_text", clean)
        clean = F.col("clean_text")
    general = _replace(clean, pattern, lambda m: m.isNotNull(), lambda m: F.when(F.array_contains(certain, m), F.lit("")).otherwise(F.lit("[TERM]")))
    marked = marked.withColumn("clean_text", F.when(has_terms, general).otherwise(clean)).withColumn("spans", spans)
    return marked.select("row.*", "spans", "clean_text")
