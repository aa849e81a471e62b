"""Quality verdicts from rules that vote.

Each rule calls a text good or bad or abstains. How far a rule can be trusted is
not set by hand: expectation-maximisation estimates it from how the rules agree
over the whole corpus, without labels. A text is kept if it is more likely good
than bad given all votes. The corpus enters the estimate as the number of texts
with each combination of votes, a table of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.tables import settle

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Last characters of a word that neither belong to it nor end a clause.
ODD_ENDS = frozenset(b"#*$%&|<>=+~^_/\\@{}[")
RULES = 8
LEAST_WORDS = 50
#: Share of words in repeated runs of three, in percent, beyond which a text fails whatever the votes.
MOST_REPEATED = 50

#: What is believed of any rule beforehand: how often it calls good texts good and bad, then bad texts good and bad.
PRIOR_VOTES = ((0.98, 0.02), (0.7, 0.3))
#: Weight of that belief against the votes seen. It keeps a defect that only one rule can see from fading.
PRIOR_WEIGHT = 0.5

_HAS_WORD = re.compile(r"[^ \t\n\v\f\r]")


def repeated_words(words: list) -> int:
    """Words that lie in a run of three words that the text holds at least twice."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    often = Counter(runs)
    covered = bytearray(len(words))
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return sum(covered)


def _vote(value: float, good: float, bad: float) -> str:
    """``+`` up to ``good``, ``-`` from ``bad`` on, else ``0``."""
    return "+" if value <= good else "-" if value >= bad else "0"


def measure(text: str) -> tuple[int, int, int, int, int, str]:
    """The features of a text in the order of ``FEATURES``, and one character for each rule's vote."""
    words = text.encode().split()
    n = len(words)
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in text.split("\n") if _HAS_WORD.search(x)]
    copies = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    if not n:
        return 0, 0, symbols, 0, 0, "0" * RULES
    capitals = sum(len(w) > 1 and w.isupper() for w in words)
    votes = (
        _vote(symbols / n, 0.02, 0.2),
        _vote(capitals / n, 0.05, 0.3),
        _vote(repeated / n, 0.05, 0.3),
        _vote(copies / len(lines), 0.0, 0.3),
        _vote((text.count("!") + text.count("?")) / n, 0.02, 0.2),
        _vote(-len(set(words)) / n, -0.45, -0.2) if n >= LEAST_WORDS else "0",
        _vote(abs(chars / n - 5.5), 2.5, 5.0),
        _vote(sum(w[-1] in ODD_ENDS for w in words) / n, 0.05, 0.3),
    )
    return n, chars, symbols, copies, repeated, "".join(votes)


def with_votes(docs: DataFrame) -> DataFrame:
    """``docs`` with the features of its ``text`` and the string ``votes``. A null text has no words."""
    rows = docs.drop(*FEATURES, "votes")

    # Only the text goes to Python, and only numbers and votes come back, whatever else the rows hold.
    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in FEATURES)}, votes: string>")
    def measured(texts: pa.Array) -> pa.Array:
        found = list(zip(*(measure(t.as_py() or "") for t in texts))) or [()] * 6
        new = [pa.array(c, pa.int64()) for c in found[:5]] + [pa.array(found[5], pa.string())]
        return pa.StructArray.from_arrays(new, names=[*FEATURES, "votes"])

    found = rows.select("*", measured.asNondeterministic()("text").alias("__measured"))
    return found.select(*[F.col(f"`{c}`") for c in rows.columns], "__measured.*")


def good_chance(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The chance that a text with certain votes is good, for all votes in ``counts``.

    Starts from the belief that a text is bad if any rule calls it so, since a
    defect seldom shows in more than one of them. Each round estimates, for good
    and for bad texts, how often each rule casts each vote, and from that the
    chances. Only cast votes count as evidence; to abstain says nothing. Both classes
    are held equally likely beforehand: where bad texts are few, their estimated share
    would outweigh the one rule that sees a defect, and they would all pass as good.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    weight = np.array([counts[p] for p in patterns], float)
    votes = np.array([[{"+": 1, "-": -1, "0": 0}[v] for v in p] for p in patterns])
    cast = np.stack([votes == 1, votes == -1]).astype(float)  # vote, pattern, rule
    good = np.where((votes < 0).any(axis=1), 0.01, 0.99)
    for _ in range(rounds):
        of_class = np.stack([good, 1 - good]) * weight
        held = PRIOR_WEIGHT * (of_class.sum(axis=1)[:, None, None] + 1) * np.array(PRIOR_VOTES)[:, :, None]
        seen = np.einsum("cp,vpr->cvr", of_class, cast) + held
        chance = seen / seen.sum(axis=1, keepdims=True)
        # Votes for a class must not speak against it, or the classes could trade places.
        trust = np.log(chance[0] / chance[1])
        trust = np.stack([np.maximum(trust[0], 0), np.minimum(trust[1], 0)])
        now = 1 / (1 + np.exp(-np.clip(np.einsum("vr,vpr->p", trust, cast), -50, 50)))
        if np.abs(now - good).max() < 1e-6:
            break
        good = now
    return dict(zip(patterns, good.tolist()))


def judge_quality(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with its features, ``votes``, ``good_chance``, ``base_failed`` and ``kept``.

    Texts with fewer than ``LEAST_WORDS`` words or too many repeated ones fail
    whatever the votes. Columns with the new names are replaced.
    """
    rows = with_votes(docs.drop("good_chance", "base_failed", "kept"))
    return add_verdicts(settle(rows if keep_text else rows.drop("text"), "quality"))


def add_verdicts(rows: DataFrame) -> DataFrame:
    """Verdicts for rows with features and votes; these are counted over all rows first."""
    counts = {r["votes"]: r["count"] for r in rows.groupBy("votes").count().collect()}
    chances = rows.sparkSession.createDataFrame(sorted(good_chance(counts).items()), "votes string, good_chance double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = rows.join(F.broadcast(chances), "votes")  # at most 3 ** RULES rows
    judged = judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("good_chance") >= 0.5))
    return judged.select(*[F.col(f"`{c}`") for c in rows.columns], "good_chance", "base_failed", "kept")
