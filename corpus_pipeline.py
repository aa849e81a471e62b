"""From raw documents to packed training sequences.

Every stage takes the documents that the stage before has left and returns a
table of its own, which is written before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm import disclosure, near_duplicates, packing, quality_rules
from plantpulse.llm.queries import NEAR_BITS, SEQUENCE_TOKENS, SHINGLE_WORDS
from plantpulse.llm.tables import settle
from plantpulse.llm.words import read_tokenizer


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    voted = quality_rules.with_votes(docs.select(F.struct("*").alias("row"), "text"))
    return quality_rules.add_verdicts(voted).where("kept").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-copies."""
    return near_duplicates.one_of_each(docs, SHINGLE_WORDS, NEAR_BITS)


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the terms that reveal it."""
    found = disclosure.find_personal_data(docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    changed = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("clean_text").cast("long"))
    return found.select(changed.alias("row")).select("row.*")


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in pieces, each with its place in a training sequence."""
    return packing.pack(packing.token_pieces(docs, read_tokenizer(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", good_documents),
    ("near-copies", distinct_documents),
    ("personal data", private_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
