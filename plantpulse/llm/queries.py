"""The operators applied to the tables of a folder.

Each function takes a session and a folder with ``<table>.parquet`` and returns
a DataFrame with one row for each document, page, piece or result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm import (
    bpe_codec,
    disclosure,
    exact_duplicates,
    main_text,
    manifest,
    near_duplicates,
    packing,
    quality_rules,
    token_counts,
    token_files,
    url_filter,
    vector_search,
    whitening,
)
from plantpulse.llm.words import read_tokenizer
from plantpulse.session import new_work_dir

#: Tokens in a training sequence.
SEQUENCE_TOKENS = 2048
#: Tokens beyond which a document counts as long.
LONG_TOKENS = 1024
#: Words in a shingle of the near-copy fingerprints, and bits in which near-copies may differ.
SHINGLE_WORDS, NEAR_BITS = 4, 4

#: (host, path, verdict) of the address rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in training sequences, and a checksum of their ids."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), read_tokenizer(), SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def judged_urls(pages: DataFrame, blocked: DataFrame) -> DataFrame:
    """Host, path, rule and verdict of every page, by the address rules and a list of blocked addresses."""
    rules = pages.sparkSession.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages.select("page_id", "url"), rules, blocked).drop("url")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as hashes of both."""
    encoded = bpe_codec.encode_documents(_table(spark, folder, "documents"))
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    encoded = encoded.withColumn("n_tokens", n_tokens).withColumn("ids_sha256", F.sha2("ids", 256))
    decoded = bpe_codec.decode_documents(encoded)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def _joined(spans: Column | str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and revealing terms of every document: counts, all spans, and a hash of those found by form."""
    found = disclosure.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "spans")

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    by_form = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *[count(k.name) for k in disclosure.KINDS], F.sha2(_joined(by_form), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is a long one."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LONG_TOKENS)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near-copies."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, NEAR_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page and its length."""
    texts = main_text.extract_main_text(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules, and the verdict, for every document."""
    judged = quality_rules.judge_quality(_table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)
    return judged.select("doc_id", *quality_rules.FEATURES, "base_failed", "kept", "good_chance")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches for every twentieth vector, out of all others."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum, read back from compressed token files."""
    manifest = token_files.write_token_files(_table(spark, folder, "documents"), new_work_dir(spark, "tokens"), read_tokenizer())
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its equals stays."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))


#: The columns that a document's hash covers, in order.
HASHED = ["doc_id", "source", "lang", "n_chars", "text"]


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's hash, its proof in the manifest, and whether a changed copy would be found out.

    The copies of half of the documents, by a checksum of the id, lack all line breaks.
    """
    docs = _table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copies = docs.select("*", manifest.digest_of(*HASHED).alias("leaf")).withColumn("text", F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    leaves = copies.select("doc_id", "source", "leaf", manifest.digest_of(*HASHED).alias("received"))
    written = manifest.write_manifest(leaves, "source", "doc_id", "leaf")
    proofs = written.proofs().select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(written.root).alias("root"),
        manifest.path_digest("path").alias("proof_sha256"),
        manifest.folded("received", "path").alias("folded_root"),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest whitened components of every vector."""
    found = whitening.whiten(_table(spark, folder, "embeddings"), components=16, scale=64, offset=1_000_000)
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))
