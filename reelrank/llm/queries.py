"""The text operators with production settings, each over its whole table in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (chat, exact_dedup, lexical, merkle, mixing, packing, pii, quality, secret_scan, simhash, token_counts,
                          toxicity, url_filter)
from reelrank.llm.text import read_documents

RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
MOST_TOKENS = 4096
TOXIC_FROM = 0.3

# Rules on hosts and their subdomains, from the whole network down to one site's language section.
HOST_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def held_out() -> Column:
    """A fixed quarter of the documents, kept from training so that scores can be checked on it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return toxicity.train_toxicity(docs, labels, ~held_out())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 1024 tokens."""
    return packing.pack_documents(read_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents and which one stays."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in two bits at most."""
    return simhash.near_duplicate_groups(read_documents(spark, data_dir), shingle=3, distance=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with a lexicon learned from the labelled ones."""
    docs = read_documents(spark, data_dir)
    scores = docs.select("doc_id", toxicity.toxicity_score(docs, toxicity_model(spark, docs, data_dir)).alias("score"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of personal data in every document."""
    return pii.find_personal_data(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages may be used, by their URLs."""
    return url_filter.filter_urls(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"), HOST_RULES)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as chat training examples, one per participant."""
    return chat.rotate_perspectives(spark.read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    return mixing.mix_sources(read_documents(spark, data_dir))


def secret_finds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of credentials in every document, with a digest of the plain patterns' finds."""
    found = secret_scan.scan_secrets(read_documents(spark, data_dir))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, also judged by the source they come from."""
    return quality.judge_quality(read_documents(spark, data_dir))


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counted = token_counts.count_tokens(read_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MOST_TOKENS).alias("over_limit"))


def row_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents, and whether each one's proof still leads to the root.

    As a self-test, one in seven documents is checked with a character count that is off by one.
    """
    docs = read_documents(spark, data_dir)
    digest = lambda n_chars: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("digest"), F.when(altered, digest(F.col("n_chars") + 1)).alias("altered"))
    proved = merkle.prove_rows(leaves, "lang", ["doc_id"]).withColumn("folded_root", merkle.folded_root(F.coalesce("altered", "digest"), F.col("steps")))
    return proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", merkle.proof_digest(F.col("steps")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item, to find where a benchmark leaked into the corpus."""
    return lexical.rank_documents(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
