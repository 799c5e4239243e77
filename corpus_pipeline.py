"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it keeps; the last one returns where
each piece of a document lies in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import exact_dedup, mixing, packing, queries, simhash, toxicity
from reelrank.llm.text import read_documents, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    score = toxicity.toxicity_score(docs, queries.toxicity_model(spark, docs, data_dir))
    return docs.filter(score < queries.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.apply_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each stage's result is written and read back."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
