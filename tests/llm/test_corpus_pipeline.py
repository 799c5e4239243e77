"""The whole corpus pipeline over the smallest tables."""

import os

import pytest

import corpus_pipeline
from reelrank.llm import exact_dedup, simhash
from reelrank.llm.text import read_documents


def test_stages_keep_columns_and_their_decisions(spark, sf_tiny):
    docs = read_documents(spark, sf_tiny)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, sf_tiny).persist()
        assert docs.columns == before.columns and docs.count() > 0, name
        if name == "near dedup":
            assert exact_dedup.find_exact_duplicates(docs).filter("group_size > 1").count() == 0
            assert simhash.near_duplicate_groups(docs).filter("doc_id != component_id").count() == 0


def test_run_packs_what_is_left(spark, sf_tiny):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = corpus_pipeline.run(spark, sf_tiny)
    left = pieces.select("doc_id").distinct()
    assert 0 < left.count() <= read_documents(spark, sf_tiny).count()
    assert pieces.groupBy("sequence_id").sum("length").filter("`sum(length)` > 1024").count() == 0
