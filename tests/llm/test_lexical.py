"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from reelrank.llm import lexical
from reelrank.session import rows_per_batch

DOCS, ITEMS = "doc_id long, text string, score long, m string", "item_id long, text string, rank string"


def terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded))


def best_documents(docs, items, k):
    found = [(i, c, sum(c.values())) for i, c in ((i, terms(t)) for i, t in docs) if c]
    n, total = len(found), sum(size for *_, size in found)
    df = Counter(t for _, c, _ in found for t in c)
    ranked = []
    for item, text in items:
        weight = {t: times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t, times in terms(text).items() if df[t]}
        scores = [(-sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * (75 + 25 * size * n // total))) for t, w in weight.items()), i) for i, c, size in found]
        ranked += [(item, place, i, -s) for place, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(ranked)


def made_up(rng, words):
    return " ".join(rng.choice(["the", "The", "él", "naïve", "x-1", f"w{int(rng.paretovariate(1))}"]) for _ in range(words))


def test_ranks_match_a_plain_version(spark, monkeypatch):
    rng = random.Random(5)
    texts = [made_up(rng, int(rng.paretovariate(0.7))) for _ in range(400)]
    docs = list(enumerate([*texts, texts[0], texts[0], None, "", "?! \n", "w2 " * 50_000, "w3" * 50_000, "ǅ É é"]))
    items = [(i, made_up(rng, 8)) for i in range(30)] + [(30, None), (31, "w2 w2 w2 É"), (32, "absent"), (33, texts[0])]
    monkeypatch.setattr(lexical, "TOGETHER", 7)
    indexed = lexical.build_index
    monkeypatch.setattr(lexical, "build_index", lambda d: indexed(d, block_terms=300))
    got = lexical.rank_documents(spark.createDataFrame([(*d, 1, "m") for d in docs], DOCS).repartition(4),
                                 spark.createDataFrame([(*i, "r") for i in [*items, items[0]]], ITEMS), k=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == best_documents(docs, items, 5)


def test_tasks_hold_few_blocks_at_a_time(spark):
    docs = spark.createDataFrame([(i, "a b c d e") for i in range(60)], "doc_id long, text string").coalesce(1)
    index, _ = lexical.build_index(docs, block_terms=10)
    files = [pq.ParquetFile(name.removeprefix("file://")).metadata for name in index.inputFiles()]
    assert sum(f.num_rows for f in files) == 30
    assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= lexical.BLOCKS_HELD
    with rows_per_batch(spark, lexical.BLOCKS_HELD):
        batches = index.select("doc_ids").mapInArrow(lambda bs: (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], ["n"]) for b in bs), "n long").collect()
    assert sum(b.n for b in batches) == 30 and max(b.n for b in batches) <= lexical.BLOCKS_HELD


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (3, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (1, "a"), (1, "c")], "item_id long, text string")
    got = [tuple(r)[:3] for r in lexical.rank_documents(docs, items).orderBy("item_id", "rank").collect()]
    assert got[:3] == [(None, 1, None), (None, 2, 2), (None, 3, 2)]
    assert [g[2] for g in got[3:]] == [3, None, 2, 2]
    assert lexical.rank_documents(docs.limit(0), items).count() == 0
    assert lexical.rank_documents(docs, items.limit(0)).count() == 0
