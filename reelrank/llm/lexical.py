"""Ranked search for terms over a whole table of texts, with an index grouped by text length.

A term's weight falls with the number of documents that hold it, and what an occurrence adds to a score depends
only on how often the term occurs in the document (tf) and on the document's length normaliser m.  The index
therefore keeps documents of equal m together (a stratum) and orders a term's postings in a stratum by tf: every
(m, tf) needs its impact computed once, and the highest tf bounds what the stratum can add to a score.  A search
visits strata from the highest bound on and stops when no other can reach its list of best documents.

Documents are indexed in blocks of bounded size.  A search passes over the blocks, keeps the best of those that a
task has seen, and merges the tasks' lists, so nothing but short lists is shuffled.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import staged, text_or_empty
from reelrank.operators.ranking import top_k_per_key
from reelrank.session import rows_per_batch, run_folder, ship_package

BLOCK_TERMS = 200_000  # terms (with repeats) after which a block of documents is closed
BLOCKS_HELD = 4          # blocks that a task writes, reads or searches at a time; one takes a few MB
TOGETHER = 500           # searches answered in one pass over the index
NO_ID = -(1 << 63)       # stands for a missing id inside tasks
UNIT = 1_000_000_000     # impacts are whole numbers below UNIT / 1000

# A-Z become a-z, other ASCII characters that are no digits or letters become spaces.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

# Numbers of a block that are only used together, as bytes: Spark passes them on without looking at each one.
PACKED = {"doc_ids": "<i8", "term_runs": "<i4", "run_stratum": "<i4", "run_tf": "<i4", "run_postings": "<i4", "postings": "<i4", "stratum_m": "<i8"}
BLOCK = "terms array<string>, documents_with array<int>, " + ", ".join(f"{name} binary" for name in PACKED)


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return bytes(text).translate(_FOLD).split()


def normaliser(length: int, documents: int, terms: int) -> int:
    """100 for a document of average length; a quarter of it grows with the length."""
    return 75 + 25 * length * documents // terms


def index_block(doc_ids: list[int], lengths: list[int], term_ids: array, terms: list[bytes], documents: int, total: int) -> dict:
    """One block of the index: documents ordered by m, postings by term, m, tf and document.

    ``term_ids`` are those of all documents' terms in a row, as positions in ``terms``.  A run holds the postings
    with equal term, m and tf; ``term_runs`` and ``run_postings`` say how many a term and a run have.
    """
    known = {n: normaliser(n, documents, total) for n in set(lengths)}
    m = np.array([known[n] for n in lengths], dtype=np.int64)
    order = np.argsort(m, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    alphabetic = sorted(range(len(terms)), key=terms.__getitem__)
    rank = np.empty(len(terms), dtype=np.int64)
    rank[alphabetic] = np.arange(len(terms))
    # equal (term, document) pairs are occurrences of one posting
    pairs, tf = np.unique(rank[np.array(term_ids)] * len(order) + np.repeat(place, lengths), return_counts=True)
    term, doc = np.divmod(pairs, len(order))
    strata, stratum = np.unique(m[order], return_inverse=True)
    by = np.lexsort((doc, tf, stratum[doc], term))
    term, doc, tf = term[by], doc[by], tf[by]
    keys = np.stack([term, stratum[doc], tf])
    starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    numbers = {"doc_ids": np.array(doc_ids, dtype=np.int64)[order], "term_runs": np.bincount(term[starts], minlength=len(terms)),
               "run_stratum": keys[1][starts], "run_tf": keys[2][starts], "run_postings": np.diff(np.append(starts, len(doc))),
               "postings": doc, "stratum_m": strata}
    return {"terms": [terms[i].decode() for i in alphabetic], "documents_with": np.bincount(term, minlength=len(terms)),
            **{name: numbers[name].astype(kind).tobytes() for name, kind in PACKED.items()}}


def build_index(docs: DataFrame, block_terms: int = BLOCK_TERMS) -> tuple[DataFrame, int]:
    """The index of all documents that hold a term, and their number.

    Texts are read twice: lengths first, as normalisers depend on the average.  Null texts and texts without
    terms are left out; every other row is a document of its own, also when it repeats another or has no id.
    A document of any length is indexed whole, if need be in a block of its own.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), text_or_empty().cast("binary").alias("text"))

    @F.pandas_udf("long")
    def length(texts: pd.Series) -> pd.Series:
        return pd.Series([len(terms_of(t)) for t in texts], dtype="int64")

    sizes = texts.select(length("text").alias("n")).filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    documents, total = sizes[0], sizes[1] or 0

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, lengths, term_ids = [], [], array("q")
        numbers: defaultdict[bytes, int] = defaultdict(lambda: len(numbers))
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                found = terms_of(text)
                if found:
                    ids.append(doc_id)
                    lengths.append(len(found))
                    term_ids.extend(map(numbers.__getitem__, found))
                if len(term_ids) >= block_terms:
                    yield pd.DataFrame([index_block(ids, lengths, term_ids, list(numbers), documents, total)])
                    ids, lengths, term_ids = [], [], array("q")
                    numbers.clear()
        if ids:
            yield pd.DataFrame([index_block(ids, lengths, term_ids, list(numbers), documents, total)])

    return staged(texts.mapInPandas(index, BLOCK), "lexical-index", BLOCKS_HELD), documents


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


class BlockSearch:
    """Searches in one block of the index: row ``i`` of ``blocks``, whose arrays are used where they lie."""

    def __init__(self, blocks: pa.RecordBatch, i: int, vocabulary: pa.Array):
        found = pc.fill_null(pc.index_in(vocabulary, value_set=blocks.column("terms")[i].values), -1)
        self.place = found.to_numpy(zero_copy_only=False).astype(np.int64)
        self.block = block = SimpleNamespace(**{name: np.frombuffer(blocks.column(name)[i].as_buffer(), dtype=kind) for name, kind in PACKED.items()})
        self.run_starts = np.cumsum(block.term_runs) - block.term_runs
        self.posting_starts = np.cumsum(block.run_postings) - block.run_postings
        self.strata, self.stratum, tf = len(block.stratum_m), block.run_stratum, block.run_tf.astype(np.int64)
        self.impact = UNIT * tf // (1000 * tf + 12 * block.stratum_m[self.stratum])
        # the last run of a term in a stratum has its highest tf
        term = np.repeat(np.arange(len(block.term_runs)), block.term_runs)
        self.highest = np.append((self.stratum[1:] != self.stratum[:-1]) | (term[1:] != term[:-1]), True)

    def improve(self, best: tuple[np.ndarray, np.ndarray], terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, ids) of those in ``best`` and the block's documents; ``terms`` are places in the vocabulary."""
        at = self.place[terms]
        at, weights = at[at >= 0], weights[at >= 0]
        counts = self.block.term_runs[at]
        runs = _ranges(self.run_starts[at], counts)
        values, stratum = np.repeat(weights, counts) * self.impact[runs], self.stratum[runs]
        bounds = np.zeros(self.strata, dtype=np.int64)
        top = self.highest[runs]
        np.add.at(bounds, stratum[top], values[top])
        order = np.argsort(-bounds, kind="stable")
        done, step = 0, 8
        while done < self.strata:
            least = max(int(best[0][-1]), 1) if len(best[0]) == k else 1
            now = order[done:done + step]
            now = now[bounds[now] >= least]
            if not len(now):
                break
            chosen = np.zeros(self.strata, dtype=bool)
            chosen[now] = True
            chosen = chosen[stratum]
            sizes = self.block.run_postings[runs[chosen]]
            scores = np.zeros(len(self.block.doc_ids), dtype=np.int64)
            np.add.at(scores, self.block.postings[_ranges(self.posting_starts[runs[chosen]], sizes)], np.repeat(values[chosen], sizes))
            found = np.flatnonzero(scores >= least)
            scores, ids = np.append(best[0], scores[found]), np.append(best[1], self.block.doc_ids[found])
            first = np.lexsort((ids, -scores))[:k]
            best = scores[first], ids[first]
            done, step = done + step, 4 * step
        return best


def weigh_terms(index: DataFrame, documents: int, items: DataFrame) -> DataFrame:
    """(item_id, terms, weights) of every item with a term in the index; a repeated term weighs as often as it occurs."""
    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [term.decode() for term in terms_of(t)])

    asked = (items.select("item_id", text_or_empty().alias("text")).distinct()
             .select("item_id", F.explode(terms(F.col("text").cast("binary"))).alias("term")).groupBy("item_id", "term").agg(F.count("*").alias("times")))
    asked = staged(asked, "lexical-terms")
    holding = (index.select(F.explode(F.arrays_zip("terms", "documents_with")).alias("t")).select("t.terms", "t.documents_with").toDF("term", "n")
               .join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("df")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    return asked.join(holding, "term").withColumn("weight", weight * F.col("times")).filter("weight > 0").groupBy("item_id").agg(
        F.collect_list(F.struct("term", "weight")).alias("t")).select("item_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each item's text best: item_id, rank (from 1), doc_id, score (above 0).

    ``docs`` has doc_id and text, ``items`` item_id and text.  Equal scores are ranked by doc_id.  Rows of
    ``items`` that repeat count once, and different texts under one item_id are searched together; a null item_id is
    an item too.  Null and empty texts match nothing and are matched by nothing; texts of any length are used
    whole.  Other columns are ignored; an empty table on either side gives no rows.

    At most ``TOGETHER`` items are held by the driver and the tasks at a time; the index is read once for each
    such group.
    """
    spark = docs.sparkSession
    index, documents = build_index(docs)
    weighted = staged(weigh_terms(index, documents, items), "lexical-items").toLocalIterator()
    hits, found = run_folder(spark, "lexical-hits"), None
    while some := list(islice(weighted, TOGETHER)):
        found = _search(index, some, k)
        with rows_per_batch(spark, BLOCKS_HELD):
            found.write.mode("append").parquet(hits)
    hits = spark.createDataFrame([], "item_id long, doc_id long, score long") if found is None else spark.read.schema(found.schema).parquet(hits)
    ranked = top_k_per_key(hits, "item_id", [F.desc("score"), F.asc("doc_id")], k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _search(index: DataFrame, items: list, k: int) -> DataFrame:
    """Every task's ``k`` best documents for each of ``items`` (item_id, terms, weights)."""
    vocabulary = sorted({term for item in items for term in item["terms"]})
    number = {term: i for i, term in enumerate(vocabulary)}
    asked = [(item["item_id"], np.array([number[t] for t in item["terms"]]), np.array(item["weights"], dtype=np.int64)) for item in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.array([], dtype=np.int64)
        best, words = [(none, none)] * len(asked), pa.array(vocabulary, pa.string())
        for blocks in batches:
            for i in range(blocks.num_rows):
                block = BlockSearch(blocks, i, words)
                best = [block.improve(so_far, terms, weights, k) for so_far, (_, terms, weights) in zip(best, asked)]
        for (item_id, *_), (scores, ids) in zip(asked, best):
            yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return index.drop("documents_with").mapInArrow(search, "item_id long, doc_id long, score long")
