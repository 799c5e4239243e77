"""Exact duplicates found by comparing chunk recipes instead of whole texts.

A text is cut where its own content says so (a sentence or line end once a chunk is long enough), so
equal texts always give equal chunks.  Every chunk is replaced by a 64-bit identifier, and a document by
the ordered list of its identifiers, its recipe.  Texts are read once and never shuffled: only recipes move.

Identifiers are verified against the chunks' SHA-256 digests over the whole corpus.  Where two different
chunks share an identifier (expected a few hundred times in 10^11 chunks), each gets a number of its own,
and the numbers are compared along with the recipe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.text import fold_ascii, let, staged, text_or_empty, with_ids

MIN_CHUNK, MAX_CHUNK = 1024, 4096


def content_chunks(text: Column, shortest: int = MIN_CHUNK, longest: int = MAX_CHUNK) -> Column:
    """Cut ``text`` after the first sentence or line end past ``shortest`` characters, at ``longest`` at most."""
    pattern = rf"(?s).{{{shortest - 1},{longest - 1}}}?[.\n]|.{{1,{longest}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def chunk_recipes(docs: DataFrame, shortest: int = MIN_CHUNK, longest: int = MAX_CHUNK) -> DataFrame:
    """(doc_id, text_sha256, recipe, digests): one identifier and one SHA-256 digest per chunk, in order."""
    described = let(fold_ascii(text_or_empty()), lambda text: F.struct(
        F.sha2(text, 256).alias("text_sha256"),
        let(content_chunks(text, shortest, longest), lambda chunks: F.struct(
            F.transform(chunks, lambda c: F.xxhash64(c)).alias("recipe"),
            F.transform(chunks, lambda c: F.unhex(F.sha2(c, 256))).alias("digests"))).alias("chunks")))
    return (docs.select("doc_id", described.alias("d"))
            .select("doc_id", "d.text_sha256", "d.chunks.recipe", "d.chunks.digests"))


def shared_identifiers(recipes: DataFrame) -> DataFrame:
    """(identifier, digest, number) of the chunks whose identifier also stands for a different chunk."""
    chunks = (recipes.select(F.explode(F.arrays_zip("recipe", "digests")).alias("c"))
              .select(F.col("c.recipe").alias("identifier"), F.col("c.digests").alias("digest")).distinct())
    shared = chunks.groupBy("identifier").count().filter("count > 1").select("identifier")
    numbered = Window.partitionBy("identifier").orderBy("digest")
    return chunks.join(shared, "identifier").withColumn("number", F.row_number().over(numbered))


def find_exact_duplicates(docs: DataFrame, recipes: DataFrame | None = None) -> DataFrame:
    """One row per document: which copy stays, how many copies there are, and whether this one is kept.

    Texts count as equal when they are identical after lower-casing A-Z; a null text counts as empty, and
    all empty texts are copies of each other.  The greatest ``doc_id`` of a group stays.  Rows that repeat a
    ``doc_id`` with the same text are all marked kept if that id stays.  A row without ``doc_id`` stays only if
    no copy has one.  Other columns are ignored.
    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    recipes = staged(chunk_recipes(docs), "chunk-recipes") if recipes is None else recipes
    shared = shared_identifiers(recipes)
    occurrences = (recipes.select("doc_id", "text_sha256", F.posexplode(F.arrays_zip("recipe", "digests")).alias("at", "c"))
                   .select("doc_id", "text_sha256", "at", F.col("c.recipe").alias("identifier"), F.col("c.digests").alias("digest")))
    numbers = (occurrences.join(shared, ["identifier", "digest"]).groupBy("doc_id", "text_sha256")
               .agg(F.array_sort(F.collect_set(F.struct("at", "number"))).alias("numbers")))
    verified = recipes.drop("digests").join(numbers, ["doc_id", "text_sha256"], "left").withColumn(
        "numbers", F.coalesce("numbers", F.array().cast("array<struct<at:int,number:int>>")))
    # read back, so that the join can split a group with very many copies
    groups = staged(verified.groupBy("recipe", "numbers").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copy-groups")
    return (verified.join(groups, ["recipe", "numbers"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns.

    Rows are told apart by ``doc_id`` only: those that repeat one, or have none, stay together if any of them does.
    """
    return with_ids(docs, find_exact_duplicates(docs).filter("kept").select("doc_id").distinct())
