"""Mixing sources to target weights by weighted sampling without replacement.

Sources share a word budget by weight.  A source whose target exceeds its size is first used whole, as often
as it fits; the rest is a weighted random selection after Efraimidis and Spirakis: every document draws a key
``-ln(u) / quality`` and the smallest keys are taken until the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.text import SPACE, let, staged, text_or_empty, words

BINS = 4096  # key ranges per source whose sizes are added up before any document is ordered


def quality_weight(text: Column) -> Column:
    """Share of word characters among the non-blank ones, from 0.1 (none) to 1: how readily a text is drawn."""
    chars = F.length(F.regexp_replace(text, SPACE, ""))
    wordy = F.length(F.regexp_replace(text, r"[^\p{L}\p{N}]", ""))
    return F.when(chars > 0, F.greatest(F.lit(0.1), wordy / chars)).otherwise(F.lit(0.1))


def allot_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                  most: float = 2.0) -> dict[str | None, float]:
    """Word targets per source: ``share`` of all words, dealt by weight, at most ``most`` times a source's size.

    Weights repeat over the sources in code-point order, the null source last.  What a capped source leaves
    over is dealt out again by weight until no source is above its cap.
    """
    order = sorted(sizes, key=lambda s: (s is None, [ord(c) for c in s or ""]))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, open_, targets = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = budget / sum(weight[s] for s in order if s in open_)
        full = [s for s in order if s in open_ and weight[s] * unit > most * sizes[s]]
        for s in full or [s for s in order if s in open_]:
            targets[s] = most * sizes[s] if full else weight[s] * unit
            open_.discard(s)
            budget -= targets[s]
    return targets


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target (of its source), taken, times.

    Sizes are in words.  A document is taken whole or not at all in the fractional selection, so a source
    misses its target by half a document at most.  The draw depends on ``seed``, doc_id and the text's size
    only, so reruns agree.  Null texts are empty and of size zero; rows without a source form one source;
    documents of size zero take part in whole rounds and never use up budget.  Repeated rows are drawn
    together.  One row per source is held on the driver.
    """
    drawn = F.coalesce(F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 52)), F.lit(0))
    measures = let(text_or_empty(), lambda t: F.struct(F.size(words(t)).cast("long").alias("size"), quality_weight(t).alias("quality")))
    sized = staged(docs.select("doc_id", "source", measures.alias("m")).select(
        "doc_id", "source", "m.size", F.pow((drawn + 0.5) / float(1 << 52), 1 / F.col("m.quality")).alias("key")), "document-sizes")

    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = allot_targets(sizes, weights, share, most)
    plan = docs.sparkSession.createDataFrame(
        [(s, n, targets[s], int(targets[s] // n) if n else 0, targets[s] - n * (targets[s] // n) if n else 0.0) for s, n in sizes.items()],
        "plan_source string, source_size long, target double, rounds long, rest double")
    # the greatest keys u^(1/quality) are the smallest -ln(u)/quality; bin 0 comes first
    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn("bin", F.floor((1 - F.col("key")) * BINS).cast("int"))

    # Only the bin in which a source's budget ends needs its documents in order.
    earlier = Window.partitionBy("plan_source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (planned.groupBy("plan_source", "rest", "bin").agg(F.sum("size").alias("in_bin"))
            .withColumn("before", F.coalesce(F.sum("in_bin").over(earlier), F.lit(0))))
    last = (bins.filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("in_bin") > F.col("rest")))
            .groupBy(F.col("plan_source").alias("last_source")).agg(F.min("bin").alias("last_bin"), F.min("before").alias("before")))
    marked = planned.join(last, F.col("source").eqNullSafe(F.col("last_source")), "left")
    within = Window.partitionBy("source").orderBy(F.desc("key"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = (marked.filter("bin = last_bin").withColumn("through", F.col("before") + F.sum("size").over(within))
            .withColumn("extra", (F.col("through") - F.col("size") / 2 <= F.col("rest")) & (F.col("size") > 0)))
    others = marked.filter("last_bin is null or bin != last_bin").withColumn("extra", (F.col("size") > 0) & F.coalesce(F.col("bin") < F.col("last_bin"), F.lit(False)))
    times = F.col("rounds") + F.col("extra").cast("long")
    columns = ["doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), times.alias("times")]
    return edge.select(columns).union(others.select(columns))


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed table: every document as often as the mix takes it, with all its columns."""
    times = mix_sources(docs, **options).filter("times > 0").groupBy("doc_id").agg(F.max("times").alias("times"))
    again = times.select(F.col("doc_id").alias("_taken_id"), F.explode(F.sequence(F.lit(1), F.col("times"))).alias("_copy"))
    return docs.join(again, docs["doc_id"].eqNullSafe(again["_taken_id"])).select([docs[c] for c in docs.columns])
