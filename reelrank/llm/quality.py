"""Quality rules for documents, with a verdict on whole hosts where many documents break them.

A document that clearly fails (too short, or mostly repeated passages) is dropped outright.  Weaker signs
only count together with the host's record: the share of a host's documents that show one is shrunk
towards the share of all hosts (an empirical beta prior), so small hosts are not judged by a few pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import let, staged, text_or_empty, words

WINDOW = 8


@dataclass(frozen=True)
class QualityLimits:
    min_words: int = 20
    max_repeated_pct: int = 30        # words inside repeated passages
    max_symbol_share: float = 0.10    # symbol characters per word character
    max_dup_lines_share: float = 0.30  # repeated lines per line
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    host_failure_rate: float = 0.5    # from here on a host's weak documents are dropped


def _pairwise_hash(a: Column, step: int) -> Column:
    """Hash each element with the one ``step`` places later (the last ``step`` results are incomplete)."""
    return F.zip_with(a, F.slice(a, step + 1, F.greatest(F.size(a), F.lit(1))), lambda x, y: F.xxhash64(x, y))


def _window_hashes(tokens: Column) -> Column:
    """A 64-bit hash of every window of eight words, combined from hashes of one, two and four words."""
    return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda one:
               let(_pairwise_hash(one, 1), lambda two:
                   let(_pairwise_hash(two, 2), lambda four:
                       F.slice(_pairwise_hash(four, 4), 1, F.greatest(F.size(one) - (WINDOW - 1), F.lit(0))))))


def _covered_words(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs at least twice."""
    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(ranked: Column) -> Column:
        twice = F.filter(ranked, lambda w, i: (F.get(ranked, i - 1)["h"] == w["h"]) | (F.get(ranked, i + 1)["h"] == w["h"]))
        return F.sort_array(F.transform(twice, lambda w: w["at"]))

    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return let(let(ranked, repeated), covered)


def repeated_words(tokens: Column) -> Column:
    """Words inside eight-word windows that occur twice or more in the text, the first occurrence included."""
    return let(_window_hashes(tokens), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), _covered_words(hashes)).otherwise(F.lit(0)))


def text_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host and the counts that the rules need, for every whole text (null: no words)."""
    def measure(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        counts = let(words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words")))
        return F.struct(
            counts.alias("words"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                          (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"))

    return (docs.select("doc_id", F.col(host).alias("host"), let(text_or_empty(), measure).alias("m"))
            .select("doc_id", "host", "m.words.n_words", "m.words.word_chars", "m.n_symbols", "m.lines.n_lines",
                    "m.lines.n_dup_lines", "m.words.n_repeat_words"))


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """(host, host_rate): each host's share of weak documents, shrunk by a beta prior fitted to all hosts.

    The prior's mean is the share over all documents; its weight comes from how far the hosts' own shares
    spread (method of moments), at least one document and at most a thousand.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("weak").cast("long")).alias("failed"))
    spread = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"),
        F.coalesce(F.var_pop(F.col("failed") / F.col("n")), F.lit(0.0)).alias("variance"))
    prior = spread.select("mean", F.when(F.col("variance") > 0, F.least(F.lit(1000.0), F.greatest(
        F.lit(1.0), F.col("mean") * (1 - F.col("mean")) / F.col("variance") - 1))).otherwise(1000.0).alias("weight"))
    return (hosts.crossJoin(F.broadcast(prior))  # the prior is one row
            .select("host", ((F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("host_rate")))


def judge_quality(docs: DataFrame, host: str = "source", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Counts and verdict for every document; ``host`` names the column that tells where it comes from.

    Dropped are documents that fail a hard rule (``base_failed``), those that show two weak signs, and those
    that show one on a host where such documents prevail.  A document without any sign always stays.  Null
    and empty texts have no words and fail; rows without a host form one host.  Repeated rows are judged
    alike, and other columns are ignored.
    """
    chars, n = F.greatest(F.col("word_chars"), F.lit(1)), F.greatest(F.col("n_words"), F.lit(1))
    low, high = limits.mean_word_length
    # twice the symbol limit counts as two signs
    signs = ((F.col("n_symbols") > limits.max_symbol_share * chars).cast("int")
             + (F.col("n_symbols") > 2 * limits.max_symbol_share * chars).cast("int")
             + (F.col("n_dup_lines") > limits.max_dup_lines_share * F.col("n_lines")).cast("int")
             + (~(F.col("word_chars") / n).between(low, high)).cast("int"))
    judged = staged(text_measures(docs, host), "quality-measures").withColumns({
        "base_failed": (F.col("n_words") < limits.min_words)
                       | (100 * F.col("n_repeat_words") > limits.max_repeated_pct * F.col("n_words")),
        "signs": signs}).withColumn("weak", F.col("base_failed") | (F.col("signs") > 0))
    bad = (host_failure_rates(judged).filter(F.col("host_rate") >= limits.host_failure_rate)
           .select(F.col("host").alias("bad_host"), "host_rate"))
    kept = ~F.col("base_failed") & (F.col("signs") < 2) & ((F.col("signs") == 0) | F.col("host_rate").isNull())
    return (judged.join(bad, F.col("host").eqNullSafe(F.col("bad_host")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    kept.alias("kept"), "host"))
