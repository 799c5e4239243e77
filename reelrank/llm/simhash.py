"""Near-duplicate texts by SimHash, found with a generalised pigeonhole search.

Every text gets a 64-bit fingerprint: the majority of its shingles' hashes, bit by bit.  To find all pairs
of fingerprints within a few bits, the bits are split into parts, correlated bits together, and every part
gets a threshold of its own such that any close pair must agree within the threshold of at least one part.
Thresholds are chosen by dynamic programming so that the expected number of candidates is least.
Fingerprints that agree on a part meet in a bucket and are verified there.

Copies share a fingerprint and count once.  A bucket returns a spanning forest of its links, never all
pairs, and a large bucket is dealt out in blocks that meet pairwise in tasks of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import component_roots
from reelrank.llm.text import staged, text_or_empty, with_ids
from reelrank.session import ship_package

BITS = 64
BLOCK = 4096  # fingerprints of one bucket that are compared in one task at a time
SLICE = 1 << 16  # shingles whose bits are counted at once


def text_fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of UTF-8 ``text``: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs of non-white-space, A-Z lower-cased; a text with fewer words than a shingle is one shingle,
    and one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    counts, n = np.zeros(BITS, dtype=np.int64), len(words) - k + 1
    spans = list(zip(starts[:n].tolist(), ends[k - 1:].tolist()))
    for at in range(0, n, SLICE):
        digests = b"".join([xxhash.xxh64_digest(joined[s:e], 42) for s, e in spans[at:at + SLICE]])
        counts += np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every whole text; a null text counts as empty."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(bytes(t), shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprint(text_or_empty().cast("binary")).alias("fingerprint"))


# ---- how to split the bits ---------------------------------------------------

def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and in how many of them each pair of bits is set (64 x 64)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch["fingerprint"].to_numpy(dtype=np.int64).astype(">i8")
            for at in range(0, len(values), SLICE):
                bits = np.unpackbits(values[at:at + SLICE].view(np.uint8)).reshape(-1, BITS)[:, ::-1].astype(np.float32)
                total += bits.T @ bits
        yield pd.DataFrame({"at": np.arange(BITS * BITS), "n": total.ravel()})

    sums = prints.select("fingerprint").mapInPandas(count, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).collect()
    both = np.zeros(BITS * BITS)
    for row in sums:
        both[row["at"]] = row["n"]
    return prints.count(), both.reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` of nearly equal width, each bit with those it correlates with most."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for i in range(parts):
        width = (BITS + parts - 1 - i) // parts
        group = [min(left)]
        left.remove(group[0])
        while len(group) < width and left:
            best = max(sorted(left), key=lambda b: related[b, group].mean())
            group.append(best)
            left.remove(best)
        groups.append(group)
    return groups


def allocate_thresholds(n: int, both: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """The least expected cost, and the threshold of each part (-1: not searched) that gives it.

    Any pair within ``distance`` bits agrees within the threshold of some part as long as the thresholds,
    each increased by one, add up to ``distance + 1``.  A part costs its expected candidate pairs, from how
    often each of its bits agrees by chance, plus the buckets that every fingerprint must visit.
    """
    share = np.diag(both) / max(n, 1)
    differs = 2 * share * (1 - share)
    best = {0: (0.0, [])}
    for group in groups:
        chance = np.zeros(distance + 2)  # chance that a pair differs in so many bits of the part
        chance[0] = 1.0
        for b in group:
            chance[1:] = chance[1:] * (1 - differs[b]) + chance[:-1] * differs[b]
            chance[0] *= 1 - differs[b]
        within = np.cumsum(chance)
        costs = [0.0] + [n * math.comb(len(group), t) * 10 + n * n / 2 * within[t] for t in range(distance + 1)]
        nxt: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for step in range(min(distance + 1 - used, len(group)) + 1):
                option = (cost + costs[step], [*chosen, step - 1])
                if used + step not in nxt or option < nxt[used + step]:
                    nxt[used + step] = option
        best = nxt
    return best[distance + 1]


def bucket_masks(groups: list[list[int]], thresholds: list[int]) -> list[int]:
    """Bit masks to look under: two fingerprints equal under any of them are candidates."""
    masks = []
    for group, threshold in zip(groups, thresholds):
        whole = sum(1 << b for b in group)
        masks += [whole - sum(1 << b for b in left_out) for left_out in combinations(group, threshold)] if threshold >= 0 else []
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


# ---- probing and verifying ---------------------------------------------------

def forest(members: np.ndarray, distance: int) -> list[list[int]]:
    """Links (root, member) that connect exactly what links of up to ``distance`` bits connect."""
    links, rest = [], np.unique(members).view(np.uint64)  # bits of signed numbers are not countable
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        front = np.array([root])
        while len(front) and len(rest):
            near = np.zeros(len(rest), dtype=bool)
            for at in range(0, len(front), 256):
                near |= (np.bitwise_count(front[at:at + 256, None] ^ rest[None, :]) <= distance).any(axis=0)
            front, rest = rest[near], rest[~near]
            links += [(root, x) for x in front]
    return np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64).tolist()


def close_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links that join all distinct fingerprints within ``distance`` bits of each other (a forest per bucket).

    The bits are split into as many parts, up to ``distance + 1``, as give the least expected cost.
    """
    n, both = bit_statistics(prints)
    splits = [group_bits(n, both, parts) for parts in range(1, distance + 2)]
    (_, thresholds), groups = min(((allocate_thresholds(n, both, groups, distance), groups) for groups in splits), key=lambda split: split[0][0])
    masks = bucket_masks(groups, thresholds)
    buckets = prints.select("fingerprint", F.explode(F.array(*[F.struct(
        F.lit(i).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("value")) for i, m in enumerate(masks)])).alias("b")
    ).select("b.slot", "b.value", "fingerprint")
    sizes = buckets.groupBy("slot", "value").count().filter("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = (buckets.join(sizes, ["slot", "value"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("slot", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: pd.DataFrame | None = None  # the last cell may go on in the next batch
        cell = ["slot", "value", "i", "j"]
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            keys = rows[cell].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            values, last = rows["fingerprint"].to_numpy(), int(cuts[-1]) if len(cuts) else 0
            links = [x for a, b in zip([0, *cuts[:-1]], cuts) for x in forest(values[a:b], distance)] if len(cuts) else []
            kept = rows.iloc[last:]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
        if kept is not None:
            yield pd.DataFrame(forest(kept["fingerprint"].to_numpy(), distance), columns=["a", "b"], dtype="int64")

    return cells.repartition("slot", "value", "i", "j").sortWithinPartitions("slot", "value", "i", "j").mapInPandas(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint and group of every document.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; a group is everything
    reachable over such links and is named by its smallest ``doc_id``.  Null and empty texts, and texts of
    white space, have fingerprint zero and are linked like any others.  Repeated rows fall into one group;
    rows without ``doc_id`` name a group only if no other row does; other columns are ignored.  Returns doc_id,
    fingerprint (16 hexadecimal digits), component_id.
    """
    found = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = staged(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(close_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # read back, so that the join can split a fingerprint that very many documents share
    names = staged(linked.join(named, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return found.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest ``doc_id``, with all its columns.

    Null texts are near copies of empty ones.  Rows without ``doc_id`` stay only if no row of their group has one.
    """
    groups = near_duplicate_groups(docs, shingle, distance)
    return with_ids(docs, groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct())
