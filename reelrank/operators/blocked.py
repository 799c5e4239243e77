"""Blocked top-k scoring: every query against every candidate, without pair rows.

Queries and candidates are hashed into blocks.  Each query row is sent to every
candidate block of its query block and each candidate row to every query block,
so each (query block, candidate block) group holds about ``block_rows`` queries
and ``candidate_block_rows`` candidates.  Inside the group, candidates with close
vectors form tiles, and a query is scored only against tiles that can hold one of
its best ``k``; excluded pairs are masked, and only the best ``k`` leave the task.
A per-query ``row_number`` then merges the block winners.  Memory per task is
bounded by the block size, groups are balanced by hashing, and a heavy user's
exclusions are spread over the candidate blocks.

Exclusions (pairs that must not be returned, e.g. items a user already rated)
are routed to the single group that scores the pair, so masking happens before
the per-block cut and heavy raters are never short-changed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.ranking import SCORE_DECIMALS, top_k_per_key
from reelrank.session import ship_package

DEFAULT_BLOCK_ROWS = 16384
# Dense vectors are short, so larger blocks fit a task; each row is then copied to fewer groups.
DENSE_BLOCK_ROWS = 262144
MIN_BLOCK_ROWS = 256
TILE_ROWS = 128
# Empty rather than null: handing a row to Python takes time in proportion to the null arrays just before it.
NO_KEYS, NO_VALUES = "cast(array() AS array<string>)", "cast(array() AS array<double>)"

_GROUP_SCHEMA = T.StructType([
    T.StructField("ga", T.IntegerType()), T.StructField("gb", T.IntegerType()),
    T.StructField("side", T.IntegerType()), T.StructField("id", T.LongType()),
    T.StructField("other", T.LongType()), T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("vals", T.ArrayType(T.DoubleType())),
])
_OUT_SCHEMA = "qid long, cid long, score double, rounded double"
_WINNERS = pa.schema({"qid": pa.int64(), "cid": pa.int64(), "score": pa.float64(), "rounded": pa.float64()})
_SCALE = 10.0 ** SCORE_DECIMALS


def round_half_up(scores: np.ndarray) -> np.ndarray:
    """Scores as they are ranked: 6 places, halves away from zero (with room for the last bits of a product)."""
    return np.copysign(np.floor(np.abs(scores) * _SCALE + 0.5 + 1e-8), scores) / _SCALE + 0.0


def best_columns(rounded: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of each row's ``k`` highest values, ties to the first columns; -inf is never taken."""
    k = min(k, rounded.shape[1])
    kth = -np.partition(-rounded, k - 1, axis=1)[:, k - 1:k]
    better, tied = rounded > kth, np.isfinite(rounded) & (rounded == kth)
    return np.nonzero(better | (tied & (np.cumsum(tied, axis=1) <= k - better.sum(axis=1, keepdims=True))))


def _tiles(vectors: np.ndarray, rows: int) -> list[np.ndarray]:
    """Row numbers of ``vectors`` in tiles of at most ``rows`` close rows, split in halves along the widest axis."""
    waiting, tiles = [np.arange(len(vectors))], []
    while waiting:
        part = waiting.pop()
        if len(part) <= rows:
            tiles.append(np.sort(part))
            continue
        axis, half = np.argmax(np.ptp(vectors[part], axis=0)), len(part) // 2
        part = part[np.argpartition(vectors[part, axis], half)]
        waiting += [part[:half], part[half:]]
    return tiles


def best_by_tiles(q: np.ndarray, c: np.ndarray, excluded: np.ndarray, k: int, tile_rows: int | None = None,
                  chunk_rows: int = 4096) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Row, column and rounded score of each query's ``k`` best candidates, ties to the first columns.

    The box around a tile bounds the scores of its candidates.  Each query starts with its most promising tile;
    a tile whose bound lies below the ``k``-th best score so far is left out.  Queries of close directions need the same
    tiles, so they are scored together, at most ``chunk_rows`` at a time.  Every query is held against every tile's
    bound, so tiles grow with the square root of the candidates unless ``tile_rows`` is given.  ``excluded`` are
    (row, column) pairs.  Returns None when scores are not finite or too large to be ranked as whole numbers.
    """
    n = len(c)
    largest = np.linalg.norm(q, axis=1).max() * np.linalg.norm(c, axis=1).max()
    if not largest * _SCALE * n < 2.0**61:
        return None
    none, slack = -(1 << 62), 1.5 / _SCALE + 1e-9 * largest
    tiles = _tiles(c, tile_rows or max(TILE_ROWS, math.isqrt(n)))
    low, high = np.stack([c[t].min(axis=0) for t in tiles]), np.stack([c[t].max(axis=0) for t in tiles])
    tile, place = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    for i, t in enumerate(tiles):
        tile[t], place[t] = i, np.arange(len(t))
    groups = _tiles(q / np.maximum(np.linalg.norm(q, axis=1, keepdims=True), np.finfo(float).tiny), chunk_rows)
    group, at_row = np.empty(len(q), dtype=np.int64), np.empty(len(q), dtype=np.int64)
    for i, g in enumerate(groups):
        group[g], at_row[g] = i, np.arange(len(g))
    excluded = excluded[np.lexsort((tile[excluded[:, 1]], group[excluded[:, 0]]))]
    ends = np.searchsorted(group[excluded[:, 0]], np.arange(len(groups) + 1))
    found = []
    for number, members in enumerate(groups):
        part = q[members]
        bounds = high @ np.maximum(part, 0).T + low @ np.minimum(part, 0).T
        # a score and its column as one whole number: higher scores first, then lower columns
        best, least = np.full((len(part), k), none), np.full(len(part), -np.inf)
        x = excluded[ends[number]:ends[number + 1]]
        x_row, x_place, x_from = at_row[x[:, 0]], place[x[:, 1]], np.searchsorted(tile[x[:, 1]], np.arange(len(tiles) + 1))

        def visit(i: int, rows: np.ndarray) -> None:
            scores = part[rows] @ c[tiles[i]].T
            hidden = slice(x_from[i], x_from[i + 1])
            at = np.searchsorted(rows, x_row[hidden])
            known = at < len(rows)
            known[known] = rows[at[known]] == x_row[hidden][known]
            scores[at[known], x_place[hidden][known]] = -np.inf
            better = scores.max(axis=1) >= least[rows]
            rows, scores = rows[better], scores[better]
            valid = np.isfinite(scores)
            whole = np.rint(round_half_up(np.where(valid, scores, 0.0)) * _SCALE).astype(np.int64)
            ranked = np.concatenate([best[rows], np.where(valid, whole * n + (n - 1 - tiles[i]), none)], axis=1)
            best[rows] = np.partition(ranked, -k, axis=1)[:, -k:]
            kth = best[rows, 0]
            least[rows] = np.where(kth == none, -np.inf, kth // n / _SCALE - slack)

        first = bounds.argmax(axis=0)
        for i in np.unique(first):
            visit(i, np.flatnonzero(first == i))
        for i in np.argsort(-bounds.mean(axis=1)):
            rows = np.flatnonzero((bounds[i] >= least) & (first != i))
            if len(rows):
                visit(i, rows)
        row, at = np.nonzero(best != none)
        found.append((members[row], n - 1 - best[row, at] % n, best[row, at] // n / _SCALE))
    return tuple(np.concatenate(columns) for columns in zip(*found))


def _dense(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths != lengths[0]).any():
        raise ValueError("vectors differ in length")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), int(lengths[0]))


def _sparse_pair(q_keys: pa.ListArray, q_vals: pa.ListArray, c_keys: pa.ListArray, c_vals: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    keys, vals = pa.concat_arrays([q_keys, c_keys]), pa.concat_arrays([q_vals, c_vals])
    coded = keys.flatten().dictionary_encode()
    vocab, order = np.unique(np.array(coded.dictionary.to_pylist(), dtype=str), return_inverse=True)
    row = np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy())
    m = np.zeros((len(keys), len(vocab)), dtype=np.float64)
    np.add.at(m, (row, order[coded.indices.to_numpy()]), vals.flatten().to_numpy(zero_copy_only=False))
    return m[: len(q_keys)], m[len(q_keys):]


def _make_kernel(k: int, exclude_self: bool, sparse: bool, chunk_rows: int = 256):
    def side(rows: pa.Table, number: int) -> pa.Table:
        # in order of their ids, so that products round alike however the rows arrived
        part = rows.filter(pa.array(rows["side"].to_numpy() == number))
        return part.take(np.argsort(part["id"].to_numpy(), kind="stable")).combine_chunks()

    def one(rows: pa.Table, column: str) -> pa.Array:
        return pa.concat_arrays(rows[column].chunks)

    def kernel(rows: pa.Table) -> pa.Table:
        q, c, x = (side(rows, number) for number in range(3))
        if len(q) == 0 or len(c) == 0:
            return _WINNERS.empty_table()
        qids, cids = q["id"].to_numpy(), c["id"].to_numpy()
        if sparse:
            qm, cm = _sparse_pair(one(q, "keys"), one(q, "vals"), one(c, "keys"), one(c, "vals"))
        else:
            qm, cm = _dense(one(q, "vals")), _dense(one(c, "vals"))
        excluded = np.zeros((0, 2), dtype=np.int64)
        if len(x):
            qpos = pd.Series(np.arange(len(qids)), index=qids)
            cpos = pd.Series(np.arange(len(cids)), index=cids)
            qi = qpos.reindex(x["id"].to_numpy()).to_numpy()
            ci = cpos.reindex(x["other"].to_numpy()).to_numpy()
            ok = ~(np.isnan(qi) | np.isnan(ci))
            excluded = np.stack([qi[ok], ci[ok]], axis=1).astype(np.int64)
            excluded = excluded[np.argsort(excluded[:, 0], kind="stable")]
        if exclude_self:
            at = np.minimum(np.searchsorted(cids, qids), len(cids) - 1)
            own = np.flatnonzero(cids[at] == qids)
            excluded = np.concatenate([excluded, np.stack([own, at[own]], axis=1)])
            excluded = excluded[np.argsort(excluded[:, 0], kind="stable")]
        if found := best_by_tiles(qm, cm, excluded, k):
            r, cc, rounded = found
            return pa.table([qids[r], cids[cc], (qm[r] * cm[cc]).sum(axis=1), rounded], schema=_WINNERS)
        parts = []
        # score the queries in chunks so memory stays at chunk_rows x candidates
        for start in range(0, len(qids), chunk_rows):
            stop = min(start + chunk_rows, len(qids))
            scores = qm[start:stop] @ cm.T
            valid = np.isfinite(scores)
            if len(excluded):
                lo, hi = np.searchsorted(excluded[:, 0], [start, stop])
                valid[excluded[lo:hi, 0] - start, excluded[lo:hi, 1]] = False
            rounded = np.where(valid, round_half_up(np.where(valid, scores, 0.0)), -np.inf)
            r, cc = best_columns(rounded, k)
            # summed pair by pair: the last bits of a matrix product depend on the shape of the whole block
            exact = (qm[start + r] * cm[cc]).sum(axis=1)
            parts.append(pa.table([qids[start + r], cids[cc], exact, rounded[r, cc]], schema=_WINNERS))
        return pa.concat_tables(parts)

    return kernel


def block_counts(nq: int, nc: int, max_q: int, max_c: int, target_groups: int, query_weight: int = 1) -> tuple[int, int]:
    """Query and candidate block counts.

    Every query row is copied once per candidate block and every candidate row
    once per query block, so blocks are as large as allowed (the kernel scores
    queries in chunks, so memory does not grow with the query block).  Blocks
    are halved, the larger side first, only until there are about
    ``target_groups`` groups to keep every core busy.  Each copy of a query also
    brings its own winners to merge; with ``query_weight`` the query blocks become
    about that many times smaller than the candidate blocks, so there are fewer.
    """
    bq_rows, bc_rows, least_c = max_q, max_c, MIN_BLOCK_ROWS * query_weight
    while True:
        bq, bc = max(1, math.ceil(nq / bq_rows)), max(1, math.ceil(nc / bc_rows))
        if bq * bc >= target_groups or (bq_rows <= MIN_BLOCK_ROWS and bc_rows <= least_c):
            return bq, bc
        if bq_rows * query_weight >= bc_rows and bq_rows > MIN_BLOCK_ROWS and bq < nq:
            bq_rows //= 2
        elif bc_rows > least_c and bc < nc:
            bc_rows //= 2
        elif bq_rows > MIN_BLOCK_ROWS and bq < nq:
            bq_rows //= 2
        else:
            return bq, bc


def block_of(col: str, n_blocks: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n_blocks)).cast("int")


def blocked_top_k(queries: DataFrame, candidates: DataFrame, k: int, exclude: DataFrame | None = None,
                  exclude_self: bool = False, sparse: bool = False, block_rows: int | None = None,
                  n_queries: int | None = None, n_candidates: int | None = None,
                  candidate_block_rows: int | None = None, chunk_rows: int = 256, query_weight: int = 1) -> DataFrame:
    """Top ``k`` candidates per query by dot product.

    ``queries`` and ``candidates`` have ``id`` and ``vals`` (array<double>), plus
    ``keys`` (array<string>, parallel to vals) when ``sparse``.  ``exclude`` has
    ``(qid, cid)`` pairs never to return.  Returns ``(qid, cid, score)`` with the
    ``rank`` column: score rounded to 6 places descending, then ``cid``.
    ``n_queries``/``n_candidates`` only size the blocks; upper bounds will do,
    and passing them saves counting the inputs.  ``query_weight``: see ``block_counts``.
    """
    nq = n_queries if n_queries is not None else queries.count()
    nc = n_candidates if n_candidates is not None else candidates.count()
    spark = queries.sparkSession
    ship_package(spark)
    if nq == 0 or nc == 0:
        return spark.createDataFrame([], _OUT_SCHEMA).drop("rounded").withColumn("rank", F.lit(0).cast("int"))
    target = int(spark.conf.get("spark.sql.shuffle.partitions"))
    largest = DEFAULT_BLOCK_ROWS if sparse or exclude_self else DENSE_BLOCK_ROWS
    bq, bc = block_counts(nq, nc, block_rows or largest, candidate_block_rows or largest, target, query_weight)
    keys = F.col("keys").cast("array<string>") if sparse else F.expr(NO_KEYS)
    vals = F.col("vals").cast("array<double>")
    q_rows = queries.select(block_of("id", bq).alias("ga"), F.explode(F.sequence(F.lit(0), F.lit(bc - 1))).alias("gb"),
                            F.lit(0).alias("side"), F.col("id").cast("long").alias("id"),
                            F.lit(None).cast("long").alias("other"), keys.alias("keys"), vals.alias("vals"))
    c_rows = candidates.select(F.explode(F.sequence(F.lit(0), F.lit(bq - 1))).alias("ga"), block_of("id", bc).alias("gb"),
                               F.lit(1).alias("side"), F.col("id").cast("long").alias("id"),
                               F.lit(None).cast("long").alias("other"), keys.alias("keys"), vals.alias("vals"))
    rows = q_rows.unionByName(c_rows)
    if exclude is not None:
        x_rows = exclude.select(block_of("qid", bq).alias("ga"), block_of("cid", bc).alias("gb"),
                                F.lit(2).alias("side"), F.col("qid").cast("long").alias("id"),
                                F.col("cid").cast("long").alias("other"),
                                F.expr(NO_KEYS).alias("keys"),
                                F.expr(NO_VALUES).alias("vals"))
        rows = rows.unionByName(x_rows)
    kernel = _make_kernel(k, exclude_self, sparse, chunk_rows)
    winners = rows.groupBy("ga", "gb").applyInArrow(kernel, _OUT_SCHEMA)
    return top_k_per_key(winners, "qid", [F.col("rounded").desc(), F.col("cid").asc()], k).drop("rounded")


def grouped_top_k(queries: DataFrame, candidates: DataFrame, group: str, k: int, exclude_self: bool = False,
                  sparse: bool = False, block_rows: int = 2048) -> DataFrame:
    """Top ``k`` candidates per query and group, scoring only pairs that share ``group``.

    Each group is blocked on its own (a large group gets more blocks), so no
    task holds more than ``block_rows`` rows per side whatever the group sizes.
    Returns (qid, cid, score, rounded) with each query's ``k`` winners per block;
    callers merge groups and apply the final cut by ``rounded``, then ``cid``.
    """
    ship_package(queries.sparkSession)
    sizes = (queries.groupBy(group).agg(F.count(F.lit(1)).alias("nq"))
             .join(candidates.groupBy(group).agg(F.count(F.lit(1)).alias("nc")), group))
    sizes = sizes.select(group, F.ceil(F.col("nq") / block_rows).cast("int").alias("bq"),
                         F.ceil(F.col("nc") / block_rows).cast("int").alias("bc"))
    # one row per group: bounded by the number of groups the caller defines (tables * 2^bits for SimHash)
    sizes = F.broadcast(sizes)
    keys = F.col("keys").cast("array<string>") if sparse else F.expr(NO_KEYS)
    vals = F.col("vals").cast("array<double>")

    def block(n: str):
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    q_rows = queries.join(sizes, group).select(
        group, block("bq").alias("ga"), F.explode(F.sequence(F.lit(0), F.col("bc") - 1)).alias("gb"),
        F.lit(0).alias("side"), F.col("id").cast("long").alias("id"), F.lit(None).cast("long").alias("other"),
        keys.alias("keys"), vals.alias("vals"))
    c_rows = candidates.join(sizes, group).select(
        group, F.explode(F.sequence(F.lit(0), F.col("bq") - 1)).alias("ga"), block("bc").alias("gb"),
        F.lit(1).alias("side"), F.col("id").cast("long").alias("id"), F.lit(None).cast("long").alias("other"),
        keys.alias("keys"), vals.alias("vals"))
    kernel = _make_kernel(k, exclude_self, sparse)
    return q_rows.unionByName(c_rows).groupBy(group, "ga", "gb").applyInArrow(kernel, _OUT_SCHEMA)
