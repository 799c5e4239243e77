"""Top-k and one-row-per-key selection.

Per-key top-k uses ``row_number`` over a window partitioned by the key, which
Spark plans with a ``WindowGroupLimit`` before the shuffle, so only k rows per
key and partition travel.  One-row-per-key picks use a ``min`` of a struct, a
hash aggregate with map-side combining, so a hot key never lands whole on one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import ensure_checkpoint_dir

SCORE_DECIMALS = 6


def score_order(score: str = "score", item: str = "item_id") -> list[Column]:
    """Ranking order of every result list: score rounded to 6 places desc, then id."""
    return [F.round(F.col(score), SCORE_DECIMALS).desc(), F.col(item).asc()]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k, with a rank column; planned as TakeOrderedAndProject."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column], k: int | None,
                  rank_col: str = "rank") -> DataFrame:
    """Rank rows within each key by ``order`` and keep ranks 1..k (all when k is None)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked if k is None else ranked.filter(F.col(rank_col) <= k)


def desc_key(c: str | Column, nulls_lowest: bool = True) -> list[Column]:
    """Sort-key parts that put the greatest numeric value first (nulls last)."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull() if nulls_lowest else c.isNotNull(), -c]


def asc_key(c: str | Column, nulls_last: bool = True) -> list[Column]:
    """Sort-key parts for ascending order, nulls last."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull() if nulls_last else c.isNotNull(), c]


def first_per_key(df: DataFrame, keys: Sequence[str] | str, sort_key: Sequence[Column],
                  payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``sort_key`` is smallest.

    ``sort_key`` is a list of ascending parts (see ``desc_key``/``asc_key``).
    The remaining payload columns break any leftover tie deterministically.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    payload = [c for c in (payload or df.columns) if c not in keys]
    parts = [p.alias(f"_k{i}") for i, p in enumerate(sort_key)]
    packed = F.struct(*parts, *[F.col(c) for c in payload]).alias("_best")
    best = df.select(*keys, packed).groupBy(*keys).agg(F.min("_best").alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def rank_within_groups(df: DataFrame, key: str, order: Sequence[Column], rank_col: str = "rank",
                       partitions: int | None = None, max_group_rows: int = 100_000) -> DataFrame:
    """Full ``row_number`` of every row within its key, safe for keys holding a large share of rows.

    Keys with at most ``max_group_rows`` rows are numbered by a plain window
    (each such group fits one task).  Larger keys (at most rows / max_group_rows
    of them) are range-partitioned on (key, order)
    so each spreads over several partitions; every (partition, key) piece is
    numbered locally, and a small table of piece sizes gives each piece its
    offset within the key.  Range boundaries come from sampling, so the
    numbered pieces are checkpointed (reliably, to the shared checkpoint
    folder) before they are read twice.
    """
    spark = df.sparkSession
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    heavy = sizes.filter(F.col("_n") > max_group_rows).select(key)
    n_heavy = heavy.count()
    plain = Window.partitionBy(key).orderBy(*order)
    if n_heavy == 0:
        return df.withColumn(rank_col, F.row_number().over(plain).cast("int"))
    light = df.join(heavy, key, "left_anti").withColumn(rank_col, F.row_number().over(plain).cast("int"))
    big = df.join(heavy, key, "left_semi")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    spread = big.repartitionByRange(n, F.col(key), *order).withColumn("_piece", F.spark_partition_id())
    local = spread.withColumn("_local", F.row_number().over(Window.partitionBy("_piece", key).orderBy(*order)))
    local = local.checkpoint(eager=True)
    piece_sizes = local.groupBy("_piece", key).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = piece_sizes.select("_piece", key, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = (local.join(offsets, ["_piece", key])
              .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int"))
              .drop("_piece", "_local", "_offset"))
    return light.unionByName(ranked.select(*light.columns))
