"""Rating tables: import cleaning, repair of repeated pairs, splits and statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import unit_hash
from reelrank.operators.ranking import desc_key, first_per_key, top_k

HALF_STARS = tuple(i / 2 for i in range(11))  # 0, 0.5, ..., 5
SPLITS = ("train", "validation", "test")


def clean_import(raw: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Imported ratings as one (user_id, item_id, rating) row per pair, catalog items only.

    Rows with a null user, item or rating go; epoch_s only orders repeats: the
    latest rating of a pair wins (null times lowest), then the greatest rating.
    ``catalog_ids`` has one column ``id``.
    """
    rows = (raw.select("user_id", F.col("tmdb_id").alias("item_id"), "rating", "epoch_s")
            .dropna(subset=["user_id", "item_id", "rating"]))
    known = rows.join(catalog_ids.select(F.col("id").alias("item_id")).distinct(), "item_id", "left_semi")
    best = first_per_key(known, ["user_id", "item_id"], desc_key("epoch_s") + desc_key("rating"),
                         ["rating", "epoch_s"])
    return best.select("user_id", "item_id", "rating")


def dedup_rating_rows(rows: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): rating and updated_at of the newest row,
    row_id and created_at of the oldest row, and ``dup_rows`` the pair's row count."""
    agg = rows.groupBy("user_id", "item_id").agg(
        F.max_by(F.struct("rating", "updated_at"), "row_id").alias("last"),
        F.min_by(F.struct("row_id", "created_at"), "row_id").alias("first"),
        F.count(F.lit(1)).alias("dup_rows"),
    )
    return agg.select("user_id", "item_id", "first.row_id", "last.rating", "first.created_at", "last.updated_at",
                      "dup_rows")


def row_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per group (one total row when ``by`` is empty), e.g. the size of each split."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def latest_rows(rows: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` rows with the greatest row_id (a top-n, not a full sort)."""
    return rows.orderBy(F.col("row_id").desc()).limit(n)


def split_ratings(ratings: DataFrame, seed: int = 0, weights: Sequence[float] = (0.6, 0.2, 0.2),
                  names: Sequence[str] = SPLITS) -> DataFrame:
    """Assign each (user, item) row to a split by a hash of (seed, user, item).

    The assignment depends only on those values, so reruns and repartitioning
    give the same rows, unlike ``randomSplit``.
    """
    total = float(sum(weights))
    u = unit_hash(seed, "user_id", "item_id")
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for name, bound in reversed(list(zip(names[:-1], bounds))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return ratings.withColumn("split", expr)


def item_rating_stats(rows: DataFrame) -> DataFrame:
    """Per item: count, mean, distinct raters and the 11-slot half-star histogram.

    Aggregates first per (item, user), so distinct raters need no distinct
    aggregate and a hot item is combined map-side.
    """
    rated = rows.filter(F.col("rating").isNotNull())
    slots = [F.count_if(F.col("rating") == F.lit(v)).alias(f"h{i}") for i, v in enumerate(HALF_STARS)]
    per_pair = rated.groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), *slots)
    per_item = per_pair.groupBy("item_id").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.count(F.lit(1)).alias("raters"),
        *[F.sum(f"h{i}").alias(f"h{i}") for i in range(len(HALF_STARS))])
    return per_item.select("item_id", "n", (F.col("s") / F.col("n")).alias("mean"), "raters",
                           F.array(*[F.col(f"h{i}") for i in range(len(HALF_STARS))]).alias("histogram"))


def category_lists(rows: DataFrame, k: int = 20, min_count: int = 50) -> DataFrame:
    """The 'popular' (most ratings) and 'top_rated' (best mean, enough ratings) lists."""
    stats = (rows.filter(F.col("rating").isNotNull()).groupBy("item_id")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean")))
    popular = top_k(stats, [F.col("n").desc(), F.col("item_id").asc()], k)
    best = top_k(stats.filter(F.col("n") >= min_count),
                 [F.col("mean").desc(), F.col("n").desc(), F.col("item_id").asc()], k)
    return (popular.select(F.lit("popular").alias("category"), "item_id", "rank", "n", "mean")
            .unionByName(best.select(F.lit("top_rated").alias("category"), "item_id", "rank", "n", "mean")))
