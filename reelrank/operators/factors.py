"""Scoring with factor tables: predictions, errors, fold-in and recommendations.

Factor tables are ``(id, features array<float>)``.  Products are computed in
double.  Recommendations use the blocked top-k kernel, so all users are scored
in one pass with the rated items masked before the per-block cut.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import rescale
from reelrank.operators.blocked import blocked_top_k
from reelrank.session import ship_package


def dot(u: str | Column, v: str | Column, rank: int | None = None) -> Column:
    """Dot product of two numeric arrays in double precision.

    With a known ``rank`` (both arrays that long) it is written out as a plain
    sum of products, which whole-stage code generation compiles; otherwise it
    is an array fold.
    """
    u = F.col(u) if isinstance(u, str) else u
    v = F.col(v) if isinstance(v, str) else v
    if rank:
        terms = [u[i].cast("double") * v[i].cast("double") for i in range(rank)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total
    return F.aggregate(F.zip_with(u, v, lambda a, b: a.cast("double") * b.cast("double")),
                       F.lit(0.0), lambda acc, x: acc + x)


def common_rank(*factor_tables: DataFrame) -> int | None:
    """The factor count shared by every row of the tables, or None when lengths differ."""
    sizes = set()
    for t in factor_tables:
        lo, hi = t.agg(F.min(F.size("features")), F.max(F.size("features"))).first()
        if lo is not None:
            sizes.update({lo, hi})
    return sizes.pop() if len(sizes) == 1 else None


def array_sum(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x.cast("double"))


def factor_rank(factors: DataFrame) -> int:
    """Number of latent factors (the longest feature array)."""
    r = factors.agg(F.max(F.size("features"))).first()[0]
    return int(r or 0)


def predict_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Add ``prediction`` (user . item) to (user_id, item_id, ...) rows; pairs missing a side are dropped."""
    uf = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    itf = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("_if"))
    rank = common_rank(user_factors, item_factors)
    return (pairs.join(uf, "user_id").join(itf, "item_id")
            .select(*pairs.columns, dot("_uf", "_if", rank).alias("prediction")))


def rmse(predictions: DataFrame, by: list[str] | None = None, label: str = "rating",
         prediction: str = "prediction") -> DataFrame:
    """Root mean squared error over rows with both values; 0.0 (with n = 0) when none."""
    ok = predictions.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label) - F.col(prediction)
    grouped = ok.groupBy(*(by or []))
    return grouped.agg(F.count(F.lit(1)).alias("n"),
                       F.coalesce(F.sqrt(F.avg(err * err)), F.lit(0.0)).alias("rmse"))


def route_users(rows: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Per rating user: 'known' when the model has a factor row, else 'new'; non-null rating count."""
    users = rows.groupBy("user_id").agg(F.count("rating").alias("ratings"))
    known = user_factors.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))
    return (users.join(known, "user_id", "left")
            .select("user_id", F.when(F.col("_known"), F.lit("known")).otherwise(F.lit("new")).alias("route"),
                    "ratings"))


# ---- fold-in -----------------------------------------------------------------

def ridge_matrices(upper: pd.Series, n_used: pd.Series, rank: int, reg: float, weighted: bool = False) -> np.ndarray:
    """V'V + lambda I of every row, from the upper triangles of V'V."""
    m, iu, diagonal = len(upper), np.triu_indices(rank), np.arange(rank)
    a = np.zeros((m, rank, rank))
    a[:, iu[0], iu[1]] = np.array(upper.tolist(), dtype=np.float64)
    a = a + np.transpose(a, (0, 2, 1))
    a[:, diagonal, diagonal] /= 2.0
    lam = reg * (n_used.to_numpy(np.float64) if weighted else np.ones(m))
    a[:, diagonal, diagonal] += lam[:, None]
    return a


def _solve_batches(rank: int, reg: float, weighted: bool):
    def solve(batches):
        for pdf in batches:
            if len(pdf) == 0:
                yield pd.DataFrame({"user_id": pd.Series(dtype="int64"), "features": pd.Series(dtype=object),
                                    "n_used": pd.Series(dtype="int64")})
                continue
            a = ridge_matrices(pdf["vv"], pdf["n_used"], rank, reg, weighted)
            x = np.linalg.solve(a, np.array(pdf["rv"].tolist(), dtype=np.float64)[:, :, None])[:, :, 0]
            yield pd.DataFrame({"user_id": pdf["user_id"].to_numpy(np.int64), "features": list(x),
                                "n_used": pdf["n_used"].to_numpy(np.int64)})

    return solve


def ridge_sums(ratings: DataFrame, item_factors: DataFrame, rank: int) -> DataFrame:
    """Per user: n_used, vv (upper triangle of V'V) and rv (V'r) over the rated items with a factor."""
    itf = item_factors.select(F.col("id").alias("item_id"), "features")
    rows = ratings.filter(F.col("rating").isNotNull()).join(itf, "item_id")
    v = [F.col("features")[i].cast("double") for i in range(rank)]
    iu = np.triu_indices(rank)
    vv = [F.sum(v[i] * v[j]).alias(f"vv{n}") for n, (i, j) in enumerate(zip(*iu))]
    rv = [F.sum(F.col("rating") * v[i]).alias(f"rv{i}") for i in range(rank)]
    sums = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_used"), *vv, *rv)
    return sums.select("user_id", "n_used", F.array(*[F.col(f"vv{n}") for n in range(len(iu[0]))]).alias("vv"),
                       F.array(*[F.col(f"rv{i}") for i in range(rank)]).alias("rv"))


def fold_in(ratings: DataFrame, item_factors: DataFrame, reg: float = 0.4, weighted: bool = False,
            rank: int | None = None) -> DataFrame:
    """Factor vectors for users from their ratings, without retraining.

    Solves ``(V'V + lambda I) u = V'r`` per user, with V the factors of the
    user's rated items; ``weighted`` scales lambda by the rating count, the form
    ALS uses in training.  ``ratings`` is (user_id, item_id, rating), one row per
    pair.  V'V and V'r are plain sums, aggregated map-side (a heavy rater causes
    no skew); only the small solve per user runs in Python.
    """
    ship_package(ratings.sparkSession)
    rank = rank or factor_rank(item_factors)
    return ridge_sums(ratings, item_factors, rank).mapInPandas(_solve_batches(rank, reg, weighted),
                                                               "user_id long, features array<double>, n_used long")


def rating_shares(recommended: DataFrame, ratings: DataFrame, item_factors: DataFrame, reg: float = 0.4) -> DataFrame:
    """How much each rating adds to the score of an item recommended with a folded-in vector.

    The score x'u, with u = A^-1 V'r and A = V'V + reg I, is the sum over the user's ratings of r x'A^-1 v.
    A^-1 x is worked out once per recommended item; the rest are dot products.  ``recommended`` is (user_id,
    item_id), ``ratings`` (user_id, item_id, rating) with one row per pair.  Returns user_id, item_id,
    rated_item_id, rating, share.
    """
    ship_package(ratings.sparkSession)
    rank = factor_rank(item_factors)
    itf = item_factors.select(F.col("id").alias("item_id"), F.col("features").cast("array<double>").alias("features"))

    def weigh(batches):
        for pdf in batches:
            if len(pdf):
                a = ridge_matrices(pdf["vv"], pdf["n_used"], rank, reg)
                y = np.linalg.solve(a, np.array(pdf["features"].tolist(), dtype=np.float64)[:, :, None])[:, :, 0]
                yield pd.DataFrame({"user_id": pdf["user_id"], "item_id": pdf["item_id"], "pull": list(y)})

    pulls = (recommended.select("user_id", "item_id").join(itf, "item_id").join(ridge_sums(ratings, item_factors, rank).drop("rv"), "user_id")
             .select("user_id", "item_id", "features", "vv", "n_used").mapInPandas(weigh, "user_id long, item_id long, pull array<double>"))
    rated = ratings.filter("rating is not null").join(itf, "item_id").select("user_id", F.col("item_id").alias("rated_item_id"), "rating", "features")
    return pulls.join(rated, "user_id").select(
        "user_id", "item_id", "rated_item_id", "rating", (F.col("rating") * dot("pull", "features", rank or None)).alias("share"))


# ---- recommendations -----------------------------------------------------------

def recommend(user_vectors: DataFrame, item_vectors: DataFrame, exclude: DataFrame, k: int = 10,
              block_rows: int | None = None, n_users: int | None = None,
              n_items: int | None = None) -> DataFrame:
    """Top ``k`` items per user by dot product, never an excluded (user, item) pair.

    ``user_vectors`` is (user_id, features), ``item_vectors`` (item_id, features),
    ``exclude`` (user_id, item_id).  Returns (user_id, item_id, score, rank).
    """
    q = user_vectors.select(F.col("user_id").alias("id"), F.col("features").cast("array<double>").alias("vals"))
    c = item_vectors.select(F.col("item_id").alias("id"), F.col("features").cast("array<double>").alias("vals"))
    x = exclude.select(F.col("user_id").alias("qid"), F.col("item_id").alias("cid"))
    out = blocked_top_k(q, c, k, exclude=x, block_rows=block_rows, n_queries=n_users, n_candidates=n_items)
    return out.select(F.col("qid").alias("user_id"), F.col("cid").alias("item_id"), "score", "rank")


def candidate_items(rows: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Items rated by anyone (any row) that have a factor: (item_id, features)."""
    universe = rows.select("item_id").distinct()
    return (item_factors.select(F.col("id").alias("item_id"), "features")
            .join(universe, "item_id", "left_semi"))


def unrated_counts(rows: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Per rating user: unrated items of the rated-item universe, and those with a factor.

    Every item a user rated belongs to the universe, so the counts are the
    universe sizes minus the user's own distinct items; no (user, item) pairs
    are built.
    """
    pairs = rows.select("user_id", "item_id").distinct()
    factor_ids = item_factors.select(F.col("id").alias("item_id"), F.lit(1).alias("_f"))
    flags = pairs.select("item_id").distinct().join(factor_ids, "item_id", "left")
    totals = flags.agg(F.count(F.lit(1)).alias("all"), F.count("_f").alias("scored")).first()
    per_user = (pairs.join(flags, "item_id")
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("own"), F.count("_f").alias("own_f")))
    return per_user.select("user_id", (F.lit(totals["all"]) - F.col("own")).alias("candidates"),
                           (F.lit(totals["scored"]) - F.col("own_f")).alias("scorable"))

def preference_weights(ratings: DataFrame, item_factors: DataFrame, lo: float = 0.0, hi: float = 5.0) -> DataFrame:
    """Per rating: the rating scaled to 0..1 times the sum of the item's factor components."""
    itf = item_factors.select(F.col("id").alias("item_id"), array_sum("features").alias("_fsum"))
    return (ratings.filter(F.col("rating").isNotNull()).join(itf, "item_id")
            .select("user_id", "item_id", (rescale("rating", (lo, hi), (0.0, 1.0)) * F.col("_fsum")).alias("weight")))
