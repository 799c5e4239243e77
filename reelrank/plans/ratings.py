"""Rating jobs: import cleaning, live-table repair, splits, statistics and factor scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog as cat
from reelrank.operators import factors as fx
from reelrank.operators import ratings as rt
from reelrank.operators.blocked import blocked_top_k
from reelrank.session import run_folder
from reelrank.sources.store import write_table
from reelrank.sources.tables import read_table

SPLIT_SEED = 0


def imported_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "rating_import")
    return rt.clean_import(raw, read_table(spark, data_dir, "film_catalog").select("id"))


def ratings_import_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean (user, item, rating) table from the ratings export, written as a table."""
    return write_table(imported_ratings(spark, data_dir), f"{run_folder(spark, 'ratings_import_clean')}/ratings")


def ratings_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per column of the ratings export before and after cleaning."""
    raw = read_table(spark, data_dir, "rating_import")
    return (cat.null_profile(raw, "raw", empties=False)
            .unionByName(cat.null_profile(imported_ratings(spark, data_dir), "clean", empties=False)))


def rating_rows_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live ratings table with one row per (user, item)."""
    return rt.dedup_rating_rows(read_table(spark, data_dir, "rating_rows"))


def latest_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most recently inserted live rating rows."""
    return rt.latest_rows(read_table(spark, data_dir, "rating_rows"), 2)


def rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated live ratings with a rating: (user_id, item_id, rating)."""
    return (rating_rows_dedup(spark, data_dir).filter(F.col("rating").isNotNull())
            .select("user_id", "item_id", "rating"))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/validation/test (60/20/20) assignment of the live ratings by a seeded hash."""
    return rt.split_ratings(rated_pairs(spark, data_dir), SPLIT_SEED)


def evaluate_given_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the stored factor tables on each split."""
    preds = fx.predict_pairs(split_ratings(spark, data_dir), read_table(spark, data_dir, "user_factors"),
                             read_table(spark, data_dir, "item_factors"))
    errors = fx.rmse(preds, ["split"])
    splits = spark.createDataFrame([(s,) for s in rt.SPLITS], "split string")
    return (splits.join(errors, "split", "left")
            .select("split", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("rmse", F.lit(0.0)).alias("rmse")))


def predict_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-model prediction for every live (user, item) pair with both factors."""
    pairs = read_table(spark, data_dir, "rating_rows").select("user_id", "item_id").distinct()
    return fx.predict_pairs(pairs, read_table(spark, data_dir, "user_factors"),
                            read_table(spark, data_dir, "item_factors"))


def route_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-or-new routing of every rating user."""
    return fx.route_users(read_table(spark, data_dir, "rating_rows"), read_table(spark, data_dir, "user_factors"))


def unrated_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rated-by-anyone items each user has not rated, overall and with a factor."""
    return fx.unrated_counts(read_table(spark, data_dir, "rating_rows"), read_table(spark, data_dir, "item_factors"))


def preference_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled rating times the item's factor sum, per deduplicated rating."""
    return fx.preference_weights(rated_pairs(spark, data_dir), read_table(spark, data_dir, "item_factors"))


def preference_baseline_recommend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Non-personal baseline: unrated items by factor sum times the user's total weight."""
    rows = read_table(spark, data_dir, "rating_rows")
    itf = read_table(spark, data_dir, "item_factors")
    totals = (fx.preference_weights(rated_pairs(spark, data_dir), itf)
              .groupBy("user_id").agg(F.sum("weight").alias("total")))
    queries = totals.select(F.col("user_id").alias("id"), F.array("total").alias("vals"))
    cands = fx.candidate_items(rows, itf).select(F.col("item_id").alias("id"),
                                                 F.array(fx.array_sum("features")).alias("vals"))
    exclude = rows.select(F.col("user_id").alias("qid"), F.col("item_id").alias("cid"))
    out = blocked_top_k(queries, cands, k, exclude=exclude)
    return out.select(F.col("qid").alias("user_id"), F.col("cid").alias("item_id"), "score", "rank")


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item count, mean, raters and half-star histogram of the live ratings."""
    return rt.item_rating_stats(read_table(spark, data_dir, "rating_rows"))


def category_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'popular' and 'top_rated' home-page lists."""
    return rt.category_lists(read_table(spark, data_dir, "rating_rows"))


# ---- reference SQL (DuckDB dialect) used by the tests to check the jobs ------

_CATALOG_IDS = "SELECT DISTINCT id FROM film_catalog"

CLEAN_IMPORTED_RATINGS_SQL = f"""
WITH r AS (
  SELECT user_id, tmdb_id AS item_id, rating, epoch_s FROM rating_import
  WHERE user_id IS NOT NULL AND tmdb_id IS NOT NULL AND rating IS NOT NULL
    AND tmdb_id IN ({_CATALOG_IDS})),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id
           ORDER BY epoch_s DESC NULLS LAST, rating DESC) AS rn FROM r)
SELECT user_id, item_id, rating FROM ranked WHERE rn = 1
"""

RATINGS_NULL_PROFILE_SQL = f"""
WITH c AS ({CLEAN_IMPORTED_RATINGS_SQL}),
raw AS (SELECT count(*) AS rows, count(*) - count(user_id) AS user_id, count(*) - count(movie_id) AS movie_id,
               count(*) - count(tmdb_id) AS tmdb_id, count(*) - count(rating) AS rating,
               count(*) - count(epoch_s) AS epoch_s FROM rating_import),
cl AS (SELECT count(*) AS rows, count(*) - count(user_id) AS user_id, count(*) - count(item_id) AS item_id,
              count(*) - count(rating) AS rating FROM c)
SELECT 'raw' AS stage, 'user_id' AS column_name, user_id AS nulls, rows FROM raw
UNION ALL SELECT 'raw', 'movie_id', movie_id, rows FROM raw
UNION ALL SELECT 'raw', 'tmdb_id', tmdb_id, rows FROM raw
UNION ALL SELECT 'raw', 'rating', rating, rows FROM raw
UNION ALL SELECT 'raw', 'epoch_s', epoch_s, rows FROM raw
UNION ALL SELECT 'clean', 'user_id', user_id, rows FROM cl
UNION ALL SELECT 'clean', 'item_id', item_id, rows FROM cl
UNION ALL SELECT 'clean', 'rating', rating, rows FROM cl
"""

DEDUP_RATING_ROWS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY row_id DESC) AS rn_last,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY row_id) AS rn_first,
         count(*) OVER (PARTITION BY user_id, item_id) AS dup_rows
  FROM rating_rows)
SELECT l.user_id, l.item_id, f.row_id, l.rating, f.created_at, l.updated_at, l.dup_rows
FROM r l JOIN r f ON l.user_id = f.user_id AND l.item_id = f.item_id AND f.rn_first = 1
WHERE l.rn_last = 1
"""

LATEST_RATING_ROWS_SQL = "SELECT * FROM rating_rows ORDER BY row_id DESC LIMIT 2"

SPLIT_RATINGS_SQL = f"""
WITH d AS ({DEDUP_RATING_ROWS_SQL}),
h AS (SELECT user_id, item_id, rating,
             ('0x' || substr(md5(concat_ws('|', '0', CAST(user_id AS VARCHAR), CAST(item_id AS VARCHAR))), 1, 13))::BIGINT
             / 4503599627370496.0 AS u
      FROM d WHERE rating IS NOT NULL)
SELECT user_id, item_id, rating,
       CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validation' ELSE 'test' END AS split
FROM h
"""

EVALUATE_GIVEN_FACTORS_SQL = f"""
WITH s AS ({SPLIT_RATINGS_SQL}),
p AS (SELECT s.split, s.rating, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS prediction
      FROM s JOIN user_factors u ON u.id = s.user_id JOIN item_factors i ON i.id = s.item_id),
e AS (SELECT split, count(*) AS n, sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse FROM p GROUP BY split)
SELECT k.split, coalesce(e.n, 0) AS n, coalesce(e.rmse, 0.0) AS rmse
FROM (VALUES ('train'), ('validation'), ('test')) AS k(split) LEFT JOIN e USING (split)
"""

PREDICT_RATING_PAIRS_SQL = """
SELECT p.user_id, p.item_id,
       list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS prediction
FROM (SELECT DISTINCT user_id, item_id FROM rating_rows) p
JOIN user_factors u ON u.id = p.user_id JOIN item_factors i ON i.id = p.item_id
"""

ROUTE_USERS_SQL = """
SELECT r.user_id, CASE WHEN max(u.id) IS NOT NULL THEN 'known' ELSE 'new' END AS route, count(r.rating) AS ratings
FROM rating_rows r LEFT JOIN user_factors u ON u.id = r.user_id GROUP BY r.user_id
"""

UNRATED_CANDIDATE_COUNTS_SQL = """
WITH universe AS (SELECT DISTINCT item_id FROM rating_rows),
pairs AS (SELECT DISTINCT user_id, item_id FROM rating_rows),
users AS (SELECT DISTINCT user_id FROM rating_rows),
cand AS (SELECT u.user_id, i.item_id FROM users u, universe i
         WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = u.user_id AND p.item_id = i.item_id))
SELECT u.user_id, count(c.item_id) AS candidates,
       count(CASE WHEN c.item_id IN (SELECT id FROM item_factors) THEN 1 END) AS scorable
FROM users u LEFT JOIN cand c USING (user_id) GROUP BY u.user_id
"""

PREFERENCE_WEIGHTS_SQL = f"""
WITH d AS ({DEDUP_RATING_ROWS_SQL})
SELECT d.user_id, d.item_id, (d.rating - 0) / (5 - 0) * list_sum(CAST(i.features AS DOUBLE[])) AS weight
FROM d JOIN item_factors i ON i.id = d.item_id WHERE d.rating IS NOT NULL
"""

PREFERENCE_BASELINE_SQL = f"""
WITH w AS ({PREFERENCE_WEIGHTS_SQL}),
t AS (SELECT user_id, sum(weight) AS total FROM w GROUP BY user_id),
items AS (SELECT i.id AS item_id, list_sum(CAST(i.features AS DOUBLE[])) AS fsum FROM item_factors i
          WHERE i.id IN (SELECT item_id FROM rating_rows)),
c AS (SELECT t.user_id, items.item_id, items.fsum * t.total AS score FROM t, items
      WHERE NOT EXISTS (SELECT 1 FROM rating_rows r WHERE r.user_id = t.user_id AND r.item_id = items.item_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id) AS rank FROM c)
SELECT user_id, item_id, score, rank FROM ranked WHERE rank <= 10
"""

ITEM_RATING_STATS_SQL = """
SELECT item_id, count(*) AS n, avg(rating) AS mean, count(DISTINCT user_id) AS raters,
       [count(CASE WHEN rating = 0 THEN 1 END), count(CASE WHEN rating = 0.5 THEN 1 END),
        count(CASE WHEN rating = 1 THEN 1 END), count(CASE WHEN rating = 1.5 THEN 1 END),
        count(CASE WHEN rating = 2 THEN 1 END), count(CASE WHEN rating = 2.5 THEN 1 END),
        count(CASE WHEN rating = 3 THEN 1 END), count(CASE WHEN rating = 3.5 THEN 1 END),
        count(CASE WHEN rating = 4 THEN 1 END), count(CASE WHEN rating = 4.5 THEN 1 END),
        count(CASE WHEN rating = 5 THEN 1 END)] AS histogram
FROM rating_rows WHERE rating IS NOT NULL GROUP BY item_id
"""

CATEGORY_LISTS_SQL = """
WITH s AS (SELECT item_id, count(*) AS n, avg(rating) AS mean FROM rating_rows WHERE rating IS NOT NULL GROUP BY item_id),
p AS (SELECT 'popular' AS category, item_id, row_number() OVER (ORDER BY n DESC, item_id) AS rank, n, mean FROM s),
t AS (SELECT 'top_rated' AS category, item_id, row_number() OVER (ORDER BY mean DESC, n DESC, item_id) AS rank, n, mean
      FROM s WHERE n >= 50)
SELECT * FROM p WHERE rank <= 20 UNION ALL SELECT * FROM t WHERE rank <= 20
"""
