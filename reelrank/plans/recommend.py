"""Recommendation jobs on the stored factor tables: known users, fold-in and new users."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import factors as fx
from reelrank.operators import ratings as rt
from reelrank.operators.features import packed_unit_vectors
from reelrank.operators.ranking import score_order, top_k, top_k_per_key
from reelrank.operators.serving import export_scores
from reelrank.operators.varied import varied_top_k
from reelrank.plans.content import item_features
from reelrank.session import ensure_checkpoint_dir, run_folder, workspace
from reelrank.sources.store import fingerprint, latest_commit, publish_version, read_version, write_table
from reelrank.sources.tables import read_table, table_path

TOP_N = 10
FOLD_IN_REG = 0.4
RATINGS_AND_FACTORS = ("rating_rows", "user_factors", "item_factors")
# Bumped whenever recommendation rules change, so tables published by older rules are not reused.
RECS_FORMAT = 3


def known_vectors(rows: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Stored factors of the rating users the model knows: (user_id, features)."""
    users = rows.select("user_id").distinct()
    return (user_factors.select(F.col("id").alias("user_id"), F.col("features").cast("array<double>").alias("features"))
            .join(users, "user_id", "left_semi"))


def new_user_ratings(rows: DataFrame, user_factors: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """(user_id, item_id, rating) of rating users the model does not know, one row per pair."""
    new_users = rows.select("user_id").distinct().join(
        user_factors.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    if users is not None:
        new_users = new_users.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return (rt.dedup_rating_rows(rows).filter(F.col("rating").isNotNull())
            .select("user_id", "item_id", "rating").join(new_users, "user_id", "left_semi"))


def folded_vectors(rows: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                   reg: float = FOLD_IN_REG, weighted: bool = False, users: DataFrame | None = None) -> DataFrame:
    """Folded-in factors of rating users the model does not know: (user_id, features, n_used).

    ``users`` (user_id) restricts the fold-in to those users.
    """
    return fx.fold_in(new_user_ratings(rows, user_factors, users), item_factors, reg=reg, weighted=weighted)


def recommend_for(rows: DataFrame, vectors: DataFrame, item_factors: DataFrame, k: int = TOP_N,
                  n_users: int | None = None, users: DataFrame | None = None) -> DataFrame:
    """Top ``k`` unrated, rated-by-anyone items with a factor for each (user_id, features) row.

    Block counts are sized from cheap upper bounds (distinct rating users, item
    factor rows) so the vectors, which may come from a fold-in, are computed once.
    ``users`` (when the vectors cover only some users) limits the exclusions
    shipped to the scoring tasks to those users' ratings.
    """
    exclude = rows.select("user_id", "item_id")
    if users is not None:
        exclude = exclude.join(users, "user_id", "left_semi")
    if n_users is None:
        n_users = rows.select("user_id").distinct().count()
    return fx.recommend(vectors, fx.candidate_items(rows, item_factors), exclude, k,
                        n_users=n_users, n_items=item_factors.count())


def recommend_rows(rows: DataFrame, user_factors: DataFrame, item_factors: DataFrame, k: int = TOP_N,
                   users: DataFrame | None = None) -> DataFrame:
    """Recommendations for every rating user: stored factors when known, else folded in.

    One scoring pass over the union of both vector sets; ``source`` says which
    (a user is 'known' exactly when the stored model has a row for it).
    ``users`` (user_id) restricts the work to those users.
    """
    if users is not None:
        # read three times below; a user list is small next to the ratings, so it is checkpointed once
        ensure_checkpoint_dir(rows.sparkSession)
        users = users.select("user_id").distinct().checkpoint(eager=True)
    known = known_vectors(rows, user_factors)
    if users is not None:
        known = known.join(users, "user_id", "left_semi")
    new = folded_vectors(rows, user_factors, item_factors, users=users).select("user_id", "features")
    n_users = (users if users is not None else rows).select("user_id").distinct().count()
    recs = recommend_for(rows, known.unionByName(new), item_factors, k, n_users=n_users, users=users)
    ids = user_factors.select(F.col("id").alias("user_id"), F.lit("known").alias("_route"))
    return recs.join(ids, "user_id", "left").select(
        "user_id", "item_id", "score", "rank", F.coalesce("_route", F.lit("new")).alias("source"))


def _tables(spark: SparkSession, data_dir: str):
    return tuple(read_table(spark, data_dir, name) for name in RATINGS_AND_FACTORS)


def recommend_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 unrated items for every rating user with a stored factor."""
    rows, uf, itf = _tables(spark, data_dir)
    return recommend_for(rows, known_vectors(rows, uf), itf)


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded-in factor vectors (fixed regularization) of users unknown to the model."""
    rows, uf, itf = _tables(spark, data_dir)
    return folded_vectors(rows, uf, itf)


def fold_in_new_users_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded-in factor vectors with regularization scaled by each user's rating count."""
    rows, uf, itf = _tables(spark, data_dir)
    return folded_vectors(rows, uf, itf, weighted=True)


def recommend_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 unrated items for users unknown to the model, scored with folded-in factors."""
    rows, uf, itf = _tables(spark, data_dir)
    return recommend_for(rows, folded_vectors(rows, uf, itf).select("user_id", "features"), itf)


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each item that a new user rated adds to the score of each item recommended to them."""
    rows, uf, itf = _tables(spark, data_dir)
    ensure_checkpoint_dir(spark)
    # at most TOP_N rows per user, joined with all of the user's ratings
    recommended = recommend_new_users(spark, data_dir).select("user_id", "item_id").checkpoint(eager=True)
    shares = fx.rating_shares(recommended, new_user_ratings(rows, uf), itf, FOLD_IN_REG)
    return top_k_per_key(shares, ["user_id", "item_id"], score_order("share", "rated_item_id"), None, "reason")


def new_item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose top 10 gains an item that the stored model does not know, with the item's place.

    Such an item's vector is folded in from its ratings by known users, as a new user's is from known items.
    """
    rows, uf, itf = _tables(spark, data_dir)
    unknown = rows.select("item_id").distinct().join(itf.select(F.col("id").alias("item_id")), "item_id", "left_anti")
    by_item = rt.dedup_rating_rows(rows).join(unknown, "item_id", "left_semi").select(
        F.col("item_id").alias("user_id"), F.col("user_id").alias("item_id"), "rating")
    ensure_checkpoint_dir(spark)
    new_items = fx.fold_in(by_item, uf, reg=FOLD_IN_REG).select(F.col("user_id").alias("id"), "features").checkpoint(eager=True)
    vectors = known_vectors(rows, uf).unionByName(folded_vectors(rows, uf, itf).select("user_id", "features"))
    items = itf.select("id", F.col("features").cast("array<double>").alias("features")).unionByName(new_items)
    return recommend_for(rows, vectors, items).join(new_items.select(F.col("id").alias("item_id")), "item_id", "left_semi").select(
        "user_id", "item_id", "score", "rank")


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 for every rating user, known or folded in, published as the next version of the recommendation table."""
    return read_version(spark, recommendation_table(spark, data_dir), publish_all(spark, data_dir))


def varied_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unrated items per rating user that suit them yet differ in content, written as a recommendation table."""
    rows, uf, itf = _tables(spark, data_dir)
    vectors = known_vectors(rows, uf).unionByName(folded_vectors(rows, uf, itf).select("user_id", "features"))
    picks = varied_top_k(vectors, fx.candidate_items(rows, itf), packed_unit_vectors(item_features(spark, data_dir)),
                         rows.select("user_id", "item_id").distinct(), TOP_N)
    return write_table(picks, f"{run_folder(spark, 'varied_recommendations')}/recommendations")


def recommendation_table(spark: SparkSession, data_dir: str) -> str:
    """Folder of the recommendation table over these ratings and factors."""
    inputs = "|".join([*(table_path(data_dir, name) for name in RATINGS_AND_FACTORS), str(RECS_FORMAT)])
    return workspace(spark, "tables", "recommendations", hashlib.md5(inputs.encode()).hexdigest()[:16])


def publish_all(spark: SparkSession, data_dir: str, inputs: list[str] | None = None) -> dict:
    """Score everyone and publish the lists; the commit record says for which ratings and factors they hold."""
    tables = _tables(spark, data_dir)
    folder = recommendation_table(spark, data_dir)
    last = latest_commit(spark, folder)
    return publish_version(recommend_rows(*tables), folder, last["version"] + 1 if last else 1,
                           {"inputs": inputs or [fingerprint(t) for t in tables]})


def publish_refreshed(spark: SparkSession, data_dir: str, ratings: DataFrame, touched: DataFrame) -> DataFrame:
    """Replace the ``touched`` users' lists by ones over ``ratings``, the current ratings; returns their rows.

    Everyone else keeps the list of the last full scoring, which is repeated first when the stored ratings or
    factors have changed since.  Unchanged current ratings are not scored again.
    """
    rows, user_factors, item_factors = _tables(spark, data_dir)
    folder = recommendation_table(spark, data_dir)
    inputs = [fingerprint(t) for t in (rows, user_factors, item_factors)]
    current = fingerprint(ratings)
    last = latest_commit(spark, folder)
    if last is None or last["inputs"] != inputs:
        last = publish_all(spark, data_dir, inputs)
    if last.get("current_ratings") != current:
        full = last.get("full", last["data"])
        fresh = recommend_rows(ratings, user_factors, item_factors, TOP_N, users=touched)
        kept = spark.read.parquet(full).join(touched, "user_id", "left_anti")
        last = publish_version(kept.unionByName(fresh), folder, last["version"] + 1,
                               {"inputs": inputs, "full": full, "current_ratings": current})
    return read_version(spark, folder, last).join(touched, "user_id", "left_semi")


def recommend_one_user(spark: SparkSession, data_dir: str, user_id: int = 164788251) -> DataFrame:
    """Top 10 unseen items for one given user, as the service asks for them."""
    rows, uf, itf = _tables(spark, data_dir)
    own = rows.filter(F.col("user_id") == user_id)
    known = uf.filter(F.col("id") == user_id).select(
        F.col("features").cast("array<double>").alias("vector"), F.lit("known").alias("source"))
    new = folded_vectors(own, uf, itf).select(F.col("features").alias("vector"), F.lit("new").alias("source"))
    vector = F.broadcast(known.unionByName(new).limit(1))  # a known user is never folded in
    seen = own.select("item_id").distinct()
    items = fx.candidate_items(rows, itf).join(seen, "item_id", "left_anti")
    score = F.aggregate(F.zip_with(F.col("features").cast("array<double>"), "vector", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    scored = items.crossJoin(vector).select("item_id", score.alias("score"), "source")
    return top_k(scored, score_order(), TOP_N).select(F.lit(user_id).cast("long").alias("user_id"), "item_id", "score", "rank", "source")


def recommendations_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's recommendations as one JSON object from item id to score, as JSON lines."""
    recs = recommend_rows(*_tables(spark, data_dir))
    return export_scores(recs, "user_id", "item_id", "score", f"{run_folder(spark, 'recommendations_json_export')}/json")


# ---- reference SQL (DuckDB dialect) used by the tests to check the jobs ------

RECOMMEND_KNOWN_USERS_SQL = """
WITH users AS (SELECT DISTINCT r.user_id FROM rating_rows r WHERE r.user_id IN (SELECT id FROM user_factors)),
items AS (SELECT DISTINCT item_id FROM rating_rows WHERE item_id IN (SELECT id FROM item_factors)),
pairs AS (SELECT u.user_id, i.item_id FROM users u, items i
          WHERE NOT EXISTS (SELECT 1 FROM rating_rows r WHERE r.user_id = u.user_id AND r.item_id = i.item_id)),
scored AS (SELECT p.user_id, p.item_id,
                  list_dot_product(CAST(uf.features AS DOUBLE[]), CAST(itf.features AS DOUBLE[])) AS score
           FROM pairs p JOIN user_factors uf ON uf.id = p.user_id JOIN item_factors itf ON itf.id = p.item_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id) AS rank FROM scored)
SELECT user_id, item_id, score, rank FROM ranked WHERE rank <= 10
"""
