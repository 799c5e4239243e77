"""Discovery jobs: search, trending lists, featured picks and trailer lists."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.columns import ORIGINAL_BASE, first_nonempty, image_url, utc_day
from reelrank.operators import discovery as dv
from reelrank.plans.tables import DETAILS_SQL, LOAD_ACCOUNTS_SQL, accepted_changes, accepted_users, catalog_detail_rows
from reelrank.session import ensure_checkpoint_dir, workspace
from reelrank.sources.tables import read_table, table_path
from reelrank.streaming.state import BatchTables

TRENDING_K = 20
PICK_SEED = 0
TRENDING_SPANS = (7, 30, 90, 365)
# Users per item and day as sketches, and per day what they were built from; a day's newest batch counts.
AUDIENCES = {
    "days": T.StructType([T.StructField("day", T.DateType()), T.StructField("state", T.StringType()), T.StructField("batch", T.LongType())]),
    "audiences": T.StructType([T.StructField("day", T.DateType()), T.StructField("item_id", T.LongType()),
                               T.StructField("users", T.BinaryType()), T.StructField("batch", T.LongType())]),
}


def search_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 ranked hits for every logged search over movie titles or people names."""
    names = dv.search_names(catalog_detail_rows(spark, data_dir), read_table(spark, data_dir, "people"))
    return dv.search_catalog(read_table(spark, data_dir, "search_log"), names)


def search_with_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 ranked hits for every logged search, also when its words are misspelled."""
    names = dv.search_names(catalog_detail_rows(spark, data_dir), read_table(spark, data_dir, "people"))
    return dv.search_with_typos(read_table(spark, data_dir, "search_log"), names)


def search_results_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result page of every logged search: hits with name and picture, hiding those without a picture."""
    titles, people = catalog_detail_rows(spark, data_dir), read_table(spark, data_dir, "people")
    movies = titles.select(F.lit("movie").alias("search_type"), F.col("item_id").alias("hit_id"),
                           F.col("title").alias("name"), F.col("poster_path").alias("picture"))
    persons = people.select(F.lit("person").alias("search_type"), F.col("person_id").alias("hit_id"), "name",
                            F.col("profile_path").alias("picture"))
    pictured = movies.unionByName(persons).filter(first_nonempty("picture").isNotNull())
    hits = dv.search_catalog(read_table(spark, data_dir, "search_log"), dv.search_names(titles, people), shown=pictured)
    return hits.select("seq", "rank", "hit_id", F.upper("search_type").alias("type_label"), "name",
                       image_url("picture", ORIGINAL_BASE).alias("image_url"))


def trending_items_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's 20 items rated by the most distinct users."""
    return dv.trending_weekly(dv.weekly_activity(accepted_changes(spark, data_dir, distinct=False)), TRENDING_K)


def trending_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trending items with distinct-user counts from theta sketches."""
    return dv.trending_weekly_approx(dv.weekly_activity(accepted_changes(spark, data_dir, distinct=False)), TRENDING_K)


def stored_audiences(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each day's newest summary."""
    days = tables["days"].groupBy("day").agg(F.max_by("state", "batch").alias("state"), F.max("batch").alias("batch"))
    return {"days": days, "audiences": tables["audiences"].join(days.select("day", "batch"), ["day", "batch"], "left_semi")}


def update_audiences(spark: SparkSession, data_dir: str) -> BatchTables:
    """Bring the stored daily summaries up to date: only days whose changes differ from the last time are counted anew."""
    store = BatchTables(spark, workspace(spark, "tables", "audiences", hashlib.md5(table_path(data_dir, "rating_log").encode()).hexdigest()[:16]),
                        AUDIENCES, stored_audiences)
    if store.latest() is None:
        store.append(-1, {})
    changes = accepted_changes(spark, data_dir, distinct=False).filter(F.col("op") == "rate")
    hashed = F.sum(F.xxhash64("user_id", "item_id").cast("decimal(38,0)"))
    now = changes.groupBy(utc_day("ts").alias("day")).agg(F.concat_ws("/", F.count(F.lit(1)), hashed).alias("state"))
    known = stored_audiences({name: store.read(name) for name in AUDIENCES})["days"].select("day", F.col("state").alias("known"))
    batch = store.latest()["batch_id"] + 1
    ensure_checkpoint_dir(spark)
    # one row per day; a day that lost all its changes gets an empty summary
    differing = (now.join(known, "day", "full").filter(~F.col("state").eqNullSafe(F.col("known")))
                 .select("day", "state", F.lit(batch).cast("bigint").alias("batch")).checkpoint(eager=True))
    if not differing.isEmpty():
        fresh = changes.join(differing.select("day"), utc_day("ts") == F.col("day"), "left_semi")
        store.append(batch, {"days": differing, "audiences": dv.daily_audiences(fresh).withColumn("batch", F.lit(batch).cast("bigint"))})
    return store


def trending_items_any_period(spark: SparkSession, data_dir: str, spans: tuple[int, ...] = TRENDING_SPANS) -> DataFrame:
    """The 20 items rated by the most distinct users in each of the last ``spans`` days, from stored daily summaries."""
    store = update_audiences(spark, data_dir)
    audiences = stored_audiences({name: store.read(name) for name in AUDIENCES})["audiences"]
    return dv.trending_over_spans(audiences, spans, TRENDING_K)


def latest_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest week of the weekly trending lists; only that week's changes are counted."""
    activity = dv.weekly_activity(accepted_changes(spark, data_dir, distinct=False))
    latest = activity.agg(F.max("week")).first()[0]
    return dv.trending_weekly(activity.filter(F.col("week") == F.lit(latest)), TRENDING_K)


def featured_pick_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One featured item per admitted user, drawn from the latest week's trending list."""
    # one week's list holds at most TRENDING_K rows: a bounded report
    picks = [r.item_id for r in latest_trending(spark, data_dir).orderBy("rank").collect()]
    return dv.featured_pick(accepted_users(spark, data_dir).select("user_key"), picks, PICK_SEED)


def item_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered trailer keys of every catalog item."""
    ids = read_table(spark, data_dir, "film_catalog").select(F.col("id").alias("item_id")).distinct()
    return dv.item_videos(ids, read_table(spark, data_dir, "trailers"))


# ---- reference SQL (DuckDB dialect) used by the tests to check the jobs ------

_ACCEPTED_RATES = """
SELECT DISTINCT seq, ts, user_id, CAST(trim(item_id) AS BIGINT) AS item_id, op, rating FROM rating_log
WHERE op = 'rate' AND regexp_full_match(trim(item_id), '[0-9]+') AND TRY_CAST(trim(item_id) AS BIGINT) IS NOT NULL
  AND rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0 AND rating <= 5 AND rating * 2 = floor(rating * 2)
"""

TRENDING_ITEMS_WEEKLY_SQL = f"""
WITH a AS ({_ACCEPTED_RATES}),
c AS (SELECT CAST(date_trunc('week', ts) AS DATE) AS week, item_id, count(DISTINCT user_id) AS users FROM a GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY users DESC, item_id) AS rank FROM c)
SELECT week, item_id, users, rank FROM r WHERE rank <= 20
"""

ITEM_VIDEOS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trailers),
v AS (SELECT item_id, list(video_key ORDER BY position, video_key) AS videos FROM t GROUP BY item_id)
SELECT c.item_id, coalesce(v.videos, []) AS videos
FROM (SELECT DISTINCT id AS item_id FROM film_catalog) c LEFT JOIN v USING (item_id)
"""

SEARCH_CATALOG_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY vote_count DESC NULLS LAST,
                 popularity DESC NULLS LAST) AS rn FROM film_catalog) WHERE rn = 1),
q AS (SELECT seq, search_type, list_filter(string_split_regex(lower(query), '\\s+'), lambda w: w <> '') AS qwords
      FROM search_log WHERE op = 'search' AND query IS NOT NULL AND length(regexp_replace(query, '\\s', '', 'g')) > 0),
names AS (
  SELECT 'movie' AS search_type, id, list_filter(string_split_regex(lower(title), '\\s+'), lambda w: w <> '') AS words FROM d
  UNION ALL
  SELECT 'person', person_id, list_filter(string_split_regex(lower(name), '\\s+'), lambda w: w <> '') FROM people),
m AS (
  SELECT q.seq, n.id AS hit_id,
         CASE WHEN n.words = q.qwords THEN 'exact' WHEN n.words[1:len(q.qwords)] = q.qwords THEN 'prefix'
              ELSE 'words' END AS match
  FROM q JOIN names n ON n.search_type = q.search_type AND len(n.words) > 0 AND list_has_all(n.words, q.qwords)),
r AS (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY CASE match WHEN 'exact' THEN 0 WHEN 'prefix' THEN 1
             ELSE 2 END, hit_id) AS rank FROM m)
SELECT seq, hit_id, rank, match FROM r WHERE rank <= 20
"""

SEARCH_RESULTS_SERVED_SQL = f"""
WITH h AS ({SEARCH_CATALOG_SQL}),
s AS (SELECT h.seq, h.rank, h.hit_id, l.search_type FROM h JOIN search_log l USING (seq)),
d AS ({DETAILS_SQL}),
named AS (
  SELECT s.seq, s.rank, s.hit_id, upper(s.search_type) AS type_label,
         CASE s.search_type WHEN 'movie' THEN d.title ELSE p.name END AS name,
         CASE s.search_type WHEN 'movie' THEN d.poster_path ELSE p.profile_path END AS picture
  FROM s LEFT JOIN d ON d.id = s.hit_id LEFT JOIN people p ON p.person_id = s.hit_id)
SELECT seq, rank, hit_id, type_label, name, 'https://images.invalid/original' || picture AS image_url
FROM named WHERE picture <> ''
"""

FEATURED_PICK_SQL = f"""
WITH t AS ({TRENDING_ITEMS_WEEKLY_SQL}),
latest AS (SELECT item_id, rank FROM t WHERE week = (SELECT max(week) FROM t)),
n AS (SELECT count(*) AS n FROM latest),
u AS (SELECT user_key, accepted FROM ({LOAD_ACCOUNTS_SQL})),
picks AS (
  SELECT u.user_key,
         CAST(floor(('0x' || substr(md5(concat_ws('|', '0', u.user_key)), 1, 13))::BIGINT / 4503599627370496.0 * n.n)
              AS BIGINT) + 1 AS pos
  FROM u, n WHERE u.accepted)
SELECT p.user_key, l.item_id FROM picks p LEFT JOIN latest l ON l.rank = p.pos
"""
