"""Table upkeep jobs: rating and search change logs, accounts, logins and profiles."""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.columns import is_blank, utc_day
from reelrank.operators import accounts as acc
from reelrank.operators import catalog as cat
from reelrank.operators import changes as ch
from reelrank.operators import ratings as rt
from reelrank.plans.ratings import DEDUP_RATING_ROWS_SQL
from reelrank.session import ensure_checkpoint_dir, run_folder, workspace
from reelrank.sources.store import fingerprint, latest_commit, publish_version, read_version, write_table
from reelrank.sources.tables import read_table, table_path
from reelrank.streaming.state import BatchTables

RATED_PAGE_SIZE = 4
# Bumped whenever the merge rules change, so tables published by older rules are not reused.
MERGE_FORMAT = 2


def checked_rating_changes(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    return ch.rating_change_checks(read_table(spark, data_dir, "rating_log"), distinct=distinct)


def accepted_changes(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Applicable changes; ``distinct=False`` skips collapsing repeated deliveries (a shuffle of
    the whole log) for consumers that repeats cannot change, such as distinct counts."""
    return ch.accepted_rating_changes(checked_rating_changes(spark, data_dir, distinct))


def quarantine_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating changes that cannot be applied, with the first failing check, kept in their own table."""
    bad = ch.quarantined(checked_rating_changes(spark, data_dir))
    return write_table(bad, f"{run_folder(spark, 'quarantine_rating_changes')}/quarantine")


def rating_change_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of ``ts``: distinct changes accepted and rejected per reason ('accepted' when valid).

    A data-quality watch on the web API's change log.
    """
    checked = checked_rating_changes(spark, data_dir)
    return (checked.groupBy(utc_day("ts").alias("day"), F.coalesce("reason", F.lit("accepted")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("changes")))


def merged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live ratings table after the whole change log (lazy, not published)."""
    rows = read_table(spark, data_dir, "rating_rows")
    snapshot = rt.dedup_rating_rows(rows).drop("dup_rows")
    base = rows.agg(F.max("row_id")).first()[0] or 0
    effects = ch.rating_pair_effects(accepted_changes(spark, data_dir))
    return ch.apply_rating_effects(snapshot, effects, int(base))


def apply_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the live ratings and publish the next table version.

    The version's commit records fingerprints of both inputs; as long as neither
    has changed (late changes count, whatever their ``seq``), the published table
    is returned as it is.  Every job that reads current ratings reads this table,
    so a change of the log is merged once.
    """
    log_path = table_path(data_dir, "rating_log")
    table = workspace(spark, "tables", "ratings",
                      _key(f"{table_path(data_dir, 'rating_rows')}|{log_path}|{MERGE_FORMAT}"))
    inputs = [fingerprint(read_table(spark, data_dir, name)) for name in ("rating_log", "rating_rows")]
    last = latest_commit(spark, table)
    if last is not None and last.get("inputs") == inputs:
        return read_version(spark, table, last)
    version = (last["version"] + 1) if last else 1
    rejects = ch.quarantined(checked_rating_changes(spark, data_dir))
    rejected = f"{table}/quarantine/v{version:012d}-{uuid.uuid4().hex[:8]}"
    rejects.write.mode("errorifexists").parquet(rejected)
    record = publish_version(merged_ratings(spark, data_dir), table, version,
                             {"log": log_path, "inputs": inputs, "quarantine": rejected})
    return read_version(spark, table, record)


def _key(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()[:16]


def catalog_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_details(read_table(spark, data_dir, "film_catalog"))


def enriched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    details = catalog_detail_rows(spark, data_dir).select("item_id", "title", F.col("poster_path").alias("image"))
    return (apply_rating_changes(spark, data_dir).join(details, "item_id", "left")
            .select("user_id", "item_id", "rating", "title", "image", "created_at", "updated_at"))


def enrich_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current ratings with the item's title and poster copied in."""
    return enriched_ratings(spark, data_dir)


def rated_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's rated items newest first, with page numbers of four per page."""
    of_user = Window.partitionBy("user_id")
    newest_first = of_user.orderBy(F.col("created_at").desc_nulls_last(), F.col("item_id").asc())
    return (enriched_ratings(spark, data_dir)
            .withColumns({"position": F.row_number().over(newest_first), "_n": F.count(F.lit(1)).over(of_user)})
            .select("user_id", "item_id", "position",
                    F.ceil(F.col("position") / RATED_PAGE_SIZE).cast("int").alias("page"),
                    F.ceil(F.col("_n") / RATED_PAGE_SIZE).cast("int").alias("pages"), "rating", "title"))


def item_details_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display details of every item the accepted rating changes mention."""
    ids = accepted_changes(spark, data_dir, distinct=False).select("item_id").distinct()
    details = catalog_detail_rows(spark, data_dir).select(
        "item_id", F.col("display_title").alias("title"), "poster_path", "overview", "release_date",
        F.lit(True).alias("found"))
    return (ids.join(details, "item_id", "left")
            .select("item_id", F.coalesce("found", F.lit(False)).alias("found"), "title", "poster_path", "overview",
                    "release_date"))


# ---- search history -------------------------------------------------------------

def search_history(spark: SparkSession, data_dir: str) -> DataFrame:
    events = ch.search_history_events(read_table(spark, data_dir, "search_log"))
    details = catalog_detail_rows(spark, data_dir)
    return ch.history_details(ch.history_effects(events), details, read_table(spark, data_dir, "people"))


def apply_search_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's search history from the search log, written as the history table."""
    return write_table(search_history(spark, data_dir), f"{run_folder(spark, 'apply_search_changes')}/history")


# ---- accounts --------------------------------------------------------------------

def admitted(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.admit_accounts(read_table(spark, data_dir, "accounts"))


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit signups: accepted users to the user table, rejects with their reason to another."""
    out = admitted(spark, data_dir).drop("created_at")
    folder = run_folder(spark, "load_accounts")
    users = write_table(out, f"{folder}/admission")
    users.filter("accepted").write.mode("errorifexists").parquet(f"{folder}/users")
    users.filter(~F.col("accepted")).write.mode("errorifexists").parquet(f"{folder}/rejected")
    return users


IDS_SCHEMA = T.StructType([T.StructField("user_key", T.StringType()), T.StructField("hash_id", T.LongType()),
                           T.StructField("user_id", T.LongType()), T.StructField("kept", T.BooleanType())])


def assign_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 32-bit id of its own for every account, stored for good: the hash id where it is free, else a new one.

    Accounts without a stored id get theirs in batches, one per UTC month of signup, oldest first.  A batch adds
    its rows to the stored ids and never changes them, so running the job again changes nothing.
    """
    store = BatchTables(spark, workspace(spark, "tables", "user_ids", _key(table_path(data_dir, "accounts"))),
                        {"ids": IDS_SCHEMA}, lambda tables: tables)
    if store.latest() is None:
        store.append(-1, {})
    new = (read_table(spark, data_dir, "accounts").select("user_key", "created_at", F.trunc(utc_day("created_at"), "month").alias("month"))
           .join(store.read("ids"), "user_key", "left_anti"))
    months = [r.month for r in new.select("month").distinct().orderBy("month").collect()]  # one row per calendar month
    if months:
        ensure_checkpoint_dir(spark)
        # only ids in the range of new ids, and imported ones, can stand in the way of an account's id
        mentioned = [read_table(spark, data_dir, name).select(F.col(column).cast("bigint").alias("user_id"), F.lit(name == "rating_import").alias("imported"))
                     for name, column in (("rating_import", "user_id"), ("rating_rows", "user_id"), ("rating_log", "user_id"), ("user_factors", "id"))]
        used = (reduce(DataFrame.unionByName, mentioned).filter(F.col("imported") | (F.col("user_id") >= acc.FIRST_NEW_ID))
                .groupBy("user_id").agg(F.max("imported").alias("imported")).checkpoint(eager=True))
        new = new.checkpoint(eager=True)
    for month in months:
        batch = new.filter(F.col("month") == F.lit(month))
        store.append(store.latest()["batch_id"] + 1, {"ids": acc.give_ids(batch, store.read("ids"), used)})
    return store.read("ids")


def accepted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return admitted(spark, data_dir).filter("accepted")


def user_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer user ids shared by several accounts."""
    return acc.id_collisions(read_table(spark, data_dir, "accounts"))


def last_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest successful login of each admitted user, else the signup time."""
    return acc.last_logins(accepted_users(spark, data_dir), read_table(spark, data_dir, "logins"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per admitted user: rated list and search history in insertion order."""
    users = accepted_users(spark, data_dir).select("user_key", "int_id", "username")
    rated = (enriched_ratings(spark, data_dir)
             .groupBy("user_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 F.col("created_at").isNotNull().alias("_k0"), F.col("created_at").alias("_k1"),
                 F.col("item_id").alias("_k2"),
                 F.struct("item_id", "title", "image", "rating", "created_at", "updated_at").alias("v")))).alias("_r"))
             .select(F.col("user_id").alias("int_id"), F.col("_r.v").alias("rated")))
    history = (search_history(spark, data_dir)
               .groupBy("user_key")
               .agg(F.array_sort(F.collect_list(F.struct(
                   F.col("added_seq").alias("_k"),
                   F.struct("hit_id", "title", "image", "search_type", "created_at").alias("v")))).alias("_h"))
               .select("user_key", F.col("_h.v").alias("history")))
    empty_rated = F.array().cast(rated.schema["rated"].dataType)
    empty_hist = F.array().cast(history.schema["history"].dataType)
    return (users.join(rated, "int_id", "left").join(history, "user_key", "left")
            .select("user_key", "int_id", "username", F.coalesce("rated", empty_rated).alias("rated"),
                    F.coalesce("history", empty_hist).alias("history")))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admitted user: current ratings, mean rating, searches, history entries and last login."""
    users = accepted_users(spark, data_dir)
    ratings = (apply_rating_changes(spark, data_dir).filter(F.col("rating").isNotNull()).groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
               .withColumnRenamed("user_id", "int_id"))
    log = read_table(spark, data_dir, "search_log")
    searches = (log.filter((F.col("op") == "search") & ~is_blank("query")).groupBy("user_key")
                .agg(F.count(F.lit(1)).alias("searches")))
    # counting entries needs no titles or images, so the history is not joined to the details
    entries = ch.history_effects(ch.search_history_events(log))
    history = entries.groupBy("user_key").agg(F.count(F.lit(1)).alias("history"))
    logins = acc.last_logins(users, read_table(spark, data_dir, "logins"))
    zero = F.lit(0).cast("bigint")
    return (users.select("user_key", "int_id").join(ratings, "int_id", "left")
            .join(searches, "user_key", "left").join(history, "user_key", "left").join(logins, "user_key", "left")
            .select("user_key", F.coalesce("ratings", zero).alias("ratings"), "mean_rating",
                    F.coalesce("searches", zero).alias("searches"), F.coalesce("history", zero).alias("history"),
                    "last_login"))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of signup, how many of its admitted users were active in each month up to the latest.

    A login, an accepted rating change or a search makes a user active.
    """
    def monthly(df: DataFrame, user: str) -> DataFrame:
        return df.select(user, F.trunc(utc_day("ts"), "month").alias("month")).distinct()

    users = accepted_users(spark, data_dir).select(
        "user_key", "email", "int_id", F.trunc(utc_day("created_at"), "month").alias("cohort"))
    logins = monthly(read_table(spark, data_dir, "logins").filter("ok"), "email")
    changes = monthly(accepted_changes(spark, data_dir, distinct=False), "user_id").withColumnRenamed("user_id", "int_id")
    searches = monthly(read_table(spark, data_dir, "search_log").filter(F.col("op") == "search"), "user_key")
    active = reduce(DataFrame.unionByName, [users.join(seen, key).select("user_key", "cohort", "month") for seen, key in (
        (logins, "email"), (changes, "int_id"), (searches, "user_key"))]).filter(F.col("month") >= F.col("cohort"))
    ensure_checkpoint_dir(spark)
    # one row per pair of months, read twice below
    counts = active.distinct().groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active")).checkpoint(eager=True)
    sizes = users.groupBy("cohort").agg(F.count(F.lit(1)).alias("users"))
    latest = counts.select("month").union(sizes.select("cohort")).agg(F.max("month").alias("latest"))
    months = sizes.crossJoin(latest).withColumn("month", F.explode(F.expr("sequence(cohort, latest, interval 1 month)")))
    return months.join(counts, ["cohort", "month"], "left").select(
        "cohort", "month", "users", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"))


# ---- reference SQL (DuckDB dialect) used by the tests to check the jobs ------

_CHECKED_CHANGES = """
SELECT *, CASE
    WHEN op IS NULL OR op NOT IN ('rate', 'delete') THEN 'bad_op'
    WHEN trim(item_id) IS NULL OR NOT regexp_full_match(trim(item_id), '[0-9]+')
         OR TRY_CAST(trim(item_id) AS BIGINT) IS NULL THEN 'bad_item_id'
    WHEN op = 'rate' AND rating IS NULL THEN 'missing_rating'
    WHEN op = 'rate' AND (isnan(rating) OR rating < 0 OR rating > 5 OR rating * 2 <> floor(rating * 2))
         THEN 'rating_out_of_range'
  END AS reason
FROM (SELECT DISTINCT * FROM rating_log)
"""

RATING_CHANGE_QUALITY_DAILY_SQL = f"""
SELECT CAST(ts AS DATE) AS day, coalesce(reason, 'accepted') AS outcome, count(*) AS changes
FROM ({_CHECKED_CHANGES}) GROUP BY 1, 2
"""

QUARANTINED_CHANGES_SQL = f"""
SELECT seq, ts, user_id, item_id, op, rating, reason FROM ({_CHECKED_CHANGES}) WHERE reason IS NOT NULL
"""

ACCEPTED_CHANGES_SQL = f"""
SELECT seq, ts, user_id, CAST(trim(item_id) AS BIGINT) AS item_id, op, rating
FROM ({_CHECKED_CHANGES}) WHERE reason IS NULL
"""

DETAILS_SQL = """
SELECT * EXCLUDE (rn), coalesce(nullif(title, ''), nullif(original_title, '')) AS display_title FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY vote_count DESC NULLS LAST, popularity DESC NULLS LAST) AS rn
  FROM film_catalog) WHERE rn = 1
"""

MERGED_RATINGS_SQL = f"""
WITH snap AS ({DEDUP_RATING_ROWS_SQL}),
base AS (SELECT max(row_id) AS b FROM rating_rows),
acc AS ({ACCEPTED_CHANGES_SQL}),
dels AS (SELECT user_id, item_id, max(seq) AS last_delete FROM acc WHERE op = 'delete' GROUP BY 1, 2),
rates AS (SELECT a.* FROM acc a LEFT JOIN dels d USING (user_id, item_id)
          WHERE a.op = 'rate' AND (d.last_delete IS NULL OR a.seq > d.last_delete)),
live AS (SELECT user_id, item_id, min(seq) AS first_seq, arg_min(ts, seq) AS first_ts,
                arg_max(rating, seq) AS last_rating, arg_max(ts, seq) AS last_ts FROM rates GROUP BY 1, 2),
touched AS (SELECT DISTINCT user_id, item_id FROM acc),
untouched AS (SELECT s.* FROM snap s WHERE NOT EXISTS (
  SELECT 1 FROM touched t WHERE t.user_id = s.user_id AND t.item_id = s.item_id)),
changed AS (
  SELECT CASE WHEN d.last_delete IS NULL AND s.row_id IS NOT NULL THEN s.row_id ELSE base.b + l.first_seq END AS row_id,
         l.user_id, l.item_id, l.last_rating AS rating,
         CASE WHEN d.last_delete IS NULL AND s.row_id IS NOT NULL THEN s.created_at ELSE l.first_ts END AS created_at,
         l.last_ts AS updated_at
  FROM live l LEFT JOIN dels d USING (user_id, item_id) LEFT JOIN snap s USING (user_id, item_id), base)
SELECT row_id, user_id, item_id, rating, created_at, updated_at FROM untouched
UNION ALL SELECT row_id, user_id, item_id, rating, created_at, updated_at FROM changed
"""

ENRICHED_RATINGS_SQL = f"""
SELECT m.user_id, m.item_id, m.rating, d.title, d.poster_path AS image, m.created_at, m.updated_at
FROM ({MERGED_RATINGS_SQL}) m LEFT JOIN ({DETAILS_SQL}) d ON d.id = m.item_id
"""

RATED_LIST_PAGES_SQL = f"""
WITH e AS ({ENRICHED_RATINGS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, item_id) AS position,
             count(*) OVER (PARTITION BY user_id) AS n FROM e)
SELECT user_id, item_id, position, CAST(ceil(position / 4) AS INT) AS page, CAST(ceil(n / 4) AS INT) AS pages,
       rating, title FROM r
"""

ITEM_DETAILS_LOOKUP_SQL = f"""
SELECT i.item_id, d.id IS NOT NULL AS found, d.display_title AS title, d.poster_path, d.overview, d.release_date
FROM (SELECT DISTINCT item_id FROM ({ACCEPTED_CHANGES_SQL})) i LEFT JOIN ({DETAILS_SQL}) d ON d.id = i.item_id
"""

SEARCH_HISTORY_SQL = f"""
WITH ev AS (
  SELECT user_key, hit_ids[1] AS hit_id, seq, ts, 'add' AS kind, search_type FROM search_log
  WHERE op = 'search' AND query IS NOT NULL AND length(regexp_replace(query, '\\s', '', 'g')) > 0
    AND len(hit_ids) > 0 AND hit_ids[1] IS NOT NULL
  UNION ALL
  SELECT user_key, target_id, seq, ts, 'delete', NULL FROM search_log WHERE op = 'delete' AND target_id IS NOT NULL),
dels AS (SELECT user_key, hit_id, max(seq) AS d FROM ev WHERE kind = 'delete' GROUP BY 1, 2),
adds AS (SELECT e.* FROM ev e LEFT JOIN dels USING (user_key, hit_id) WHERE kind = 'add' AND (d IS NULL OR seq > d)),
firsts AS (SELECT user_key, hit_id, arg_min(search_type, seq) AS search_type, arg_min(ts, seq) AS created_at,
                  min(seq) AS added_seq FROM adds GROUP BY 1, 2)
SELECT f.user_key, f.hit_id, f.search_type,
       CASE WHEN f.search_type = 'movie' THEN m.title ELSE p.name END AS title,
       CASE WHEN f.search_type = 'movie' THEN m.poster_path ELSE p.profile_path END AS image,
       f.created_at, f.added_seq
FROM firsts f
LEFT JOIN ({DETAILS_SQL}) m ON m.id = f.hit_id AND f.search_type = 'movie'
LEFT JOIN people p ON p.person_id = f.hit_id AND f.search_type = 'person'
"""

_ADMISSION = """
WITH a AS (
  SELECT user_key, username, email, created_at, ('0x' || substr(md5(user_key), 1, 7))::BIGINT AS int_id,
         coalesce(username, '') <> '' AND coalesce(email, '') <> '' AS complete FROM accounts),
c AS (SELECT * FROM a WHERE complete),
r AS (
  SELECT a.*, CASE
      WHEN NOT a.complete THEN 'missing_field'
      WHEN EXISTS (SELECT 1 FROM c WHERE c.username = a.username AND (c.created_at < a.created_at
                   OR (c.created_at = a.created_at AND c.user_key < a.user_key))) THEN 'username_taken'
      WHEN EXISTS (SELECT 1 FROM c WHERE c.email = a.email AND (c.created_at < a.created_at
                   OR (c.created_at = a.created_at AND c.user_key < a.user_key))) THEN 'email_taken'
      WHEN EXISTS (SELECT 1 FROM c WHERE c.int_id = a.int_id AND (c.created_at < a.created_at
                   OR (c.created_at = a.created_at AND c.user_key < a.user_key))) THEN 'id_collision'
    END AS reject_reason
  FROM a)
SELECT user_key, username, email, int_id, reject_reason IS NULL AS accepted, reject_reason, created_at FROM r
"""

LOAD_ACCOUNTS_SQL = f"SELECT * EXCLUDE (created_at) FROM ({_ADMISSION})"

USER_ID_COLLISIONS_SQL = """
SELECT ('0x' || substr(md5(user_key), 1, 7))::BIGINT AS int_id, count(*) AS accounts,
       list(user_key ORDER BY user_key) AS user_keys
FROM accounts GROUP BY 1 HAVING count(*) > 1
"""

LAST_LOGIN_SQL = f"""
WITH u AS (SELECT * FROM ({_ADMISSION}) WHERE accepted),
ok AS (SELECT email, max(ts) AS last_ts, count(*) AS logins FROM logins WHERE ok GROUP BY email)
SELECT u.user_key, coalesce(ok.last_ts, u.created_at) AS last_login, coalesce(ok.logins, 0) AS logins
FROM u LEFT JOIN ok ON ok.email = u.email
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH u AS (SELECT * FROM ({_ADMISSION}) WHERE accepted),
r AS (SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating FROM ({MERGED_RATINGS_SQL})
      WHERE rating IS NOT NULL GROUP BY user_id),
s AS (SELECT user_key, count(*) AS searches FROM search_log
      WHERE op = 'search' AND query IS NOT NULL AND length(regexp_replace(query, '\\s', '', 'g')) > 0 GROUP BY 1),
h AS (SELECT user_key, count(*) AS history FROM ({SEARCH_HISTORY_SQL}) GROUP BY 1),
l AS ({LAST_LOGIN_SQL})
SELECT u.user_key, coalesce(r.ratings, 0) AS ratings, r.mean_rating, coalesce(s.searches, 0) AS searches,
       coalesce(h.history, 0) AS history, l.last_login
FROM u LEFT JOIN r ON r.user_id = u.int_id LEFT JOIN s ON s.user_key = u.user_key
LEFT JOIN h ON h.user_key = u.user_key LEFT JOIN l ON l.user_key = u.user_key
"""

USER_PROFILES_SQL = f"""
WITH u AS (SELECT * FROM ({_ADMISSION}) WHERE accepted),
e AS ({ENRICHED_RATINGS_SQL}),
r AS (SELECT user_id, list({{'item_id': item_id, 'title': title, 'image': image, 'rating': rating,
                             'created_at': created_at, 'updated_at': updated_at}}
                           ORDER BY created_at ASC NULLS FIRST, item_id) AS rated FROM e GROUP BY user_id),
h AS (SELECT user_key, list({{'hit_id': hit_id, 'title': title, 'image': image, 'search_type': search_type,
                             'created_at': created_at}} ORDER BY added_seq) AS history
      FROM ({SEARCH_HISTORY_SQL}) GROUP BY user_key)
SELECT u.user_key, u.int_id, u.username, coalesce(r.rated, []) AS rated, coalesce(h.history, []) AS history
FROM u LEFT JOIN r ON r.user_id = u.int_id LEFT JOIN h ON h.user_key = u.user_key
"""

SIGNUP_COHORT_RETENTION_SQL = f"""
WITH u AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS cohort FROM ({_ADMISSION}) WHERE accepted),
seen AS (
  SELECT u.user_key, cohort, CAST(date_trunc('month', l.ts) AS DATE) AS month FROM u JOIN logins l ON l.email = u.email AND l.ok
  UNION SELECT u.user_key, cohort, CAST(date_trunc('month', c.ts) AS DATE) FROM u JOIN ({ACCEPTED_CHANGES_SQL}) c ON c.user_id = u.int_id
  UNION SELECT u.user_key, cohort, CAST(date_trunc('month', s.ts) AS DATE) FROM u JOIN search_log s ON s.user_key = u.user_key AND s.op = 'search'),
latest AS (SELECT greatest((SELECT max(month) FROM seen), (SELECT max(cohort) FROM u)) AS latest),
months AS (SELECT cohort, count(*) AS users, unnest(generate_series(cohort, any_value(latest), INTERVAL 1 MONTH))::DATE AS month
           FROM u, latest GROUP BY cohort)
SELECT m.cohort, m.month, m.users, count(s.user_key) AS active
FROM months m LEFT JOIN seen s ON s.cohort = m.cohort AND s.month = m.month GROUP BY ALL
"""
