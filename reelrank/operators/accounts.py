"""User table: admission of signups, id collisions, logins, profiles and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import surrogate_id
from reelrank.session import ensure_checkpoint_dir

# Ids given to accounts whose hash id is taken: above every 28-bit hash id, within 32-bit signed integers.
FIRST_NEW_ID, LAST_NEW_ID = 2**28, 2**31 - 1


def admit_accounts(signups: DataFrame) -> DataFrame:
    """Admit signups in (created_at, user_key) order and assign 28-bit integer ids.

    Rejection reasons, first that applies: missing_field (username or email
    null or empty), username_taken, email_taken, id_collision (an earlier
    complete row holds the same value, even if that row was itself rejected).
    Each claim is the minimum order key per value, a hash aggregate, so no
    value's rows are ever sorted on one task.
    """
    order = F.struct("created_at", "user_key")
    rows = signups.select("user_key", "username", "email", "created_at", surrogate_id("user_key").alias("int_id"),
                          order.alias("_order"))
    complete = (F.coalesce(F.col("username"), F.lit("")) != "") & (F.coalesce(F.col("email"), F.lit("")) != "")
    rows = rows.withColumn("_complete", complete)
    done = rows.filter("_complete")

    def first_claim(col: str) -> DataFrame:
        return done.groupBy(col).agg(F.min("_order").alias(f"_first_{col}"))

    joined = (rows.join(first_claim("username"), "username", "left")
              .join(first_claim("email"), "email", "left")
              .join(first_claim("int_id"), "int_id", "left"))

    def taken(col: str):
        return F.col(f"_first_{col}") < F.col("_order")

    reason = (F.when(~F.col("_complete"), F.lit("missing_field"))
              .when(taken("username"), F.lit("username_taken"))
              .when(taken("email"), F.lit("email_taken"))
              .when(taken("int_id"), F.lit("id_collision")))
    return joined.select("user_key", "username", "email", "int_id", reason.isNull().alias("accepted"),
                         reason.alias("reject_reason"), "created_at")


def id_collisions(signups: DataFrame) -> DataFrame:
    """Integer ids shared by two or more accounts, with the keys that share them."""
    ids = signups.select("user_key", surrogate_id("user_key").alias("int_id"))
    return (ids.groupBy("int_id").agg(F.count(F.lit(1)).alias("accounts"),
                                      F.array_sort(F.collect_list("user_key")).alias("user_keys"))
            .filter(F.col("accounts") > 1))


def last_logins(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Latest successful login per admitted user (by exact email), else the signup time."""
    ok = (logins.filter(F.col("ok")).groupBy("email")
          .agg(F.max("ts").alias("_last"), F.count(F.lit(1)).alias("logins")))
    return (users.join(ok, "email", "left")
            .select("user_key", F.coalesce("_last", "created_at").alias("last_login"),
                    F.coalesce("logins", F.lit(0)).cast("bigint").alias("logins")))


def free_ids(keys: DataFrame, taken: DataFrame, first: int = FIRST_NEW_ID, last: int = LAST_NEW_ID,
             max_tries: int = 1000) -> DataFrame:
    """A different id from ``first`` to ``last`` outside ``taken`` (user_id) for each distinct user_key.

    Every key tries an id drawn from its hash; of keys that draw the same free id the smallest keeps it, and the
    others draw again.  No numbering is needed, so the work spreads over all tasks; while most ids are free, a few
    tries are enough for any number of keys.  Raises OverflowError when keys are left after ``max_tries``.
    """
    spark = keys.sparkSession
    ensure_checkpoint_dir(spark)
    left = keys.select("user_key")
    given = spark.createDataFrame([], "user_key string, user_id long")
    for attempt in range(max_tries):
        drawn = left.withColumn("user_id", first + F.pmod(F.xxhash64("user_key", F.lit(attempt)), F.lit(last - first + 1)))
        won = (drawn.groupBy("user_id").agg(F.min("user_key").alias("user_key"))
               .join(taken.select("user_id"), "user_id", "left_anti")
               .join(given.select("user_id"), "user_id", "left_anti"))
        given = given.unionByName(won.select("user_key", "user_id")).checkpoint(eager=True)
        left = keys.select("user_key").join(given, "user_key", "left_anti")
        if left.isEmpty():
            return given
    raise OverflowError(f"no free id found in {max_tries} tries; the range {first} to {last} is nearly full")


def give_ids(batch: DataFrame, stored: DataFrame, used: DataFrame) -> DataFrame:
    """Ids of new accounts: (user_key, hash_id, user_id, kept).

    ``batch`` holds accounts (user_key, created_at) without an id, ``stored`` the rows given earlier and ``used``
    the user ids (user_id, imported) that other tables mention.  An account keeps its hash id unless an account
    before it (by created_at, then user_key) or an imported user has it; the others get a free id.
    """
    rows = batch.select("user_key", surrogate_id("user_key").alias("hash_id"), F.struct("created_at", "user_key").alias("_order"))
    claims = rows.groupBy("hash_id").agg(F.min("_order").alias("_first"))
    lost = stored.select("hash_id").union(used.filter("imported").select("user_id")).distinct().withColumn("_lost", F.lit(True))
    ensure_checkpoint_dir(batch.sparkSession)
    judged = (rows.join(claims, "hash_id").join(lost, "hash_id", "left")
              .select("user_key", "hash_id", (F.col("_lost").isNull() & (F.col("_first") == F.col("_order"))).alias("kept"))
              .checkpoint(eager=True))
    others = judged.filter("NOT kept")
    kept = judged.filter("kept").select("user_key", "hash_id", F.col("hash_id").alias("user_id"), "kept")
    if others.isEmpty():
        return kept
    given = free_ids(others, stored.select("user_id").union(used.select("user_id")))
    return kept.unionByName(others.join(given, "user_key").select("user_key", "hash_id", "user_id", "kept"))
