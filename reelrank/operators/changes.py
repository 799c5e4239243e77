"""Change logs applied to tables: ratings (last change wins) and search history
(first entry wins).

A log is applied per key in ``seq`` order; arrival time and ``ts`` never order
it.  Per key only the last delete matters: everything before it is gone, and the
changes after it decide the row.  Both steps are hash aggregates per key, so a
hot key is combined map-side rather than sorted on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import is_blank

RATING_OPS = ("rate", "delete")
PAIR = ["user_id", "item_id"]


def rating_change_checks(log: DataFrame, lo: float = 0.0, hi: float = 5.0, step: float = 0.5,
                         distinct: bool = True) -> DataFrame:
    """Changes with ``reason`` (null when the change can be applied) and ``item`` (parsed id).

    Checks in order: bad_op, bad_item_id, missing_rating, rating_out_of_range.
    Identical repeated rows are collapsed unless ``distinct`` is False (for
    consumers that are insensitive to repeats, such as distinct counts).
    """
    trimmed = F.trim("item_id")
    item = F.when(trimmed.rlike(r"\A[0-9]+\z"), trimmed.try_cast("bigint"))
    r = F.col("rating")
    scaled = r / F.lit(step)
    off_grid = F.isnan(r) | (r < lo) | (r > hi) | (scaled != F.floor(scaled))
    reason = (F.when(~F.coalesce(F.col("op").isin(*RATING_OPS), F.lit(False)), F.lit("bad_op"))
              .when(item.isNull(), F.lit("bad_item_id"))
              .when((F.col("op") == "rate") & r.isNull(), F.lit("missing_rating"))
              .when((F.col("op") == "rate") & off_grid, F.lit("rating_out_of_range")))
    rows = log.dropDuplicates() if distinct else log
    return rows.withColumn("reason", reason).withColumn("item", item)


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).drop("item")


def accepted_rating_changes(checked: DataFrame) -> DataFrame:
    """Applicable changes: (seq, ts, user_id, item_id bigint, op, rating)."""
    return (checked.filter(F.col("reason").isNull())
            .select("seq", "ts", "user_id", F.col("item").alias("item_id"), "op", "rating"))


def rating_pair_effects(changes: DataFrame) -> DataFrame:
    """Per touched (user, item): the last delete and the live rates after it.

    Columns: user_id, item_id, last_delete (seq or null), first_seq/first_ts of
    the first rate after the last delete, last_rating/last_ts of the last rate
    (null when the pair ends deleted).
    """
    deletes = changes.filter(F.col("op") == "delete").groupBy(*PAIR).agg(F.max("seq").alias("last_delete"))
    touched = changes.select(*PAIR).distinct()
    rates = (changes.filter(F.col("op") == "rate").join(deletes, PAIR, "left")
             .filter(F.col("last_delete").isNull() | (F.col("seq") > F.col("last_delete"))))
    live = rates.groupBy(*PAIR).agg(
        F.min_by(F.struct("seq", "ts"), "seq").alias("first"),
        F.max_by(F.struct("rating", "ts"), "seq").alias("last"))
    return (touched.join(deletes, PAIR, "left").join(live, PAIR, "left")
            .select(*PAIR, "last_delete", F.col("first.seq").alias("first_seq"), F.col("first.ts").alias("first_ts"),
                    F.col("last.rating").alias("last_rating"), F.col("last.ts").alias("last_ts")))


def apply_rating_effects(snapshot: DataFrame, effects: DataFrame, base_row_id: int) -> DataFrame:
    """Next ratings table from a one-row-per-pair snapshot and per-pair effects.

    A surviving pair that was never deleted keeps row_id and created_at; a pair
    that is new or re-created after a delete gets ``base_row_id + seq`` of its
    first rate, which is unique and above every earlier row id.
    """
    cols = ["row_id", "user_id", "item_id", "rating", "created_at", "updated_at"]
    untouched = snapshot.join(effects.select(*PAIR), PAIR, "left_anti").select(*cols)
    old = snapshot.select(*PAIR, F.col("row_id").alias("old_row_id"), F.col("created_at").alias("old_created"))
    live = effects.filter(F.col("last_ts").isNotNull() | F.col("first_seq").isNotNull()).join(old, PAIR, "left")
    keep_old = F.col("last_delete").isNull() & F.col("old_row_id").isNotNull()
    changed = live.select(
        F.when(keep_old, F.col("old_row_id")).otherwise(F.lit(base_row_id) + F.col("first_seq")).alias("row_id"),
        *PAIR, F.col("last_rating").alias("rating"),
        F.when(keep_old, F.col("old_created")).otherwise(F.col("first_ts")).alias("created_at"),
        F.col("last_ts").alias("updated_at"))
    return untouched.unionByName(changed)


# ---- search history -----------------------------------------------------------

HISTORY_KEY = ["user_key", "hit_id"]


def search_history_events(log: DataFrame) -> DataFrame:
    """Per-entry events of the search log: (user_key, hit_id, seq, ts, kind, search_type).

    A search adds its first hit, unless its query is blank or it has no hits;
    a delete removes ``target_id``.
    """
    adds = (log.filter((F.col("op") == "search") & ~is_blank("query") & (F.size("hit_ids") > 0))
            .select("user_key", F.try_element_at("hit_ids", F.lit(1)).alias("hit_id"), "seq", "ts", F.lit("add").alias("kind"),
                    "search_type"))
    deletes = (log.filter((F.col("op") == "delete") & F.col("target_id").isNotNull())
               .select("user_key", F.col("target_id").alias("hit_id"), "seq", "ts", F.lit("delete").alias("kind"),
                       F.lit(None).cast("string").alias("search_type")))
    return adds.filter(F.col("hit_id").isNotNull()).unionByName(deletes)


def history_effects(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per (user_key, hit_id): the entry that stands after all events, if any.

    The first add after the last delete wins (later adds of a held id do nothing).
    Entries are keyed by id alone, so a person and a movie with one id share an
    entry; pass ``keys=["user_key", "hit_id", "search_type"]`` to keep them
    apart.  A delete removes the id's entries whatever their type.
    Columns: user_key, hit_id, search_type, created_at, added_seq.
    """
    keys = keys or HISTORY_KEY
    deletes = events.filter(F.col("kind") == "delete").groupBy(*HISTORY_KEY).agg(F.max("seq").alias("last_delete"))
    adds = (events.filter(F.col("kind") == "add").join(deletes, HISTORY_KEY, "left")
            .filter(F.col("last_delete").isNull() | (F.col("seq") > F.col("last_delete"))))
    first = adds.groupBy(*keys).agg(F.min_by(F.struct("search_type", "ts", "seq"), "seq").alias("e"))
    return first.select(*HISTORY_KEY, F.col("e.search_type").alias("search_type"), F.col("e.ts").alias("created_at"),
                        F.col("e.seq").alias("added_seq"))


def history_details(history: DataFrame, movie_details: DataFrame, people: DataFrame) -> DataFrame:
    """Add title and image: catalog details for movies, people for persons."""
    movies = movie_details.select(F.col("item_id").alias("_mid"), F.col("title").alias("_mt"),
                                  F.col("poster_path").alias("_mi"))
    persons = people.select(F.col("person_id").alias("_pid"), F.col("name").alias("_pt"),
                            F.col("profile_path").alias("_pi"))
    is_movie = F.col("search_type") == "movie"
    joined = (history.join(movies, (F.col("hit_id") == F.col("_mid")) & is_movie, "left")
              .join(persons, (F.col("hit_id") == F.col("_pid")) & (F.col("search_type") == "person"), "left"))
    return joined.select("user_key", "hit_id", "search_type",
                         F.when(is_movie, F.col("_mt")).otherwise(F.col("_pt")).alias("title"),
                         F.when(is_movie, F.col("_mi")).otherwise(F.col("_pi")).alias("image"),
                         "created_at", "added_seq")
