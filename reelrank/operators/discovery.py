"""Catalog discovery: search, trending lists, featured picks and trailer lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import is_blank, unit_hash, utc_day, utc_monday
from reelrank.operators.ranking import top_k_per_key
from reelrank.session import ensure_checkpoint_dir


def words(c) -> F.Column:
    """Lower-cased (Unicode) words split on white space, empty pieces removed."""
    return F.filter(F.split(F.lower(c), r"(?U)\s+"), lambda w: w != "")


def search_names(movie_titles: DataFrame, people: DataFrame) -> DataFrame:
    """Searchable names: (search_type, id, words) for movies and people."""
    movies = movie_titles.select(F.lit("movie").alias("search_type"), F.col("item_id").alias("id"),
                                 words("title").alias("words"))
    persons = people.select(F.lit("person").alias("search_type"), F.col("person_id").alias("id"),
                            words("name").alias("words"))
    return movies.unionByName(persons).filter(F.size("words") > 0)


def word_pairs(names: DataFrame) -> DataFrame:
    """(search_type, id, word, other) for every two distinct words of a name, ``word`` first in the alphabet, and each word with itself."""
    each = names.select("search_type", "id", F.array_distinct("words").alias("words")).select("*", F.explode("words").alias("word"))
    return each.select("search_type", "id", "word", F.explode(F.filter("words", lambda w: w >= F.col("word"))).alias("other"))


def _two_rarest(word: str) -> list[F.Column]:
    """Of a query's words and their ``df``, the two in the fewest names as ``word`` and ``other``, in alphabetical order; a lone word twice."""
    by_df = F.array_sort(F.collect_list(F.struct("df", word)))[word]
    pair = F.array_sort(F.slice(by_df, 1, 2))
    return [F.element_at(pair, 1).alias("word"), F.element_at(pair, -1).alias("other")]


def names_to_check(queries: DataFrame, names: DataFrame) -> DataFrame:
    """(search_type, qwords, id) of the names that hold the two rarest words of a query (search_type, qwords)."""
    name_words = names.select("search_type", "id", F.explode(F.array_distinct("words")).alias("word"))
    df = name_words.groupBy("search_type", "word").agg(F.count(F.lit(1)).alias("df"))
    qw = queries.select("search_type", "qwords", F.explode(F.array_distinct("qwords")).alias("word"))
    rarest = (qw.join(df, ["search_type", "word"], "left")
              .groupBy("search_type", "qwords")
              .agg(F.count_if(F.col("df").isNull()).alias("missing"), *_two_rarest("word"))
              .filter(F.col("missing") == 0).drop("missing"))
    return rarest.join(word_pairs(names), ["search_type", "word", "other"]).select("search_type", "qwords", "id")


def search_catalog(searches: DataFrame, names: DataFrame, k: int = 20, shown: DataFrame | None = None) -> DataFrame:
    """Up to ``k`` ranked hits per search: every query word must be a word of the name.

    Searches are first reduced to distinct (type, word list) queries, so a query
    typed by many users is answered once.  Each distinct query is joined to the
    names containing its two rarest words only (an inverted index of word pairs),
    then checked for the remaining words: few names share two words, however many
    hold each of them.  Match classes: exact (same word list), prefix (name starts with the
    query's words), words (all present).  Answers (at most ``k`` per query) are
    then joined back to the searches.

    ``shown`` (search_type, hit_id and any further columns) adds its columns to
    the ranked hits and hides those it lacks; ranks stay as they were.
    """
    q = (searches.filter((F.col("op") == "search") & ~is_blank("query"))
         .select("seq", "search_type", words("query").alias("qwords")))
    distinct = q.select("search_type", "qwords").distinct()
    cands = names_to_check(distinct, names)
    checked = (cands.join(names, ["search_type", "id"])
               .filter(F.size(F.array_except("qwords", "words")) == 0))
    prefix = F.slice("words", 1, F.size("qwords")) == F.col("qwords")
    match = (F.when(F.col("words") == F.col("qwords"), F.lit("exact"))
             .when(prefix, F.lit("prefix")).otherwise(F.lit("words")))
    scored = checked.select("search_type", "qwords", F.col("id").alias("hit_id"), match.alias("match"))
    order_key = F.when(F.col("match") == "exact", 0).when(F.col("match") == "prefix", 1).otherwise(2)
    answers = top_k_per_key(scored, ["search_type", "qwords"], [order_key.asc(), F.col("hit_id").asc()], k)
    extra = []
    if shown is not None:
        answers = answers.join(shown, ["search_type", "hit_id"])
        extra = [c for c in shown.columns if c != "hit_id"]
    return (q.join(answers, ["search_type", "qwords"])
            .select("seq", "hit_id", "rank", "match", *extra))


# ---- search that forgives misspelled words ------------------------------------

def allowed_errors(word: F.Column) -> F.Column:
    """Edits that a query word may be away from a name's word: none up to 3 characters, 1 up to 7, else 2."""
    return F.when(F.length(word) <= 3, 0).when(F.length(word) <= 7, 1).otherwise(2)


def _with_one_deleted(word: F.Column) -> F.Column:
    """``word`` and all that is left of it without one of its characters."""
    return F.transform(F.sequence(F.lit(0), F.length(word)), lambda i: F.when(i == 0, word).otherwise(
        F.concat(F.substring(word, 1, i - 1), F.substring(word, i + 1, F.length(word)))))


def _key(kind: F.Column, piece: F.Column) -> F.Column:
    return F.struct(kind.cast("int").alias("kind"), piece.alias("piece"))


def _index_keys(word: F.Column) -> F.Column:
    """Where a name's word is found: words that differ in one edit share a word with at most one character
    deleted from each; of words cut into three parts, two edits leave a part as it was."""
    n, third = F.length(word), F.floor(F.length(word) / 3).cast("int")
    deleted = F.transform(_with_one_deleted(word), lambda w: _key(F.lit(0), w))
    parts = F.transform(F.sequence(F.lit(0), F.lit(2)), lambda i: _key(
        3 * n + i, F.substring(word, i * third + 1, F.when(i == 2, n).otherwise(third))))
    return F.concat(F.when(n <= 8, deleted).otherwise(F.array().cast("array<struct<kind:int,piece:string>>")),
                    F.when(n >= 6, parts).otherwise(F.array().cast("array<struct<kind:int,piece:string>>")))


def _query_keys(word: F.Column) -> F.Column:
    """All keys under which words within the allowed edits of ``word`` are indexed."""
    n = F.length(word)

    def parts(length: F.Column) -> F.Column:
        third = F.floor(length / 3).cast("int")
        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(2)), lambda i: F.transform(
            # what stands before a part may have lost or gained two characters
            F.sequence(F.greatest(i * third - 1, F.lit(1)), i * third + 3),
            lambda at: _key(3 * length + i, F.substring(word, at, F.when(i == 2, length - 2 * third).otherwise(third))))))

    long_word = F.array_distinct(F.flatten(F.transform(F.sequence(n - 2, n + 2), parts)))
    short_word = F.transform(F.when(n <= 3, F.array(word)).otherwise(_with_one_deleted(word)), lambda w: _key(F.lit(0), w))
    return F.when(n <= 7, short_word).otherwise(long_word)


def similar_words(asked: DataFrame, known: DataFrame) -> DataFrame:
    """(search_type, qword, word, df) for all ``known`` words (search_type, word, df) within the allowed edits of an asked one."""
    left = asked.select("search_type", "qword", F.explode(_query_keys(F.col("qword"))).alias("key"))
    right = known.select("search_type", "word", "df", F.explode(_index_keys(F.col("word"))).alias("key"))
    near = F.levenshtein("qword", "word", 2).between(0, allowed_errors(F.col("qword")))
    return left.join(right, ["search_type", "key"]).filter(near).select("search_type", "qword", "word", "df").distinct()


def similar_names_to_check(queries: DataFrame, names: DataFrame) -> DataFrame:
    """As ``names_to_check``, with words within the allowed edits of the query's."""
    name_words = names.select("search_type", "id", F.explode(F.array_distinct("words")).alias("word"))
    known = name_words.groupBy("search_type", "word").agg(F.count(F.lit(1)).alias("df"))
    asked = queries.select("search_type", "qwords", F.explode(F.array_distinct("qwords")).alias("qword"))
    ensure_checkpoint_dir(queries.sparkSession)
    similar = similar_words(asked.select("search_type", "qword").distinct(), known).checkpoint(eager=True)
    found = similar.groupBy("search_type", "qword").agg(F.sum("df").alias("df"))
    rarest = (asked.join(found, ["search_type", "qword"], "left").groupBy("search_type", "qwords")
              .agg(F.count_if(F.col("df").isNull()).alias("missing"), *_two_rarest("qword"))
              .filter("missing = 0").select("search_type", "qwords", F.col("word").alias("first"), F.col("other").alias("second")))
    like_first, like_second = (similar.select("search_type", F.col("qword").alias(asked_word), F.col("word").alias(f"like_{asked_word}"))
                               for asked_word in ("first", "second"))
    # both words may be like the same word of a name
    spelled = (rarest.select("search_type", "first", "second").distinct()
               .join(like_first, ["search_type", "first"]).join(like_second, ["search_type", "second"])
               .filter("first <> second OR like_first = like_second")
               .select("search_type", "first", "second", F.least("like_first", "like_second").alias("word"),
                       F.greatest("like_first", "like_second").alias("other")))
    holding = spelled.join(word_pairs(names), ["search_type", "word", "other"]).select("search_type", "first", "second", "id").distinct()
    return rarest.join(holding, ["search_type", "first", "second"]).select("search_type", "qwords", "id")


def search_with_typos(searches: DataFrame, names: DataFrame, k: int = 20) -> DataFrame:
    """Up to ``k`` ranked hits per search, also when its words are misspelled: (seq, rank, hit_id, errors).

    A name matches when every query word is within its allowed edits of one of the name's words; ``errors`` adds
    up the least edits.  Hits without errors come first, in the order of ``search_catalog``, then others by errors
    and id.  Misspelled words are looked up in an index of the names' distinct words; each distinct query then
    meets only the names that hold words like its two rarest ones.
    """
    q = (searches.filter((F.col("op") == "search") & ~is_blank("query"))
         .select("seq", "search_type", words("query").alias("qwords")))
    distinct = q.select("search_type", "qwords").distinct()
    cands = similar_names_to_check(distinct, names)

    def least(word: F.Column) -> F.Column:
        edits = F.transform("words", lambda w: F.levenshtein(word, w, 2))
        return F.array_min(F.filter(edits, lambda e: e.between(0, allowed_errors(word))))

    errors = F.aggregate("qwords", F.lit(0), lambda total, word: total + least(word))
    prefix = F.slice("words", 1, F.size("qwords")) == F.col("qwords")
    order = F.when(F.col("errors") > 0, 0).when(F.col("words") == F.col("qwords"), 0).when(prefix, 1).otherwise(2)
    scored = (cands.join(names, ["search_type", "id"]).withColumn("errors", errors).filter("errors is not null")
              .select("search_type", "qwords", F.col("id").alias("hit_id"), "errors", order.alias("_order")))
    answers = top_k_per_key(scored, ["search_type", "qwords"], [F.col("errors"), F.col("_order"), F.col("hit_id")], k)
    return q.join(answers, ["search_type", "qwords"]).select("seq", "rank", "hit_id", "errors")


def weekly_activity(accepted: DataFrame) -> DataFrame:
    """Rate changes with the Monday (UTC) of their ``ts`` week: (week, item_id, user_id)."""
    return (accepted.filter(F.col("op") == "rate")
            .select(utc_monday("ts").alias("week"), "item_id", "user_id"))


def trending_weekly(activity: DataFrame, k: int = 20) -> DataFrame:
    """Per week the ``k`` items with the most distinct users (ties by item id)."""
    per_user = activity.select("week", "item_id", "user_id").distinct()
    counts = per_user.groupBy("week", "item_id").agg(F.count(F.lit(1)).alias("users"))
    return top_k_per_key(counts, "week", [F.col("users").desc(), F.col("item_id").asc()], k).select(
        "week", "item_id", "users", "rank")


def trending_weekly_approx(activity: DataFrame, k: int = 20, log_nominal: int = 14) -> DataFrame:
    """As ``trending_weekly`` with distinct users estimated by a theta sketch per week and item.

    Sketches keep up to ``2 ** log_nominal`` hashes each and merge before the shuffle: exact for smaller
    counts, about 0.8% off for larger ones by default.
    """
    counts = activity.groupBy("week", "item_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", log_nominal)).cast("bigint").alias("users"))
    return top_k_per_key(counts, "week", [F.col("users").desc(), F.col("item_id").asc()], k).select(
        "week", "item_id", "users", "rank")


def daily_audiences(accepted: DataFrame, log_nominal: int = 14) -> DataFrame:
    """A theta sketch of the users who rated each item on each UTC day: (day, item_id, users)."""
    return (accepted.filter(F.col("op") == "rate").groupBy(utc_day("ts").alias("day"), "item_id")
            .agg(F.theta_sketch_agg("user_id", log_nominal).alias("users")))


def trending_over_spans(audiences: DataFrame, spans: Sequence[int], k: int = 20, log_nominal: int = 14) -> DataFrame:
    """The ``k`` items with the most distinct users in each of the last ``spans`` days: (days, first_day, item_id, users, rank).

    Every span ends with the latest day of ``audiences``.  Sketches of a span's days are merged, so a user who is
    active on several days counts once; counts are exact up to ``2 ** log_nominal`` users, later about 0.8% off.
    """
    latest = audiences.agg(F.max("day").alias("latest"))  # one row
    dated = audiences.crossJoin(F.broadcast(latest))
    covering = F.filter(F.array(*map(F.lit, spans)), lambda days: F.date_add("day", days) > F.col("latest"))
    counts = (dated.select(F.explode(covering).alias("days"), "latest", "item_id", "users").groupBy("days", "latest", "item_id")
              .agg(F.theta_sketch_estimate(F.theta_union_agg("users", log_nominal)).cast("bigint").alias("users")))
    return top_k_per_key(counts, "days", [F.col("users").desc(), F.col("item_id").asc()], k).select(
        "days", F.date_add("latest", 1 - F.col("days")).alias("first_day"), "item_id", "users", "rank")


def featured_pick(users: DataFrame, candidates: list[int], seed: int = 0) -> DataFrame:
    """One candidate per user, uniform and reproducible from (seed, user_key).

    ``candidates`` is a short ranked list (a top-k report), used as a literal.
    """
    if not candidates:
        return users.select("user_key", F.lit(None).cast("bigint").alias("item_id")).limit(0)
    pool = F.array(*[F.lit(int(c)).cast("bigint") for c in candidates])
    idx = F.floor(unit_hash(seed, "user_key") * F.lit(len(candidates))).cast("int")
    return users.select("user_key", F.element_at(pool, idx + 1).alias("item_id"))


def item_videos(item_ids: DataFrame, trailers: DataFrame) -> DataFrame:
    """Ordered distinct trailer keys of each item (empty list when none)."""
    vids = (trailers.dropDuplicates().groupBy("item_id")
            .agg(F.array_sort(F.collect_list(F.struct("position", "video_key"))).alias("_v")))
    return (item_ids.join(vids, "item_id", "left")
            .select("item_id", F.coalesce(F.col("_v.video_key"), F.array().cast("array<string>")).alias("videos")))
