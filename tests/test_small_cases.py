"""Small hand-built inputs with known answers, odd rows included."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from reelrank.functions.columns import long_date, surrogate_id, tokenize_tags
from reelrank.operators import catalog as cat
from reelrank.operators import changes as ch
from reelrank.operators import factors as fx
from reelrank.sources.tables import SCHEMAS


def _catalog(spark, rows):
    full = [(i, t, t, g, v, 10, a, lang, "", "/p.jpg", "/b.jpg", "2020-01-01", 1.0) for i, t, g, v, a, lang in rows]
    return spark.createDataFrame(full, SCHEMAS["film_catalog"])


def test_fold_in_small_case(spark):
    items = spark.createDataFrame([(10, [1.0, 0.0]), (20, [0.0, 1.0]), (30, [1.0, 1.0])],
                                  "id long, features array<float>")
    ratings = spark.createDataFrame([(1, 10, 3.5), (1, 20, 1.4), (1, 99, 5.0)], "user_id long, item_id long, rating double")
    (row,) = fx.fold_in(ratings, items, reg=0.4).collect()
    assert row.n_used == 2
    assert row.features == pytest.approx([2.5, 1.0])
    vec = spark.createDataFrame([(1, row.features)], "user_id long, features array<double>")
    exclude = ratings.select("user_id", "item_id")
    recs = fx.recommend(vec, items.select(F.col("id").alias("item_id"), "features"), exclude, 10).collect()
    assert [(r.item_id, round(r.score, 6)) for r in recs] == [(30, 3.5)]


def test_rmse_small_case(spark):
    df = spark.createDataFrame([(4.0, 3.0), (2.0, 5.0), (5.0, None)], "rating double, prediction double")
    (row,) = fx.rmse(df).collect()
    assert row.n == 2 and row.rmse == pytest.approx(math.sqrt(5))
    (empty,) = fx.rmse(df.limit(0)).collect()
    assert empty.n == 0 and empty.rmse == 0.0


T = [dt.datetime(2024, 1, d) for d in range(1, 6)]


def _apply(spark, log, snapshot=()):
    log_df = spark.createDataFrame(log, SCHEMAS["rating_log"])
    snap = spark.createDataFrame(list(snapshot), "row_id long, user_id long, item_id long, rating double, "
                                                 "created_at timestamp, updated_at timestamp")
    effects = ch.rating_pair_effects(ch.accepted_rating_changes(ch.rating_change_checks(log_df)))
    return [tuple(r) for r in ch.apply_rating_effects(snap, effects, 1000).collect()]


@pytest.mark.parametrize("log,want", [
    ([(1, T[0], 7, "5", "rate", 3.0), (2, T[1], 7, "5", "rate", 4.0)], [(1001, 7, 5, 4.0, T[0], T[1])]),
    ([(1, T[0], 7, "5", "rate", 3.0), (2, T[1], 7, "5", "delete", None)], []),
    ([(1, T[0], 7, "5", "rate", 3.0), (2, T[1], 7, "5", "delete", None), (3, T[2], 7, "5", "rate", 5.0)],
     [(1003, 7, 5, 5.0, T[2], T[2])]),
    ([(1, T[0], 7, "5", "delete", None)], []),
    # a late change (lower seq, later arrival) still takes its place; repeats count once
    ([(3, T[2], 7, " 5 ", "rate", 5.0), (1, T[0], 7, "5", "rate", 3.0), (1, T[0], 7, "5", "rate", 3.0)],
     [(1001, 7, 5, 5.0, T[0], T[2])]),
])
def test_rating_change_cases(spark, log, want):
    assert _apply(spark, log) == want


def test_rating_changes_keep_row_id_and_created(spark):
    snap = [(9, 7, 5, 2.0, T[0], T[0])]
    got = _apply(spark, [(4, T[3], 7, "5", "rate", 0.0)], snap)
    assert got == [(9, 7, 5, 0.0, T[0], T[3])]


def test_quarantine_reasons(spark):
    # made-up malformed changes
    log = spark.createDataFrame([
        (1, T[0], 7, "5", "upsert", 3.0), (2, T[0], 7, "undefined", "rate", 3.0), (3, T[0], 7, "", "delete", None),
        (4, T[0], 7, "5", "rate", None), (5, T[0], 7, "5", "rate", 5.5), (6, T[0], 7, "5", "rate", 2.25),
        (7, T[0], 7, "5", "rate", -0.5), (8, T[0], 7, "5", "rate", 0.0), (9, T[0], 7, "99999999999999999999", "rate", 1.0),
        (10, T[0], 7, "5", "delete", 9.0)], SCHEMAS["rating_log"])
    got = {r.seq: r.reason for r in ch.rating_change_checks(log).collect()}
    assert got == {1: "bad_op", 2: "bad_item_id", 3: "bad_item_id", 4: "missing_rating", 5: "rating_out_of_range",
                   6: "rating_out_of_range", 7: "rating_out_of_range", 8: None, 9: "bad_item_id", 10: None}


def _history(spark, rows):
    log = spark.createDataFrame(rows, SCHEMAS["search_log"])
    return [(r.hit_id, r.search_type, r.created_at) for r in
            ch.history_effects(ch.search_history_events(log)).collect()]


def test_search_history_cases(spark):
    def add(seq, t, kind, hits, q="x"):
        return (seq, T[t], "u", "search", kind, q, hits, None)

    def dele(seq, t, target):
        return (seq, T[t], "u", "delete", None, None, None, target)

    assert _history(spark, [add(1, 0, "movie", [7, 8]), add(2, 1, "person", [7])]) == [(7, "movie", T[0])]
    assert _history(spark, [add(1, 0, "movie", [7]), dele(2, 1, 7), add(3, 2, "person", [7])]) == [(7, "person", T[2])]
    assert _history(spark, [add(1, 0, "movie", []), add(2, 1, "movie", [5], "   "), dele(3, 2, 9)]) == []


def test_scalars(spark):
    row = spark.createDataFrame([("a,,b,", "abc", dt.date(2024, 1, 5))], "g string, k string, d date").select(
        tokenize_tags("g").alias("t"), surrogate_id("k").alias("i"), long_date("d").alias("l")).first()
    assert row.t == ["a", "", "b", ""] and row.i == 151000329 and row.l == "January 5, 2024"


def test_csv_round_trip_with_quotes(spark, tmp_path):
    from reelrank.sources.files import csv_scan, csv_sink
    # made-up catalog rows with quotes and commas inside fields
    df = spark.createDataFrame([(1, 'The "Big" One', "Drama, Crime"), (2, "Plain", None)],
                               "id long, title string, genres string")
    csv_sink(df, str(tmp_path / "cat"))
    back = csv_scan(spark, str(tmp_path / "cat"), "id long, title string, genres string")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    inferred = csv_scan(spark, str(tmp_path / "cat"))
    assert inferred.columns == ["id", "title", "genres"]


def test_row_counts(spark):
    from reelrank.operators.ratings import row_counts
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "split string")
    assert {r.split: r.rows for r in row_counts(df, ["split"]).collect()} == {"a": 2, "b": 1}
    assert row_counts(df).first().rows == 3


def test_account_admission_rules(spark):
    from reelrank.operators.accounts import admit_accounts, last_logins
    # made-up signups: an incomplete row, a taken name, a taken email (case matters), and a row whose
    # name is claimed by an earlier complete row that was itself rejected for its email
    t = [dt.datetime(2024, 1, 1, h) for h in range(8)]
    rows = [("k1", "ann", "a@x", None, True, t[0]), ("k2", "", "b@x", None, True, t[1]),
            ("k3", "ann", "c@x", None, True, t[2]), ("k4", "bob", "a@x", None, True, t[3]),
            ("k5", "bob", "d@x", None, True, t[4]), ("k6", "cy", "A@x", None, True, t[5])]
    got = {r.user_key: (r.accepted, r.reject_reason) for r in
           admit_accounts(spark.createDataFrame(rows, SCHEMAS["accounts"])).collect()}
    assert got == {"k1": (True, None), "k2": (False, "missing_field"), "k3": (False, "username_taken"),
                   "k4": (False, "email_taken"), "k5": (False, "username_taken"), "k6": (True, None)}
    users = admit_accounts(spark.createDataFrame(rows, SCHEMAS["accounts"])).filter("accepted")
    logins = spark.createDataFrame([(1, t[6], "a@x", True), (2, t[7], "a@x", False), (3, t[7], "A@x ", True)],
                                   SCHEMAS["logins"])
    last = {r.user_key: (r.last_login, r.logins) for r in last_logins(users, logins).collect()}
    assert last == {"k1": (t[6], 1), "k6": (t[5], 0)}


def test_history_keyed_by_type_keeps_both_entries(spark):
    log = spark.createDataFrame([(1, T[0], "u", "search", "movie", "x", [7], None),
                                 (2, T[1], "u", "search", "person", "x", [7], None)], SCHEMAS["search_log"])
    typed = ch.history_effects(ch.search_history_events(log), ["user_key", "hit_id", "search_type"])
    assert sorted(r.search_type for r in typed.collect()) == ["movie", "person"]
    log2 = log.unionByName(spark.createDataFrame([(3, T[2], "u", "delete", None, None, None, 7)], SCHEMAS["search_log"]))
    assert ch.history_effects(ch.search_history_events(log2), ["user_key", "hit_id", "search_type"]).count() == 0
