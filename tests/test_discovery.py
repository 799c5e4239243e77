from collections import Counter

from sqlcheck import assert_same_rows, duck

from reelrank.operators import discovery as operators
from reelrank.plans import discovery as dv
from reelrank.plans import tables as tb


def test_search_catalog_matches_sql(spark, sf_small):
    got = dv.search_catalog(spark, sf_small).collect()
    want = duck(sf_small).sql(dv.SEARCH_CATALOG_SQL).fetchall()
    assert_same_rows(got, want)


def test_trending_approx_within_bounds(spark, sf_small):
    exact = {(r.week, r.item_id): r.users for r in
             duck(sf_small).sql(dv.TRENDING_ITEMS_WEEKLY_SQL.replace("WHERE rank <= 20", "")).fetchall()
             for r in [type("R", (), {"week": r[0], "item_id": r[1], "users": r[2]})]}
    top = {(w, i) for w, i, u, rank in duck(sf_small).sql(dv.TRENDING_ITEMS_WEEKLY_SQL).fetchall()}
    got = dv.trending_items_approx(spark, sf_small).collect()
    by_week = {}
    for r in got:
        assert abs(r.users - exact[(r.week, r.item_id)]) <= 0.05 * exact[(r.week, r.item_id)]
        by_week.setdefault(r.week, set()).add(r.item_id)
    weeks = {w for w, _ in top}
    for w in weeks:
        want = {i for ww, i in top if ww == w}
        cut = min(exact[(w, i)] for i in want)
        tied = {i for (ww, i), u in exact.items() if ww == w and u == cut}
        assert len(by_week.get(w, set()) & (want | tied)) >= min(18, len(want))


def test_featured_pick_matches_sql(spark, sf_small):
    got = dv.featured_pick_per_user(spark, sf_small).collect()
    want = duck(sf_small).sql(dv.FEATURED_PICK_SQL).fetchall()
    assert_same_rows(got, want)


def test_featured_pick_laws(spark, sf_small):
    picks = dv.featured_pick_per_user(spark, sf_small).collect()
    users = {r.user_key for r in tb.accepted_users(spark, sf_small).collect()}
    assert {r.user_key for r in picks} == users and len(picks) == len(users)
    trending = dv.trending_items_weekly(spark, sf_small).collect()
    latest = max(r.week for r in trending)
    cands = {r.item_id for r in trending if r.week == latest}
    assert all(r.item_id in cands for r in picks)
    again = {r.user_key: r.item_id for r in dv.featured_pick_per_user(spark, sf_small).collect()}
    assert again == {r.user_key: r.item_id for r in picks}


def test_featured_pick_is_uniform(spark):
    from reelrank.operators.discovery import featured_pick
    users = spark.range(20000).selectExpr("concat('user-', id) AS user_key")
    counts = Counter(r.item_id for r in featured_pick(users, list(range(1, 21)), 0).collect())
    assert set(counts) == set(range(1, 21))
    for c in counts.values():
        assert abs(c / 20000 - 1 / 20) <= 0.5 / 20


def test_sketched_users_exact_when_few_and_close_when_many(spark):
    from pyspark.sql import functions as F
    from reelrank.operators.discovery import trending_weekly_approx
    # item 1: 300 users, each repeated; item 2: 50,000 users; item 3: one user many times
    rows = (spark.range(0, 600).select(F.lit(1).alias("item_id"), (F.col("id") % 300).alias("user_id"))
            .unionByName(spark.range(0, 50000).select(F.lit(2).alias("item_id"), F.col("id").alias("user_id")))
            .unionByName(spark.range(0, 1000).select(F.lit(3).alias("item_id"), F.lit(7).cast("long").alias("user_id")))
            .withColumn("week", F.lit("2024-01-01").cast("date")).repartition(7))
    got = {r.item_id: r.users for r in trending_weekly_approx(rows).collect()}
    assert got[1] == 300 and got[3] == 1
    assert abs(got[2] - 50000) / 50000 < 0.05


def test_weeks_and_days_ignore_the_session_time_zone(spark):
    from pyspark.sql import functions as F
    from reelrank.functions.columns import utc_day, utc_monday
    # just before and after midnight UTC between a Sunday and a Monday, and before 1970
    df = spark.createDataFrame([(1704671999,), (1704672000,), (-1,)], "s long").select("s", F.timestamp_seconds("s").alias("ts"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            rows = df.select(utc_day("ts").cast("string"), utc_monday("ts").cast("string")).collect()
            assert [tuple(r) for r in rows] == [("2024-01-07", "2024-01-01"), ("2024-01-08", "2024-01-08"), ("1969-12-31", "1969-12-29")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_queries_of_common_words_meet_few_names(spark):
    names = spark.createDataFrame([("movie", 100 * a + b, ["the", f"a{a}", f"b{b}"]) for a in range(30) for b in range(30)],
                                  "search_type string, id long, words array<string>")
    queries = spark.createDataFrame([("movie", ["b2", "the", "a1"]), ("movie", ["a3", "a3"]), ("movie", ["a1", "a2"]), ("movie", ["the", "b40"])],
                                    "search_type string, qwords array<string>")
    found = operators.names_to_check(queries, names).collect()
    assert sorted((r.qwords[0], r.id) for r in found) == [("a3", 300 + b) for b in range(30)] + [("b2", 102)]
