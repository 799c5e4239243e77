"""Trending items over spans of days, answered from stored daily summaries."""

import datetime as dt

from pyspark.sql import functions as F
from sqlcheck import duck

from reelrank.plans import discovery, tables


def exact(con, days):
    return con.sql(f"""
        WITH rates AS (SELECT CAST(ts AS DATE) AS day, item_id, user_id FROM ({tables.ACCEPTED_CHANGES_SQL}) WHERE op = 'rate'),
        span AS (SELECT max(day) - {days - 1} AS first_day FROM rates)
        SELECT first_day, item_id, count(DISTINCT user_id) AS users FROM rates, span WHERE day >= first_day
        GROUP BY ALL ORDER BY users DESC, item_id LIMIT 20""").fetchall()


def check(spark, home):
    got = discovery.trending_items_any_period(spark, home).collect()
    con = duck(home)
    for days in discovery.TRENDING_SPANS:
        want = exact(con, days)
        rows = sorted((r for r in got if r.days == days), key=lambda r: r.rank)
        assert [(r.first_day, r.item_id, r.users) for r in rows] == want
        assert [r.rank for r in rows] == list(range(1, len(want) + 1))


def test_spans_match_exact_counts(spark, sf_small):
    check(spark, sf_small)


def test_only_changed_days_are_counted_anew(spark, sf_tiny, tmp_path):
    home = str(tmp_path)
    log = spark.read.parquet(f"{sf_tiny}/rating_log.parquet").coalesce(1)
    log.write.parquet(f"{home}/rating_log.parquet")
    count = lambda: discovery.trending_items_any_period(spark, home).collect()
    count()
    store = discovery.update_audiences(spark, home)
    assert store.latest()["batch_id"] == 0  # a second run adds nothing
    late = log.filter("op = 'rate'").orderBy("ts").limit(1).withColumns(
        {"seq": F.lit(10**9).cast("long"), "user_id": F.lit(7).cast("long"), "item_id": F.lit("5"), "rating": F.lit(4.0)})
    late.write.mode("append").parquet(f"{home}/rating_log.parquet")
    store = discovery.update_audiences(spark, home)
    assert store.latest()["batch_id"] == 1
    assert store.read("audiences").filter("batch = 1").select("day").distinct().count() == 1
    rebuilt = discovery.stored_audiences({name: store.read(name) for name in discovery.AUDIENCES})["audiences"]
    assert rebuilt.select("day", "item_id").distinct().count() == rebuilt.count()
    assert rebuilt.filter("item_id = 5").filter(F.col("day") == late.first().ts.date()).count() == 1


def test_users_of_several_days_count_once(spark):
    day = dt.datetime(2024, 2, 28, 23, 59)
    rows = [(day + dt.timedelta(days=i), user, 1, "rate") for i in range(3) for user in range(5)] + [(day, 9, 2, "rate"), (day, 9, 3, "delete")]
    changes = spark.createDataFrame(rows, "ts timestamp, user_id long, item_id long, op string")
    got = discovery.dv.trending_over_spans(discovery.dv.daily_audiences(changes), (1, 3)).collect()
    assert sorted(map(tuple, got)) == [(1, dt.date(2024, 3, 1), 1, 5, 1), (3, dt.date(2024, 2, 28), 1, 5, 1), (3, dt.date(2024, 2, 28), 2, 1, 2)]
    empty = discovery.dv.daily_audiences(changes.limit(0))
    assert discovery.dv.trending_over_spans(empty, (7,)).collect() == []
