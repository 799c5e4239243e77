"""Blocked scoring and distributed ranking against plain computations."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrank.operators.blocked import blocked_top_k
from reelrank.operators.ranking import rank_within_groups


def test_blocked_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    q = rng.integers(-2, 3, (37, 3)).astype(float)  # small integers: many exact ties
    c = rng.integers(-2, 3, (53, 3)).astype(float)
    excl = {(int(i), int(j)) for i, j in zip(rng.integers(0, 37, 300), rng.integers(0, 53, 300))}
    qdf = spark.createDataFrame([(i, q[i].tolist()) for i in range(37)], "id long, vals array<double>")
    cdf = spark.createDataFrame([(j, c[j].tolist()) for j in range(53)], "id long, vals array<double>")
    xdf = spark.createDataFrame(sorted(excl), "qid long, cid long")
    got = sorted(tuple(r) for r in blocked_top_k(qdf, cdf, 5, exclude=xdf, block_rows=8, candidate_block_rows=8,
                                                 chunk_rows=3).collect())
    want = []
    for i in range(37):
        scored = sorted(((round(float(q[i] @ c[j]), 6), j) for j in range(53) if (i, j) not in excl),
                        key=lambda t: (-t[0], t[1]))[:5]
        want += [(i, j, float(q[i] @ c[j]), r + 1) for r, (_, j) in enumerate(scored)]
    assert got == sorted(want)


def test_rank_within_groups_with_a_hot_key(spark):
    rng = np.random.default_rng(5)
    # one key holds most rows; order values repeat, item ids break ties
    rows = [(0 if rng.random() < 0.7 else int(rng.integers(1, 20)), int(rng.integers(0, 50)), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long, item long")
    order = [F.col("v").desc(), F.col("item").asc()]
    got = sorted(tuple(r) for r in rank_within_groups(df, "k", order, "pos", partitions=6,
                                                      max_group_rows=500).collect())
    plain = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert got == sorted(tuple(r) for r in plain.collect())


def test_identical_items_give_k_rows_each(spark):
    items = spark.range(3000).select("id", F.array(F.lit("a")).alias("keys"), F.array(F.lit(1.0)).alias("vals"))
    got = blocked_top_k(items, items, 20, exclude_self=True, sparse=True)
    assert got.count() == 60_000
    assert [r.cid for r in got.filter("qid = 5").orderBy("rank").collect()] == [*range(5), *range(6, 21)]


def test_exact_half_is_rounded_up_before_the_cut(spark):
    q = spark.createDataFrame([(1, [1.0])], "id long, vals array<double>")
    c = spark.createDataFrame([(9, [0.007813]), (5, [0.0078125])], "id long, vals array<double>")
    assert [r.cid for r in blocked_top_k(q, c, 1).collect()] == [5]


def test_numbers_and_ids_are_read_strictly(spark):
    from reelrank.functions.columns import is_blank, parse_number
    from reelrank.operators.changes import rating_change_checks
    df = spark.createDataFrame([(x,) for x in ("7.5", " .5 ", "7.5d", "0x1p3", "1e1", "NaN", "7.5\n")], "v string")
    assert [r[0] for r in df.select(parse_number("v")).collect()] == [7.5, 0.5, None, None, 10.0, None, None]
    log = spark.createDataFrame([(1, "12\n"), (2, " 12 ")], "seq long, item_id string").selectExpr(
        "seq", "timestamp_seconds(0) ts", "1L user_id", "item_id", "'delete' op", "cast(null as double) rating")
    assert {r.seq: r.reason for r in rating_change_checks(log).collect()} == {1: "bad_item_id", 2: None}
    assert spark.createDataFrame([("\u00a0\u3000 ",)], "q string").select(is_blank("q")).first()[0]


def test_one_user_equals_the_batch(spark, sf_small):
    from reelrank.plans import recommend
    everyone = recommend.recommend_rows(*recommend._tables(spark, sf_small)).persist()
    for source in ("known", "new"):
        user = everyone.filter(F.col("source") == source).agg(F.min("user_id")).first()[0]
        want = [(r.item_id, r.rank, round(r.score, 9), r.source) for r in everyone.filter(F.col("user_id") == user).orderBy("rank").collect()]
        got = [(r.item_id, r.rank, round(r.score, 9), r.source) for r in recommend.recommend_one_user(spark, sf_small, user).orderBy("rank").collect()]
        assert got == want
    everyone.unpersist()


def test_late_changes_reach_the_published_ratings(spark, sf_tiny, tmp_path):
    from reelrank.plans import tables
    log = spark.read.parquet(f"{sf_tiny}/rating_log.parquet")
    spark.read.parquet(f"{sf_tiny}/rating_rows.parquet").write.parquet(f"{tmp_path}/rating_rows.parquet")
    log.filter("seq % 5 != 0").write.parquet(f"{tmp_path}/rating_log.parquet")
    first = tables.apply_rating_changes(spark, str(tmp_path))
    assert tables.apply_rating_changes(spark, str(tmp_path)).inputFiles() == first.inputFiles()
    log.filter("seq % 5 = 0").write.mode("append").parquet(f"{tmp_path}/rating_log.parquet")
    again = sorted(map(tuple, tables.apply_rating_changes(spark, str(tmp_path)).collect()), key=repr)
    assert again == sorted(map(tuple, tables.merged_ratings(spark, str(tmp_path)).collect()), key=repr)
