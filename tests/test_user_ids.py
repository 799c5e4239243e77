"""Stored user ids: unique, stable over batches, and the hash id wherever it is free."""

import datetime as dt
import hashlib

import pytest

from reelrank.operators.accounts import free_ids
from reelrank.plans import tables


def hash_id(key):
    return int(hashlib.md5(key.encode()).hexdigest()[:7], 16)


def mentioned(spark, home):
    columns = {"rating_import": "user_id", "rating_rows": "user_id", "rating_log": "user_id", "user_factors": "id"}
    return {name: {r[0] for r in spark.read.parquet(f"{home}/{name}.parquet").select(c).distinct().collect()}
            for name, c in columns.items()}


def check(spark, home, rows):
    accounts = sorted((r.created_at, r.user_key) for r in spark.read.parquet(f"{home}/accounts.parquet").collect())
    ids = {r.user_key: r for r in rows}
    assert len(ids) == len(rows) == len(accounts)
    assert len({r.user_id for r in rows}) == len(rows)
    others = mentioned(spark, home)
    seen = set()
    for _, key in accounts:
        r = ids[key]
        assert r.hash_id == hash_id(key)
        assert r.kept == (r.hash_id not in seen and r.hash_id not in others["rating_import"])
        if r.kept:
            assert r.user_id == r.hash_id
        else:
            assert 2**28 <= r.user_id < 2**31 and not any(r.user_id in known for known in others.values())
        seen.add(r.hash_id)


def test_ids_stay_when_accounts_arrive(spark, sf_tiny, tmp_path):
    home = str(tmp_path)
    for name in ("rating_import", "rating_rows", "rating_log", "user_factors", "accounts"):
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").write.parquet(f"{home}/{name}.parquet")
    accounts = spark.read.parquet(f"{home}/accounts.parquet")
    taken = accounts.orderBy("created_at").first()
    # an imported user holds an account's hash id
    imported = spark.read.parquet(f"{home}/rating_import.parquet")
    row = {**imported.first().asDict(), "user_id": hash_id(taken.user_key)}
    spark.createDataFrame([row], imported.schema).write.mode("append").parquet(f"{home}/rating_import.parquet")
    first = tables.assign_user_ids(spark, home).collect()
    check(spark, home, first)
    assert not next(r for r in first if r.user_key == taken.user_key).kept
    assert sorted(tables.assign_user_ids(spark, home).collect()) == sorted(first)

    # two made-up keys whose hash ids are equal
    seen, number = {}, 0
    while True:
        key = f"made-up-{number}"
        if hash_id(key) in seen:
            break
        seen[hash_id(key)], number = key, number + 1
    late = accounts.agg({"created_at": "max"}).first()[0] + dt.timedelta(days=40)
    new = [{**taken.asDict(), "user_key": k, "created_at": late} for k in (seen[hash_id(key)], key)]
    spark.createDataFrame(new, accounts.schema).write.mode("append").parquet(f"{home}/accounts.parquet")
    second = tables.assign_user_ids(spark, home).collect()
    check(spark, home, second)
    assert set(first) <= set(second)
    assert sorted(r.kept for r in second if r not in first) == [False, True]


def test_a_nearly_full_range_is_filled_and_a_full_one_fails(spark):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(6)], "user_key string")
    taken = spark.createDataFrame([(3,), (4,)], "user_id long")
    got = free_ids(keys, taken, first=1, last=12).collect()
    assert len({r.user_id for r in got}) == len({r.user_key for r in got}) == 6
    assert not {r.user_id for r in got} & {3, 4} and all(1 <= r.user_id <= 12 for r in got)
    with pytest.raises(OverflowError):
        free_ids(keys, taken, first=1, last=5, max_tries=3)
