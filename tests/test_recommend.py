import json
import os

import numpy as np
import pandas as pd
import pytest
from sqlcheck import assert_same_rows, duck

from reelrank.plans import recommend as rc


def _frames(data_dir):
    rows = pd.read_parquet(os.path.join(data_dir, "rating_rows.parquet"))
    uf = pd.read_parquet(os.path.join(data_dir, "user_factors.parquet"))
    itf = pd.read_parquet(os.path.join(data_dir, "item_factors.parquet"))
    return rows, uf, itf


def _fold_in_by_hand(data_dir, weighted):
    rows, uf, itf = _frames(data_dir)
    last = rows.sort_values("row_id").groupby(["user_id", "item_id"], as_index=False).last()
    last = last[last.rating.notna()]
    new = set(rows.user_id) - set(uf.id)
    vec = {int(i): np.asarray(f, dtype=np.float64) for i, f in zip(itf.id, itf.features)}
    out = {}
    for user, g in last[last.user_id.isin(new)].groupby("user_id"):
        g = g[g.item_id.isin(vec.keys())]
        if len(g) == 0:
            continue
        v = np.stack([vec[int(i)] for i in g.item_id])
        lam = 0.4 * (len(g) if weighted else 1)
        out[int(user)] = (np.linalg.solve(v.T @ v + lam * np.eye(v.shape[1]), v.T @ g.rating.to_numpy()), len(g))
    return out, rows, vec


@pytest.mark.parametrize("weighted", [False, True])
def test_fold_in_matches_numpy(spark, sf_small, weighted):
    want, _, _ = _fold_in_by_hand(sf_small, weighted)
    job = rc.fold_in_new_users_weighted if weighted else rc.fold_in_new_users
    got = {r.user_id: (np.array(r.features), r.n_used) for r in job(spark, sf_small).collect()}
    assert set(got) == set(want)
    for u, (f, n) in want.items():
        assert got[u][1] == n
        assert np.allclose(got[u][0], f, atol=1e-8)


def test_recommend_known_matches_sql(spark, sf_small):
    got = rc.recommend_known_users(spark, sf_small).collect()
    want = duck(sf_small).sql(rc.RECOMMEND_KNOWN_USERS_SQL).fetchall()
    assert_same_rows(got, want)


def test_recommend_new_matches_numpy(spark, sf_small):
    folded, rows, vec = _fold_in_by_hand(sf_small, False)
    universe = sorted(i for i in set(rows.item_id) if int(i) in vec)
    own = rows.groupby("user_id").item_id.apply(set).to_dict()
    want = []
    for u, (f, _) in folded.items():
        scored = [(round(float(f @ vec[int(i)]), 6), int(i), float(f @ vec[int(i)])) for i in universe
                  if i not in own[u]]
        scored.sort(key=lambda t: (-t[0], t[1]))
        want += [(u, i, s, r + 1) for r, (_, i, s) in enumerate(scored[:10])]
    got = rc.recommend_new_users(spark, sf_small).collect()
    assert_same_rows(got, want)


def test_recommend_all_is_known_plus_new(spark, sf_small):
    allr = rc.recommend_all_users(spark, sf_small)
    known = {tuple(r) for r in rc.recommend_known_users(spark, sf_small).collect()}
    new = {tuple(r) for r in rc.recommend_new_users(spark, sf_small).collect()}
    rows = allr.collect()
    assert {tuple(r[:4]) for r in rows if r.source == "known"} == known
    assert {tuple(r[:4]) for r in rows if r.source == "new"} == new


def test_json_export_round_trip(spark, sf_tiny):
    recs = rc.recommend_rows(*rc._tables(spark, sf_tiny)).collect()
    exported = {r.user_id: json.loads(r.scores) for r in rc.recommendations_json_export(spark, sf_tiny).collect()}
    by_user = {}
    for r in sorted(recs, key=lambda r: (r.user_id, r.rank)):
        by_user.setdefault(r.user_id, []).append((str(r.item_id), r.score))
    assert set(exported) == set(by_user)
    for u, items in by_user.items():
        assert list(exported[u].items()) == items
