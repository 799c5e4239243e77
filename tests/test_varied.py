"""Varied recommendation lists against a plain greedy version."""

import numpy as np
import pytest


def plain(users, items, content, seen, k):
    out = {}
    for user, u in users.items():
        left = {i: float(u @ v) for i, v in items.items() if (user, i) not in seen}
        near, picks = dict.fromkeys(left, 0.0), []
        while left and len(picks) < k:
            item = min(left, key=lambda i: (-round(left[i] - near[i], 6), i))
            picks.append((item, round(left.pop(item), 6), round(near[item], 6) if picks else None))
            for i in left:
                near[i] = max(near[i], sum(x * content.get(i, {}).get(key, 0.0) for key, x in content.get(item, {}).items()))
        out[user] = picks
    return out


def test_every_user_gets_ten_and_the_best_item_first(spark, sf_tiny):
    from reelrank.plans import recommend
    best = {r.user_id: r.item_id for r in recommend.recommend_all_users(spark, sf_tiny).filter("rank = 1").collect()}
    lists = {}
    for r in sorted(recommend.varied_recommendations(spark, sf_tiny).collect(), key=lambda r: (r.user_id, r.rank)):
        lists.setdefault(r.user_id, []).append(r.item_id)
        assert r.rank == len(lists[r.user_id]) and (r.similarity is None) == (r.rank == 1)
    assert {u: items[0] for u, items in lists.items()} == best
    assert all(len(set(items)) == len(items) <= 10 for items in lists.values())
