"""Change-log merges against a row-by-row replay of random logs."""

import datetime as dt
import random

import pytest

from reelrank.operators import changes as ch
from reelrank.sources.tables import SCHEMAS

BASE = 1000
T0 = dt.datetime(2024, 1, 1)


def _random_log(rng, n):
    rows, seqs = [], rng.sample(range(1, 10 * n), n)
    for seq in seqs:
        user, item = rng.randint(1, 3), rng.randint(1, 4)
        op = rng.choice(["rate", "rate", "delete"])
        rating = rng.choice([0.0, 0.5, 3.0, 4.5, 5.0]) if op == "rate" else None
        rows.append((seq, T0 + dt.timedelta(minutes=seq + rng.randint(-3000, 0)), user, str(item), op, rating))
    rows += rng.sample(rows, n // 5)  # deliveries repeated
    rng.shuffle(rows)
    return rows


def _replay(snapshot, log):
    table = {(u, i): dict(row_id=r, rating=x, created=c, updated=d) for r, u, i, x, c, d in snapshot}
    seen = set()
    for seq, ts, user, item, op, rating in sorted(log):
        if seq in seen:
            continue
        seen.add(seq)
        key = (user, int(item))
        if op == "delete":
            table.pop(key, None)
        elif key in table:
            table[key].update(rating=rating, updated=ts)
        else:
            table[key] = dict(row_id=BASE + seq, rating=rating, created=ts, updated=ts)
    return sorted((v["row_id"], u, i, v["rating"], v["created"], v["updated"]) for (u, i), v in table.items())


@pytest.mark.parametrize("seed", range(4))
def test_rating_merge_equals_replay(spark, seed):
    rng = random.Random(seed)
    snapshot = [(r, u, i, 2.0, T0, T0) for r, (u, i) in enumerate([(1, 1), (2, 2), (3, 3)], start=1)]
    log = _random_log(rng, 40)
    snap_df = spark.createDataFrame(snapshot, "row_id long, user_id long, item_id long, rating double, "
                                              "created_at timestamp, updated_at timestamp")
    effects = ch.rating_pair_effects(ch.accepted_rating_changes(
        ch.rating_change_checks(spark.createDataFrame(log, SCHEMAS["rating_log"]))))
    got = sorted(tuple(r) for r in ch.apply_rating_effects(snap_df, effects, BASE).collect())
    assert got == _replay(snapshot, log)


def _replay_history(log):
    hist = {}
    for seq, ts, user, op, kind, query, hits, target in sorted(log, key=lambda r: r[0]):
        if op == "delete":
            hist.pop((user, target), None)
        elif query and query.strip() and hits:
            hist.setdefault((user, hits[0]), (kind, ts, seq))
    return sorted((u, h, k, t, s) for (u, h), (k, t, s) in hist.items())


@pytest.mark.parametrize("seed", range(4))
def test_history_equals_replay(spark, seed):
    rng = random.Random(seed)
    log = []
    for seq in rng.sample(range(1, 400), 60):
        user = rng.choice(["a", "b"])
        if rng.random() < 0.3:
            log.append((seq, T0, user, "delete", None, None, None, rng.randint(1, 4)))
        else:
            hits = [rng.randint(1, 4) for _ in range(rng.randint(0, 3))]
            log.append((seq, T0 + dt.timedelta(seconds=seq), user, "search", rng.choice(["movie", "person"]),
                        rng.choice(["q", " ", "Q w"]), hits, None))
    df = spark.createDataFrame(log, SCHEMAS["search_log"])
    got = sorted(tuple(r) for r in ch.history_effects(ch.search_history_events(df)).collect())
    assert got == _replay_history(log)
