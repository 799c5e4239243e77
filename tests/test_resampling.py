"""Error ranges of two models against plain resampling."""

import numpy as np
import pytest

from reelrank.operators.resampling import compare_errors

SCHEMA = "user_id long, stored double, new double"


def made_up(users, gain, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for user in range(users):
        miss = rng.normal(0, 1 + user % 3 / 2, rng.integers(1, 9))
        rows += [(user - 5, float(m), float(m * gain + rng.normal(0, 0.1))) for m in miss]
    return rows


def plain(rows, resamples=4000):
    ids = sorted({r[0] for r in rows})
    sums = np.array([[len(own), sum(r[1] ** 2 for r in own), sum(r[2] ** 2 for r in own)]
                     for own in ([r for r in rows if r[0] == u] for u in ids)])
    rng = np.random.default_rng(2)
    t = np.array([sums[rng.integers(0, len(ids), len(ids))].sum(axis=0) for _ in range(resamples)])
    stored, new = np.sqrt(t[:, 1] / t[:, 0]), np.sqrt(t[:, 2] / t[:, 0])
    return {name: np.percentile(e, [2.5, 97.5]) for name, e in (("stored", stored), ("new", new), ("difference", new - stored))}


@pytest.mark.parametrize("gain,replace", [(0.8, True), (1.0, False), (1.2, False)])
def test_ranges_match_plain_resampling(spark, gain, replace):
    rows = made_up(150, gain)
    got = {r.measure: r for r in compare_errors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    errors = np.sqrt(np.mean(np.square([r[1:] for r in rows]), axis=0))
    assert got["stored"].error == pytest.approx(errors[0]) and got["new"].error == pytest.approx(errors[1])
    assert got["difference"].error == pytest.approx(errors[1] - errors[0])
    for name, (low, high) in plain(rows).items():
        r = got[name]
        assert (r.ratings, r.users, r.replace) == (len(rows), 150, replace)
        assert abs(r.low - low) < 0.1 * (high - low) and abs(r.high - high) < 0.1 * (high - low)


def test_nothing_to_test(spark):
    got = compare_errors(spark.createDataFrame([], SCHEMA)).collect()
    assert sorted(r.measure for r in got) == ["difference", "new", "stored"]
    assert all((r.ratings, r.users, r.error, r.low, r.high, r.replace) == (0, 0, None, None, None, False) for r in got)
