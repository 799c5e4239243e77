"""Best candidates found through tiles against scoring every pair."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.operators import blocked


def plain(q, c, excluded, k):
    rounded = blocked.round_half_up(q @ c.T)
    rounded[excluded[:, 0], excluded[:, 1]] = -np.inf
    r, cc = blocked.best_columns(rounded, k)
    return sorted(zip(r.tolist(), cc.tolist(), rounded[r, cc].tolist()))


@pytest.mark.parametrize("width, places", [(6, 9), (6, 1), (1, 9), (1, 0)])
def test_tiles_find_the_same_as_all_pairs(width, places):
    rng = np.random.default_rng(width + places)
    q, c = rng.normal(size=(300, width)).round(places), rng.normal(size=(900, width)).round(places)
    q[:3] = 0
    excluded = np.unique(np.concatenate([rng.integers(0, [300, 900], (3000, 2)), [(7, i) for i in range(895)]]), axis=0)
    found = blocked.best_by_tiles(q, c, excluded, 10, tile_rows=16, chunk_rows=128)
    assert sorted(zip(*(column.tolist() for column in found))) == plain(q, c, excluded, 10)


def test_tiles_leave_most_candidates_out(monkeypatch):
    rng = np.random.default_rng(1)
    q, c, scored = rng.normal(size=(500, 8)), rng.normal(size=(20_000, 8)), []
    rounding = blocked.round_half_up
    monkeypatch.setattr(blocked, "round_half_up", lambda scores: scored.append(scores.size) or rounding(scores))
    blocked.best_by_tiles(q, c, np.zeros((0, 2), dtype=np.int64), 10)
    assert sum(scored) < q.shape[0] * c.shape[0] / 5


def test_bounds_grow_slower_than_the_candidates(monkeypatch):
    rng, counts, tiles_of = np.random.default_rng(3), [], blocked._tiles
    monkeypatch.setattr(blocked, "_tiles", lambda *args: counts.append(len(tiles_of(*args))) or tiles_of(*args))
    for n in (40_000, 160_000):
        blocked.best_by_tiles(rng.normal(size=(9, 4)), rng.normal(size=(n, 4)), np.zeros((0, 2), dtype=np.int64), 10)
    small, _, large, _ = counts
    assert large <= 2 * small


def test_scores_beyond_whole_numbers_are_left_to_the_plain_way():
    none = np.zeros((0, 2), dtype=np.int64)
    assert blocked.best_by_tiles(np.array([[1e30]]), np.array([[1.0]]), none, 1) is None
    assert blocked.best_by_tiles(np.array([[np.nan]]), np.array([[1.0]]), none, 1) is None


@pytest.mark.parametrize("sparse", [False, True])
def test_no_null_arrays_are_handed_to_python(spark, monkeypatch, sparse):
    def count_nulls(*_):
        def kernel(rows):
            import pyarrow as pa

            return pa.table({"qid": [rows["keys"].null_count + rows["vals"].null_count], "cid": [0], "score": [0.0], "rounded": [0.0]})

        return kernel

    monkeypatch.setattr(blocked, "_make_kernel", count_nulls)
    rows = spark.createDataFrame([(i, ["a"], [float(i)]) for i in range(9)], "id long, keys array<string>, vals array<double>")
    found = blocked.blocked_top_k(rows, rows, 3, exclude=rows.select(rows.id.alias("qid"), rows.id.alias("cid")), sparse=sparse)
    assert {r.qid for r in found.collect()} == {0}


def test_similar_items_found_through_tiles_are_those_of_all_pairs():
    rng = np.random.default_rng(2)
    sets = [sorted(rng.choice(20, 3, replace=False).tolist()) for _ in range(4000)]
    side = pa.table({"id": range(4000), "other": pa.nulls(4000, pa.int64()), "keys": [[f"t{t}" for t in s] for s in sets],
                     "vals": [[3 ** -0.5] * 3] * 4000})
    rows = pa.concat_tables([side.append_column("side", pa.array([n] * 4000)) for n in (0, 1)])
    found = blocked._make_kernel(5, True, True)(rows).to_pydict()
    m = np.zeros((4000, 20))
    for i, s in enumerate(sets):
        m[i, s] = 3 ** -0.5
    expected = plain(m, m, np.stack([np.arange(4000)] * 2, axis=1), 5)
    assert sorted(zip(found["qid"], found["cid"], found["rounded"])) == expected
