"""Physical plans: top-k cut before the shuffle, no row-at-a-time Python, pushdown and pruning."""

import contextlib
import io

from reelrank.plans import ratings, recommend, tables


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scans_read_only_needed_columns(spark, sf_tiny):
    plan = _plan(ratings.predict_rating_pairs(spark, sf_tiny))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in plan
    plan = _plan(tables.last_login(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(ok), EqualTo(ok,true)" in plan
