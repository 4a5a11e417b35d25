"""Approximate jobs against exact answers computed by DuckDB, within their bounds."""

import math
import os

import pytest

from reelwise.plans import sketches, titles
from tests.compare import duck
from tests.conftest import data_root

HISTORY = "(SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 0.5 AND 5.0)"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_distinct_raters_within_bounds(spark, folder):
    exact = dict(duck(folder).execute(
        f"SELECT item_id, count(DISTINCT user_id) FROM {HISTORY} GROUP BY item_id").fetchall())
    got = {r.item_id: r.n_raters_estimate for r in sketches.approx_distinct_raters_job(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[i] - n) / n for i, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
    assert all(abs(got[i] - n) <= 1 for i, n in exact.items() if n < 10)


def test_item_quantiles_within_rank_bounds(spark, folder):
    ratings = {}
    for item, rating in duck(folder).execute(f"SELECT item_id, rating FROM {HISTORY}").fetchall():
        ratings.setdefault(item, []).append(rating)
    rows = sketches.approx_item_rating_quantiles_job(spark, folder).collect()
    assert {r.item_id for r in rows} == set(ratings)
    for r in rows:
        values = sorted(ratings[r.item_id])
        n = len(values)
        assert r.n_ratings == n
        slack = max(0.01 * n, 1)
        for p, got in ((0.5, r.median_rating), (0.9, r.p90_rating)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_top_items_meet_share_bounds(spark, folder):
    con = duck(folder)
    total = con.execute(f"SELECT count(*) FROM {HISTORY}").fetchone()[0]
    exact = dict(con.execute(f"SELECT item_id, count(*) FROM {HISTORY} GROUP BY item_id").fetchall())
    got = {r.item_id: r.n_estimate for r in sketches.approx_top_items_job(spark, folder).collect()}
    assert {i for i, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[i] >= 0.005 * total for i in got)
    assert all(abs(got[i] - exact[i]) <= 0.001 * total for i in got)


def test_vote_percentiles_within_rank_bounds(spark, folder):
    votes = sorted(v for (v,) in duck(folder).execute(
        "SELECT num_votes FROM (SELECT DISTINCT * FROM title_ratings)").fetchall())
    n = len(votes)
    for r in titles.approx_vote_percentiles_job(spark, folder).collect():
        ranks = [i + 1 for i, v in enumerate(votes) if v == r.num_votes_at_p]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= max(0.001 * n, 1)
