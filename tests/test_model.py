"""Laws of the factor model, the hold-out split and the exact top-k scorer."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.operators import factorization as mf
from reelwise.operators.cleaning import history
from reelwise.plans import model as plans_model


@pytest.fixture(scope="module")
def hist(spark, sf0001):
    return history(spark.read.parquet(f"{sf0001}/ratings.parquet")).cache()


@pytest.fixture(scope="module")
def fitted(hist):
    return plans_model.fit_history_model(hist)


def _factors(df, id_col, feat_col):
    rows = df.collect()
    return {r[id_col]: np.asarray(r[feat_col], dtype=np.float64) for r in rows}


def test_user_factors_solve_their_normal_equations(hist, fitted):
    users = _factors(mf.user_factors(fitted), "user_id", "user_features")
    items = _factors(mf.item_factors(fitted), "item_id", "item_features")
    by_user = {}
    for r in hist.select("user_id", "item_id", "rating").collect():
        by_user.setdefault(r.user_id, []).append((r.item_id, r.rating))
    worst = 0.0
    for user, rated in list(by_user.items())[:200]:
        y = np.stack([items[i] for i, _ in rated])
        r = np.array([v for _, v in rated])
        a = y.T @ y + mf.REG_PARAM * len(rated) * np.eye(mf.RANK)
        x = np.linalg.solve(a, y.T @ r)
        worst = max(worst, np.linalg.norm(x - users[user]) / max(np.linalg.norm(x), 1e-12))
    assert worst < 1e-4


def test_predictions_are_factor_dot_products_and_skip_unknown_ids(spark, hist, fitted):
    users = _factors(mf.user_factors(fitted), "user_id", "user_features")
    items = _factors(mf.item_factors(fitted), "item_id", "item_features")
    u, i = next(iter(users)), next(iter(items))
    pairs = spark.createDataFrame([(u, i, 4.0), (u, 10**9, 3.0), (10**9, i, 2.0)],
                                  "user_id bigint, item_id bigint, rating double")
    rows = mf.predict(pairs, fitted).collect()
    assert len(rows) == 1
    assert abs(rows[0].prediction - float(users[u] @ items[i])) < 1e-9


def test_mse_is_mean_squared_error(spark):
    scored = spark.createDataFrame([(4.0, 3.0), (2.0, 4.0), (5.0, 5.0)], "rating double, prediction double")
    row = mf.mse(scored).first()
    assert abs(row.mse - 5 / 3) < 1e-12 and row.n_scored == 3


def test_best_setting_skips_missing_and_breaks_ties_by_rank():
    rows = [(4, 0.01, None, 0), (10, 0.01, 0.3, 5), (12, 0.01, 0.3, 5)]
    assert plans_model.best_setting(rows) == (10, 0.01)
    assert plans_model.best_setting([(4, 0.01, float("nan"), 0)]) is None


def test_split_is_disjoint_complete_and_stable(hist):
    a = plans_model.split_ratings(hist)
    b = plans_model.split_ratings(hist.repartition(7, "rating"))
    assert a.count() == hist.count()
    assert a.groupBy("user_id", "item_id").agg(F.countDistinct("split").alias("n")).filter("n > 1").count() == 0
    cols = ["user_id", "item_id", "rated_at", "split"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0


def _brute_top_k(q, t, k, excluded):
    out = {}
    for qid, qv in q.items():
        scored = [(-(qv @ tv), tid) for tid, tv in t.items() if (qid, tid) not in excluded]
        out[qid] = [tid for _, tid in sorted(scored)[:k]]
    return out


def test_fold_in_solves_normal_equations(spark, fitted):
    items = _factors(mf.item_factors(fitted), "item_id", "item_features")
    ids = sorted(items)[:6]
    # Made-up ratings of two users outside the model, one with a repeated item.
    rows = [(-1, ids[0], 4.0), (-1, ids[1], 2.5), (-1, ids[2], 5.0),
            (-2, ids[3], 1.0), (-2, ids[4], 3.0), (-2, ids[4], 3.5), (-2, 10**9, 4.0)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    got = {r.user_id: (r.n_used, np.asarray(r.features)) for r in
           mf.fold_in(df, mf.item_factors(fitted)).collect()}
    for user in (-1, -2):
        mine = [(i, v) for u, i, v in rows if u == user and i in items]
        y = np.stack([items[i] for i, _ in mine])
        r = np.array([v for _, v in mine])
        x = np.linalg.solve(y.T @ y + mf.REG_PARAM * len(mine) * np.eye(mf.RANK), y.T @ r)
        assert got[user][0] == len(mine)
        assert np.linalg.norm(got[user][1] - x) / np.linalg.norm(x) < 1e-4


def test_regularised_model_beats_the_mean(spark, sf001):
    hist = history(spark.read.parquet(f"{sf001}/ratings.parquet"))
    metrics, rows, _ = plans_model.tune(hist, ranks=(4,), regs=(0.1,))
    baseline = plans_model.mean_baseline_mse(hist).first().mse
    (rank, reg, mse, n_scored), = rows
    assert np.isfinite(mse) and n_scored > 0
    assert mse < baseline


def test_fit_factors_has_no_nan(spark, sf0001, tmp_path):
    from reelwise.plans.model import fit_factors_job

    rows = fit_factors_job(spark, sf0001, out_dir=str(tmp_path / "f")).collect()
    assert {r.side for r in rows} == {"user", "item"}
    assert all(len(r.features) == mf.RANK and all(np.isfinite(r.features)) for r in rows)


def test_validation_predictions_and_test_score_are_consistent(hist):
    preds = plans_model.validation_predictions(hist).collect()
    _, _, validation = plans_model.split_frames(hist)
    assert 0 < len(preds) <= validation.count()
    for r in preds:
        assert np.isfinite(r.prediction)
        assert abs(r.squared_error - (r.rating - r.prediction) ** 2) < 1e-12
    metrics = plans_model.tune_rank(hist).collect()
    best = [m.rank for m in metrics if m.is_best]
    finite = [m for m in metrics if m.mse is not None and np.isfinite(m.mse)]
    assert best == [min(finite, key=lambda m: (m.mse, m.rank)).rank]
    scored = plans_model.evaluate_test_split(hist).first()
    _, test, _ = plans_model.split_frames(hist)
    assert scored.rank == best[0]
    train, _, _ = plans_model.split_frames(hist)
    model = mf.fit(train, mf.AlsSettings(rank=best[0]))
    users = _factors(mf.user_factors(model), "user_id", "user_features")
    items = _factors(mf.item_factors(model), "item_id", "item_features")
    errors = [(r.rating - users[r.user_id] @ items[r.item_id]) ** 2 for r in test.collect()
              if r.user_id in users and r.item_id in items]
    assert scored.n_scored == len(errors)
    assert scored.mse == pytest.approx(np.mean(errors), rel=1e-3)


def test_fitting_does_not_depend_on_the_partitioning(hist, fitted):
    again = _factors(mf.item_factors(plans_model.fit_history_model(hist.repartition(13, "rated_at"))), "item_id", "item_features")
    items = _factors(mf.item_factors(fitted), "item_id", "item_features")
    assert items.keys() == again.keys()
    assert all(np.allclose(items[i], again[i], atol=1e-2) for i in items)


def test_grid_has_every_setting_and_one_best(hist):
    rows = plans_model.tune_rank_and_reg(hist, ranks=(2, 4), regs=(0.05, 0.1)).collect()
    assert {(r["rank"], r.reg_param) for r in rows} == {(2, 0.05), (2, 0.1), (4, 0.05), (4, 0.1)}
    assert [r.mse for r in rows if r.is_best] == [min(r.mse for r in rows)]


def test_large_fits_of_a_grid_take_turns_and_only_the_best_model_is_kept(hist, monkeypatch):
    running, most, fit = [], [], mf.fit

    def watched(train, settings):
        running.append(settings)
        most.append(len(running))
        try:
            return fit(train, settings)
        finally:
            running.remove(settings)

    monkeypatch.setattr(mf, "fit", watched)
    monkeypatch.setattr(plans_model, "GRID_ROWS", 1)
    _, rows, models = plans_model.tune(hist, ranks=(2, 3, 4))
    assert most == [1, 1, 1]
    assert [r[0] for r in rows] == [2, 3, 4]
    assert list(models) == [plans_model.best_setting(rows)]


def test_new_users_are_folded_in_by_least_squares(spark, hist, fitted):
    items = _factors(mf.item_factors(fitted), "item_id", "item_features")
    known = sorted(items)[:12]
    rated = [(10**6, i, 1.0 + k % 5) for k, i in enumerate(known)] + [(10**6, 10**9, 5.0)]
    new = spark.createDataFrame(rated, "user_id bigint, item_id bigint, rating double")
    got = plans_model.fold_in_new_users(hist, new).first()
    y = np.stack([items[i] for i in known])
    r = np.array([v for _, i, v in rated if i in items])
    x = np.linalg.solve(y.T @ y + mf.REG_PARAM * len(known) * np.eye(mf.RANK), y.T @ r)
    assert got.n_used == len(known)
    assert np.allclose(got.features, x, atol=1e-3)
