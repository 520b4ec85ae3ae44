"""Bias models on a hand-checkable input, and their edge cases."""

import pytest

from ratewise.plans import bias_model as bm
from ratewise.plans import tuning

TRAIN = [
    (1, 1, 5.0, 1995, "A|B"),
    (1, 2, 3.0, 1995, "B"),
    (2, 1, 4.0, 1995, "A|B"),
    (2, 3, 2.0, 2001, "(no genres listed)"),
    (3, 2, 1.0, 1995, "B"),
]
VALIDATION = [(1, 3, 3.5), (3, 1, 3.0)]
SCHEMA = "user_id bigint, item_id bigint, rating double, release_year int, genres string"


@pytest.fixture(scope="module")
def fitted(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    val = spark.createDataFrame(VALIDATION, "user_id bigint, item_id bigint, rating double")
    return train, val, bm.fit_bias_model(train, [0.0, 1.0])


def _effects(fit, k, name, key):
    return {r[key]: r[f"b_{name}"] for r in fit.at(k)[name].collect()}


def test_hand_checked_effects(fitted):
    _, _, fit = fitted
    assert fit.mu == pytest.approx(3.0)
    assert _effects(fit, 0, "item", "item_id") == pytest.approx({1: 1.5, 2: -1.0, 3: -1.0})
    assert _effects(fit, 1, "item", "item_id") == pytest.approx({1: 1.0, 2: -2 / 3, 3: -0.5})
    assert _effects(fit, 0, "user", "user_id") == pytest.approx({1: 0.75, 2: -0.25, 3: -1.0})
    assert _effects(fit, 1, "user", "user_id") == pytest.approx({1: 5 / 9, 2: -1 / 6, 3: -2 / 3})
    assert _effects(fit, 0, "year", "release_year") == pytest.approx({1995: -0.0625, 2001: 0.25})
    assert _effects(fit, 1, "year", "release_year") == pytest.approx({1995: 0.011111111, 2001: -1 / 6})
    assert _effects(fit, 0, "genre", "genre") == pytest.approx({"A": -0.1875, "B": 0.0, "(no genres listed)": 0.0}, abs=1e-12)
    assert _effects(fit, 1, "genre", "genre") == pytest.approx(
        {"A": 0.196296296, "B": 0.002222222, "(no genres listed)": -1 / 12}
    )


def test_hand_checked_predictions_and_rmse(fitted):
    _, val, fit = fitted
    p0 = {(r.user_id, r.item_id): r.p_full for r in bm.predict(val, fit, 0).collect()}
    p1 = {(r.user_id, r.item_id): r.p_full for r in bm.predict(val, fit, 1).collect()}
    assert p0 == pytest.approx({(1, 3): 3.0, (3, 1): 3.34375})
    assert p1 == pytest.approx({(1, 3): 2.805556, (3, 1): 3.443704}, abs=1e-6)
    curves = {(r.model, r.lam): r.rmse for r in bm.score_curves(val, fit).collect()}
    assert curves[("full", 0.0)] == pytest.approx(0.429048, abs=1e-6)
    assert curves[("full", 1.0)] == pytest.approx(0.58272, abs=1e-5)


def test_unseen_key_gives_null_prediction(spark, fitted):
    train, _, fit = fitted
    val = spark.createDataFrame([(1, 1, 4.0), (9, 1, 4.0)], "user_id bigint, item_id bigint, rating double")
    preds = {r.user_id: r for r in bm.predict(val, fit, 0).collect()}
    assert preds[1].p_full is not None
    assert preds[9].p_item is not None and preds[9].p_item_user is None and preds[9].p_full is None
    curves = {(r.model, r.lam): r.rmse for r in bm.score_curves(val, fit).collect()}
    assert curves[("item", 0.0)] is not None and curves[("item_user", 0.0)] is None


def test_null_release_year_is_its_own_key(spark):
    rows = [(1, 1, 4.0, None, "A"), (2, 1, 3.0, None, "A"), (1, 2, 2.0, 2000, "B"), (2, 2, 5.0, 2000, "B")]
    fit = bm.fit_bias_model(spark.createDataFrame(rows, SCHEMA), [0.0])
    years = {r.release_year: r.n for r in fit.at(0)["year"].collect()}
    assert years == {None: 2, 2000: 2}
    val = spark.createDataFrame([(1, 1, 4.0)], "user_id bigint, item_id bigint, rating double")
    assert bm.predict(val, fit, 0).first().p_item_user_year is not None


def test_single_penalty_fit_equals_grid_entry(spark, fitted):
    train, val, grid_fit = fitted
    single = bm.fit_bias_model(train, [1.0])
    assert _effects(single, 0, "genre", "genre") == pytest.approx(_effects(grid_fit, 1, "genre", "genre"))


def test_item_effect_shrinks_with_lambda(fitted):
    _, _, fit = fitted
    plain = _effects(fit, 0, "item", "item_id")
    shrunk = _effects(fit, 1, "item", "item_id")
    assert all(abs(shrunk[k]) <= abs(plain[k]) for k in plain)


def test_best_lambda_prefers_smaller_on_ties(spark):
    curves = spark.createDataFrame(
        [("item", 0.0, 0.9), ("item", 0.25, 0.8), ("item", 0.5, 0.8 + 1e-13), ("full", 0.0, None), ("full", 1.0, 0.7)],
        "model string, lam double, rmse double",
    )
    best = {r.model: (r.lam, r.rmse) for r in tuning.best_lambda(curves).collect()}
    assert best == {"item": (0.25, 0.8), "full": (1.0, 0.7)}
    flags = {(r.model, r.lam): r.is_best for r in tuning.flag_best_lambda(curves).collect()}
    assert flags[("item", 0.25)] and flags[("item", 0.5)] and not flags[("item", 0.0)] and not flags[("full", 0.0)]


def test_nested_leaderboard_reads_points_of_given_curves(spark):
    import random

    rng = random.Random(3)
    rows = []
    for u in range(60):
        for i in rng.sample(range(25), rng.randint(2, 9)):
            rows.append((u, i, rng.randint(1, 10) / 2, 1990 + i % 4, ["A|B", "B", "C", "(no genres listed)"][i % 4]))
    train = spark.createDataFrame(rows[:-40], SCHEMA)
    val = spark.createDataFrame([r[:3] for r in rows[-40:]], "user_id bigint, item_id bigint, rating double")
    grid = [0.0, 0.5, 1.0, 3.0]
    refit = tuning.nested_holdout_leaderboard(spark, train, val, lambdas=grid)
    reused = tuning.nested_holdout_leaderboard(spark, train, val, lambdas=grid, curves=tuning.tuning_curves(train, val, grid))
    a = sorted(refit.collect())
    b = sorted(reused.collect())
    assert [r[:3] for r in a] == [r[:3] for r in b]
    for x, y in zip(a, b):
        assert (x.rmse is None and y.rmse is None) or x.rmse == pytest.approx(y.rmse, rel=1e-12)
