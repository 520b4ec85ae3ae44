"""Tuning curves worked out by user, against the fitted effect tables."""

import os

import numpy as np
import pytest

from ratewise.plans import bias_model as bm
from ratewise.plans import ladder_curves as lc
from ratewise.plans.tuning import tuning_curves
from ratewise.session import checkpoint_dir

LAMBDAS = [0.0, 0.25, 1.75, 4.0, 10.0]
GENRES = ["A", "A|B", "B|C|A", "(no genres listed)", "C|C"]
TRAIN = "user_id bigint, item_id bigint, rating double, release_year int, genres string"


def _rows(seed):
    rng = np.random.default_rng(seed)
    pairs = {(int(u), int(i)) for u, i in zip(rng.integers(0, 40, 700), rng.integers(0, 30, 700) ** 2 // 30)}
    rows = [(u, i, float(rng.integers(1, 11)) / 2, 1990 + i % 4 if i % 5 else None, GENRES[i % 5]) for u, i in sorted(pairs)]
    return rows[::5], [row for k, row in enumerate(rows) if k % 5]


def _points(curves):
    return {(r.model, r.lam): r.rmse for r in curves.collect()}


@pytest.mark.parametrize("extra", [None, (999, 1, 3.0, None, None), (1, 999, 3.0, None, None), (None, 1, 3.0, None, None)])
def test_equal_to_scores_of_the_fitted_ladder(spark, monkeypatch, extra):
    monkeypatch.setattr(lc, "ROWS", 50)
    held, kept = _rows(3)
    train = spark.createDataFrame(kept + [(None, 2, 4.0, 1992, "B|C|A"), (None, 777, 4.0, 1992, "D")], TRAIN)
    validation = spark.createDataFrame(held + ([extra] if extra else []), TRAIN)
    expected = _points(bm.score_curves(validation, bm.fit_bias_model(train, LAMBDAS)))
    got = _points(tuning_curves(train, validation, LAMBDAS))
    assert got.keys() == expected.keys()
    assert (None in expected.values()) == (extra is not None)
    for point, rmse in expected.items():
        assert got[point] == (None if rmse is None else pytest.approx(rmse, abs=1e-11)), point


def test_writes_no_table_with_a_row_for_each_user(spark):
    def tables():
        root = f"{checkpoint_dir(spark)}/ratewise-fit"
        return {f"{root}/{name}" for name in os.listdir(root)} if os.path.exists(root) else set()

    held, kept = _rows(4)
    before = tables()
    tuning_curves(spark.createDataFrame(kept, TRAIN), spark.createDataFrame(held, TRAIN), LAMBDAS).collect()
    assert not [path for path in tables() - before if "user_id" in spark.read.parquet(path).columns]
