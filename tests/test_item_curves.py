"""Monthly item curves against a dense solve of the stated objective."""

import datetime as dt

import numpy as np
import pytest
from compare import data_dir

from ratewise.plans import analysis
from ratewise.plans.item_curves import add_curve, curve_rows, fit_item_curves

SCHEMA = "item_id long, rated_at timestamp, residual double"


def _dense(months, residuals, lam, smooth):
    size = max(months) + 1
    rows = np.eye(size)[months]
    steps = np.diff(np.eye(size), axis=0)
    return np.linalg.solve(rows.T @ rows + lam * np.eye(size) + smooth * steps.T @ steps, rows.T @ residuals)


@pytest.mark.parametrize("smooth", [0.0, 100.0])
def test_curves_equal_a_dense_solve(spark, smooth):
    rng = np.random.default_rng(2)
    rows, expected = [], {}
    for item, (size, n) in enumerate([(1, 1), (2, 5), (30, 12), (14, 400)]):
        months = np.concatenate([[0, size - 1], rng.integers(0, size, n)])
        residuals = rng.normal(size=len(months))
        rows += [(item, dt.datetime(2003 + (10 + m) // 12, (10 + m) % 12 + 1, 15), float(r)) for m, r in zip(months.tolist(), residuals)]
        for m, c in enumerate(_dense(months, residuals, 1.75, smooth)):
            expected[item, dt.date(2003 + (10 + m) // 12, (10 + m) % 12 + 1, 1)] = (int((months == m).sum()), pytest.approx(c, abs=1e-9))
    odd = [(None, dt.datetime(2004, 1, 1), 1.0), (1, None, 1.0), (1, dt.datetime(2009, 1, 1), None)]
    curves = fit_item_curves(spark.createDataFrame(rows + odd, SCHEMA), 1.75, smooth)
    assert {(r.item_id, r.month): (r.n, r.effect) for r in curve_rows(curves).collect()} == expected


def test_nearest_value_counts_outside_the_curve(spark):
    rows = [(1, dt.datetime(2004, 12, 31, 23), 1.0), (1, dt.datetime(2005, 1, 1), -1.0)]
    curves = fit_item_curves(spark.createDataFrame(rows, SCHEMA), 1.0, 0.0)
    asked = [(1, dt.datetime(1999, 1, 1)), (1, dt.datetime(2004, 12, 1)), (1, dt.datetime(2015, 1, 1)), (1, None), (2, dt.datetime(2005, 1, 1))]
    got = add_curve(spark.createDataFrame(asked, "item_id long, rated_at timestamp"), curves).collect()
    assert sorted((r.item_id, str(r.rated_at), r.curve) for r in got) == sorted((i, str(t), c) for (i, t), c in zip(asked, [0.5, 0.5, -0.5, 0.0, 0.0]))
    assert fit_item_curves(spark.createDataFrame([], SCHEMA)).count() == 0


def test_jobs_over_the_rating_tables(spark):
    folder = data_dir("sf0.001")
    found = analysis.item_effects_over_time(spark, folder)
    train = analysis.train_validation_split(spark, folder).where("not is_validation")
    assert found.agg({"n": "sum"}).first()[0] == train.count()
    report = {r.model: r.rmse for r in analysis.item_curve_rmse(spark, folder).collect()}
    assert report["full"] == pytest.approx(analysis.rmse(spark, folder).first()[0]) and report["full_and_curves"] > 0
