"""The popularity trend against a NumPy solve that works on the rows themselves. The items are made up."""

import numpy as np
import pytest

from ratewise.operators.distributions import popularity_trend


def _spline(x, y, basis, at):
    """Fit and standard error at ``at``: hat matrices over all rows, the penalty of least cross-validation score."""
    low, span, m = x.min(), x.max() - x.min(), len(x)
    ordered = np.sort(x)
    inner = basis - 4
    knots = [(ordered[int(np.ceil((i + 1) / (inner + 1) * m)) - 1] - low) / span for i in range(inner)]

    def design(values):
        t = (values - low) / span
        return np.column_stack([t**0, t, t**2, t**3, *[np.clip(t - k, 0, None) ** 3 for k in knots]])

    rows, penalty = design(x), np.diag([0.0] * 4 + [1.0] * inner)
    scores = []
    for power in np.linspace(-8, 4, 61):
        lam = np.trace(rows.T @ rows) / basis * 10.0**power
        solve = np.linalg.solve(rows.T @ rows + lam * penalty, rows.T)
        left = y - rows @ solve @ y
        free = m - np.trace(rows @ solve)
        scores.append((m * (left @ left) / free**2, power, solve, left @ left / free))
    _, _, solve, variance = min(scores, key=lambda s: s[:2])
    new = design(at)
    return new @ solve @ y, np.sqrt(variance * ((new @ solve) ** 2).sum(axis=1))


@pytest.mark.parametrize("basis", [4, 7])
def test_fit_and_band_match_a_solve_over_rows(spark, basis):
    draw = np.random.default_rng(5)
    x = draw.choice(np.arange(1, 2000), 200, replace=False).astype(float)
    y = 3 + np.sin(x / 300) + draw.normal(0, 0.3, len(x))
    items = spark.createDataFrame([(int(a), float(b)) for a, b in zip(x, y)], "n long, avg_rating double")
    found = popularity_trend(spark, items, points=20, basis=basis).orderBy("n").toPandas()
    fit, error = _spline(x, y, basis, found["n"].to_numpy())
    assert found["fit"].to_numpy() == pytest.approx(fit, abs=1e-5)
    assert found["hi"].to_numpy() == pytest.approx(fit + 1.959964 * error, abs=1e-4)
    assert found["lo"].to_numpy() == pytest.approx(fit - 1.959964 * error, abs=1e-4)
