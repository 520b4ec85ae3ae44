"""Bootstrap intervals against a plain bootstrap that draws every row anew."""

import numpy as np
import pytest
from compare import data_dir
from pyspark.sql import functions as F

from ratewise.plans import analysis
from ratewise.plans.rmse_intervals import rmse_intervals


@pytest.mark.parametrize("n", [150, 100_000])  # fewer rows than buckets, and more
def test_intervals_match_a_plain_bootstrap(spark, n):
    rng = np.random.default_rng(8)
    a = rng.normal(size=n)
    errors = np.column_stack([a, a, a + rng.normal(0, 0.1, n) / np.sqrt(n / 150), rng.normal(0, 0.98, n)])
    rows = [(i % 97, i, *e) for i, e in enumerate(errors.tolist())]
    frame = spark.createDataFrame(rows, "user_id long, item_id long, a double, b double, c double, d double")
    target = float(np.sqrt((a**2).mean()))
    models = [F.col(c) for c in "abcd"]
    got = sorted(rmse_intervals(frame, models, target).collect())
    drawn = np.stack([np.sqrt((errors[rng.integers(0, n, n)] ** 2).mean(0)) for _ in range(1000)])
    lo, hi = np.percentile(drawn, [2.5, 97.5], axis=0)
    for i, row in enumerate(got):
        assert row.position == i + 1
        assert abs(row.lo - lo[i]) < 0.12 * (hi[i] - lo[i]) and abs(row.hi - hi[i]) < 0.12 * (hi[i] - lo[i])
        assert row.p_target == pytest.approx((target - drawn[:, i] >= 1e-10).mean(), abs=0.06)
        if i:
            assert row.p_better == pytest.approx((drawn[:, i - 1] - drawn[:, i] >= 1e-10).mean(), abs=0.06)
    assert got[0].p_better is None and got[1].p_better == 0
    again = sorted(rmse_intervals(frame.orderBy(F.desc("item_id")).repartition(5), models, target).collect())
    assert [[pytest.approx(v, abs=1e-12) for v in row if v is not None] for row in again] == [[v for v in row if v is not None] for row in got]


def test_no_rows_and_missing_errors(spark):
    frame = spark.createDataFrame([(1, 2, 0.5, None), (1, 3, 1.5, 1.0)], "user_id long, item_id long, a double, b double")
    assert rmse_intervals(frame.limit(0), [F.col("a")], 1.0).collect() == []
    first, second = sorted(rmse_intervals(frame, [F.col("a"), F.col("b")], 1.0).collect(), key=lambda r: r.position)
    assert first.lo <= first.hi and list(second)[1:] == [None] * 4


def test_leaderboard_with_intervals(spark):
    folder = data_dir("sf0.001")
    got = analysis.rmse_intervals(spark, folder).orderBy("position").collect()
    assert [tuple(r)[:4] for r in got] == [tuple(r)[:4] for r in analysis.model_leaderboard(spark, folder).orderBy("position").collect()]
    assert all(r.lo <= r.rmse <= r.hi and 0 <= r.p_target <= 1 for r in got)
