"""Residual statistics on rows built by hand, odd rows included."""

import datetime as dt

import pytest

from ratewise.operators.residuals import genre_affinity, monthly_drift

SCHEMA = "user_id bigint, item_id bigint, rated_at timestamp, genres string, residual double"


def _rows(spark):
    t = dt.datetime
    return spark.createDataFrame(
        [
            (1, 10, t(2005, 1, 3, 12), "A|B", 0.5),
            (1, 11, t(2005, 1, 31, 23, 59), "A|A", -0.25),  # a genre repeated in one text counts once
            (2, 10, t(2005, 2, 1, 0, 0), "A|B", 1.0),
            (2, 12, t(2005, 2, 9), "B", None),  # no prediction: left out
            (3, 13, t(2005, 3, 1), None, 2.0),  # no genre text: counted by month, no genre row
        ],
        SCHEMA,
    )


def test_monthly_drift(spark):
    got = [tuple(r) for r in monthly_drift(_rows(spark)).collect()]
    assert [g[:2] for g in got] == [(dt.date(2005, 1, 1), 2), (dt.date(2005, 2, 1), 1), (dt.date(2005, 3, 1), 1)]
    assert got[0][2] == pytest.approx(0.125) and got[0][3] == pytest.approx((0.3125 / 2) ** 0.5)
    assert got[1][2] == pytest.approx(1.0) and got[2][3] == pytest.approx(2.0)


def test_genre_affinity(spark):
    got = {(r.user_id, r.genre): (r.n, r.affinity) for r in genre_affinity(_rows(spark), 1.0).collect()}
    assert got == {
        (1, "A"): (2, pytest.approx(0.25 / 3)),
        (1, "B"): (1, pytest.approx(0.25)),
        (2, "A"): (1, pytest.approx(0.5)),
        (2, "B"): (1, pytest.approx(0.5)),
    }
