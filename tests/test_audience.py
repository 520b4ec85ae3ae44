"""The core of a rating table against peeling by hand; audiences with gaps between ratings."""

import datetime as dt
import random
from collections import Counter

from ratewise.operators.audience import active_raters, core_ratings

SCHEMA = "user_id long, item_id long, rating double"


def _peeled(rows, min_user, min_item):
    while True:
        users, items = Counter(r[0] for r in rows), Counter(r[1] for r in rows)
        kept = [r for r in rows if users[r[0]] >= min_user and items[r[1]] >= min_item]
        if len(kept) == len(rows):
            return sorted((*r, users[r[0]], items[r[1]]) for r in rows)
        rows = kept


def test_core_equals_peeling(spark):
    rng = random.Random(4)
    pairs = {(int(rng.paretovariate(0.6)) % 80, int(rng.paretovariate(0.6)) % 60) for _ in range(1500)}
    chain = {(1000 + i, 2000 + i + step) for i in range(6) for step in (0, 1)}  # falls apart from its ends, round by round
    rows = [(u, i, 3.5) for u, i in sorted(pairs | chain)]
    frame = spark.createDataFrame([*rows, (None, 1, 2.0), (1, None, 2.0)], SCHEMA)
    for least in ((2, 2), (5, 3)):
        expected = _peeled(rows, *least)
        found = core_ratings(frame, *least)
        assert expected and sorted(map(tuple, found.collect())) == expected
    assert core_ratings(frame, 500, 1).count() == 0 == core_ratings(frame.limit(0)).count()


def test_audience_with_gaps(spark):
    def at(year, month):
        return int(dt.datetime(year, month, 1, tzinfo=dt.timezone.utc).timestamp())

    ratings = [(1, 10, at(2000, 1)), (1, 10, at(2000, 3)), (2, 11, at(2000, 3)), (1, 12, at(2002, 2) - 1)]
    frame = spark.createDataFrame(ratings, "user_id long, item_id long, epoch_s long")
    catalog = spark.createDataFrame([(10, ["A", "B", "A"]), (11, ["A"])], "item_id long, genres array<string>")
    got = {(r.month, r.genre): (r.n_ratings, r.n_users) for r in active_raters(frame, catalog, months=3).collect()}
    day = dt.date
    assert got == {
        (day(2000, 1, 1), None): (1, 1), (day(2000, 2, 1), None): (1, 1), (day(2000, 3, 1), None): (3, 2), (day(2000, 4, 1), None): (2, 2),
        (day(2000, 5, 1), None): (2, 2), (day(2002, 1, 1), None): (1, 1),
        (day(2000, 1, 1), "A"): (1, 1), (day(2000, 2, 1), "A"): (1, 1), (day(2000, 3, 1), "A"): (3, 2), (day(2000, 4, 1), "A"): (2, 2), (day(2000, 5, 1), "A"): (2, 2),
        (day(2000, 1, 1), "B"): (1, 1), (day(2000, 2, 1), "B"): (1, 1), (day(2000, 3, 1), "B"): (2, 1), (day(2000, 4, 1), "B"): (1, 1), (day(2000, 5, 1), "B"): (1, 1),
    }
    assert active_raters(frame.limit(0), catalog).count() == 0
