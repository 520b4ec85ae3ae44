"""Item attributes taken from distinct rows, and the plan that keeps ratings in hash aggregates."""

from ratewise.operators.profile import item_attributes
from ratewise.operators.stats import item_stats

SCHEMA = "user_id bigint, item_id bigint, rating double, title string, release_year int"
ROWS = [
    (1, 10, 4.0, "Alpha", 1999),
    (2, 10, 3.0, "Alpha", 1999),
    (2, 10, 3.0, "Alpha", 1999),  # a repeated row
    (3, 11, 5.0, None, None),  # no catalogue match
    (1, 12, 2.0, "Zeta", 2001),
    (4, 12, 1.0, "Beta", 2001),  # an item seen with two titles: the least tuple is kept
]


def test_one_row_per_item(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(tuple(r) for r in item_attributes(df, ["title", "release_year"]).collect())
    assert got == [(10, "Alpha", 1999), (11, None, None), (12, "Beta", 2001)]


def test_item_stats_scan_side_is_a_hash_aggregate(spark, capsys):
    df = spark.createDataFrame(ROWS, SCHEMA)
    stats = {r.item_id: (r.title, r.n) for r in item_stats(df).collect()}
    assert stats == {10: ("Alpha", 3), 11: (None, 1), 12: ("Beta", 2)}
    item_stats(df).explain()
    plan = capsys.readouterr().out
    # The distinct attribute rows stay a separate aggregate (not folded into the sort-based one).
    assert "HashAggregate(keys=[item_id" in plan
