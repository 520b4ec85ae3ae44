"""Recommendation lists with hand-computed places. All rows are made up for the tests."""

from ratewise.operators.recommend import item_positions, recommend_items, recommendation_quality

PAIRS = "user_id BIGINT, item_id BIGINT"


def _positions(spark):
    # In order: 3, then 1 and 2 (equal to 8 decimals, so the lower id goes first), then 4.
    scores = [(1, 3.5), (2, 3.5 + 1e-12), (3, 4.0), (4, 1.0)]
    return item_positions(spark.createDataFrame(scores, "item_id BIGINT, score DOUBLE"), 3)


def test_lists_skip_rated_items_and_end_with_the_items(spark):
    users = spark.createDataFrame([(10, 0.0), (11, 0.5), (12, 0.0), (13, 0.0)], "user_id BIGINT, b_user DOUBLE")
    # User 10 rated nothing, 11 the first and third item, 12 all but one, 13 all; item 9 is not on offer.
    rated = [(11, 3), (11, 2), (12, 3), (12, 1), (12, 4), (12, 9), (13, 1), (13, 2), (13, 3), (13, 4)]
    found = recommend_items(users, _positions(spark), spark.createDataFrame(rated, PAIRS), k=3).collect()
    assert {(r.user_id, r.position): r.item_id for r in found} == {
        (10, 1): 3, (10, 2): 1, (10, 3): 2, (11, 1): 1, (11, 2): 4, (12, 1): 2,
    }


def test_quality_counts_liked_items_by_their_place(spark):
    rated = spark.createDataFrame([(10, 3), (11, 4), (12, 1)], PAIRS)
    # User 10's list is 1, 2, 4 and that of 11 is 3, 1, 2; user 12 likes nothing.
    liked = spark.createDataFrame([(10, 1), (10, 4), (11, 1)], PAIRS)
    rows = recommendation_quality(liked, _positions(spark), rated, [1, 2, 3]).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 1, 0.5, 0.25), (2, 2, 2, 0.5, 0.75), (3, 2, 3, 0.5, 1.0)]
    none = recommendation_quality(liked.limit(0), _positions(spark), rated, [1]).collect()
    assert [tuple(r) for r in none] == [(1, 0, 0, None, None)]
