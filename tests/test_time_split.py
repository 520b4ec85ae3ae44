"""The split by time against a brute-force ranking, with a hot user spread over partitions."""

import datetime as dt
import math
import random

from ratewise.operators.time_split import latest_holdout, rank_in_user


def _rows():
    rng = random.Random(11)
    base = dt.datetime(2005, 1, 1)
    rows = []
    # One user with most of the rows, many of them in the same second (ties broken by item).
    for item in range(400):
        rows.append((7, item, 3.0, base + dt.timedelta(seconds=rng.randint(0, 50))))
    for user in range(20, 40):
        for item in rng.sample(range(400), rng.randint(1, 12)):
            rows.append((user, item, 4.0, base + dt.timedelta(days=rng.randint(0, 30))))
    rows.append((99, 5, 2.0, base))  # a user with one rating
    return rows


def _brute(rows, p):
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    pos, held = {}, {}
    for user, rs in by_user.items():
        ordered = sorted(rs, key=lambda r: (r[3], r[1]))
        k = math.ceil(round(p * len(rs), 9))
        for i, r in enumerate(ordered, 1):
            pos[(user, r[1])] = i
            held[(user, r[1])] = i > len(rs) - k
    return pos, held


def test_positions_and_held_rows(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, rated_at timestamp")
    want_pos, want_held = _brute(rows, 0.1)
    ranked = rank_in_user(df, partitions=6)
    got_pos = {(r.user_id, r.item_id): r.pos for r in ranked.collect()}
    assert got_pos == want_pos
    # The hot user really spans several range partitions.
    parts = df.repartitionByRange(6, "user_id", "rated_at", "item_id").where("user_id = 7").rdd.glom().map(len).collect()
    assert sum(1 for n in parts if n > 0) > 1
    got_held = {(r.user_id, r.item_id): r.held for r in latest_holdout(df, 0.1, partitions=6).collect()}
    assert got_held == want_held
    assert sum(got_held[(7, i)] for i in range(400)) == 40


def test_share_is_exact_decimal(spark):
    # 0.1 x 30 is 3.0000000000000004 in floating point; exactly 3 ratings must be held.
    base = dt.datetime(2006, 5, 1)
    rows = [(5, item, 3.5, base + dt.timedelta(minutes=item)) for item in range(30)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, rated_at timestamp")
    held = sorted(r.item_id for r in latest_holdout(df, 0.1, partitions=3).where("held").collect())
    assert held == [27, 28, 29]


def test_ranked_rows_are_not_shuffled_again(spark, scratch_dir):
    def write(df):
        df.write.parquet(f"{scratch_dir}/ranked")
        return spark.read.parquet(f"{scratch_dir}/ranked")

    rows = _rows()
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, rated_at timestamp")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = rank_in_user(df, 6, write=write)
        assert "SortMergeJoin" not in ranked._jdf.queryExecution().executedPlan().toString()
        assert {(r.user_id, r.item_id): r.pos for r in ranked.collect()} == _brute(rows, 0.1)[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
