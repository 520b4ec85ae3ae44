"""The stratified split: exact sizes, no lost rows, known keys, order-free."""

from compare import data_dir
from pyspark.sql import functions as F

from ratewise.functions.columns import ceil_fraction
from ratewise.operators.split import flag_validation, stratified_holdout
from ratewise.plans.analysis import stages


def _ratings(spark, n_users=40, n_items=30):
    rows = []
    for u in range(n_users):
        for i in range(n_items):
            if (u * 7 + i * 3) % 5 < 2:
                rows.append((u, i, float(1 + (u + 2 * i) % 9) / 2))
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")


def test_held_counts_are_exact_per_stratum(spark):
    df = _ratings(spark)
    drawn = stratified_holdout(df, p=0.1, seed=1).collect()
    sizes, held = {}, {}
    for r in drawn:
        sizes[r.stratum] = sizes.get(r.stratum, 0) + 1
        held[r.stratum] = held.get(r.stratum, 0) + int(r.held)
    for s, n in sizes.items():
        assert held.get(s, 0) == ceil_fraction(0.1, n)


def test_held_rows_are_the_smallest_draws(spark):
    drawn = stratified_holdout(_ratings(spark), p=0.1, seed=1).collect()
    by_stratum = {}
    for r in drawn:
        by_stratum.setdefault(r.stratum, []).append(((r.draw, r.user_id, r.item_id), r.held))
    for rows in by_stratum.values():
        rows.sort()
        flags = [h for _, h in rows]
        k = sum(flags)
        assert flags == [True] * k + [False] * (len(flags) - k)


def test_result_ignores_partitioning_and_order(spark):
    df = _ratings(spark)
    a = {(r.user_id, r.item_id): r.held for r in stratified_holdout(df, 0.1, 1).collect()}
    shuffled = df.repartition(7, "rating").orderBy(F.rand(3))
    b = {(r.user_id, r.item_id): r.held for r in stratified_holdout(shuffled, 0.1, 1).collect()}
    assert a == b


def test_split_keeps_every_row_and_known_keys(spark):
    df = _ratings(spark)
    out = flag_validation(stratified_holdout(df, 0.1, 1), df.columns).collect()
    assert len(out) == df.count()
    assert len({(r.user_id, r.item_id) for r in out}) == len(out)
    train_users = {r.user_id for r in out if not r.is_validation}
    train_items = {r.item_id for r in out if not r.is_validation}
    for r in out:
        if r.is_validation:
            assert r.user_id in train_users and r.item_id in train_items


def test_only_rating_of_an_item_returns_to_train(spark):
    # Item 99 has one rating; whenever it is drawn it must come back to train.
    rows = [(u, i, 3.0) for u in range(20) for i in range(5)] + [(0, 99, 3.0)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    held_once = False
    for seed in range(1, 6):
        drawn = stratified_holdout(df, 0.5, seed)
        held_once |= drawn.where(F.col("item_id") == 99).first().held
        row = flag_validation(drawn, df.columns).where(F.col("item_id") == 99).first()
        assert row.is_validation is False
    assert held_once


def test_the_split_is_the_only_written_table_with_item_texts(spark):
    st = stages(spark, data_dir("sf0.001"))
    assert st.split.count() == st.clean_ratings.count()
    assert "title" in st.train.columns and not st.inputs.exists("attached")
