"""Descriptive statistics, rankings and distributions on small made-up inputs."""

import pytest
from pyspark.sql import functions as F

from ratewise.operators import distributions, genres, ranking, stats

TRAIN_SCHEMA = "user_id bigint, item_id bigint, rating double, title string, release_year int, genres string, rated_at timestamp"


def _train(spark, rows):
    base = spark.createDataFrame(
        [(u, i, r, t, y, g, e) for u, i, r, t, y, g, e in rows],
        "user_id bigint, item_id bigint, rating double, title string, release_year int, genres string, e bigint",
    )
    return base.withColumn("rated_at", F.timestamp_seconds("e")).drop("e")


def test_median_interpolates_and_single_rating_has_no_deviation(spark):
    rows = [(u, 1, r, "T", 2000, "A", 0) for u, r in enumerate([1.0, 2.0, 3.0, 10.0])] + [(9, 2, 4.0, "U", 2001, "A", 0)]
    items = {r.item_id: r for r in stats.item_stats(_train(spark, rows)).collect()}
    assert items[1].median_rating == 2.5 and items[1].n == 4
    assert items[2].sd_rating is None


def test_correlation_of_constant_column_is_null(spark):
    items = spark.createDataFrame([(1, 5, 3.0), (2, 5, 4.0)], "item_id bigint, n bigint, avg_rating double")
    assert stats.popularity_correlation(items).first().r is None


def test_whole_star_by_year_leaves_missing_counts_null(spark):
    rows = [(1, 1, 4.0, "T", 2000, "A", 946684800), (2, 1, 3.5, "T", 2000, "A", 978307200)]
    by_year = {r.rating_year: (r.n_no, r.n_yes) for r in stats.whole_star_by_year(_train(spark, rows)).collect()}
    assert by_year == {2000: (None, 1), 2001: (1, None)}


def test_epoch_years_are_read_in_utc(spark):
    df = spark.createDataFrame([(1, 1, 3.0, 946684799), (1, 2, 3.0, 946684800)], "user_id bigint, item_id bigint, rating double, epoch_s bigint")
    years = sorted(r.y for r in stats.epoch_to_timestamp(df).select(F.year("rated_at").alias("y")).collect())
    assert years == [1999, 2000]


def test_top_n_keeps_ties_but_top_k_does_not(spark):
    users = spark.createDataFrame([(1, 5), (2, 4), (3, 4), (4, 3)], "user_id bigint, n bigint")
    kept = ranking.top_n_with_ties(users, 2, "n", rank_name="rank").collect()
    assert sorted((r.user_id, r.rank) for r in kept) == [(1, 1), (2, 2), (3, 2)]
    items = spark.createDataFrame([(1, "a", 5), (2, "b", 4), (3, "c", 4), (4, "d", 3)], "item_id bigint, title string, n bigint")
    assert [r.item_id for r in ranking.most_rated_items(items, 2).collect()] == [1, 2]


def test_histogram_bins_close_on_the_right(spark):
    values = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (2.0,)], "v double")
    bins = [(r.bin, r.lo, r.hi, r.n) for r in distributions.histogram(spark, values, "v", 3).collect()]
    assert bins == [(1, -0.5, 0.5, 2), (2, 0.5, 1.5, 1), (3, 1.5, 2.5, 1)]


def test_histogram_of_constant_values_is_one_bin(spark):
    values = spark.createDataFrame([(2.0,), (2.0,), (None,)], "v double")
    assert [tuple(r) for r in distributions.histogram(spark, values, "v", 50).collect()] == [(1, 2.0, 2.0, 2)]


def test_histogram_counts_sum_to_values(spark):
    values = spark.range(1000).select((F.col("id") % 97 / 7.0).alias("v"))
    assert sum(r.n for r in distributions.histogram(spark, values, "v", 50).collect()) == 1000


def test_boxplot_whiskers_and_outliers(spark):
    items = spark.createDataFrame([(i, 1999, n) for i, n in enumerate([1, 2, 3, 10])], "item_id bigint, release_year int, n bigint")
    box = distributions.popularity_boxplot(items).first()
    assert (box.q1, box.median, box.q3) == (1.75, 2.5, 4.75)
    assert (box.whisker_lo, box.whisker_hi, box.n_outliers) == (1.0, 4.75, 1)


def test_token_and_substring_genre_matching_differ(spark):
    # Matching is case-sensitive: "Drama" is not inside "Docudrama", but "War" is inside "Warfare".
    rows = [(1, 1, 4.0, "T", 2000, "Drama|War", 0), (2, 2, 2.0, "U", 2000, "Docudrama|Warfare", 0),
            (3, 2, 3.0, "U", 2000, "Docudrama|Warfare", 0)]
    train = _train(spark, rows)
    token = {r.genre: r.n for r in genres.ratings_per_genre(train, "token").collect()}
    sub = {r.genre: r.n for r in genres.ratings_per_genre(train, "substring").collect()}
    assert token == {"Drama": 1, "War": 1, "Docudrama": 2, "Warfare": 2}
    assert sub == {"Drama": 1, "War": 3, "Docudrama": 2, "Warfare": 2}
    assert genres.filter_by_genre(train, "War").count() == 1
    assert genres.filter_by_genre_pattern(train, "War").count() == 3


def test_substring_matching_equals_brute_force(spark):
    texts = ["Drama", "Docudrama|War", "(no genres listed)", "Sci-Fi|Fi", "a||b", "War|Warfare", ""]
    rows = [(i, i, 3.0 + (i % 3), "T", 2000, g, 0) for i, g in enumerate(texts)]
    train = _train(spark, rows)
    vocab = {g for t in texts for g in t.split("|")}
    expected = {g: sum(1 for t in texts if g in t) for g in vocab}
    got = {r.genre: r.n for r in genres.ratings_per_genre(train, "substring").collect()}
    assert got == expected


def test_genre_stats_leave_out_the_marker(spark):
    rows = [(1, 1, 4.0, "T", 2000, "(no genres listed)", 0), (2, 2, 2.0, "U", 2000, "War", 0), (3, 2, 3.0, "U", 2000, "War", 0)]
    got = {r.genre: r for r in genres.genre_rating_stats(_train(spark, rows)).collect()}
    assert set(got) == {"War"}
    assert got["War"].avg_rating == 2.5
    assert got["War"].se == pytest.approx(0.5)
