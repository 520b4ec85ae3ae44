"""Written tables follow their inputs, their parameters and the log's growth. All rows are made up for the tests."""

import datetime as dt
import math
import os
from collections import Counter
from fractions import Fraction

import pytest

from ratewise.operators.distributions import histogram
from ratewise.plans import analysis
from ratewise.plans.stages import Stages

RATINGS = "user_id BIGINT, item_id BIGINT, rating DOUBLE, epoch_s BIGINT, received_at TIMESTAMP"
LINES = "file STRING, line_no BIGINT, value STRING"


def _ratings(users):
    arrived = dt.datetime(2004, 1, 1)
    return [(u, i, 1.0 + (u + i) % 5, 1_000_000_000 + u, arrived) for u in users for i in (1, 2, 3)]


@pytest.fixture()
def folder(spark, scratch_dir):
    spark.createDataFrame(_ratings(range(40)), RATINGS).write.parquet(f"{scratch_dir}/ratings.parquet")
    films = [("catalog/2007-06-01/movies-1.dat", i, f"{i}::Film {i} (1990)::Drama") for i in (1, 2, 3)]
    spark.createDataFrame(films, LINES).write.parquet(f"{scratch_dir}/film_lines.parquet")
    spark.createDataFrame([("logs/1.dat", 1, "900::1::4::1000000001")], LINES).write.parquet(f"{scratch_dir}/rating_lines.parquet")
    return scratch_dir


def _users(df):
    return {r.user_id for r in df.select("user_id").collect()}


def test_a_new_drop_and_a_new_rating_are_seen_within_a_session(spark, folder):
    assert 900 in _users(analysis.parse_rating_lines(spark, folder))
    spark.createDataFrame([("logs/2.dat", 1, "901::2::3.5::1000000002")], LINES).write.mode("append").parquet(f"{folder}/rating_lines.parquet")
    assert {900, 901} <= _users(analysis.parse_rating_lines(spark, folder))
    assert 77 not in _users(analysis.clean_ratings(spark, folder))
    spark.createDataFrame(_ratings([77]), RATINGS).write.mode("append").parquet(f"{folder}/ratings.parquet")
    assert 77 in _users(analysis.clean_ratings(spark, folder))


def test_split_parameters_make_their_own_split(spark, folder):
    first, second = (Stages(spark, folder, p=p).holdout.where("held").count() for p in (0.1, 0.5))
    assert first < second
    assert Stages(spark, folder).counts.first().rows_read == 120


def test_the_stream_goes_on_after_the_log_has_grown(spark, folder):
    assert analysis.rating_stream_ingest(spark, folder).count() == 120
    root = analysis._stream_root(spark, folder, "ingest")
    before = {name for _, _, names in os.walk(root) for name in names}
    spark.createDataFrame(_ratings([78]), RATINGS).write.mode("append").parquet(f"{folder}/ratings.parquet")
    assert analysis.rating_stream_ingest(spark, folder).count() == 123
    assert before <= {name for _, _, names in os.walk(root) for name in names}


def test_values_on_bin_edges_stay_in_the_lower_bin(spark):
    # From 1 to 5 in 41 bins, a bin is a tenth wide and ends at an odd twentieth, where most values lie.
    exact = [Fraction(1), Fraction(5), *(Fraction(2 * k + 1, 20) for k in range(10, 49))]
    rows = histogram(spark, spark.createDataFrame([(float(v),) for v in exact], "v DOUBLE"), "v", 41).collect()
    expected = Counter(math.ceil(10 * v - Fraction(1, 2)) - 9 for v in exact)
    assert {r.bin: r.n for r in rows} == {k: expected[k] for k in range(1, 42)}
