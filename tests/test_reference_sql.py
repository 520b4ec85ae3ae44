"""Every analysis job against its reference SQL run in DuckDB over the same tables."""

import pytest
from compare import data_dir, diff_rows, duck_rows

from ratewise.plans import analysis, analysis_sql

NAMES = sorted(
    c[: -len("_SQL")].lower()
    for c in dir(analysis_sql)
    if c.endswith("_SQL") and not c.startswith("_") and c != "STAGES_SQL"
)

# Jobs whose row order is part of their result.
ORDERED = {"sort_ratings", "preview", "temporal_drift", "rating_frequencies", "genre_vocabulary", "items_per_genre",
           "ratings_per_genre", "genre_rating_stats", "items_per_genre_substring",
           "ratings_per_genre_substring", "genre_rating_stats_substring"}

# The input with nulls, repeated rows and repeated keys gets the ingest and model jobs.
ODD = ["clean_ratings", "current_catalog", "parse_rating_lines", "train_validation_split", "item_stats",
       "genre_rating_stats_substring", "model_leaderboard", "predict", "temporal_drift", "user_genre_affinity",
       "stream_item_stats", "trending_items", "active_raters", "time_holdout_split", "time_holdout_leaderboard", "attach_items_as_of", "score_new_ratings",
       "recommend_items", "recommendation_quality"]


def _check(spark, folder, name):
    cols, expected = duck_rows(folder, getattr(analysis_sql, f"{name.upper()}_SQL"))
    df = getattr(analysis, name)(spark, folder)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    problem = diff_rows(got, expected, tol=1e-7, ordered=name in ORDERED)
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name):
    _check(spark, data_dir("sf0.01"), name)


@pytest.mark.parametrize("name", ODD)
def test_odd_rows_match_reference_sql(spark, name):
    _check(spark, data_dir("odd"), name)
