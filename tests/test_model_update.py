"""Updated model sums against a full refit. The ratings are made up for the tests."""

import random

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from ratewise.plans import analysis
from ratewise.plans import bias_model as bm
from ratewise.plans.model_update import fit_sums, model_effects, rating_changes, update_sums

RATINGS = "user_id long, item_id long, rating double"


def _write(df, name):
    return bm.written(df)


def _ratings(spark, ratings):
    return spark.createDataFrame([(u, i, r) for (u, i), r in ratings.items()], RATINGS)


def _refit(rows, catalog, lam):
    items = catalog.select("item_id", "release_year", F.array_join("genres", "|").alias("genres"))
    fit = bm.fit_bias_model(rows.join(items, "item_id"), [lam])
    return {(r.effect, r.key): r.value for r in bm.effect_rows(fit).collect()}


def _effects(sums, catalog, lam):
    mu, tables = model_effects(sums, catalog, lam)
    found = {(name, r.key): r.value for name, table in tables.items() for r in table.collect()}
    return found | {("mu", None): mu}


@pytest.mark.parametrize("lam", [0.0, 1.75])
def test_updates_in_a_row_equal_a_refit(spark, lam):
    draw = random.Random(7)
    stars = [0.5 * s for s in range(1, 11)]
    catalog = [(i, None if i == 5 else 1990 + i % 3, ["A", "B"] if i % 2 else ["(no genres listed)"]) for i in range(12)]
    catalog = spark.createDataFrame(catalog, "item_id long, release_year int, genres array<string>")
    now = {(draw.randrange(15), draw.randrange(9)): draw.choice(stars) for _ in range(60)}
    rows = _ratings(spark, now)
    sums = fit_sums(rows, lam, _write)
    assert _effects(sums, catalog, lam) == pytest.approx(_refit(rows, catalog, lam), abs=1e-9)
    for _ in range(2):
        # New users and items, changed ratings, and all ratings of one user and of one item gone.
        gone_user, gone_item = draw.choice(sorted(now))
        after = {k: r for k, r in now.items() if k[0] != gone_user and k[1] != gone_item}
        after |= {(draw.randrange(20), 9 + draw.randrange(3)): draw.choice(stars) for _ in range(4)}
        after[min(after)] = 0.5
        changed = _ratings(spark, after)
        sums = update_sums(sums, rows, rating_changes(rows, changed), lam, _write)
        now, rows = after, changed
        assert _effects(sums, catalog, lam) == pytest.approx(_refit(rows, catalog, lam), abs=1e-9)


def test_later_drops_update_the_model_as_a_refit_would(spark):
    folder = data_dir("sf0.001")
    found = {(r.effect, r.key): r.value for r in analysis.update_model(spark, folder).collect()}
    held = analysis.train_validation_split(spark, folder).where("is_validation").select("user_id", "item_id")
    rows = analysis.parse_rating_lines(spark, folder).join(held, ["user_id", "item_id"], "left_anti")
    assert found == pytest.approx(_refit(rows, analysis.current_catalog(spark, folder), 1.75), abs=1e-9)
    before = {(r.effect, r.key): r.value for r in analysis.fit_full_model(spark, folder).collect()}
    assert found[("mu", None)] != before[("mu", None)] and len(found) > len(before)
