"""Retyped titles against a comparison of all pairs. The made-up titles are for the tests only."""

import random

from compare import data_dir

from ratewise.operators.retitled import _near_titles, match_retyped_titles
from ratewise.plans import analysis

SCHEMA = "item_id bigint, title string, release_year int"


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _all_pairs(items):
    found = {}
    compared = [(i, " ".join(title.lower().split()), year) for i, title, year in items if year is not None]
    for i, a, year in compared:
        near = [(_edits(a, b), j) for j, b, other in compared if other == year and j < i and abs(len(a) - len(b)) <= 2]
        limits = {j: 2 if min(len(a), len(b)) >= 8 else 0 for j, b, _ in compared}
        near = [(d, j) for d, j in near if d <= limits[j]]
        if near:
            found[i] = min(near)
    return found


def _found(df):
    return {r.item_id: (r.distance, r.original_id) for r in df.collect()}


def test_edited_titles_of_all_lengths_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    items = []
    for length in [3, 7, 8, 9, 10, 20, 28, 29, 30, 31, 32, 33, 34, 35, 60, 300]:
        for _ in range(4):
            title = "".join(draw.choice("abcé佽 ") for _ in range(length)).strip() or "x"
            for edits in [0, 0, 1, 2, 2, 2, 3, 4]:
                letters = list(title)
                for _ in range(edits):
                    at = draw.randrange(len(letters) + 1)
                    letters[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "z"])
                items.append(("".join(letters), draw.choice([1999, 1999, 1999, 2000])))
    draw.shuffle(items)
    items = [(i, title, year) for i, (title, year) in enumerate(items)]
    assert _found(match_retyped_titles(spark.createDataFrame(items, SCHEMA))) == _all_pairs(items)


def test_case_and_blanks_do_not_count_but_years_do(spark):
    items = [(1, "The Sea", 1990), (2, " THE   SEA ", 1990), (3, "The Sea", 1991), (4, "The Sun", 1990), (5, "The Sea", None), (6, None, None)]
    rows = match_retyped_titles(spark.createDataFrame(items, SCHEMA)).collect()
    assert [tuple(r) for r in rows] == [(2, " THE   SEA ", 1, "The Sea", 0)]
    assert match_retyped_titles(spark.createDataFrame([], SCHEMA)).count() == 0


def test_catalogue_matches_a_comparison_of_all_pairs(spark):
    folder = data_dir("sf0.01")
    items = [(r.item_id, r.title, r.release_year) for r in analysis.current_catalog(spark, folder).collect()]
    found = _found(analysis.match_retyped_titles(spark, folder))
    assert found == _all_pairs(items) and found


def test_the_keys_of_titles_are_never_broadcast(spark):
    titles = spark.createDataFrame([(1999, "the long road", 1), (1999, "the long rode", 2)], "release_year int, compared string, first long")
    found = _near_titles(titles)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin [key") == 2
    assert [tuple(r) for r in found.collect()] == [(2, 1, 2)]
