"""Benchmark contamination against brute force. All texts are made up for the tests."""

import random
import re

import pytest

from ratewise.llm.contamination import find_contamination

LETTERS = "ab"


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(text, items, window):
    words = _words(text)
    hit, found = set(), set()
    for item, item_text in items:
        parts = _words(item_text)
        size = min(window, len(parts))
        for i in range(len(parts) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == parts[i : i + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(words), len(hit), sorted(x for x in found if x is not None)


def _text(rng, n):
    return rng.choice([" ", ", ", "\n"]).join("".join(rng.choices(LETTERS, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def items():
    rng = random.Random(1)
    texts = [_text(rng, n) for n in (1, 2, 3, 4, 5, 6, 7, 9, 12, 14, 30, 30)]
    return [(str(i), t) for i, t in enumerate(texts)] + [("3", texts[3]), ("100", texts[10]), (None, "Zürich été 99 100"), ("9", None), ("8", "?!")]


@pytest.mark.parametrize("window", [2, 5, 10])
def test_contamination_equals_brute_force(spark, items, window):
    rng = random.Random(2)
    texts = [_text(rng, rng.randint(1, 60)) for _ in range(150)]
    texts += [f"{_text(rng, 5)} {items[rng.randrange(12)][1].upper()} {_text(rng, 5)}" for _ in range(50)]
    texts += [None, "", " ?", "in ZüRICH-été, 99_100!", items[11][1], items[11][1], f"{_text(rng, 3000)} {items[10][1]}"]
    rows = [(i, t, "x", "x") for i, t in enumerate(texts)] + [(None, items[10][1], "x", "x"), (5, texts[5], "x", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, key string, words string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = find_contamination(documents, benchmark, window=window).collect()
    expected = [(i, *_brute_force(t, items, window)) for i, t, *_ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_empty_tables(spark, items):
    no_documents = spark.createDataFrame([], "doc_id long, text string")
    no_items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_contamination(no_documents, spark.createDataFrame(items, "item_id string, text string")).collect() == []
    assert [tuple(r) for r in find_contamination(some, no_items).collect()] == [(1, 2, 0, [])]
