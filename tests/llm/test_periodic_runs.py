"""Periodic runs against brute force. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from ratewise.llm.periodic_runs import _runs_by_text, collapse_runs
from ratewise.llm.words import random_words


def _brute_force(words, least):
    """All maximal stretches with their smallest period, by trying every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            if words[start] != words[start + period]:
                start += 1
                continue
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start >= period:
                found.setdefault((start, stop + period), period)
            start = stop
    return sorted((a, b - a, period) for (a, b), period in found.items() if b - a >= least)


def _strings():
    rng = random.Random(5)
    yield from ("".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(150))
    for _ in range(150):  # periods within periods, cut at odd places
        root = "".join(rng.choices("ab", weights=[6, 1], k=rng.randint(1, 5)))
        text = ""
        for _ in range(rng.randint(1, 4)):
            text += (root * 40)[rng.randint(0, 3) : rng.randint(4, 60)]
        yield text * rng.randint(1, 4) + "".join(rng.choices("ab", k=5))
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield fibonacci[-1]
    yield "".join(str(bin(i).count("1") % 2) for i in range(512))
    yield "a" * 400 + "b" + "a" * 400
    yield ("ab" * 60 + "a") * 3
    yield ("a" * 50 + "b") * 5 + "c" + ("a" * 50 + "b") * 3


def test_runs_equal_brute_force():
    values = dict(zip("abc01", random_words(5, 9)))
    texts = list(_strings())
    for least in (2, 12):
        for group in ([t] for t in texts[:60]), (texts[i::7] for i in range(7)):
            for block in group:
                words = np.array([values[c] for t in block for c in t], np.uint64)
                bounds = np.concatenate([[0], np.cumsum([len(t) for t in block])]).astype(np.int64)
                (text, *fields), repeats = _runs_by_text(words, bounds, least)
                for i, t in enumerate(block):
                    expected = _brute_force(t, least)
                    assert list(zip(*(x[text == i].tolist() for x in fields))) == expected, t
                    dropped = {k for a, n, p in expected for k in range(a + p, a + n)}
                    assert set(np.flatnonzero(repeats[bounds[i] : bounds[i + 1]])) == dropped


def test_documents_keep_one_period_of_each_run(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    line = " ".join(words[:30])
    texts = [" ".join(rng.choices(words, k=k)) for k in (5, 300, 4000)]
    texts += [f"Start\t{line}\n{line}\n {line} {words[0]} end", "No no " * 9, "no\x0b" * 11, "no " * 12, "é 漢 x " * 7, None, "", " \n", texts[1]]
    rows = [(i, t, "x", "x") for i, t in enumerate(texts)] + [(None, texts[3], "x", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, period string").repartition(2)
    got = {r.doc_id: r for r in collapse_runs(documents).collect()}
    assert len(got) == len(rows)
    for i, t, *_ in rows:
        parts = [w.decode() for w in (t or "").encode().split()]
        expected = _brute_force(parts, 12)
        dropped = {k for a, n, p in expected for k in range(a + p, a + n)}
        assert (got[i].n_words, [tuple(r) for r in got[i].runs]) == (len(parts), expected)
        assert got[i].collapsed == " ".join(w for k, w in enumerate(parts) if k not in dropped)
    assert [tuple(r) for r in got[3].runs] == [(1, 91, 30)] and got[3].collapsed == f"Start {line} end"


@pytest.mark.parametrize("n_words", [200_000])
def test_a_very_long_text_takes_time_in_proportion(n_words):
    rng = np.random.default_rng(7)
    words = rng.integers(1, 2**62, 5000).astype(np.uint64)[rng.integers(0, 5000, n_words)]
    words[50_000:150_000] = np.resize(words[:33_000], 100_000)
    (_, start, length, period), _ = _runs_by_text(words, np.array([0, n_words]), 12)
    at = np.argmax(length)
    assert period[at] == 33_000 and start[at] <= 50_000 and length[at] >= 100_000


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
