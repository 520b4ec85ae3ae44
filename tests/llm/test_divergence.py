"""The divergence of sources against a plain computation. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ratewise.llm import divergence
from ratewise.llm.divergence import PARTS, source_divergence

SCHEMA = "text string, lang string, source string, term string, n long, value string"


def _plain(rows, least, top):
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ([x or "" for x in row] for row in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = sorted((t for t, n in held[lang].items() if n >= least), key=lambda t: t.encode())
        whole = Counter()
        for source in sources:
            whole.update(counts[lang, source])

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + PARTS * (count[t] + 1) // (total + len(kept)) for t in kept}

        q_lang = shares(whole)
        p = {source: shares(counts[lang, source]) for source in sources}
        for a in sources:
            pairs = [(b, sum((p[a][t] - p[b][t]) ** 2 // p[b][t] for t in kept)) for b in sources if b != a]
            terms = [(t, (p[a][t] - q_lang[t]) ** 2 // q_lang[t]) for t in kept if counts[lang, a][t] and p[a][t] > q_lang[t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, a, part, item, value, rank) for rank, (item, value) in enumerate(found[:last], 1)]
    return sorted(out)


def _rows():
    rng = random.Random(3)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)] + ["Été", "漢字", "A", "a"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = []
    for i in range(200):
        text = rng.choice([" ", ", ", "1"]).join(rng.choices(words, weights, k=rng.randint(0, 60)))
        rows.append((text, rng.choice(["en", "en", "de", ""]), rng.choice(["s1", "s1", "s2", "s3", "é"])))
    rows += [(None, "en", "silent"), ("only here", "xx", "s1"), ("", "xx", "s2"), (None, None, None), ("wa wa", None, "s1"), rows[0], rows[0]]
    return [*rows, (" ".join(["waa"] * 5000), "en", "s2")]


@pytest.mark.parametrize("tile", [5, 1024])
def test_products_of_indicator_blocks_equal_a_sum_over_terms(monkeypatch, tile):
    monkeypatch.setattr(divergence, "TILE", tile)
    rng = np.random.default_rng(4)
    cells = [(t, s) for t in range(40) for s in range(6) if rng.random() < 0.5]
    term, source = np.array(cells).T
    absent = np.array([3, 5, 7, 11, 13, 17])[source]
    p = absent + rng.integers(1, 5, len(cells)) * 1000
    got = {(a, b): v for a, b, v in zip(*(x.tolist() for x in divergence.joint_prices(term, source, p, absent)))}
    expected = defaultdict(int)
    for i in range(len(cells)):
        for j in range(len(cells)):
            if term[i] == term[j] and source[i] != source[j]:
                price = [int((x - y) ** 2 // y) for x in (p[i], absent[i]) for y in (p[j], absent[j])]
                expected[int(source[i]), int(source[j])] += price[0] - price[1] - price[2] + price[3]
    assert got == expected


def test_divergence_equals_a_plain_computation(spark):
    rows = _rows()
    documents = spark.createDataFrame([(*row, "x", 1, "x") for row in rows], SCHEMA).repartition(4)
    assert sorted(tuple(r) for r in source_divergence(documents, top=20).collect()) == _plain(rows, 3, 20)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
