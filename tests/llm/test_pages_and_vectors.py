"""Page text and vector search on rows made up for the tests."""

import random

import numpy as np

from ratewise.llm.main_text import extract_main_text, train_labeller
from ratewise.llm.page_blocks import split_blocks
from ratewise.llm.vector_search import top_k

SCHEMA = "page_id BIGINT, url STRING, html STRING, id STRING"


def _sentence(rng):
    return " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(rng.randint(3, 40))).capitalize() + "."


def _page(i, holder, menu, extra):
    rng = random.Random(i)
    parts = [_sentence(rng) for _ in range(rng.randint(2, 9))]
    text = " ".join(["Title &amp; more", *parts]).replace("&amp;", "&")
    body = "".join(f"<p>{p.replace(' ', '  ', 1)}" for p in parts)
    links = "".join(f"<li><a href=/{k}>{_sentence(rng)[:12]}</a></li>" for k in range(5))
    page = f"<html><head><title>T</title><script>a='</p>'</script></head><body>{menu[0]}<ul>{links}</ul>{menu[1]}"
    return f"{page}{holder[0]}<h1>Title &amp; more</h1>{body}{holder[1]}{extra}", text


def test_main_text_of_marked_and_unmarked_pages(spark):
    marked = [_page(i, ("<article>", "</article>"), ("<nav>", "</nav>"), f"<footer>&copy; {_sentence(random.Random(-i))}</footer>") for i in range(120)]
    plain = [
        _page(i, ("<div class='post-content'>", "</div>"), ("<div class=menu>", "</div>"), "<div class='comments'><p>I like this text a lot.</p></div>")
        for i in range(200, 260)
    ]
    rows = [(i, "u", page, "x") for i, (page, _) in enumerate(marked + plain)] + [(900, None, None, "x"), (901, "u", "", "x"), (902, "u", "<p", "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r.page_id: r.text for r in extract_main_text(frame, train_labeller(frame)).collect()}
    assert len(got) == len(rows) and got[900] == got[901] == ""
    right = [got[i] == text for i, (_, text) in enumerate(marked + plain)]
    assert np.mean(right[:120]) >= 0.99 and np.mean(right[120:]) >= 0.9


def test_main_text_without_any_marked_page(spark):
    made = [
        _page(i, ("<div class='post-content'>", "</div>"), ("<div class=menu>", "</div>"), "<div class='comments'><p>I like this text a lot.</p></div>")
        for i in range(150)
    ]
    frame = spark.createDataFrame([(i, "u", page, "x") for i, (page, _) in enumerate(made)] * 2, SCHEMA)
    got = {r.page_id: r.text for r in extract_main_text(frame, train_labeller(frame)).collect()}
    assert np.mean([got[i] == text for i, (_, text) in enumerate(made)]) >= 0.8
    assert extract_main_text(frame.limit(0), train_labeller(frame.limit(0))).count() == 0


def test_blocks_keep_inline_text_together():
    blocks = split_blocks("<div>a<b>b</b> c<!-- x --> d<p>e<br>f</div>g")
    assert [b.text for b in blocks] == ["ab c d", "e", "f", "g"]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.2, (700, 40)).astype(np.float32)
    vectors[100:160] = vectors[0]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1001, [1.0, None], "x"), (1002, [float("nan")] * 40, "x"), (1003, [float("inf")] * 40, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<FLOAT>, score STRING").repartition(4)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(frame, frame.where("vec_id % 50 = 0")).collect()}
    whole = np.floor(256 * vectors.astype(float)).astype(np.int64)
    expected = {}
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, rank): (i, scores[i]) for rank, i in enumerate(best, 1)}
    assert got == expected
    assert top_k(frame.limit(0), frame.limit(0)).count() == 0


def test_repeated_queries_are_asked_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(8)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    frame = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    asked = spark.createDataFrame([rows[3], rows[3], (5, None)], frame.schema)
    got = [(r.query_id, r["rank"], r.vec_id) for r in top_k(frame, asked, k=3).orderBy("rank").collect()]
    assert got == [(3, 1, 7), (3, 2, 6), (3, 3, 5)]
    assert spark.conf.get(size) == before
