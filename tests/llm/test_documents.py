"""Document operators against brute force on small rows. All texts are made up for the tests."""

import hashlib
import random
import re
import textwrap
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import keep_good
from ratewise.llm import jaccard_join
from ratewise.llm.bpe import decode_ids, encode_texts, load, round_trip_digests
from ratewise.llm.jaccard_join import jaccard_components
from ratewise.llm.licences import find_licences, full_texts, known_licences
from ratewise.llm.minhash import edited_fingerprints, near_duplicates
from ratewise.llm.packing import pack_documents, packed_sequences, plan_bins
from ratewise.llm.quality import select_good
from ratewise.llm.sharding import shard_records
from ratewise.llm.substrings import remove_repeats
from ratewise.session import checkpoint_dir

SCHEMA = "doc_id BIGINT, text STRING, id STRING, key STRING, n BIGINT, size STRING, shard STRING"
WORDS = ["".join(random.Random(i).choices("abcdefghij", k=4)) for i in range(3000)]


def _text(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _edit(text, every, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) if rng.random() < 1 / every else w for w in text.split(" "))


def _rows():
    """Originals, exact and near copies, short, empty, blank and null texts, and one very long text."""
    texts = [_text(i, 20 + 17 * i) for i in range(30)]
    texts += [texts[3]] * 12 + [_edit(texts[20], every, every) for every in (20, 40, 80, 160, 320) for _ in range(8)]
    texts += ["", "   ", None, "One", "one", "Two Words", "two\twords", _text(99, 60_000), "x" * 50_000, "é漢 <|endoftext|> \x1c ok"]
    return [(i, t, "id", "key", i, "size", "shard") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_jaccard_components_equal_brute_force(documents, k, percent):
    sets = {row[0]: _shingles(row[1], k) for row in _rows()}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(documents, n_words=k, percent=percent).collect()}
    assert got == {i: (len(s), root(i)) for i, s in sets.items()}


def test_encoding_equals_the_tokenizers_library_and_decodes_back(documents, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    library.no_truncation()
    ids = {row[0]: library.encode(row[1] or "", add_special_tokens=False).ids for row in _rows()}
    encoded = encode_texts(documents, tokenizer)
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()} == ids
    assert {r.doc_id: r.text for r in decode_ids(encoded, tokenizer).collect()} == {row[0]: row[1] or "" for row in _rows()}
    for r in round_trip_digests(documents, tokenizer).collect():
        assert r.n_tokens == len(ids[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(np.array(ids[r.doc_id], "<u4").tobytes()).hexdigest()


def test_every_character_is_encoded_as_by_the_library(tokenizer):
    library, encoder = Tokenizer.from_file(tokenizer), load(tokenizer)[0]
    library.no_truncation()
    characters = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    for low in range(0, len(characters), 1 << 14):
        text = " ".join(f"{c}'s a{c}1{c}" for c in characters[low : low + (1 << 14)])
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(documents, tokenizer):
    packed = pack_documents(documents, tokenizer, capacity=256, with_ids=True)
    rows = packed.collect()
    library = Tokenizer.from_file(tokenizer)
    whole = {row[0]: library.encode(row[1] or "", add_special_tokens=False).ids + [0] for row in _rows()}
    for i, ids in whole.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == ids
        assert all(r.length == 256 for r in pieces[1:]) and all(r.ids_crc32 == zlib.crc32(r.ids) for r in pieces)
    sequences = {r.sequence_id: r.ids for r in packed_sequences(packed).collect()}
    assert all(len(ids) <= 4 * 256 for ids in sequences.values())
    for r in rows:
        assert sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == r.ids
    assert len(sequences) <= 1.02 * sum(map(len, whole.values())) / 256 + 1


def test_a_pair_replaces_a_smaller_document_that_leaves_a_gap():
    plan = plan_bins({60: 1, 30: 1, 25: 1, 15: 1}, 100)
    assert sum(times for _, times in plan) == 2 and ({60: 1, 25: 1, 15: 1}, 1) in plan


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    texts = [_text(i, 50 + i % 40) for i in range(600)] + [_text(5, 55)] * 300 + [None, ""]
    sharded = shard_records(spark.createDataFrame([(i, t, "", "", 0, "", "") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert sorted(r.doc_id for r in sharded) == list(range(len(texts)))
    size = Counter()
    for r in sharded:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
        size[r.shard] += r["size"]
    assert len(size) == 8 and max(size.values()) - min(size.values()) < 1500
    for shard in size:
        assert sorted(r.slot for r in sharded if r.shard == shard) == list(range(sum(r.shard == shard for r in sharded)))


def test_repeated_passages_go_from_all_but_the_first_document(spark):
    passage = _text(7, 55)
    texts = {i: f"{_text(100 + i, 40)}\n{passage} {_text(200 + i, 30 + i)}" for i in range(30)} | {40: _text(300, 200), 41: None, 42: "the " * 90}
    frame = spark.createDataFrame([(i, t, "", "", 0, "", "") for i, t in texts.items()], SCHEMA)
    cut = {r.doc_id: r for r in remove_repeats(frame).collect()}
    assert {i for i, r in cut.items() if r.removed_words} == set(range(1, 30))
    assert all(cut[i].text == texts[i] for i in (0, 40, 41, 42))
    for i in range(1, 30):
        assert 28 <= cut[i].removed_words <= 60 and texts[i].split("\n")[0][:150] in cut[i].text and cut[i].text.endswith(texts[i][-100:])


def test_a_passage_goes_only_if_one_document_holds_it(spark):
    words = _text(8, 300).split(" ")
    pieces = [f"{_text(400 + i, 30)} {' '.join(words[i : i + 24])} {_text(800 + i, 30)}" for i in range(0, 280, 8)]
    frame = spark.createDataFrame([(i, t, "", "", 0, "", "") for i, t in enumerate([*pieces, " ".join(words)])], SCHEMA)
    assert not [r.doc_id for r in remove_repeats(frame).collect() if r.removed_words]


def test_copies_of_short_texts_go_whole_beside_any_other_text(spark):
    texts = [_text(900 + i // 2 % 20, 28 + i // 2 % 20) if i % 2 else _text(2000 + i, 40) for i in range(120)]
    frame = spark.createDataFrame([(i, t, "", "", 0, "", "") for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    cut = {r.doc_id: r.removed_words for r in remove_repeats(frame).collect()}
    assert cut == {i: len(t.split(" ")) if t in texts[:i] else 0 for i, t in enumerate(texts)}


def test_fingerprints_follow_the_next_document(documents):
    texts = [row[1] or "" for row in sorted(_rows(), reverse=True)]
    expected = {row[0]: a[: len(a) - len(a) // 3] + b[: len(a) // 3] for row, a, b in zip(sorted(_rows(), reverse=True), texts, texts[1:] + texts[:1])}
    rows = {r.doc_id: r for r in edited_fingerprints(documents).collect()}
    assert {i: r.edited for i, r in rows.items()} == expected
    assert rows[3].fingerprint == rows[31].fingerprint != rows[4].fingerprint
    assert 0.35 < rows[29].near_edited < 0.65 and rows[10].near_next < 0.05
    near = {r.doc_id: r.component_id for r in near_duplicates(documents).collect()}
    assert {near[i] for i in (3, *range(30, 42))} == {3} and near[80] == 20 and 15 not in near


def test_likeness_is_near_the_jaccard_similarity_of_the_shingle_sets(spark):
    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    # The same 400 words with ever more of them replaced from the end on.
    texts = [" ".join(_text(1, 400).split(" ")[: 400 - cut] + _text(10 + cut, cut).split(" ")[:cut]) for cut in range(0, 400, 40)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in edited_fingerprints(frame).collect():
        here, after = shingles(texts[row.doc_id]), shingles(texts[row.doc_id - 1])
        # Four standard errors of a share over 128 places.
        assert abs(row.near_next - len(here & after) / len(here | after)) < 0.18


def test_equal_texts_are_near_copies_and_wordless_ones_are_not(spark):
    texts = [None, "", " ", "\t", _text(1, 50), _text(2, 50), _text(1, 50), _text(1, 50), "one", "one"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(frame).collect()} == {4: 4, 6: 4, 7: 4, 8: 8, 9: 8}
    assert near_duplicates(frame.limit(0)).count() == 0


def test_the_near_copy_search_leaves_no_table_of_bands_or_shingles(spark):
    def tables():
        return {path for name in ("digests", "bands", "meetings", "arrays") for path in Path(checkpoint_dir(spark), "llm").glob(f"{name}-*")}

    before = tables()
    texts = [_text(1, 80), _edit(_text(1, 80), 80, 5), _text(2, 80)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), percent=50)
    assert tables() == before
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0}


def test_near_copies_are_found_among_many_documents_with_the_same_boilerplate(spark):
    texts = [f"{_text(50, 300)} {_text(3000 + i, 60)}" for i in range(60)]
    texts += [" ".join(t.split(" ")[:-12]) + f" {_text(4000 + i, 12)}" for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(i, t, "", "", 0, "", "") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.component_id for r in near_duplicates(frame).collect()} == {i: i % 60 for i in range(120)}


def test_selection_keeps_good_documents(spark):
    good = [(i, _text(i, 80), "", "", 0, "", "") for i in range(600)]
    bad = [(1000 + i, " ".join([WORDS[i]] * 40 + [WORDS[i + 1].upper() + "!!"] * 40), "", "", 0, "", "") for i in range(100)]
    odd = [(2000, None, "", "", 0, "", ""), (2001, "", "", "", 0, "", "")]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 600, 2)] + [(1000 + i, 0) for i in range(50)], "doc_id BIGINT, quality INT")
    kept = {r.doc_id for r in select_good(spark.createDataFrame(good + bad + odd, SCHEMA), labels).collect()}
    assert len(kept & set(range(1, 600, 2))) >= 297 and {2000, 2001} <= kept
    assert len(kept & set(range(1000, 1100))) <= 10
    assert select_good(spark.createDataFrame(good, SCHEMA), labels.limit(0)).count() == 600


def test_licences_are_found_in_any_spelling(spark):
    mit = known_licences(spark).where("licence = 'MIT'").first().text
    texts = ["Copyright (c) 2020 Jo\n" + mit.upper().replace("\n", "  \r\n"), "text\nreleased under the mit licence\nmore", "MIT is a school", None, ""]
    found = find_licences(spark.createDataFrame([(i, t, "", "", 0, "", "") for i, t in enumerate(texts)], SCHEMA), known_licences(spark)).collect()
    assert {(r.doc_id, r.line, r.licence) for r in found if r.line in (0, 2) and r.doc_id != 0 or r.line == 0} == {(0, 0, "MIT"), (1, 2, "MIT")}


def test_a_long_good_document_of_unseen_words_does_not_let_bad_ones_pass(spark):
    good = [(i, _text(i, 80), "", "", 0, "", "") for i in range(200)]
    good += [(i, " ".join(f"{w}{i}" for w in _text(i, 4000).split(" ")), "", "", 0, "", "") for i in (200, 201)]
    bad = [(1000 + i, " ".join([WORDS[i]] * 40 + [WORDS[i + 1].upper() + "!!"] * 40), "", "", 0, "", "") for i in range(100)]
    frame = spark.createDataFrame(good + bad, SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(202)], "doc_id BIGINT, quality INT")
    kept = {r.doc_id for r in select_good(frame, labels).collect()}
    assert len([i for i in kept if i < 200]) >= 196 and len([i for i in kept if i >= 1000]) <= 10


def test_good_documents_without_an_id_stay(spark, scratch_dir):
    bad = [" ".join([f"{WORDS[i]}!!"] * 80) for i in range(40)]
    rows = [(i, _text(i, 80), "", "", 0, "", "") for i in range(300)] + [(1000 + i, t, "", "", 0, "", "") for i, t in enumerate(bad)]
    rows += [(None, t, "", "", 0, "", "") for t in [_text(5000, 80), _text(5001, 80), " ".join(["odd!!"] * 80), None]]
    spark.createDataFrame([(i, 1) for i in range(300)], "doc_id BIGINT, quality INT").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = keep_good(spark, spark.createDataFrame(rows, SCHEMA), scratch_dir).where("doc_id is null")
    assert {r.text for r in kept.collect()} == {_text(5000, 80), _text(5001, 80), None}


def test_full_licence_texts_are_found_however_wrapped(spark):
    third = "Neither the name of Example Ltd nor the names of its contributors"
    texts = {}
    for licence, text in full_texts():
        if licence in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "Unlicense"):  # without copyright lines of their own
            paragraphs = text.replace("Neither the name of the copyright holder nor the names of its contributors", third).split("\n\n")
            for width in (60, 66, 72, 78):
                texts["Copyright (c) 2020, Example Ltd\nAll rights reserved.\n\n" + "\n\n".join(textwrap.fill(p, width) for p in paragraphs)] = licence
        else:
            texts["\n".join(f" * {line}" for line in text.replace("[yyyy] [name of copyright owner]", "2020 Example Ltd").split("\n"))] = licence
    isc = "notice and this permission notice appear in all copies."
    assert any(f"\ncopyright {isc}" in text for text in texts)
    rows = [(i, text, "", "", 0, "", "") for i, text in enumerate(texts)]
    rows.append((-1, 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file', "", "", 0, "", ""))
    found = {(r.doc_id, r.line): r.licence for r in find_licences(spark.createDataFrame(rows, SCHEMA), known_licences(spark)).collect()}
    assert {i: found.get((i, 0)) for i in range(len(texts))} == dict(enumerate(texts.values()))
    assert found[-1, 1] == "Apache-2.0" and {"GPL-2.0", "GPL-3.0", "LGPL-3.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0"} <= set(texts.values())


def test_empty_tables_give_empty_results(nothing, tokenizer, spark):
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT")
    results = [
        jaccard_components(nothing), pack_documents(nothing, tokenizer), shard_records(nothing), remove_repeats(nothing), edited_fingerprints(nothing),
        select_good(nothing, labels), find_licences(nothing, known_licences(spark)), round_trip_digests(nothing, tokenizer),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_null_and_repeated_ids_do_not_crash(spark, tokenizer):
    rows = [(None, _text(1, 90), "", "", 0, "", ""), (None, None, "", "", 0, "", ""), *[(5, _text(2, 90), "", "", 0, "", "")] * 3, (5, _text(3, 90), "", "", 0, "", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert [f.count() for f in (jaccard_components(frame), pack_documents(frame, tokenizer), shard_records(frame), remove_repeats(frame))] == [6] * 4
    assert edited_fingerprints(frame).count() == 4


def test_no_pair_is_tried_twice(spark, monkeypatch):
    tried, verify = [], jaccard_join.verified_links

    def recording(pairs, arrays, percent):
        tried.extend(tuple(sorted(r)) for r in pairs.select("a", "b").collect())
        return verify(pairs, arrays, percent)

    monkeypatch.setattr(jaccard_join, "verified_links", recording)
    texts = [_edit(_text(i % 3, 150), every, i) for i, every in enumerate([6, 9, 12, 15, 18, 25, 30, 40] * 9)]
    frame = spark.createDataFrame([(i, t, "", "", 0, "", "") for i, t in enumerate(texts)], SCHEMA)
    jaccard_components(frame, n_words=1, percent=80).count()
    assert len(tried) > len(texts) and len(tried) == len(set(tried))


def test_the_search_for_near_copies_leaves_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    spark.conf.set(setting, "false")
    words = "one two three four five six seven"
    found = near_duplicates(spark.createDataFrame([(1, words), (2, words), (3, "other")], "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1)}
    assert spark.conf.get(setting) == "true"
