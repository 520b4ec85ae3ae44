"""Parsing raw catalogue and rating lines."""

from pyspark.sql import functions as F

from ratewise.sources import catalog_lines as cat
from ratewise.sources import rating_lines as rl


def _lines(spark, values, file="catalog/2007-06-01/movies-0.dat"):
    return spark.createDataFrame([(file, i + 1, v) for i, v in enumerate(values)], "file string, line_no bigint, value string")


def test_catalog_lines_split_into_three_fields(spark):
    # Made-up catalogue lines covering quotes, extra separators, blanks and junk.
    lines = _lines(spark, [
        '1::"Q" Show: A (1998)::a',
        "2::a::b::c",
        " 3 ::Title (2001)::Drama\r",
        "::::",
        "movieId::title::genres",
        "only-one-field",
        "",
        "12x::Bad id (1999)::Comedy",
    ])
    parsed = {r.line_no: r for r in cat.parse_catalog_lines(lines).collect()}
    assert set(parsed) == {1, 2, 3}
    assert parsed[1].title == '"Q" Show: A (1998)' and parsed[1].genres == "a"
    assert parsed[2].title == "a" and parsed[2].genres == "b::c"
    assert parsed[3].item_id == 3 and parsed[3].genres == "Drama"
    rejects = {r.line_no for r in cat.catalog_line_rejects(lines).collect()}
    assert rejects == {4, 5, 6, 7, 8}


def test_title_year_split(spark):
    lines = _lines(spark, [
        "1::A (b) (1995)::x",
        "2::No year::x",
        "3::Trailing blank (1999) ::x",
        "4::Return inside (2003)\r::x",
        "5::佽仲 (1993)::x",
    ])
    got = {r.item_id: (r.title, r.release_year) for r in cat.split_title_year(cat.parse_catalog_lines(lines)).collect()}
    assert got[1] == ("A (b)", 1995)
    assert got[2] == (None, None)
    assert got[3] == (None, None)
    assert got[4] == (None, None)
    assert got[5] == ("佽仲", 1993)


def test_latest_snapshot_wins(spark):
    rows = [
        ("catalog/2007-06-01/movies-0.dat", 1, "1::Old (1990)::Drama"),
        ("catalog/2008-11-15/movies-0.dat", 1, "1::NEW  (1990)::Comedy|Drama"),
        ("catalog/2007-06-01/movies-0.dat", 2, "2::Kept (1991)::War"),
        ("catalog/2007-06-01/movies-0.dat", 3, "2::Kept (1991)::War"),
    ]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, value string")
    versions = cat.catalog_versions(cat.parse_catalog_lines(lines))
    current = {r.item_id: r for r in cat.current_catalog(versions).collect()}
    assert current[1].title == "NEW " and current[1].genres == ["Comedy", "Drama"] and current[1].snapshot == "2008-11-15"
    assert current[2].title == "Kept"
    history = cat.replaced_versions(versions).collect()
    assert sorted((r.item_id, r.snapshot) for r in history) == [(1, "2007-06-01"), (2, "2007-06-01")]


def test_rating_lines_parse_and_quarantine(spark):
    # Made-up rating log lines, with the dirt a drop carries.
    lines = _lines(spark, [
        "7::1::4::1225000000",
        " 8 :: 1 :: 3.5 :: 1225000001 ",
        "9::1::4.0::1225000002\r",
        "10::1::four::1225000003",
        "11::1::3",
        "12::1::3::1225000004::extra",
        "userId::movieId::rating::timestamp",
        "",
        "13::1::6::1225000005",
        "14::999::3::1225000006",
        "7::1::4::1225000000",
    ], file="logs/2008-09/ratings-0.dat")
    known = spark.createDataFrame([(1,)], "item_id bigint")
    valid, quarantine = rl.parse_rating_lines(rl.check_rating_lines(lines, known))
    assert sorted((r.user_id, r.rating) for r in valid.collect()) == [(7, 4.0), (8, 3.5), (9, 4.0)]
    reasons = {r.line_no: r.reason for r in quarantine.collect()}
    assert reasons == {4: "unparsable", 5: "unparsable", 6: "unparsable", 7: "unparsable", 8: "unparsable",
                       9: "bad_rating", 10: "unknown_item"}


def test_merge_prefers_later_time_then_known_arrival(spark):
    clean = spark.createDataFrame(
        [(1, 1, 3.0, 100, "2000-01-01 00:00:00"), (1, 2, 3.0, 100, "2000-01-01 00:00:00")],
        "user_id bigint, item_id bigint, rating double, epoch_s bigint, received_at string",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    drops = spark.createDataFrame([(1, 1, 5.0, 200), (1, 2, 5.0, 100)], "user_id bigint, item_id bigint, rating double, epoch_s bigint")
    drops = drops.withColumn("received_at", F.lit(None).cast("timestamp"))
    merged = {r.item_id: r.rating for r in rl.merge_into_clean(clean, drops).collect()}
    assert merged == {1: 5.0, 2: 3.0}
    again = rl.merge_into_clean(rl.merge_into_clean(clean, drops), drops)
    assert {r.item_id: r.rating for r in again.collect()} == merged
