"""Streaming ingest across a restart equals the batch cleaning of all rows."""

import os

from pyspark.sql import functions as F

from ratewise.operators.cleaning import clean_ratings
from ratewise.operators.ranking import trending_items
from ratewise.plans.store import TableStore
from ratewise.streaming import ingest

SCHEMA = "user_id bigint, item_id bigint, rating double, epoch_s bigint, received_at string"

# Made-up rating log rows: repeats, a re-rating, a late row that wins, a late
# row that loses, and invalid rows.
BATCHES = [
    [(1, 1, 4.0, 1000, "1970-01-01 01:00:00"), (1, 1, 4.0, 1000, "1970-01-01 01:00:00"), (2, 1, 3.0, 1100, "1970-01-01 01:00:00"),
     (3, 2, 6.0, 1200, "1970-01-01 01:00:00"), (4, 9, 3.0, 1300, "1970-01-01 01:00:00")],
    [(1, 1, 2.5, 2000, "1970-01-01 02:00:00"), (2, 2, 5.0, 2100, "1970-01-01 02:00:00"), (5, 1, 1.0, None, "1970-01-01 02:00:00"),
     (6, 2, 3.5, 5000, "1970-01-01 01:00:00")],
    [(2, 1, 4.5, 1500, "1970-03-01 00:00:00"), (1, 1, 5.0, 1900, "1970-03-01 00:00:00"), (3, 2, float("nan"), 1200, "1970-01-01 01:00:00")],
]


def _write(spark, folder, i):
    df = spark.createDataFrame(BATCHES[i], SCHEMA).withColumn("received_at", F.to_timestamp("received_at"))
    df.coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))


def test_ingest_survives_restart(spark, scratch_dir):
    source_dir = os.path.join(scratch_dir, "log")
    root = os.path.join(scratch_dir, "ingest")
    known = spark.createDataFrame([(1,), (2,)], "item_id bigint")
    _write(spark, source_dir, 0)
    _write(spark, source_dir, 1)
    glob = os.path.join(source_dir, "part-*")
    ingest.ingest_ratings(spark, ingest.rating_stream(spark, glob, files_per_trigger=1), known, root)
    _write(spark, source_dir, 2)
    ingest.ingest_ratings(spark, ingest.rating_stream(spark, glob, files_per_trigger=1), known, root)
    ingest.ingest_ratings(spark, ingest.rating_stream(spark, glob, files_per_trigger=1), known, root)

    everything = spark.read.parquet(glob)
    clean, quarantine = clean_ratings(everything, known)
    cols = ["user_id", "item_id", "rating", "epoch_s", "received_at"]
    expected = sorted(tuple(r) for r in clean.select(*cols).collect())
    got = sorted(tuple(r) for r in ingest.read_ingested(spark, root, known).select(*cols).collect())
    assert got == expected
    q_expected = sorted((r.user_id, r.reason) for r in quarantine.collect())
    q_got = sorted((r.user_id, r.reason) for r in ingest.read_quarantine(spark, root, known).collect())
    assert q_got == q_expected


def test_item_stats_follow_re_ratings(spark, scratch_dir):
    source_dir = os.path.join(scratch_dir, "log")
    root = os.path.join(scratch_dir, "stats")
    known = spark.createDataFrame([(1,), (2,)], "item_id bigint")
    glob = os.path.join(source_dir, "part-*")
    for i in range(3):
        _write(spark, source_dir, i)
        ingest.stream_totals(spark, ingest.rating_stream(spark, glob, files_per_trigger=1), known, root)
    clean, _ = clean_ratings(spark.read.parquet(glob), known)
    expected = {r.item_id: (r.n, r.avg) for r in clean.groupBy("item_id").agg(F.count("*").alias("n"), F.avg("rating").alias("avg")).collect()}
    got = {r.item_id: (r.n, r.avg_rating) for r in ingest.read_item_stats(spark, root, known).collect()}
    assert set(got) == set(expected)
    for k, (n, avg) in expected.items():
        assert got[k][0] == n and abs(got[k][1] - avg) < 1e-9


def test_tables_and_item_stats_across_merged_batches(spark, scratch_dir, monkeypatch):
    # Made-up rows, one run of the stream each: every two batches are merged, and pairs are
    # re-rated within a merged table, across merged tables, and by a rating that is dated earlier.
    monkeypatch.setattr(ingest, "BATCHES_PER_MERGE", 2)
    runs = [
        [(15, 7, 4.0, 1000, "1970-01-01 01:00:00"), (15, 8, 3.0, 1000, "1970-01-01 01:00:00")],
        [(16, 7, 2.0, 1000, "1970-01-01 01:00:00"), (16, 8, 5.0, 1000, "1970-01-01 01:00:00"), (15, 7, 1.5, 999, "1970-01-01 01:00:00")],
        [(15, 8, 1.0, 2000, "1970-01-01 02:00:00"), (16, 7, 2.5, 900, "1970-01-01 02:00:00")],
        [(1 << 40, 8, 4.5, 1000, "1970-01-01 02:00:00")],
        [(15, 8, 2.0, 3000, "1970-01-01 02:00:00")],
    ]
    source_dir = os.path.join(scratch_dir, "log")
    root = os.path.join(scratch_dir, "stats")
    known = spark.createDataFrame([(7,), (8,)], "item_id bigint")
    glob = os.path.join(source_dir, "part-*")
    for i, rows in enumerate(runs):
        df = spark.createDataFrame(rows, SCHEMA).withColumn("received_at", F.to_timestamp("received_at"))
        df.coalesce(1).write.parquet(os.path.join(source_dir, f"part-{i}"))
        ingest.stream_totals(spark, ingest.rating_stream(spark, glob), known, root)
    assert sorted(os.listdir(os.path.join(root, "merged_winners"))) == ["v=0", "v=1"]
    got = {r.item_id: (r.n, r.avg_rating) for r in ingest.read_item_stats(spark, root, known).collect()}
    assert got == {7: (2, 3.0), 8: (3, (2.0 + 5.0 + 4.5) / 3)}
    current = {(r.user_id, r.item_id): r.rating for r in ingest.read_ingested(spark, root, known).collect()}
    assert current == {(15, 7): 4.0, (16, 7): 2.0, (15, 8): 2.0, (16, 8): 5.0, (1 << 40, 8): 4.5}


def test_ratings_of_an_item_count_once_a_later_catalogue_lists_it(spark, scratch_dir):
    source_dir, root = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ingest")
    _write(spark, source_dir, 0)
    source = ingest.rating_stream(spark, os.path.join(source_dir, "part-*"))
    known = spark.createDataFrame([(1,), (2,)], "item_id bigint")
    ingest.stream_totals(spark, source, known, root)
    more = known.union(spark.createDataFrame([(9,)], "item_id bigint"))
    assert [r.user_id for r in ingest.read_quarantine(spark, root, known).where("reason = 'unknown_item'").collect()] == [4]
    assert ingest.read_quarantine(spark, root, more).where("reason = 'unknown_item'").count() == 0
    assert {r.user_id for r in ingest.read_ingested(spark, root, more).collect()} == {1, 2, 4}
    assert {r.item_id: r.n for r in ingest.read_item_stats(spark, root, more).collect()} == {1: 2, 9: 1}


def test_trending_items_follow_late_rows_and_re_ratings(spark, scratch_dir):
    # Made-up rows: (user, item, rating, day given, day arrived), one run of the stream each.
    runs = [
        [(1, 1, 4.0, "2001-01-05", "2001-01-05"), (2, 1, 4.0, "2001-01-31", "2001-01-31"), (1, 2, 3.0, "2001-02-01", "2001-02-01"),
         (5, 9, 3.0, "2001-02-01", "2001-02-01")],
        # User 2 rates item 1 again in February; a January rating of item 3 arrives late, and one row comes twice.
        [(2, 1, 5.0, "2001-02-03", "2001-02-03"), (3, 3, 2.0, "2001-01-09", "2001-04-01"), (1, 2, 3.0, "2001-02-01", "2001-02-01")],
        [(3, 2, 2.0, "2001-02-09", "2001-04-01"), (4, 3, 2.0, "2001-04-09", "2001-04-10")],
    ]
    catalog = spark.createDataFrame([(1, "One"), (2, "Two"), (3, None)], "item_id bigint, title string")
    source_dir, root = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "trend")
    for i, rows in enumerate(runs):
        days = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, given string, arrived string")
        day = F.unix_timestamp(F.to_timestamp("given"))
        log = days.select("user_id", "item_id", "rating", day.alias("epoch_s"), F.to_timestamp("arrived").alias("received_at"))
        log.coalesce(1).write.parquet(os.path.join(source_dir, f"part-{i}"))
        source = ingest.rating_stream(spark, os.path.join(source_dir, "part-*"))
        ingest.stream_totals(spark, source, catalog, root, by_month=True, follow=lambda totals: trending_items(totals, catalog, 2))
    found = trending_items(ingest.read_totals(spark, root, by_month=True), catalog, 2)
    got = sorted((str(r.month)[:7], r.position, r.item_id, r.title, r.n, r.n_before) for r in found.collect())
    assert got == [("2001-01", 1, 1, "One", 1, 0), ("2001-01", 2, 3, None, 1, 0), ("2001-02", 1, 2, "Two", 2, 0), ("2001-04", 1, 3, None, 1, 0)]
    kept = TableStore(spark, root).read("result/v=2")
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, found.collect()))
