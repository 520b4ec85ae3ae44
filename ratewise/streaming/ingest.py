"""Structured Streaming ingest of the rating log.

``ingest_ratings`` keeps the clean ratings table current from a stream of rating log
files. The current rating of a (user_id, item_id) pair is a maximum over (epoch_s,
received_at, rating), so a maximum over per-batch maxima is the same: each micro-batch
writes its own winners, and readers take the winner among batches. Late rows are never
dropped, repeats change nothing, and no state is kept in executor memory however many
pairs there are. Tables are named by batch id and written once, so a batch replayed after
a restart changes nothing. Every ``BATCHES_PER_MERGE`` batches are merged into one table,
which keeps the number of tables to read small.

Rows of items that the catalogue doesn't list are kept like others and left out when the
table is read, so they count as soon as a later catalogue lists their item.

``stream_totals`` also keeps running counts and sums of ratings, per item or per month and
item: it compares a batch's winners with the table as it was before the batch, so that a
re-rating replaces the pair's earlier rating, and writes the totals as a new version per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import epoch_to_utc
from ratewise.operators.cleaning import CLEAN_COLUMNS, checked_ratings, current_ratings
from ratewise.plans.store import TableStore

RATINGS_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, epoch_s BIGINT, received_at TIMESTAMP"
PAIR = ["user_id", "item_id"]
UNKNOWN = "unknown_item"

#: Files of the log in a micro-batch, so that a long log is not read as one batch.
FILES_PER_BATCH = 1000
#: Batches whose winners are merged into one table. Fixed, as it names the saved tables.
BATCHES_PER_MERGE = 50


def as_glob(path: str) -> str:
    """A glob matching exactly ``path``, as the file stream source takes folders or globs only."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


def rating_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A stream over the Parquet rating log files at ``path`` (a folder or glob)."""
    return spark.readStream.schema(RATINGS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def _winners(store: TableStore, end: int) -> DataFrame:
    """The winners of all batches below ``end``, merged ones first: at most one row per pair and table."""
    merged = end // BATCHES_PER_MERGE
    names = [f"merged_winners/v={m}" for m in range(merged)]
    names += [f"winners/v={b}" for b in range(merged * BATCHES_PER_MERGE, end)]
    if not names:
        return store.spark.createDataFrame([], RATINGS_SCHEMA)
    # One relation over all tables, so the plan does not grow with their number.
    return store.spark.read.schema(RATINGS_SCHEMA).parquet(*[store.finished_path(name) for name in names])


def _save_batch(store: TableStore, batch: DataFrame, batch_id: int, known_items: DataFrame) -> DataFrame:
    """Write the batch's winners and quarantined rows once, and merge winners when enough batches are there."""
    sound, bad = checked_ratings(batch)
    unknown = sound.join(known_items.select("item_id"), "item_id", "left_anti").select(*CLEAN_COLUMNS, F.lit(UNKNOWN).alias("reason"))
    store.write_version(bad.unionByName(unknown), "quarantine", batch_id)
    winners = store.write_version(current_ratings(sound), "winners", batch_id)
    merged, rest = divmod(batch_id + 1, BATCHES_PER_MERGE)
    if rest == 0:
        paths = [store.finished_path(f"winners/v={b}") for b in range(batch_id + 1 - BATCHES_PER_MERGE, batch_id + 1)]
        together = store.spark.read.schema(RATINGS_SCHEMA).parquet(*paths)
        store.write_version(current_ratings(together), "merged_winners", merged - 1)
    return winners


def _run(source: DataFrame, save: Callable[[DataFrame, int], None], root: str) -> None:
    """Pass all input that is available now to ``save``, from where the last run stopped."""
    writer = source.writeStream.option("checkpointLocation", f"{root}/_checkpoints/batches")
    writer.trigger(availableNow=True).foreachBatch(save).start().awaitTermination()


def ingest_ratings(spark: SparkSession, source: DataFrame, known_items: DataFrame, root: str) -> None:
    """Run the ingest until the stream's available input is consumed.

    ``root`` holds the written tables and the checkpoint; rerunning with the same root
    resumes where the last run stopped.
    """
    store = TableStore(spark, root)

    def save(batch: DataFrame, batch_id: int) -> None:
        _save_batch(store, batch, batch_id, known_items)

    _run(source, save, root)


def read_ingested(spark: SparkSession, root: str, known_items: DataFrame) -> DataFrame:
    """The clean ratings table: the winner of every pair across batches, for items that the catalogue lists."""
    store = TableStore(spark, root)
    latest = store.latest_version("winners")
    current = current_ratings(_winners(store, 0 if latest is None else latest + 1))
    return current.join(known_items.select("item_id"), "item_id", "left_semi").select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, root: str, known_items: DataFrame) -> DataFrame:
    """Every invalid row of the log with its reason, without rows whose item has been listed since."""
    store = TableStore(spark, root)
    latest = store.latest_version("quarantine")
    schema = RATINGS_SCHEMA + ", reason STRING"
    if latest is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[store.finished_path(f"quarantine/v={b}") for b in range(latest + 1)])
    unknown = rows.where(F.col("reason") == UNKNOWN).join(known_items.select("item_id"), "item_id", "left_anti")
    return rows.where(F.col("reason") != UNKNOWN).unionByName(unknown)


# Running totals --------------------------------------------------------------------------


def rating_month() -> F.Column:
    """The first day of the UTC month in which a rating was given."""
    return F.trunc(epoch_to_utc("epoch_s").cast("date"), "month")


def current_changes(winners: DataFrame, before: DataFrame) -> DataFrame:
    """What a batch's winners change in the clean table: item_id, epoch_s, rating and n, 1 for a row added and -1 for one replaced."""
    met = before.join(winners.select(*PAIR), PAIR, "left_semi")
    rows = met.select(*CLEAN_COLUMNS, F.lit(True).alias("old")).unionByName(winners.select(*CLEAN_COLUMNS, F.lit(False).alias("old")))
    order = F.struct("epoch_s", "received_at", "rating")
    pairs = rows.groupBy(*PAIR).agg(F.max(order).alias("now"), F.max(F.when(F.col("old"), order)).alias("was"))
    changed = pairs.where(~F.col("now").eqNullSafe(F.col("was")))
    signed = F.array(F.struct(F.lit(1).alias("n"), F.col("now").alias("row")), F.struct(F.lit(-1).alias("n"), F.col("was").alias("row")))
    rows = changed.select("item_id", F.inline(signed)).where(F.col("row").isNotNull())
    return rows.select("item_id", "row.epoch_s", "row.rating", F.col("n").cast("long").alias("n"))


def stream_totals(
    spark: SparkSession,
    source: DataFrame,
    known_items: DataFrame,
    root: str,
    by_month: bool = False,
    follow: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Keep the count and sum of current ratings per item, or per month and item, from the stream.

    ``follow`` makes a result table of the totals, which is written anew after every batch.
    """
    store = TableStore(spark, root)
    keys = ["item_id", "month"] if by_month else ["item_id"]

    def save(batch: DataFrame, batch_id: int) -> None:
        winners = _save_batch(store, batch, batch_id, known_items)
        changes = current_changes(winners, _winners(store, batch_id)).withColumn("month", rating_month())
        changes = changes.select(*keys, "n", (F.col("n") * F.col("rating")).alias("total"))
        parts = store.read(f"totals/v={batch_id - 1}").unionByName(changes) if batch_id else changes
        added = parts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        totals = store.write_version(added.where("n > 0"), "totals", batch_id)
        if follow is not None:
            store.write_version(follow(totals), "result", batch_id)

    _run(source, save, root)


def read_totals(spark: SparkSession, root: str, by_month: bool = False) -> DataFrame:
    """The latest totals, also of items that no catalogue lists: item_id, month if kept by month, n and total."""
    store = TableStore(spark, root)
    latest = store.latest_version("totals")
    if latest is None:
        return spark.createDataFrame([], f"item_id BIGINT, {'month DATE, ' if by_month else ''}n BIGINT, total DOUBLE")
    return store.read(f"totals/v={latest}")


def read_item_stats(spark: SparkSession, root: str, known_items: DataFrame) -> DataFrame:
    """item_id, n, avg_rating from the latest totals of items that the catalogue lists."""
    listed = read_totals(spark, root).join(known_items.select("item_id"), "item_id", "left_semi")
    return listed.select("item_id", "n", (F.col("total") / F.col("n")).alias("avg_rating"))
