"""Validate the rating log and collapse it to one current rating per user and item.

A rating row is valid when its rating is on the half-star scale, its time is
positive and not later than its arrival, and its item is in the catalogue.
Invalid rows go to quarantine with the first failing reason, in the order
bad_rating, bad_time, unknown_item.

Among valid rows the winner of a (user_id, item_id) pair is the row with the
latest epoch_s, then the latest received_at, then the higher rating. That is a
maximum over (epoch_s, received_at, rating), so exact repeats and row order do
not matter, and Spark combines it map-side: the shuffle carries at most one row
per pair and map task, whatever the skew of single items or users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import on_rating_scale

CLEAN_COLUMNS = ["user_id", "item_id", "rating", "epoch_s", "received_at"]


def time_ok(epoch_s: str = "epoch_s", received_at: str | None = "received_at") -> F.Column:
    """Positive epoch seconds, not later than the arrival time (skipped when received_at is None)."""
    e = F.col(epoch_s)
    ok = e.isNotNull() & (e > 0)
    if received_at is not None:
        ok = ok & F.col(received_at).isNotNull() & (e <= F.unix_seconds(F.col(received_at)))
    return F.coalesce(ok, F.lit(False))


def row_reason(check_arrival: bool = True) -> F.Column:
    """bad_rating, bad_time, or null for a row that is sound in itself."""
    return F.when(~on_rating_scale("rating"), F.lit("bad_rating")).when(
        ~time_ok("epoch_s", "received_at" if check_arrival else None), F.lit("bad_time")
    )


def current_ratings(valid: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the latest epoch_s, then latest received_at, then higher rating.

    A known arrival time beats a missing one (rows from text drops carry none), as nulls sort lowest.
    """
    # The winner is read from the order itself: anything beside it would be shuffled and sorted too.
    best = valid.groupBy("user_id", "item_id").agg(F.max(F.struct("epoch_s", "received_at", "rating")).alias("w"))
    return best.select(
        "user_id",
        "item_id",
        "w.rating",
        "w.epoch_s",
        "w.received_at",
    )


def checked_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sound, bad): rows that are valid in themselves, whatever the catalogue lists, and the others with their reason."""
    checked = ratings.select(*CLEAN_COLUMNS, row_reason().alias("reason"))
    return checked.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS), checked.where(F.col("reason").isNotNull())


def clean_ratings(ratings: DataFrame, known_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one current valid rating per pair, and every invalid row with its reason.

    The winner of a pair is taken before the catalogue is joined. As the item is part of
    the pair, the result is the same, but rows of a hot item are first spread by user, and
    Spark can split the join by item, since no aggregate follows it.
    """
    sound, bad = checked_ratings(ratings)
    known = known_items.select("item_id")
    clean = current_ratings(sound).join(known, "item_id", "left_semi").select(*CLEAN_COLUMNS)
    unknown = sound.join(known, "item_id", "left_anti").select(*CLEAN_COLUMNS, F.lit("unknown_item").alias("reason"))
    return clean, bad.unionByName(unknown)


def cleaning_counts(n_read: int, n_quarantined: int, n_kept: int) -> dict[str, int]:
    """Rows read, kept, collapsed (valid rows folded into another) and quarantined."""
    return {
        "rows_read": n_read,
        "rows_kept": n_kept,
        "rows_collapsed": n_read - n_quarantined - n_kept,
        "rows_quarantined": n_quarantined,
    }
