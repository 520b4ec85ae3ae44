"""Rankings: exact top-k lists and top-n with ties.

A top-k with a total order (ties broken by key) is ``orderBy(...).limit(k)``,
which Spark runs as a per-partition top-k followed by one merge of k rows per
partition; it never sorts the whole table.

Top-n with ties first finds the n-th largest value with the same top-k, then
keeps every row at or above it. Ranks are computed over the distinct kept
values, of which there are at most n, so no window spans the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, by: str, ascending: bool = False, tie: str = "item_id", nulls_last: bool = False) -> DataFrame:
    """Exactly k rows (fewer if fewer exist) by ``by``, ties broken by ascending ``tie``."""
    c = F.col(by)
    if ascending:
        order = c.asc_nulls_last() if nulls_last else c.asc()
    else:
        order = c.desc_nulls_last() if nulls_last else c.desc()
    return df.orderBy(order, F.col(tie).asc()).limit(k)


def nth_largest(df: DataFrame, by: str, n: int):
    """The n-th largest non-null value of ``by`` (the smallest one when there are fewer rows)."""
    values = [r[0] for r in df.where(F.col(by).isNotNull()).select(by).orderBy(F.desc(by)).limit(n).collect()]
    return values[-1] if values else None


def top_n_with_ties(df: DataFrame, n: int, by: str, rank_name: str | None = None) -> DataFrame:
    """Rows whose ``by`` is at least the n-th largest, every tie kept.

    With ``rank_name`` a rank column is added: 1 + the number of rows with a
    strictly larger value.
    """
    threshold = nth_largest(df, by, n)
    if threshold is None:
        kept = df.where(F.lit(False))
    else:
        kept = df.where(F.col(by) >= F.lit(threshold))
    if rank_name is None:
        return kept
    # At most n distinct values are kept, so this window is over at most n rows.
    per_value = kept.groupBy(by).agg(F.count(F.lit(1)).alias("_c"))
    ranks = per_value.select(
        by,
        (
            F.coalesce(
                F.sum("_c").over(Window.orderBy(F.desc(by)).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            )
            + 1
        )
        .cast("int")
        .alias(rank_name),
    )
    return kept.join(F.broadcast(ranks), by)


def most_rated_items(items: DataFrame, k: int = 10) -> DataFrame:
    return top_k(items, k, "n").select("item_id", "title", "n")


def best_items_by_mean(items: DataFrame, k: int = 10, min_count: int = 1000) -> DataFrame:
    return top_k(items.where(F.col("n") >= min_count), k, "avg_rating").select("item_id", "title", "avg_rating", "n")


def worst_items_by_mean(items: DataFrame, k: int = 10, min_count: int = 1000) -> DataFrame:
    return top_k(items.where(F.col("n") >= min_count), k, "avg_rating", ascending=True).select(
        "item_id", "title", "avg_rating", "n"
    )


def best_items_by_median(items: DataFrame, k: int = 10, min_count: int = 1000) -> DataFrame:
    return top_k(items.where(F.col("n") >= min_count), k, "median_rating").select(
        "item_id", "title", "median_rating", "n"
    )


def worst_items_by_median(items: DataFrame, k: int = 10, min_count: int = 1000) -> DataFrame:
    return top_k(items.where(F.col("n") >= min_count), k, "median_rating", ascending=True).select(
        "item_id", "title", "median_rating", "n"
    )


def most_divisive_items(items: DataFrame, k: int = 10, min_count: int = 100) -> DataFrame:
    """Largest sample deviation (compared at 10 decimals, nulls last), with the mean alongside."""
    supported = items.where(F.col("n") >= min_count).withColumn("_sd10", F.round("sd_rating", 10))
    return top_k(supported, k, "_sd10", nulls_last=True).select("item_id", "title", "sd_rating", "avg_rating", "n")


def most_active_users(users: DataFrame, k: int = 10) -> DataFrame:
    """Users whose rating count is at least the k-th largest."""
    return top_n_with_ties(users, k, "n").select("user_id", "n")


def busiest_release_years(per_year: DataFrame, k: int = 10) -> DataFrame:
    """Release years whose count of rated items is at least the k-th largest."""
    return top_n_with_ties(per_year, k, "n").select("release_year", "n")


def trending_items(totals: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` listed items whose number of ratings rose most over the month before.

    ``totals`` holds month (its first day), item_id and n. Ties go to the lower item_id; items
    whose number did not rise are left out. Spark keeps k rows a month in each task before it
    gathers a month.
    """
    months = totals.select("month", "item_id", "n", F.lit(0).alias("n_before"))
    following = totals.select(F.add_months("month", 1).alias("month"), "item_id", F.lit(0).alias("n"), F.col("n").alias("n_before"))
    counts = months.unionByName(following).groupBy("month", "item_id").agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))
    risen = counts.where("n > n_before").join(catalog.select("item_id", "title"), "item_id")
    place = F.row_number().over(Window.partitionBy("month").orderBy(F.desc(F.col("n") - F.col("n_before")), "item_id"))
    return risen.withColumn("position", place).where(F.col("position") <= k).select("month", "position", "item_id", "title", "n", "n_before")
