"""Lookups that attach catalogue attributes to ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach_items(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join of ratings with the catalogue by item_id.

    Adds title, release_year and genres (the list joined with '|'); these are
    null when no catalogue row matches. The catalogue has one row per item, so
    the row count is unchanged. Adaptive execution broadcasts the catalogue
    when its measured size is small and splits the hot item keys otherwise.
    """
    items = catalog.select(
        "item_id",
        "title",
        "release_year",
        F.array_join("genres", "|").alias("genres"),
    )
    return ratings.join(items, "item_id", "left")


def attach_items_as_of(ratings: DataFrame, versions: DataFrame) -> DataFrame:
    """Ratings with the catalogue entry in force when they were given: snapshot, title, release_year, genres.

    A version is in force from its snapshot date (00:00 UTC) until the item's next one; the
    first also before its date, and so is one without a valid date. Each rating is matched
    by item and time with exactly one version, so no rating is lost or doubled. No aggregate
    follows the join, so adaptive execution can split a hot item's rows.
    """
    entry = F.struct("title", "release_year", "genres")
    listed = versions.groupBy("item_id", "snapshot").agg(F.max_by(entry, F.struct("line_no", "file")).alias("entry"))
    first, last = F.lit(-(1 << 63)), F.lit((1 << 63) - 1)
    dated = listed.withColumn("day_s", F.coalesce(F.unix_date(F.col("snapshot").try_cast("date")).cast("bigint") * 86400, first))
    by_item = Window.partitionBy("item_id").orderBy("day_s", "snapshot")
    spans = dated.select(
        F.col("item_id").alias("listed_id"),
        "snapshot",
        "entry.*",
        F.when(F.row_number().over(by_item) == 1, first).otherwise(F.col("day_s")).alias("from_s"),
        F.coalesce(F.lead("day_s").over(by_item), last).alias("until_s"),
    )
    in_force = (F.col("item_id") == F.col("listed_id")) & (F.col("epoch_s") >= F.col("from_s")) & (F.col("epoch_s") < F.col("until_s"))
    return ratings.join(spans, in_force, "left").drop("listed_id", "from_s", "until_s")
