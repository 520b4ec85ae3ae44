"""Descriptive statistics of the train ratings by item, user, release year and time.

Every statistic is one aggregate with a plain key list, so Spark combines it
map-side: a hot item that holds a tenth of all ratings costs one partial row
per map task in the shuffle, not a tenth of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import whole_star_flag
from ratewise.operators.profile import item_attributes


def item_stats(train: DataFrame) -> DataFrame:
    """Per item: title, release_year, n, avg_rating, median_rating (interpolated), sd_rating.

    Ratings are first counted by item and value, a hash aggregate that leaves at most
    ten rows an item on the rating scale; all four statistics follow from the counts. Title and release year are item
    attributes: they come from the distinct (item, title, year) rows and are
    joined to the per-item numbers, so no aggregate over the ratings carries a
    string (which would make Spark sort every rating by item).
    """
    counts = train.groupBy("item_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    rated = F.sum(F.when(F.col("rating").isNotNull(), F.col("c")))
    total, squares = F.sum(F.col("rating") * F.col("c")), F.sum(F.col("rating") * F.col("rating") * F.col("c"))
    numbers = counts.groupBy("item_id").agg(
        F.sum("c").cast("bigint").alias("n"),
        (total / rated).alias("avg_rating"),
        F.percentile(F.col("rating"), F.lit(0.5), F.col("c")).alias("median_rating"),
        F.when(rated > 1, F.sqrt(F.greatest(rated * squares - total * total, F.lit(0.0)) / rated / (rated - 1))).alias("sd_rating"),
    )
    return numbers.join(item_attributes(train, ["title", "release_year"]), "item_id").select(
        "item_id", "title", "release_year", "n", "avg_rating", "median_rating", "sd_rating"
    )


def user_stats(train: DataFrame) -> DataFrame:
    """Per user: n and avg_rating."""
    return train.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("rating").alias("avg_rating")
    )


def user_mean_summary(users: DataFrame) -> DataFrame:
    """Unweighted mean and sample deviation of the users' mean ratings."""
    return users.agg(F.avg("avg_rating").alias("mean"), F.stddev_samp("avg_rating").alias("st_dev"))


def distinct_counts(train: DataFrame) -> DataFrame:
    """Exact distinct items, users and genre elements (marker included)."""
    genres = (
        train.select("genres")
        .distinct()
        .select(F.explode(F.split("genres", r"\|", -1)).alias("genre"))
        .agg(F.count_distinct("genre").alias("n_genres"))
    )
    keys = train.agg(
        F.count_distinct("item_id").alias("n_items"), F.count_distinct("user_id").alias("n_users")
    )
    # Both sides are single-row aggregates; joining them on a constant key is one row.
    return keys.withColumn("_k", F.lit(1)).join(genres.withColumn("_k", F.lit(1)), "_k").select(
        "n_items", "n_users", F.col("n_genres").cast("bigint")
    )


def column_ranges(train: DataFrame) -> DataFrame:
    """Earliest and latest release year and rating time."""
    return train.agg(
        F.min("release_year").alias("min_year"),
        F.max("release_year").alias("max_year"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def safe_corr(x: str, y: str) -> F.Column:
    """Sample Pearson correlation; null (not an error) for a constant column or one row."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def popularity_correlation(items: DataFrame) -> DataFrame:
    """Correlation of an item's rating count with its mean rating."""
    return items.agg(safe_corr("n", "avg_rating").alias("r"))


def releases_per_year(train: DataFrame) -> DataFrame:
    """Distinct rated items per release year (null is a group)."""
    return train.groupBy("release_year").agg(F.count_distinct("item_id").cast("bigint").alias("n"))


def mean_rating_by_release_year(train: DataFrame) -> DataFrame:
    """Mean rating per release year, over ratings."""
    return train.groupBy("release_year").agg(F.avg("rating").alias("avg_rating"))


def rating_frequencies(train: DataFrame) -> DataFrame:
    """Count of each rating value, in descending count then descending rating."""
    return (
        train.groupBy("rating")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .orderBy(F.desc("n"), F.desc("rating"))
    )


def flag_whole_star(train: DataFrame) -> DataFrame:
    """Add whole_star: 'Yes' for a whole-star rating, else 'No'."""
    return train.withColumn("whole_star", whole_star_flag("rating"))


def whole_star_by_year(train: DataFrame) -> DataFrame:
    """Per UTC year of rating: n_no and n_yes; a count with no rows is null."""
    flagged = train.select(F.year("rated_at").alias("rating_year"), whole_star_flag("rating").alias("w"))
    return flagged.groupBy("rating_year").agg(
        F.nullif(F.count_if(F.col("w") == "No"), F.lit(0)).cast("bigint").alias("n_no"),
        F.nullif(F.count_if(F.col("w") == "Yes"), F.lit(0)).cast("bigint").alias("n_yes"),
    )


def whole_star_share(train: DataFrame) -> DataFrame:
    """Count and share of each whole_star value present.

    The window over the two-row aggregate is over at most two rows.
    """
    counts = train.groupBy(whole_star_flag("rating").alias("whole_star")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )
    total = counts.agg(F.sum("n").alias("_total"))
    return counts.withColumn("_k", F.lit(1)).join(total.withColumn("_k", F.lit(1)), "_k").select(
        "whole_star", "n", (F.col("n") / F.col("_total")).alias("proportion")
    )


def epoch_to_timestamp(ratings: DataFrame) -> DataFrame:
    """Replace epoch_s with rated_at, the UTC timestamp of the rating."""
    return ratings.withColumn("rated_at", F.timestamp_seconds("epoch_s")).drop("epoch_s")


def item_catalog(train: DataFrame) -> DataFrame:
    """Distinct (item_id, title, release_year, genres); nulls compare equal."""
    return train.select("item_id", "title", "release_year", "genres").distinct()


def sort_ratings(train: DataFrame) -> DataFrame:
    """All rows ascending by user_id then item_id (a range-partitioned sort)."""
    return train.orderBy("user_id", "item_id")


def preview(train: DataFrame, n: int = 6) -> DataFrame:
    """The first n rows by user_id then item_id (a top-k, not a full sort)."""
    return train.orderBy("user_id", "item_id").limit(n)
