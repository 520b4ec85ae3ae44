"""Approximate aggregates for very large inputs.

Both keep a fixed-size sketch per group instead of the values themselves, so
memory does not grow with the number of ratings of a hot item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import genre_list


def approx_distinct_counts(train: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ counts of distinct items, users and genre elements.

    With a relative standard deviation of 1 %, an error of 5 % is five
    standard deviations away; small counts are exact in practice because the
    sketch switches to linear counting.
    """
    genres = train.select(F.explode(genre_list("genres")).alias("genre"))
    keys = train.agg(
        F.approx_count_distinct("item_id", rsd).alias("n_items"),
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
    )
    g = genres.agg(F.approx_count_distinct("genre", rsd).alias("n_genres"))
    return keys.withColumn("_k", F.lit(1)).join(g.withColumn("_k", F.lit(1)), "_k").select(
        F.col("n_items").cast("bigint"), F.col("n_users").cast("bigint"), F.col("n_genres").cast("bigint")
    )


def approx_item_medians(train: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per item: n and a median whose rank is within n / accuracy of the middle.

    Spark's percentile sketch (Greenwald-Khanna) bounds the rank error by
    n / accuracy, well inside 0.01 x n + 1 at the default.
    """
    return train.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
    )
