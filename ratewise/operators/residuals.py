"""Statistics of what the full bias model leaves unexplained.

Both read per-rating residuals (rating minus the full model's prediction) and
ask whether a further effect would pay off:

* ``monthly_drift``: mean residual per calendar month of the rating. A trend
  or seasonal pattern means a time effect is worth adding to the model.
* ``genre_affinity``: per user and genre, the user's residual summed over the
  ratings of items with that genre and shrunk toward zero by ``lam`` like the
  model's own effects, a personalised genre term.

Both are grouped aggregates that Spark combines map-side, so a hot month, user
or genre costs one partial row per map task. The genre statistic explodes each
rating into one row per genre of its item (a few per rating), within generated
code and without a shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import genre_list


def monthly_drift(residuals: DataFrame, time: str = "rated_at") -> DataFrame:
    """month (first day, UTC), n, mean_residual, rmse over ratings with a residual, by month."""
    r = F.col("residual")
    return (
        residuals.where(r.isNotNull())
        .groupBy(F.trunc(F.col(time), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(r).alias("mean_residual"), F.sqrt(F.avg(r * r)).alias("rmse"))
        .orderBy("month")
    )


def genre_affinity(residuals: DataFrame, lam: float, genres: str = "genres") -> DataFrame:
    """user_id, genre, n, affinity = sum(residual) / (n + lam), each genre of an item counted once."""
    per_genre = residuals.where(F.col("residual").isNotNull()).select(
        "user_id", F.explode(F.array_distinct(genre_list(genres))).alias("genre"), "residual"
    )
    return per_genre.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("n"), F.sum("residual").alias("_s")
    ).select("user_id", "genre", "n", (F.col("_s") / (F.col("n").cast("double") + F.lit(float(lam)))).alias("affinity"))
