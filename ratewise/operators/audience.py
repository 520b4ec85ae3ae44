"""Who rates: the core of active users and items, and the audience by month and genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.plans.bias_model import written
from ratewise.plans.item_curves import month_number, month_start


def core_ratings(ratings: DataFrame, min_user: int = 20, min_item: int = 20) -> DataFrame:
    """The largest set of ratings in which every user has ``min_user`` and every item ``min_item`` of them.

    Returns user_id, item_id, rating, and n_user and n_item, the counts within the set. Rows
    with a null user or item are left out. Each round drops users and then items that fall
    short, until none does. Only counts are shuffled: Spark combines them before, and the few
    keys that later rounds drop are small enough for it to broadcast.
    """
    rows = written(ratings.select("user_id", "item_id", "rating").dropna(subset=["user_id", "item_id"]))
    before, left = None, rows.count()
    while left != before:
        for key, least in (("user_id", min_user), ("item_id", min_item)):
            short = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < least)
            rows = rows.join(short.select(key), key, "left_anti")
        rows = written(rows.select("user_id", "item_id", "rating"))
        before, left = left, rows.count()
    users = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_user"))
    items = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_item"))
    return rows.join(users, "user_id").join(items, "item_id").select("user_id", "item_id", "rating", "n_user", "n_item")


def active_raters(ratings: DataFrame, catalog: DataFrame, months: int = 12) -> DataFrame:
    """month (its first day, UTC), genre, n_ratings, n_users over the ``months`` months up to each month.

    A rating counts once in each different genre of its item, and once in the row of genre
    null, which stands for all ratings. Periods without ratings have no row. A user counts
    from a month with a rating until ``months`` later or the next such month, so these spans
    don't overlap, and their starts and ends add up to the number of different users. No
    rating is copied into the periods that it belongs to.
    """
    day = F.date_from_unix_date(F.floor(F.col("epoch_s") / 86400).cast("int"))
    everything = F.array(F.lit(None).cast("string"))
    genres = F.array_union(everything, F.coalesce("genres", everything))
    rated = ratings.where(F.col("epoch_s").isNotNull()).select("user_id", "item_id", month_number(day).alias("month"))
    tagged = rated.join(catalog.select("item_id", "genres"), "item_id", "left").select("user_id", "month", F.explode(genres).alias("genre"))
    monthly = tagged.groupBy("user_id", "genre", "month").agg(F.count(F.lit(1)).alias("n"))

    following = F.lead("month").over(Window.partitionBy("user_id", "genre").orderBy("month"))
    month, n, end = F.col("month"), F.col("n"), F.col("month") + months

    def change(at, ratings_by, users_by):
        return F.struct(at.alias("month"), ratings_by.alias("ratings"), F.lit(users_by).alias("users"))

    changes = monthly.withColumn("following", following).select(
        "genre", F.inline(F.array(change(month, n, 1), change(end, -n, 0), change(F.least(end, "following"), F.lit(0).cast("long"), -1)))
    )
    changes = written(changes.groupBy("genre", "month").agg(F.sum("ratings").alias("ratings"), F.sum("users").alias("users")))
    last = (changes.agg(F.max("month")).first()[0] or 0) - months  # the latest ratings leave that much later
    in_order = Window.partitionBy("genre").orderBy("month")  # of one genre: a row a month at most
    running = changes.select(
        "genre", "month", F.lead("month").over(in_order).alias("next"), F.sum("ratings").over(in_order).alias("n_ratings"), F.sum("users").over(in_order).alias("n_users")
    ).where((F.col("n_ratings") > 0) & (month <= last))
    each = running.withColumn("month", F.explode(F.sequence("month", F.least(F.col("next") - 1, F.lit(last)))))
    return each.select(month_start(month).alias("month"), "genre", "n_ratings", "n_users")
