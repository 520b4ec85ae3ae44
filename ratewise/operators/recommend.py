"""Top-k lists of items that users haven't rated, and how well such lists find what users like.

In an additive model a user's own effect moves all of their predictions alike, so every
user's list follows one common order of the items, less the items they have rated. An
item's place in a user's list is its position in the common order minus the user's rated
items before it. Users and items are therefore never paired with one another: the work
grows with the ratings and with the rows of the lists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.time_split import rank_in_user


def item_positions(scores: DataFrame, partitions: int, write: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``scores`` (item_id, score) with pos, from 1: highest score to 8 decimals first, ties by lower item_id.

    The items are ranked like the rows of a single user, in ranges, so that no task orders all of them.
    """
    falling = scores.select(F.lit(0).alias("user_id"), "item_id", (-F.round("score", 8)).alias("order"), "score")
    return rank_in_user(falling, partitions, "order", write).select("item_id", "score", "pos")


def recommend_items(users: DataFrame, positions: DataFrame, rated: DataFrame, k: int = 10) -> DataFrame:
    """Each user's first ``k`` items not in ``rated``, or all if there are fewer: user_id, b_user, position, item_id, score.

    ``users`` holds user_id and b_user, ``rated`` distinct (user_id, item_id) pairs. A rated
    item with ``gap`` unrated ones before it pushes the list's places after ``gap`` down by one.
    """
    by_user = Window.partitionBy("user_id").orderBy("pos")
    met = rated.select("user_id", "item_id").join(positions.select("item_id", "pos"), "item_id")
    gaps = met.select("user_id", (F.col("pos") - F.row_number().over(by_user)).alias("gap")).where(F.col("gap") < k)
    pushes = gaps.groupBy("user_id").agg(F.array(*[F.count_if(F.col("gap") < j) for j in range(1, k + 1)]).alias("pushed"))
    none = F.array_repeat(F.lit(0).cast("bigint"), k)
    places = users.join(pushes, "user_id", "left").select("user_id", "b_user", F.posexplode(F.coalesce("pushed", none)).alias("i", "pushed"))
    placed = places.select("user_id", "b_user", (F.col("i") + 1).alias("position"), (F.col("i") + 1 + F.col("pushed")).alias("pos"))
    return placed.join(positions, "pos").select("user_id", "b_user", "position", "item_id", "score")


def recommendation_quality(liked: DataFrame, positions: DataFrame, rated: DataFrame, ks: list[int]) -> DataFrame:
    """How many ``liked`` (user_id, item_id) pairs are among the first k of their user's list, for each k.

    The lists leave out the pairs of ``rated``, which holds none of ``liked``. Returns k,
    n_users (with a liked item), hits, precision (hits per place) and recall (mean over users).
    """
    pairs = rated.select("user_id", "item_id", F.lit(0).alias("liked")).unionByName(liked.select("user_id", "item_id", F.lit(1).alias("liked")))
    wanted = pairs.join(liked.select("user_id").distinct(), "user_id", "left_semi")
    so_far = Window.partitionBy("user_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = wanted.join(positions.select("item_id", "pos"), "item_id").withColumn("place", F.col("pos") - F.sum(1 - F.col("liked")).over(so_far))
    users = placed.where("liked = 1").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("place") <= k).alias(f"hits_{k}") for k in ks]
    )
    sums = users.agg(
        F.count(F.lit(1)).alias("n_users"),
        *[F.coalesce(F.sum(f"hits_{k}"), F.lit(0)).alias(f"hits_{k}") for k in ks],
        *[F.avg(F.col(f"hits_{k}") / F.col("n")).alias(f"recall_{k}") for k in ks],
    )
    rows = [F.struct(F.lit(k).alias("k"), F.col(f"hits_{k}").alias("hits"), F.col(f"recall_{k}").alias("recall")) for k in ks]
    share = F.when(F.col("n_users") > 0, F.col("hits") / (F.col("k") * F.col("n_users")))
    return sums.select("n_users", F.inline(F.array(*rows))).select("k", "n_users", "hits", share.alias("precision"), "recall")
