"""Hold out each user's latest ratings: a split by time instead of a random draw.

A user with n ratings has the latest ceil(p x n) of them held out, ordered by
(rated_at, item_id); the item breaks ties between ratings given in the same
second, and a user rates an item at most once in the clean ratings, so the
order is total. Held rows whose user or item has no row left go back to train,
as in the random split, so every validation user and item is known.

Scale: ranking each user's ratings with one window would put all ratings of a
very active user (possibly a third of all rows) into one task. Instead the
rows are range-partitioned on (user_id, rated_at, item_id), which splits such
a user over many partitions, and each row is ranked inside its (partition,
user) group, which is bounded by the partition size. The number of the user's
rows in earlier partitions is added from a table of the users that span
partitions, at most two for each partition. The ranked rows are written
once, so partition ids stay fixed if a stage is recomputed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.split import flag_validation


def ceil_share(p: float, n) -> F.Column:
    """ceil(p x n) in exact decimal arithmetic, so 0.1 x 30 gives 3 and not 4."""
    return F.ceil(F.lit(Decimal(str(p))) * F.col(n).cast("decimal(20,0)")).cast("bigint")


def rank_in_user(df: DataFrame, partitions: int, time: str = "rated_at", write=None) -> DataFrame:
    """``df`` with pos: the 1-based position of each row among its user's rows by (time, item_id).

    ``write`` takes a DataFrame and returns it written and read back; it fixes
    the range partitioning before positions are summed across partitions.
    """
    ranged = df.repartitionByRange(partitions, "user_id", time, "item_id").withColumn("_pid", F.spark_partition_id())
    in_part = Window.partitionBy("_pid", "user_id").orderBy(time, "item_id")
    whole_part = Window.partitionBy("_pid", "user_id")
    ranked = ranged.withColumn("_r", F.row_number().over(in_part)).withColumn("_c", F.count(F.lit(1)).over(whole_part))
    ranked = ranked.where("user_id is not null")
    if write is not None:
        ranked = write(ranked)
    by_user = Window.partitionBy("user_id")
    before = by_user.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranked.where("_r = 1").select(
        "_pid",
        "user_id",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
        F.sum("_c").over(by_user).alias("_n"),
        F.count(F.lit(1)).over(by_user).alias("_parts"),
    )
    # Only a partition's first and last user can be in others too: at most two rows a partition.
    spread = F.broadcast(offsets.where("_parts > 1").drop("_parts"))
    return ranked.join(spread, ["_pid", "user_id"], "left").select(
        *df.columns, (F.coalesce("_off", F.lit(0)) + F.col("_r")).alias("pos"), F.coalesce("_n", "_c").alias("n_user")
    )


def latest_holdout(df: DataFrame, p: float = 0.1, partitions: int = 200, time: str = "rated_at", write=None) -> DataFrame:
    """``df`` plus held: the row is among the latest ceil(p x n) ratings of its user."""
    ranked = rank_in_user(df, partitions, time, write)
    return ranked.withColumn("held", F.col("pos") > F.col("n_user") - ceil_share(p, "n_user")).drop("pos", "n_user")


def time_validation_split(df: DataFrame, p: float = 0.1, partitions: int = 200, time: str = "rated_at", write=None) -> DataFrame:
    """Every row of ``df`` with is_validation: held by time, with a known user and item."""
    return flag_validation(latest_holdout(df, p, partitions, time, write), df.columns)
