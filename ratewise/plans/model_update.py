"""Upkeep of the fitted full model when ratings are added, changed or removed.

The model (see ``bias_model``) is kept as sums. With mu left open, each item's and user's
effect is a straight line in mu, so a new mu changes no sum:

    b_item = item_a - mu * item_b,  item_a = total / (n + lam),             item_b = n / (n + lam)
    b_user = user_a - mu * user_b,  user_a = (total - sum(item_a)) / (n + lam),
                                    user_b = (n - sum(item_b)) / (n + lam)

where the sums run over the user's ratings. An item also keeps the sums of user_a and user_b
over its ratings, from which the year and genre effects follow without reading a rating.

New ratings change the lines of their items, then those of all users who rated these items,
then the sums of all items that these users rated. ``update_sums`` joins the ratings with
just the changed items and users and adds differences to the stored sums. Fitting from
scratch is the same step, taken from empty sums with every rating as a change.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: n and total are the count and sum of the key's ratings; a and b sum the other side's lines over them.
SUMS = ["n", "total", "a", "b"]


@dataclass
class ModelSums:
    """Sums per item and user, both with the columns ``SUMS``."""

    items: DataFrame
    users: DataFrame


def no_sums(spark: SparkSession) -> ModelSums:
    """The sums of a model without ratings."""
    return ModelSums(*[spark.createDataFrame([], f"{key} long, n long, total double, a double, b double") for key in ("item_id", "user_id")])


def rating_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the ratings ``before`` into ``after``: user_id, item_id, n (1: new, 0: changed, -1: gone) and total to add.

    Both hold one rating per pair. Pairs that should stay as they are can be left out of both.
    """
    old = before.select("user_id", "item_id", F.lit(-1).alias("n"), (-F.col("rating")).alias("total"))
    new = after.select("user_id", "item_id", F.lit(1).alias("n"), F.col("rating").alias("total"))
    both = old.unionByName(new).groupBy("user_id", "item_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return both.where("n != 0 or total != 0")


def _item_line(lam: float) -> tuple[Column, Column]:
    size = F.col("n") + F.lit(float(lam))
    # A key without ratings has no effect.
    return F.coalesce(F.try_divide("total", size), F.lit(0.0)), F.coalesce(F.try_divide(F.col("n").cast("double"), size), F.lit(0.0))


def _user_line(lam: float) -> tuple[Column, Column]:
    size = F.col("n") + F.lit(float(lam))
    return (
        F.coalesce(F.try_divide(F.col("total") - F.col("a"), size), F.lit(0.0)),
        F.coalesce(F.try_divide(F.col("n") - F.col("b"), size), F.lit(0.0)),
    )


def _added(parts: DataFrame, key: str) -> DataFrame:
    return parts.groupBy(key).agg(*[F.sum(name).alias(name) for name in SUMS])


def _moved_lines(sums: DataFrame, changes: DataFrame, key: str, line: tuple[Column, Column]) -> DataFrame:
    """Each changed key's line after the changes (a, b) and how far it moved (da, db)."""
    a, b = line
    touched = sums.join(changes.select(key), key, "left_semi")
    old = touched.select(key, a.alias("was_a"), b.alias("was_b"))
    new = _added(touched.unionByName(changes), key).select(key, a.alias("a"), b.alias("b"))
    moved = new.join(old, key, "left")
    return moved.select(key, "a", "b", *[(F.col(x) - F.coalesce(f"was_{x}", F.lit(0.0))).alias(f"d{x}") for x in ("a", "b")])


def _carried(rows: DataFrame, changes: DataFrame, lines: DataFrame, key: str, to: str) -> DataFrame:
    """What moved lines of ``key`` add to the sums a and b of the keys ``to`` that share ratings with them."""
    kept = rows.select(key, to).join(lines.where("da != 0 or db != 0"), key).select(to, F.col("da").alias("a"), F.col("db").alias("b"))
    new = changes.where("n != 0").join(lines, key).select(to, (F.col("n") * F.col("a")).alias("a"), (F.col("n") * F.col("b")).alias("b"))
    return kept.unionByName(new).groupBy(to).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))


def update_sums(sums: ModelSums, rows: DataFrame, changes: DataFrame, lam: float, write: Callable[[DataFrame, str], DataFrame]) -> ModelSums:
    """The sums after ``changes`` (see ``rating_changes``) to the ratings ``rows`` that ``sums`` stand for.

    ``write`` stores a table under a name and returns it read back.
    """
    none = F.lit(0.0)

    def own(key: str) -> DataFrame:
        return changes.groupBy(key).agg(F.sum("n").alias("n"), F.sum("total").alias("total")).select(key, "n", "total", none.alias("a"), none.alias("b"))

    def side(parts: DataFrame, key: str) -> DataFrame:
        return parts.select(key, F.lit(0).cast("long").alias("n"), none.alias("total"), "a", "b")

    item_changes = own("item_id")
    item_lines = write(_moved_lines(sums.items, item_changes, "item_id", _item_line(lam)), "item_lines")
    user_changes = _added(own("user_id").unionByName(side(_carried(rows, changes, item_lines, "item_id", "user_id"), "user_id")), "user_id")
    user_changes = write(user_changes, "user_changes")
    user_lines = write(_moved_lines(sums.users, user_changes, "user_id", _user_line(lam)), "user_lines")
    from_users = side(_carried(rows, changes, user_lines, "user_id", "item_id"), "item_id")
    items = _added(sums.items.unionByName(item_changes).unionByName(from_users), "item_id")
    users = _added(sums.users.unionByName(user_changes), "user_id")
    return ModelSums(write(items.where("n > 0"), "items"), write(users.where("n > 0"), "users"))


def fit_sums(rows: DataFrame, lam: float, write: Callable[[DataFrame, str], DataFrame]) -> ModelSums:
    """The sums of the model fitted on ``rows`` (user_id, item_id, rating; one row per pair)."""
    changes = rows.select("user_id", "item_id", F.lit(1).cast("long").alias("n"), F.col("rating").alias("total"))
    return update_sums(no_sums(rows.sparkSession), changes.where(F.lit(False)), changes, lam, write)


def model_effects(sums: ModelSums, catalog: DataFrame, lam: float) -> tuple[float | None, dict[str, DataFrame]]:
    """mu and the tables item, user, year and genre, each with key and value.

    ``catalog`` gives each item's release_year and genres (a list). The year and genre
    effects are summed over items, so no rating is read.
    """
    whole = sums.items.agg((F.sum("total") / F.sum("n")).alias("mu")).first()
    mu = F.lit(whole.mu).cast("double")
    (item_a, item_b), (user_a, user_b) = _item_line(lam), _user_line(lam)
    shrunk = F.try_divide(F.sum("left"), F.sum("n") + F.lit(float(lam)))
    effect = item_a - mu * item_b
    left = F.col("total") - F.col("n") * (mu + effect) - (F.col("a") - mu * F.col("b"))
    items = sums.items.select("item_id", "n", effect.alias("value"), left.alias("left")).join(
        catalog.select("item_id", "release_year", F.array_distinct("genres").alias("genres")), "item_id", "left"
    )
    years = items.groupBy("release_year").agg(shrunk.alias("value"))
    by_year = items.drop("value").join(years.withColumnRenamed("release_year", "year"), F.col("release_year").eqNullSafe(F.col("year")))
    by_genre = by_year.select("n", (F.col("left") - F.col("n") * F.col("value")).alias("left"), F.explode("genres").alias("genre"))
    return whole.mu, {
        "item": items.select(F.col("item_id").cast("string").alias("key"), "value"),
        "user": sums.users.select(F.col("user_id").cast("string").alias("key"), (user_a - mu * user_b).alias("value")),
        "year": years.select(F.col("release_year").cast("string").alias("key"), "value"),
        "genre": by_genre.groupBy("genre").agg(shrunk.alias("value")).select(F.col("genre").alias("key"), "value"),
    }
