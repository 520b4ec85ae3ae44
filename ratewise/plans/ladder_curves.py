"""Validation RMSE of the bias-model ladder at many penalties, without an effect table for each of them.

The models are those of ``bias_model``. A user's effects at all penalties follow from the user's own
ratings and their items' sums and counts. So ratings are dealt to their users once, train and validation
rows together, and a task works out the users' effects and the errors left after item and user in place.
It sends on sums per release year and genre only; arrays per user or item are neither shuffled nor written.

Year and genre effects solve from these sums. With d the error left after item and user, and x the year
effect plus the mean of the genre effects of a row's item, the sum of (d - x)^2 is

    sum(d^2) - 2 sum(d x) + sum(x^2)

where x is a weighted sum of the item's *marks*, its release year (weight 1) and its genres (1 / their
number). sum(d x) follows from sums of d per mark, sum(x^2) from counts per pair of marks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import genre_list
from ratewise.operators.profile import item_attributes
from ratewise.plans.bias_model import MODELS, train_mean, written

#: Ratings that a task works on at once; a user's ratings stay together.
ROWS = 1 << 16
#: Stands for a missing user id, which has no effect.
NO_USER = -(1 << 63)


def _whole_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows ordered by user, in parts of ``ROWS`` or more that end with a user's last row."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        users = batch.column("user_id").to_numpy()
        if size < ROWS or users[0] == users[-1]:
            continue
        keep = batch.num_rows - int(np.searchsorted(users, users[-1]))
        table = pa.Table.from_batches(held)
        yield table.slice(0, size - keep)
        held, size = [batch.slice(batch.num_rows - keep)], keep
    if size:
        yield pa.Table.from_batches(held)


def _user_sums(batches: Iterator[pa.RecordBatch], lambdas: list[float]) -> Iterator[pa.RecordBatch]:
    """Sums of this task's users, an entry for each penalty.

    ``user``: users' effects over train rows, per mark. ``left``: weighted errors after item and
    user over validation rows, per mark. ``item`` and ``item_user``: squared errors. ``rows``:
    validation rows; ``no_item``, ``no_user``, ``no_genre``: those of which train doesn't have that.
    """
    sums: dict[tuple[str, int], np.ndarray] = {}

    def add(part: str, marks: np.ndarray, values: np.ndarray) -> None:
        for mark, value in zip(marks.tolist(), values):
            sums[part, mark] = sums.get((part, mark), 0.0) + value

    for table in _whole_users(batches):
        table = table.combine_chunks()
        user, held = table.column("user_id").to_numpy(), table.column("held").to_numpy()
        y, n, s = (table.column(name).to_numpy().astype(float) for name in ("y", "n", "s"))
        group = np.concatenate([[0], np.cumsum(user[1:] != user[:-1])])
        count = np.bincount(group, ~held)
        marks = table.column("marks").combine_chunks()
        size = marks.value_lengths().fill_null(0).to_numpy()
        kinds, kind = np.unique(marks.flatten().to_numpy(), return_inverse=True)
        row = np.repeat(np.arange(len(user)), size)
        first = np.arange(len(row)) == np.repeat(np.cumsum(size) - size, size)
        weight = np.where(first, 1.0, 1.0 / np.maximum(size[row] - 1, 1))
        has_item, has_user = size > 0, count[group] > 0
        scored = held & has_item & has_user
        of_train, of_scored = np.flatnonzero(~held[row]), np.flatnonzero(scored[row])
        by_user, by_left = np.zeros((2, len(kinds), len(lambdas)))
        squares = np.zeros((2, len(lambdas)))
        for k, lam in enumerate(lambdas):
            left = np.where(has_item, y - s / np.where(has_item, n + lam, 1.0), 0.0)
            total = np.bincount(group, np.where(held, 0.0, np.nan_to_num(left)))
            effect = (total / np.where(count > 0, count + lam, 1.0))[group]
            rest = left - effect
            by_user[:, k] = np.bincount(kind[of_train], effect[row[of_train]], len(kinds))
            by_left[:, k] = np.bincount(kind[of_scored], (rest[row] * weight)[of_scored], len(kinds))
            squares[:, k] = (left[held] ** 2).sum(), (rest[scored] ** 2).sum()
        add("user", kinds, by_user)
        add("left", kinds, by_left)
        add("item", np.zeros(1, int), squares[:1])
        add("item_user", np.zeros(1, int), squares[1:])
        for part, rows in (("rows", held), ("no_item", held & ~has_item), ("no_user", held & ~has_user), ("no_genre", held & (size == 1))):
            add(part, np.zeros(1, int), np.full((1, len(lambdas)), float(rows.sum())))
    if sums:
        parts, marks = zip(*sums)
        values = pa.array([value.tolist() for value in sums.values()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(marks, pa.int64()), values], ["part", "mark", "sums"])


def _mark_sums(items: DataFrame, validation: DataFrame, lambdas: list[float]) -> tuple[DataFrame, DataFrame]:
    """Per mark: is_year and the items' residuals at each penalty. Per pair of marks: train rows, and weighted validation rows."""
    rows = validation.groupBy("item_id").agg(F.count(F.lit(1)).alias("m"))
    weight = F.lit(1.0) / (F.size("marks") - 1)
    weighted = F.transform("marks", lambda mark, i: F.struct(mark.alias("mark"), (i == 0).alias("is_year"), F.when(i == 0, 1.0).otherwise(weight).alias("w")))
    counted = items.join(rows, "item_id", "left").select("n", "s", F.coalesce("m", F.lit(0)).alias("m"), weighted.alias("all"))
    one = counted.select("n", "s", "m", "all", F.explode("all").alias("a"))
    own = [F.sum(F.col("s") * lam / (F.col("n") + lam)).alias(f"s{k}") for k, lam in enumerate(lambdas)]
    per_mark = one.groupBy("a.mark", "a.is_year").agg(F.array(*own).alias("own"))
    two = one.select("n", "m", "a", F.explode("all").alias("b"))
    pairs = two.groupBy(F.col("a.mark").alias("a"), F.col("b.mark").alias("b")).agg(
        F.sum("n").alias("n"), F.sum(F.col("m") * F.col("a.w") * F.col("b.w")).alias("m")
    )
    return per_mark, pairs


def ladder_curves(train: DataFrame, validation: DataFrame, lambdas: list[float]) -> DataFrame:
    """model, lam, rmse: what ``score_curves`` gives for the ladder fitted on ``train`` at every penalty.

    An RMSE is null when a prediction of its model is, or without validation rows.
    """
    lams = np.array(lambdas, float)
    mean = F.lit(train_mean(train)).cast("double")
    year = F.array(F.xxhash64(F.lit("year"), "release_year"))
    genres = F.transform(F.array_distinct(genre_list("genres")), lambda genre: F.xxhash64(F.lit("genre"), genre))
    sums = train.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - mean).alias("s"), F.count("user_id").alias("known")
    )
    items = sums.where("known > 0").join(item_attributes(train, ["release_year", "genres"]), "item_id")
    items = written(items.select("item_id", "n", "s", F.coalesce(F.concat(year, genres), year).alias("marks")))

    columns = ["user_id", "item_id", (F.col("rating") - mean).alias("y")]
    rated = train.select(*columns, F.lit(False).alias("held")).union(validation.select(*columns, F.lit(True)))
    met = rated.join(items, "item_id", "left").where("held or (n is not null and user_id is not null)")
    dealt = met.select(F.coalesce("user_id", F.lit(NO_USER)).alias("user_id"), "held", "y", "n", "s", "marks").repartition("user_id")
    parts = dealt.sortWithinPartitions("user_id").mapInArrow(partial(_user_sums, lambdas=list(lambdas)), "part string, mark long, sums array<double>")
    added = parts.groupBy("part", "mark").agg(F.array(*[F.sum(F.col("sums").getItem(k)) for k in range(len(lams))]).alias("sums"))

    # From here on there is a row for each release year and genre, or for each pair of them.
    found = {(r.part, r.mark): np.array(r.sums, float) for r in added.collect()}
    per_mark, pairs = _mark_sums(items, validation, list(lambdas))
    marks = per_mark.collect()
    place = {r.mark: i for i, r in enumerate(marks)}
    rows, squares = np.zeros((2, len(marks), len(marks)))
    for r in pairs.collect():
        rows[place[r.a], place[r.b]], squares[place[r.a], place[r.b]] = r.n, r.m
    nothing = np.zeros(len(lams))
    resid = np.array([np.array(r.own) - found.get(("user", r.mark), nothing) for r in marks]).reshape(len(marks), len(lams))
    left = np.array([found.get(("left", r.mark), nothing) for r in marks]).reshape(len(marks), len(lams))
    is_year = np.array([r.is_year for r in marks], bool)[:, None]
    size = np.diag(rows)[:, None] + lams
    years = np.where(is_year, resid / size, 0.0)
    effects = np.where(is_year, years, (resid - rows @ years) / size)

    def squared(x: np.ndarray) -> np.ndarray:
        return found.get(("item_user", 0), nothing) - 2 * (x * left).sum(axis=0) + (x * (squares @ x)).sum(axis=0)

    n, no_item, no_user, no_genre = (found.get((part, 0), nothing)[0] for part in ("rows", "no_item", "no_user", "no_genre"))
    errors = [found.get(("item", 0), nothing), found.get(("item_user", 0), nothing), squared(years), squared(effects)]
    gaps = [no_item, no_item + no_user, no_item + no_user, no_item + no_user + no_genre]
    points = []
    for model, error, gap in zip(MODELS, errors, gaps):
        for lam, value in zip(lams.tolist(), error.tolist()):
            known = n > 0 and gap == 0 and np.isfinite(value)
            points.append((model, lam, float(max(value, 0.0) / n) ** 0.5 if known else None))
    return train.sparkSession.createDataFrame(points, "model string, lam double, rmse double")
