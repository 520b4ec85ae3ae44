"""How each item's appeal moves over the months, on top of the full bias model.

Every item gets one value c per month from its first to its last rating. The values minimise

    sum (residual - c of its month)^2 + lam * sum c^2 + smooth * sum (c - c of the month before)^2

which is a linear system with three diagonals per item. Spark first sums the residuals by
item and month, so a hot item reaches the solver as a few numbers a month, like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Items that are solved side by side.
ITEMS_AT_ONCE = 1000


def month_number(time: str | Column) -> Column:
    """Months since the year 0 of a date or timestamp."""
    return F.year(time) * 12 + F.month(time) - 1


def month_start(number: Column) -> Column:
    """First day of the month that ``month_number`` gives."""
    return F.make_date((number / 12).cast("int"), number % 12 + 1, F.lit(1))


def solve_curves(n: np.ndarray, total: np.ndarray, sizes: np.ndarray, lam: float, smooth: float) -> np.ndarray:
    """Monthly values of many items at once: each row of ``n`` and ``total`` is an item, padded beyond its size."""
    at = np.arange(n.shape[1])
    linked = at + 1 < sizes[:, None]  # to the month after
    before = np.pad(linked, ((0, 0), (1, 0)))[:, :-1]
    diagonal = n + lam + smooth * (linked.astype(float) + before)
    beside = -smooth * linked.astype(float)
    value = total.astype(float)
    for m in range(1, n.shape[1]):
        share = beside[:, m - 1] / diagonal[:, m - 1]
        diagonal[:, m] -= share * beside[:, m - 1]
        value[:, m] -= share * value[:, m - 1]
    value[:, -1] /= diagonal[:, -1]
    for m in reversed(range(n.shape[1] - 1)):
        value[:, m] = (value[:, m] - beside[:, m] * value[:, m + 1]) / diagonal[:, m]
    return value


def _solve(batches: Iterator[pa.RecordBatch], lam: float, smooth: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, ITEMS_AT_ONCE):
            rows = batch.slice(low, ITEMS_AT_ONCE).to_pylist()
            first = [row["months"][0]["month"] for row in rows]
            sizes = np.array([row["months"][-1]["month"] - start + 1 for row, start in zip(rows, first)])
            n, total = np.zeros((2, len(rows), sizes.max()))
            for i, (row, start) in enumerate(zip(rows, first)):
                for month in row["months"]:
                    n[i, month["month"] - start], total[i, month["month"] - start] = month["n"], month["total"]
            effects = solve_curves(n, total, sizes, lam, smooth)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["item_id"] for row in rows], pa.int64()),
                    pa.array(first, pa.int32()),
                    pa.array([x[:size].astype(int).tolist() for x, size in zip(n, sizes)], pa.list_(pa.int64())),
                    pa.array([x[:size].tolist() for x, size in zip(effects, sizes)], pa.list_(pa.float64())),
                ],
                ["item_id", "first_month", "n", "effect"],
            )


def fit_item_curves(residuals: DataFrame, lam: float = 1.75, smooth: float = 100.0) -> DataFrame:
    """item_id, first_month (a month number), and per month from there on n and effect as arrays.

    ``residuals`` has item_id, rated_at and residual; rows with a null in any of them count
    nowhere. ``lam`` must be above 0, ``smooth`` at least 0.
    """
    if lam <= 0 or smooth < 0:
        raise ValueError("lam must be above 0 and smooth at least 0")
    known = residuals.select("item_id", month_number("rated_at").alias("month"), "residual").dropna()
    monthly = known.groupBy("item_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("residual").alias("total"))
    items = monthly.groupBy("item_id").agg(F.array_sort(F.collect_list(F.struct("month", "n", "total"))).alias("months"))
    columns = "item_id long, first_month int, n array<long>, effect array<double>"
    return items.mapInArrow(partial(_solve, lam=lam, smooth=smooth), columns)


def curve_rows(curves: DataFrame) -> DataFrame:
    """One row per item and month: item_id, month (its first day), n, effect."""
    months = curves.select("item_id", "first_month", F.posexplode(F.arrays_zip("n", "effect")).alias("at", "value"))
    return months.select("item_id", month_start(F.col("first_month") + F.col("at")).alias("month"), "value.n", "value.effect")


def add_curve(rows: DataFrame, curves: DataFrame) -> DataFrame:
    """Rows with ``curve``: their item's value in the month of ``rated_at``.

    Before an item's first month and after its last one the nearest value counts; an unknown
    item or a null time gives 0.
    """
    side = curves.select("item_id", F.col("first_month").alias("_first"), F.col("effect").alias("_effect"))
    place = F.least(F.greatest(month_number("rated_at") - F.col("_first"), F.lit(0)), F.size("_effect") - 1)
    value = F.when(F.col("rated_at").isNotNull(), F.get("_effect", place))
    return rows.join(side, "item_id", "left").withColumn("curve", F.coalesce(value, F.lit(0.0))).drop("_first", "_effect")
