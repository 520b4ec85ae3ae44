"""How sure a leaderboard is: bootstrap intervals of each model's validation RMSE.

A plain bootstrap draws all validation rows anew thousands of times. Here one aggregate
first sums the squared errors of all models in 65,536 buckets, by a hash of user and item.
Each resample then gives every bucket a Poisson weight, drawn from the bucket's number. So
the ratings are read once, the work of the resamples doesn't grow with them, all models
share the same draws, and partitions and reruns don't matter. With few rows a bucket is a
row; with many, its sums vary as the rows do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS, RESAMPLES = 1 << 16, 2000
#: Buckets whose weights are in memory at once.
BUCKETS_AT_ONCE = 500
#: RMSEs that are closer than this are equal.
EQUAL = 1e-10


def _resample(batches: Iterator[pa.RecordBatch], resamples: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Weighted sums of this task's buckets for every resample."""
    totals = None
    for batch in batches:
        for low in range(0, batch.num_rows, BUCKETS_AT_ONCE):
            part = batch.slice(low, BUCKETS_AT_ONCE)
            sums = np.array(part.column("sums").to_pylist(), dtype=float)  # null becomes NaN
            weights = np.stack([np.random.default_rng([seed, b]).poisson(1.0, resamples) for b in part.column("bucket").to_pylist()])
            found = weights.T.astype(float) @ sums
            totals = found if totals is None else totals + found
    if totals is not None:
        yield pa.RecordBatch.from_arrays([pa.array(range(resamples), pa.int32()), pa.array(totals.tolist(), pa.list_(pa.float64()))], ["resample", "sums"])


def rmse_intervals(errors: DataFrame, models: list[Column], target: float, resamples: int = RESAMPLES, seed: int = 5) -> DataFrame:
    """position (from 1), lo, hi, p_target, p_better of each model, in the order of ``models``.

    ``errors`` has user_id and item_id; each of ``models`` is a model's error on a row. ``lo`` and
    ``hi`` are the 2.5 and 97.5 percent points of the RMSE over the resamples, ``p_target`` the
    share of resamples in which it is below the target, and ``p_better`` that in which it is
    below the RMSE of the model before (null for the first). A model with a null error has
    null results, and without rows there are none.
    """
    bucket = F.pmod(F.xxhash64("user_id", "item_id"), F.lit(BUCKETS)).alias("bucket")
    squares = errors.select(bucket, *[(e * e).cast("double").alias(f"s{i}") for i, e in enumerate(models)])
    whole = [F.when(F.count(f"s{i}") == F.count(F.lit(1)), F.sum(f"s{i}")) for i in range(len(models))]
    sums = squares.groupBy("bucket").agg(F.array(F.count(F.lit(1)).cast("double"), *whole).alias("sums"))
    drawn = sums.mapInArrow(partial(_resample, resamples=resamples, seed=seed), "resample int, sums array<double>")
    added = drawn.groupBy("resample").agg(*[F.sum(F.col("sums")[i]).alias(f"t{i}") for i in range(len(models) + 1)])
    rmse = [F.nanvl(F.sqrt(F.try_divide(f"t{i}", F.col("t0"))), F.lit(None)) for i in range(1, len(models) + 1)]
    rows = [F.struct(F.lit(i + 1).alias("position"), r.alias("r"), (rmse[i - 1] if i else F.lit(None).cast("double")).alias("before")) for i, r in enumerate(rmse)]
    r, before = F.col("r"), F.col("before")

    def share(below: Column) -> Column:
        return F.avg(below.cast("double"))

    return (
        added.select(F.inline(F.array(*rows)))
        .groupBy("position")
        .agg(
            F.percentile(r, F.lit(0.025)).alias("lo"),
            F.percentile(r, F.lit(0.975)).alias("hi"),
            share(F.lit(target) - r >= EQUAL).alias("p_target"),
            share(before - r >= EQUAL).alias("p_better"),
        )
    )
