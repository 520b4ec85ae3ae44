"""Distributions behind the analysis's charts, as tables.

Histograms use one binning rule: with w = (max - min) / (bins - 1), bin j
covers ((j - 0.5) w, (j + 0.5) w], so bins are centred on multiples of w and
closed on the right. Bins run from the one holding the minimum to the one
holding the maximum, empty bins kept. The bin index is a column expression;
counting is one aggregate and the empty bins come from a range of at most
``bins`` rows.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Share of a bin's width within which a value counts as lying on the edge.
EDGE = 1e-8


def histogram(spark: SparkSession, values: DataFrame, column: str, bins: int) -> DataFrame:
    """bin (1, 2, ...), lo, hi, n over the non-null values of ``column``."""
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    extremes = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "bin INT, lo DOUBLE, hi DOUBLE, n BIGINT"
    if extremes is None or extremes.lo is None:
        return spark.createDataFrame([], schema)
    lo_v, hi_v = extremes.lo, extremes.hi
    if lo_v == hi_v or bins < 2:
        return v.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(1).alias("bin"), F.lit(lo_v).alias("lo"), F.lit(hi_v).alias("hi"), F.col("n").cast("bigint")
        )
    w = (hi_v - lo_v) / (bins - 1)
    # A value on an upper edge belongs to that bin; EDGE keeps rounding from pushing it on.
    j_lo = math.ceil(lo_v / w - 0.5 - EDGE)
    j_hi = max(j_lo, math.ceil(hi_v / w - 0.5 - EDGE))
    j = F.greatest(F.ceil(F.col("v") / F.lit(w) - F.lit(0.5 + EDGE)), F.lit(j_lo))
    counts = v.groupBy(j.alias("j")).agg(F.count(F.lit(1)).alias("n"))
    # At most ``bins`` + 1 bin indices: the range of bins between the extremes.
    all_bins = spark.range(j_lo, j_hi + 1).select(F.col("id").alias("j"))
    return (
        all_bins.join(F.broadcast(counts), "j", "left")
        .select(
            (F.col("j") - F.lit(j_lo) + 1).cast("int").alias("bin"),
            ((F.col("j") - F.lit(0.5)) * F.lit(w)).alias("lo"),
            ((F.col("j") + F.lit(0.5)) * F.lit(w)).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
        .orderBy("bin")
    )


def popularity_boxplot(items: DataFrame) -> DataFrame:
    """Per release year, box statistics of the items' rating counts.

    Quartiles interpolate between order statistics; whiskers reach the last
    value within 1.5 IQR of the box and never end inside it. One aggregate per
    year finds the quartiles, a second counts against them; both are keyed by
    year, which has one row per item, not per rating.
    """
    n = F.col("n").cast("double")
    quart = items.groupBy("release_year").agg(
        F.percentile(n, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")
    )
    box = quart.select(
        F.col("release_year").alias("_year"),
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    ).withColumn("_lo_fence", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    # One row per release year on the box side: small next to the items.
    joined = items.select("release_year", n.alias("v")).join(
        box, F.col("release_year").eqNullSafe(F.col("_year"))
    )
    stats = joined.groupBy("release_year").agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("v") >= F.col("_lo_fence"), F.col("v"))).alias("_wlo"),
        F.max(F.when(F.col("v") <= F.col("_hi_fence"), F.col("v"))).alias("_whi"),
        F.count_if((F.col("v") < F.col("_lo_fence")) | (F.col("v") > F.col("_hi_fence"))).cast("bigint").alias("n_outliers"),
    )
    return stats.select(
        "release_year",
        F.least(F.col("q1"), F.col("_wlo")).alias("whisker_lo"),
        "q1",
        "median",
        "q3",
        F.greatest(F.col("q3"), F.col("_whi")).alias("whisker_hi"),
        "n_outliers",
    )


def popularity_trend(spark: SparkSession, items: DataFrame, points: int = 80, basis: int = 10, level: float = 0.95) -> DataFrame:
    """Smooth trend of item mean rating on item rating count, with a confidence band.

    A penalised cubic regression spline: a cubic polynomial plus truncated
    cubes at ``basis - 4`` interior knots (placed at approximate quantiles of
    the count), a ridge penalty on the truncated terms, and the penalty chosen
    by generalised cross-validation. Spark computes the sufficient statistics
    X'X, X'y and y'y in one aggregate over the items; only the
    ``basis x basis`` solve runs on the driver. Returns ``points`` evenly
    spaced counts with fit, lo and hi (pointwise normal band).
    """
    data = items.select(F.col("n").cast("double").alias("x"), F.col("avg_rating").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    n_knots = max(basis - 4, 0)
    probs = [(i + 1) / (n_knots + 1) for i in range(n_knots)]
    ext = data.agg(
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.count(F.lit(1)).alias("m"),
        *([F.percentile_approx("x", F.array(*[F.lit(p) for p in probs]), 10000).alias("k")] if probs else []),
    ).first()
    schema = "n DOUBLE, fit DOUBLE, lo DOUBLE, hi DOUBLE"
    if ext is None or not ext.m:
        return spark.createDataFrame([], schema)
    lo, hi, m = ext.lo, ext.hi, ext.m
    span = (hi - lo) or 1.0
    knots = sorted({(k - lo) / span for k in (ext.k if probs else [])} - {0.0, 1.0})

    def basis_cols(t):
        return [F.lit(1.0), t, t * t, t * t * t] + [F.pow(F.greatest(t - F.lit(k), F.lit(0.0)), 3) for k in knots]

    t = (F.col("x") - F.lit(lo)) / F.lit(span)
    xs = basis_cols(t)
    p = len(xs)
    sums = [F.sum(xs[a] * xs[b]).alias(f"xx_{a}_{b}") for a in range(p) for b in range(a, p)]
    sums += [F.sum(xs[a] * F.col("y")).alias(f"xy_{a}") for a in range(p)]
    sums += [F.sum(F.col("y") * F.col("y")).alias("yy")]
    row = data.agg(*sums).first()
    xtx = np.zeros((p, p))
    for a in range(p):
        for b in range(a, p):
            xtx[a, b] = xtx[b, a] = row[f"xx_{a}_{b}"]
    xty = np.array([row[f"xy_{a}"] for a in range(p)])
    yy = row["yy"]
    penalty = np.diag([0.0] * 4 + [1.0] * (p - 4))
    scale = np.trace(xtx) / p if p else 1.0

    best = None
    for log_l in np.linspace(-8, 4, 61):
        lam = scale * 10.0**log_l
        a = xtx + lam * penalty
        try:
            inv = np.linalg.pinv(a)
        except np.linalg.LinAlgError:
            continue
        beta = inv @ xty
        rss = max(yy - 2 * beta @ xty + beta @ xtx @ beta, 0.0)
        edf = float(np.trace(inv @ xtx))
        if m - edf <= 0:
            continue
        gcv = m * rss / (m - edf) ** 2
        if best is None or gcv < best[0]:
            best = (gcv, beta, inv, rss, edf)
    if best is None:
        return spark.createDataFrame([], schema)
    _, beta, inv, rss, edf = best
    sigma2 = rss / max(m - edf, 1.0)
    cov = sigma2 * inv @ xtx @ inv
    z = NormalDist().inv_cdf(0.5 + level / 2)

    grid = spark.range(points).select(
        (F.lit(lo) + F.col("id").cast("double") * F.lit(span / max(points - 1, 1))).alias("n")
    )
    tg = (F.col("n") - F.lit(lo)) / F.lit(span)
    g = basis_cols(tg)
    fit = sum((g[a] * F.lit(float(beta[a])) for a in range(p)), F.lit(0.0))
    var = sum((g[a] * g[b] * F.lit(float(cov[a, b])) for a in range(p) for b in range(p)), F.lit(0.0))
    se = F.sqrt(F.greatest(var, F.lit(0.0)))
    return grid.select("n", fit.alias("fit"), (fit - z * se).alias("lo"), (fit + z * se).alias("hi"))
