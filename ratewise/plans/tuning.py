"""Tuning the penalty of the bias models and ranking the models.

The four tuning curves (validation RMSE of each model at each penalty of the
grid) come from one pass over the ratings, dealt to their users (see
``ladder_curves``). The leaderboard then reads
the plain model at lambda 0 and the best regularised point of every curve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.columns import lambda_grid
from ratewise.operators.split import train_validation_split
from ratewise.plans.bias_model import MODELS, mean_only_rmse, train_mean, written
from ratewise.plans.ladder_curves import ladder_curves

TARGET_RMSE = 0.8649

LEADERBOARD_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("lam", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("meets_target", T.BooleanType()),
    ]
)


def tuning_curves(train: DataFrame, validation: DataFrame, lambdas: list[float] | None = None) -> DataFrame:
    """model, lam, rmse for the four models at every penalty (41 by default)."""
    grid = lambdas if lambdas is not None else lambda_grid()
    return ladder_curves(train, validation, grid)


def curve(curves: DataFrame, model: str) -> DataFrame:
    """One tuning curve: lam, rmse."""
    return curves.where(F.col("model") == model).select("lam", "rmse").orderBy("lam")


def best_lambda(curves: DataFrame) -> DataFrame:
    """Per curve, the point of least RMSE (compared at 10 decimals), the smaller lambda on ties.

    Null RMSE points are dropped first; a curve with no point left gives no row.
    """
    ranked = curves.where(F.col("rmse").isNotNull()).groupBy("model").agg(
        F.min(F.struct(F.round("rmse", 10).alias("r"), F.col("lam").alias("l"), F.col("rmse").alias("raw"))).alias("b")
    )
    return ranked.select("model", F.col("b.l").alias("lam"), F.col("b.raw").alias("rmse"))


def flag_best_lambda(curves: DataFrame) -> DataFrame:
    """Every curve point with is_best: its rounded RMSE equals the curve's least rounded RMSE.

    The window is keyed by model, so it spans one curve of a few dozen points.
    """
    r = F.round("rmse", 10)
    least = F.min(r).over(Window.partitionBy("model"))
    return curves.select(
        "model", "lam", "rmse", F.coalesce(r == least, F.lit(False)).alias("is_best")
    )


def leaderboard_rows(mean_rmse: float | None, plain: dict[str, float | None], best: dict[str, tuple[float, float]], target: float = TARGET_RMSE) -> list[tuple]:
    rows = [(1, "mean", None, mean_rmse)]
    position = 2
    for m in MODELS:
        rows.append((position, m, 0.0, plain.get(m)))
        lam, rmse = best.get(m, (None, None))
        rows.append((position + 1, f"{m}_reg", lam, rmse))
        position += 2
    return [(p, m, lam, r, (r < target) if r is not None else None) for p, m, lam, r in rows]


def model_leaderboard(
    spark: SparkSession,
    train: DataFrame,
    validation: DataFrame,
    lambdas: list[float] | None = None,
    target: float = TARGET_RMSE,
    curves: DataFrame | None = None,
) -> DataFrame:
    """Nine rows: the mean model, then each model plain (lam 0) and at its best lambda.

    ``curves`` may be passed when already computed (for example read back
    from a written table). The plain models are the lambda-0 points of the
    curves, so the grid must include 0.
    """
    grid = lambdas if lambdas is not None else lambda_grid()
    if 0.0 not in grid:
        grid = [0.0] + list(grid)
    if curves is None:
        curves = tuning_curves(train, validation, grid)
    points = curves.collect()  # 4 x len(grid) rows
    plain = {r.model: r.rmse for r in points if r.lam == 0.0}
    best = {r.model: (r.lam, r.rmse) for r in best_lambda(curves).collect()}
    mean_rmse = mean_only_rmse(validation, train_mean(train)).first()[0]
    return spark.createDataFrame(leaderboard_rows(mean_rmse, plain, best, target), LEADERBOARD_SCHEMA)


def nested_holdout_leaderboard(
    spark: SparkSession,
    train: DataFrame,
    validation: DataFrame,
    lambdas: list[float] | None = None,
    seed: int = 2,
    p: float = 0.1,
    target: float = TARGET_RMSE,
    curves: DataFrame | None = None,
) -> DataFrame:
    """Leaderboard whose penalties are tuned on a second split of train.

    Train is split again by the same rule (seed 2) into fit and tune rows;
    each model's lambda is chosen on the tune rows with effects fitted on the
    fit rows, then the model is refitted on all train rows at that lambda and
    scored on the untouched validation rows.

    ``curves`` may pass the train/validation tuning curves over a grid that
    holds ``lambdas`` and 0. Every chosen lambda is then already a point of
    those curves (the refit at one penalty is that penalty's entry of the
    array fit), so the points are read instead of fitting again.
    """
    grid = lambdas if lambdas is not None else lambda_grid()
    inner = written(train_validation_split(train, p=p, seed=seed))
    fit_rows = inner.where(~F.col("is_validation")).drop("is_validation")
    tune_rows = inner.where(F.col("is_validation")).drop("is_validation")
    chosen = {r.model: r.lam for r in best_lambda(tuning_curves(fit_rows, tune_rows, grid)).collect()}
    final_grid = sorted({0.0, *chosen.values()})
    if curves is None:
        curves = tuning_curves(train, validation, final_grid)
    picked = curves.where(F.col("lam").isin(final_grid))  # 4 x len(final_grid) rows
    scored = {(r.model, r.lam): r.rmse for r in picked.collect()}
    plain = {m: scored.get((m, 0.0)) for m in MODELS}
    best = {m: (lam, scored.get((m, lam))) for m, lam in chosen.items()}
    mean_rmse = mean_only_rmse(validation, train_mean(train)).first()[0]
    return spark.createDataFrame(leaderboard_rows(mean_rmse, plain, best, target), LEADERBOARD_SCHEMA)
