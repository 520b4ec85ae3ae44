"""Additive bias models: mean, item, user, release-year and genre effects.

With y the rating and every sum over the training rows of one key:

    mu      = mean(y)
    b_item  = sum(y - mu)                            / (n_item  + lam)
    b_user  = sum(y - mu - b_item)                   / (n_user  + lam)
    b_year  = sum(y - mu - b_item - b_user)          / (n_year  + lam)
    b_genre = sum(y - mu - b_item - b_user - b_year) / (n_genre + lam)

Effects are fitted once, in this order, all with one lambda; a rating counts in
full towards each genre of its item and a prediction takes the mean of the
item's genre effects. Each model of the ladder (item, item_user,
item_user_year, full) is a prefix of the next, so one fit gives all four.

How it runs on Spark:

* Lambda is a column, not a loop. Every effect is an ``array<double>`` with one
  entry per penalty of the grid, so fitting 41 penalties costs the same joins
  and shuffles as fitting one.
* Two passes over the ratings: one joined to item effects and aggregated by
  user, one joined to user effects and aggregated by item. Year and genre are
  item attributes, so their effects are fitted from per-item residual sums;
  the ratings are never exploded by genre.
* Intermediate effect tables are written as Parquet tables to the shared
  checkpoint folder and read back, which cuts the lineage; an executor lost
  later does not recompute the fit.
* Aggregates with a hot key (an item with a tenth of all ratings) combine
  map-side; joins are planned adaptively, broadcasting an effect table only
  when its measured size is small and splitting skewed keys otherwise.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import genre_list
from ratewise.operators.profile import item_attributes
from ratewise.plans.store import delete_folder
from ratewise.session import checkpoint_dir

MODELS = ["item", "item_user", "item_user_year", "full"]

#: Folders of the tables that this run has written.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _lams(lambdas: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in lambdas])


def _shrink(total: Column, n: Column, lambdas: list[float]) -> Column:
    """Element-wise total[k] / (n + lam_k); ``total`` is an array column."""
    return F.zip_with(total, _lams(lambdas), lambda s, lam: s / (n.cast("double") + lam))


def _array_sums(arr: str, size: int, name: str) -> list[Column]:
    return [F.sum(F.col(arr)[k]).alias(f"{name}_{k}") for k in range(size)]


def _collect_sums(name: str, size: int) -> Column:
    return F.array(*[F.col(f"{name}_{k}") for k in range(size)])


def _minus(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x - y)


def _plus(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _scale(a: Column, c: Column) -> Column:
    return F.transform(a, lambda x: x * c.cast("double"))


def written(df: DataFrame) -> DataFrame:
    """Write as a Parquet table under the shared checkpoint folder and read it back.

    This cuts the lineage in one pass: an unpersisted ``checkpoint()`` runs its
    last stage twice (once to count, once to save), and a Parquet table is
    columnar, so later steps read only the columns they use.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/ratewise-fit/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    table = spark.read.parquet(path)
    _WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` returned in this run and that nothing reads any more."""
    for table in tables:
        delete_folder(table.sparkSession, _WRITTEN.pop(table))


@dataclass
class BiasFit:
    """A fitted ladder at one or more penalties; array entry k belongs to lambdas[k]."""

    mu: float
    lambdas: list[float]
    items: DataFrame  # item_id, n, b_item, release_year, genres, resid
    users: DataFrame  # user_id, n, b_user
    years: DataFrame  # release_year, n, b_year
    genres: DataFrame  # genre, n, b_genre
    item_side: DataFrame  # item_id, b_item, b_year, b_genre_mean

    def at(self, k: int = 0) -> dict[str, DataFrame]:
        """Plain effect tables (one double per key) for penalty index k."""
        return {
            "item": self.items.select("item_id", "n", F.col("b_item")[k].alias("b_item")),
            "user": self.users.select("user_id", "n", F.col("b_user")[k].alias("b_user")),
            "year": self.years.select("release_year", "n", F.col("b_year")[k].alias("b_year")),
            "genre": self.genres.select("genre", "n", F.col("b_genre")[k].alias("b_genre")),
        }


def train_mean(train: DataFrame) -> float | None:
    return train.agg(F.avg("rating")).first()[0]


def fit_bias_model(train: DataFrame, lambdas: list[float], mu: float | None = None) -> BiasFit:
    """Fit the whole ladder at every penalty of ``lambdas`` at once.

    ``train`` needs user_id, item_id, rating, release_year and genres (the
    '|'-joined text); year and genres are item attributes.
    """
    size = len(lambdas)
    if mu is None:
        mu = train_mean(train)
    mu_c = F.lit(float(mu) if mu is not None else None).cast("double")
    rows = train.select("user_id", "item_id", "rating", "release_year", "genres")

    # Item effects and the item attributes used by the year and genre stages. The sums are a
    # hash aggregate over the ratings; the attributes come from the distinct (item, year,
    # genres) rows, since an aggregate buffer holding a string would make Spark sort every
    # rating by item instead.
    sums = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - mu_c).alias("s"))
    items = sums.join(item_attributes(rows, ["release_year", "genres"]), "item_id")
    items = written(items.withColumn("b_item", F.transform(_lams(lambdas), lambda lam: F.col("s") / (F.col("n") + lam))))

    # User effects: residual after the item effect, summed per user.
    # A rating is dealt to its user with the item's sum and count, from which the residuals at
    # all penalties follow there; as arrays they would make up most of the shuffle.
    r1 = rows.join(items.select("item_id", "s", F.col("n").alias("n_item")), "item_id")
    r1 = r1.select("user_id", "rating", "s", "n_item").repartition("user_id").select(
        "user_id",
        F.transform(_lams(lambdas), lambda lam: F.col("rating") - mu_c - F.col("s") / (F.col("n_item") + lam)).alias("r1"),
    )
    users = r1.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), *_array_sums("r1", size, "s"))
    users = written(users.select("user_id", "n", _shrink(_collect_sums("s", size), F.col("n"), lambdas).alias("b_user")))

    # Per item: sum of the user effects of its ratings, then the residual after item and user.
    u_sum = rows.join(users.select("user_id", "b_user"), "user_id").groupBy("item_id").agg(
        *_array_sums("b_user", size, "u")
    )
    items = written(
        items.join(u_sum.select("item_id", _collect_sums("u", size).alias("u")), "item_id").select(
            "item_id",
            "n",
            "b_item",
            "release_year",
            "genres",
            # e_i = sum(y - mu) - n_i * b_item - sum(b_user) over the item's ratings
            _minus(F.transform("b_item", lambda b: F.col("s") - F.col("n") * b), F.col("u")).alias("resid"),
        )
    )

    # Year effects from the per-item residual sums; a null year is its own key.
    years = items.groupBy("release_year").agg(F.sum("n").alias("n"), *_array_sums("resid", size, "e"))
    years = written(
        years.select("release_year", "n", _shrink(_collect_sums("e", size), F.col("n"), lambdas).alias("b_year"))
    )
    # One row per release year: small, and measured before a broadcast is chosen.
    with_year = items.join(
        years.select(F.col("release_year").alias("_y"), F.col("b_year")),
        F.col("release_year").eqNullSafe(F.col("_y")),
        "left",
    ).drop("_y")

    # Genre effects: residual after the year effect, counted once per genre of the item.
    r3 = with_year.select(
        "item_id",
        "n",
        F.explode(F.array_distinct(genre_list("genres"))).alias("genre"),
        _minus(F.col("resid"), _scale(F.col("b_year"), F.col("n"))).alias("r3"),
    )
    genres = r3.groupBy("genre").agg(F.sum("n").alias("n"), *_array_sums("r3", size, "g"))
    genres = written(
        genres.select("genre", "n", _shrink(_collect_sums("g", size), F.col("n"), lambdas).alias("b_genre"))
    )

    # Per item: its year effect and the mean of its genre effects (null if a genre is unknown).
    per_genre = with_year.select("item_id", F.explode(F.array_distinct(genre_list("genres"))).alias("genre")).join(
        genres.select("genre", "b_genre"), "genre", "left"
    )
    genre_mean = per_genre.groupBy("item_id").agg(
        F.count_if(F.col("b_genre").isNull()).alias("_missing"), *[F.avg(F.col("b_genre")[k]).alias(f"m_{k}") for k in range(size)]
    ).select(
        "item_id", F.when(F.col("_missing") == 0, _collect_sums("m", size)).alias("b_genre_mean")
    )
    item_side = written(
        with_year.join(genre_mean, "item_id", "left").select("item_id", "b_item", "b_year", "b_genre_mean")
    )
    return BiasFit(
        mu=mu,
        lambdas=list(lambdas),
        items=items.select("item_id", "n", "b_item", "release_year", "genres", "resid"),
        users=users,
        years=years,
        genres=genres,
        item_side=item_side,
    )


def attach_effects(rows: DataFrame, fit: BiasFit) -> DataFrame:
    """Add b_item, b_user, b_year and b_genre_mean arrays to each row; unseen keys give null."""
    return rows.join(fit.item_side, "item_id", "left").join(fit.users.select("user_id", "b_user"), "user_id", "left")


def ladder_predictions(with_effects: DataFrame, mu: float) -> dict[str, Column]:
    """Prediction arrays of the four models; null when any needed effect is missing."""
    p_item = F.transform("b_item", lambda b: F.lit(float(mu)) + b)
    p_iu = _plus(p_item, F.col("b_user"))
    p_iuy = _plus(p_iu, F.col("b_year"))
    p_full = _plus(p_iuy, F.col("b_genre_mean"))
    return {"item": p_item, "item_user": p_iu, "item_user_year": p_iuy, "full": p_full}


def score_curves(validation: DataFrame, fit: BiasFit) -> DataFrame:
    """RMSE of every model at every penalty: model, lam, rmse.

    Each validation row carries four arrays of squared errors (one entry per
    penalty); they are exploded by penalty index and summed per index, so the
    aggregate has a handful of columns and stays in generated code. An RMSE is
    null when any prediction of its model is null or there are no rows.
    """
    size = len(fit.lambdas)
    scored = attach_effects(validation.select("user_id", "item_id", "rating"), fit)
    preds = ladder_predictions(scored, fit.mu)
    missing = F.array_repeat(F.lit(None).cast("double"), size)
    sq = scored.select(
        *[
            F.coalesce(F.transform(p, lambda x: (F.col("rating") - x) * (F.col("rating") - x)), missing).alias(m)
            for m, p in preds.items()
        ]
    )
    per_k = sq.select(F.posexplode(F.arrays_zip(*[F.col(m) for m in MODELS])).alias("k", "e")).groupBy("k").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.col("e")[m]).alias(f"sse_{m}") for m in MODELS],
        *[F.count_if(F.col("e")[m].isNull()).alias(f"null_{m}") for m in MODELS],
    )
    lams = fit.items.sparkSession.createDataFrame(
        [(k, float(lam)) for k, lam in enumerate(fit.lambdas)], "k INT, lam DOUBLE"
    )
    # One row per penalty on both sides; a left join keeps every penalty when there are no rows.
    joined = lams.join(per_k, "k", "left")
    points = joined.select(
        "lam",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("model"),
                        F.when(
                            (F.coalesce(F.col(f"null_{m}"), F.lit(0)) == 0) & (F.coalesce(F.col("_rows"), F.lit(0)) > 0),
                            F.sqrt(F.col(f"sse_{m}") / F.col("_rows")),
                        ).alias("rmse"),
                    )
                    for m in MODELS
                ]
            )
        ),
    )
    return points.select("model", "lam", "rmse")


def mean_only_rmse(validation: DataFrame, mu: float | None) -> DataFrame:
    """RMSE of predicting mu for every validation row: one row, rmse."""
    if mu is None:
        return validation.agg(F.lit(None).cast("double").alias("rmse"))
    err = F.col("rating") - F.lit(float(mu))
    return validation.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def predict(validation: DataFrame, fit: BiasFit, k: int = 0) -> DataFrame:
    """Predictions of the four models at penalty index k for every row."""
    scored = attach_effects(validation.select("user_id", "item_id", "rating"), fit)
    preds = ladder_predictions(scored, fit.mu)
    return scored.select(
        "user_id", "item_id", "rating", *[preds[m][k].alias(f"p_{m}") for m in MODELS]
    )


def predict_any(rows: DataFrame, fit: BiasFit, catalog: DataFrame, k: int = 0) -> DataFrame:
    """The full model's prediction for every row, users and items that the fit has never seen included.

    An effect whose key is unseen counts as 0, also a genre's in the mean over an item's
    genres. Release year and genres (a list) come from ``catalog``. Returns user_id, item_id,
    rating, new_user, new_item and prediction, which is never null.
    """
    t = fit.at(k)
    zero = F.lit(0.0)
    genre = catalog.select("item_id", F.explode(F.array_distinct("genres")).alias("genre")).join(t["genre"], "genre", "left")
    means = genre.groupBy("item_id").agg(F.avg(F.coalesce("b_genre", zero)).alias("b_genre"))
    years = t["year"].select(F.col("release_year").alias("_y"), "b_year")
    listed = catalog.select("item_id", "release_year").join(years, F.col("release_year").eqNullSafe(F.col("_y")), "left")
    side = listed.join(means, "item_id", "left").select(
        "item_id", (F.coalesce("b_year", zero) + F.coalesce("b_genre", zero)).alias("b_listed")
    )
    scored = (
        rows.select("user_id", "item_id", "rating")
        .join(side, "item_id", "left")
        .join(t["item"].select("item_id", "b_item"), "item_id", "left")
        .join(t["user"].select("user_id", "b_user"), "user_id", "left")
    )
    effects = [F.coalesce(name, zero) for name in ("b_item", "b_user", "b_listed")]
    return scored.select(
        "user_id",
        "item_id",
        "rating",
        F.col("b_user").isNull().alias("new_user"),
        F.col("b_item").isNull().alias("new_item"),
        (F.lit(float(fit.mu or 0.0)) + effects[0] + effects[1] + effects[2]).alias("prediction"),
    )


def item_scores(fit: BiasFit, k: int = 0) -> DataFrame:
    """item_id and score: the full model's prediction for an item, less the user's effect."""
    return fit.item_side.select(
        "item_id", (F.lit(float(fit.mu or 0.0)) + F.col("b_item")[k] + F.col("b_year")[k] + F.col("b_genre_mean")[k]).alias("score")
    )


def full_residuals(rows: DataFrame, fit: BiasFit, k: int = 0, keep: list[str] | None = None) -> DataFrame:
    """Rows with ``residual``: rating minus the full model's prediction at penalty index k.

    ``keep`` names further columns of ``rows`` to carry along. The residual is
    null where the prediction is (a key unseen in the fit).
    """
    extra = list(keep or [])
    scored = attach_effects(rows.select("user_id", "item_id", "rating", *extra), fit)
    p_full = ladder_predictions(scored, fit.mu)["full"][k]
    return scored.select("user_id", "item_id", "rating", *extra, (F.col("rating") - p_full).alias("residual"))


def effects_of_rows(validation: DataFrame, fit: BiasFit, k: int = 0) -> DataFrame:
    """The four effects attached to each row at penalty index k."""
    scored = attach_effects(validation.select("user_id", "item_id"), fit)
    return scored.select(
        "user_id",
        "item_id",
        F.col("b_item")[k].alias("b_item"),
        F.col("b_user")[k].alias("b_user"),
        F.col("b_year")[k].alias("b_year"),
        F.col("b_genre_mean")[k].alias("b_genre_mean"),
    )


def effect_rows(fit: BiasFit, k: int = 0) -> DataFrame:
    """All effects of the full model as (effect, key, value) rows, mu included."""
    t = fit.at(k)
    spark = fit.items.sparkSession
    mu_row = spark.range(1).select(
        F.lit("mu").alias("effect"), F.lit(None).cast("string").alias("key"), F.lit(fit.mu).cast("double").alias("value")
    )
    return mu_row.unionByName(
        t["item"].select(F.lit("item").alias("effect"), F.col("item_id").cast("string").alias("key"), F.col("b_item").alias("value"))
    ).unionByName(
        t["user"].select(F.lit("user").alias("effect"), F.col("user_id").cast("string").alias("key"), F.col("b_user").alias("value"))
    ).unionByName(
        t["year"].select(F.lit("year").alias("effect"), F.col("release_year").cast("string").alias("key"), F.col("b_year").alias("value"))
    ).unionByName(
        t["genre"].select(F.lit("genre").alias("effect"), F.col("genre").alias("key"), F.col("b_genre").alias("value"))
    )
